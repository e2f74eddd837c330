"""Dashboard views over the enriched Gold review fact.

The first-level views group dated reviews; the roll-ups group the rows of a
first-level view, so their ``total_reviews`` counts view rows and their means
are unweighted means of view means, as the published dashboards define them.
The ``*_weighted`` variants compute the same roll-ups from reviews instead:
decomposable partial sums per cell, then a second aggregation, so no window
or join is needed and a hot cell is pre-aggregated inside every task.

Percentages are ``100 * n / N`` rounded to 2 places, halves away from zero.
Buckets that depend only on grouping keys are projected after aggregating.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.functions import buckets as B
from revlake.functions import measures as M
from revlake.functions import scalars as S
from revlake.operators.silver import filter_dated, filter_identified

def _label(word: str):
    return F.col("final_sentiment") == word


def _high():
    return F.col("rating") >= 4


def _low():
    return F.col("rating") <= 2


def _pct(n: str, d: str = "total_reviews"):
    return M.percentage(n, d)


def executive_dashboard(gold: DataFrame) -> DataFrame:
    keys = ["review_year", "review_month", "main_category", "brand", "season", "is_holiday_season", "is_weekend"]
    agg = filter_dated(gold).groupBy(*keys).agg(
        M.rows().alias("total_reviews"),
        M.distinct_count("asin_unified").alias("unique_products"),
        F.avg("rating").alias("overall_customer_satisfaction"),
        F.avg("ensemble_score").alias("overall_sentiment_score"),
        F.avg("sentiment_confidence").alias("avg_confidence"),
        M.count_where(_label("positive")).alias("positive_reviews"),
        M.count_where(_label("negative")).alias("negative_reviews"),
        M.count_where(_label("neutral")).alias("neutral_reviews"),
        F.avg("review_quality_score").alias("avg_review_quality"),
        F.avg("helpfulness_ratio").alias("avg_helpfulness"),
        M.count_where(F.col("is_verified")).alias("verified_reviews"),
        F.avg("product_price").alias("avg_product_price"),
        M.count_where(_high()).alias("high_rated_reviews"),
        M.count_where(_low()).alias("_low_rated"),
    )
    return agg.select(
        "review_year",
        "review_month",
        "main_category",
        "brand",
        "total_reviews",
        "unique_products",
        F.col("brand").isNotNull().cast("long").alias("unique_brands"),
        "overall_customer_satisfaction",
        "overall_sentiment_score",
        "avg_confidence",
        "positive_reviews",
        "negative_reviews",
        "neutral_reviews",
        _pct("positive_reviews").alias("positive_percentage"),
        _pct("negative_reviews").alias("negative_percentage"),
        "avg_review_quality",
        "avg_helpfulness",
        "verified_reviews",
        _pct("verified_reviews").alias("verified_purchase_rate"),
        "avg_product_price",
        "high_rated_reviews",
        _pct("high_rated_reviews").alias("high_rating_percentage"),
        M.nps("high_rated_reviews", "_low_rated", "total_reviews").alias("nps_score"),
        B.time_period("review_year").alias("time_period"),
        B.covid_period("review_year").alias("covid_period"),
        "season",
        "is_holiday_season",
        "is_weekend",
    )


def product_performance_dashboard(gold: DataFrame) -> DataFrame:
    rows = filter_identified(filter_dated(gold)).withColumn("product_title_short", S.left_chars("product_title", 200))
    keys = ["asin_unified", "product_title_short", "brand", "main_category", "product_price", "review_year", "review_month"]
    agg = rows.groupBy(*keys).agg(
        M.rows().alias("total_reviews"),
        F.avg("rating").alias("avg_rating"),
        F.avg("ensemble_score").alias("avg_sentiment_score"),
        F.avg("sentiment_confidence").alias("avg_confidence"),
        M.count_where(_label("positive")).alias("positive_reviews"),
        M.count_where(_label("negative")).alias("negative_reviews"),
        M.count_where(_label("neutral")).alias("neutral_reviews"),
        F.avg("review_quality_score").alias("avg_quality_score"),
        F.avg("helpfulness_ratio").alias("avg_helpfulness"),
        M.count_where(F.col("is_verified")).alias("verified_reviews"),
        F.avg("sentiment_volatility").alias("avg_volatility"),
        F.avg("text_emotionality").alias("avg_emotionality"),
        M.int_mean("word_count").alias("avg_word_count"),
        F.avg("reading_ease").alias("avg_readability"),
        M.count_where(_high()).alias("_high"),
    )
    price = F.col("product_price")
    return agg.select(
        *keys[:5],
        "review_year",
        "review_month",
        B.price_category("product_price").alias("price_category"),
        "total_reviews",
        "avg_rating",
        "avg_sentiment_score",
        "avg_confidence",
        "positive_reviews",
        "negative_reviews",
        "neutral_reviews",
        _pct("positive_reviews").alias("positive_percentage"),
        _pct("negative_reviews").alias("negative_percentage"),
        "avg_quality_score",
        "avg_helpfulness",
        "verified_reviews",
        _pct("verified_reviews").alias("verified_purchase_rate"),
        "avg_volatility",
        "avg_emotionality",
        "avg_word_count",
        "avg_readability",
        B.performance_category("avg_rating").alias("performance_category"),
        B.volume_category("total_reviews").alias("volume_category"),
        _pct("_high").alias("high_rating_percentage"),
        M.price_performance_ratio("avg_rating", price).alias("price_performance_ratio"),
    )


def sentiment_analysis_dashboard(gold: DataFrame) -> DataFrame:
    keys = ["review_year", "review_month", "main_category", "brand", "final_sentiment", "sentiment_intensity"]
    agg = filter_dated(gold).groupBy(*keys).agg(
        F.avg("vader_compound").alias("avg_vader_score"),
        F.avg("textblob_polarity").alias("avg_textblob_score"),
        F.avg("rule_based_score").alias("avg_rule_based_score"),
        F.avg("ensemble_score").alias("avg_ensemble_score"),
        F.avg("sentiment_confidence").alias("avg_confidence"),
        M.rows().alias("total_reviews"),
        M.count_where(_label("positive")).alias("positive_count"),
        M.count_where(_label("negative")).alias("negative_count"),
        M.count_where(_label("neutral")).alias("neutral_count"),
        F.avg("sentiment_volatility").alias("avg_volatility"),
        F.avg("text_emotionality").alias("avg_emotionality"),
        F.avg("reading_ease").alias("avg_readability"),
        F.avg("complexity_score").alias("avg_complexity"),
        F.avg("avg_word_length").alias("avg_word_length"),
        M.sample_stddev("ensemble_score").alias("sentiment_std_dev"),
        M.count_where(F.col("rating_sentiment_alignment") == "aligned").alias("aligned_reviews"),
        M.count_where(F.col("rating_sentiment_alignment") == "misaligned").alias("misaligned_reviews"),
        M.count_where(F.col("sentiment_confidence") < 0.5).alias("low_confidence_predictions"),
    )
    return agg.select(
        *keys,
        "avg_vader_score",
        "avg_textblob_score",
        "avg_rule_based_score",
        "avg_ensemble_score",
        "avg_confidence",
        "total_reviews",
        "positive_count",
        "negative_count",
        "neutral_count",
        _pct("positive_count").alias("positive_percentage"),
        _pct("negative_count").alias("negative_percentage"),
        _pct("neutral_count").alias("neutral_percentage"),
        "avg_volatility",
        "avg_emotionality",
        "avg_readability",
        "avg_complexity",
        "avg_word_length",
        "sentiment_std_dev",
        "aligned_reviews",
        "misaligned_reviews",
        _pct("aligned_reviews").alias("alignment_percentage"),
        "low_confidence_predictions",
        _pct("low_confidence_predictions").alias("low_confidence_rate"),
    )


def sentiment_intensity_dashboard(sentiment_view: DataFrame) -> DataFrame:
    """Roll the sentiment view up to intensity bands of its mean ensemble score."""
    keys = ["review_year", "review_month", "main_category", "brand"]
    agg = sentiment_view.groupBy(*keys, B.intensity_category("avg_ensemble_score").alias("intensity_category")).agg(
        M.rows().alias("total_reviews"),
        F.avg("avg_ensemble_score").alias("avg_ensemble_score"),
        F.avg("avg_confidence").alias("avg_confidence"),
        F.avg("avg_volatility").alias("avg_volatility"),
        F.avg("avg_emotionality").alias("avg_emotionality"),
        F.sum("positive_count").alias("total_positive"),
        F.sum("negative_count").alias("total_negative"),
        F.sum("neutral_count").alias("total_neutral"),
        F.sum("total_reviews").alias("_reviews"),
    )
    return agg.select(
        *keys,
        "intensity_category",
        "total_reviews",
        "avg_ensemble_score",
        "avg_confidence",
        "avg_volatility",
        "avg_emotionality",
        "total_positive",
        "total_negative",
        "total_neutral",
        M.percentage("total_positive", "_reviews").alias("overall_positive_percentage"),
        M.percentage("total_negative", "_reviews").alias("overall_negative_percentage"),
        M.percentage("total_neutral", "_reviews").alias("overall_neutral_percentage"),
    )


def time_trends_dashboard(gold: DataFrame) -> DataFrame:
    keys = ["review_year", "review_month", "main_category", "brand", "season"]
    agg = filter_dated(gold).groupBy(*keys).agg(
        M.rows().alias("total_reviews"),
        M.distinct_count("asin_unified").alias("unique_products"),
        F.avg("rating").alias("avg_rating"),
        F.avg("ensemble_score").alias("avg_sentiment"),
        M.count_where(_label("positive")).alias("positive_reviews"),
        M.count_where(_label("negative")).alias("negative_reviews"),
        F.avg("review_quality_score").alias("avg_quality"),
        F.avg("helpfulness_ratio").alias("avg_helpfulness"),
        F.avg("sentiment_volatility").alias("avg_volatility"),
        F.avg("text_emotionality").alias("avg_emotionality"),
        F.avg("product_price").alias("avg_product_price"),
        M.count_where(_high()).alias("high_rated_reviews"),
        M.count_where(_low()).alias("_low"),
    )
    return agg.select(
        *keys,
        "total_reviews",
        "unique_products",
        "avg_rating",
        "avg_sentiment",
        "positive_reviews",
        "negative_reviews",
        _pct("positive_reviews").alias("positive_percentage"),
        _pct("negative_reviews").alias("negative_percentage"),
        "avg_quality",
        "avg_helpfulness",
        "avg_volatility",
        "avg_emotionality",
        "avg_product_price",
        "high_rated_reviews",
        _pct("high_rated_reviews").alias("high_rating_percentage"),
        M.nps("high_rated_reviews", "_low", "total_reviews").alias("nps_score"),
    )


def _period_rollup(trends_view: DataFrame, period_name: str, period_col) -> DataFrame:
    agg = trends_view.groupBy("main_category", "brand", period_col.alias(period_name)).agg(
        M.rows().alias("total_reviews"),
        F.avg("avg_rating").alias("avg_rating"),
        F.avg("avg_sentiment").alias("avg_sentiment"),
        F.avg("avg_quality").alias("avg_quality"),
        F.sum("positive_reviews").alias("total_positive"),
        F.sum("negative_reviews").alias("total_negative"),
        F.sum("total_reviews").alias("_reviews"),
        F.avg("nps_score").alias("avg_nps_score"),
    )
    return agg.select(
        "main_category",
        "brand",
        period_name,
        "total_reviews",
        "avg_rating",
        "avg_sentiment",
        "avg_quality",
        "total_positive",
        "total_negative",
        M.percentage("total_positive", "_reviews").alias("positive_percentage"),
        M.percentage("total_negative", "_reviews").alias("negative_percentage"),
        "avg_nps_score",
    )


def historical_recent_dashboard(trends_view: DataFrame) -> DataFrame:
    return _period_rollup(trends_view, "time_period", B.time_period("review_year"))


def covid_impact_dashboard(trends_view: DataFrame) -> DataFrame:
    return _period_rollup(trends_view, "covid_period", B.covid_period("review_year"))


def _weighted_period(gold: DataFrame, period_name: str, period_col) -> DataFrame:
    agg = filter_dated(gold).groupBy("main_category", "brand", period_col.alias(period_name)).agg(
        M.rows().alias("total_reviews"),
        F.avg("rating").alias("avg_rating"),
        F.avg("ensemble_score").alias("avg_sentiment"),
        F.avg("review_quality_score").alias("avg_quality"),
        M.count_where(_label("positive")).alias("total_positive"),
        M.count_where(_label("negative")).alias("total_negative"),
        M.count_where(_high()).alias("_high"),
        M.count_where(_low()).alias("_low"),
    )
    return agg.select(
        "main_category",
        "brand",
        period_name,
        "total_reviews",
        "avg_rating",
        "avg_sentiment",
        "avg_quality",
        "total_positive",
        "total_negative",
        _pct("total_positive").alias("positive_percentage"),
        _pct("total_negative").alias("negative_percentage"),
        M.nps("_high", "_low", "total_reviews").alias("nps_score"),
    )


def historical_recent_weighted(gold: DataFrame) -> DataFrame:
    return _weighted_period(gold, "time_period", B.time_period("review_year"))


def covid_impact_weighted(gold: DataFrame) -> DataFrame:
    return _weighted_period(gold, "covid_period", B.covid_period("review_year"))


def intensity_rollup_weighted(gold: DataFrame) -> DataFrame:
    """Intensity roll-up from reviews: each review takes the band of its
    sentiment cell's mean ensemble score; counts and means are over reviews.

    Cells are aggregated first into sums and counts, the band is derived per
    cell, and the bands are aggregated again from those partial sums.
    """
    keys = ["review_year", "review_month", "main_category", "brand"]
    measures = {
        "ensemble_score": "avg_ensemble_score",
        "sentiment_confidence": "avg_confidence",
        "sentiment_volatility": "avg_volatility",
        "text_emotionality": "avg_emotionality",
    }
    partial = []
    for src in measures:
        partial.append(F.sum(src).alias(f"_sum_{src}"))
        partial.append(F.count(src).alias(f"_cnt_{src}"))
    cells = filter_dated(gold).groupBy(*keys, "final_sentiment", "sentiment_intensity").agg(
        M.rows().alias("_n"),
        M.count_where(_label("positive")).alias("_pos"),
        M.count_where(_label("negative")).alias("_neg"),
        M.count_where(_label("neutral")).alias("_neu"),
        *partial,
    )
    cell_mean = F.col("_sum_ensemble_score") / F.col("_cnt_ensemble_score")
    banded = cells.withColumn("intensity_category", B.intensity_category(F.when(F.col("_cnt_ensemble_score") > 0, cell_mean)))
    final = []
    for src, name in measures.items():
        total = F.sum(f"_cnt_{src}")
        final.append(F.when(total > 0, F.sum(f"_sum_{src}") / total).alias(name))
    agg = banded.groupBy(*keys, "intensity_category").agg(
        F.sum("_n").alias("total_reviews"),
        *final,
        F.sum("_pos").alias("total_positive"),
        F.sum("_neg").alias("total_negative"),
        F.sum("_neu").alias("total_neutral"),
    )
    return agg.select(
        *keys,
        "intensity_category",
        "total_reviews",
        *measures.values(),
        "total_positive",
        "total_negative",
        "total_neutral",
        _pct("total_positive").alias("overall_positive_percentage"),
        _pct("total_negative").alias("overall_negative_percentage"),
        _pct("total_neutral").alias("overall_neutral_percentage"),
    )


DASHBOARD_NAMES = (
    "executive_dashboard", "product_performance_dashboard", "sentiment_analysis_dashboard", "sentiment_intensity_dashboard",
    "time_trends_dashboard", "historical_recent_dashboard", "covid_impact_dashboard",
)


def build_dashboards(gold: DataFrame, store: Callable[[str, DataFrame], DataFrame] = lambda name, view: view) -> dict[str, DataFrame]:
    """The seven dashboard views by name, roll-ups built on their lower view.

    ``store`` may write a view and return it as read back, so that its roll-ups
    don't compute it again.
    """
    views = {}

    def add(name: str, view: DataFrame) -> DataFrame:
        views[name] = store(name, view)
        return views[name]

    add("executive_dashboard", executive_dashboard(gold))
    add("product_performance_dashboard", product_performance_dashboard(gold))
    sentiment = add("sentiment_analysis_dashboard", sentiment_analysis_dashboard(gold))
    add("sentiment_intensity_dashboard", sentiment_intensity_dashboard(sentiment))
    trends = add("time_trends_dashboard", time_trends_dashboard(gold))
    add("historical_recent_dashboard", historical_recent_dashboard(trends))
    add("covid_impact_dashboard", covid_impact_dashboard(trends))
    return views


# Smoke queries: the biggest cells of each view.

def _top(df: DataFrame, columns: list[str], n: int) -> DataFrame:
    rest = [F.col(c).asc_nulls_last() for c in columns if c != "total_reviews"]
    return df.orderBy(F.col("total_reviews").desc(), *rest).limit(n).select(*columns)


def top_executive(executive_view: DataFrame, n: int = 10) -> DataFrame:
    return _top(executive_view, ["review_year", "main_category", "total_reviews", "overall_customer_satisfaction",
                                 "positive_percentage", "nps_score", "avg_review_quality"], n)


def top_products(product_view: DataFrame, n: int = 10) -> DataFrame:
    return _top(product_view, ["product_title_short", "brand", "price_category", "total_reviews", "avg_rating",
                               "positive_percentage", "performance_category", "volume_category"], n)


def top_sentiment(sentiment_view: DataFrame, n: int = 10) -> DataFrame:
    return _top(sentiment_view, ["review_year", "main_category", "final_sentiment", "total_reviews",
                                 "avg_ensemble_score", "positive_percentage", "alignment_percentage"], n)


def top_intensity(intensity_view: DataFrame, n: int = 10) -> DataFrame:
    return _top(intensity_view, ["review_year", "main_category", "intensity_category", "total_reviews",
                                 "avg_ensemble_score", "overall_positive_percentage"], n)


def top_trends(trends_view: DataFrame, n: int = 10) -> DataFrame:
    return _top(trends_view, ["review_year", "main_category", "total_reviews", "avg_rating",
                              "positive_percentage", "nps_score"], n)


def latest_reviews(gold: DataFrame, n: int = 5) -> DataFrame:
    """Reviews of the latest years, with a 100-character product title."""
    tie_breaks = ["review_id", "asin_unified", "rating", "final_sentiment", "product_title"]
    return (
        filter_dated(gold)
        .orderBy(F.col("review_year").desc(), *[F.col(c).asc_nulls_last() for c in tie_breaks])
        .limit(n)
        .select(
            "review_id",
            "asin_unified",
            "rating",
            "review_year",
            "final_sentiment",
            S.left_chars("product_title", 100).alias("product_title_short"),
        )
    )


# Reference SQL (DuckDB) of the views over the ``review_facts`` table.

def _pct_sql(n: str, d: str = "count(*)") -> str:
    """Round-half-away-from-zero percentage on integers, as ``M.percentage``."""
    return f"(sign({n}) * ((20000 * abs({n}) + ({d})) // (2 * ({d}))))::DOUBLE / 100"


def _cnt(cond: str) -> str:
    return f"count(*) FILTER (WHERE {cond})"


_TIME_PERIOD = "CASE WHEN review_year < 2020 THEN 'Historical (1996-2019)' ELSE 'Recent (2020-2023)' END"
_COVID_PERIOD = ("CASE WHEN review_year IN (2020, 2021) THEN 'During-COVID' WHEN review_year < 2020 THEN 'Pre-COVID' "
                 "ELSE 'Post-COVID' END")


def _intensity_sql(x: str) -> str:
    return f"CASE WHEN abs({x}) >= 0.6 THEN 'Strong' WHEN abs({x}) >= 0.3 THEN 'Moderate' ELSE 'Mild' END"


EXECUTIVE_DASHBOARD_SQL = f"""
SELECT review_year, review_month, main_category, brand,
       count(*) AS total_reviews,
       count(DISTINCT asin_unified) AS unique_products,
       CAST(CASE WHEN brand IS NULL THEN 0 ELSE 1 END AS BIGINT) AS unique_brands,
       avg(rating) AS overall_customer_satisfaction,
       avg(ensemble_score) AS overall_sentiment_score,
       avg(sentiment_confidence) AS avg_confidence,
       {_cnt("final_sentiment = 'positive'")} AS positive_reviews,
       {_cnt("final_sentiment = 'negative'")} AS negative_reviews,
       {_cnt("final_sentiment = 'neutral'")} AS neutral_reviews,
       {_pct_sql(_cnt("final_sentiment = 'positive'"))} AS positive_percentage,
       {_pct_sql(_cnt("final_sentiment = 'negative'"))} AS negative_percentage,
       avg(review_quality_score) AS avg_review_quality,
       avg(helpfulness_ratio) AS avg_helpfulness,
       {_cnt("is_verified")} AS verified_reviews,
       {_pct_sql(_cnt("is_verified"))} AS verified_purchase_rate,
       avg(product_price) AS avg_product_price,
       {_cnt("rating >= 4")} AS high_rated_reviews,
       {_pct_sql(_cnt("rating >= 4"))} AS high_rating_percentage,
       {_pct_sql("(" + _cnt("rating >= 4") + " - " + _cnt("rating <= 2") + ")")} AS nps_score,
       {_TIME_PERIOD} AS time_period,
       {_COVID_PERIOD} AS covid_period,
       season, is_holiday_season, is_weekend
FROM review_facts
WHERE review_year IS NOT NULL
GROUP BY review_year, review_month, main_category, brand, season, is_holiday_season, is_weekend
"""

PRODUCT_PERFORMANCE_DASHBOARD_SQL = f"""
SELECT asin_unified, left(product_title, 200) AS product_title_short, brand, main_category, product_price,
       review_year, review_month,
       CASE WHEN product_price <= 50 THEN 'Budget (≤$50)' WHEN product_price <= 200 THEN 'Mid-Range ($51-$200)'
            WHEN product_price <= 500 THEN 'Premium ($201-$500)' ELSE 'Luxury (>$500)' END AS price_category,
       count(*) AS total_reviews,
       avg(rating) AS avg_rating,
       avg(ensemble_score) AS avg_sentiment_score,
       avg(sentiment_confidence) AS avg_confidence,
       {_cnt("final_sentiment = 'positive'")} AS positive_reviews,
       {_cnt("final_sentiment = 'negative'")} AS negative_reviews,
       {_cnt("final_sentiment = 'neutral'")} AS neutral_reviews,
       {_pct_sql(_cnt("final_sentiment = 'positive'"))} AS positive_percentage,
       {_pct_sql(_cnt("final_sentiment = 'negative'"))} AS negative_percentage,
       avg(review_quality_score) AS avg_quality_score,
       avg(helpfulness_ratio) AS avg_helpfulness,
       {_cnt("is_verified")} AS verified_reviews,
       {_pct_sql(_cnt("is_verified"))} AS verified_purchase_rate,
       avg(sentiment_volatility) AS avg_volatility,
       avg(text_emotionality) AS avg_emotionality,
       CAST(CASE WHEN count(word_count) > 0
                 THEN sign(sum(word_count)) * (abs(sum(word_count)) // count(word_count)) END AS BIGINT) AS avg_word_count,
       avg(reading_ease) AS avg_readability,
       CASE WHEN avg(rating) >= 4.5 THEN 'Excellent (≥4.5)' WHEN avg(rating) >= 4.0 THEN 'Good (4.0-4.4)'
            WHEN avg(rating) >= 3.0 THEN 'Average (3.0-3.9)' ELSE 'Poor (<3.0)' END AS performance_category,
       CASE WHEN count(*) >= 1000 THEN 'High Volume (≥1000)' WHEN count(*) >= 100 THEN 'Medium Volume (100-999)'
            WHEN count(*) >= 10 THEN 'Low Volume (10-99)' ELSE 'Very Low Volume (<10)' END AS volume_category,
       {_pct_sql(_cnt("rating >= 4"))} AS high_rating_percentage,
       CASE WHEN product_price > 0 THEN avg(rating) / product_price END AS price_performance_ratio
FROM review_facts
WHERE review_year IS NOT NULL AND asin_unified IS NOT NULL AND rtrim(asin_unified) <> ''
GROUP BY asin_unified, left(product_title, 200), brand, main_category, product_price, review_year, review_month
"""

_SENTIMENT_BODY = f"""
SELECT review_year, review_month, main_category, brand, final_sentiment, sentiment_intensity,
       avg(vader_compound) AS avg_vader_score,
       avg(textblob_polarity) AS avg_textblob_score,
       avg(rule_based_score) AS avg_rule_based_score,
       avg(ensemble_score) AS avg_ensemble_score,
       avg(sentiment_confidence) AS avg_confidence,
       count(*) AS total_reviews,
       {_cnt("final_sentiment = 'positive'")} AS positive_count,
       {_cnt("final_sentiment = 'negative'")} AS negative_count,
       {_cnt("final_sentiment = 'neutral'")} AS neutral_count,
       {_pct_sql(_cnt("final_sentiment = 'positive'"))} AS positive_percentage,
       {_pct_sql(_cnt("final_sentiment = 'negative'"))} AS negative_percentage,
       {_pct_sql(_cnt("final_sentiment = 'neutral'"))} AS neutral_percentage,
       avg(sentiment_volatility) AS avg_volatility,
       avg(text_emotionality) AS avg_emotionality,
       avg(reading_ease) AS avg_readability,
       avg(complexity_score) AS avg_complexity,
       avg(avg_word_length) AS avg_word_length,
       stddev_samp(ensemble_score) AS sentiment_std_dev,
       {_cnt("rating_sentiment_alignment = 'aligned'")} AS aligned_reviews,
       {_cnt("rating_sentiment_alignment = 'misaligned'")} AS misaligned_reviews,
       {_pct_sql(_cnt("rating_sentiment_alignment = 'aligned'"))} AS alignment_percentage,
       {_cnt("sentiment_confidence < 0.5")} AS low_confidence_predictions,
       {_pct_sql(_cnt("sentiment_confidence < 0.5"))} AS low_confidence_rate
FROM review_facts
WHERE review_year IS NOT NULL
GROUP BY review_year, review_month, main_category, brand, final_sentiment, sentiment_intensity
"""

SENTIMENT_ANALYSIS_DASHBOARD_SQL = _SENTIMENT_BODY

SENTIMENT_INTENSITY_DASHBOARD_SQL = f"""
WITH d3 AS ({_SENTIMENT_BODY})
SELECT review_year, review_month, main_category, brand,
       {_intensity_sql("avg_ensemble_score")} AS intensity_category,
       count(*) AS total_reviews,
       avg(avg_ensemble_score) AS avg_ensemble_score,
       avg(avg_confidence) AS avg_confidence,
       avg(avg_volatility) AS avg_volatility,
       avg(avg_emotionality) AS avg_emotionality,
       CAST(sum(positive_count) AS BIGINT) AS total_positive,
       CAST(sum(negative_count) AS BIGINT) AS total_negative,
       CAST(sum(neutral_count) AS BIGINT) AS total_neutral,
       {_pct_sql("sum(positive_count)", "sum(total_reviews)")} AS overall_positive_percentage,
       {_pct_sql("sum(negative_count)", "sum(total_reviews)")} AS overall_negative_percentage,
       {_pct_sql("sum(neutral_count)", "sum(total_reviews)")} AS overall_neutral_percentage
FROM d3
GROUP BY review_year, review_month, main_category, brand, {_intensity_sql("avg_ensemble_score")}
"""

_TRENDS_BODY = f"""
SELECT review_year, review_month, main_category, brand, season,
       count(*) AS total_reviews,
       count(DISTINCT asin_unified) AS unique_products,
       avg(rating) AS avg_rating,
       avg(ensemble_score) AS avg_sentiment,
       {_cnt("final_sentiment = 'positive'")} AS positive_reviews,
       {_cnt("final_sentiment = 'negative'")} AS negative_reviews,
       {_pct_sql(_cnt("final_sentiment = 'positive'"))} AS positive_percentage,
       {_pct_sql(_cnt("final_sentiment = 'negative'"))} AS negative_percentage,
       avg(review_quality_score) AS avg_quality,
       avg(helpfulness_ratio) AS avg_helpfulness,
       avg(sentiment_volatility) AS avg_volatility,
       avg(text_emotionality) AS avg_emotionality,
       avg(product_price) AS avg_product_price,
       {_cnt("rating >= 4")} AS high_rated_reviews,
       {_pct_sql(_cnt("rating >= 4"))} AS high_rating_percentage,
       {_pct_sql("(" + _cnt("rating >= 4") + " - " + _cnt("rating <= 2") + ")")} AS nps_score
FROM review_facts
WHERE review_year IS NOT NULL
GROUP BY review_year, review_month, main_category, brand, season
"""

TIME_TRENDS_DASHBOARD_SQL = _TRENDS_BODY


def _period_rollup_sql(name: str, expr: str) -> str:
    return f"""
WITH d5 AS ({_TRENDS_BODY})
SELECT main_category, brand, {expr} AS {name},
       count(*) AS total_reviews,
       avg(avg_rating) AS avg_rating,
       avg(avg_sentiment) AS avg_sentiment,
       avg(avg_quality) AS avg_quality,
       CAST(sum(positive_reviews) AS BIGINT) AS total_positive,
       CAST(sum(negative_reviews) AS BIGINT) AS total_negative,
       {_pct_sql("sum(positive_reviews)", "sum(total_reviews)")} AS positive_percentage,
       {_pct_sql("sum(negative_reviews)", "sum(total_reviews)")} AS negative_percentage,
       avg(nps_score) AS avg_nps_score
FROM d5
GROUP BY main_category, brand, {expr}
"""


HISTORICAL_RECENT_DASHBOARD_SQL = _period_rollup_sql("time_period", _TIME_PERIOD)
COVID_IMPACT_DASHBOARD_SQL = _period_rollup_sql("covid_period", _COVID_PERIOD)


def _weighted_period_sql(name: str, expr: str) -> str:
    return f"""
SELECT main_category, brand, {expr} AS {name},
       count(*) AS total_reviews,
       avg(rating) AS avg_rating,
       avg(ensemble_score) AS avg_sentiment,
       avg(review_quality_score) AS avg_quality,
       {_cnt("final_sentiment = 'positive'")} AS total_positive,
       {_cnt("final_sentiment = 'negative'")} AS total_negative,
       {_pct_sql(_cnt("final_sentiment = 'positive'"))} AS positive_percentage,
       {_pct_sql(_cnt("final_sentiment = 'negative'"))} AS negative_percentage,
       {_pct_sql("(" + _cnt("rating >= 4") + " - " + _cnt("rating <= 2") + ")")} AS nps_score
FROM review_facts
WHERE review_year IS NOT NULL
GROUP BY main_category, brand, {expr}
"""


HISTORICAL_RECENT_WEIGHTED_SQL = _weighted_period_sql("time_period", _TIME_PERIOD)
COVID_IMPACT_WEIGHTED_SQL = _weighted_period_sql("covid_period", _COVID_PERIOD)

INTENSITY_ROLLUP_WEIGHTED_SQL = f"""
WITH dated AS (SELECT * FROM review_facts WHERE review_year IS NOT NULL),
banded AS (
    SELECT *, {_intensity_sql("avg(ensemble_score) OVER (PARTITION BY review_year, review_month, main_category, brand, final_sentiment, sentiment_intensity)")} AS intensity_category
    FROM dated
)
SELECT review_year, review_month, main_category, brand, intensity_category,
       count(*) AS total_reviews,
       avg(ensemble_score) AS avg_ensemble_score,
       avg(sentiment_confidence) AS avg_confidence,
       avg(sentiment_volatility) AS avg_volatility,
       avg(text_emotionality) AS avg_emotionality,
       {_cnt("final_sentiment = 'positive'")} AS total_positive,
       {_cnt("final_sentiment = 'negative'")} AS total_negative,
       {_cnt("final_sentiment = 'neutral'")} AS total_neutral,
       {_pct_sql(_cnt("final_sentiment = 'positive'"))} AS overall_positive_percentage,
       {_pct_sql(_cnt("final_sentiment = 'negative'"))} AS overall_negative_percentage,
       {_pct_sql(_cnt("final_sentiment = 'neutral'"))} AS overall_neutral_percentage
FROM banded
GROUP BY review_year, review_month, main_category, brand, intensity_category
"""


def _top_sql(view_sql: str, columns: list[str], n: int = 10) -> str:
    rest = ", ".join(f"{c} ASC NULLS LAST" for c in columns if c != "total_reviews")
    return f"SELECT {', '.join(columns)} FROM ({view_sql}) ORDER BY total_reviews DESC, {rest} LIMIT {n}"


TOP_EXECUTIVE_SQL = _top_sql(EXECUTIVE_DASHBOARD_SQL, ["review_year", "main_category", "total_reviews",
                              "overall_customer_satisfaction", "positive_percentage", "nps_score", "avg_review_quality"])
TOP_PRODUCTS_SQL = _top_sql(PRODUCT_PERFORMANCE_DASHBOARD_SQL, ["product_title_short", "brand", "price_category",
                             "total_reviews", "avg_rating", "positive_percentage", "performance_category", "volume_category"])
TOP_SENTIMENT_SQL = _top_sql(SENTIMENT_ANALYSIS_DASHBOARD_SQL, ["review_year", "main_category", "final_sentiment",
                              "total_reviews", "avg_ensemble_score", "positive_percentage", "alignment_percentage"])
TOP_INTENSITY_SQL = _top_sql(SENTIMENT_INTENSITY_DASHBOARD_SQL, ["review_year", "main_category", "intensity_category",
                              "total_reviews", "avg_ensemble_score", "overall_positive_percentage"])
TOP_TRENDS_SQL = _top_sql(TIME_TRENDS_DASHBOARD_SQL, ["review_year", "main_category", "total_reviews", "avg_rating",
                           "positive_percentage", "nps_score"])

LATEST_REVIEWS_SQL = """
SELECT review_id, asin_unified, rating, review_year, final_sentiment, left(product_title, 100) AS product_title_short
FROM review_facts WHERE review_year IS NOT NULL
ORDER BY review_year DESC, review_id ASC NULLS LAST, asin_unified ASC NULLS LAST, rating ASC NULLS LAST,
         final_sentiment ASC NULLS LAST, product_title ASC NULLS LAST
LIMIT 5
"""
