"""Named queries over a folder of project tables.

Each function takes a session and the folder holding ``reviews``,
``product_meta``, ``review_facts`` and ``lexicon`` as Parquet, and returns a
lazy DataFrame over the whole tables.  The Silver-based queries rebuild Silver
in the same plan; the dashboard queries read the delivered review fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.scalars import review_id
from revlake.operators import dashboards as D
from revlake.operators import enrich as E
from revlake.operators import insights, opinions, rating_model, repair
from revlake.operators import marts as MT
from revlake.operators import profiling as PR
from revlake.operators.silver import bronze_to_silver as _bronze_to_silver
from revlake.operators.silver import silver_view as _silver_view
from revlake.plans import incremental, jobs
from revlake.session import configure, scratch_dir
from revlake.sources import readers, tables


def _raw(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return tables.reviews(spark, root), tables.product_meta(spark, root)


def silver_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows computed from the raw tables (not written)."""
    reviews, meta = _raw(spark, root)
    return _bronze_to_silver(reviews, meta)


def silver_view(spark: SparkSession, root: str) -> DataFrame:
    return _silver_view(silver_rows(spark, root))


def gold(spark: SparkSession, root: str) -> DataFrame:
    """The delivered review fact under its 72 declared columns."""
    configure(spark)
    return readers.gold_reviews(spark, tables.table_path(root, "review_facts"))


# Gold marts over the Silver view.

def year_summary(spark: SparkSession, root: str) -> DataFrame:
    return MT.year_summary(silver_view(spark, root))


def brand_year(spark: SparkSession, root: str) -> DataFrame:
    return MT.brand_year(silver_view(spark, root))


def category_year(spark: SparkSession, root: str) -> DataFrame:
    return MT.category_year(silver_view(spark, root))


def month_trend(spark: SparkSession, root: str) -> DataFrame:
    return MT.month_trend(silver_view(spark, root))


def price_rating(spark: SparkSession, root: str) -> DataFrame:
    return MT.price_rating(silver_view(spark, root))


def product_year(spark: SparkSession, root: str) -> DataFrame:
    return MT.product_year(silver_view(spark, root))


def top_reviews(spark: SparkSession, root: str) -> DataFrame:
    return MT.top_reviews(silver_view(spark, root))


def top_reviews_per_product(spark: SparkSession, root: str) -> DataFrame:
    return PR.top_reviews_per_product(silver_view(spark, root))


def rows_per_year(spark: SparkSession, root: str) -> DataFrame:
    return MT.rows_per_year(silver_rows(spark, root))


def preview_silver(spark: SparkSession, root: str) -> DataFrame:
    return MT.preview(silver_rows(spark, root))


# Dashboard views over the review fact.

def executive_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return D.executive_dashboard(gold(spark, root))


def product_performance_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return D.product_performance_dashboard(gold(spark, root))


def sentiment_analysis_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return D.sentiment_analysis_dashboard(gold(spark, root))


def sentiment_intensity_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return D.sentiment_intensity_dashboard(D.sentiment_analysis_dashboard(gold(spark, root)))


def time_trends_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return D.time_trends_dashboard(gold(spark, root))


def historical_recent_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return D.historical_recent_dashboard(D.time_trends_dashboard(gold(spark, root)))


def covid_impact_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return D.covid_impact_dashboard(D.time_trends_dashboard(gold(spark, root)))


def historical_recent_weighted(spark: SparkSession, root: str) -> DataFrame:
    return D.historical_recent_weighted(gold(spark, root))


def covid_impact_weighted(spark: SparkSession, root: str) -> DataFrame:
    return D.covid_impact_weighted(gold(spark, root))


def intensity_rollup_weighted(spark: SparkSession, root: str) -> DataFrame:
    return D.intensity_rollup_weighted(gold(spark, root))


def latest_reviews(spark: SparkSession, root: str) -> DataFrame:
    return D.latest_reviews(gold(spark, root))


def top_executive(spark: SparkSession, root: str) -> DataFrame:
    return D.top_executive(executive_dashboard(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return D.top_products(product_performance_dashboard(spark, root))


def top_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return D.top_sentiment(sentiment_analysis_dashboard(spark, root))


def top_intensity(spark: SparkSession, root: str) -> DataFrame:
    return D.top_intensity(sentiment_intensity_dashboard(spark, root))


def top_trends(spark: SparkSession, root: str) -> DataFrame:
    return D.top_trends(time_trends_dashboard(spark, root))


def approx_unique_products_by_month(spark: SparkSession, root: str) -> DataFrame:
    return PR.approx_unique_products_by_month(gold(spark, root))


# Per-review enrichment over the raw reviews.

def _lexicon(spark: SparkSession, root: str) -> DataFrame:
    return tables.lexicon(spark, root)


def conform_reviews(spark: SparkSession, root: str) -> DataFrame:
    reviews, _ = _raw(spark, root)
    return E.conform_reviews(reviews).select(
        "review_id", "reviewer_id", "review_text", "summary", "helpful_votes", "total_votes",
        "is_verified", "unix_ts", "review_time", "rating",
    )


def _with_id(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("review_id", review_id("user_id", "parent_asin", "timestamp", "text"))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    reviews, _ = _raw(spark, root)
    return E.calendar_features(_with_id(reviews)).select(
        "review_id", "review_date", "review_year", "review_month", "review_quarter", "day_of_month",
        "day_of_week", "week_of_year", "is_weekend", "season", "is_holiday_season", "is_month_start",
        "is_month_end", "period",
    )


def match_products(spark: SparkSession, root: str) -> DataFrame:
    reviews, meta = _raw(spark, root)
    return E.match_products(_with_id(reviews), E.product_dimension(meta)).select(
        "review_id", "asin_unified", "product_title", "main_category", "product_price", "brand", "store", "match_type",
    )


def text_features(spark: SparkSession, root: str) -> DataFrame:
    reviews, _ = _raw(spark, root)
    return E.text_features(_with_id(reviews)).select(
        "review_id", "review_length", "summary_length", "word_count", "avg_word_length",
        "question_count", "exclamation_count", "has_exclamation", "has_caps",
    )


def readability_scores(spark: SparkSession, root: str) -> DataFrame:
    reviews, _ = _raw(spark, root)
    return E.readability(E.text_features(_with_id(reviews))).select("review_id", "reading_ease", "complexity_score")


def rating_features(spark: SparkSession, root: str) -> DataFrame:
    reviews, _ = _raw(spark, root)
    return E.rating_features(E.conform_reviews(reviews)).select("review_id", "helpfulness_ratio", "rating_category")


# Profiling over the raw tables.

def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    _, meta = _raw(spark, root)
    return E.product_dimension(meta)


def duplicate_product_keys(spark: SparkSession, root: str) -> DataFrame:
    _, meta = _raw(spark, root)
    return PR.duplicate_product_keys(meta)


def unmatched_reviews_by_year(spark: SparkSession, root: str) -> DataFrame:
    reviews, meta = _raw(spark, root)
    return PR.unmatched_reviews_by_year(reviews, meta)


def approx_reviewers_by_year(spark: SparkSession, root: str) -> DataFrame:
    reviews, _ = _raw(spark, root)
    return PR.approx_reviewers_by_year(reviews)


def verified_values_profile(spark: SparkSession, root: str) -> DataFrame:
    reviews, _ = _raw(spark, root)
    return PR.verified_values_profile(reviews)


def gold_from_raw(spark: SparkSession, root: str, run: E.RunInfo = E.RunInfo()) -> DataFrame:
    """The enriched fact built from the raw tables through Silver (not written)."""
    reviews, meta = _raw(spark, root)
    silver = _bronze_to_silver(reviews, meta)
    return E.gold_fact(silver, meta, _lexicon(spark, root), run)





# Jobs that write tables, each into a fresh folder under the session's
# checkpoint folder; they return what they wrote, read back.

def ingest_bronze(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    out = scratch_dir(spark, "bronze")
    return jobs.ingest_bronze(spark, tables.table_path(root, "reviews"), tables.table_path(root, "product_meta"), out)


def merge_reviews_metadata_csv(spark: SparkSession, root: str) -> DataFrame:
    reviews, meta = _raw(spark, root)
    return jobs.merge_reviews_metadata_csv(spark, reviews, meta, scratch_dir(spark, "merged-csv"))


def load_merged_csv(spark: SparkSession, root: str) -> DataFrame:
    reviews, meta = _raw(spark, root)
    work = scratch_dir(spark, "merged-load")
    jobs.merge_reviews_metadata_csv(spark, reviews, meta, f"{work}/csv")
    return jobs.load_merged_csv(spark, f"{work}/csv", f"{work}/bronze_merged")


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    reviews, meta = _raw(spark, root)
    return jobs.bronze_to_silver_job(spark, reviews, meta, scratch_dir(spark, "silver"))


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    reviews, meta = _raw(spark, root)
    work = scratch_dir(spark, "gold")
    silver = jobs.bronze_to_silver_job(spark, reviews, meta, f"{work}/silver")
    return jobs.silver_to_gold_job(spark, silver, meta, _lexicon(spark, root), f"{work}/gold_fact")


def build_gold_marts(spark: SparkSession, root: str) -> DataFrame:
    reviews, meta = _raw(spark, root)
    work = scratch_dir(spark, "marts")
    silver = jobs.bronze_to_silver_job(spark, reviews, meta, f"{work}/silver")
    return jobs.build_gold_marts(spark, silver, f"{work}/marts", database="gold")


def publish_dashboards(spark: SparkSession, root: str) -> DataFrame:
    return jobs.publish_dashboards(spark, tables.table_path(root, "review_facts"), scratch_dir(spark, "dashboards"))


def validate_reviews(spark: SparkSession, root: str) -> DataFrame:
    reviews, _ = _raw(spark, root)
    work = scratch_dir(spark, "validate")
    return jobs.validate_reviews_job(spark, reviews, f"{work}/quarantine", f"{work}/passed")


def upsert_reviews(spark: SparkSession, root: str) -> DataFrame:
    reviews, _ = _raw(spark, root)
    work = scratch_dir(spark, "upsert")
    return jobs.upsert_reviews(spark, reviews, f"{work}/current")


def incremental_mart_refresh(spark: SparkSession, root: str, cutoff: str | None = None) -> DataFrame:
    """The yearly summary over the reviews landed before ``cutoff`` (default:
    the median landing time), refreshed by the landing of the rest."""
    reviews, meta = _raw(spark, root)
    if cutoff is None:
        median = reviews.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5).alias("m")).first()["m"]
        cut = F.timestamp_micros(F.lit(median))
    else:
        cut = F.lit(cutoff).cast("timestamp")
    work = scratch_dir(spark, "incremental")
    for landing in (reviews.where(F.col("landed_at") < cut), reviews.where(F.col("landed_at") >= cut)):
        incremental.refresh_gold_marts(spark, work, landing, meta, ("year_summary",))
    return incremental.stored_marts(spark, work, ("year_summary",))["year_summary"]


def refresh_gold_marts(spark: SparkSession, root: str, cutoff: str = "2023-07-01 00:00:00") -> DataFrame:
    """All marts over the reviews landed before ``cutoff``, refreshed by the
    landing of the rest: rows per mart and year, and the years computed anew."""
    reviews, meta = _raw(spark, root)
    cut = F.lit(cutoff).cast("timestamp")
    work = scratch_dir(spark, "mart-refresh")
    for landing in (reviews.where(F.col("landed_at") < cut), reviews.where(F.col("landed_at") >= cut)):
        touched = incremental.refresh_gold_marts(spark, work, landing, meta, database="gold")
    return incremental.mart_rows_by_year(spark, work, touched)


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return jobs.daily_refresh(
        spark,
        tables.table_path(root, "reviews"),
        tables.table_path(root, "product_meta"),
        _lexicon(spark, root),
        scratch_dir(spark, "daily"),
    )


# Further analyses.

def brand_category_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return insights.brand_category_sentiment(gold(spark, root))


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    return insights.reviewer_activity(silver_rows(spark, root))


def product_rating_drift(spark: SparkSession, root: str) -> DataFrame:
    return insights.product_rating_drift(silver_view(spark, root))


def late_landing_profile(spark: SparkSession, root: str) -> DataFrame:
    reviews, _ = _raw(spark, root)
    return insights.late_landing_profile(reviews)


def price_band_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return insights.price_band_sentiment(gold(spark, root))


def verified_gap_by_category(spark: SparkSession, root: str) -> DataFrame:
    return insights.verified_gap_by_category(gold(spark, root))


def repeat_delivery_profile(spark: SparkSession, root: str) -> DataFrame:
    reviews, _ = _raw(spark, root)
    return insights.repeat_delivery_profile(reviews)


def complaint_words(spark: SparkSession, root: str) -> DataFrame:
    return opinions.complaint_words(gold(spark, root))


def scorer_agreement(spark: SparkSession, root: str) -> DataFrame:
    return opinions.scorer_agreement(gold(spark, root), _lexicon(spark, root))


def dashboard_freshness(spark: SparkSession, root: str) -> DataFrame:
    return PR.dashboard_freshness(gold(spark, root), D.DASHBOARD_NAMES)


def repair_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The repaired review table, written whole; its changed rows."""
    reviews, meta = _raw(spark, root)
    path = scratch_dir(spark, "repaired")
    repair.repaired_reviews(reviews, meta).write.parquet(path)
    changed = spark.read.parquet(path).where("key_repaired or time_repaired")
    return changed.select("review_id", "parent_asin", "timestamp", "key_repaired", "time_repaired")


def train_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out reviews rated by a model that learnt from all others."""
    reviews, _ = _raw(spark, root)
    rows, path = rating_model.labelled_reviews(reviews), scratch_dir(spark, "rating-model")
    rating_model.train_rating_model(rows.where(~rating_model.held_out()), path)
    rated = rating_model.rate_texts(rows.where(rating_model.held_out()), path)
    return rated.select("review_id", "label", "positive_probability", "prediction")
