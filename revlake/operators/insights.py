"""Further review analyses over the Silver view, the raw reviews and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.functions import buckets as B
from revlake.functions import measures as M
from revlake.functions import scalars as S
from revlake.operators.silver import filter_dated
from revlake.operators.silver_sql import SILVER_CTE, verified_flag_sql

# A review lands late when it arrives more than this many days after it was written.
LATE_DAYS = 30


def _label(word: str):
    return F.col("final_sentiment") == word


def brand_category_sentiment(gold: DataFrame) -> DataFrame:
    """Sentiment mix per brand and main category over dated reviews."""
    agg = filter_dated(gold).groupBy("brand", "main_category").agg(
        M.rows().alias("total_reviews"),
        F.avg("rating").alias("avg_rating"),
        F.avg("ensemble_score").alias("avg_sentiment"),
        M.count_where(_label("positive")).alias("positive_reviews"),
        M.count_where(_label("negative")).alias("negative_reviews"),
        M.count_where(_label("neutral")).alias("neutral_reviews"),
        M.count_where(F.col("rating_sentiment_alignment") == "aligned").alias("_aligned"),
    )
    return agg.select(
        "brand",
        "main_category",
        "total_reviews",
        "avg_rating",
        "avg_sentiment",
        "positive_reviews",
        "negative_reviews",
        "neutral_reviews",
        M.percentage("positive_reviews", "total_reviews").alias("positive_percentage"),
        M.percentage("negative_reviews", "total_reviews").alias("negative_percentage"),
        M.percentage("_aligned", "total_reviews").alias("alignment_percentage"),
    )


def price_band_sentiment(gold: DataFrame) -> DataFrame:
    """Volume, label shares and mean ensemble score per year and price band of dated reviews."""
    price = F.nanvl("product_price", F.lit(None).cast("double"))
    agg = filter_dated(gold).groupBy("review_year", B.price_band(price).alias("price_band")).agg(
        M.rows().alias("total_reviews"),
        M.count_where(_label("positive")).alias("_positive"),
        M.count_where(_label("negative")).alias("_negative"),
        F.avg("ensemble_score").alias("avg_ensemble_score"),
    )
    return agg.select(
        "review_year", "price_band", "total_reviews",
        M.percentage("_positive", "total_reviews").alias("positive_percentage"),
        M.percentage("_negative", "total_reviews").alias("negative_percentage"),
        "avg_ensemble_score",
    )


def verified_gap_by_category(gold: DataFrame) -> DataFrame:
    """Mean rating of verified and unverified reviews per main category and year, and the gap."""
    verified, rating = F.col("is_verified"), F.col("rating")
    agg = filter_dated(gold).groupBy("main_category", "review_year").agg(
        M.count_where(verified).alias("verified_reviews"),
        M.count_where(~verified).alias("unverified_reviews"),
        F.avg(F.when(verified, rating)).alias("verified_avg_rating"),
        F.avg(F.when(~verified, rating)).alias("unverified_avg_rating"),
    )
    return agg.withColumn("rating_gap", F.col("verified_avg_rating") - F.col("unverified_avg_rating"))


VOTE_COLUMNS = ("helpful_vote", "helpful_votes", "total_votes")


def repeat_delivery_profile(reviews: DataFrame) -> DataFrame:
    """Landed rows per month, split into new reviews, exact repeats and
    re-deliveries of a known review with changed votes.

    Both levels are aggregations on 128-bit row keys: the first landing of each
    version, then the first version of each review.  A review that lands very
    often is reduced in every task before the shuffle.
    """
    version = [c for c in reviews.columns if c != "landed_at"]
    review = [c for c in version if c not in VOTE_COLUMNS]
    keys = S.row_key(reviews.schema, version) | {
        f"_r{k}": key for k, key in enumerate(S.row_key(reviews.schema, review).values())
    }
    month = [F.year("landed_at").alias("landed_year"), F.month("landed_at").alias("landed_month")]
    landed = reviews.groupBy(*month).agg(M.rows().alias("landed_rows"))
    versions = reviews.withColumns(keys).groupBy("_k1", "_k2", "_r0", "_r1").agg(F.min("landed_at").alias("landed_at"))
    first = versions.groupBy(*month).agg(M.rows().alias("_versions"))
    new = versions.groupBy("_r0", "_r1").agg(F.min("landed_at").alias("landed_at")).groupBy(*month).agg(M.rows().alias("_new"))
    by = ["landed_year", "landed_month"]
    versions_in, new_in = F.coalesce("_versions", F.lit(0)), F.coalesce("_new", F.lit(0))
    return landed.join(first, by, "left").join(new, by, "left").select(
        *by, "landed_rows", new_in.alias("new_reviews"), (F.col("landed_rows") - versions_in).alias("exact_repeats"),
        (versions_in - new_in).alias("vote_redeliveries"),
    )


def reviewer_activity(silver: DataFrame) -> DataFrame:
    """Per reviewer: review count, distinct products, first and last review
    year, mean rating and verified share, over Silver rows.  Reviews without a
    reviewer form one group.  Products are counted in two aggregation steps,
    (reviewer, product) first, so a very active reviewer is pre-aggregated in
    every task."""
    rows = silver.select(
        "user_id",
        "parent_asin",
        "review_year",
        F.coalesce("rating", "overall").alias("rating"),
        S.verified_flag("verified_purchase").alias("verified_flag"),
    )
    per_product = rows.groupBy("user_id", "parent_asin").agg(
        M.rows().alias("_n"),
        F.sum("rating").alias("_rating_sum"),
        F.count("rating").alias("_rating_n"),
        F.sum("verified_flag").alias("_verified"),
        F.min("review_year").alias("_first"),
        F.max("review_year").alias("_last"),
    )
    agg = per_product.groupBy("user_id").agg(
        F.sum("_n").alias("reviews"),
        F.count("parent_asin").alias("products"),
        F.min("_first").alias("first_year"),
        F.max("_last").alias("last_year"),
        F.sum("_rating_sum").alias("_rs"),
        F.sum("_rating_n").alias("_rn"),
        F.sum("_verified").alias("_v"),
    )
    return agg.select(
        "user_id",
        "reviews",
        "products",
        "first_year",
        "last_year",
        F.when(F.col("_rn") > 0, F.col("_rs") / F.col("_rn")).alias("avg_rating"),
        (F.col("_v") / F.col("reviews")).alias("pct_verified"),
    )


def product_rating_drift(silver_view: DataFrame) -> DataFrame:
    """Per product and dated year: reviews, mean rating, and the change from
    the product's previous reviewed year.  The window runs over yearly
    aggregates, so a product has one row per year in it, however popular."""
    yearly = filter_dated(silver_view).groupBy("parent_asin", "review_year").agg(
        M.rows().alias("reviews"),
        F.avg("rating").alias("avg_rating"),
    )
    w = Window.partitionBy("parent_asin").orderBy("review_year")
    prev_year = F.lag("review_year").over(w)
    prev_rating = F.lag("avg_rating").over(w)
    return yearly.select(
        "parent_asin",
        "review_year",
        "reviews",
        "avg_rating",
        prev_year.alias("previous_year"),
        prev_rating.alias("previous_avg_rating"),
        (F.col("avg_rating") - prev_rating).alias("rating_change"),
    )


def late_landing_profile(reviews: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per review year (from the epoch-millisecond time): reviews, how many
    landed more than ``late_days`` after being written, their share and the
    longest delay in days.  Undated reviews are left out."""
    written = S.epoch_millis_to_ntz("timestamp")
    delay_ms = F.unix_millis("landed_at") - F.col("timestamp")
    staged = reviews.where(F.col("timestamp").isNotNull()).select(
        F.year(written).alias("review_year"), delay_ms.alias("_delay")
    )
    late = F.col("_delay") > F.lit(late_days * 86_400_000)
    agg = staged.groupBy("review_year").agg(
        M.rows().alias("reviews"),
        M.count_where(late).alias("late_reviews"),
        F.max("_delay").alias("_max_delay"),
    )
    return agg.select(
        "review_year",
        "reviews",
        "late_reviews",
        (F.col("late_reviews") / F.col("reviews")).alias("late_share"),
        F.floor(F.col("_max_delay") / F.lit(86_400_000)).cast("long").alias("max_delay_days"),
    )


# Reference SQL (DuckDB).

def _pct_sql(n: str, d: str = "count(*)") -> str:
    return f"(sign({n}) * ((20000 * abs({n}) + ({d})) // (2 * ({d}))))::DOUBLE / 100"


BRAND_CATEGORY_SENTIMENT_SQL = f"""
SELECT brand, main_category, count(*) AS total_reviews, avg(rating) AS avg_rating,
       avg(ensemble_score) AS avg_sentiment,
       count(*) FILTER (WHERE final_sentiment = 'positive') AS positive_reviews,
       count(*) FILTER (WHERE final_sentiment = 'negative') AS negative_reviews,
       count(*) FILTER (WHERE final_sentiment = 'neutral') AS neutral_reviews,
       {_pct_sql("count(*) FILTER (WHERE final_sentiment = 'positive')")} AS positive_percentage,
       {_pct_sql("count(*) FILTER (WHERE final_sentiment = 'negative')")} AS negative_percentage,
       {_pct_sql("count(*) FILTER (WHERE rating_sentiment_alignment = 'aligned')")} AS alignment_percentage
FROM review_facts WHERE review_year IS NOT NULL
GROUP BY brand, main_category
"""

REVIEWER_ACTIVITY_SQL = SILVER_CTE + f"""
SELECT user_id, count(*) AS reviews, count(DISTINCT parent_asin) AS products,
       min(review_year) AS first_year, max(review_year) AS last_year,
       avg(coalesce(rating, overall)) AS avg_rating,
       CAST(sum({verified_flag_sql("verified_purchase")}) AS DOUBLE) / count(*) AS pct_verified
FROM silver
GROUP BY user_id
"""

PRODUCT_RATING_DRIFT_SQL = SILVER_CTE + """
, yearly AS (
    SELECT parent_asin, review_year, count(*) AS reviews, avg(rating) AS avg_rating
    FROM sv WHERE review_year IS NOT NULL GROUP BY parent_asin, review_year
)
SELECT parent_asin, review_year, reviews, avg_rating,
       lag(review_year) OVER w AS previous_year,
       lag(avg_rating) OVER w AS previous_avg_rating,
       avg_rating - lag(avg_rating) OVER w AS rating_change
FROM yearly
WINDOW w AS (PARTITION BY parent_asin ORDER BY review_year)
"""

_LATE_MS = LATE_DAYS * 86_400_000

LATE_LANDING_PROFILE_SQL = f"""
WITH s AS (
    SELECT CAST(year(epoch_ms("timestamp")) AS INTEGER) AS review_year,
           epoch_ms(landed_at) - "timestamp" AS delay
    FROM reviews WHERE "timestamp" IS NOT NULL
)
SELECT review_year, count(*) AS reviews,
       count(*) FILTER (WHERE delay > {_LATE_MS}) AS late_reviews,
       CAST(count(*) FILTER (WHERE delay > {_LATE_MS}) AS DOUBLE) / count(*) AS late_share,
       CAST(floor(max(delay) / 86400000) AS BIGINT) AS max_delay_days
FROM s GROUP BY review_year
"""
