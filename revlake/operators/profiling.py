"""Data-quality and profiling queries over the raw and Gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.functions import measures as M
from revlake.functions import scalars as S
from revlake.operators.enrich import calendar_features, unified_key
from revlake.operators import silver_sql as SQ
from revlake.operators.marts import top_n_per_group

# Sketch size for approximate distinct counts: 2^14 registers keep the
# relative error near 1% and stay exact for small groups.
HLL_LG_K = 14

# 1996-01-01 00:00:00 UTC in epoch milliseconds: reviews before it are out of range.
EARLIEST_REVIEW_MS = 820454400000

REASONS = ("missing_product_key", "bad_rating", "missing_time", "time_out_of_range")


def duplicate_product_keys(meta: DataFrame, key: str = "parent_asin") -> DataFrame:
    """Keys with more than one metadata row, with row and distinct-version counts.

    Exact copies collapse first (one aggregation over all columns, combined
    map-side), then versions are counted per key.
    """
    versions = meta.groupBy(*meta.columns).agg(M.rows().alias("_copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("_copies").alias("meta_rows"),
        M.rows().alias("versions"),
    )
    return per_key.where(F.col("meta_rows") > 1).select(key, "meta_rows", "versions")


# The dashboard view that only counts reviews of a known product key.
IDENTIFIED_VIEW = "product_performance_dashboard"


def dashboard_freshness(gold: DataFrame, views: tuple[str, ...]) -> DataFrame:
    """Per dashboard view the latest review date and scorer run behind it, and the days it lags."""
    dated = F.col("review_year").isNotNull()
    identified = F.coalesce(F.rtrim("asin_unified") != "", F.lit(False))

    def behind(counted) -> F.Column:
        stamp = F.when(counted, F.struct("processed_timestamp", "processing_batch_id"))
        return F.struct(F.max(F.when(counted, F.col("review_date"))).alias("day"), F.max(stamp).alias("run"))

    found = gold.agg(behind(dated).alias("all"), behind(dated & identified).alias("named"), F.max("review_date").alias("latest"))
    named = F.array(*[F.struct(F.lit(f"v_{v}").alias("view"), F.col("named" if v == IDENTIFIED_VIEW else "all").alias("x")) for v in views])
    return found.select("latest", F.inline(named)).select(
        "view", F.col("x.day").alias("latest_review_date"), F.col("x.run.processed_timestamp").alias("last_processed"),
        F.col("x.run.processing_batch_id").alias("last_batch_id"), F.datediff("latest", "x.day").alias("days_behind"),
    )


def review_reasons(reviews: DataFrame) -> DataFrame:
    """Add ``reasons``: the rules a raw review breaks, in a fixed order."""
    rating = F.coalesce("rating", "overall")
    ts = F.col("timestamp")
    checks = [
        (S.blank("parent_asin") & S.blank("asin"), REASONS[0]),
        (rating.isNotNull() & (F.isnan(rating) | (rating < 1) | (rating > 5)), REASONS[1]),
        (ts.isNull(), REASONS[2]),
        (ts.isNotNull() & ((ts < EARLIEST_REVIEW_MS) | (ts > F.unix_millis("landed_at"))), REASONS[3]),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in checks])
    return reviews.withColumn("reasons", F.filter(flags, lambda x: x.isNotNull()))


def split_valid(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with all columns and their reasons, rows that pass)."""
    checked = review_reasons(reviews)
    flagged = checked.where(F.size("reasons") > 0)
    passed = checked.where(F.size("reasons") == 0).drop("reasons")
    return flagged, passed


def reason_rows(quarantine: DataFrame) -> DataFrame:
    """One row per quarantined review and broken rule."""
    return quarantine.select(
        S.review_id("user_id", "parent_asin", "timestamp", "text").alias("review_id"),
        "landed_at",
        F.explode("reasons").alias("reason"),
    )


def validate_reviews(reviews: DataFrame) -> DataFrame:
    """Broken rules per raw review, as (review_id, landed_at, reason) rows."""
    return reason_rows(review_reasons(reviews).where(F.size("reasons") > 0))


def unmatched_reviews_by_year(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Reviews per year and match type, to watch reviews without a product.

    Reviews are counted per (year, unified key, key source) first, so the
    join to the product keys sees one row per product and year, not one per
    review, and a hot product collapses to a handful of rows.
    """
    keys = meta.select(F.col("parent_asin").alias("_product_key")).distinct().withColumn("_matched", F.lit(True))
    p = F.col("parent_asin")
    staged = calendar_features(reviews.select("parent_asin", "asin", "timestamp")).select(
        "review_year",
        unified_key().alias("asin_unified"),
        (p.isNotNull() & (p != F.lit(""))).alias("_from_parent"),
    )
    counted = staged.groupBy("review_year", "asin_unified", "_from_parent").agg(M.rows().alias("_n"))
    joined = counted.join(keys, counted["asin_unified"] == keys["_product_key"], "left")
    match_type = (
        F.when(F.col("_matched").isNull(), "unmatched").when(F.col("_from_parent"), "parent_asin").otherwise("asin")
    )
    return joined.groupBy("review_year", match_type.alias("match_type")).agg(F.sum("_n").alias("reviews"))


def approx_distinct(c: str):
    """Mergeable sketch estimate of the distinct non-NULL values of ``c``.

    The sketch ignores empty strings, so every value gets the same one-letter
    prefix first: distinct values stay distinct and the empty string counts.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(c).cast("string")), HLL_LG_K))


def approx_unique_products_by_month(gold: DataFrame) -> DataFrame:
    dated = gold.where(F.col("review_year").isNotNull())
    return dated.groupBy("review_year", "review_month").agg(
        M.rows().alias("total_reviews"),
        approx_distinct("asin_unified").alias("unique_products"),
    )


def approx_reviewers_by_year(reviews: DataFrame) -> DataFrame:
    staged = calendar_features(reviews.select("user_id", "timestamp"))
    return staged.groupBy("review_year").agg(
        M.rows().alias("reviews"),
        approx_distinct("user_id").alias("reviewers"),
    )


def verified_values_profile(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("verified_purchase").agg(M.rows().alias("rows")).select(
        "verified_purchase", "rows", S.verified_flag("verified_purchase").alias("verified_flag")
    )


def top_reviews_per_product(silver_view: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most helpful reviews of each product, by helpful votes then rating."""
    order = [
        F.col("helpful_vote").desc_nulls_last(),
        F.col("rating").desc_nulls_last(),
        F.col("event_ts").desc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("text").asc_nulls_last(),
    ]
    ranked = top_n_per_group(silver_view, ["parent_asin"], order, n)
    return ranked.select("parent_asin", "rk", "helpful_vote", "rating", "title", F.col("text").alias("review_text"), "event_ts")


# Reference SQL (DuckDB) over the raw tables.

_RID = SQ.review_id_sql()
_BLANK = "regexp_full_match(coalesce({c}, ''), '[ \\t\\n\\r\\f\\v]*')"

DUPLICATE_PRODUCT_KEYS_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM product_meta GROUP BY ALL)
SELECT parent_asin, CAST(sum(copies) AS BIGINT) AS meta_rows, count(*) AS versions
FROM v GROUP BY parent_asin HAVING sum(copies) > 1
"""

UNMATCHED_REVIEWS_BY_YEAR_SQL = """
WITH keys AS (SELECT DISTINCT parent_asin AS k FROM product_meta),
r AS (
    SELECT CAST(year(epoch_ms("timestamp")) AS INTEGER) AS review_year, parent_asin,
           CASE WHEN parent_asin IS NULL OR parent_asin = '' THEN asin ELSE parent_asin END AS asin_unified
    FROM reviews
)
SELECT review_year,
       CASE WHEN keys.k IS NULL THEN 'unmatched'
            WHEN parent_asin IS NULL OR parent_asin = '' THEN 'asin' ELSE 'parent_asin' END AS match_type,
       count(*) AS reviews
FROM r LEFT JOIN keys ON r.asin_unified = keys.k
GROUP BY 1, 2
"""

VERIFIED_VALUES_PROFILE_SQL = f"""
SELECT verified_purchase, count(*) AS rows, {SQ.verified_flag_sql("verified_purchase")} AS verified_flag
FROM reviews GROUP BY verified_purchase
"""

VALIDATE_REVIEWS_SQL = f"""
WITH r AS (SELECT *, {_RID} AS review_id, coalesce(rating, overall) AS first_rating,
                  timezone('UTC', landed_at) AS landed_utc FROM reviews)
SELECT review_id, landed_utc AS landed_at, 'missing_product_key' AS reason FROM r
WHERE {_BLANK.format(c="parent_asin")} AND {_BLANK.format(c="asin")}
UNION ALL
SELECT review_id, landed_utc, 'bad_rating' FROM r
WHERE first_rating IS NOT NULL AND (isnan(first_rating) OR first_rating < 1 OR first_rating > 5)
UNION ALL
SELECT review_id, landed_utc, 'missing_time' FROM r WHERE "timestamp" IS NULL
UNION ALL
SELECT review_id, landed_utc, 'time_out_of_range' FROM r
WHERE "timestamp" < {EARLIEST_REVIEW_MS} OR "timestamp" > epoch_ms(landed_at)
"""

TOP_REVIEWS_PER_PRODUCT_SQL = SQ.SILVER_CTE + """
SELECT parent_asin, CAST(rk AS INTEGER) AS rk, helpful_vote, rating, title, review_text, event_ts
FROM (
    SELECT parent_asin, helpful_vote, rating, title, "text" AS review_text, event_ts,
           row_number() OVER (PARTITION BY parent_asin ORDER BY helpful_vote DESC NULLS LAST, rating DESC NULLS LAST,
               event_ts DESC NULLS LAST, title ASC NULLS LAST, "text" ASC NULLS LAST) AS rk
    FROM sv
) WHERE rk <= 5
"""


def _freshness_sql() -> str:
    from revlake.operators.dashboards import DASHBOARD_NAMES

    dated = "review_year IS NOT NULL"
    rows = {v: dated + (" AND rtrim(asin_unified) <> ''" if v == IDENTIFIED_VIEW else "") for v in DASHBOARD_NAMES}
    return "\nUNION ALL\n".join(
        f"""SELECT 'v_{view}' AS view, max(review_date) AS latest_review_date, max(processed_timestamp) AS last_processed,
       max({{'t': processed_timestamp, 'b': processing_batch_id}}).b AS last_batch_id,
       CAST((SELECT max(review_date) FROM review_facts) - max(review_date) AS INTEGER) AS days_behind
FROM review_facts WHERE {condition}"""
        for view, condition in rows.items()
    )


DASHBOARD_FRESHNESS_SQL = _freshness_sql()
