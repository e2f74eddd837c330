"""Repairs of raw reviews whose product key or time was written in another form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.functions import scalars as S

# Epoch milliseconds of 1996-01-01 UTC; earlier times can't be reviews.
EARLIEST = 820454400000


def repaired_reviews(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Every review, with ``key_repaired``, ``time_repaired`` and its ``review_id`` before the repair.

    A product key without metadata takes the only key that equals it but for
    case and edge white space.  A time that makes sense only in seconds becomes
    milliseconds.  Repairing the result again changes nothing.
    """
    plain = lambda c: F.lower(S.strip_edges(c))
    # The spellings of a key are few.
    known = meta.where(~S.blank("parent_asin")).groupBy(plain("parent_asin").alias("_plain")).agg(F.collect_set("parent_asin").alias("_keys"))
    wrong_key = (F.size("_keys") == 1) & ~F.array_contains("_keys", F.col("parent_asin"))
    millis = F.when(F.col("timestamp").between(EARLIEST // 1000, EARLIEST - 1), F.col("timestamp") * 1000)
    seconds = millis <= F.unix_millis("landed_at")
    joined = reviews.withColumn("_plain", F.when(~S.blank("parent_asin"), plain("parent_asin"))).join(known, "_plain", "left")
    return (
        joined.withColumns(
            {
                "review_id": S.review_id("user_id", "parent_asin", "timestamp", "text"),
                "key_repaired": F.coalesce(wrong_key, F.lit(False)),
                "time_repaired": F.coalesce(seconds, F.lit(False)),
            }
        )
        .withColumns(
            {
                "parent_asin": F.when(F.col("key_repaired"), F.col("_keys")[0]).otherwise(F.col("parent_asin")),
                "timestamp": F.when(F.col("time_repaired"), millis).otherwise(F.col("timestamp")),
            }
        )
        .select(*reviews.columns, "review_id", "key_repaired", "time_repaired")
    )


# Reference SQL (DuckDB).

def _repair_sql() -> str:
    from revlake.operators.silver_sql import review_id_sql

    plain = "lower(regexp_replace({}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'))"
    return f"""
WITH known AS (SELECT {plain.format('parent_asin')} AS plain, list(DISTINCT parent_asin) AS keys FROM product_meta GROUP BY 1),
checked AS (
    SELECT r.*, {review_id_sql()} AS review_id, keys,
           coalesce(len(keys) = 1 AND plain <> '' AND keys[1] <> parent_asin, false) AS key_repaired,
           coalesce("timestamp" < {EARLIEST} AND "timestamp" >= {EARLIEST} / 1000 AND "timestamp" * 1000 <= epoch_ms(landed_at), false) AS time_repaired
    FROM reviews r LEFT JOIN known ON plain = {plain.format('parent_asin')}
)
SELECT review_id, CASE WHEN key_repaired THEN keys[1] ELSE parent_asin END AS parent_asin,
       CASE WHEN time_repaired THEN "timestamp" * 1000 ELSE "timestamp" END AS "timestamp", key_repaired, time_repaired
FROM checked WHERE key_repaired OR time_repaired
"""


REPAIR_REVIEWS_SQL = _repair_sql()
