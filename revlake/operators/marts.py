"""Gold marts over the Silver view.

Every mart groups the whole view without a filter, so a NULL year (and a
NULL key of any kind) forms its own group.  ``reviews_cnt`` is the row count,
``avg_rating`` the mean of known ratings and ``pct_verified`` the mean of the
0/1 verified flag, a fraction from 0 to 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.functions import buckets as B
from revlake.functions import measures as M
from revlake.functions import scalars as S
from revlake.operators.silver_sql import SILVER_CTE, brand_expr

MART_NAMES = (
    "year_summary",
    "brand_year",
    "category_year",
    "month_trend",
    "price_rating",
    "product_year",
    "top_reviews",
)


def _core():
    return [
        M.rows().alias("reviews_cnt"),
        F.avg("rating").alias("avg_rating"),
        F.avg(F.col("verified_flag").cast("double")).alias("pct_verified"),
    ]


def year_summary(silver_view: DataFrame) -> DataFrame:
    r = F.col("rating")
    return silver_view.groupBy(F.col("review_year").alias("year")).agg(
        M.rows().alias("reviews_cnt"),
        F.avg("rating").alias("avg_rating"),
        M.fraction(r >= 4).alias("positive_pct"),
        M.fraction(r <= 2).alias("negative_pct"),
        F.avg(F.col("verified_flag").cast("double")).alias("pct_verified"),
    )


def brand_year(silver_view: DataFrame) -> DataFrame:
    """Core measures per year and brand from the product details JSON.

    Brand depends only on the details text, so rows are first summed per
    (year, details), and the JSON is parsed once per distinct group instead
    of once per review; the partial sums then combine per brand.
    """
    per_doc = silver_view.groupBy(F.col("review_year").alias("year"), "product_details").agg(
        M.rows().alias("_n"),
        F.sum("rating").alias("_rating_sum"),
        F.count("rating").alias("_rating_n"),
        F.sum("verified_flag").alias("_verified"),
    )
    brand = F.coalesce(S.json_scalar("product_details", "brand"), F.lit("Unknown"))
    agg = per_doc.groupBy("year", brand.alias("brand")).agg(
        F.sum("_n").alias("reviews_cnt"),
        F.sum("_rating_sum").alias("_rs"),
        F.sum("_rating_n").alias("_rn"),
        F.sum("_verified").alias("_v"),
    )
    return agg.select(
        "year",
        "brand",
        "reviews_cnt",
        F.when(F.col("_rn") > 0, F.col("_rs") / F.col("_rn")).alias("avg_rating"),
        (F.col("_v") / F.col("reviews_cnt")).alias("pct_verified"),
    )


def category_year(silver_view: DataFrame) -> DataFrame:
    return silver_view.groupBy(F.col("review_year").alias("year"), F.col("main_category").alias("category")).agg(*_core())


def month_trend(silver_view: DataFrame) -> DataFrame:
    return silver_view.groupBy(F.col("review_year").alias("year"), F.month("event_ts").alias("month")).agg(*_core())


def price_rating(silver_view: DataFrame) -> DataFrame:
    return silver_view.groupBy(
        F.col("review_year").alias("year"), B.price_band("product_price").alias("price_band")
    ).agg(*_core())


def product_year(silver_view: DataFrame) -> DataFrame:
    return silver_view.groupBy(F.col("review_year").alias("year"), "parent_asin", "product_title").agg(
        M.rows().alias("reviews_cnt"),
        F.avg("rating").alias("avg_rating"),
        F.avg("product_price").alias("avg_price"),
        F.avg(F.col("verified_flag").cast("double")).alias("pct_verified"),
    )


# Sub-groups per group in the first ranking level of ``top_n_per_group``.
TOP_N_FAN_IN = 64


def top_n_per_group(df: DataFrame, keys: list[str], order: list, n: int, rank_col: str = "rk", fan_in: int = TOP_N_FAN_IN) -> DataFrame:
    """Rows numbered 1, 2, ... per group by ``order``; those with rank <= n.

    Filtering on ``row_number`` lets Spark keep at most ``n`` rows per group
    inside every task before a shuffle (a window group limit).  That alone
    still sends ``n`` rows from every map task of a big group to one reducer,
    so ranking runs in two levels: first within (group, map partition modulo
    ``fan_in``), which spreads a hot group's candidates over ``fan_in``
    reducers, then within the group over at most ``n * fan_in`` survivors.
    The result is exact: a row among a group's first ``n`` is among the first
    ``n`` of its sub-group.  ``order`` should be a total order for
    repeatable ranks.
    """
    staged = df
    if fan_in and fan_in > 1:
        sub = F.pmod(F.spark_partition_id(), F.lit(fan_in))
        staged = df.withColumn("_sub", sub)
        first = Window.partitionBy(*keys, "_sub").orderBy(*order)
        staged = staged.withColumn("_r1", F.row_number().over(first)).where(F.col("_r1") <= n).drop("_r1", "_sub")
    w = Window.partitionBy(*keys).orderBy(*order)
    return staged.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_reviews(silver_view: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most helpful reviews of each year, by helpful votes then rating."""
    order = [
        F.col("helpful_vote").desc_nulls_last(),
        F.col("rating").desc_nulls_last(),
        F.col("event_ts").desc_nulls_last(),
        F.col("parent_asin").asc_nulls_last(),
        F.col("product_title").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("text").asc_nulls_last(),
        F.col("verified_purchase").asc_nulls_last(),
    ]
    ranked = top_n_per_group(silver_view, ["review_year"], order, n)
    return ranked.select(
        F.col("review_year").alias("year"),
        "parent_asin",
        "product_title",
        "rating",
        "helpful_vote",
        "title",
        F.col("text").alias("review_text"),
        "verified_purchase",
        "event_ts",
        "rk",
    )


def rows_per_year(silver: DataFrame) -> DataFrame:
    """Silver rows per year, ascending with the undated group first."""
    return (
        silver.groupBy("review_year")
        .agg(M.rows().alias("rows_per_year"))
        .orderBy(F.col("review_year").asc_nulls_first())
    )


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows, for a quick look."""
    return df.limit(n)


def build_marts(silver_view: DataFrame) -> dict[str, DataFrame]:
    """The seven marts by name, each a lazy plan over the same view."""
    return {
        "year_summary": year_summary(silver_view),
        "brand_year": brand_year(silver_view),
        "category_year": category_year(silver_view),
        "month_trend": month_trend(silver_view),
        "price_rating": price_rating(silver_view),
        "product_year": product_year(silver_view),
        "top_reviews": top_reviews(silver_view),
    }


# Reference SQL (DuckDB) of the marts over the raw tables.
_CORE_SQL = "count(*) AS reviews_cnt, avg(rating) AS avg_rating, avg(CAST(verified_flag AS DOUBLE)) AS pct_verified"

YEAR_SUMMARY_SQL = SILVER_CTE + """
SELECT review_year AS year, count(*) AS reviews_cnt, avg(rating) AS avg_rating,
       avg(CASE WHEN rating >= 4 THEN 1.0 ELSE 0.0 END) AS positive_pct,
       avg(CASE WHEN rating <= 2 THEN 1.0 ELSE 0.0 END) AS negative_pct,
       avg(CAST(verified_flag AS DOUBLE)) AS pct_verified
FROM sv GROUP BY review_year
"""

BRAND_YEAR_SQL = SILVER_CTE + f"""
SELECT review_year AS year, coalesce({brand_expr('product_details', 'brand')}, 'Unknown') AS brand, {_CORE_SQL}
FROM sv GROUP BY 1, 2
"""

CATEGORY_YEAR_SQL = SILVER_CTE + f"""
SELECT review_year AS year, main_category AS category, {_CORE_SQL}
FROM sv GROUP BY 1, 2
"""

MONTH_TREND_SQL = SILVER_CTE + f"""
SELECT review_year AS year, CAST(month(event_ts) AS INTEGER) AS month, {_CORE_SQL}
FROM sv GROUP BY 1, 2
"""

PRICE_RATING_SQL = SILVER_CTE + f"""
SELECT review_year AS year,
       CASE WHEN product_price IS NULL THEN 'Unknown'
            WHEN product_price < 10 THEN '<$10'
            WHEN product_price < 25 THEN '$10–24.99'
            WHEN product_price < 50 THEN '$25–49.99'
            WHEN product_price < 100 THEN '$50–99.99'
            ELSE '>= $100' END AS price_band,
       {_CORE_SQL}
FROM sv GROUP BY 1, 2
"""

PRODUCT_YEAR_SQL = SILVER_CTE + """
SELECT review_year AS year, parent_asin, product_title, count(*) AS reviews_cnt, avg(rating) AS avg_rating,
       avg(product_price) AS avg_price, avg(CAST(verified_flag AS DOUBLE)) AS pct_verified
FROM sv GROUP BY 1, 2, 3
"""

ROWS_PER_YEAR_SQL = SILVER_CTE + """
SELECT review_year, count(*) AS rows_per_year FROM silver GROUP BY review_year ORDER BY review_year NULLS FIRST
"""

TOP_REVIEWS_SQL = SILVER_CTE + """
SELECT year, parent_asin, product_title, rating, helpful_vote, title, review_text, verified_purchase, event_ts,
       CAST(rk AS INTEGER) AS rk
FROM (
    SELECT review_year AS year, parent_asin, product_title, rating, helpful_vote, title, "text" AS review_text,
           verified_purchase, event_ts,
           row_number() OVER (PARTITION BY review_year ORDER BY helpful_vote DESC NULLS LAST, rating DESC NULLS LAST,
               event_ts DESC NULLS LAST, parent_asin ASC NULLS LAST, product_title ASC NULLS LAST,
               title ASC NULLS LAST, "text" ASC NULLS LAST, verified_purchase ASC NULLS LAST) AS rk
    FROM sv
) WHERE rk <= 100
"""
