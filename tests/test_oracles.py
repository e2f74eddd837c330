"""Each query that has reference SQL equals DuckDB's result on the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from revlake.operators import silver_sql as SQ
from revlake.plans import queries as Q

from conftest import duck_over, duck_rows, spark_rows


def _roots(base: str) -> list[str]:
    names = ["sf0.001", "sf0.01", "odd"]
    return [os.path.join(base, n) for n in names if os.path.isdir(os.path.join(base, n))]


TOP_REVIEWS_KEYS_SQL = SQ.SILVER_CTE + """
SELECT year, helpful_vote, rating FROM (
    SELECT review_year AS year, helpful_vote, rating,
           row_number() OVER (PARTITION BY review_year ORDER BY helpful_vote DESC NULLS LAST, rating DESC NULLS LAST) AS rk
    FROM sv) WHERE rk <= 100
"""

TOP_PER_PRODUCT_KEYS_SQL = SQ.SILVER_CTE + """
SELECT parent_asin, helpful_vote, rating FROM (
    SELECT parent_asin, helpful_vote, rating,
           row_number() OVER (PARTITION BY parent_asin ORDER BY helpful_vote DESC NULLS LAST, rating DESC NULLS LAST) AS rk
    FROM sv) WHERE rk <= 5
"""


@pytest.mark.parametrize(
    "query,keys,sql",
    [
        (Q.top_reviews, ["year", "helpful_vote", "rating"], TOP_REVIEWS_KEYS_SQL),
        (Q.top_reviews_per_product, ["parent_asin", "helpful_vote", "rating"], TOP_PER_PRODUCT_KEYS_SQL),
    ],
    ids=["top_reviews", "top_reviews_per_product"],
)
def test_top_n_keeps_the_fixed_sort_values(spark, data_root, query, keys, sql):
    for root in _roots(data_root):
        con = duck_over(root)
        df = query(spark, root)
        assert spark_rows(df.select(*keys)) == duck_rows(con, sql), root
        ranks = df.groupBy(keys[0]).agg(F.max("rk").alias("m"), F.count("rk").alias("n")).collect()
        assert all(r.m == r.n for r in ranks)
