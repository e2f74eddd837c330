"""Physical plans: everything stays in the JVM, filters and columns reach
the scans, top-N limits run before the shuffle."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlake.operators.enrich import gold_fact
from revlake.operators.silver import bronze_to_silver
from revlake.plans import jobs as J
from revlake.plans import queries as Q
from revlake.sources import tables
from revlake.sources.loads import LoadTable

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_top_n_limits_before_shuffle(spark, root):
    assert "WindowGroupLimit" in plan(Q.top_reviews(spark, root))
    assert "WindowGroupLimit" in plan(Q.top_reviews_per_product(spark, root))


def test_single_distinct_count_needs_no_expand(spark, root):
    assert "Expand" not in plan(Q.executive_dashboard(spark, root))


def test_dashboard_scan_pushes_filter_and_prunes_columns(spark, root):
    text = plan(Q.time_trends_dashboard(spark, root))
    assert "PushedFilters: [IsNotNull(review_year)]" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    read = scan.split("ReadSchema: struct<")[1]
    assert "review_text" not in read and "processing_batch_id" not in read


def test_gold_fact_tokenises_once(spark, root):
    spark.conf.set("spark.sql.debug.maxToStringFields", "100000")
    try:
        text = plan(Q.gold_from_raw(spark, root))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert text.count("[\\p{L}']+") == 1


def test_silver_needs_one_shuffle_of_reviews(spark, root):
    text = plan(bronze_to_silver(tables.reviews(spark, root), tables.product_meta(spark, root), whole_rows=True))
    # Apart from that by time only product metadata is shuffled, to one row per product.
    assert text.count("Exchange rangepartitioning") == 1 and text.count("Exchange hashpartitioning") == 1


def test_fact_rows_are_spread_by_year_before_they_are_scored(spark, root):
    raw = [t(spark, root) for t in (tables.reviews, tables.product_meta, tables.lexicon)]
    spark.conf.set("spark.sql.debug.maxToStringFields", "100000")
    try:
        text = plan(gold_fact(*raw, spread=True))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert text.index("[\\p{L}']+") < text.index("REBALANCE")


def test_upserts_shuffle_each_value_once(spark):
    rows = spark.createDataFrame([("r", "t", 1)], "review_id string, text string, landed_at long")
    partial = [line for line in plan(J.latest_versions(rows)).splitlines() if "partial_max" in line]
    assert partial and all(line.split("functions=")[1].count("text#") == 1 for line in partial)


def test_tables_stay_in_place_when_few_keys_are_looked_up(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(spark.range(100).join(J.broadcast_keys(spark.range(3)), "id", "left_anti"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text and "hashpartitioning" not in text


def test_loads_laid_out_by_year_are_written_from_their_tasks(spark, tmp_dir):
    table = LoadTable(tmp_dir, "t", StructType.fromDDL("id long, year int"), "year")
    rows = spark.range(0, 90, 1, 3).withColumn("year", F.lit(2020))
    load, years = table.write(rows, spread=False)
    stored = table.appended(load, years).read(spark)
    assert stored.count() == 90 and len(stored.inputFiles()) == 3
