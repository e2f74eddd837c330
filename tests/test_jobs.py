"""Jobs that write tables: round trips, refusals, reruns and restarts."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from revlake.operators import dashboards as D
from revlake.operators import marts as MT
from revlake.operators import profiling as PR
from revlake.operators.silver import bronze_to_silver, silver_view
from revlake.plans import incremental as IC
from revlake.plans import jobs as J
from revlake.plans import queries as Q
from revlake.session import configure
from revlake.sources import readers, schemas, tables
from revlake.streaming import silver_stream as ST

from conftest import spark_rows


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_merge_csv_round_trip_on_tables(spark, small, tmp_dir):
    merged = Q.merge_reviews_metadata_csv(spark, small)
    reviews, meta = tables.reviews(spark, small), tables.product_meta(spark, small)
    J.merge_reviews_metadata_csv(spark, reviews, meta, f"{tmp_dir}/csv")
    loaded = J.load_merged_csv(spark, f"{tmp_dir}/csv", f"{tmp_dir}/bronze")
    assert loaded.columns == merged.columns == schemas.MERGED.fieldNames()

    def canon(df):
        return spark_rows(df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                                      if dict(df.dtypes)[c] == "string" else F.col(c) for c in df.columns]))

    assert canon(loaded) == canon(merged)


def test_read_jsonl_fails_fast_and_reads_both_brand_keys(spark, tmp_dir):
    good = {"parent_asin": "P1", "details": '{"Brand": "a", "brand": "b"}', "title": "t"}
    with open(f"{tmp_dir}/ok.jsonl", "w") as fh:
        fh.write(json.dumps(good) + "\n")
    df = readers.read_jsonl(spark, f"{tmp_dir}/ok.jsonl", schemas.RAW_PRODUCT_META)
    assert df.first().details == good["details"]
    with open(f"{tmp_dir}/bad.jsonl", "w") as fh:
        fh.write(json.dumps(good) + "\n{not json\n")
    with pytest.raises(Exception):
        readers.read_jsonl(spark, f"{tmp_dir}/bad.jsonl", schemas.RAW_PRODUCT_META).collect()


def test_ingest_bronze_counts_caps_and_refuses_bad_schema(spark, small, tmp_dir):
    reviews = tables.table_path(small, "reviews")
    meta = tables.table_path(small, "product_meta")
    report = {r.source: (r.rows, r.columns) for r in J.ingest_bronze(spark, reviews, meta, f"{tmp_dir}/b1").collect()}
    assert report == {"reviews": (tables.reviews(spark, small).count(), 14),
                      "product_meta": (tables.product_meta(spark, small).count(), 14)}
    capped = {r.source: r.rows for r in J.ingest_bronze(spark, reviews, meta, f"{tmp_dir}/b2", max_reviews=10).collect()}
    assert capped["reviews"] == 10 and capped["product_meta"] == report["product_meta"][0]
    spark.read.parquet(reviews).withColumn("helpful_vote", F.col("helpful_vote").cast("long")).write.parquet(f"{tmp_dir}/wrong")
    with pytest.raises(ValueError):
        J.ingest_bronze(spark, f"{tmp_dir}/wrong", meta, f"{tmp_dir}/b3")
    assert not os.path.exists(f"{tmp_dir}/b3")


def test_build_gold_marts_refuses_existing_folders(spark, small, tmp_dir):
    silver = Q.silver_rows(spark, small)
    report = {r.mart: r.rows for r in J.build_gold_marts(spark, silver, f"{tmp_dir}/marts", database="test_gold").collect()}
    view = silver_view(silver)
    assert report == {name: df.count() for name, df in MT.build_marts(view).items()}
    assert spark.table("test_gold.gold_year_summary").count() == report["year_summary"]
    before = sorted(os.listdir(f"{tmp_dir}/marts/year_summary"))
    with pytest.raises(J.MartExists):
        J.build_gold_marts(spark, silver, f"{tmp_dir}/marts", database="test_gold")
    assert sorted(os.listdir(f"{tmp_dir}/marts/year_summary")) == before
    again = J.build_gold_marts(spark, silver, f"{tmp_dir}/marts", database="test_gold", overwrite=True)
    assert {r.mart: r.rows for r in again.collect()} == report
    os.makedirs(f"{tmp_dir}/empty/year_summary")
    J.build_gold_marts(spark, silver, f"{tmp_dir}/empty", database="test_gold2")


def _rid(r):
    parts = [r.user_id or "", r.parent_asin or "", "" if r.timestamp is None else str(r.timestamp), r.text or ""]
    return hashlib.sha256("\x1f".join(parts).encode()).hexdigest()


def test_upsert_keeps_latest_version_and_is_idempotent(spark, small, tmp_dir):
    reviews = tables.reviews(spark, small)
    table = J.upsert_reviews(spark, reviews, f"{tmp_dir}/current", batches=3)
    latest = {}
    for r in reviews.collect():
        k = _rid(r)
        if k not in latest or r.landed_at > latest[k]:
            latest[k] = r.landed_at
    got = table.collect()
    assert len(got) == len(latest) == len({r.review_id for r in got})
    assert all(latest[r.review_id] == r.landed_at for r in got)
    before = spark_rows(table)
    J.upsert_batch(spark, f"{tmp_dir}/current", reviews)
    # A run that stopped before it published its buckets changes nothing either.
    reviews.limit(5).write.parquet(f"{tmp_dir}/current/data/stopped/bucket=1")
    assert spark_rows(J.read_upserted(spark, f"{tmp_dir}/current")) == before


@pytest.mark.parametrize("cutoff", ["2015-01-01 00:00:00", "2022-06-01 00:00:00"])
def test_incremental_refresh_equals_full_summary(spark, small, cutoff):
    got = Q.incremental_mart_refresh(spark, small, cutoff)
    assert spark_rows(got) == spark_rows(Q.year_summary(spark, small))


def test_validate_reasons(spark, tmp_dir):
    landed = dt.datetime(2020, 1, 1)
    rows = [
        ("P1", "A1", 5.0, None, 1500000000000, landed),
        ("  ", None, float("nan"), None, None, landed),
        (None, " ", None, 7.0, 800000000000, landed),
        ("P2", None, None, 3.0, 1600000000000, landed),
        ("P3", None, None, None, 1500000000, landed),
    ]
    df = spark.createDataFrame(rows, "parent_asin string, asin string, rating double, overall double, timestamp long, landed_at timestamp")
    df = df.withColumn("user_id", F.lit("u")).withColumn("text", F.lit("t"))
    got = sorted((r.landed_at.year, r.reason) for r in PR.validate_reviews(df).collect())
    reasons = sorted(r.reason for r in PR.validate_reviews(df).collect())
    assert reasons == sorted(["missing_product_key", "bad_rating", "missing_time", "missing_product_key",
                              "bad_rating", "time_out_of_range", "time_out_of_range", "time_out_of_range"])
    assert len(got) == 8
    quarantined = J.validate_reviews_job(spark, df, f"{tmp_dir}/q", f"{tmp_dir}/p")
    assert quarantined.count() == 8
    assert spark.read.parquet(f"{tmp_dir}/p").count() + spark.read.parquet(f"{tmp_dir}/q").count() == df.count()


def test_stream_matches_batch_and_restarts_without_repeats(spark, small, tmp_dir):
    reviews = tables.reviews(spark, small)
    meta = tables.product_meta(spark, small)
    batches = J.landed_batches(reviews, 3)
    land = f"{tmp_dir}/landing"
    for b in batches[:2]:
        b.write.mode("append").parquet(land)
    ST.stream_reviews_to_silver(spark, land, meta, f"{tmp_dir}/silver", f"{tmp_dir}/ckpt")
    batches[2].write.mode("append").parquet(land)
    reviews.limit(50).write.mode("append").parquet(land)
    silver = ST.stream_reviews_to_silver(spark, land, meta, f"{tmp_dir}/silver", f"{tmp_dir}/ckpt")
    assert spark_rows(silver) == spark_rows(bronze_to_silver(reviews, meta))
    summary = ST.stream_year_summary(spark, land, meta, f"{tmp_dir}/summary", f"{tmp_dir}/ckpt2")
    assert spark_rows(summary) == spark_rows(MT.year_summary(silver_view(bronze_to_silver(reviews, meta))))


def test_daily_refresh_reruns_to_same_counts(spark, small, tmp_dir):
    lexicon = tables.lexicon(spark, small)
    args = (spark, tables.table_path(small, "reviews"), tables.table_path(small, "product_meta"), lexicon, f"{tmp_dir}/run")
    first = {r.table: r.rows for r in J.daily_refresh(*args).collect()}
    silver_rows = Q.silver_rows(spark, small).count()
    assert first["silver"] == first["gold_fact"] == silver_rows
    assert first["bronze_reviews"] == tables.reviews(spark, small).count()
    assert len(first) == 11
    second = {r.table: r.rows for r in J.daily_refresh(*args).collect()}
    assert second == first
    with J.RunLease(spark, f"{tmp_dir}/run", "scheduler"):
        with pytest.raises(RuntimeError):
            J.daily_refresh(*args)


def test_stopped_daily_run_leaves_old_tables_and_its_lease_expires(spark, small, tmp_dir, monkeypatch):
    args = (spark, tables.table_path(small, "reviews"), tables.table_path(small, "product_meta"), tables.lexicon(spark, small), tmp_dir)
    J.daily_refresh(*args)
    before = J.daily_tables(spark, tmp_dir)
    with monkeypatch.context() as broken:
        broken.setattr(J, "build_gold_marts", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            J.daily_refresh(*args, retries=0)
    assert J.daily_tables(spark, tmp_dir) == before
    stopped = J.RunLease(spark, tmp_dir, "stopped", beat=0.2)
    stopped.__enter__()
    stopped._over.set()  # its process is gone
    time.sleep(2.5)
    with J.RunLease(spark, tmp_dir, "next", beat=0.2):
        pass


def test_incremental_refresh_keeps_reviews_that_differ_only_in_dropped_columns(spark, tmp_dir):
    # Made-up reviews: alike but for images or an invalid rating, on both sides of the cutoff.
    def review(images, rating):
        return ("P1", "A1", "U1", rating, None, "t", "x", images, 1, None, None, "true", 1500000000000, dt.datetime(2020, 1, 1))

    rows = lambda *r: spark.createDataFrame(list(r), schemas.RAW_REVIEWS)
    old = rows(review("[]", 5.0), review("[1]", 5.0), review("[]", 6.0))
    new = rows(review("[2]", 5.0), review("[]", 7.0), review("[]", 5.0))
    meta = spark.createDataFrame([], schemas.RAW_PRODUCT_META)
    for landing in (old, new):
        IC.refresh_gold_marts(spark, tmp_dir, landing, meta, ("year_summary",))
    got = IC.stored_marts(spark, tmp_dir, ("year_summary",))["year_summary"]
    assert [r.reviews_cnt for r in got.collect()] == [5]


def test_undeclared_json_keys_land(spark, tmp_dir):
    def write(name: str, *rows: dict) -> str:
        with open(f"{tmp_dir}/{name}", "w") as fh:
            fh.writelines(json.dumps(r) + "\n" for r in rows)
        return f"{tmp_dir}/{name}"

    reviews = write("reviews.jsonl", {"user_id": "u1", "rating": 4.0}, {"user_id": "u2", "device": {"os": "x"}, "seller": 7})
    meta = write("meta.jsonl", {"parent_asin": "p1"})
    report = {r.source: r.columns for r in J.ingest_bronze(spark, reviews, meta, f"{tmp_dir}/bronze", fmt="json").collect()}
    width = len(schemas.RAW_REVIEWS.fields)
    assert report == {"reviews": width + 2, "product_meta": len(schemas.RAW_PRODUCT_META.fields)}
    landed = spark.read.parquet(f"{tmp_dir}/bronze/reviews").select("user_id", "device", "seller")
    assert {tuple(r) for r in landed.collect()} == {("u1", None, None), ("u2", '{"os": "x"}', "7")}
    with pytest.raises(ValueError, match="case only"):
        J.ingest_bronze(spark, write("case.jsonl", {"User_ID": "u3"}), meta, f"{tmp_dir}/none", fmt="json")
    assert not os.path.exists(f"{tmp_dir}/none")


def test_published_dashboards_are_stored_views(spark, small, tmp_dir, monkeypatch):
    facts = tables.table_path(small, "review_facts")
    got = {r.view: r.rows for r in J.publish_dashboards(spark, facts, tmp_dir, "test_boards").collect()}
    # Another session has none of this one's temporary views.
    other = configure(spark.newSession())
    assert {t.name for t in other.catalog.listTables("test_boards") if not t.isTemporary} == {*got, "gold_reviews"}
    assert other.table("test_boards.gold_reviews").schema == schemas.GOLD_FACT
    for name, view in D.build_dashboards(Q.gold(spark, small)).items():
        published = other.table(f"test_boards.v_{name}")
        assert published.dtypes == view.dtypes
        assert spark_rows(published) == spark_rows(view), name
        assert got[f"v_{name}"] == published.count()
    assert len(got) == 7

    # A smoke query that fails leaves the views as they were.
    monkeypatch.setitem(J.SMOKE_QUERIES, "top_trends", lambda views, fact: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        J.publish_dashboards(spark, no_facts(spark, tmp_dir), tmp_dir, "test_boards")
    assert other.table("test_boards.v_executive_dashboard").count() == got["v_executive_dashboard"]


def no_facts(spark, folder: str) -> str:
    spark.createDataFrame([], schemas.GOLD_FACT).write.parquet(f"{folder}/no-facts")
    return f"{folder}/no-facts"


def test_gold_fact_has_declared_schema(spark, small):
    fact = Q.silver_to_gold(spark, small)
    assert fact.schema == schemas.GOLD_FACT
    assert fact.count() == Q.silver_rows(spark, small).count()


def test_product_dimension_and_duplicates(spark, data_root):
    root = os.path.join(data_root, "odd")
    meta = tables.product_meta(spark, root).collect()
    counts, versions = {}, {}
    for m in meta:
        counts[m.parent_asin] = counts.get(m.parent_asin, 0) + 1
        versions.setdefault(m.parent_asin, set()).add(json.dumps(m.asDict(recursive=True), sort_keys=True, default=str))
    dim = {r.parent_asin: r.meta_rows for r in Q.product_dimension(spark, root).collect()}
    assert dim == counts
    dup = {r.parent_asin: (r.meta_rows, r.versions) for r in Q.duplicate_product_keys(spark, root).collect()}
    assert dup == {k: (n, len(versions[k])) for k, n in counts.items() if n > 1}


def test_approximate_counts_are_close_and_exact_when_small(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    approx = {r.review_year: (r.reviews, r.reviewers) for r in Q.approx_reviewers_by_year(spark, root).collect()}
    from revlake.operators.enrich import calendar_features

    staged = calendar_features(tables.reviews(spark, root))
    truth = {r.review_year: (r.n, r.u) for r in staged.groupBy("review_year").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u")).collect()}
    assert tables.reviews(spark, root).count() == sum(v[0] for v in truth.values())
    assert set(approx) == set(truth)
    for year, (n, u) in truth.items():
        assert approx[year][0] == n
        est = approx[year][1]
        assert est == u if u < 100 else abs(est - u) <= 0.05 * u


def test_approximate_products_per_month(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    fact = Q.gold(spark, root).where(F.col("review_year").isNotNull())
    truth = {(r.review_year, r.review_month): (r.n, r.u) for r in fact.groupBy("review_year", "review_month").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("asin_unified").alias("u")).collect()}
    approx = {(r.review_year, r.review_month): (r.total_reviews, r.unique_products)
              for r in Q.approx_unique_products_by_month(spark, root).collect()}
    assert set(approx) == set(truth)
    for key, (n, u) in truth.items():
        assert approx[key][0] == n
        est = approx[key][1]
        assert est == u if u < 100 else abs(est - u) <= 0.05 * u
