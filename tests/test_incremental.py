"""Stored tables kept current by landings, new lexicons and erasures, against full rebuilds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revlake.operators import enrich as E
from revlake.operators import marts as MT
from revlake.operators.silver import bronze_to_silver, silver_view
from revlake.plans import incremental as IC
from revlake.plans import jobs as J
from revlake.sources import readers, schemas, tables

from conftest import spark_rows

LINEAGE = ["processed_timestamp", "processing_batch_id", "sentiment_model_version", "analysis_date", "data_source",
           "sentiment_analysis_method", "processing_environment", "processing_cluster"]


@pytest.fixture(scope="module")
def raw(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    return tables.reviews(spark, root), tables.product_meta(spark, root), tables.lexicon(spark, root)


def landings(reviews):
    cuts = [F.lit(t).cast("timestamp") for t in ("2022-01-01", "2023-01-01")]
    at = F.col("landed_at")
    return [reviews.where(at < cuts[0]), reviews.where((at >= cuts[0]) & (at < cuts[1])), reviews.where(at >= cuts[1])]


def run(name: str) -> E.RunInfo:
    return E.RunInfo(processing_batch_id=name)


def files(path: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_loads_add_up_to_a_full_build(spark, raw, tmp_dir, monkeypatch):
    reviews, meta, lexicon = raw
    parts = landings(reviews)
    for k, landing in enumerate(parts[:2]):
        IC.load_gold_fact(spark, tmp_dir, landing, meta, lexicon, run(f"run-{k}"))
    before = spark_rows(IC.stored_fact(spark, tmp_dir).select("review_id", *LINEAGE))
    with monkeypatch.context() as stopped:
        stopped.setattr(IC.RunLease, "publish", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            IC.load_gold_fact(spark, tmp_dir, parts[2], meta, lexicon, run("run-2"))
    assert spark_rows(IC.stored_fact(spark, tmp_dir).select("review_id", *LINEAGE)) == before
    for _ in range(2):
        IC.load_gold_fact(spark, tmp_dir, parts[2], meta, lexicon, run("run-2"))
    fact = IC.stored_fact(spark, tmp_dir)
    full = E.gold_fact(bronze_to_silver(reviews, meta), meta, lexicon)
    assert spark_rows(fact.drop(*LINEAGE)) == spark_rows(full.drop(*LINEAGE))
    assert spark_rows(fact.where("processing_batch_id <> 'run-2'").select("review_id", *LINEAGE)) == before
    assert sum(r.rows for r in IC.fact_rows_by_run(fact).collect()) == fact.count()
    with pytest.raises(ValueError, match="another lexicon"):
        IC.load_gold_fact(spark, tmp_dir, parts[2], meta, lexicon.limit(5), run("run-3"))


def test_rescoring_touches_only_reviews_with_changed_words(spark, raw, tmp_dir):
    reviews, meta, lexicon = raw
    old = lexicon.where("role <> 'booster'").withColumn("valence", F.when(F.col("token") == "love", -1.0).otherwise(F.col("valence")))
    changed = {r.token for r in lexicon.subtract(old).collect()}
    IC.load_gold_fact(spark, tmp_dir, reviews, meta, old, run("run-1"))
    for _ in range(2):
        IC.rescore_gold_fact(spark, tmp_dir, lexicon, run("run-2"))
    fact = IC.stored_fact(spark, tmp_dir)
    full = E.gold_fact(bronze_to_silver(reviews, meta), meta, lexicon)
    assert spark_rows(fact.drop(*LINEAGE)) == spark_rows(full.drop(*LINEAGE))
    import re

    for r in fact.select("review_text", "processing_batch_id").collect():
        has = not changed.isdisjoint(re.findall(r"[a-z']+", (r.review_text or "").lower()))
        assert r.processing_batch_id == ("run-2" if has else "run-1")


def test_refreshed_marts_equal_a_full_build_and_leave_other_years(spark, raw, tmp_dir):
    reviews, meta, _ = raw
    # Only reviews of two years land late.
    late = (F.col("landed_at") >= F.lit("2022-06-01").cast("timestamp")) & F.year(F.timestamp_millis("timestamp")).isin(2021, 2022)
    late = F.coalesce(late, F.lit(False))
    IC.refresh_gold_marts(spark, tmp_dir, reviews.where(~late), meta, database="test_refresh")
    stored = files(tmp_dir + "/mart_brand_year")
    touched = IC.refresh_gold_marts(spark, tmp_dir, reviews.where(late), meta, database="test_refresh")
    assert touched == {2021, 2022}
    added = files(tmp_dir + "/mart_brand_year") - stored
    assert added and all("year=2022" in f or "year=2021" in f for f in added)
    # The same landing again, with other metadata: nothing is new, known products keep their row.
    assert IC.refresh_gold_marts(spark, tmp_dir, reviews.where(late), meta.withColumn("title", F.lit("other")), database="test_refresh") == set()
    full = MT.build_marts(silver_view(bronze_to_silver(reviews, meta)))
    for name, mart in IC.stored_marts(spark, tmp_dir).items():
        assert mart.schema.names == full[name].schema.names
        assert spark_rows(mart) == spark_rows(full[name]) == spark_rows(spark.table(f"test_refresh.gold_{name}")), name
    report = IC.mart_rows_by_year(spark, tmp_dir, touched).where("mart = 'year_summary'").collect()
    assert {r.year for r in report if r.refreshed} == touched and all(r.rows == 1 for r in report)


def test_erasure_equals_a_run_without_the_reviewers(spark, raw, data_root, tmp_dir, monkeypatch):
    reviews, meta, lexicon = raw
    root = os.path.join(data_root, "sf0.001")
    args = (tables.table_path(root, "product_meta"), lexicon)
    J.daily_refresh(spark, tables.table_path(root, "reviews"), *args, f"{tmp_dir}/all")
    gone = reviews.where(F.sha2("user_id", 256).rlike("^[0-3]")).select("user_id").distinct()
    with monkeypatch.context() as stopped:
        stopped.setattr(J, "build_gold_marts", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            J.erase_reviewers(spark, f"{tmp_dir}/all", gone)
    first = {r.table: (r.rows_before, r.rows_after) for r in J.erase_reviewers(spark, f"{tmp_dir}/all", gone).collect()}
    again = {r.table: (r.rows_before, r.rows_after) for r in J.erase_reviewers(spark, f"{tmp_dir}/all", gone).collect()}
    assert again == {name: (after, after) for name, (_, after) in first.items()}
    assert first["bronze_reviews"][0] == reviews.count() > first["bronze_reviews"][1]

    reviews.join(gone, "user_id", "left_anti").select(*reviews.columns).write.parquet(f"{tmp_dir}/left")
    J.daily_refresh(spark, f"{tmp_dir}/left", *args, f"{tmp_dir}/some")
    erased, rebuilt = J.daily_tables(spark, f"{tmp_dir}/all"), J.daily_tables(spark, f"{tmp_dir}/some")
    assert erased.keys() == rebuilt.keys()
    for name in rebuilt:
        drop = LINEAGE if name == "gold_fact" else ["images", "videos"]
        one, other = (spark.read.parquet(f[name]).drop(*drop) for f in (erased, rebuilt))
        assert spark_rows(one.select(*other.columns)) == spark_rows(other), name
    # Every file that still holds an erased review lies in a folder listed for removal.
    unused = J.unused_runs(spark, f"{tmp_dir}/all")
    ids = {r.user_id for r in gone.collect()}
    runs = {f.split("/runs/")[1].split("/")[0] for f in files(f"{tmp_dir}/all/runs")}
    kept = runs - {u.rsplit("/", 1)[1] for u in unused}
    assert len(kept) == 1 and len(unused) == 2
    table = spark.read.schema(schemas.RAW_REVIEWS).parquet(f"{tmp_dir}/all/runs/{kept.pop()}/bronze_reviews")
    assert ids.isdisjoint(r.user_id for r in table.select("user_id").collect())
    assert readers.gold_reviews(spark, erased["gold_fact"]).where(F.col("reviewer_id").isin(list(ids))).isEmpty()


def test_a_run_that_lost_its_lease_cannot_publish(spark, tmp_dir):
    with J.RunLease(spark, tmp_dir, "scheduler") as stalled:
        with J.RunLease(spark, tmp_dir, "scheduler"):
            with pytest.raises(RuntimeError, match="took over"):
                stalled.publish({"table": "folder"})
    assert J.daily_tables(spark, tmp_dir) == {}
