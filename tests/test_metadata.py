"""New product metadata applied to the daily tables, against a full rebuild with it."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revlake.operators.enrich import RunInfo
from revlake.plans import jobs as J
from revlake.plans import metadata as MD
from revlake.sources import readers, tables

from conftest import spark_rows

LINEAGE = ["processed_timestamp", "processing_batch_id", "sentiment_model_version", "analysis_date", "data_source",
           "sentiment_analysis_method", "processing_environment", "processing_cluster"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_new_metadata_equals_a_full_rebuild(spark, data_root, tmp_dir, monkeypatch, folder):
    root = os.path.join(data_root, folder)
    reviews, new, lexicon = tables.table_path(root, "reviews"), tables.product_meta(spark, root), tables.lexicon(spark, root)
    digit = F.coalesce(F.sha2("parent_asin", 256).substr(1, 1), F.lit(""))
    # The older delivery is made up: it lacks some products, has one that was withdrawn since, and other prices.
    older = new.where(digit != "0").withColumn("price", F.when(digit == "1", F.lit("1.00")).otherwise(F.col("price")))
    withdrawn = new.where(digit == "2")
    new = new.where(digit != "2")
    older.write.parquet(f"{tmp_dir}/older")
    new.write.parquet(f"{tmp_dir}/new")
    J.daily_refresh(spark, reviews, f"{tmp_dir}/older", lexicon, f"{tmp_dir}/kept", RunInfo(processing_batch_id="first"))
    J.daily_refresh(spark, reviews, f"{tmp_dir}/new", lexicon, f"{tmp_dir}/rebuilt")

    before = J.daily_tables(spark, f"{tmp_dir}/kept")
    apply = lambda name: MD.apply_new_metadata(spark, f"{tmp_dir}/kept", new, lexicon, RunInfo(processing_batch_id=name))
    with monkeypatch.context() as stopped:
        stopped.setattr(MD.RunLease, "publish", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            apply("stopped")
    assert J.daily_tables(spark, f"{tmp_dir}/kept") == before
    fact = apply("second")

    found, rebuilt = J.daily_tables(spark, f"{tmp_dir}/kept"), J.daily_tables(spark, f"{tmp_dir}/rebuilt")
    assert found.keys() == rebuilt.keys()
    assert found["bronze_reviews"] == before["bronze_reviews"]
    for name in rebuilt:
        one, other = (spark.read.parquet(f[name]).drop(*(LINEAGE if name == "gold_fact" else [])) for f in (found, rebuilt))
        assert spark_rows(one.select(*other.columns)) == spark_rows(other), name

    changed = {r[0] for r in withdrawn.unionByName(new.where(digit.isin("0", "1"))).select("parent_asin").collect()}
    stamps = fact.select("asin_unified", "processing_batch_id").distinct().collect()
    assert {r.processing_batch_id for r in stamps} == {"first", "second"}
    assert all(r.asin_unified in changed for r in stamps if r.processing_batch_id == "second")

    # The same delivery once more changes nothing.
    apply("third")
    assert J.daily_tables(spark, f"{tmp_dir}/kept") == found


def test_repeated_metadata_rows_are_no_change(spark, data_root):
    meta = tables.product_meta(spark, os.path.join(data_root, "odd"))
    assert MD.changed_products(meta, meta.unionByName(meta)).isEmpty()
    priced = meta.withColumn("price", F.lit("2.00"))
    differing = meta.where("parent_asin is not null and not price <=> '2.00'").select("parent_asin").distinct()
    assert spark_rows(MD.changed_products(meta, priced)) == spark_rows(differing)
