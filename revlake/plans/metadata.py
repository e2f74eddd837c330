"""Bring the daily tables in line with a new delivery of product metadata."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from revlake.functions import scalars as S
from revlake.operators import enrich as E
from revlake.operators import marts as MT
from revlake.operators.silver import ROW_KEY, clean_reviews, silver_view
from revlake.plans.jobs import broadcast_keys, daily_tables, register_marts, write_partitioned
from revlake.session import configure, stored
from revlake.sources import readers, schemas
from revlake.sources.loads import in_years
from revlake.sources.versions import RunLease

RAW_COLUMNS = [c for c in schemas.RAW_REVIEWS.fieldNames() if c in schemas.SILVER.fieldNames()]


def changed_products(old: DataFrame, new: DataFrame) -> DataFrame:
    """Product keys (``parent_asin``) whose set of distinct metadata rows differs.

    Rows are compared by a 128-bit key of all declared columns, so no details
    or descriptions are shuffled.  Rows without a product key don't count.
    """
    columns = schemas.RAW_PRODUCT_META.fieldNames()
    old, new = (
        m.where("parent_asin is not null").select("parent_asin", *[k.alias(n) for n, k in S.row_key(m.schema, columns).items()]).distinct()
        for m in (old, new)
    )
    keys = ["parent_asin", *ROW_KEY]
    return old.join(new, keys, "left_anti").unionByName(new.join(old, keys, "left_anti")).select("parent_asin").distinct()


def apply_new_metadata(
    spark: SparkSession, root: str, meta: DataFrame, lexicon: DataFrame, run: E.RunInfo, owner: str | None = None
) -> DataFrame:
    """Replace the product metadata behind the daily tables under ``root``.

    Only reviews of products whose metadata changed are joined and enriched
    anew, and stamped with ``run``; all other rows are copied as they are.
    Marts are computed for the years with such reviews and copied for the
    others.  ``lexicon`` is the one the fact was scored with.  Readers turn to
    all new tables in one step, so a run that stops leaves the old ones, and
    running it again completes it.  Metadata equal to the present one changes
    nothing.  Returns the current fact.
    """
    configure(spark)
    base = root.rstrip("/")
    with RunLease(spark, base, owner) as lease:
        before = daily_tables(spark, base)
        old = spark.read.schema(schemas.RAW_PRODUCT_META).parquet(before["bronze_product_meta"])
        changed = broadcast_keys(stored(changed_products(old, meta), "changed-products"))
        after = before
        if not changed.isEmpty():
            folder = f"{base}/runs/{uuid.uuid4().hex}"
            after = before | {name: f"{folder}/{name}" for name in before if name != "bronze_reviews"}
            meta.write.option("compression", "zstd").parquet(after["bronze_product_meta"])
            products = meta.join(changed, "parent_asin", "left_semi")

            silver = readers.silver_table(spark, before["silver"])
            touched = silver.join(changed, "parent_asin", "left_semi")
            years = {r[0] for r in touched.select("review_year").distinct().collect()}
            fresh = clean_reviews(touched.select(*RAW_COLUMNS), products)
            kept = silver.join(changed, "parent_asin", "left_anti").select(*silver.columns)
            write_partitioned(kept.unionByName(fresh.hint("rebalance", "review_year")), after["silver"], "review_year", spread=False)

            # The fact matches by another key than Silver: reviews without a parent key use their own.
            unified = changed.withColumnRenamed("parent_asin", "asin_unified")
            fact = readers.gold_reviews(spark, before["gold_fact"])
            reviews = silver.withColumn("asin_unified", E.unified_key()).join(unified, "asin_unified", "left_semi")
            enriched = E.gold_fact(reviews, products, lexicon, run, spread=True)
            kept = fact.join(unified, "asin_unified", "left_anti").select(*fact.columns)
            write_partitioned(kept.unionByName(enriched), after["gold_fact"], "review_year", spread=False)

            view = silver_view(readers.silver_table(spark, after["silver"]).where(in_years("review_year", years)))
            for name, mart in MT.build_marts(view).items():
                others = spark.read.parquet(before[name]).where(~in_years("year", years))
                others.unionByName(mart).write.parquet(after[name])
            lease.publish({name: path for name, path in after.items() if path != before[name]})
        register_marts(spark, {name: after[name] for name in MT.MART_NAMES}, "gold")
    return readers.gold_reviews(spark, after["gold_fact"])
