"""Jobs that write layer tables, each returning a report DataFrame.

Reports are computed by reading back what was written, so their counts come
from the stored tables.  Paths are arguments; nothing here deletes a path it
did not create in the same run.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revlake.functions import scalars as S
from revlake.operators import dashboards as D
from revlake.operators import marts as MT
from revlake.operators import profiling as PR
from revlake.operators.enrich import RunInfo, gold_fact
from revlake.operators.silver import bronze_to_silver, merge_reviews, silver_view
from revlake.session import configure, stored
from revlake.sources import readers, schemas, sinks
from revlake.sources.versions import RunLease, current_folders, publish_folders

log = logging.getLogger("revlake")

# Upper bound on rows per written file.
MAX_RECORDS_PER_FILE = 5_000_000
# Keys of this number take about 200 MB on each executor.
MAX_BROADCAST_KEYS = 2_000_000


def count_report(spark: SparkSession, label: str, items: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """One row (label, rows) per written table, counted from storage."""
    parts = [
        spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
        for name, path in items.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_partitioned(df: DataFrame, path: str, column: str, mode: str = "overwrite", spread: bool = True) -> None:
    """Write ``df`` partitioned by ``column``.

    A rebalance on ``column`` lets adaptive execution size the write tasks
    from the real data: small values are packed together and a value holding
    most rows (a hot year) is split over several tasks, so files come out
    near the advisory partition size instead of one per task and value.
    Without ``spread`` rows stay in their tasks, for rows that are laid out by
    ``column`` already.
    """
    (
        (df.hint("rebalance", column) if spread else df)
        .write.mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("compression", "zstd")
        .partitionBy(column)
        .parquet(path)
    )


def broadcast_keys(keys: DataFrame) -> DataFrame:
    """``keys`` marked to be sent to every executor, unless they are more than ``MAX_BROADCAST_KEYS``.

    A join with them then leaves the rows of a large table in their tasks.
    """
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


# Bronze.

def ingest_bronze(
    spark: SparkSession,
    reviews_path: str,
    meta_path: str,
    bronze_root: str,
    max_reviews: int | None = None,
    max_meta: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Land both sources in Bronze with their declared schemas, as read.

    Both sources are checked against their schema before anything is written
    (footers for Parquet, a full parse for JSON Lines), so a bad record stops
    the run with nothing written.  A cap keeps at most that many records of
    its own source.
    """
    configure(spark)
    sources = {
        "reviews": (reviews_path, schemas.RAW_REVIEWS, max_reviews),
        "product_meta": (meta_path, schemas.RAW_PRODUCT_META, max_meta),
    }
    frames = {}
    for name, (path, schema, cap) in sources.items():
        df = readers.read_source(spark, path, schema, fmt)
        if fmt == "json":
            df.write.format("noop").mode("overwrite").save()
        frames[name] = df.limit(cap) if cap is not None else df
    outputs = {}
    for name, df in frames.items():
        out = f"{bronze_root.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(out)
        outputs[name] = out
    report = count_report(spark, "source", outputs)
    widths = {name: len(frames[name].columns) for name in frames}
    width = F.when(F.col("source") == "reviews", F.lit(widths["reviews"])).otherwise(F.lit(widths["product_meta"]))
    return report.select("source", "rows", width.cast("int").alias("columns"))


def table_shape(df: DataFrame) -> tuple[int, int]:
    """(rows, columns) of a frame."""
    return df.count(), len(df.columns)


def merge_reviews_metadata_csv(spark: SparkSession, reviews: DataFrame, meta: DataFrame, csv_path: str) -> DataFrame:
    """Join every review to its metadata rows and export the merge as CSV.

    Logs the shape of both inputs and of the merge, counted while it is
    written; fails before writing when either input lacks ``parent_asin``.
    Returns the merged rows, with list and struct columns as JSON text.
    """
    configure(spark)
    merged = merge_reviews(reviews, meta, "parent_asin")
    for label, frame in (("reviews", reviews), ("metadata", meta)):
        log.info("%s: %d rows, %d columns", label, *table_shape(frame))
    written = Observation()
    sinks.write_csv(merged.observe(written, F.count(F.lit(1)).alias("rows")), csv_path)
    log.info("merged: %d rows, %d columns", written.get["rows"], len(merged.columns))
    return sinks.nested_as_json(merged)


def load_merged_csv(spark: SparkSession, csv_path: str, bronze_path: str) -> DataFrame:
    """Read the merged CSV back with declared types and land it as Parquet."""
    configure(spark)
    sinks.read_csv(spark, csv_path, schemas.MERGED).write.mode("overwrite").option("compression", "zstd").parquet(bronze_path)
    return spark.read.schema(schemas.MERGED).parquet(bronze_path)


# Silver and Gold.

def bronze_to_silver_job(spark: SparkSession, reviews: DataFrame, meta: DataFrame, silver_path: str) -> DataFrame:
    """Clean Bronze into Silver, written partitioned by ``review_year``."""
    configure(spark)
    write_partitioned(bronze_to_silver(reviews, meta, whole_rows=True), silver_path, "review_year", spread=False)
    return readers.silver_table(spark, silver_path)


def silver_to_gold_job(spark: SparkSession, silver: DataFrame, meta: DataFrame, lexicon: DataFrame, gold_path: str, run: RunInfo = RunInfo()) -> DataFrame:
    """Build the enriched review fact from Silver and write it partitioned by
    ``review_year``."""
    configure(spark)
    write_partitioned(gold_fact(silver, meta, lexicon, run, spread=True), gold_path, "review_year", spread=False)
    return readers.gold_reviews(spark, gold_path)


def validate_reviews_job(spark: SparkSession, reviews: DataFrame, quarantine_path: str, passed_path: str) -> DataFrame:
    """Quarantine rows that break a rule (all columns plus reasons) and pass
    the rest on unchanged; returns one row per quarantined row and reason."""
    configure(spark)
    checked = PR.review_reasons(reviews)
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(passed_path)
    return PR.reason_rows(spark.read.parquet(quarantine_path))


# Gold marts.

class MartExists(RuntimeError):
    """A mart folder already holds data and overwrite was not asked for."""


def build_gold_marts(
    spark: SparkSession,
    silver: DataFrame,
    marts_root: str,
    database: str | None = "gold",
    overwrite: bool = False,
) -> DataFrame:
    """Write the seven marts, register each as ``database.ext_gold_<mart>``
    and publish ``database.gold_<mart>`` views over them; only write them
    without a database.

    A mart whose folder already holds data is left unchanged unless
    ``overwrite``; the other marts are still written, and the job then raises
    ``MartExists`` naming the refused ones.
    """
    configure(spark)
    view = silver_view(silver)
    root = marts_root.rstrip("/")

    def write(item: tuple[str, DataFrame]) -> tuple[str, str | None]:
        name, frame = item
        path = f"{root}/{name}"
        if not overwrite and sinks.holds_data(spark, path):
            return name, None
        sinks.materialize(frame, path, "overwrite")
        return name, path

    # The marts are independent jobs over the same Silver scan; submitting
    # them together lets the scheduler overlap them.
    with ThreadPoolExecutor(max_workers=len(MT.MART_NAMES)) as pool:
        results = list(pool.map(write, MT.build_marts(view).items()))
    written = {name: path for name, path in results if path is not None}
    refused = [name for name, path in results if path is None]
    if database:
        register_marts(spark, written, database)
    if refused:
        raise MartExists(f"mart folders already hold data: {', '.join(refused)}")
    return count_report(spark, "mart", written)


def register_marts(spark: SparkSession, folders: dict[str, str], database: str) -> None:
    """Register written marts as tables and publish the views over them."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, path in folders.items():
        sinks.register_table(spark, f"{database}.ext_gold_{name}", path)
    sinks.publish_table_views(spark, {f"gold_{n}": f"{database}.ext_gold_{n}" for n in folders}, database)


# Dashboards.

SMOKE_QUERIES = {
    "latest_reviews": lambda v, fact: D.latest_reviews(fact),
    "top_executive": lambda v, fact: D.top_executive(v["executive_dashboard"]),
    "top_products": lambda v, fact: D.top_products(v["product_performance_dashboard"]),
    "top_sentiment": lambda v, fact: D.top_sentiment(v["sentiment_analysis_dashboard"]),
    "top_intensity": lambda v, fact: D.top_intensity(v["sentiment_intensity_dashboard"]),
    "top_trends": lambda v, fact: D.top_trends(v["time_trends_dashboard"]),
}


def publish_dashboards(spark: SparkSession, fact_path: str, views_root: str, database: str = "dashboards", fmt: str = "parquet") -> DataFrame:
    """Compute the seven dashboards and publish them as stored views ``database.v_<name>``.

    ``database.gold_reviews`` is the fact under its 72 declared columns.  Each
    dashboard is computed once, into a new folder under ``views_root``; the
    roll-ups and the six smoke queries read what was written.  The views turn to
    the new folders only after all smoke queries have succeeded, and every
    application on the same catalog can read them.  Returns (view, rows) per view.
    """
    configure(spark)
    folder = f"{views_root.rstrip('/')}/{uuid.uuid4().hex}"

    def store(name: str, view: DataFrame) -> DataFrame:
        sinks.materialize(view, f"{folder}/v_{name}")
        return spark.read.schema(view.schema).parquet(f"{folder}/v_{name}")

    fact = readers.gold_reviews(spark, fact_path, fmt)
    views = D.build_dashboards(fact, store)
    for name, smoke in SMOKE_QUERIES.items():
        rows = smoke(views, fact).collect()
        log.info("%s: %d rows", name, len(rows))
    sinks.publish_file_view(spark, f"{database}.gold_reviews", fact_path, fact.schema, fmt)
    for name, view in views.items():
        sinks.publish_file_view(spark, f"{database}.v_{name}", f"{folder}/v_{name}", view.schema)
    return count_report(spark, "view", {f"v_{name}": f"{folder}/v_{name}" for name in views})


# Review upserts.

UPSERT_BUCKETS = 64
UPSERT_COLUMNS = (
    "review_id", "user_id", "parent_asin", "asin", "rating", "overall", "title", "text",
    "helpful_vote", "helpful_votes", "total_votes", "verified_purchase", "timestamp", "landed_at",
)


def _keyed(deliveries: DataFrame, buckets: int = UPSERT_BUCKETS) -> DataFrame:
    rid = S.review_id("user_id", "parent_asin", "timestamp", "text")
    return _bucketed(deliveries.withColumn("review_id", rid).select(*UPSERT_COLUMNS), buckets)


def _bucketed(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("review_id"), F.lit(buckets)).cast("int"))


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per review_id: the version with the greatest ``landed_at``
    (ties broken by the other columns, so the choice is repeatable)."""
    # Nulls are smallest in a struct, so the greatest one is the row to keep.
    others = [c for c in rows.columns if c not in ("review_id", "landed_at")]
    picked = rows.groupBy("review_id").agg(F.max(F.struct("landed_at", *others)).alias("_r"))
    return picked.select(*[F.col(c) if c == "review_id" else F.col("_r")[c].alias(c) for c in rows.columns])


def read_upserted(spark: SparkSession, table_path: str, buckets: list[int] | None = None) -> DataFrame | None:
    """The current review table, or only some of its hash buckets; None where it has no rows yet."""
    folders = current_folders(spark, table_path)
    paths = [f"{folder}/bucket={b}" for b, folder in folders.items() if buckets is None or int(b) in buckets]
    return spark.read.parquet(*paths).select(*UPSERT_COLUMNS) if paths else None


def upsert_batch(spark: SparkSession, table_path: str, batch: DataFrame, buckets: int = UPSERT_BUCKETS) -> None:
    """Merge one delivery batch into the current table, keyed by review_id.

    The table is laid out by a hash bucket of review_id, and only the buckets
    the batch touches are read, merged and written, once, to a new folder.
    Readers turn to the new buckets when all are complete, so a stop at any
    point loses nothing and reapplying a batch changes nothing.  ``buckets``
    must stay the same for the life of a table.
    """
    keyed = _keyed(batch, buckets)
    touched = [r["bucket"] for r in keyed.select("bucket").distinct().collect()]
    if not touched:
        return
    current = read_upserted(spark, table_path, touched)
    if current is not None:
        keyed = keyed.unionByName(_bucketed(current, buckets))
    folder = f"{table_path.rstrip('/')}/data/{uuid.uuid4().hex}"
    latest_versions(keyed).write.option("compression", "zstd").partitionBy("bucket").parquet(folder)
    publish_folders(spark, table_path, {str(b): folder for b in touched})


def landed_batches(deliveries: DataFrame, batches: int = 4) -> list[DataFrame]:
    """Deliveries split into ``batches`` consecutive ``landed_at`` ranges, in
    landing order (cut at approximate quantiles)."""
    probs = [i / batches for i in range(1, batches)]
    cuts = deliveries.agg(F.percentile_approx(F.unix_micros("landed_at"), probs).alias("q")).first()["q"] or []
    bounds = [None, *sorted(set(cuts)), None]
    us = F.unix_micros("landed_at")
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (us > F.lit(lo))
        if hi is not None:
            cond = cond & (us <= F.lit(hi))
        out.append(deliveries.where(cond))
    return out


def upsert_reviews(
    spark: SparkSession, deliveries: DataFrame, table_path: str, batches: int = 4,
    buckets: int = UPSERT_BUCKETS,
) -> DataFrame:
    """Apply deliveries in landing order, batch by batch; return the table."""
    configure(spark)
    for batch in landed_batches(deliveries, batches):
        upsert_batch(spark, table_path, batch, buckets)
    table = read_upserted(spark, table_path)
    return _keyed(deliveries, buckets).drop("bucket") if table is None else table


# Daily refresh.

@dataclass
class StageResult:
    name: str
    attempts: int
    seconds: float


def run_stage(name: str, fn: Callable[[], object], retries: int = 2) -> StageResult:
    """Run a stage, retrying a failure up to ``retries`` more times."""
    start = time.time()
    for attempt in range(1, retries + 2):
        try:
            fn()
            return StageResult(name, attempt, time.time() - start)
        except Exception:
            log.exception("stage %s failed (attempt %d)", name, attempt)
            if attempt > retries:
                raise
    raise AssertionError("unreachable")


def daily_refresh(
    spark: SparkSession,
    reviews_path: str,
    meta_path: str,
    lexicon: DataFrame,
    root: str,
    run: RunInfo | None = None,
    retries: int = 2,
    owner: str | None = None,
) -> DataFrame:
    """Ingest, Bronze to Silver, Silver to Gold and the marts, in order.

    Each run writes all tables to a folder of its own under ``root`` and, after
    the last stage has succeeded, switches readers to it in one step
    (``daily_tables``).  A stopped run therefore leaves the tables of the run
    before, and a restart begins anew.  One run at a time holds the lease of
    ``root``; ``owner`` names a scheduler whose restart takes over its own
    lease at once.  ``run`` stamps the fact rows, by default with this run's
    time and id.  Returns (table, rows) for every table left behind.
    """
    configure(spark)
    base, run_id = root.rstrip("/"), uuid.uuid4().hex
    root = f"{base}/runs/{run_id}"
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run = run or RunInfo(processed_timestamp=now, processing_batch_id=run_id, analysis_date=now.date())
    paths = {
        "bronze_reviews": f"{root}/bronze/reviews",
        "bronze_product_meta": f"{root}/bronze/product_meta",
        "silver": f"{root}/silver",
        "gold_fact": f"{root}/gold_fact",
    }
    marts_root = f"{root}/marts"
    with RunLease(spark, base, owner) as lease:
        run_stage("ingest_bronze", lambda: ingest_bronze(spark, reviews_path, meta_path, f"{root}/bronze"), retries)
        bronze_reviews = lambda: spark.read.schema(schemas.RAW_REVIEWS).parquet(paths["bronze_reviews"])
        bronze_meta = lambda: spark.read.schema(schemas.RAW_PRODUCT_META).parquet(paths["bronze_product_meta"])
        run_stage("bronze_to_silver", lambda: bronze_to_silver_job(spark, bronze_reviews(), bronze_meta(), paths["silver"]), retries)
        run_stage(
            "silver_to_gold",
            lambda: silver_to_gold_job(spark, readers.silver_table(spark, paths["silver"]), bronze_meta(), lexicon, paths["gold_fact"], run),
            retries,
        )
        run_stage(
            "build_gold_marts",
            lambda: build_gold_marts(spark, readers.silver_table(spark, paths["silver"]), marts_root, None, overwrite=True),
            retries,
        )
        marts = {name: f"{marts_root}/{name}" for name in MT.MART_NAMES}
        lease.publish(paths | marts)
        # Only complete runs reach the views.
        run_stage("register_marts", lambda: register_marts(spark, marts, "gold"), retries)
    return count_report(spark, "table", daily_tables(spark, base))


def daily_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each table of the last complete daily run."""
    return current_folders(spark, root.rstrip("/"))


def erase_reviewers(spark: SparkSession, root: str, reviewers: DataFrame, owner: str | None = None) -> DataFrame:
    """Erase every review of the listed reviewers (``user_id``) from the daily tables.

    Bronze, Silver and the Gold fact are written without them and the marts are
    built from what is left, all in a new run folder that readers turn to in one
    step.  After a stop, running it again completes the erasure.  Ids are
    compared exactly; reviews without one stay.  The folders of earlier runs
    still hold the erased reviews until whoever keeps the storage removes them;
    ``unused_runs`` lists them.  Returns the rows of each table before and after.
    """
    configure(spark)
    base = root.rstrip("/")
    listed = stored(reviewers.select("user_id").where("user_id is not null").distinct(), "erased-reviewers")
    listed = broadcast_keys(listed)
    with RunLease(spark, base, owner) as lease:
        before = daily_tables(spark, base)
        bronze = spark.read.schema(schemas.RAW_REVIEWS).parquet(before["bronze_reviews"])
        after = before
        if not bronze.join(listed, "user_id", "left_semi").isEmpty():
            run = f"{base}/runs/{uuid.uuid4().hex}"
            after = {name: f"{run}/{name}" for name in before}
            columns = bronze.columns
            compressed = lambda df: df.write.option("compression", "zstd")
            compressed(bronze.join(listed, "user_id", "left_anti").select(*columns)).parquet(after["bronze_reviews"])
            compressed(spark.read.parquet(before["bronze_product_meta"])).parquet(after["bronze_product_meta"])
            silver = readers.silver_table(spark, before["silver"]).join(listed, "user_id", "left_anti")
            write_partitioned(silver.select(*schemas.SILVER.fieldNames()), after["silver"], "review_year", spread=False)
            fact = readers.gold_reviews(spark, before["gold_fact"])
            fact = fact.join(listed, fact["reviewer_id"] == listed["user_id"], "left_anti")
            write_partitioned(fact, after["gold_fact"], "review_year", spread=False)
            build_gold_marts(spark, readers.silver_table(spark, after["silver"]), run, None, overwrite=True)
            lease.publish(after)
        register_marts(spark, {name: after[name] for name in MT.MART_NAMES}, "gold")
    names = ["bronze_reviews", "silver", "gold_fact"]
    old, new = (count_report(spark, "table", {n: folders[n] for n in names}) for folders in (before, after))
    return old.withColumnRenamed("rows", "rows_before").join(new.withColumnRenamed("rows", "rows_after"), "table")


def unused_runs(spark: SparkSession, root: str) -> list[str]:
    """Run folders under ``root`` that no daily table uses: earlier runs and stopped ones."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/runs")
    runs = [f.getPath().getName() for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    used = set(daily_tables(spark, root).values())
    return [f"{path}/{r}" for r in sorted(runs) if not any(f"/runs/{r}/" in folder for folder in used)]


# Reference SQL (DuckDB) of the job reports and the upsert result.

def _count(name_col: str, name: str, sql: str) -> str:
    return f"SELECT '{name}' AS {name_col}, CAST(count(*) AS BIGINT) AS rows FROM ({sql})"


def _mart_counts_sql(label: str) -> list[str]:
    from revlake.operators.silver_sql import SILVER_CTE

    top = SILVER_CTE + "SELECT CAST(sum(least(n, 100)) AS BIGINT) AS n FROM (SELECT count(*) AS n FROM sv GROUP BY review_year)"
    parts = [
        _count(label, "year_summary", MT.YEAR_SUMMARY_SQL),
        _count(label, "brand_year", MT.BRAND_YEAR_SQL),
        _count(label, "category_year", MT.CATEGORY_YEAR_SQL),
        _count(label, "month_trend", MT.MONTH_TREND_SQL),
        _count(label, "price_rating", MT.PRICE_RATING_SQL),
        _count(label, "product_year", MT.PRODUCT_YEAR_SQL),
        f"SELECT 'top_reviews' AS {label}, (SELECT n FROM ({top})) AS rows",
    ]
    return parts


INGEST_BRONZE_SQL = """
SELECT 'reviews' AS source, count(*) AS rows, CAST(14 AS INTEGER) AS columns FROM reviews
UNION ALL
SELECT 'product_meta', count(*), CAST(14 AS INTEGER) FROM product_meta
"""

BUILD_GOLD_MARTS_SQL = "\nUNION ALL\n".join(_mart_counts_sql("mart"))

PUBLISH_DASHBOARDS_SQL = "\nUNION ALL\n".join(
    _count("view", f"v_{name}", sql)
    for name, sql in (
        ("executive_dashboard", D.EXECUTIVE_DASHBOARD_SQL),
        ("product_performance_dashboard", D.PRODUCT_PERFORMANCE_DASHBOARD_SQL),
        ("sentiment_analysis_dashboard", D.SENTIMENT_ANALYSIS_DASHBOARD_SQL),
        ("sentiment_intensity_dashboard", D.SENTIMENT_INTENSITY_DASHBOARD_SQL),
        ("time_trends_dashboard", D.TIME_TRENDS_DASHBOARD_SQL),
        ("historical_recent_dashboard", D.HISTORICAL_RECENT_DASHBOARD_SQL),
        ("covid_impact_dashboard", D.COVID_IMPACT_DASHBOARD_SQL),
    )
)


def _daily_refresh_sql() -> str:
    from revlake.operators.silver_sql import BRONZE_TO_SILVER_SQL

    parts = [
        "SELECT 'bronze_reviews' AS \"table\", count(*) AS rows FROM reviews",
        "SELECT 'bronze_product_meta', count(*) FROM product_meta",
        _count('"table"', "silver", BRONZE_TO_SILVER_SQL),
        _count('"table"', "gold_fact", BRONZE_TO_SILVER_SQL),
        *_mart_counts_sql('"table"'),
    ]
    return "\nUNION ALL\n".join(parts)


DAILY_REFRESH_SQL = _daily_refresh_sql()


def _upsert_sql() -> str:
    from revlake.operators.silver_sql import review_id_sql

    others = [c for c in UPSERT_COLUMNS if c not in ("review_id", "landed_at")]
    quoted = [f'"{c}"' for c in others]
    order = ", ".join(f"{c} IS NOT NULL DESC, {c} DESC" for c in quoted)
    cols = ", ".join(f'"{c}"' for c in UPSERT_COLUMNS if c != "landed_at")
    return f"""
WITH keyed AS (SELECT {review_id_sql()} AS review_id, * FROM reviews),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY landed_at DESC, {order}) AS rn FROM keyed
)
SELECT {cols}, timezone('UTC', landed_at) AS landed_at FROM ranked WHERE rn = 1
"""


UPSERT_REVIEWS_SQL = _upsert_sql()

def _merge_sql(empty_as_null: bool) -> str:
    review_cols = ["parent_asin", "asin", "user_id", "rating", "overall", "title", "text", "images",
                   "helpful_vote", "helpful_votes", "total_votes", "verified_purchase", "timestamp"]
    meta_cols = [
        ("main_category", "m.main_category"), ("product_title", "m.title"), ("average_rating", "m.average_rating"),
        ("rating_number", "m.rating_number"), ("rating_count", "m.rating_count"),
        ("product_features", "to_json(m.features)"), ("product_description", "to_json(m.description)"),
        ("product_price", "m.price"), ("product_images", "to_json(m.images)"), ("product_videos", "to_json(m.videos)"),
        ("product_store", "m.store"), ("product_categories", "to_json(m.categories)"), ("product_details", "m.details"),
    ]
    strings = {f.name for f in schemas.MERGED.fields if f.dataType.simpleString() == "string"}

    def out(name: str, expr: str) -> str:
        if expr.startswith("to_json"):
            return f"CAST({expr} AS VARCHAR) AS \"{name}\""
        if empty_as_null and name in strings:
            return f"NULLIF({expr}, '') AS \"{name}\""
        return f"{expr} AS \"{name}\""

    cols = [out(c, f'r."{c}"') for c in review_cols]
    cols.append("timezone('UTC', r.landed_at) AS landed_at")
    cols += [out(name, expr) for name, expr in meta_cols]
    return f"SELECT {', '.join(cols)}\nFROM reviews r LEFT JOIN product_meta m ON r.parent_asin = m.parent_asin"


MERGE_REVIEWS_METADATA_CSV_SQL = _merge_sql(empty_as_null=False)
# Read back from CSV, an empty string may return as NULL; every one does.
LOAD_MERGED_CSV_SQL = _merge_sql(empty_as_null=True)
