"""Jobs that keep stored tables current without building them anew.

Each job works on the tables under one root.  It writes new loads first and
publishes all of them in one step last (``sources.loads``), so a run that stops
leaves the tables as they were, and running it again changes nothing further.
One run at a time holds the root's lease.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from revlake.functions import scalars as S
from revlake.functions import text as TX
from revlake.operators import enrich as E
from revlake.operators import marts as MT
from revlake.operators import sentiment as SE
from revlake.operators.silver import ROW_KEY, clean_reviews, drop_repeat_reviews, one_row_per_key, silver_view
from revlake.session import configure
from revlake.sources import schemas
from revlake.sources.loads import LOAD, LoadTable, in_years, published_tables
from revlake.sources.versions import RunLease, current_folders, new_folder

KEYS = [StructField(k, LongType()) for k in ROW_KEY]
# Changed words that a new lexicon may have; more call for a full rebuild.
MAX_CHANGED_WORDS = 100_000


def _new_reviews(spark: SparkSession, landing: DataFrame, table: LoadTable) -> DataFrame:
    """Distinct landed reviews with their ``ROW_KEY`` that ``table`` doesn't hold.

    Equal reviews have equal times, so only the landing's years are looked up.
    """
    arrived = drop_repeat_reviews(landing)
    year = F.year(S.epoch_millis_to_ntz("timestamp"))
    years = {r[0] for r in landing.select(year).distinct().collect()} & table.years
    return arrived.join(table.read(spark, years).select(*ROW_KEY), list(ROW_KEY), "left_anti") if years else arrived


# The enriched fact.

def fact_table(root: str) -> LoadTable:
    """The Gold fact with the key of each raw review, by which later landings are told apart."""
    return LoadTable(root.rstrip("/"), "gold_fact", StructType([*schemas.GOLD_FACT.fields, *KEYS]))


def stored_fact(spark: SparkSession, root: str) -> DataFrame:
    """The 72 declared columns of the current Gold fact."""
    (fact,) = published_tables(spark, fact_table(root))
    return fact.read(spark).select(*schemas.GOLD_FACT.fieldNames())


def _changed_words(spark: SparkSession, root: str, lexicon: DataFrame) -> DataFrame | None:
    """Tokens whose lexicon row differs from the one the fact was scored with; None for a new fact."""
    folder = current_folders(spark, root).get("lexicon")
    if folder is None:
        return None
    columns = schemas.LEXICON.fieldNames()
    old, new = spark.read.schema(schemas.LEXICON).parquet(folder).select(*columns), lexicon.select(*columns)
    return old.subtract(new).unionByName(new.subtract(old)).select(F.lower("token").alias("token")).distinct()


def _kept_lexicon(root: str, lexicon: DataFrame) -> dict[str, str]:
    folder = new_folder(root, "lexicon")
    lexicon.select(*schemas.LEXICON.fieldNames()).coalesce(1).write.parquet(folder)
    return {"lexicon": folder}


def load_gold_fact(
    spark: SparkSession, root: str, landing: DataFrame, meta: DataFrame, lexicon: DataFrame, run: E.RunInfo, owner: str | None = None
) -> None:
    """Add the landed reviews that the Gold fact doesn't hold yet, stamped with ``run``.

    Reviews are repeats if they agree in all but ``landed_at``.  Each review is
    enriched and scored once; rows of earlier runs keep their files.  Fails if
    the fact was scored with another lexicon (see ``rescore_gold_fact``).
    """
    configure(spark)
    root = root.rstrip("/")
    with RunLease(spark, root, owner) as lease:
        changed = _changed_words(spark, root, lexicon)
        if changed is not None and not changed.isEmpty():
            raise ValueError("the fact was scored with another lexicon; rescore it first")
        (fact,) = published_tables(spark, fact_table(root))
        new = E.gold_fact(_new_reviews(spark, landing, fact), meta, lexicon, run, keep=ROW_KEY, spread=True)
        grown = fact.appended(*fact.write(new, spread=False))
        lease.publish(grown.state() | (_kept_lexicon(root, lexicon) if changed is None else {}))


def fact_rows_by_run(fact: DataFrame) -> DataFrame:
    """Rows and mean ensemble score of the fact per run and review year."""
    return fact.groupBy("processing_batch_id", "review_year").agg(
        F.count("*").alias("rows"), F.avg("ensemble_score").alias("avg_ensemble_score")
    )


def rescore_gold_fact(spark: SparkSession, root: str, lexicon: DataFrame, run: E.RunInfo, owner: str | None = None) -> None:
    """Bring the fact's sentiment in line with a changed lexicon.

    Only reviews that hold a word whose lexicon row was added, removed or
    changed are scored anew and stamped with ``run``; all others keep their
    values.  Years without such a review keep their files.
    """
    configure(spark)
    root = root.rstrip("/")
    with RunLease(spark, root, owner) as lease:
        changed = _changed_words(spark, root, lexicon)
        words = [] if changed is None else [r.token for r in changed.limit(MAX_CHANGED_WORDS + 1).collect()]
        if len(words) > MAX_CHANGED_WORDS:
            raise ValueError(f"more than {MAX_CHANGED_WORDS} words changed; build the fact anew")
        if not words:
            return
        (fact,) = published_tables(spark, fact_table(root))
        tokens = F.transform(TX.tokens(F.col("review_text")), F.lower)
        touched = F.coalesce(F.arrays_overlap(tokens, F.lit(words)), F.lit(False))
        years = {r[0] for r in fact.read(spark).where(touched).select("review_year").distinct().collect()}
        rows = fact.read(spark, years)
        scored = E.sentiment_features(rows.where(touched).drop(*SE.SCORE_COLUMNS, *SE.ENSEMBLE_COLUMNS), lexicon, text="review_text")
        rescored = E.stamp_lineage(E.rating_alignment(scored), run)
        load = fact.write(rows.where(~touched).unionByName(rescored.select(*rows.columns)), spread=False)
        lease.publish(fact.without(years).appended(*load).state() | _kept_lexicon(root, lexicon))


# The marts.

MART_SCHEMAS = {
    "year_summary": "year int, reviews_cnt long, avg_rating double, positive_pct double, negative_pct double, pct_verified double",
    "brand_year": "year int, brand string, reviews_cnt long, avg_rating double, pct_verified double",
    "category_year": "year int, category string, reviews_cnt long, avg_rating double, pct_verified double",
    "month_trend": "year int, month int, reviews_cnt long, avg_rating double, pct_verified double",
    "price_rating": "year int, price_band string, reviews_cnt long, avg_rating double, pct_verified double",
    "product_year": "year int, parent_asin string, product_title string, reviews_cnt long, avg_rating double, avg_price double, pct_verified double",
    "top_reviews": "year int, parent_asin string, product_title string, rating double, helpful_vote int, title string, review_text string, "
    "verified_purchase string, event_ts timestamp_ntz, rk int",
}
PRODUCT_COLUMNS = ["title", "main_category", "price", "details", "rating_number", "rating_count"]


def silver_table(root: str) -> LoadTable:
    return LoadTable(root.rstrip("/"), "silver", StructType([*schemas.SILVER.fields, *KEYS]))


def mart_table(root: str, name: str) -> LoadTable:
    return LoadTable(root.rstrip("/"), f"mart_{name}", StructType.fromDDL(MART_SCHEMAS[name]), "year")


def stored_marts(spark: SparkSession, root: str, names: tuple[str, ...] = MT.MART_NAMES) -> dict[str, DataFrame]:
    """The current marts, all as of the same refresh."""
    tables = published_tables(spark, *[mart_table(root, n) for n in names])
    return {n: t.read(spark) for n, t in zip(names, tables)}


def _known_products(spark: SparkSession, root: str, meta: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """One metadata row per product: the row it had before, or that of ``meta`` for new products."""
    chosen = one_row_per_key(meta, "parent_asin", PRODUCT_COLUMNS)
    folder = current_folders(spark, root).get("products")
    if folder is not None:
        known = spark.read.schema(chosen.schema).parquet(folder)
        fresh = chosen.join(known.select("parent_asin"), "parent_asin", "left_anti")
        if fresh.isEmpty():
            return known, {}
        chosen = known.unionByName(fresh)
    folder = new_folder(root, "products")
    chosen.write.parquet(folder)
    return spark.read.schema(chosen.schema).parquet(folder), {"products": folder}


def publish_mart_views(spark: SparkSession, tables: dict[str, LoadTable], database: str) -> None:
    """Point the stored views ``database.gold_<mart>`` to the marts' current loads."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, table in tables.items():
        rows = [
            f"(`{LOAD}` = '{load}' AND (CAST(year AS INT) IN ({', '.join(str(y) for y in years if y is not None) or 'NULL'})"
            f"{' OR year IS NULL' if None in years else ''}))"
            for load, years in table.loads
        ]
        columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in table.schema.fields)
        if rows:
            spark.sql(f"CREATE OR REPLACE VIEW {database}.gold_{name} AS SELECT {columns} FROM parquet.`{table.path}` WHERE {' OR '.join(rows)}")


def refresh_gold_marts(
    spark: SparkSession, root: str, landing: DataFrame, meta: DataFrame, names: tuple[str, ...] = MT.MART_NAMES,
    database: str | None = None, owner: str | None = None,
) -> set[int | None]:
    """Take a landing into Silver and compute the marts anew for the years it touches.

    A year is touched if the landing holds a review of it that Silver lacks; a
    new root takes the landing as its first.  Other years keep their files, and
    known products the metadata row they had.  Silver and all marts switch in
    one step; then the views ``database.gold_<mart>`` follow, if asked for.
    Returns the touched years.
    """
    configure(spark)
    root = root.rstrip("/")
    with RunLease(spark, root, owner) as lease:
        silver, *marts = published_tables(spark, silver_table(root), *[mart_table(root, n) for n in names])
        products, kept = _known_products(spark, root, meta)
        load, years = silver.write(clean_reviews(_new_reviews(spark, landing, silver), products, keep=ROW_KEY))
        silver, touched = silver.appended(load, years), set(years)
        if touched:
            fresh = MT.build_marts(silver_view(silver.read(spark, touched)))
            marts = [m.without(touched).appended(*m.write(fresh[n])) for n, m in zip(names, marts)]
            lease.publish(reduce(dict.__or__, [t.state() for t in marts], silver.state() | kept))
        if database:
            publish_mart_views(spark, dict(zip(names, marts)), database)
    return touched


def mart_rows_by_year(spark: SparkSession, root: str, touched: set[int | None]) -> DataFrame:
    """Rows of each mart per year, and whether the last refresh computed that year anew."""
    counts = [
        mart.groupBy("year").agg(F.count("*").alias("rows")).select(F.lit(name).alias("mart"), "year", "rows")
        for name, mart in stored_marts(spark, root).items()
    ]
    return reduce(DataFrame.unionByName, counts).withColumn("refreshed", in_years("year", touched))
