"""Readers for landed files and typed layer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.sources import schemas


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON Lines with a declared schema; a record that does not parse or fit
    the schema fails the read.  Keys missing from a record read as NULL."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


# Undeclared keys that JSON records may have; more are taken for data used as keys.
MAX_EXTRA_KEYS = 500


def undeclared_keys(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """Top-level keys of JSON Lines that ``schema`` lacks, in order of their names."""
    declared = F.lit(schema.fieldNames())
    keys = spark.read.text(path).select(F.explode(F.array_except(F.json_object_keys("value"), declared)).alias("key")).distinct()
    found = sorted(r.key for r in keys.limit(MAX_EXTRA_KEYS + 1).collect())
    if len(found) > MAX_EXTRA_KEYS:
        raise ValueError(f"{path}: more than {MAX_EXTRA_KEYS} undeclared keys")
    names = [n.lower() for n in [*schema.fieldNames(), *found]]
    clashing = [k for k in found if names.count(k.lower()) > 1]
    if clashing:
        raise ValueError(f"{path}: keys that differ from other columns in case only: {', '.join(clashing)}")
    return found


def read_source(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """A landed source in ``fmt`` (``parquet`` or ``json``) with a declared schema.

    For Parquet the stored column types must equal the declared ones, checked
    from the file footers before any data is read.  Columns beyond the declared
    ones are kept, from JSON as text.
    """
    if fmt == "json":
        extra = [T.StructField(k, T.StringType()) for k in undeclared_keys(spark, path, schema)]
        return read_jsonl(spark, path, T.StructType([*schema.fields, *extra]))
    stored = spark.read.parquet(path).schema
    have = {f.name: f.dataType for f in stored.fields}
    for field in schema.fields:
        if field.name not in have:
            raise ValueError(f"{path}: column {field.name} is missing")
        if have[field.name] != field.dataType:
            raise ValueError(f"{path}: column {field.name} is {have[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    return spark.read.parquet(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet folder or glob with the union of the files' schemas."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in order and type; absent ones are NULL."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def scan_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read stored types, then cast by column name into the declared schema.

    Reading with the declared schema directly would fail on a stored long
    declared as int, so the cast happens after the scan, where Catalyst still
    prunes the unread columns.
    """
    return conform(scan_parquet(spark, path), schema)


def mixed_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver files of any writer and age under ``path``, as Silver rows.

    Columns are found by name; one that a file or every file lacks is NULL.
    """
    return scan_typed(spark, path, schemas.SILVER)


def gold_reviews(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The Gold review fact under its 72 declared columns, unfiltered."""
    return conform(spark.read.format(fmt).load(path), schemas.GOLD_FACT)


def silver_table(spark: SparkSession, path: str) -> DataFrame:
    """A Silver table written by this library (partitioned by
    ``review_year``), read with its declared schema, in Silver order.  Use
    ``scan_typed`` for Silver files of other writers."""
    return spark.read.schema(schemas.SILVER).parquet(path).select(*schemas.SILVER.fieldNames())
