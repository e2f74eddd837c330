"""Load the project tables from a folder holding one Parquet table per name.

A folder (local or object store) holds ``reviews``, ``product_meta``,
``review_facts`` and ``lexicon`` as ``<name>.parquet``.  Each reader applies
the declared schema, so a file whose columns have other types fails on read
instead of flowing on with a silent cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revlake.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews", schemas.RAW_REVIEWS)


def product_meta(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_meta", schemas.RAW_PRODUCT_META)


def review_facts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_facts", schemas.GOLD_FACT)


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lexicon", schemas.LEXICON)
