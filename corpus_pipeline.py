"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables.  Its result is written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm.decontamination import drop_leaks
from revlake.llm.labelled import fold
from revlake.llm.line_dedup import drop_repeated_lines
from revlake.llm.near_duplicates import drop_near_duplicates
from revlake.llm.packing import pack_pieces, token_pieces
from revlake.llm.quality import drop_low_quality, fit_quality
from revlake.llm.storage import table
from revlake.session import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality ranking rejects."""
    labels = table(spark, folder, "labels").where(fold() != 0)
    return drop_low_quality(docs, fit_quality(docs, labels))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that nearly repeat an earlier one; ``n_chars`` follows the text."""
    cut = drop_repeated_lines(docs).drop("removed_lines")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of 2048, in pieces with their places."""
    return pack_pieces(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
