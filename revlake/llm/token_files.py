"""Token ids in ORC files that training jobs can read by stripe or by document.

ORC run-length encodes the integers and keeps row indexes and Bloom filters on
``doc_id``, so a reader can start at any stripe and a lookup of a few documents
skips all others.  Files follow the order of ``doc_id``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm.tokens import encoder

SCHEMA = "doc_id long, part int, first long, n_tokens long, ids array<int>"
END_ID = 1


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write the ids under ``path`` as ORC.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Each document ends with ``end_id``; a null or empty text is that id alone.
    Rows are ``doc_id``, ``part`` and ``first`` (the ids before the document in
    its part, parts following each other in ``doc_id`` order), ``n_tokens`` and
    ``ids``.  Rows without ``doc_id`` come first; rows that repeat one stay
    together, each as its own document.  Other columns are not written.
    """
    end = np.array([end_id], "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            start = 0
            for texts in encoder(tokenizer).encode(batch.column(1)):
                ids = [np.concatenate([x, end]) for x in texts]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(ids)),
                        pa.array(np.full(len(ids), part, np.int32)),
                        pa.array(first + bounds[:-1]),
                        pa.array(sizes),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.concatenate(ids).view(np.int32))),
                    ],
                    ["doc_id", "part", "first", "n_tokens", "ids"],
                )
                first += int(bounds[-1])
                start += len(ids)

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .option("orc.compress", "ZSTD")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``, the number of ids in all documents before."""
    rows = spark.read.schema(SCHEMA).orc(path)
    # One row per written part.
    starts = rows.groupBy("part").agg(F.sum("n_tokens").alias("ids")).selectExpr(
        "part", "sum(ids) over (order by part) - ids as part_start"
    )
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("first")).alias("start"), "n_tokens", "ids"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32``, of the ids as little-endian 32-bit numbers, in place of ``ids``."""
    others = [c for c in tokens.columns if c != "ids"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(len(others))
            values, bounds = np.asarray(ids.values), np.asarray(ids.offsets)
            sums = [zlib.crc32(values[a:b].astype("<i4", copy=False)) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], [*others, "ids_crc32"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "ids")
    return tokens.select(*others, "ids").mapInArrow(digest, f"{schema}, ids_crc32 long")
