"""Bounded training samples of labelled documents, shared by the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents per class that a classifier learns from at most.
SAMPLE = 10_000


def fold(doc_id: str = "doc_id") -> Column:
    """One of five folds, by the checksum of the id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, per_class: int = SAMPLE) -> DataFrame:
    """``text`` and ``label`` of up to ``per_class`` documents of each label.

    The choice follows a hash of ``doc_id``, so it is the same in every run.
    Rows with a null id or label are left out.
    """
    known = labels.select("doc_id", F.col(column).cast("int").alias("label")).where("doc_id is not null").distinct()
    order = [F.xxhash64("doc_id"), "doc_id"]
    parts = [known.where(F.col("label") == k).orderBy(*order).limit(per_class) for k in (0, 1)]
    # At most 2 * per_class narrow rows.
    return docs.select("doc_id", "text").join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id").select("text", "label")
