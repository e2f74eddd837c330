"""The operators as ready queries over a folder of tables: ``fn(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm import decontamination, language_model, line_dedup, near_duplicates, nearest, packing, quality, sharding, shingle_overlap, token_files, toxicity
from revlake.llm.labelled import fold
from revlake.llm.storage import table
from revlake.session import scratch_dir


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the edits between the two."""
    return decontamination.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint over 3-word shingles and its near-duplicate group within 3 bits."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), shingle=3, max_bits=3)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents written as ORC and read back: place, number and checksum."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"))
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def best_embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best inner products for every 50th embedding among all others, in 1/256 steps."""
    vectors = nearest.whole_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", 256)
    return nearest.top_matches(vectors, vectors.where(F.col("id") % 50 == 0), k=5)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, cut by the lines that nearly repeat an earlier one."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents"))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; one fold in five is held out of training."""
    docs = table(spark, folder, "documents")
    return language_model.score_documents(docs, fold() != 1).select(
        "doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document among 8 and, after growth, among 9, by key alone."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sizes = table(spark, folder, "documents").select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    return sharding.assign_shards(sizes, 8)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 tokens."""
    return packing.pack_pieces(packing.token_pieces(table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), checksums=True))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one labelled fold in five is held out of training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scores = quality.quality_scores(docs, quality.fit_quality(docs, labels.where(fold() != 0)))
    return scores.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; one labelled fold in five is held out of training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scores = toxicity.abuse_scores(docs, toxicity.fit_abuse(docs, labels.where(fold() != 0)))
    return scores.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of 4-word shingles and its group of documents that share 85% of them."""
    return shingle_overlap.overlap_groups(table(spark, folder, "documents"), shingle=4, percent=85)
