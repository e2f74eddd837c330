"""Near-duplicate documents by SimHash fingerprints within a few bits.

A document's fingerprint holds, for each of 64 bits, what most of its word
shingles' hashes hold (Charikar 2002; Manku et al. 2007).  Documents link when
their fingerprints differ in at most ``max_bits`` bits.  The comparison is
exact: fingerprints are laid out in tiles by the population counts of their
four 16-bit parts, and numpy compares a pair of tiles by exclusive-or and bit
count only if those counts are within the radius, since every differing bit
changes one part's count by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.components import star_edges
from revlake.operators.graph import connected_components
from revlake.session import stored

HASH_SEED = 42
# Parts of 16 bits whose population counts place a fingerprint; a count takes
# one base-64 digit of the tile number, so small steps never carry over.
PARTS, PART_BITS, DIGIT = 4, 16, 64
ROWS, COLUMNS = 256, 2048


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit number.

    Letters A-Z are lower-cased and words end at ASCII white space.  A text
    with fewer words than ``shingle`` is one shingle; one without words is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        block = hashes[k: k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``print`` (the 64 bits as a signed long) of each document."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        per_batch, "doc_id long, print long"
    )


def _steps(max_bits: int) -> list[int]:
    """Tile number differences within the radius, one of each pair of opposites."""
    reach = range(-max_bits, max_bits + 1)
    near = (d for d in product(reach, repeat=PARTS) if sum(map(abs, d)) <= max_bits)
    return sorted(s for d in near if (s := sum(x * DIGIT**k for k, x in enumerate(d))) > 0)


def close_pairs(a: np.ndarray, b: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints in ``a`` and ``b`` within ``max_bits`` bits, block by block."""
    for i in range(0, len(a), ROWS):
        for j in range(0, len(b), COLUMNS):
            near = np.bitwise_count(a[i: i + ROWS, None] ^ b[None, j: j + COLUMNS]) <= max_bits
            rows, columns = np.nonzero(near)
            if len(rows):
                yield rows + i, columns + j


def _tile_links(max_bits: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["tile", "probe"], kind="stable")
        prints = rows["print"].to_numpy().view(np.uint64)
        nodes, probe = rows["node"].to_numpy(), rows["probe"].to_numpy()
        tiles = rows["tile"].to_numpy()
        cuts = np.flatnonzero(np.diff(tiles)) + 1
        left, right, held = [], [], 0
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(tiles)]):
            home = start + int(np.searchsorted(probe[start:end], 1))
            if home == start or end - start < 2:
                continue
            # Homes meet each other and the probes sent here from nearby tiles.
            for a, b in close_pairs(prints[start:home], prints[start:end], max_bits):
                left.append(nodes[start + a])
                right.append(nodes[start + b])
                held += len(a)
                if held > 1 << 20:
                    kept = star_edges(np.concatenate(left), np.concatenate(right))
                    left, right, held = [kept[0]], [kept[1]], 0
        if not left:
            return pd.DataFrame({"node": [], "low": []}, dtype="int64")
        node, low = star_edges(np.concatenate(left), np.concatenate(right))
        return pd.DataFrame({"node": node, "low": low})

    return links


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked within ``max_bits`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` reachable over links.
    A null or blank text has fingerprint zero and links like any other.  Equal
    fingerprints are compared once, however many documents share them, and a
    crowd of close ones sends on one link each, never all pairs.  Rows without
    ``doc_id`` are kept with the component of their fingerprint.  Other columns
    of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    counts = [F.bit_count(F.shiftrightunsigned("print", PART_BITS * k).bitwiseAND(F.lit(2**PART_BITS - 1))) for k in range(PARTS)]
    tile = sum((c.cast("int") * DIGIT**k for k, c in enumerate(counts)), F.lit(0))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        first.where("node is not null")
        .withColumn("home", tile)
        .withColumn("step", F.explode(F.array(*map(F.lit, [0, *_steps(max_bits)]))))
        .select("print", "node", (F.col("home") + F.col("step")).alias("tile"), (F.col("step") > 0).cast("int").alias("probe"))
    )
    edges = placed.groupBy(F.pmod(F.hash("tile"), F.lit(buckets))).applyInPandas(_tile_links(max_bits), "node long, low long")
    groups = first.join(connected_components(edges), "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the
    smallest ``doc_id``.  Rows that share a ``doc_id`` share its fate; rows
    without one stay."""
    groups = near_duplicate_groups(docs, shingle, max_bits)
    spare = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)
