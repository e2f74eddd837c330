"""Packing of documents into training sequences by a grouping genetic algorithm.

A grouping genetic algorithm (Falkenauer 1996) treats whole sequences as genes.
A child takes the best-filled sequences of both parents, drops those that hold
a document twice, and best-fits the displaced documents into what is left.
Islands of documents evolve in parallel on Spark.  After each epoch the elite,
the sequences filled almost to the brim, is settled; the documents of all others
migrate together into fewer islands, where they find new partners.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.session import stored
from revlake.llm.tokens import encoder

SEQUENCE = 2048
END_ID = 0
ISLAND = 8192  # pieces that evolve together
POPULATION, GENERATIONS = 4, 6
ELITE_FILL = 0.999  # a sequence this full is settled
# Pieces left in loosely filled sequences that one island can finish.
LAST = 2 * ISLAND

PIECES = "doc_id long, piece int, start long, length long"


def token_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end_id: int = END_ID, checksums: bool = False) -> DataFrame:
    """Token ids of every whole text, closed by ``end_id``, in pieces of at most ``sequence``.

    Only longer documents are cut: the first piece takes the odd rest, all
    others are full.  A null or empty text is one piece with ``end_id`` alone.
    With ``checksums``, ``ids_crc32`` of the ids as little-endian 32-bit numbers
    stands in place of ``ids``, which then never leave the task that made them.
    """
    end = np.array([end_id], "<u4")
    last, kind = ("ids_crc32", "long") if checksums else ("ids", "array<int>")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in encoder(tokenizer).encode(batch.column(1)):
                rows, ids = [], []
                for doc_id, text in zip(batch.column(0).slice(at, len(texts)).to_pylist(), texts):
                    doc = np.concatenate([text, end])
                    ids.append(doc)
                    cuts = [0, *range(len(doc) % sequence or sequence, len(doc) + 1, sequence)] if len(doc) > sequence else [0, len(doc)]
                    rows += [(doc_id, k, a, b - a) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
                at += len(texts)
                doc_ids, piece, begin, length = zip(*rows)
                bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                every = np.concatenate(ids)
                if checksums:
                    held = pa.array([zlib.crc32(every[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())
                else:
                    held = pa.ListArray.from_arrays(pa.array(bounds), pa.array(every.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, pa.int64()), pa.array(piece, pa.int32()), pa.array(begin, pa.int64()),
                        pa.array(length, pa.int64()), held,
                    ],
                    ["doc_id", "piece", "start", "length", last],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, f"{PIECES}, {last} {kind}")


def best_fit(sizes: list[int], items: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Put ``items``, largest first, each into the fullest bin with room, else a new one."""
    room = sorted((capacity - sum(sizes[i] for i in b), k) for k, b in enumerate(bins))
    for item in sorted(items, key=lambda i: -sizes[i]):
        size = sizes[item]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, k = room.pop(at)
        else:
            left, k = capacity, len(bins)
            bins.append([])
        bins[k].append(item)
        if left > size:
            insort(room, (left - size, k))
    return bins


def evolve(sizes: list[int], capacity: int, seed: int) -> list[list[int]]:
    """Bins of item numbers, as few as the island finds; stops once no fewer are possible."""
    items = range(len(sizes))
    fill = lambda b: sum(sizes[i] for i in b)
    cost = lambda bins: (len(bins), -sum(fill(b) ** 2 for b in bins))
    fewest = max(-(-sum(sizes) // capacity), sum(2 * s > capacity for s in sizes))
    best = best_fit(sizes, list(items), [], capacity)
    if len(best) <= fewest:
        return best
    random = np.random.default_rng(seed)

    def shaken(bins: list[list[int]]) -> list[list[int]]:
        """A mutant: a tenth of the sequences and the loosest ones are dissolved."""
        loose = sorted(bins, key=fill)[: max(1, len(bins) // 20)]
        gone = {id(b) for b in loose} | {id(b) for b in bins if random.random() < 0.1}
        return best_fit(sizes, [i for b in bins if id(b) in gone for i in b], [list(b) for b in bins if id(b) not in gone], capacity)

    people = sorted([best, *(shaken(best) for _ in range(POPULATION - 1))], key=cost)
    for _ in range(GENERATIONS):
        if len(people[0]) <= fewest:
            break
        one, other = people[0], people[int(random.integers(1, len(people)))]
        # The well-filled half of one parent goes in whole, then what fits of the other's.
        child, used = [], set()
        for b in [*sorted(one, key=fill)[len(one) // 2:], *sorted(other, key=fill)[len(other) // 4:]]:
            if used.isdisjoint(b):
                child.append(list(b))
                used.update(b)
        child = best_fit(sizes, [i for i in items if i not in used], child, capacity)
        people = sorted([*people, child, shaken(child)], key=cost)[:POPULATION]
    return people[0]


def _island(capacity: int, last: bool):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"]).reset_index(drop=True)
        sizes = rows["length"].tolist()
        sequence, offset, settled = (np.zeros(len(rows), np.int64) for _ in range(3))
        for b in evolve(sizes, capacity, seed=len(rows)):
            at = 0
            full = last or sum(sizes[i] for i in b) >= ELITE_FILL * capacity
            for i in b:
                sequence[i], offset[i], settled[i] = b[0], at, full
                at += sizes[i]
        # A sequence is named after the row number of its first piece.
        return pd.DataFrame({"row": rows["row"], "sequence_id": rows["row"].to_numpy()[sequence], "offset": offset, "settled": settled > 0})

    return pack


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in as few sequences as found.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``sequence``); other
    columns stay, apart from those two names.  Offsets are gapless from 0.
    Repeated rows are packed each on its own.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    # A full piece is a sequence of its own.
    left = numbered.where(F.col("length") < sequence).select("row", "doc_id", "piece", "length")
    placed = numbered.where(F.col("length") >= sequence).select("row", F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    count, epoch = left.count(), 0
    while count:
        last = count <= LAST
        islands = 1 if last else -(-count // ISLAND)
        island = F.pmod(F.xxhash64("row", F.lit(epoch)), F.lit(islands)).alias("island")
        packed = stored(
            left.groupBy(island).applyInPandas(_island(sequence, last), "row long, sequence_id long, offset long, settled boolean"),
            "packed",
        )
        placed = placed.unionByName(packed.where("settled").drop("settled"))
        if last:
            break
        left = left.join(packed.where("not settled").select("row"), "row", "left_semi")
        remaining = left.count()
        if remaining > 0.7 * count:
            placed = placed.unionByName(packed.where("not settled").drop("settled"))
            break
        count, epoch = remaining, epoch + 1
    return numbered.join(placed, "row").select(*pieces.columns, "sequence_id", "offset")

