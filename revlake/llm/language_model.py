"""Perplexity of documents under a hierarchical Pitman-Yor language model.

Words follow Chinese restaurants (Teh 2006).  Every word seen in training has a
restaurant for the words right after it, and all restaurants share one parent:
a token is a customer in the restaurant of the token before it, and each table
there sends one customer to the parent.  Gibbs sweeps draw anew how many tables
each word has in each restaurant; all are drawn at once from the totals of the
sweep before.  A word that came once after another has one table in any case,
so sweeps only handle repeated word pairs.  Predictions are averaged over the
sweeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.session import stored

BURN_IN, SWEEPS = 1, 3
AVERAGED = range(BURN_IN, SWEEPS)
STRENGTH = 1.0
# Tokens of a block of documents, which is scored in one task.
BLOCK_TOKENS = 1_000_000
# Tokens whose words or word pairs are counted in one task, on average.
BUCKET_TOKENS = 2_000_000
# Up to this many customers a word's tables are drawn from the exact
# distribution, above it from its normal limit.
EXACT = 256

BLOCKS = "block long, doc_ids array<long>, sizes array<int>, train array<boolean>, words binary, counts binary, tokens binary"
ASKED = "bucket long, block long, asked binary, own binary"
END = b""  # no word is empty


def _hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - 2**63


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, all lowest bytes first: the upper ones, mostly 0, then take no room."""
    planes = numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _packed_rising(numbers: np.ndarray) -> bytes:
    return _packed(np.diff(numbers, prepend=0))


def _unpacked_rising(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data))


def _encoded(docs: DataFrame, train: Column) -> DataFrame:
    """Documents in blocks: hashes of a block's distinct words in rising order, their training counts, and each token's place among them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        held = 0
        ids, kinds, sizes, places, tokens = [], [], [], {END: 0}, []

        def row() -> pa.RecordBatch:
            words = np.fromiter(map(_hash, places), np.int64, len(places))
            order = np.argsort(words)
            place = np.empty(len(words), np.int64)
            place[order] = np.arange(len(words))
            placed = place[np.concatenate(tokens)]
            counts = np.bincount(placed[np.repeat(kinds, sizes)], minlength=len(words))
            values = {
                "block": pa.array([block]), "doc_ids": pa.array([ids], pa.list_(pa.int64())), "sizes": pa.array([sizes], pa.list_(pa.int32())),
                "train": pa.array([kinds]), "words": pa.array([_packed_rising(words[order])]), "counts": pa.array([_packed(counts)]), "tokens": pa.array([_packed(placed)]),
            }
            return pa.RecordBatch.from_pydict(values)

        for batch in batches:
            for doc_id, text, kind in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words = (text.as_py() or b"").lower().split()
                for word in set(words):
                    places.setdefault(word, len(places))
                tokens.append(np.fromiter([*map(places.__getitem__, words), 0], np.int32, len(words) + 1))
                ids.append(doc_id)
                kinds.append(bool(kind))
                sizes.append(len(words) + 1)
                held += sizes[-1]
                if held >= BLOCK_TOKENS:
                    yield row()
                    block, held = block + 1, 0
                    ids, kinds, sizes, places, tokens = [], [], [], {END: 0}, []
        if ids:
            yield row()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), train).mapInArrow(encode, BLOCKS)


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _uniform(first: np.ndarray, second: np.ndarray, sweep: int) -> np.ndarray:
    """Random numbers that follow from the hashes of two words, so every task draws the same for a pair."""
    pairs = _mixed(_mixed(first.view(np.uint64)) + second.view(np.uint64))
    return (_mixed(pairs + np.uint64(0x9E3779B97F4A7C15 * (sweep + 1) % 2**64)) >> np.uint64(11)) * 2.0**-53


def _requests(block: int, bucket: np.ndarray, asked: np.ndarray, own: np.ndarray) -> pd.DataFrame:
    """What a block asks of each bucket, and its own counts; ``bucket`` rises, and ``asked`` within each."""
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(bucket)])]
    return pd.DataFrame({"bucket": bucket[starts], "block": block, "asked": [_packed_rising(asked[p]) for p in parts], "own": [_packed(own[p]) for p in parts]})


def _gathered(asked: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different values that blocks ask a bucket for, their counts, the place of each asked one and where each block's begin."""
    values = [_unpacked_rising(x) for x in asked["asked"]]
    found, place = np.unique(np.concatenate(values), return_inverse=True)
    counts = np.bincount(place, np.concatenate([_unpacked(x) for x in asked["own"]])).astype(np.int64)
    return found, counts, place, np.cumsum([len(v) for v in values])[:-1]


def _numbered(blocks: DataFrame, buckets: int) -> DataFrame:
    """The words of training, numbered from 1 within buckets of hashes.

    Rows with a ``block`` answer that block: for each of its words in the bucket,
    ``answer`` has twice the number of the last known word up to it, and one
    more if it is known itself.  The row without one holds the hashes (``answer``)
    and ``counts`` of the bucket's ``known`` words, and how many came ``once`` and ``twice``.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words = _unpacked_rising(row.words)
                upper = (words.view(np.uint64) ^ np.uint64(2**63)) >> np.uint64(32)
                yield _requests(row.block, (upper * np.uint64(buckets) >> np.uint64(32)).astype(np.int64), words, _unpacked(row.counts))

    def number(asked: pd.DataFrame) -> pd.DataFrame:
        words, counts, place, starts = _gathered(asked)
        known = counts > 0
        answers = np.split((2 * np.cumsum(known) + known)[place], starts)
        own = (None, _packed_rising(words[known]), _packed(counts[known]), known.sum(), (counts == 1).sum(), (counts == 2).sum())
        rows = [own, *((block, _packed_rising(x), None, 0, 0, 0) for block, x in zip(asked["block"].tolist(), answers))]
        return pd.DataFrame(rows, columns=["block", "answer", "counts", "known", "once", "twice"], dtype=object).assign(bucket=asked["bucket"].iloc[0])

    asked = blocks.select("block", "words", "counts").mapInPandas(ask, ASKED)
    return asked.groupBy("bucket").applyInPandas(number, "bucket long, block long, answer binary, counts binary, known long, once long, twice long")


@dataclass
class Block:
    """The distinct pairs of a token with the one before in one encoded block.

    Words that training knows are numbered from 1; all others are 0.
    """

    known: np.ndarray  # whether training knows each of the block's words
    tokens: np.ndarray
    before: np.ndarray  # word numbers, by pair
    after: np.ndarray
    pair: np.ndarray  # number of the pair of each token
    asked: np.ndarray  # pairs of known words, by bucket and ids
    keys: np.ndarray  # ids of both words, of the pairs asked
    bucket: np.ndarray  # of the pairs asked

    @classmethod
    def of(cls, tokens: bytes, answers: pd.DataFrame, width: int, buckets: int) -> Block:
        """``answers`` are those of ``_numbered`` by bucket, ``width`` is above the numbers in all of them."""
        numbers = [(k * width, _unpacked_rising(x)) for k, x in zip(answers["bucket"], answers["answer"])]
        ids = np.concatenate([(first + (x >> 1)) * (x & 1) for first, x in numbers])
        known = ids > 0
        tokens = (np.cumsum(known) * known)[_unpacked(tokens)]
        # Each document ends with an end, so its first word follows one too.
        pairs, pair = np.unique(np.concatenate([tokens[-1:], tokens[:-1]]) << 32 | tokens, return_inverse=True)
        before, after = pairs >> 32, pairs & 0xFFFFFFFF
        asked = np.flatnonzero((before > 0) & (after > 0))
        ids = ids[known]
        keys = ids[before[asked] - 1] << 32 | ids[after[asked] - 1]
        bucket = (_mixed(keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        return cls(known, tokens, before, after, pair, asked[order], keys[order], bucket[order])


@lru_cache
def stirling_logs(discount: float, size: int = EXACT) -> np.ndarray:
    """Logarithms of the generalised Stirling numbers: seatings of c customers at t tables."""
    logs = np.full((size + 1, size + 1), -np.inf)
    logs[0, 0] = 0
    for c in range(1, size + 1):
        t = np.arange(1, c + 1)
        stay = np.maximum(c - 1 - discount * t, 1e-300)
        logs[c, 1: c + 1] = np.logaddexp(logs[c - 1, : c], logs[c - 1, 1: c + 1] + np.log(stay))
    return logs


QUANTILES = np.array([NormalDist().inv_cdf((k + 0.5) / 4096) for k in range(4096)])


def draw_tables(customers: np.ndarray, pull: np.ndarray, discount: float, uniform: np.ndarray) -> np.ndarray:
    """Tables for each number of customers, given the pull of opening a new one.

    The chance of t tables is in proportion to pull**t times the generalised
    Stirling number.
    """
    tables = np.ones(len(customers), np.int64)
    logs = stirling_logs(discount)
    for c in np.unique(customers[(customers > 1) & (customers <= EXACT)]):
        at = np.flatnonzero(customers == c)
        chance = np.log(pull[at])[:, None] * np.arange(1, c + 1) + logs[c, 1: c + 1]
        chance = np.exp(chance - chance.max(axis=1, keepdims=True)).cumsum(axis=1)
        tables[at] = 1 + (chance < uniform[at, None] * chance[:, -1:]).sum(axis=1)
    at = np.flatnonzero(customers > EXACT)
    if len(at):
        # Poisson tables with sizes of generating function (1 - (1 - z)**d) / d,
        # at the z that expects this many customers; left holds log(1 - z).
        c, a = customers[at].astype(float), pull[at]
        low, high = np.full(len(at), -700.0), np.zeros(len(at))
        for _ in range(60):
            left = (low + high) / 2
            many = a * -np.expm1(left) * np.exp((discount - 1) * left) > c
            low, high = np.where(many, left, low), np.where(many, high, left)
        z, slope = -np.expm1(left), np.exp((discount - 1) * left)
        mean = -a * np.expm1(discount * left) / discount
        spread = a * z * slope * (1 + z * (1 - discount) * np.exp(-left))
        variance = np.maximum(mean - (a * z * slope) ** 2 / spread, 0)
        normal = QUANTILES[(uniform[at] * len(QUANTILES)).astype(int)]
        tables[at] = np.clip(np.rint(mean + np.sqrt(variance) * normal), 1, c)
    return tables


def _pair_counts(blocks: DataFrame, numbered: DataFrame, width: int, buckets: int) -> DataFrame:
    """Training counts of word pairs, each pair in one of ``buckets`` by its hash.

    Rows with a ``block`` answer that block: ``counts`` of the pairs it asked
    for, in its order.  The row without one holds the bucket's pairs that came
    more than once: ids of their ``words``, places of both words among them and
    ``counts``.  It also tells how many pairs came ``once`` and ``twice``.
    """

    def ask(coded: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = coded.iloc[0]
        block = Block.of(row["tokens"], answers.sort_values("bucket"), width, buckets)
        trained = np.bincount(block.pair[np.repeat(row["train"].astype(bool), row["sizes"])], minlength=len(block.before))
        return _requests(row["block"], block.bucket, block.keys, trained[block.asked])

    def count(asked: pd.DataFrame) -> pd.DataFrame:
        pairs, counts, place, starts = _gathered(asked)
        repeated = pairs[counts > 1]
        words, places = np.unique(np.concatenate([repeated >> 32, repeated & 0xFFFFFFFF]), return_inverse=True)
        before, after = np.split(places, 2)
        own = (None, _packed(counts[counts > 1]), words, _packed(before), _packed(after), (counts == 1).sum(), (counts == 2).sum())
        rows = [own, *((block, _packed(x), None, None, None, 0, 0) for block, x in zip(asked["block"].tolist(), np.split(counts[place], starts)))]
        found = pd.DataFrame(rows, columns=["block", "counts", "words", "before", "after", "once", "twice"], dtype=object)
        return found.assign(bucket=asked["bucket"].iloc[0])

    answers = numbered.where("block is not null").select(F.col("block").alias("asking"), "bucket", "answer")
    asked = blocks.select("block", "sizes", "train", "tokens").groupBy("block").cogroup(answers.groupBy("asking")).applyInPandas(ask, ASKED)
    columns = "bucket long, block long, counts binary, words array<long>, before binary, after binary, once long, twice long"
    return asked.groupBy("bucket").applyInPandas(count, columns)


@dataclass
class Discounts:
    restaurant: float
    parent: float
    vocabulary: int

    def new_word(self, customers: float) -> float:
        """Chance at the parent of all words that training lacks."""
        return (STRENGTH + self.parent * self.vocabulary) / (STRENGTH + customers)


def _discount(once: int, twice: int) -> float:
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def _seated(words: pd.DataFrame, before: np.ndarray, after: np.ndarray, counts: np.ndarray, customers: list[int], discounts: Discounts) -> Iterator[np.ndarray]:
    """Tables of repeated pairs: one each to begin with, then after each sweep.

    ``before`` and ``after`` are places in ``words``, which holds the totals
    that each sweep starts from; ``customers`` are those of the parent.
    """
    tables = np.ones(len(counts), np.int64)
    yield tables
    hashes = words["word"].to_numpy(np.int64)
    for sweep, size in enumerate(customers):
        others = words[f"parent{sweep}"].to_numpy()[after] - tables
        fresh = discounts.new_word(size) / discounts.vocabulary
        chance = np.where(others > 0, (others - discounts.parent) / (STRENGTH + size), fresh)
        pull = (STRENGTH + discounts.restaurant * (words[f"served{sweep}"].to_numpy()[before] - tables)) * chance
        tables = draw_tables(counts, pull, discounts.restaurant, _uniform(hashes[before], hashes[after], sweep))
        yield tables


def _totals(repeated: DataFrame, totals: DataFrame, customers: list[int], discounts: Discounts | None) -> DataFrame:
    """``totals`` with the tables after one more sweep, for the words of repeated pairs.

    They are those that serve the word in all restaurants (``parent``) and those
    in its own (``served``).  Tokens outside repeated pairs have one table each.
    """
    sweep = len(customers)

    def seat(pairs: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        row, words = pairs.iloc[0], words.sort_values("place")
        before, after, counts = (_unpacked(row[c]) for c in ("before", "after", "counts"))
        *_, tables = _seated(words, before, after, counts, customers, discounts)
        sums = [np.bincount(side, tables - counts, len(words)).astype(np.int64) for side in (after, before)]
        return pd.DataFrame({"id": words["id"], "parent": sums[0], "served": sums[1]})

    named = repeated.select(F.col("bucket").alias("asking"), F.posexplode("words").alias("place", "id")).join(totals, "id")
    drawn = repeated.groupBy("bucket").cogroup(named.groupBy("asking")).applyInPandas(seat, "id long, parent long, served long")
    sums = drawn.groupBy("id").agg(*[F.sum(side).alias(side) for side in ("parent", "served")])
    return totals.join(sums, "id").select(*totals.columns, *[(F.col("count") + F.col(side)).alias(f"{side}{sweep}") for side in ("parent", "served")])


def _words(numbered: DataFrame, width: int) -> DataFrame:
    """``id``, ``word`` (its hash) and ``count`` of the words in training."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words = _unpacked_rising(row.answer)
                yield pd.DataFrame({"id": row.bucket * width + np.arange(1, len(words) + 1), "word": words, "count": _unpacked(row.counts)})

    return numbered.where("block is null").select("bucket", "answer", "counts").mapInPandas(unpack, "id long, word long, count long")


def _word_totals(numbered: DataFrame, totals: DataFrame, columns: list[str], width: int) -> DataFrame:
    """For each block and bucket, ``count`` of the known words and by how much their totals differ from it, column by column."""

    def answer(rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        own, asked = rows[rows["counts"].notna()].iloc[0], rows[rows["counts"].isna()]
        counts = _unpacked(own["counts"])
        table = np.zeros((1 + len(columns), len(counts)), np.int64)
        table[0] = counts
        place = totals["id"].to_numpy(np.int64) - own["bucket"] * width - 1
        for k, column in enumerate(columns, 1):
            table[k, place] = totals[column] - totals["count"]
        numbers = [_unpacked_rising(x) for x in asked["answer"]]
        values = [_packed(table[:, (x[x & 1 > 0] >> 1) - 1].ravel()) for x in numbers]
        return pd.DataFrame({"block": asked["block"].astype("int64"), "bucket": own["bucket"], "answer": values})

    sides = numbered.select("bucket", "block", "answer", "counts").groupBy("bucket"), totals.groupBy(F.floor(F.col("id") / width))
    return sides[0].cogroup(sides[1]).applyInPandas(answer, "block long, bucket long, answer binary")


def score_documents(docs: DataFrame, train: Column) -> DataFrame:
    """Learn from the documents where ``train`` holds and score all of them.

    Tokens are words parted by ASCII white space, with A-Z lower-cased, and one
    end per document.  All words never seen in training are one further outcome.
    Returns per row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` (their number overall), ``base_score`` (log10
    probability by word counts with half a count added) and ``score`` (log10
    probability by the model; perplexity is 10 ** (-score / n_tokens)).  Null
    texts count as empty.  Without training documents both scores are those of
    the single outcome that is left, 0.
    """
    blocks = stored(_encoded(docs, F.coalesce(train, F.lit(False))), "blocks")
    buckets = (blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda n, size: n + size))).first()[0] or 0) // BUCKET_TOKENS + 1
    numbered = stored(_numbered(blocks, buckets), "words")
    vocabulary, once, twice, most = (x or 0 for x in numbered.agg(*map(F.sum, ("known", "once", "twice")), F.max("known")).first())
    # An id tells bucket and number; two of them fit in one long.
    width = most + 1
    words = _words(numbered, width)
    # As many tokens come right after a word as there are of it.
    total = words.agg(F.sum("count")).first()[0] or 0

    pairs = stored(_pair_counts(blocks, numbered, width, buckets), "word-pairs")
    repeated = pairs.where("block is null and size(words) > 0").select("bucket", "words", "before", "after", "counts")
    single, double = pairs.agg(F.sum("once"), F.sum("twice")).first()

    totals, customers, discounts = words, [], None
    for sweep in range(SWEEPS + 1):
        totals = stored(_totals(repeated, totals, customers, discounts), "tables")
        parent = F.col(f"parent{sweep}")
        gone, *changes = totals.agg(F.sum(F.col("count") - parent), *[F.count_if(parent == n) - F.count_if(F.col("count") == n) for n in (1, 2)]).first()
        customers.append(total - (gone or 0))
        if discounts is None:
            discounts = Discounts(_discount(single or 0, double or 0), _discount(once + changes[0], twice + changes[1]), vocabulary)

    # What a block learns: numbers and totals of its words and counts of its pairs.
    columns = [f"{side}{k}" for k in range(SWEEPS + 1) for side in ("parent", "served")]
    learnt = {
        "number": numbered.where("block is not null"), "totals": _word_totals(numbered, totals, columns, width),
        "pairs": pairs.where("block is not null").withColumn("answer", F.col("counts")),
    }
    answers = reduce(DataFrame.unionAll, [x.select(F.col("block").alias("asking"), F.lit(kind).alias("kind"), "bucket", "answer") for kind, x in learnt.items()])

    kinds = [*learnt]

    def score(coded: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row, answers = coded.iloc[0], answers.sort_values("bucket")
        number, totals, counted = (answers[answers["kind"] == kind] for kind in kinds)
        block = Block.of(row["tokens"], number, width, buckets)
        table = np.concatenate([_unpacked(x).reshape(1 + len(columns), -1) for x in totals["answer"]], axis=1)
        known = pd.DataFrame({"word": _unpacked_rising(row["words"])[block.known], "count": table[0], **{c: table[0] + x for c, x in zip(columns, table[1:])}})
        seen = np.zeros(len(block.before), np.int64)
        if len(block.asked):
            seen[block.asked] = np.concatenate([_unpacked(x) for x in counted["answer"]])
        tables = np.minimum(seen, 1).astype(float)
        again = np.flatnonzero(seen > 1)
        drawn = [*_seated(known, block.before[again] - 1, block.after[again] - 1, seen[again], customers[:-1], discounts)][1:]
        tables[again] = sum(drawn[k] for k in AVERAGED) / len(AVERAGED)
        # The first place is that of all words that training lacks.
        counts = np.concatenate([[0], known["count"]])
        chance = seen - discounts.restaurant * tables
        for k in AVERAGED:
            size = customers[k + 1]
            parent = np.concatenate([[discounts.new_word(size)], (known[f"parent{k + 1}"] - discounts.parent) / (STRENGTH + size)])
            served = np.concatenate([[0], known[f"served{k + 1}"]])
            chance += (STRENGTH + discounts.restaurant * served[block.before]) * parent[block.after] / len(AVERAGED)
        chance /= STRENGTH + counts[block.before]
        base = np.log10((counts + 0.5) / (total + 0.5 * (vocabulary + 1)))
        doc = np.repeat(np.arange(len(row["sizes"])), row["sizes"])
        per_doc = lambda values: np.bincount(doc, values, len(row["sizes"]))
        return pd.DataFrame({
            "doc_id": pd.array(row["doc_ids"], dtype="Int64"), "n_tokens": row["sizes"], "n_known": per_doc(block.tokens > 0).astype(np.int64),
            "train_tokens": total, "base_score": per_doc(base[block.tokens]), "score": per_doc(np.log10(chance)[block.pair]),
        })

    result = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    coded = blocks.select("block", "doc_ids", "sizes", "words", "tokens")
    return coded.groupBy("block").cogroup(answers.groupBy("asking")).applyInPandas(score, result)
