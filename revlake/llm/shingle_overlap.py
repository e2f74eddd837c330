"""Documents whose sets of word shingles nearly agree, by T-occurrence search.

Two sets of Jaccard similarity t need an overlap that follows from their sizes.
A document's possible partners are those that enough of its shingles' inverted
lists name.  DivideSkip (Li, Lu and Lu, 2008) merges only the short lists, with
the threshold lowered by the number of long ones, and looks the few remaining
candidates up in the long lists by binary search.

Most documents share few shingles with any other and are set aside early, by an
exact bound.  The rest are laid out in blocks, similar ones side by side, each
with its own inverted lists.  A document visits the blocks that hold one of its
rarest shared shingles: first only the first such block, and the others only
where documents are not connected yet.  A large group of copies so costs a few
visits each and not one for every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.components import star_edges
from revlake.operators.graph import connected_components
from revlake.session import stored

SHINGLE, PERCENT = 4, 85
BLOCK = 512  # documents that share inverted lists
VISITORS = 2048  # documents that one task looks up in a block
IDS_TO_ALL = 1_000_000  # document ids (8 MB) that may be sent to every executor
LOW = 1 << 62  # hashes below this, a quarter, decide which documents are set aside
DROPPED_BITS = 14  # of those hashes; two that then agree only keep a document in
LONG_LISTS = 0.05  # DivideSkip's share: a larger one leaves more lists to merge


def shingle_set(text: bytes | None, shingle: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a UTF-8 text.

    Letters A-Z are lower-cased and words end at ASCII white space.  A text
    with fewer words than ``shingle`` is one shingle, one without words none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1]
    joined, digest = b" ".join(words), xxhash.xxh3_64_intdigest
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())), np.uint64))


def _summaries(shingle: int):
    """``n_shingles``, a digest of the set and its low hashes for each document."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(x.as_buffer() and x.as_buffer().to_pybytes(), shingle) for x in batch.column(1)]
            low = [s[: np.searchsorted(s, np.uint64(LOW))].view(np.int64) >> DROPPED_BITS for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array(low, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "low"],
            )

    return summarise


def _whole_sets(shingle: int):
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(x.as_buffer() and x.as_buffer().to_pybytes(), shingle).view(np.int64) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "hashes"])

    return hashes


class InvertedLists:
    """Inverted lists of a block of sets, searched for partners of one set at a time."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        docs = np.repeat(np.arange(len(sets)), self.sizes)
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        self.docs = docs[order]
        self.keys, self.starts, self.lengths = np.unique(values[order], return_index=True, return_counts=True)
        # List number and document in one sorted number, for binary search.
        self.places = np.repeat(np.arange(len(self.keys)), self.lengths) * len(sets) + self.docs

    def partners(self, wanted: np.ndarray) -> np.ndarray:
        """Numbers of the sets that reach the similarity to ``wanted``."""
        none = np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        lists = at[self.keys[at] == wanted]
        least = -(-self.percent * len(wanted) // 100)
        if not len(lists) or len(lists) < least:
            return none
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        longest = int(self.lengths[lists[-1]])
        long = min(least - 1, int(least / (LONG_LISTS * np.log2(longest + 1) + 1)))
        short, long = lists[: len(lists) - long], lists[len(lists) - long:]
        # The short lists, end to end.
        lengths = self.lengths[short]
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        shared = np.bincount(self.docs[np.repeat(self.starts[short], lengths) + inside], minlength=len(self.sizes))
        found = np.flatnonzero(shared >= least - len(long))
        found = found[(100 * self.sizes[found] >= self.percent * len(wanted)) & (self.percent * self.sizes[found] <= 100 * len(wanted))]
        if not len(found):
            return none
        probes = (long[:, None] * len(self.sizes) + found).ravel()
        hit = np.minimum(np.searchsorted(self.places, probes), len(self.places) - 1)
        overlap = shared[found] + (self.places[hit] == probes).reshape(len(long), len(found)).sum(axis=0)
        return found[100 * overlap >= self.percent * (self.sizes[found] + len(wanted) - overlap)]


def _searcher(percent: int) -> Callable[[pa.Table], pa.Table]:
    def search(block: pa.Table) -> pa.Table:
        ids, visits, own = (block[c].to_numpy() for c in ("doc_id", "visits", "own"))
        column = block["hashes"].combine_chunks()
        values, bounds = column.values.to_numpy(), column.offsets.to_numpy()
        sets = [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        home = np.flatnonzero(~visits)
        links: list[tuple[np.ndarray, np.ndarray]] = []
        if len(home):
            lists = InvertedLists([np.sort(sets[k]) for k in home], percent)
            for k in np.flatnonzero(visits | own):
                partners = ids[home[lists.partners(np.sort(sets[k]))]]
                links.append((np.full(len(partners), ids[k]), partners))
        left, right = (np.concatenate([x[side] for x in links]) if links else np.zeros(0, np.int64) for side in (0, 1))
        node, low = star_edges(left, right)
        return pa.table({"node": pa.array(node, pa.int64()), "low": pa.array(low, pa.int64())})

    return search


def _links(members: DataFrame, visits: DataFrame | None, percent: int) -> DataFrame:
    """Links between the documents of each block, or between ``visits`` (doc_id, block) and the blocks' documents."""
    if visits is None:
        asked = members.select("doc_id", "block", "hashes", F.lit(0).alias("share"), F.lit(False).alias("visits"), F.lit(True).alias("own"))
    else:
        # A crowded block is copied, each copy for a share of its visitors.
        shares = visits.groupBy("block").agg(F.ceil(F.count("*") / VISITORS).cast("int").alias("shares"))
        comes = visits.join(shares, "block").withColumn("share", F.pmod(F.xxhash64("doc_id"), F.col("shares")).cast("int"))
        guests = comes.join(members.select("doc_id", "hashes"), "doc_id")
        hosts = members.join(shares, "block").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        columns = ["doc_id", "block", "hashes", "share"]
        asked = hosts.select(*columns, F.lit(False).alias("visits"), F.lit(False).alias("own")).unionByName(
            guests.select(*columns, F.lit(True).alias("visits"), F.lit(False).alias("own"))
        )
    return stored(asked.groupBy("block", "share").applyInArrow(_searcher(percent), "node long, low long"), "links")


def _possible(known: DataFrame, percent: int) -> DataFrame:
    """Ids of the distinct sets among ``known`` that may have a partner: all but those too many
    of whose low hashes occur in no other set."""
    # One document stands for all with the same set.
    sets = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    low = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("low").alias("low"))
    # A hash of one set alone names that set, so hashes travel once and none is joined back.
    alone = low.select("doc_id", F.explode("low").alias("hash")).groupBy("hash").agg(F.count("*").alias("sets"), F.min("doc_id").alias("doc_id"))
    missing = alone.where("sets = 1").groupBy("doc_id").agg(F.count("*").alias("missing"))
    # An id that stands for several sets stays, as their missing hashes can't be told apart.
    ids = sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.count("*").alias("own"))
    spare = F.expr(f"n_shingles - ({percent} * n_shingles + 99) div 100")
    return ids.join(missing, "doc_id", "left").where((F.col("own") > 1) | (F.coalesce("missing", F.lit(0)) <= spare)).select("doc_id")


def _rare_shared(members: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``block``, ``hash`` for each document's rarest shingles, of which two partners have one in common."""
    each = members.select("doc_id", "block", F.size("hashes").alias("n"), F.explode("hashes").alias("hash"))
    common = each.groupBy("hash").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = each.join(common, "hash").withColumns(
        {
            "rank": F.expr("row_number() over (partition by doc_id order by sets, hash)"),
            "shared": F.expr("count(*) over (partition by doc_id)"),
        }
    )
    # A document's other shingles are rarer still, and so take the first ranks.
    return ranked.where(f"rank <= shared - ({percent} * n + 99) div 100 + 1").select("doc_id", "block", "hash", "n")


def overlap_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their distinct word shingles have a Jaccard similarity
    of ``percent`` / 100 or more; ``component_id`` is the smallest ``doc_id``
    that links reach, its own included.  Documents without words have no
    shingles and no links.  Rows that repeat a ``doc_id`` count as linked; rows
    without one have no component.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    summaries = stored(texts.mapInArrow(_summaries(shingle), "doc_id long, n_shingles long, digest binary, low array<long>"), "shingles")
    known = summaries.where("doc_id is not null and digest is not null")
    possible = stored(_possible(known, percent), "possible")
    if possible.count() <= IDS_TO_ALL:
        possible = F.broadcast(possible)
    wanted = texts.join(possible, "doc_id", "left_semi").mapInArrow(_whole_sets(shingle), "doc_id long, hashes array<long>")
    # By their smallest hash, which similar sets mostly share.
    order = F.element_at("hashes", 1)
    members = stored(wanted.where(F.size("hashes") > 0).repartitionByRange(order).sortWithinPartitions(order).withColumn("row", F.monotonically_increasing_id()), "members")
    part, row = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    members = members.select("doc_id", "hashes", (F.shiftleft(part, 33) + F.floor(row / BLOCK)).alias("block"))

    rare = stored(_rare_shared(members, percent), "rare")
    first = rare.groupBy("hash").agg(F.min("block").alias("first"))
    visits = stored(rare.join(first, "hash").where("first < block").select("doc_id", F.col("first").alias("block")).distinct(), "visits")
    links = _links(members, None, percent).unionByName(_links(members, visits, percent))
    groups = connected_components(links)

    # What shares a rare shingle and is in different groups still has to meet.
    placed = rare.join(groups, rare["doc_id"] == groups["node"], "left").withColumn("group", F.coalesce("component", "doc_id"))
    placed = stored(placed.select("doc_id", "block", "hash", "n", "group"), "placed")
    crowds = placed.groupBy("hash", "group").agg(F.count("*").alias("docs"))
    main = crowds.groupBy("hash").agg(F.max_by("group", F.struct("docs", "group")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    blocks = placed.groupBy("hash", "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    outside = placed.join(main, "hash").where("group <> main").select("doc_id", F.col("block").alias("home"), "hash", "n")
    more = (
        outside.join(blocks, "hash")
        .where(f"block <> home and 100 * most >= {percent} * n and {percent} * least <= 100 * n")
        .select("doc_id", "block")
        .distinct()
        .join(visits, ["doc_id", "block"], "left_anti")
    )
    sets = known.groupBy("digest").agg(F.min("doc_id").alias("low"))
    copies = known.select("doc_id", "digest").join(sets, "digest").selectExpr("doc_id as node", "low")
    links = links.unionByName(_links(members, stored(more, "visits"), percent)).unionByName(copies)
    groups = connected_components(links)
    found = summaries.join(groups, summaries["doc_id"] == groups["node"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
