"""Removal of lines that nearly repeat an earlier line, in built-in functions only.

An exact set-similarity join over the word sets of lines (prefix filtering as
in Chaudhuri et al. 2006 and Xiao et al., "PPJoin", 2008).  Each line's words
are ordered by rarity.  Two lines with Jaccard similarity of at least t share
two of their rarest words, so only lines that share such words are compared, and
only if their lengths, the words' places in both and a parity bitmap of both sets
(Sandes et al. 2020) leave room for the overlap.  What remains is verified on
the words themselves.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.session import stored

# Words fall into this many buckets by hash; a word is as rare as its bucket,
# so the table of counts has one size for any corpus.
RARITY_BITS = 16
# Rare words that two lines must share to be compared.
SHARED = 2
# Lines of more words have a second bitmap, as they differ in most bits of one anyway.
LONG = 24
# Earlier lines among which a line looks for its closest, for each pair of rare words.
LEADERS = 16
# Bitmaps of 64 bits for lines that have much in common with others.
FINE = 8
# Pairs whose lines' places, some 40 bytes each, may be sent to every executor.
PAIRS_TO_ALL = 250_000


def _plain(text: Column) -> Column:
    """Lower-case text in which only blanks and line ends part words."""
    text = F.lower(text)
    for space in "\t\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return text


def _words(text: Column) -> Column:
    """Lower-case words of a text, parted by white space; may hold empty words."""
    return F.split(F.lower(text), r"\s+")


def _hashes(words: Column) -> Column:
    """Hashes of the distinct words but the empty one."""
    return F.array_remove(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))


def _bucket(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(F.lit(2**RARITY_BITS - 1)).cast("int")


def _rarity(docs: DataFrame) -> Column:
    """Literal array: how frequent the words of each hash bucket are, as a byte that grows with the logarithm."""
    word = F.explode(F.split(F.replace(_plain(F.col("text")), F.lit("\n"), F.lit(" ")), " ")).alias("word")
    rows = docs.select(word).groupBy(_bucket(F.xxhash64("word")).alias("bucket")).count().collect()
    levels = [-128] * 2**RARITY_BITS
    for row in rows:
        levels[row["bucket"]] = min(127, round(6 * math.log2(row["count"])) - 127)
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<tinyint>")


def _needed(size: Column, similarity: float) -> Column:
    """The least overlap that a similar line must have with a set of this size."""
    return F.ceil(size * similarity - 1e-9)


def _parity(hashes: Column) -> Column:
    """64 bits, each telling whether an odd number of words falls on it."""
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(bit(w)))


def line_sets(docs: DataFrame, similarity: float) -> DataFrame:
    """One row per line: place, set key, size, rarest words and parity bitmap."""
    rarity = _rarity(docs)
    # Rarity above, the rest of the hash below: sorting puts rare words first.
    ordered = F.sort_array(
        # Never null, which lets Spark sort plain longs.
        F.transform("hashes", lambda h: F.shiftleft(F.coalesce(F.get(rarity, _bucket(h)), F.lit(0).cast("tinyint")).cast("long"), 56) + F.shiftrightunsigned(h, 8))
    )
    parity = _parity(F.col("hashes"))
    by_hash = F.sort_array("hashes")
    ends = F.array(F.xxhash64(F.slice(by_hash, 1, 3)), F.xxhash64(F.slice(F.reverse(by_hash), 1, 3)))
    # Of the words whose next bit is set; with ``parity`` that makes 128 bits.
    half = F.when(
        F.size("hashes") > LONG,
        _parity(F.filter("hashes", lambda w: w.bitwiseAND(F.lit(64)) != 0)),
    )
    # With one word more than it takes to share one, similar lines share two.
    rarest = F.slice("words", F.lit(1), (F.col("size") - _needed(F.col("size"), similarity) + SHARED).cast("int"))
    return (
        docs.select("doc_id", F.posexplode(F.split(_plain(F.col("text")), "\n")).alias("place", "line"))
        .select("doc_id", "place", _hashes(F.split("line", " ")).alias("hashes"))
        .select("doc_id", "place", F.size("hashes").alias("size"), ordered.alias("words"), parity.alias("parity"), half.alias("half"), ends.alias("ends"))
        .select(
            "doc_id", "place", "size", "parity", "half", "ends",
            F.xxhash64("words").alias("key"),
            F.xxhash64(F.lit(1), "words").alias("key2"),
            # Two words that share the upper half only cost a needless comparison.
            F.transform(rarest, lambda w: F.shiftright(w, 32).cast("int")).alias("rarest"),
        )
    )


def _overlap(size: Column, e_size: Column, similarity: float) -> Column:
    """The least overlap of two similar lines of these sizes."""
    return F.ceil((size + e_size) * (similarity / (1 + similarity)) - 1e-9)


def _differing_fine(fine: Column, e_fine: Column) -> Column:
    """The same for fine bitmaps; null if a line has none."""
    bits = [F.bit_count(F.get(fine, F.lit(i)).bitwiseXOR(F.get(e_fine, F.lit(i)))) for i in range(FINE)]
    return reduce(operator.add, bits)


def _differing(line: dict[str, Column], early: dict[str, Column] | Column) -> Column:
    """The number of bits in which the parity bitmaps of two lines differ, by the fine ones if given."""
    if "fine" in line:
        return _differing_fine(line["fine"], early["fine"])
    parity, half = line["parity"].bitwiseXOR(early["parity"]), line["half"].bitwiseXOR(early["half"])
    return F.coalesce(F.bit_count(half) + F.bit_count(parity.bitwiseXOR(half)), F.bit_count(parity))


def _may_match(line: dict[str, Column], early: dict[str, Column] | Column, similarity: float, slack: int = 1) -> Column:
    """Whether sizes and parity bitmaps leave room for the overlap, or for ``slack`` times as many differing words."""
    size, e_size = line["size"], early["size"]
    return (
        (size >= similarity * e_size - 1e-9)
        & (e_size >= similarity * size - 1e-9)
        & (_differing(line, early) <= slack * (size + e_size - 2 * _overlap(size, e_size, similarity)))
    )


def _neighbours(pairs: Column) -> Column:
    """Hashes of the rarest words, each with the next one."""
    return F.transform(pairs, lambda i: F.xxhash64(F.get("rarest", i), F.get("rarest", i + 1)))


def _closest(lines: DataFrame, shared: Column, similarity: float) -> DataFrame:
    """Lines and the closest of a few early lines that have one of the ``shared`` hashes too.

    Variants of one line meet one of their early variants here, and not each
    other.  The early lines are the first ones of ``LEADERS`` parts of a group,
    so a line costs the same in a group of any size.  ``may_match`` tells whether
    the pair can be similar; pairs that miss that by far are left out.
    """
    columns = [c for c in ("at", "size", "parity", "half", "fine") if c in lines.columns]
    # Dealt once, for the early lines and those that meet them.
    rows = lines.select(*columns, F.explode(shared).alias("both")).repartition("both")
    early = (
        rows.groupBy("both", F.pmod(F.xxhash64("at"), F.lit(LEADERS)).alias("part"))
        .agg(F.min(F.struct(*columns)).alias("e"), F.count("*").alias("lines"))
        .groupBy("both").agg(F.collect_list("e").alias("early"), F.sum("lines").alias("lines"))
        .where("lines > 1")
    )
    line = {c: F.col(c) for c in columns}
    near = F.filter("early", lambda e: (e["at"] < line["at"]) & _may_match(line, e, similarity, 2))
    pair = lambda e: F.struct((~_may_match(line, e, similarity)).alias("unlike"), _differing(line, e).alias("bits"), e["at"].alias("at"))
    return (
        rows.join(early, "both").select("at", F.array_min(F.transform(near, pair)).alias("e")).where("e is not null")
        .groupBy("at").agg(F.min("e").alias("e")).select("at", F.col("e.at").alias("e_at"), (~F.col("e.unlike")).alias("may_match"))
    )


def _fine_bitmaps(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Longer parity bitmaps of the given lines, which tell variants of one line apart."""
    part = lambda i: F.filter("hashes", lambda w: F.shiftright(w, 6).bitwiseAND(F.lit(FINE - 1)) == i)
    texts = _lines_of(docs, lines)
    return texts.select("at", _hashes(_words(F.col("line"))).alias("hashes")).select("at", F.array(*[_parity(part(i)) for i in range(FINE)]).alias("fine"))


def _candidates(firsts: DataFrame, settled: DataFrame, fine: DataFrame, similarity: float) -> DataFrame:
    """Pairs of an earlier line and a later, unsettled one that pass the filters, with the number of rare words they share."""
    known = fine.join(settled.withColumn("settled", F.lit(True)), "at", "left")
    firsts = firsts.join(known, "at", "left")
    # Flat and packed, as this is the largest shuffle: size above, rank below.
    # The sign tells settled lines, which only serve as earlier ones.
    words = firsts.select("at.doc_id", "at.place", "size", "parity", "half", "fine", "settled", F.posexplode("rarest").alias("rank", "word"))
    span = F.col("size").cast("long") * 2**32 + F.col("rank")
    words = words.select("word", "doc_id", "place", "parity", "half", "fine", F.coalesce(F.when(F.col("settled"), -span).otherwise(span), F.lit(0)).alias("span"))
    # Dealt by word once, for both sides of the join.
    words = words.repartition("word")
    early = words.select("word", *[F.col(c).alias(f"e_{c}") for c in ("doc_id", "place", "parity", "half", "fine")], F.abs("span").alias("e_span"))
    size, e_size = F.shiftright("span", 32), F.shiftright("e_span", 32)
    rank, e_rank = F.col("span").bitwiseAND(F.lit(2**32 - 1)), F.col("e_span").bitwiseAND(F.lit(2**32 - 1))
    before = (F.col("e_doc_id") < F.col("doc_id")) | ((F.col("e_doc_id") == F.col("doc_id")) & (F.col("e_place") < F.col("place")))
    differing = _differing_fine(F.col("fine"), F.col("e_fine"))
    return (
        words.join(early, "word")
        # Settled lines go here, and ``span`` is never null: a filter on one side alone would shuffle the words twice.
        .where(F.when(F.col("span") > 0, before))
        .where(_may_match(
            {"size": size, "parity": F.col("parity"), "half": F.col("half")},
            {"size": e_size, "parity": F.col("e_parity"), "half": F.col("e_half")}, similarity,
        ))
        .where(F.coalesce(differing, F.lit(0)) <= size + e_size - 2 * _overlap(size, e_size, similarity))
        # Of the shared words, all but the first already have others before them.
        .where(F.least(size - rank, e_size - e_rank) >= _overlap(size, e_size, similarity) - (SHARED - 1))
        .groupBy("doc_id", "place", "e_doc_id", "e_place").agg(F.count("*").alias("shared"))
        .where(F.col("shared") >= SHARED)
        .select(
            F.struct("doc_id", "place").alias("at"),
            F.struct(F.col("e_doc_id").alias("doc_id"), F.col("e_place").alias("place")).alias("e_at"),
            "shared",
        )
    )


def _lines_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The text of each line in the pairs and its number of distinct words."""
    lines = pairs.select(F.explode(F.array("at", "e_at")).alias("at"))
    places = lines.groupBy("at.doc_id").agg(F.collect_set("at.place").alias("places"))
    if pairs.count() <= PAIRS_TO_ALL:
        places = F.broadcast(places)  # so that no text is shuffled
    return (
        docs.join(places, "doc_id")
        .select("doc_id", F.split("text", "\n").alias("lines"), F.explode("places").alias("place"))
        .select(F.struct("doc_id", "place").alias("at"), F.get("lines", "place").alias("line"))
        .withColumn("size", F.size(F.array_remove(F.array_distinct(_words(F.col("line"))), "")))
    )


def _similar(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Later lines of the pairs whose words really are that similar."""
    pairs = stored(pairs.select("at", "e_at"), "line-pairs")
    # Lines travel as text, which takes far less room than lists of words.
    lines = stored(_lines_of(docs, pairs), "line-texts")
    early = lines.select(*[F.col(c).alias(f"e_{c}") for c in lines.columns])
    shared = F.size(F.array_remove(F.array_intersect(_words(F.col("line")), _words(F.col("e_line"))), ""))
    similar = shared >= _overlap(F.col("size"), F.col("e_size"), similarity)
    return stored(pairs.join(lines, "at").join(early, "e_at").where(similar).select("at").distinct(), "near-lines")


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id`` and ``place`` (from 0) of each line to remove.

    A line goes if an earlier line, by ``doc_id`` and place, has a word set
    with Jaccard similarity of at least ``similarity``; blank lines stay.  Equal
    sets are first reduced to their earliest line, so a line that fills the
    corpus costs no more than any other.
    """
    # Smaller sets can only be similar to equal ones: one word more is too much.
    shortest = math.ceil(similarity / (1 - similarity) - 1e-9) if similarity < 1 else 2**31 - 1
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    # Filtered after the write: a filter before it would hash every line twice.
    lines = stored(line_sets(docs, similarity), "line-sets").where("size > 0")
    firsts = stored(
        lines.where(F.col("size") >= shortest).groupBy("key", "key2", "size", "parity")
        .agg(F.min(F.struct("doc_id", "place")).alias("at"), F.first("half").alias("half"), F.first("rarest").alias("rarest"), F.first("ends").alias("ends"))
        .select("at", "size", "parity", "half", "rarest", "ends"),
        "first-lines",
    )
    # Most variants of a line are settled by an early one; only the others meet the rest.
    # Words first and last by hash and the rarest two: most variants share some of these.
    some = F.concat("ends", F.filter(_neighbours(F.array(F.lit(0))), lambda _: F.size("rarest") > 1))
    company = stored(_closest(firsts, some, similarity), "company")
    settled = _similar(docs, company.where("may_match"), similarity)
    fine = stored(_fine_bitmaps(docs, company), "fine-bitmaps")
    # Variants with many new words share neighbours further on.
    every = F.when(F.size("rarest") > 1, _neighbours(F.sequence(F.lit(0), F.size("rarest") - 2)))
    again = _closest(firsts.join(fine, "at"), every, similarity).where("may_match").join(settled, "at", "left_anti")
    settled = settled.unionByName(_similar(docs, again, similarity))
    pairs = stored(_candidates(firsts, settled, fine, similarity), "candidates")
    # A line first meets whom it shares most with, and the others only if that one is too different.
    likeliest = _similar(docs, pairs.groupBy("at").agg(F.max_by("e_at", F.struct("shared", "e_at")).alias("e_at")), similarity)
    others = _similar(docs, pairs.join(likeliest, "at", "left_anti"), similarity)
    near = settled.unionByName(likeliest).unionByName(others)
    first = lines.groupBy("key", "key2").agg(F.min(F.struct("doc_id", "place")).alias("at"))
    exact = lines.select("doc_id", "place").join(first.select("at.doc_id", "at.place"), ["doc_id", "place"], "left_anti")
    return exact.unionByName(near.select("at.doc_id", "at.place"))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text`` and their number in ``removed_lines``.

    Every row stays, with all its other columns; a document that only repeats
    others keeps an empty text.  Null texts stay null, and rows without
    ``doc_id`` stay as they are.  Rows that share a ``doc_id`` are cut alike.
    """
    own = max(docs.columns, key=len) + "_cuts"  # no column has this name
    cuts = repeated_lines(docs, similarity).groupBy("doc_id").agg(F.collect_set("place").alias(own))
    kept = F.filter(F.split("text", "\n"), lambda _, place: ~F.array_contains(own, place))
    columns = [c for c in docs.columns if c != "removed_lines"]
    return (
        docs.select(columns)
        .join(cuts, "doc_id", "left")
        .withColumn("text", F.when(F.col(own).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .select(*columns, F.coalesce(F.size(own), F.lit(0)).alias("removed_lines"))
    )
