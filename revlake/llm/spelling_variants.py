"""Spelling variants: words one character apart, found by permuterm rotations.

A word with a terminator is rotated to start at each of its characters.  Words
that differ only in one character then have rotations that agree up to that
character at their end, so a replacement is a range of sorted rotations with
the same prefix.  A word that lacks the character altogether has that prefix as
a whole rotation, which covers insertions and deletions.  Each range holds one
word per character of the alphabet at most, so no range grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.session import stored

END = "\u0000"  # ends a word; sorts before every letter
RATIO = 10  # a form occurs this many times as often as its variant


def word_counts(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its number of rows, for the words long and frequent enough; nulls don't count."""
    long_enough = words.where(F.char_length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _rotations(word: Column) -> Column:
    """Rotations of ``word`` and its terminator as (prefix, last): split before the last
    character where that is a letter, and whole, with null, where the word may lack one."""
    size = F.char_length(word)
    ended = F.concat(word, F.lit(END))
    turned = lambda k: F.concat(F.substring(ended, k + 1, size + 1), F.substring(ended, F.lit(1), k))
    split = F.transform(
        # Rotation k ends in letter k.
        F.sequence(F.lit(1), size),
        lambda k: F.struct(F.substring(turned(k), F.lit(1), size).alias("prefix"), F.substring(word, k, F.lit(1)).alias("last")),
    )
    whole = F.transform(F.sequence(F.lit(0), size), lambda k: F.struct(turned(k).alias("prefix"), F.lit(None).cast("string").alias("last")))
    return F.concat(split, whole)


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words of ``counts`` that are one inserted, deleted
    or replaced character apart, in both directions and once each."""
    rotations = counts.where("word <> ''").select("word", "n", F.explode(_rotations(F.col("word"))).alias("at")).select("word", "n", "at.*")
    ranges = (
        rotations.groupBy("prefix")
        .agg(F.collect_list(F.struct("word", "n")).alias("range"))
        .where(F.size("range") > 1)
        .select("range", F.explode("range").alias("one"))
        .select("one", F.explode("range").alias("other"))
        .where("one.word <> other.word")
    )
    return ranges.select(F.col("one.word").alias("word"), F.col("other.word").alias("near"), F.col("other.n").alias("near_n")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.  Every step doubles the way
    gone; counts grow along a chain, so it has no circle and few links."""
    at = stored(forms.selectExpr("word", "form as root"), "roots")
    while True:
        onward = at.join(at.selectExpr("word as root", "root as further"), "root", "left")
        if onward.where("further is not null").isEmpty():
            return at
        at = stored(onward.select("word", F.coalesce("further", "root").alias("root")), "roots")


def group_variants(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Every word of ``counts`` (``word``, once each, and ``n``) with its usual spelling.

    ``n_near`` is the number of words one character apart.  ``form`` is the most
    frequent of them (ties: the first in code-point order) if it occurs ``ratio``
    times as often as the word or more, and ``form_n`` its count; else both are
    null.  ``root`` is where the forms lead in the end, the word itself without
    one.  A null or empty word has no near words.
    """
    # Structs compare by count first; of equal counts the smaller word has to win.
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = counts.select("word", "n").join(near, "word", "left")
    usual = -F.col("best.less") >= ratio * F.col("n")
    found = stored(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "variants",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
