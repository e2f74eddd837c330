"""Character, word and punctuation counts over review text.

NULL text counts as empty and nothing is normalised, so markup such as
``<br />`` counts as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlake.functions.scalars import WHITESPACE_CLASS, col

NON_WHITESPACE_RUN = "[^ \\t\\n\\r\\f\\x0B]+"
SENTENCE_END_RUN = "[.!?]+"
VOWEL_RUN = "[aeiouyAEIOUY]+"
# Tokens for sentiment scoring: maximal runs of letters of any script and the
# ASCII apostrophe.
TOKEN_PATTERN = "[\\p{L}']+"


def _text(c: Column | str) -> Column:
    return F.coalesce(col(c), F.lit(""))


def char_count(c: Column | str) -> Column:
    """Unicode code points."""
    return F.length(_text(c))


def word_count(c: Column | str) -> Column:
    return F.regexp_count(_text(c), F.lit(NON_WHITESPACE_RUN))


def non_whitespace_chars(c: Column | str) -> Column:
    return F.length(F.regexp_replace(_text(c), WHITESPACE_CLASS, ""))


def occurrences(c: Column | str, ch: str) -> Column:
    """Occurrences of one character."""
    t = _text(c)
    return F.length(t) - F.length(F.replace(t, F.lit(ch), F.lit("")))


def has_caps(c: Column | str) -> Column:
    """Three or more consecutive ASCII capitals."""
    return _text(c).rlike("[A-Z]{3}")


def sentence_count(c: Column | str) -> Column:
    """Runs of sentence-ending marks, at least 1."""
    return F.greatest(F.regexp_count(_text(c), F.lit(SENTENCE_END_RUN)), F.lit(1))


def syllable_count(c: Column | str, words: Column) -> Column:
    """Vowel runs (ASCII, either case), at least the word count."""
    return F.greatest(F.regexp_count(_text(c), F.lit(VOWEL_RUN)), words)


def tokens(c: Column | str) -> Column:
    """Sentiment tokens in order; empty for NULL text."""
    return F.regexp_extract_all(_text(c), F.lit(TOKEN_PATTERN), 0)
