"""Scalar column functions used across the layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trimmed, lower-cased spellings of a verified purchase.
VERIFIED_WORDS = ("true", "t", "yes", "y", "1")

# White space as the word and edge-trim rules understand it: space, tab, line
# feed, carriage return, form feed and vertical tab.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\\z"

# First and last epoch millisecond of the years 1 to 9999.
EPOCH_MILLIS = (-62135596800000, 253402300799999)

UNIT_SEPARATOR = "\u001f"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_token(c: Column | str) -> Column:
    """Lower case after removing edge spaces (spaces only, as in SQL TRIM)."""
    return F.lower(F.trim(col(c)))


def is_integer_text(c: Column | str) -> Column:
    return col(c).rlike("^[+-]?[0-9]+\\z")


def is_verified(c: Column | str) -> Column:
    """True when a free-form verified flag means yes; False otherwise, NULL too.

    Accepted: a verified word after trimming and lower-casing, or any integer
    other than zero (``2`` and ``-1`` count, ``0`` and ``1.0`` do not).
    """
    token = normalize_token(c)
    nonzero_integer = is_integer_text(token) & ~token.rlike("^[+-]?0+\\z")
    return F.coalesce(token.isin(*VERIFIED_WORDS) | nonzero_integer, F.lit(False))


def verified_flag(c: Column | str) -> Column:
    """``is_verified`` as a 0/1 integer."""
    return F.when(is_verified(c), F.lit(1)).otherwise(F.lit(0))


def strip_edges(c: Column | str) -> Column:
    """Remove edge white space (any of the white-space characters)."""
    return F.regexp_replace(col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", "")


def parse_price(c: Column | str) -> Column:
    """A scraped price as a double: a plain decimal number after edge trimming.

    Anything else (``None``, empty, ``NaN``, currency signs, ranges, thousands
    separators) is NULL.
    """
    text = strip_edges(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def clean_rating(c: Column | str) -> Column:
    """A star rating, NULL when NaN or outside 1 to 5."""
    r = col(c)
    return F.when(~F.isnan(r) & (r >= 1) & (r <= 5), r)


def epoch_millis_to_ntz(c: Column | str) -> Column:
    """Epoch milliseconds as a UTC date-time without zone, independent of the
    session time zone.  NULL outside the years 1 to 9999, where a timestamp in
    a finer unit ends up."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    known = F.when(col(c).between(*EPOCH_MILLIS), col(c))
    return F.timestamp_add("MILLISECOND", known, epoch)


def floor_div(c: Column | str, divisor: int) -> Column:
    """Integer division rounded down, also for negative values."""
    x = col(c)
    return ((x - F.pmod(x, F.lit(divisor))) / F.lit(divisor)).cast("long")


def review_id(user_id: Column | str, parent_asin: Column | str, timestamp: Column | str, text: Column | str) -> Column:
    """Stable review key: lower-case hex SHA-256 of reviewer, product, epoch
    and text joined by U+001F, NULL read as empty."""
    parts = [
        F.coalesce(col(user_id), F.lit("")),
        F.coalesce(col(parent_asin), F.lit("")),
        F.coalesce(col(timestamp).cast("string"), F.lit("")),
        F.coalesce(col(text), F.lit("")),
    ]
    return F.sha2(F.concat_ws(UNIT_SEPARATOR, *parts), 256)


def json_scalar(c: Column | str, key: str) -> Column:
    """The text of a string or number at ``key`` of a JSON object held as text.

    Keys match exactly (case-sensitive).  NULL when the text is not valid JSON,
    is not an object, lacks the key, or holds an object, array, boolean or
    null there.
    """
    doc = F.try_parse_json(col(c))
    value = F.try_variant_get(doc, f"$.{key}", "variant")
    kind = F.schema_of_variant(value)
    scalar = (kind == "STRING") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    is_object = F.schema_of_variant(doc).startswith("OBJECT")
    return F.when(is_object & scalar, F.try_variant_get(doc, f"$.{key}", "string"))


def brand_of(details: Column | str) -> Column:
    """Brand from product details: key ``brand``, else ``Brand``, else NULL."""
    return F.coalesce(json_scalar(details, "brand"), json_scalar(details, "Brand"))


def left_chars(c: Column | str, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substring(col(c), 1, n)


def blank(c: Column | str) -> Column:
    """True for NULL or text made only of white space."""
    x = col(c)
    return x.isNull() | x.rlike(f"^{WHITESPACE_CLASS}*\\z")


def row_key(df_schema, columns: list[str]) -> dict[str, Column]:
    """A 128-bit key of a row's values: two 64-bit hashes with different
    seeds, as columns ``_k1`` and ``_k2``.

    Each value is hashed with its NULL marker, so (NULL, 'x') and ('x', NULL)
    differ, and -0.0 is folded into 0.0 as Spark's grouping does.  Equal rows
    share a key; two different rows collide with probability about 2^-128,
    negligible even for 10^11 rows.  Grouping on the key instead of on the
    values lets a shuffle carry 16 bytes per row in place of its text, and
    lets Catalyst drop every column the query never reads.
    """
    from pyspark.sql import types as T

    types = {f.name: f.dataType for f in df_schema.fields}
    parts: list[Column] = []
    for name in columns:
        c = F.col(name)
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0).cast(types[name])).otherwise(c)
        parts += [F.col(name).isNull(), c]
    return {"_k1": F.xxhash64(*parts), "_k2": F.xxhash64(F.lit("second seed"), *parts)}
