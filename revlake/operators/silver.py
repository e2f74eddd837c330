"""Bronze to Silver: clean reviews, one metadata row per product, join.

Silver holds one row per distinct landed review (rows equal in every column
but ``landed_at`` count once), joined to exactly one metadata row of its
``parent_asin``.  Time, rating and price are typed here; undated reviews stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.functions import scalars as S
from revlake.sources import schemas
from revlake.sources.readers import conform

# Scalar metadata columns that decide which of a key's rows is kept, in order
# of preference: the largest rating count first (re-scrapes only see counts
# grow, so it is the latest scrape), then the larger value of each column.
# Rows equal in all of these give identical product columns downstream.
META_PREFERENCE = (
    "rating_number",
    "rating_count",
    "price",
    "title",
    "main_category",
    "store",
    "details",
    "average_rating",
)


def prefix_metadata(meta: DataFrame) -> DataFrame:
    """Prefix ``product_`` to the metadata columns that clash with review
    columns; names the frame lacks are ignored."""
    mapping = {c: f"product_{c}" for c in schemas.PREFIXED_META_COLUMNS if c in meta.columns}
    return meta.withColumnsRenamed(mapping)


def _preference_key(meta: DataFrame) -> Column:
    parts: list[Column] = []
    present = [c for c in META_PREFERENCE if c in meta.columns]
    for name in present:
        c = F.col(name)
        parts.append(c.isNotNull().alias(f"{name}_known"))
        parts.append(c.alias(name))
    return F.struct(*parts)


def one_row_per_key(meta: DataFrame, key: str = "parent_asin", columns: list[str] | None = None, count_as: str | None = None) -> DataFrame:
    """Keep one metadata row per key, the same row for every column.

    The kept row is the greatest by ``META_PREFERENCE`` (known values before
    unknown ones).  This is one aggregation with map-side partial aggregation,
    so a key repeated across a third of the table still reduces to one row per
    task before the shuffle.  ``count_as`` adds the number of rows of the key.
    """
    columns = [c for c in (columns or meta.columns) if c != key]
    row = F.struct(*[F.col(c) for c in columns])
    aggs = [F.max_by(row, _preference_key(meta)).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = meta.groupBy(key).agg(*aggs)
    extra = [count_as] if count_as else []
    return picked.select(key, *extra, *[F.col("_row")[c].alias(c) for c in columns])


def require_key(df: DataFrame, key: str, side: str) -> None:
    if key not in df.columns:
        raise KeyError(f"'{key}' not found in {side}")


def merge_reviews(reviews: DataFrame, meta: DataFrame, key: str = "parent_asin") -> DataFrame:
    """Left outer join of every review to every metadata row with an equal key.

    Metadata columns that clash with review columns are prefixed first.
    Repeated metadata keys multiply rows; NULL keys never match.  Raises
    ``KeyError`` when either side lacks the key.
    """
    require_key(reviews, key, "reviews")
    require_key(meta, key, "product metadata")
    return reviews.join(prefix_metadata(meta), key, "left")


ROW_KEY = ("_k1", "_k2")


def drop_repeat_reviews(reviews: DataFrame) -> DataFrame:
    """One row per distinct review, ``landed_at`` ignored, with its ``ROW_KEY``.

    Rows are grouped by a 128-bit key of all their values (``row_key``), so
    Catalyst can drop every column the caller never reads before the
    shuffle: a yearly count moves keys and a few numbers, not review texts.
    """
    columns = [c for c in reviews.columns if c != "landed_at"]
    keyed = reviews.withColumns(S.row_key(reviews.schema, columns))
    return keyed.dropDuplicates(list(ROW_KEY)).select(*columns, *ROW_KEY)


def bronze_to_silver(reviews: DataFrame, meta: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Silver rows from Bronze reviews and metadata, in Silver column order.

    With ``whole_rows`` repeats are found on the values themselves, which is
    faster where all columns are written anyway.  One shuffle by time then
    brings repeats together and lays the rows out by year.
    """
    if whole_rows:
        joined = _with_products(reviews.drop("landed_at"), meta)
        return _typed(joined.repartitionByRange("timestamp", "user_id").distinct())
    return clean_reviews(drop_repeat_reviews(reviews), meta)


def clean_reviews(distinct_reviews: DataFrame, meta: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed Silver rows of distinct reviews, with the columns ``keep`` behind them."""
    return _typed(_with_products(distinct_reviews, meta), keep)


def _with_products(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    products = one_row_per_key(
        meta,
        "parent_asin",
        ["title", "main_category", "price", "details", "rating_number", "rating_count"],
    )
    return reviews.join(prefix_metadata(products), "parent_asin", "left")


def _typed(joined: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    event_ts = S.epoch_millis_to_ntz("timestamp")
    return joined.select(
        F.year(event_ts).alias("review_year"),
        event_ts.alias("event_ts"),
        S.clean_rating("rating").alias("rating"),
        S.clean_rating("overall").alias("overall"),
        S.parse_price("product_price").alias("product_price"),
        "helpful_vote",
        "helpful_votes",
        "rating_number",
        "rating_count",
        "verified_purchase",
        "parent_asin",
        "product_title",
        "main_category",
        "product_details",
        "title",
        "text",
        "user_id",
        "asin",
        "total_votes",
        "timestamp",
        *keep,
    )


# Columns that files may spell two ways: (kept name, legacy name).
SYNONYMS = (("rating", "overall"), ("helpful_vote", "helpful_votes"), ("rating_number", "rating_count"))


def coalesce_synonyms(df: DataFrame) -> DataFrame:
    """Each kept name takes its first non-NULL spelling; legacy names go."""
    merged = df.withColumns({keep: F.coalesce(keep, legacy) for keep, legacy in SYNONYMS})
    return merged.drop(*[legacy for _, legacy in SYNONYMS])


def silver_view(silver: DataFrame) -> DataFrame:
    """The typed Silver view: synonyms merged and a 0/1 verified flag.

    Files may hold only one spelling of a synonym pair; absent columns are NULL.
    """
    return coalesce_synonyms(conform(silver, schemas.SILVER)).select(
        "review_year",
        "event_ts",
        "rating",
        "product_price",
        "helpful_vote",
        "rating_number",
        "verified_purchase",
        S.verified_flag("verified_purchase").alias("verified_flag"),
        "parent_asin",
        "product_title",
        "main_category",
        "product_details",
        "title",
        "text",
    )


def filter_dated(df: DataFrame, year_col: str = "review_year") -> DataFrame:
    return df.where(F.col(year_col).isNotNull())


def filter_identified(df: DataFrame, key_col: str = "asin_unified") -> DataFrame:
    """Rows whose product key is neither NULL nor empty after trailing spaces."""
    k = F.col(key_col)
    return df.where(k.isNotNull() & (F.rtrim(k) != F.lit("")))
