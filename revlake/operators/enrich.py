"""Review enrichment: from review rows to the 72-column Gold review fact.

Each function takes a frame with the raw review columns (``user_id``,
``parent_asin``, ``asin``, ``timestamp``, ``title``, ``text``, votes, ratings,
``verified_purchase``) and adds its columns under their Gold names, keeping
the rest, so the steps chain with ``DataFrame.transform``.  Only product
matching joins; everything else is a per-row projection.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.functions import buckets as B
from revlake.functions import scalars as S
from revlake.functions import text as TX
from revlake.operators import sentiment as SE
from revlake.operators import silver_sql as _Q
from revlake.operators.silver import one_row_per_key
from revlake.sources import schemas


def conform_reviews(df: DataFrame) -> DataFrame:
    """Review id, renamed fields, merged synonyms, boolean verified flag and
    epoch-second time.  ``rating``, ``helpful_votes`` and ``total_votes`` are
    replaced by their conformed values."""
    helpful = F.coalesce("helpful_vote", "helpful_votes")
    event_ts = S.epoch_millis_to_ntz("timestamp")
    return df.withColumns(
        {
            "review_id": S.review_id("user_id", "parent_asin", "timestamp", "text"),
            "reviewer_id": F.col("user_id"),
            "review_text": F.col("text"),
            "summary": F.col("title"),
            "helpful_votes": helpful,
            "total_votes": F.coalesce(F.col("total_votes"), helpful),
            "is_verified": S.is_verified("verified_purchase"),
            "unix_ts": S.floor_div("timestamp", 1000),
            "review_time": F.date_format(event_ts, "yyyy-MM-dd HH:mm:ss"),
            "rating": F.coalesce(S.clean_rating("rating"), S.clean_rating("overall")),
        }
    )


def calendar_features(df: DataFrame) -> DataFrame:
    """Calendar parts of the review time (epoch milliseconds, UTC)."""
    ts = S.epoch_millis_to_ntz("timestamp")
    staged = df.withColumn("review_date", F.to_date(ts))
    d = F.col("review_date")
    month = F.month(d)
    dow = F.dayofweek(d)
    return staged.withColumns(
        {
            "review_year": F.year(d),
            "review_month": month,
            "review_quarter": F.quarter(d),
            "day_of_month": F.dayofmonth(d),
            "day_of_week": dow,
            "week_of_year": F.weekofyear(d),
            "is_weekend": dow.isin(1, 7),
            "season": B.season(month),
            "is_holiday_season": month.isin(11, 12),
            "is_month_start": F.dayofmonth(d) == 1,
            "is_month_end": d == F.last_day(d),
            "period": B.period(F.year(d)),
        }
    )


def product_dimension(meta: DataFrame) -> DataFrame:
    """One row per product key with its number of raw rows and the conformed
    columns of one chosen row (see ``one_row_per_key``)."""
    picked = one_row_per_key(
        meta,
        "parent_asin",
        ["title", "main_category", "price", "details", "store", "rating_number", "rating_count"],
        count_as="meta_rows",
    )
    return picked.select(
        "parent_asin",
        "meta_rows",
        F.col("title").alias("product_title"),
        "main_category",
        S.parse_price("price").alias("product_price"),
        S.brand_of("details").alias("brand"),
        "store",
        F.coalesce("rating_number", "rating_count").alias("rating_number"),
    )


def unified_key() -> F.Column:
    """``parent_asin`` unless NULL or empty, else ``asin``; not trimmed."""
    p = F.col("parent_asin")
    return F.when(p.isNull() | (p == F.lit("")), F.col("asin")).otherwise(p)


def match_products(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach one product row by the unified key, with how it matched.

    ``dimension`` is ``product_dimension`` output.  The join is a left
    equi-join; Spark broadcasts the dimension when its measured size allows
    and otherwise sort-merges, splitting a hot product's partition.
    """
    products = dimension.select(
        F.col("parent_asin").alias("_product_key"),
        F.lit(True).alias("_matched"),
        "product_title",
        "main_category",
        "product_price",
        "brand",
        "store",
    )
    keyed = df.drop(*[c for c in ("product_title", "main_category", "product_price", "brand", "store") if c in df.columns])
    keyed = keyed.withColumn("asin_unified", unified_key())
    joined = keyed.join(products, keyed["asin_unified"] == products["_product_key"], "left")
    p = F.col("parent_asin")
    from_parent = p.isNotNull() & (p != F.lit(""))
    match_type = (
        F.when(F.col("_matched").isNull(), "unmatched").when(from_parent, "parent_asin").otherwise("asin")
    )
    return joined.withColumn("match_type", match_type).drop("_product_key", "_matched")


def text_features(df: DataFrame) -> DataFrame:
    words = TX.word_count("text")
    staged = df.withColumn("word_count", words)
    w = F.col("word_count")
    excl = TX.occurrences("text", "!")
    return staged.withColumns(
        {
            "review_length": TX.char_count("text"),
            "summary_length": TX.char_count("title"),
            "avg_word_length": F.when(w > 0, TX.non_whitespace_chars("text") / w),
            "question_count": TX.occurrences("text", "?"),
            "exclamation_count": excl,
            "has_exclamation": excl > 0,
            "has_caps": TX.has_caps("text"),
        }
    )


def readability(df: DataFrame) -> DataFrame:
    """Flesch (1948) reading ease and a 0-1 complexity score; needs
    ``word_count`` (``text_features``)."""
    w = F.col("word_count")
    sentences = TX.sentence_count("text")
    syllables = TX.syllable_count("text", w)
    ease = F.lit(206.835) - F.lit(1.015) * w / sentences - F.lit(84.6) * syllables / w
    staged = df.withColumn("reading_ease", F.when(w > 0, ease))
    e = F.col("reading_ease")
    clamped = F.least(F.greatest(F.lit(1.0) - e / F.lit(100.0), F.lit(0.0)), F.lit(1.0))
    return staged.withColumn("complexity_score", F.when(e.isNotNull(), clamped))


def rating_features(df: DataFrame) -> DataFrame:
    """Helpfulness ratio and rating category; needs ``conform_reviews``."""
    tv = F.col("total_votes")
    r = F.col("rating")
    return df.withColumns(
        {
            "helpfulness_ratio": F.when(tv != 0, F.col("helpful_votes") / tv),
            "rating_category": F.when(r >= 4, "high").when(r <= 2, "low").when(r.isNotNull(), "medium"),
        }
    )


def sentiment_features(
    df: DataFrame, lexicon: DataFrame, weights: SE.EnsembleWeights = SE.EnsembleWeights(), text: str = "text"
) -> DataFrame:
    """The seven lexicon scores of the column ``text`` and the ensemble columns."""
    return SE.ensemble(SE.score_text(df, lexicon, text), weights)


def rating_alignment(df: DataFrame) -> DataFrame:
    rc = F.col("rating_category")
    fs = F.col("final_sentiment")
    aligned = ((rc == "high") & (fs == "positive")) | ((rc == "low") & (fs == "negative")) | ((rc == "medium") & (fs == "neutral"))
    return df.withColumn(
        "rating_sentiment_alignment",
        F.when(rc.isNull() | fs.isNull(), F.lit(None).cast("string")).when(aligned, "aligned").otherwise("misaligned"),
    )


def quality_features(df: DataFrame) -> DataFrame:
    """Presence flags, completeness and quality score; needs conformed,
    text, rating, sentiment and product columns."""
    body = ~S.blank("text")
    headline = ~S.blank("title")
    has_rating = F.col("rating").isNotNull()
    has_sentiment = F.col("final_sentiment").isNotNull()
    has_text = body | headline
    complete = has_text & has_rating
    present = body.cast("int") + headline.cast("int") + has_rating.cast("int") + F.col("timestamp").isNotNull().cast("int")
    quality = (
        F.lit(0.4) * F.least(F.col("word_count") / F.lit(100.0), F.lit(1.0))
        + F.lit(0.3) * F.coalesce(F.col("helpfulness_ratio"), F.lit(0.0))
        + F.lit(0.3) * F.when(F.col("is_verified"), F.lit(1.0)).otherwise(F.lit(0.0))
    )
    return df.withColumns(
        {
            "has_text": has_text,
            "has_review_text": body,
            "has_rating": has_rating,
            "has_sentiment": has_sentiment,
            "is_complete": complete,
            "is_complete_record": complete & has_sentiment & F.col("asin_unified").isNotNull(),
            "review_completeness": present / F.lit(4.0),
            "review_quality_score": quality,
        }
    )


@dataclass(frozen=True)
class RunInfo:
    """Lineage stamped on every Gold row; passed in so reruns are repeatable."""

    processed_timestamp: dt.datetime = dt.datetime(2024, 1, 1)
    processing_batch_id: str = "batch-0"
    sentiment_model_version: str = "lexicon-ensemble-1"
    analysis_date: dt.date = dt.date(2024, 1, 1)
    data_source: str = "reviews"
    sentiment_analysis_method: str = "lexicon valence + polarity + rule ensemble"
    processing_environment: str = "spark"
    processing_cluster: str = "default"


def stamp_lineage(df: DataFrame, run: RunInfo) -> DataFrame:
    return df.withColumns(
        {
            "processed_timestamp": F.lit(run.processed_timestamp).cast("timestamp_ntz"),
            "processing_batch_id": F.lit(run.processing_batch_id),
            "sentiment_model_version": F.lit(run.sentiment_model_version),
            "analysis_date": F.lit(run.analysis_date).cast("date"),
            "data_source": F.lit(run.data_source),
            "sentiment_analysis_method": F.lit(run.sentiment_analysis_method),
            "processing_environment": F.lit(run.processing_environment),
            "processing_cluster": F.lit(run.processing_cluster),
        }
    )


def _by_year(reviews: DataFrame) -> DataFrame:
    years = reviews.withColumn("_year", F.year(S.epoch_millis_to_ntz("timestamp")))
    return years.hint("rebalance", "_year").drop("_year")


def gold_fact(
    reviews: DataFrame, meta: DataFrame, lexicon: DataFrame, run: RunInfo = RunInfo(), keep: tuple[str, ...] = (),
    spread: bool = False,
) -> DataFrame:
    """The 72-column enriched review fact, in declared column order, with the columns ``keep`` behind.

    ``reviews`` holds raw review columns (Silver rows do too); ``meta`` is raw
    product metadata, reduced here to one row per key and matched on the
    unified key, replacing any product columns the reviews carry.  ``spread``
    deals the rows to tasks by review year, ready to be written by it, before
    the derived columns make them wide.
    """
    raw_cols = ["user_id", "parent_asin", "asin", "timestamp", "title", "text", "rating", "overall",
                "helpful_vote", "helpful_votes", "total_votes", "verified_purchase"]
    base = reviews.select(*[c for c in raw_cols if c in reviews.columns], *keep)
    for name in raw_cols:
        if name not in base.columns:
            dtype = schemas.RAW_REVIEWS[name].dataType
            base = base.withColumn(name, F.lit(None).cast(dtype))
    enriched = (
        # Join while rows are narrow; everything after is computed row by row.
        base.transform(lambda d: match_products(d, product_dimension(meta)))
        .transform(lambda d: _by_year(d) if spread else d)
        .transform(conform_reviews)
        .transform(calendar_features)
        .transform(text_features)
        .transform(readability)
        .transform(rating_features)
        .transform(lambda d: sentiment_features(d, lexicon))
        .transform(rating_alignment)
        .transform(quality_features)
        .transform(lambda d: stamp_lineage(d, run))
    )
    return enriched.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.GOLD_FACT.fields], *keep)


# Reference SQL (DuckDB) of the per-review queries over the raw tables.

_RID = _Q.review_id_sql()
_WS_RUN = "[^ \\t\\n\\r\\f\\v]+"
_T = "coalesce(\"text\", '')"

CONFORM_REVIEWS_SQL = f"""
SELECT {_RID} AS review_id, user_id AS reviewer_id, "text" AS review_text, title AS summary,
       coalesce(helpful_vote, helpful_votes) AS helpful_votes,
       coalesce(total_votes, helpful_vote, helpful_votes) AS total_votes,
       {_Q.verified_flag_sql("verified_purchase")} = 1 AS is_verified,
       CAST(floor("timestamp" / 1000) AS BIGINT) AS unix_ts,
       strftime(epoch_ms("timestamp"), '%Y-%m-%d %H:%M:%S') AS review_time,
       coalesce({_Q.clean_rating_sql("rating")}, {_Q.clean_rating_sql("overall")}) AS rating
FROM reviews
"""

CALENDAR_FEATURES_SQL = f"""
WITH t AS (SELECT {_RID} AS review_id, CAST(epoch_ms("timestamp") AS DATE) AS d FROM reviews)
SELECT review_id, d AS review_date,
       CAST(year(d) AS INTEGER) AS review_year, CAST(month(d) AS INTEGER) AS review_month,
       CAST(quarter(d) AS INTEGER) AS review_quarter, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       dayofweek(d) IN (0, 6) AS is_weekend,
       CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
            WHEN month(d) IN (6, 7, 8) THEN 'Summer' WHEN month(d) IN (9, 10, 11) THEN 'Fall' END AS season,
       month(d) IN (11, 12) AS is_holiday_season,
       day(d) = 1 AS is_month_start,
       d = last_day(d) AS is_month_end,
       CASE WHEN d IS NULL THEN NULL WHEN year(d) < 2020 THEN 'Historical (1996-2019)' ELSE 'Recent (2020-2023)' END AS period
FROM t
"""

_WORDS = f"len(regexp_extract_all({_T}, '{_WS_RUN}'))"

TEXT_FEATURES_SQL = f"""
SELECT {_RID} AS review_id,
       CAST(length({_T}) AS INTEGER) AS review_length,
       CAST(length(coalesce(title, '')) AS INTEGER) AS summary_length,
       CAST({_WORDS} AS INTEGER) AS word_count,
       CASE WHEN {_WORDS} > 0
            THEN length(regexp_replace({_T}, '[ \\t\\n\\r\\f\\v]', '', 'g')) / {_WORDS} END AS avg_word_length,
       CAST(length({_T}) - length(replace({_T}, '?', '')) AS INTEGER) AS question_count,
       CAST(length({_T}) - length(replace({_T}, '!', '')) AS INTEGER) AS exclamation_count,
       length({_T}) - length(replace({_T}, '!', '')) > 0 AS has_exclamation,
       regexp_matches({_T}, '[A-Z]{{3}}') AS has_caps
FROM reviews
"""

READABILITY_SCORES_SQL = f"""
WITH c AS (
    SELECT {_RID} AS review_id, {_WORDS} AS words,
           greatest(len(regexp_extract_all({_T}, '[.!?]+')), 1) AS sentences,
           greatest(len(regexp_extract_all({_T}, '[aeiouyAEIOUY]+')), {_WORDS}) AS syllables
    FROM reviews
), e AS (
    SELECT review_id,
           CASE WHEN words > 0 THEN 206.835::DOUBLE - 1.015::DOUBLE * words / sentences
                                    - 84.6::DOUBLE * syllables / words END AS reading_ease
    FROM c
)
SELECT review_id, reading_ease,
       CASE WHEN reading_ease IS NOT NULL THEN least(greatest(1.0::DOUBLE - reading_ease / 100.0::DOUBLE, 0.0), 1.0) END
           AS complexity_score
FROM e
"""

RATING_FEATURES_SQL = f"""
WITH c AS (
    SELECT {_RID} AS review_id, coalesce(helpful_vote, helpful_votes) AS helpful,
           coalesce(total_votes, helpful_vote, helpful_votes) AS total,
           coalesce({_Q.clean_rating_sql("rating")}, {_Q.clean_rating_sql("overall")}) AS rating
    FROM reviews
)
SELECT review_id,
       CASE WHEN total <> 0 THEN helpful::DOUBLE / total END AS helpfulness_ratio,
       CASE WHEN rating >= 4 THEN 'high' WHEN rating <= 2 THEN 'low' WHEN rating IS NOT NULL THEN 'medium' END
           AS rating_category
FROM c
"""

MATCH_PRODUCTS_SQL = f"""
WITH {_Q.PRODUCTS_CTE},
r AS (
    SELECT {_RID} AS review_id, parent_asin,
           CASE WHEN parent_asin IS NULL OR parent_asin = '' THEN asin ELSE parent_asin END AS asin_unified
    FROM reviews
)
SELECT r.review_id, r.asin_unified, p.title AS product_title, p.main_category,
       {_Q.price_sql("p.price")} AS product_price,
       coalesce({_Q.brand_expr("p.details", "brand")}, {_Q.brand_expr("p.details", "Brand")}) AS brand,
       p.store,
       CASE WHEN p.parent_asin IS NULL THEN 'unmatched'
            WHEN r.parent_asin IS NULL OR r.parent_asin = '' THEN 'asin' ELSE 'parent_asin' END AS match_type
FROM r LEFT JOIN products p ON r.asin_unified = p.parent_asin
"""

PRODUCT_DIMENSION_SQL = f"""
WITH {_Q.PRODUCTS_CTE}
SELECT parent_asin, meta_rows, title AS product_title, main_category, {_Q.price_sql("price")} AS product_price,
       coalesce({_Q.brand_expr("details", "brand")}, {_Q.brand_expr("details", "Brand")}) AS brand,
       store, coalesce(rating_number, rating_count) AS rating_number
FROM products
"""


def _blank_sql(c: str) -> str:
    return f"regexp_full_match(coalesce({c}, ''), '[ \\t\\n\\r\\f\\v]*')"


_RATING = f"coalesce({_Q.clean_rating_sql('rating')}, {_Q.clean_rating_sql('overall')})"
_RATING_CATEGORY = (
    f"CASE WHEN {_RATING} >= 4 THEN 'high' WHEN {_RATING} <= 2 THEN 'low' "
    f"WHEN {_RATING} IS NOT NULL THEN 'medium' END"
)

RATING_ALIGNMENT_SQL = "WITH " + SE.SCORED_CTE + f""",
c AS (SELECT review_id, {_RATING_CATEGORY} AS rating_category, final_sentiment FROM scored)
SELECT review_id, rating_category, final_sentiment,
       CASE WHEN rating_category IS NULL OR final_sentiment IS NULL THEN NULL
            WHEN (rating_category = 'high' AND final_sentiment = 'positive')
              OR (rating_category = 'low' AND final_sentiment = 'negative')
              OR (rating_category = 'medium' AND final_sentiment = 'neutral') THEN 'aligned'
            ELSE 'misaligned' END AS rating_sentiment_alignment
FROM c
"""

QUALITY_FEATURES_SQL = "WITH " + SE.SCORED_CTE + f""",
c AS (
    SELECT review_id, final_sentiment,
           NOT {_blank_sql('"text"')} AS body, NOT {_blank_sql('title')} AS headline,
           {_RATING} IS NOT NULL AS has_rating, "timestamp" IS NOT NULL AS dated,
           CASE WHEN parent_asin IS NULL OR parent_asin = '' THEN asin ELSE parent_asin END AS asin_unified,
           {_WORDS} AS words,
           coalesce(helpful_vote, helpful_votes) AS helpful,
           coalesce(total_votes, helpful_vote, helpful_votes) AS total,
           {_Q.verified_flag_sql("verified_purchase")} = 1 AS verified
    FROM scored
)
SELECT review_id,
       body OR headline AS has_text,
       body AS has_review_text,
       has_rating,
       final_sentiment IS NOT NULL AS has_sentiment,
       (body OR headline) AND has_rating AS is_complete,
       (body OR headline) AND has_rating AND final_sentiment IS NOT NULL AND asin_unified IS NOT NULL AS is_complete_record,
       (CAST(body AS INTEGER) + CAST(headline AS INTEGER) + CAST(has_rating AS INTEGER) + CAST(dated AS INTEGER)) / 4.0::DOUBLE
           AS review_completeness,
       0.4::DOUBLE * least(words / 100.0::DOUBLE, 1.0::DOUBLE)
         + 0.3::DOUBLE * coalesce(CASE WHEN total <> 0 THEN helpful::DOUBLE / total END, 0.0::DOUBLE)
         + 0.3::DOUBLE * (CASE WHEN verified THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS review_quality_score
FROM c
"""
