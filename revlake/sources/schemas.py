"""Declared schemas of every layer.

Types follow the tables as delivered: integer vote and rating counts, double
ratings and prices, epoch-millisecond ``timestamp`` and JSON text for the
open-ended ``details`` object.  Widths of the text columns are not enforced.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_REVIEWS = _schema(
    ("parent_asin", _S),
    ("asin", _S),
    ("user_id", _S),
    ("rating", _D),
    ("overall", _D),
    ("title", _S),
    ("text", _S),
    ("images", _S),
    ("helpful_vote", _I),
    ("helpful_votes", _I),
    ("total_votes", _I),
    ("verified_purchase", _S),
    ("timestamp", _L),
    ("landed_at", T.TimestampType()),
)

_IMAGE = T.StructType([T.StructField(n, _S, True) for n in ("thumb", "large", "variant", "hi_res")])
_VIDEO = T.StructType([T.StructField(n, _S, True) for n in ("title", "url", "user_id")])

RAW_PRODUCT_META = _schema(
    ("parent_asin", _S),
    ("main_category", _S),
    ("title", _S),
    ("average_rating", _D),
    ("rating_number", _I),
    ("rating_count", _I),
    ("features", T.ArrayType(_S, True)),
    ("description", T.ArrayType(_S, True)),
    ("price", _S),
    ("images", T.ArrayType(_IMAGE, True)),
    ("videos", T.ArrayType(_VIDEO, True)),
    ("store", _S),
    ("categories", T.ArrayType(_S, True)),
    ("details", _S),
)

LEXICON = _schema(
    ("token", _S),
    ("valence", _D),
    ("polarity", _D),
    ("subjectivity", _D),
    ("role", _S),
)

# Silver review table: one row per distinct review, with the chosen metadata
# row's product columns.  Written partitioned by review_year.
SILVER = _schema(
    ("review_year", _I),
    ("event_ts", T.TimestampNTZType()),
    ("rating", _D),
    ("overall", _D),
    ("product_price", _D),
    ("helpful_vote", _I),
    ("helpful_votes", _I),
    ("rating_number", _I),
    ("rating_count", _I),
    ("verified_purchase", _S),
    ("parent_asin", _S),
    ("product_title", _S),
    ("main_category", _S),
    ("product_details", _S),
    ("title", _S),
    ("text", _S),
    ("user_id", _S),
    ("asin", _S),
    ("total_votes", _I),
    ("timestamp", _L),
)

# Metadata columns that take the ``product_`` prefix when reviews and
# metadata are merged, because reviews carry columns of the same name.
PREFIXED_META_COLUMNS = (
    "title",
    "images",
    "description",
    "features",
    "price",
    "store",
    "details",
    "categories",
    "videos",
)

# The merged review + metadata table as exported to CSV: list and struct
# columns are JSON text there.
MERGED = _schema(
    ("parent_asin", _S),
    ("asin", _S),
    ("user_id", _S),
    ("rating", _D),
    ("overall", _D),
    ("title", _S),
    ("text", _S),
    ("images", _S),
    ("helpful_vote", _I),
    ("helpful_votes", _I),
    ("total_votes", _I),
    ("verified_purchase", _S),
    ("timestamp", _L),
    ("landed_at", T.TimestampType()),
    ("main_category", _S),
    ("product_title", _S),
    ("average_rating", _D),
    ("rating_number", _I),
    ("rating_count", _I),
    ("product_features", _S),
    ("product_description", _S),
    ("product_price", _S),
    ("product_images", _S),
    ("product_videos", _S),
    ("product_store", _S),
    ("product_categories", _S),
    ("product_details", _S),
)

# The enriched Gold review fact, 72 columns in declared order.
GOLD_FACT = _schema(
    ("review_id", _S),
    ("reviewer_id", _S),
    ("review_text", _S),
    ("summary", _S),
    ("helpful_votes", _I),
    ("total_votes", _I),
    ("is_verified", _B),
    ("unix_ts", _L),
    ("review_time", _S),
    ("review_year", _I),
    ("review_month", _I),
    ("review_quarter", _I),
    ("review_length", _I),
    ("summary_length", _I),
    ("word_count", _I),
    ("helpfulness_ratio", _D),
    ("rating_category", _S),
    ("period", _S),
    ("has_text", _B),
    ("has_rating", _B),
    ("is_complete", _B),
    ("rating", _D),
    ("asin_unified", _S),
    ("product_title", _S),
    ("main_category", _S),
    ("product_price", _D),
    ("brand", _S),
    ("store", _S),
    ("match_type", _S),
    ("vader_compound", _D),
    ("vader_positive", _D),
    ("vader_neutral", _D),
    ("vader_negative", _D),
    ("textblob_polarity", _D),
    ("textblob_subjectivity", _D),
    ("rule_based_score", _D),
    ("ensemble_score", _D),
    ("final_sentiment", _S),
    ("sentiment_confidence", _D),
    ("has_exclamation", _B),
    ("has_caps", _B),
    ("question_count", _I),
    ("exclamation_count", _I),
    ("avg_word_length", _D),
    ("reading_ease", _D),
    ("complexity_score", _D),
    ("sentiment_intensity", _S),
    ("rating_sentiment_alignment", _S),
    ("review_quality_score", _D),
    ("sentiment_volatility", _D),
    ("text_emotionality", _D),
    ("review_completeness", _D),
    ("processed_timestamp", T.TimestampNTZType()),
    ("processing_batch_id", _S),
    ("sentiment_model_version", _S),
    ("analysis_date", T.DateType()),
    ("review_date", T.DateType()),
    ("data_source", _S),
    ("sentiment_analysis_method", _S),
    ("processing_environment", _S),
    ("processing_cluster", _S),
    ("is_weekend", _B),
    ("season", _S),
    ("is_holiday_season", _B),
    ("day_of_week", _I),
    ("day_of_month", _I),
    ("week_of_year", _I),
    ("is_month_start", _B),
    ("is_month_end", _B),
    ("has_review_text", _B),
    ("has_sentiment", _B),
    ("is_complete_record", _B),
)

GOLD_COLUMNS = tuple(f.name for f in GOLD_FACT.fields)
