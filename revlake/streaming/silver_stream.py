"""Landed reviews as a stream: Silver kept current, and a live yearly summary.

Both jobs read a landing folder of review files with the raw review schema,
oldest files first.  A review delivered again (equal in every column but
``landed_at``) is dropped across micro-batches by a 128-bit key of its
columns, so the deduplication state holds 16 bytes per distinct review
rather than its text.  No watermark is set: reviews may land years after
they were written and must still count.  Progress and state live in the
checkpoint folder, so a restart resumes without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions import measures as M
from revlake.functions import scalars as S
from revlake.operators.silver import one_row_per_key, prefix_metadata
from revlake.session import configure
from revlake.sources import schemas

REVIEW_COLUMNS = [f.name for f in schemas.RAW_REVIEWS.fields if f.name != "landed_at"]

# Deduplication state grows with the number of distinct reviews, so it is
# kept in RocksDB (on local disk, off the JVM heap) rather than in memory.
# Spark records the provider in the checkpoint, so restarts keep using it.
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    configure(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)


# Landed files taken per micro-batch.
FILES_PER_BATCH = 16


def landed_reviews(spark: SparkSession, landing_path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The landing folder as a stream, oldest files first."""
    return (
        spark.readStream.schema(schemas.RAW_REVIEWS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_path)
    )


def distinct_reviews(stream: DataFrame) -> DataFrame:
    """Drop repeat deliveries across micro-batches."""
    return (
        stream.withColumns(S.row_key(stream.schema, REVIEW_COLUMNS))
        .dropDuplicates(["_k1", "_k2"])
        .drop("_k1", "_k2", "landed_at")
    )


def clean_stream(stream: DataFrame, meta: DataFrame) -> DataFrame:
    """Streamed Silver rows: distinct reviews joined to one metadata row per
    key (the same choice as the batch job), typed time, rating and price."""
    products = one_row_per_key(
        meta, "parent_asin", ["title", "main_category", "price", "details", "rating_number", "rating_count"]
    )
    joined = distinct_reviews(stream).join(prefix_metadata(products), "parent_asin", "left")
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
    )


def stream_reviews_to_silver(
    spark: SparkSession, landing_path: str, meta: DataFrame, silver_path: str, checkpoint_path: str
) -> DataFrame:
    """Process everything landed so far into Silver (appended, partitioned by
    ``review_year``) and return the Silver table."""
    _prepare(spark)
    query = (
        clean_stream(landed_reviews(spark, landing_path), meta)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("review_year")
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start(silver_path)
    )
    query.awaitTermination()
    return spark.read.schema(schemas.SILVER).parquet(silver_path).select(*[f.name for f in schemas.SILVER.fields])


def year_summary_state(silver_stream: DataFrame) -> DataFrame:
    """The yearly summary as a streaming aggregation over streamed Silver rows."""
    rating = F.coalesce("rating", "overall")
    return silver_stream.groupBy(F.col("review_year").alias("year")).agg(
        M.rows().alias("reviews_cnt"),
        F.avg(rating).alias("avg_rating"),
        M.fraction(rating >= 4).alias("positive_pct"),
        M.fraction(rating <= 2).alias("negative_pct"),
        F.avg(S.verified_flag("verified_purchase").cast("double")).alias("pct_verified"),
    )


def stream_year_summary(
    spark: SparkSession, landing_path: str, meta: DataFrame, summary_path: str, checkpoint_path: str
) -> DataFrame:
    """Keep the yearly summary current as reviews land; returns the summary.

    Aggregate state per year lives in the checkpoint.  Each micro-batch writes
    the complete current summary (a few rows) under ``epoch=<batch id>``; a
    replayed batch rewrites its own epoch, and an unfinished write leaves only
    hidden temporary files, so readers of the latest epoch never see a partial
    summary.
    """
    _prepare(spark)
    root = summary_path.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/epoch={batch_id}")

    query = (
        year_summary_state(clean_stream(landed_reviews(spark, landing_path), meta))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_summary(spark, root)


def latest_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The summary of the latest completed micro-batch."""
    epochs = spark.read.parquet(summary_path)
    latest = epochs.agg(F.max("epoch")).first()[0]
    return epochs.where(F.col("epoch") == F.lit(latest)).select(
        "year", "reviews_cnt", "avg_rating", "positive_pct", "negative_pct", "pct_verified"
    )
