"""Analyses on small made-up rows and laws that hold on the tables."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from revlake.operators import opinions, rating_model, repair
from revlake.operators.silver import bronze_to_silver, silver_view
from revlake.sources import readers, schemas, tables

from conftest import spark_rows

TEXT = "this text is long enough to count as a copy"


def test_complaint_words_rank_by_score_then_word(spark):
    low = ["Broken box<br />broken", "broken lid", "late box"]
    high = ["great lid", "great", "great br", "fine"]
    rows = [("a", "low", t) for t in low] + [("a", "high", t) for t in high] + [("b", "low", "broken"), (None, "medium", "broken")]
    df = spark.createDataFrame(rows, "main_category string, rating_category string, review_text string")
    got = [(r.main_category, r.rank, r.word, r.low_reviews, r.high_reviews) for r in opinions.complaint_words(df).orderBy("rank").collect()]
    assert got == [("a", 1, "box", 2, 0), ("a", 2, "broken", 2, 0), ("a", 3, "late", 1, 0), ("a", 4, "lid", 1, 1)]


def test_repairing_twice_changes_nothing_more(spark, data_root):
    root = os.path.join(data_root, "odd")
    reviews, meta = tables.reviews(spark, root), tables.product_meta(spark, root)
    once = repair.repaired_reviews(reviews, meta)
    assert once.count() == reviews.count()
    assert once.where("key_repaired").count() and once.where("time_repaired").count()
    again = repair.repaired_reviews(once.select(*reviews.columns), meta)
    assert again.where("key_repaired or time_repaired").isEmpty()
    assert spark_rows(once.where("not key_repaired and not time_repaired").select(*reviews.columns)) == spark_rows(
        reviews.join(once.where("key_repaired or time_repaired").select("review_id").distinct().withColumnRenamed("review_id", "_r"),
                     repair.S.review_id("user_id", "parent_asin", "timestamp", "text") == F.col("_r"), "left_anti"))


def test_silver_files_of_any_spelling_read_alike(spark, data_root, tmp_dir):
    root = os.path.join(data_root, "sf0.001")
    silver = bronze_to_silver(tables.reviews(spark, root), tables.product_meta(spark, root)).drop("overall", "helpful_votes", "rating_count")
    old = silver.where("review_year < 2020").withColumnsRenamed({"rating": "overall", "helpful_vote": "helpful_votes", "rating_number": "rating_count"})
    old.select(*reversed(old.columns), F.lit(1).alias("unknown")).withColumn("helpful_votes", F.col("helpful_votes").cast("int")).write.parquet(f"{tmp_dir}/k=1")
    silver.where("review_year >= 2020 or review_year is null").write.parquet(f"{tmp_dir}/k=2")
    mixed = readers.mixed_silver(spark, tmp_dir)
    assert mixed.schema.names == schemas.SILVER.names
    assert spark_rows(silver_view(mixed)) == spark_rows(silver_view(silver))


@pytest.fixture(scope="module")
def rated(spark, data_root, tmp_path_factory):
    reviews = tables.reviews(spark, os.path.join(data_root, "sf0.01"))
    rows, path = rating_model.labelled_reviews(reviews), str(tmp_path_factory.mktemp("model") / "ratings")
    rating_model.train_rating_model(rows.where(~rating_model.held_out()), path)
    return rating_model.rate_texts(rows.where(rating_model.held_out()), path).toPandas()


def test_rating_model_orders_held_out_reviews(rated):
    happy = rated[rated.label == "positive"].positive_probability.to_numpy()
    unhappy = rated[rated.label == "negative"].positive_probability.to_numpy()
    right = (happy[:, None] > unhappy).mean() + (happy[:, None] == unhappy).mean() / 2
    assert len(rated) >= 1000 and right >= 0.75, right
    assert rated.groupby("text").positive_probability.nunique().max() == 1
    assert ((rated.positive_probability >= 0.5) == (rated.prediction == "positive")).all()


def test_rating_model_needs_both_labels(spark, tmp_dir):
    with pytest.raises(ValueError):
        rating_model.train_rating_model(spark.createDataFrame([("good", "positive")], "text string, label string"), tmp_dir)
