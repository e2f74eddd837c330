"""A text model of happy and unhappy reviews, learnt from their star ratings."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.functions import scalars as S
from revlake.functions import text as TX
from revlake.operators.enrich import conform_reviews

FEATURES = 1 << 16


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """``review_id``, ``text`` and ``label`` of reviews with text and 4 stars or more
    (``positive``) or 2 or fewer (``negative``)."""
    rated = conform_reviews(reviews.where(~S.blank("text")))
    label = F.when(F.col("rating") >= 4, "positive").when(F.col("rating") <= 2, "negative")
    return rated.select("review_id", "text", label.alias("label")).where("label is not null")


def held_out() -> F.Column:
    """About 3 reviews in 16, by the text alone, so that equal texts stay together."""
    return F.substring(F.sha2("text", 256), 1, 1).isin("0", "1", "2")


def _with_words(rows: DataFrame) -> DataFrame:
    """Words and neighbouring pairs of them, which tell 'not good' from 'good'."""
    words = rows.withColumn("_one", F.transform(TX.tokens("text"), F.lower))
    pairs = F.zip_with("_one", F.slice("_one", F.lit(2), F.greatest(F.size("_one") - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return words.withColumn("_words", F.concat("_one", pairs)).drop("_one")


def train_rating_model(rows: DataFrame, path: str) -> None:
    """Fit a logistic regression on ``text`` and ``label`` and save it under ``path``.

    The two labels weigh the same in all, however many rows each has.
    """
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        raise ValueError("training needs reviews of both labels")
    happy = F.col("label") == "positive"
    weight = F.when(happy, 0.5 / sizes["positive"]).otherwise(0.5 / sizes["negative"]) * sum(sizes.values())
    stages = [
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=FEATURES, binary=True),
        IDF(inputCol="_counts", outputCol="_features", minDocFreq=2),
        LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_weight", regParam=0.1, maxIter=50),
    ]
    training = _with_words(rows.select("text", happy.cast("double").alias("_label"), weight.alias("_weight")))
    Pipeline(stages=stages).fit(training).write().save(path)


def rate_texts(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with ``positive_probability`` and ``prediction`` by the model saved under ``path``."""
    scored = PipelineModel.load(path).transform(_with_words(rows))
    probability = vector_to_array("probability")[1]
    return scored.select(
        *rows.columns, probability.alias("positive_probability"), F.when(probability >= 0.5, "positive").otherwise("negative").alias("prediction")
    )
