"""What reviews complain about, and how far two sentiment scorers agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.functions import measures as M
from revlake.functions import text as TX
from revlake.operators import sentiment as SE
from revlake.operators.marts import top_n_per_group

TOP_WORDS = 20


def complaint_words(gold: DataFrame, n: int = TOP_WORDS) -> DataFrame:
    """The ``n`` words per main category that most set low-rated reviews apart.

    A word's score is the two-proportion z statistic of the shares of low-rated
    and high-rated reviews that hold it; only words more common in low-rated
    reviews count, and line-break markup is no word.
    """
    rated = gold.where(F.col("rating_category").isin("low", "high")).select(
        F.struct("main_category").alias("group"), (F.col("rating_category") == "low").alias("is_low"), "review_text"
    )
    low, high = M.count_where(F.col("is_low")), M.count_where(~F.col("is_low"))
    totals = rated.groupBy("group").agg(low.alias("l"), high.alias("h")).where("l > 0 and h > 0")
    words = F.array_distinct(F.transform(TX.tokens(F.replace("review_text", F.lit("<br />"), F.lit(" "))), F.lower))
    counts = rated.select("group", "is_low", F.explode(words).alias("word")).groupBy("group", "word").agg(
        low.alias("low_reviews"), high.alias("high_reviews")
    )
    shares = counts.join(totals, "group").selectExpr(
        "*", "low_reviews / l as p", "high_reviews / h as q", "(low_reviews + high_reviews) / (l + h) as r"
    )
    scored = shares.where("p > q").withColumn("score", F.expr("(p - q) / sqrt(r * (1 - r) * (1 / l + 1 / h))"))
    ranked = top_n_per_group(scored, ["group"], [F.col("score").desc(), F.col("word")], n, "rank")
    return ranked.select("group.main_category", "rank", "word", "low_reviews", "high_reviews", "score")


def scorer_agreement(gold: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Cross-tabulation of delivered and own sentiment labels per scorer version."""
    own = SE.ensemble(SE.score_text(gold.select("sentiment_model_version", "final_sentiment", "review_text", "rating").withColumnRenamed(
        "final_sentiment", "delivered_sentiment"), lexicon, "review_text"))
    cells = own.groupBy("sentiment_model_version", "delivered_sentiment", F.col("final_sentiment").alias("own_sentiment")).agg(
        M.rows().alias("reviews"), F.avg("rating").alias("avg_rating")
    )
    # One row per scorer version and pair of labels.
    totals = cells.withColumn("_all", F.expr("sum(reviews) over (partition by sentiment_model_version)"))
    return totals.select(
        "sentiment_model_version", "delivered_sentiment", "own_sentiment", "reviews",
        M.percentage("reviews", "_all").alias("percentage"), "avg_rating",
    )


# Reference SQL (DuckDB).

COMPLAINT_WORDS_SQL = f"""
WITH rated AS (
    SELECT main_category, rating_category = 'low' AS is_low,
           list_distinct(list_transform(regexp_extract_all(replace(coalesce(review_text, ''), '<br />', ' '), '[\\p{{L}}'']+'), lambda x: lower(x))) AS words
    FROM review_facts WHERE rating_category IN ('low', 'high')
),
totals AS (SELECT main_category, count(*) FILTER (is_low) AS l, count(*) FILTER (NOT is_low) AS h FROM rated GROUP BY 1),
counts AS (
    SELECT main_category, word, count(*) FILTER (is_low) AS low_reviews, count(*) FILTER (NOT is_low) AS high_reviews
    FROM (SELECT main_category, is_low, unnest(words) AS word FROM rated) GROUP BY 1, 2
),
shares AS (
    SELECT c.*, l, h, low_reviews / l AS p, high_reviews / h AS q, (low_reviews + high_reviews) / (l + h) AS r
    FROM counts c JOIN totals t ON c.main_category IS NOT DISTINCT FROM t.main_category WHERE l > 0 AND h > 0
),
scored AS (SELECT *, (p - q) / sqrt(r * (1 - r) * (1 / l + 1 / h)) AS score FROM shares WHERE p > q)
SELECT main_category, CAST(row_number() OVER (PARTITION BY main_category ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, low_reviews, high_reviews, score
FROM scored QUALIFY rank <= {TOP_WORDS}
"""

SCORER_AGREEMENT_SQL = f"""
WITH reviews AS (
    SELECT review_text AS "text", '' AS user_id, '' AS parent_asin, 0 AS "timestamp", sentiment_model_version,
           final_sentiment AS delivered_sentiment, rating
    FROM review_facts
), {SE.SCORED_CTE}
SELECT sentiment_model_version, delivered_sentiment, final_sentiment AS own_sentiment, count(*) AS reviews,
       round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY sentiment_model_version), 2) AS percentage, avg(rating) AS avg_rating
FROM scored GROUP BY 1, 2, 3
"""
