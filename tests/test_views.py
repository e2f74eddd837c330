"""Mart and dashboard semantics on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revlake.operators import dashboards as D
from revlake.operators import marts as MT
from revlake.operators.silver import bronze_to_silver, merge_reviews, silver_view
from revlake.sources import schemas


def _gold(spark, rows: list[dict]):
    """A Gold fact with the given columns set and every other column NULL."""
    data = [tuple(r.get(f.name) for f in schemas.GOLD_FACT.fields) for r in rows]
    return spark.createDataFrame(data, schemas.GOLD_FACT)


def _reviews(spark, rows: list[dict]):
    data = [tuple(r.get(f.name) for f in schemas.RAW_REVIEWS.fields) for r in rows]
    return spark.createDataFrame(data, schemas.RAW_REVIEWS)


def _meta(spark, rows: list[dict]):
    data = [tuple(r.get(f.name) for f in schemas.RAW_PRODUCT_META.fields) for r in rows]
    return spark.createDataFrame(data, schemas.RAW_PRODUCT_META)


LANDED = dt.datetime(2024, 1, 1)
MS_2021 = 1609459200000 + 86400000 * 40


def test_year_summary_example(spark):
    reviews = _reviews(spark, [
        {"parent_asin": "P1", "rating": r, "timestamp": MS_2021 + i, "verified_purchase": v, "landed_at": LANDED}
        for i, (r, v) in enumerate([(5.0, "true"), (4.0, "no"), (3.0, "1"), (1.0, None), (None, "2")])
    ])
    silver = bronze_to_silver(reviews, _meta(spark, [{"parent_asin": "P1", "title": "t"}]))
    row = MT.year_summary(silver_view(silver)).first()
    assert (row.year, row.reviews_cnt) == (2021, 5)
    assert row.avg_rating == pytest.approx(3.25)
    assert row.positive_pct == pytest.approx(0.4) and row.negative_pct == pytest.approx(0.2)
    assert row.pct_verified == pytest.approx(0.6)


def test_silver_drops_repeats_and_keeps_one_product_row(spark):
    base = {"parent_asin": "P1", "user_id": "A", "rating": 5.0, "text": "x", "timestamp": MS_2021}
    reviews = _reviews(spark, [
        {**base, "landed_at": LANDED},
        {**base, "landed_at": LANDED + dt.timedelta(days=3)},
        {**base, "helpful_vote": 3, "landed_at": LANDED},
        {"parent_asin": None, "rating": float("nan"), "landed_at": LANDED},
        {"parent_asin": "P9", "rating": 6.0, "landed_at": LANDED},
    ])
    meta = _meta(spark, [
        {"parent_asin": "P1", "title": "old", "price": "10", "rating_number": 5},
        {"parent_asin": "P1", "title": "new", "price": "12.5", "rating_number": 9},
        {"parent_asin": "P1", "title": "new", "price": "12.5", "rating_number": 9},
        {"parent_asin": None, "title": "nothing"},
    ])
    rows = bronze_to_silver(reviews, meta).collect()
    assert len(rows) == 4
    p1 = [r for r in rows if r.parent_asin == "P1"]
    assert {(r.product_title, r.product_price) for r in p1} == {("new", 12.5)}
    others = [r for r in rows if r.parent_asin != "P1"]
    assert all(r.product_title is None and r.rating is None and r.review_year is None for r in others)


def test_merge_keeps_every_review_and_multiplies_repeated_keys(spark):
    reviews = _reviews(spark, [
        {"parent_asin": "P1", "title": "r1", "landed_at": LANDED},
        {"parent_asin": "P2", "title": "r2", "landed_at": LANDED},
        {"parent_asin": None, "title": "r3", "landed_at": LANDED},
    ])
    meta = _meta(spark, [{"parent_asin": "P1", "title": "a"}, {"parent_asin": "P1", "title": "b"},
                         {"parent_asin": None, "title": "n"}])
    merged = merge_reviews(reviews, meta)
    assert "product_title" in merged.columns and merged.columns.count("parent_asin") == 1
    got = sorted((r.title, r.product_title) for r in merged.collect())
    assert got == [("r1", "a"), ("r1", "b"), ("r2", None), ("r3", None)]
    with pytest.raises(KeyError):
        merge_reviews(reviews.drop("parent_asin"), meta)
    with pytest.raises(KeyError):
        merge_reviews(reviews, meta.drop("parent_asin"))


def test_top_reviews_keeps_hundred_per_year_and_drops_null_votes(spark):
    rows = [{"parent_asin": "P1", "user_id": f"u{i}", "helpful_vote": i, "rating": 5.0, "timestamp": MS_2021 + i,
             "landed_at": LANDED} for i in range(100)]
    rows.append({"parent_asin": "P1", "user_id": "null-votes", "helpful_vote": None, "rating": 5.0,
                 "timestamp": MS_2021 + 500, "landed_at": LANDED})
    silver = bronze_to_silver(_reviews(spark, rows), _meta(spark, [{"parent_asin": "P1"}]))
    top = MT.top_reviews(silver_view(silver))
    got = top.collect()
    assert len(got) == 100 and all(r.helpful_vote is not None for r in got)
    assert sorted(r.rk for r in got) == list(range(1, 101))
    assert [r.helpful_vote for r in sorted(got, key=lambda r: r.rk)][:3] == [99, 98, 97]


def test_rows_per_year_sorted_with_nulls_first(spark):
    reviews = _reviews(spark, [
        {"parent_asin": "P", "timestamp": t, "user_id": str(i), "landed_at": LANDED}
        for i, t in enumerate([MS_2021, None, 0, MS_2021 + 1])
    ])
    got = [tuple(r) for r in MT.rows_per_year(bronze_to_silver(reviews, _meta(spark, []))).collect()]
    assert got == [(None, 1), (1970, 1), (2021, 2)]


def test_rollup_counts_lower_view_rows(spark):
    jan, feb = dt.date(2019, 1, 15), dt.date(2019, 2, 15)
    base = {"review_year": 2019, "main_category": "C", "brand": "B", "season": "Winter"}
    rows = [{**base, "review_month": 1, "review_date": jan, "rating": 5.0, "final_sentiment": "positive"} for _ in range(3)]
    rows.append({**base, "review_month": 2, "review_date": feb, "rating": 1.0, "final_sentiment": "negative"})
    gold = _gold(spark, rows)
    hist = D.historical_recent_dashboard(D.time_trends_dashboard(gold)).first()
    assert hist.total_reviews == 2 and hist.avg_rating == pytest.approx(3.0)
    assert hist.positive_percentage == 75.0 and hist.avg_nps_score == pytest.approx(0.0)
    weighted = D.historical_recent_weighted(gold).first()
    assert weighted.total_reviews == 4 and weighted.avg_rating == pytest.approx(4.0)
    assert (weighted.total_positive, weighted.total_negative) == (hist.total_positive, hist.total_negative)
    assert weighted.nps_score == 50.0


def test_executive_dashboard_details(spark):
    base = {"review_year": 2021, "review_month": 3, "main_category": "C", "season": "Spring",
            "is_holiday_season": False, "is_weekend": True}
    gold = _gold(spark, [
        {**base, "brand": None, "asin_unified": "A1", "rating": 5.0, "is_verified": True},
        {**base, "brand": None, "asin_unified": "A2", "rating": 1.0, "is_verified": False},
        {**base, "brand": None, "asin_unified": None, "rating": None, "is_verified": None},
        {**base, "review_year": None, "brand": "X"},
    ])
    rows = D.executive_dashboard(gold).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.total_reviews, r.unique_products, r.unique_brands) == (3, 2, 0)
    assert (r.verified_reviews, r.verified_purchase_rate, r.nps_score) == (1, 33.33, 0.0)
    assert (r.time_period, r.covid_period) == ("Recent (2020-2023)", "During-COVID")


def test_product_dashboard_filters_and_truncates(spark):
    base = {"review_year": 2022, "review_month": 5, "product_title": "t" * 250, "product_price": 0.0}
    gold = _gold(spark, [
        {**base, "asin_unified": "A", "word_count": 1, "rating": 4.0},
        {**base, "asin_unified": "A", "word_count": 2, "rating": 4.5},
        {**base, "asin_unified": "  "},
        {**base, "asin_unified": None},
        {**base, "asin_unified": "A", "review_year": None},
    ])
    rows = D.product_performance_dashboard(gold).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.avg_word_count == 1 and len(r.product_title_short) == 200
    assert r.price_performance_ratio is None and r.price_category == "Budget (≤$50)"
    assert r.performance_category == "Good (4.0-4.4)" and r.volume_category == "Very Low Volume (<10)"


def test_sentiment_dashboard_spread_and_intensity_rollup(spark):
    base = {"review_year": 2020, "review_month": 1, "main_category": "C", "brand": "B",
            "final_sentiment": "positive", "sentiment_intensity": "strong"}
    gold = _gold(spark, [{**base, "ensemble_score": 0.7, "sentiment_confidence": 0.4},
                         {**base, "ensemble_score": 0.9, "sentiment_confidence": 0.6},
                         {**base, "final_sentiment": "neutral", "sentiment_intensity": "mild", "ensemble_score": 0.0}])
    d3 = D.sentiment_analysis_dashboard(gold)
    rows = {r.final_sentiment: r for r in d3.collect()}
    assert rows["positive"].sentiment_std_dev == pytest.approx(0.1414213562)
    assert rows["neutral"].sentiment_std_dev is None
    assert rows["positive"].positive_percentage == 100.0 and rows["positive"].low_confidence_rate == 50.0
    d4 = {r.intensity_category: r for r in D.sentiment_intensity_dashboard(d3).collect()}
    assert d4["Strong"].total_reviews == 1 and d4["Mild"].total_reviews == 1
    assert d4["Strong"].overall_positive_percentage == 100.0
    weighted = {r.intensity_category: r for r in D.intensity_rollup_weighted(gold).collect()}
    assert weighted["Strong"].total_reviews == 2
    assert weighted["Strong"].avg_ensemble_score == pytest.approx(0.8)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    import os

    from revlake.plans import queries as Q

    root = os.path.join(data_root, "sf0.001")
    fact = Q.gold(spark, root)
    a = D.time_trends_dashboard(fact)
    b = D.time_trends_dashboard(fact.repartition(7, F.rand(3)))
    key = ["review_year", "review_month", "main_category", "brand", "season"]
    ra = sorted(map(tuple, a.orderBy(*key).collect()), key=str)
    rb = sorted(map(tuple, b.orderBy(*key).collect()), key=str)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            assert u == v or (isinstance(u, float) and v == pytest.approx(u))
