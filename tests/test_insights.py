"""Hand-built rows for analyses and for parsing of odd values."""

from __future__ import annotations

import datetime as dt

from revlake.functions import scalars as S
from revlake.operators import insights as IN
from revlake.sources import schemas


def test_odd_values_become_null(spark):
    rows = spark.createDataFrame([("12.5", 0), ("12.5\u2028", 2**62), ("12.5\u0085", None), (" 7 ", -(2**62))], "p string, ms long")
    got = rows.select(S.parse_price("p"), S.epoch_millis_to_ntz("ms")).collect()
    assert [tuple(r) for r in got] == [(12.5, dt.datetime(1970, 1, 1)), (None, None), (None, None), (7.0, None)]


def test_brand_survives_other_repeated_keys(spark):
    df = spark.createDataFrame([('{"brand":"a","x":1,"x":2}',), ('{"x":1}',)], "d string")
    assert [r[0] for r in df.select(S.brand_of("d")).collect()] == ["a", None]


def _gold(spark, rows, columns):
    return spark.createDataFrame(rows, columns)


def test_price_band_sentiment(spark):
    rows = [(2020, None, "positive", 0.5), (2020, float("nan"), None, None), (2020, 10.0, "negative", -0.5), (None, 5.0, "positive", 1.0)]
    df = _gold(spark, rows, "review_year int, product_price double, final_sentiment string, ensemble_score double")
    got = {tuple(r) for r in IN.price_band_sentiment(df).collect()}
    assert got == {(2020, "Unknown", 2, 50.0, 0.0, 0.5), (2020, "$10\u201324.99", 1, 0.0, 100.0, -0.5)}


def test_verified_gap_by_category(spark):
    rows = [("a", 2020, True, 5.0), ("a", 2020, False, 3.0), ("a", 2020, None, 1.0), (None, 2020, None, 2.0), ("a", None, True, 1.0)]
    df = _gold(spark, rows, "main_category string, review_year int, is_verified boolean, rating double")
    got = {tuple(r) for r in IN.verified_gap_by_category(df).collect()}
    assert got == {("a", 2020, 1, 1, 5.0, 3.0, 2.0), (None, 2020, 0, 0, None, None, None)}


def test_repeat_delivery_profile(spark):
    def review(votes, month):
        return ("P1", "A1", "U1", float("nan"), None, "t", None, "[]", votes, None, None, "true", 1, dt.datetime(2020, month, 3))

    rows = [review(1, 1), review(1, 1), review(2, 2), review(1, 2), review(None, 3)]
    df = spark.createDataFrame(rows, schemas.RAW_REVIEWS)
    got = sorted(tuple(r) for r in IN.repeat_delivery_profile(df).collect())
    assert got == [(2020, 1, 2, 1, 1, 0), (2020, 2, 2, 0, 1, 1), (2020, 3, 1, 0, 0, 1)]
