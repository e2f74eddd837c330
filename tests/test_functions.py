"""Scalar functions, bucketings and measures on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlake.functions import buckets as B
from revlake.functions import measures as M
from revlake.functions import scalars as S
from revlake.functions import text as TX


def _one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_verified_flag(spark):
    yes = ["true", " T ", "YES", "y", "1", "2", "-1", "True", "+3"]
    no = ["false", "0", "no", "1.0", "", None, " ", "00", "-0", "yes please"]
    df = _one_col(spark, yes + no, "string").select(S.verified_flag("v").alias("f"))
    assert [r.f for r in df.collect()] == [1] * len(yes) + [0] * len(no)


def test_json_scalar_brand(spark):
    cases = {
        '{"brand":"a"}': "a",
        '{"brand":7}': "7",
        '{"brand":""}': "",
        '{"brand":" x "}': " x ",
        '{"Brand":"a"}': None,
        '{"brand":{"x":1}}': None,
        '{"brand":[1]}': None,
        "{'brand': 'a'}": None,
        "{}": None,
        "": None,
        None: None,
        "[1, 2]": None,
    }
    df = _one_col(spark, list(cases), "string").select("v", S.json_scalar("v", "brand").alias("b"))
    assert {r.v: r.b for r in df.collect()} == cases


def test_brand_falls_back_to_capitalised_key(spark):
    df = _one_col(spark, ['{"Brand":"b"}', '{"brand":"a","Brand":"b"}', '{"Manufacturer":"m"}'], "string")
    assert [r.b for r in df.select(S.brand_of("v").alias("b")).collect()] == ["b", "a", None]


def test_parse_price(spark):
    cases = {"12.99": 12.99, "None": None, "": None, "NaN": None, "$12.99": None, "12.99 - 18.19": None,
             "1,299.00": None, " 12.9 ": 12.9, "\t7\n": 7.0, ".5": 0.5, "1e3": None, None: None}
    df = _one_col(spark, list(cases), "string").select("v", S.parse_price("v").alias("p"))
    assert {r.v: r.p for r in df.collect()} == cases


def test_clean_rating_and_synonyms(spark):
    df = spark.createDataFrame(
        [(None, 4.0), (5.0, 1.0), (None, None), (float("nan"), 3.0), (0.0, 6.0), (6.0, 2.0)], "rating double, overall double"
    )
    out = df.select(F.coalesce(S.clean_rating("rating"), S.clean_rating("overall")).alias("r")).collect()
    assert [r.r for r in out] == [4.0, 5.0, None, 3.0, None, 2.0]


def test_epoch_millis_is_utc_without_zone(spark):
    df = _one_col(spark, [0, 1580180000123, None, -5], "long").select(S.epoch_millis_to_ntz("v").alias("t"))
    got = [None if r.t is None else r.t.isoformat(sep=" ") for r in df.collect()]
    assert got == ["1970-01-01 00:00:00", "2020-01-28 02:53:20.123000", None, "1969-12-31 23:59:59.995000"]


def test_review_id_treats_null_as_empty(spark):
    import hashlib

    df = spark.createDataFrame([("u1", None, 12, "hi")], "u string, p string, t long, x string")
    got = df.select(S.review_id("u", "p", "t", "x").alias("id")).first().id
    assert got == hashlib.sha256("u1\x1f\x1f12\x1fhi".encode()).hexdigest()


@pytest.mark.parametrize(
    "fn,values,expected",
    [
        (B.price_band, [9.99, 10.0, 25.0, 50.0, 100.0, None],
         ["<$10", "$10–24.99", "$25–49.99", "$50–99.99", ">= $100", "Unknown"]),
        (B.price_category, [50.0, 50.01, 200.0, 500.0, 500.01, None],
         ["Budget (≤$50)", "Mid-Range ($51-$200)", "Mid-Range ($51-$200)", "Premium ($201-$500)", "Luxury (>$500)", "Luxury (>$500)"]),
        (B.performance_category, [4.5, 4.49, 4.0, 3.0, 2.99, None],
         ["Excellent (≥4.5)", "Good (4.0-4.4)", "Good (4.0-4.4)", "Average (3.0-3.9)", "Poor (<3.0)", "Poor (<3.0)"]),
        (B.intensity_category, [-0.6, 0.59, 0.3, 0.29, None], ["Strong", "Moderate", "Moderate", "Mild", "Mild"]),
    ],
)
def test_double_buckets(spark, fn, values, expected):
    df = _one_col(spark, values, "double").select(fn("v").alias("b"))
    assert [r.b for r in df.collect()] == expected


def test_volume_and_period_buckets(spark):
    vol = _one_col(spark, [9, 10, 99, 100, 999, 1000], "long").select(B.volume_category("v").alias("b"))
    assert [r.b.split(" (")[0] for r in vol.collect()] == ["Very Low Volume", "Low Volume", "Low Volume",
                                                           "Medium Volume", "Medium Volume", "High Volume"]
    years = _one_col(spark, [2019, 2020, 2021, 2022, 2024, None], "int").select(
        B.time_period("v").alias("t"), B.covid_period("v").alias("c"), B.period("v").alias("p")
    )
    got = [(r.t[:4], r.c, r.p) for r in years.collect()]
    assert got == [("Hist", "Pre-COVID", "Historical (1996-2019)"), ("Rece", "During-COVID", "Recent (2020-2023)"),
                   ("Rece", "During-COVID", "Recent (2020-2023)"), ("Rece", "Post-COVID", "Recent (2020-2023)"),
                   ("Rece", "Post-COVID", "Recent (2020-2023)"), ("Rece", "Post-COVID", None)]


def test_percentage_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 32), (-1, 32), (201, 20000), (1, 8), (-1, 8), (0, 7), (3, 0)], "n long, d long")
    assert [r.p for r in df.select(M.percentage("n", "d").alias("p")).collect()] == [3.13, -3.13, 1.01, 12.5, -12.5, 0.0, None]


def test_int_mean_truncates(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, None), (3, 5), (3, 6), (3, 6)], "g int, w int")
    got = {r.g: r.m for r in df.groupBy("g").agg(M.int_mean("w").alias("m")).collect()}
    assert got == {1: 1, 2: None, 3: 5}


def test_text_counts(spark):
    # Made-up review texts with markup, tabs and non-Latin script.
    rows = [("Hello  WORLD!\tIt's <br />great?!",), ("",), (None,), ("   ",), ("日本語 テキスト.",)]
    df = spark.createDataFrame(rows, "t string").select(
        TX.word_count("t").alias("w"),
        TX.char_count("t").alias("c"),
        TX.occurrences("t", "!").alias("e"),
        TX.occurrences("t", "?").alias("q"),
        TX.has_caps("t").alias("caps"),
        TX.sentence_count("t").alias("s"),
        TX.syllable_count("t", TX.word_count("t")).alias("y"),
    )
    got = [tuple(r) for r in df.collect()]
    assert got[0] == (5, 32, 2, 1, True, 2, 5)
    assert got[1] == (0, 0, 0, 0, False, 1, 0)
    assert got[2] == (0, 0, 0, 0, False, 1, 0)
    assert got[3] == (0, 3, 0, 0, False, 1, 0)
    assert got[4] == (2, 9, 0, 0, False, 1, 2)
