"""Property tests: column functions agree with plain-Python definitions on
generated inputs."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from revlake.functions import measures as M
from revlake.functions import scalars as S

PLAIN = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")


def pct(n: int, d: int) -> float | None:
    if d == 0:
        return None
    q = (Decimal(n) * 100 / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return float(q)


def verified(v: str | None) -> int:
    if v is None:
        return 0
    t = v.strip(" ").lower()
    if t in ("true", "t", "yes", "y", "1"):
        return 1
    return int(re.fullmatch(r"[+-]?[0-9]+", t) is not None and int(t) != 0)


def price(p: str | None) -> float | None:
    if p is None:
        return None
    t = p.strip(" \t\n\r\f\v")
    return float(t) if PLAIN.fullmatch(t) else None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(0, 10**9)), min_size=1, max_size=50))
def test_percentage_matches_decimal_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.p for r in df.select(M.percentage("n", "d").alias("p")).collect()]
    assert got == [pct(n, d) for n, d in pairs]


_verified_text = st.one_of(
    st.none(),
    st.sampled_from(["true", "True", " yes ", "1", "2", "0", "no", "Y", "t", "", "-1", "1.0", "00", "+7", "TRUE "]),
    st.text(alphabet=" 0123456789+-.tTrRuUeEyYsSnN", max_size=6),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(_verified_text, min_size=1, max_size=50))
def test_verified_flag_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.f for r in df.select(S.verified_flag("v").alias("f")).collect()]
    assert got == [verified(v) for v in values]


_price_text = st.one_of(
    st.none(),
    st.sampled_from(["12.99", "None", "", "NaN", "$12.99", "12.99 - 18.19", "1,299.00", " 12.9 ", ".5", "7.", "-3"]),
    st.text(alphabet=" \t0123456789.$,-+eN", max_size=8),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(_price_text, min_size=1, max_size=50))
def test_parse_price_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.p for r in df.select(S.parse_price("v").alias("p")).collect()]
    assert got == [price(v) for v in values]
