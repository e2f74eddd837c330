"""Per-review enrichment against plain-Python versions of the same rules,
over whole tables."""

from __future__ import annotations

import calendar
import datetime as dt
import hashlib
import json
import os
import re

import pytest

from revlake.plans import queries as Q
from revlake.sources import tables

EPOCH = dt.datetime(1970, 1, 1)
WS_RUN = re.compile(r"[^ \t\n\r\f\v]+")
PLAIN = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")


def _roots(base):
    return [os.path.join(base, n) for n in ("sf0.001", "odd") if os.path.isdir(os.path.join(base, n))]


def rid(r):
    parts = [r.user_id or "", r.parent_asin or "", "" if r.timestamp is None else str(r.timestamp), r.text or ""]
    return hashlib.sha256("\x1f".join(parts).encode()).hexdigest()


def clean(x):
    return x if x is not None and x == x and 1 <= x <= 5 else None


def verified(v):
    if v is None:
        return False
    t = v.strip(" ").lower()
    return t in ("true", "t", "yes", "y", "1") or (re.fullmatch(r"[+-]?[0-9]+", t) is not None and int(t) != 0)


def when(ms):
    return None if ms is None else EPOCH + dt.timedelta(milliseconds=ms)


def parse_price(p):
    if p is None:
        return None
    t = p.strip(" \t\n\r\f\v")
    return float(t) if PLAIN.fullmatch(t) else None


def json_scalar(doc, key):
    if doc is None:
        return None

    try:
        obj = json.loads(doc)
    except ValueError:
        return None
    if not isinstance(obj, dict) or key not in obj:
        return None
    v = obj[key]
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    return str(v)


def _ms_rows(spark, root):
    return tables.reviews(spark, root).collect()


def test_conform_reviews(spark, data_root):
    for root in _roots(data_root):
        expected = []
        for r in _ms_rows(spark, root):
            helpful = r.helpful_vote if r.helpful_vote is not None else r.helpful_votes
            t = when(r.timestamp)
            rating = clean(r.rating)
            expected.append((
                rid(r), r.user_id, r.text, r.title, helpful, r.total_votes if r.total_votes is not None else helpful,
                verified(r.verified_purchase), None if r.timestamp is None else r.timestamp // 1000,
                None if t is None else t.strftime("%Y-%m-%d %H:%M:%S"),
                rating if rating is not None else clean(r.overall),
            ))
        got = [tuple(x) for x in Q.conform_reviews(spark, root).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)


def test_calendar_features(spark, data_root):
    seasons = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring",
               6: "Summer", 7: "Summer", 8: "Summer", 9: "Fall", 10: "Fall", 11: "Fall"}
    for root in _roots(data_root):
        expected = []
        for r in _ms_rows(spark, root):
            t = when(r.timestamp)
            if t is None:
                expected.append((rid(r),) + (None,) * 13)
                continue
            d = t.date()
            dow = d.isoweekday() % 7 + 1
            expected.append((
                rid(r), d, d.year, d.month, (d.month - 1) // 3 + 1, d.day, dow, d.isocalendar()[1],
                dow in (1, 7), seasons[d.month], d.month in (11, 12), d.day == 1,
                d.day == calendar.monthrange(d.year, d.month)[1],
                "Historical (1996-2019)" if d.year < 2020 else "Recent (2020-2023)",
            ))
        got = [tuple(x) for x in Q.calendar_features(spark, root).collect()]
        assert sorted(got, key=str) == sorted(expected, key=str)


def test_text_readability_and_rating_features(spark, data_root):
    for root in _roots(data_root):
        text_rows, read_rows, rate_rows = [], [], []
        for r in _ms_rows(spark, root):
            text = r.text or ""
            words = len(WS_RUN.findall(text))
            nonws = len(re.sub(r"[ \t\n\r\f\v]", "", text))
            excl = text.count("!")
            text_rows.append((rid(r), len(text), len(r.title or ""), words, nonws / words if words else None,
                              text.count("?"), excl, excl > 0, re.search("[A-Z]{3}", text) is not None))
            if words:
                sentences = max(len(re.findall(r"[.!?]+", text)), 1)
                syllables = max(len(re.findall("[aeiouyAEIOUY]+", text)), words)
                ease = 206.835 - 1.015 * words / sentences - 84.6 * syllables / words
                read_rows.append((rid(r), round(ease, 9), round(min(max(1 - ease / 100, 0.0), 1.0), 9)))
            else:
                read_rows.append((rid(r), None, None))
            helpful = r.helpful_vote if r.helpful_vote is not None else r.helpful_votes
            total = r.total_votes if r.total_votes is not None else helpful
            rating = clean(r.rating) if clean(r.rating) is not None else clean(r.overall)
            ratio = helpful / total if helpful is not None and total not in (None, 0) else None
            cat = None if rating is None else "high" if rating >= 4 else "low" if rating <= 2 else "medium"
            rate_rows.append((rid(r), None if ratio is None else round(ratio, 12), cat))
        got_text = [tuple(x) for x in Q.text_features(spark, root).collect()]
        got_text = [(a, b, c, d, None if e is None else pytest.approx(e), *rest) for a, b, c, d, e, *rest in got_text]
        assert sorted(got_text, key=str) == sorted(text_rows, key=str) or _same_approx(got_text, text_rows)
        got_read = [(a, None if b is None else round(b, 9), None if c is None else round(c, 9))
                    for a, b, c in Q.readability_scores(spark, root).collect()]
        assert sorted(got_read, key=str) == sorted(read_rows, key=str)
        got_rate = [(a, None if b is None else round(b, 12), c) for a, b, c in Q.rating_features(spark, root).collect()]
        assert sorted(got_rate, key=str) == sorted(rate_rows, key=str)


def _same_approx(got, want):
    key = lambda row: (row[0], row[1], row[2], row[3], row[5], row[6])
    g = sorted(got, key=lambda x: str(key(x)))
    w = sorted(want, key=lambda x: str(key(x)))
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a[:4] == b[:4] and a[5:] == b[5:]
        assert (a[4] is None and b[4] is None) or a[4] == b[4]
    return True


def test_match_products_takes_one_metadata_row(spark, data_root):
    for root in _roots(data_root):
        versions: dict[str, list[tuple]] = {}
        for m in tables.product_meta(spark, root).collect():
            brand = json_scalar(m.details, "brand")
            if brand is None:
                brand = json_scalar(m.details, "Brand")
            versions.setdefault(m.parent_asin, []).append(
                (m.title, m.main_category, parse_price(m.price), brand, m.store)
            )
        got = {}
        for row in Q.match_products(spark, root).collect():
            got.setdefault(row.review_id, []).append(row)
        reviews = _ms_rows(spark, root)
        assert sum(len(v) for v in got.values()) == len(reviews)
        for r in reviews:
            key = r.asin if r.parent_asin in (None, "") else r.parent_asin
            row = got[rid(r)][0]
            assert row.asin_unified == key
            if key in versions:
                assert row.match_type == ("asin" if r.parent_asin in (None, "") else "parent_asin")
                assert (row.product_title, row.main_category, row.product_price, row.brand, row.store) in versions[key]
            else:
                assert row.match_type == "unmatched"
                assert row.product_title is None and row.brand is None and row.product_price is None
