"""Spelling variants against all pairs of made-up words."""

from __future__ import annotations

import random

from revlake.llm.spelling_variants import group_variants, word_counts


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_variants_match_all_pairs(spark):
    r = random.Random(2)
    counts = {"": 3, "a": 500, "b": 500, "ab": 40, "aab": 5, "écaille": 900, "ecaille": 9, "naïveté": 4, "日本語": 30, "日本": 3}
    for _ in range(300):
        counts["".join(r.choice("abc") for _ in range(r.randrange(4, 8)))] = int(10 ** r.uniform(0, 4))
    near = {w: [v for v in counts if v and w and one_apart(v, w)] for w in counts}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= 10 * n:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, prefix string")
    rows = group_variants(table).collect()
    assert len(rows) == len(counts)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == {
        w: (n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()
    }
    assert any(form.get(form.get(w)) for w in counts)


def test_word_counts_and_no_rows(spark):
    words = spark.createDataFrame([("lantern",), ("lantern",), ("harbors",), ("stone",), ("stone",), (None,), ("",)], "word string")
    assert [tuple(r) for r in word_counts(words).collect()] == [("lantern", 2)]
    assert group_variants(word_counts(words.limit(0))).count() == 0
