"""Groups of documents by shared shingles, against all pairs of small made-up texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from revlake.llm.shingle_overlap import InvertedLists, _possible, overlap_groups

WORDS = "river stone cloud meadow lantern window bridge garden thunder copper velvet harbor willow ember frost".split()


def prose(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return [r.choice(WORDS) + str(r.randrange(30)) for _ in range(n)]


def made_up_texts() -> list[str | None]:
    r = random.Random(5)
    texts = [None, "", " \n ", "one", "ONE", "one two three", "one  two\tthree", "one two three four", " ".join(prose(1, 9000))]
    for seed in range(2, 8):
        base = prose(seed, r.choice([8, 40, 150]))
        for _ in range(12):
            words = list(base)
            for _ in range(r.randrange(4)):
                words[r.randrange(len(words))] = "new" + str(r.randrange(1000))
            texts += [" ".join(words)] * r.choice([1, 1, 2])
    # A passage that many texts share without being alike.
    shared = prose(99, 30)
    return texts + [" ".join(shared + prose(200 + k, 20 + k)) for k in range(30)]


def expected(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    low = list(range(len(texts)))
    for _ in texts:
        before = list(low)
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
        if low == before:
            break
    return {k: (len(s), low[k]) for k, s in enumerate(sets)}


def test_groups_match_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    docs = docs.withColumns({c: F.lit("x") for c in ("digest", "low", "hash", "block", "component_id", "n_shingles")})
    want = expected(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_groups(docs).collect()} == want
    # With blocks of a few documents, groups have to meet across blocks and crowded blocks are copied.
    monkeypatch.setattr("revlake.llm.shingle_overlap.BLOCK", 4)
    monkeypatch.setattr("revlake.llm.shingle_overlap.VISITORS", 3)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_groups(docs).collect()} == want


def test_repeated_and_missing_ids_and_no_rows(spark):
    text, other = " ".join(prose(1, 20)), " ".join(prose(2, 20))
    docs = spark.createDataFrame([(1, text), (2, text), (2, other), (3, other), (None, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in overlap_groups(docs).collect() if r.doc_id) == [(1, 1), (2, 1), (2, 1), (3, 1)]
    assert overlap_groups(docs.limit(0)).count() == 0


def test_an_id_of_two_texts_keeps_the_links_of_both(spark):
    text, other = prose(1, 60), prose(2, 200)
    rows = [(2, text), (2, other), (3, ["changed", *text[1:]]), (4, prose(3, 60))]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in rows], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in overlap_groups(docs).collect()) == [(2, 2), (2, 2), (3, 2), (4, 4)]


def test_hashes_travel_once_to_set_documents_aside(spark):
    rows = [(1, 10, b"a", list(range(10))), (2, 10, b"b", list(range(1, 11))), (3, 10, b"c", list(range(50, 60))), (4, 10, b"a", list(range(10)))]
    known = spark.createDataFrame(rows, "doc_id long, n_shingles long, digest binary, low array<long>")
    found = _possible(known, 85)
    assert sorted(r.doc_id for r in found.collect()) == [1, 2]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("explode(") == 1


def test_search_finds_every_partner():
    r = np.random.default_rng(3)
    base = r.choice(5000, 200, replace=False)
    sets = [np.unique(np.where(r.random(200) < r.choice([0.02, 0.1, 0.5]), r.integers(5000, 9000, 200), base)) for _ in range(80)]
    lists = InvertedLists(sets, 85)
    for one in sets:
        want = [k for k, s in enumerate(sets) if 100 * len(np.intersect1d(one, s)) >= 85 * len(np.union1d(one, s))]
        assert lists.partners(one).tolist() == want
