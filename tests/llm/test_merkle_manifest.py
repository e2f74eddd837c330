"""Merkle manifests against a plain recursive tree, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from revlake.llm.merkle_manifest import GrowingTree, folded_root, leaf_digest, merkle_manifest, siblings


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, "big", f"text {k}\n") for k in range(100)] + [(200 + k, None, None) for k in range(4)]
    rows += [(300, "", "é"), (301, "one", ""), (302, "two", "x"), (303, "two", "y")]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    return frame.withColumns({c: F.lit("x") for c in ("tree", "place", "total", "block", "top", "root", "witness")})


# Two levels a block: the large group spans several blocks, and those blocks several again.
@pytest.mark.parametrize("height", [2, 8])
def test_every_witness_leads_to_the_root(docs, height):
    leaves = docs.withColumn("leaf", leaf_digest({c: F.col(c) for c in ("doc_id", "text")}))
    rows = merkle_manifest(leaves, height=height).withColumns(
        {"folded": folded_root(F.col("leaf"), F.col("witness")), "wrong": folded_root(F.sha2("leaf", 256), F.col("witness")), "beside": siblings(F.col("witness"))}
    ).orderBy("doc_id").collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert [r.leaf for r in rows] == [digest(field(r.doc_id) + field(r.text)) for r in rows]
    groups = {s: plain_root([r.leaf for r in rows if r.source == s]) for s in (None, "", "big", "one", "two")}
    assert {r.source: r.subroot for r in rows} == groups
    assert {r.root for r in rows} == {plain_root(list(groups.values()))}
    assert all(r.folded == r.root != r.wrong for r in rows)
    # The first of two leaves in the last group: its sibling, then the groups beside it.
    first = next(r for r in rows if r.doc_id == 302)
    assert first.beside == rows[-1].leaf + groups["one"] + digest("".join(groups[s] for s in (None, "", "big")))


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(None, None, digest("a"))], "doc_id long, source string, leaf string")
    assert [(r.root, r.subroot, r.witness) for r in merkle_manifest(one).collect()] == [(digest("a"), digest("a"), [])]
    assert merkle_manifest(one.limit(0)).count() == 0


def test_repeated_rows_have_places_of_their_own(spark):
    twice = spark.createDataFrame([(1, "s", digest("a"))] * 2, "doc_id long, source string, leaf string")
    rows = merkle_manifest(twice).collect()
    assert sorted((s.before != "", s.after != "") for r in rows for s in r.witness) == [(False, True), (True, False)]


def test_appending_extends_earlier_witnesses():
    tree = GrowingTree()
    first = tree.append(digest("0"))
    assert first.after == ""
    tree.append(digest("1"))
    assert first.after == digest("1") and first.above is None
    tree.append(digest("2"))
    assert first.after == digest("1") + digest("2") and first.above is not None
