"""Merkle manifest of a dataset: one root that vouches for every document.

Each document is a leaf.  The leaves of a group (a source, say) form a tree in
ascending order, and the groups' roots form a tree of their own, whose root
stands for the dataset.  A document's witness holds the digests beside its way
to that root, so one document can be checked without reading any other.

Trees grow by appending (incremental witnesses): a finished subtree keeps the
part of its witness that is known, and every later sibling completes it
further.  Spark grows aligned blocks of leaves in parallel; the blocks' roots
are then appended to the tree above in the same way.  A block never changes
once it is full, so neither does the lower part of its witnesses.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlake.session import stored

FANOUT = 3
HEIGHT = 8  # levels that one block spans
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
WITNESS = "witness array<struct<before: string, after: string>>"


class Subtree:
    """A finished subtree: its digest, the siblings known so far, and the subtree above."""

    __slots__ = ("digest", "before", "after", "above")

    def __init__(self, digest: str, before: str):
        self.digest, self.before, self.after, self.above = digest, before, "", None

    def witness(self) -> list[dict[str, str]]:
        """Siblings before and after, level by level upwards."""
        steps, at = [], self
        while at.above is not None:
            steps.append({"before": at.before, "after": at.after})
            at = at.above
        return steps


class GrowingTree:
    """A tree that takes one leaf after the other; ``open`` holds, for each
    level, the finished subtrees that still wait for siblings."""

    def __init__(self, fanout: int = FANOUT):
        self.fanout, self.open = fanout, [[]]

    def append(self, digest: str, level: int = 0) -> Subtree:
        if level == len(self.open):
            self.open.append([])
        waiting = self.open[level]
        new = Subtree(digest, "".join(s.digest for s in waiting))
        for s in waiting:
            s.after += digest
        waiting.append(new)
        if len(waiting) == self.fanout:
            self._close(level)
        return new

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        above = self.append(sha256("".join(s.digest for s in run).encode()).hexdigest(), level + 1)
        for s in run:
            s.above = above

    def finish(self, height: int) -> str:
        """Close what is open below ``height`` and return the digest there."""
        for level in range(height):
            if self.open[level]:
                self._close(level)
        return self.open[height][0].digest


def leaf_digest(columns: dict[str, Column]) -> Column:
    """Lower-case hex SHA-256 of a row: each value as ``-`` if null, else as its
    length in UTF-8 bytes, a colon and the value, one after the other."""
    values = [v.cast("string") for v in columns.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``witness``."""
    return F.aggregate(witness, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def siblings(witness: Column) -> Column:
    """All digests of a witness as one text, level by level upwards, left to right."""
    return F.array_join(F.transform(witness, lambda s: F.concat(s["before"], s["after"])), "")


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``place``, gapless from 0 in each ``tree``, and the tree's ``total``."""
    # The row number in a written, range-partitioned table: its partition, then its place there.
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(rows.withColumn("number", F.monotonically_increasing_id()).withColumn("part", F.shiftright("number", 33)), "leaves")
    spans = rows.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    spans = spans.selectExpr(
        "tree", "part", "first - sum(size) over (partition by tree order by part) + size as shift", "sum(size) over (partition by tree) as total"
    )
    return rows.join(spans, ["tree", "part"]).withColumn("place", F.col("number") - F.col("shift")).drop("part", "number", "shift")


def _grower(fanout: int, height: int) -> Callable[[pa.Table], pa.Table]:
    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        total, levels = block["total"][0].as_py(), height
        if total <= fanout**height:
            levels = next(k for k in range(height + 1) if fanout**k >= total)
        tree = GrowingTree(fanout)
        leaves = [tree.append(x) for x in block["digest"].to_pylist()]
        top = tree.finish(levels)
        return block.append_column("top", pa.array([top] * len(leaves))).append_column(
            "witness", pa.array([x.witness() for x in leaves], pa.list_(STEP))
        )

    return grow


def _grown(nodes: DataFrame, fanout: int, height: int, grouped: bool) -> DataFrame:
    """``nodes`` with ``subroot``, ``root`` and ``witness``; ``grouped``: the trees' roots form one more tree."""
    size = fanout**height
    nodes = nodes.withColumn("block", F.expr(f"place div {size}"))
    schema = StructType.fromJson(nodes.schema.jsonValue()).add("top", "string").simpleString()[len("struct<"):-1]
    inner = stored(nodes.groupBy("tree", "block").applyInArrow(_grower(fanout, height), f"{schema}, {WITNESS}"), "blocks")
    tops = inner.where(f"place % {size} = 0")
    if not inner.where(F.col("total") > size).isEmpty():
        higher = tops.selectExpr("tree", "block as place", f"ceil(total / {size}) as total", "top as digest")
        upper = _grown(higher, fanout, height, grouped).selectExpr("tree", "place as block", "subroot", "root", "witness as rest")
    elif grouped:
        roots = stored(_placed(tops.selectExpr("'' as tree", "tree as member", "top as digest"), "member"), "roots")
        upper = _grown(roots, fanout, height, False).selectExpr(
            "member as tree", "0L as block", "digest as subroot", "root", "witness as rest"
        )
    else:
        return inner.withColumns({"root": F.col("top"), "subroot": F.lit(None).cast("string")}).drop("top", "block")
    return inner.join(upper, ["tree", "block"]).withColumn("witness", F.concat("witness", "rest")).drop("rest", "top", "block")


def merkle_manifest(
    leaves: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id", fanout: int = FANOUT, height: int = HEIGHT
) -> DataFrame:
    """``leaves`` with the dataset's ``root``, the group's ``subroot`` and each row's ``witness``.

    Leaves ascend by ``order`` (nulls first, equal values by digest) in their
    group; groups ascend bytewise, null first.  While a tree has several nodes,
    every ``fanout`` neighbours, and the fewer at the end, become their hash; a
    lone leaf is its own root.  ``fanout ** height`` leaves are the work of one
    task.  Other columns stay, apart from those three names; an empty table
    stays empty.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "witness")]
    # An equals sign in front keeps an empty name apart from null.
    nodes = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("sort"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row"),
    )
    return _grown(_placed(nodes, "sort", "digest"), fanout, height, True).select("row.*", "subroot", "root", "witness")
