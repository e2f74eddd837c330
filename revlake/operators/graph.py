"""Connected components of a graph too large for one machine.

Large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) rewire every edge towards the smallest node of
its component until nothing changes.  Each step is a minimum per node and a
join, so a hub with very many neighbours is reduced before the shuffle and
split by adaptive execution in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("root"))
    return (
        both.join(lowest, "node")
        .where("low > node")
        .select(F.col("low").alias("node"), F.col("root").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low"))
    lowest = down.groupBy("node").agg(F.min("low").alias("root"))
    moved = down.join(lowest, "node").where("low > root").select(F.col("low").alias("node"), F.col("root").alias("low"))
    return moved.unionByName(lowest.select("node", F.col("root").alias("low"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with their component.

    ``edges`` has two columns of one type, ``node`` and ``low``; loops, repeats
    and either direction are allowed, rows with a null end are ignored.  Returns
    ``node`` and ``component`` (the smallest node reachable) for every node
    that is not itself the smallest; nodes without a row are their own label.
    """
    edges = stored(edges.where("node <> low").select("node", "low"), "edges")
    mark = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "edges")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, low))")).first()
        if now == mark:
            return edges.select("node", F.col("low").alias("component"))
        mark = now
