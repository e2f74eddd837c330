"""Shards by jump consistent hashing, in built-in column functions.

Jump consistent hashing (Lamping and Veach 2014) needs no ring table: a key's
shard follows from the key and the number of shards alone.  When a shard is
appended, it takes its fair share of rows and no row moves between old shards.
The random number of each jump is a hash of the key and the shard jumped from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a shard are numbered in blocks, so that numbering a shard is the
# work of many tasks.
BLOCKS = 1024


def jump_shard(key: str, shards: int) -> Column:
    """Shard number from 0 to ``shards`` - 1 for the column ``key``; null keys go as one key."""

    def jump(state: Column, _: Column) -> Column:
        # Uniform over (0, 1]: 53 bits of the hash of the key and the shard.
        bits = F.shiftrightunsigned(F.xxhash64(F.col(key), state["next"]), 11)
        uniform = (bits + 1) / F.lit(2.0**53)
        ahead = F.floor(F.least((state["next"] + 1) / uniform, F.lit(float(shards))))
        over = state["next"] >= shards
        return F.struct(
            F.when(over, state["shard"]).otherwise(state["next"]).alias("shard"),
            F.when(over, state["next"]).otherwise(ahead).alias("next"),
        )

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    # Each jump moves on by one shard at least.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["shard"]).cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Give every row its ``shard``, its ``grown_shard`` (with one shard more)
    and its ``slot``, a gapless number from 0 in the shard.

    The three columns replace any of those names; all others stay.  Rows with
    equal or null keys share a shard.  Slots follow from the keys, except that
    rows of equal keys may trade places.
    """
    block = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(BLOCKS)).cast("int")
    placed = docs.withColumns({"shard": jump_shard(key, shards), "grown_shard": jump_shard(key, shards + 1), "_block": block})
    # At most shards * BLOCKS rows: where each block's numbers start.
    starts = (
        placed.groupBy("shard", "_block")
        .count()
        .selectExpr("shard", "_block", "sum(count) over (partition by shard order by _block) - count as _start")
    )
    order = f"row_number() over (partition by shard, _block order by `{key}`)"
    return (
        placed.withColumn("_place", F.expr(order) - 1)
        .join(F.broadcast(starts), ["shard", "_block"])
        .withColumn("slot", F.col("_start") + F.col("_place"))
        .select(*[c for c in docs.columns if c not in ("shard", "grown_shard", "slot")], "shard", "slot", "grown_shard")
    )


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with one folder per shard, each in several files
    where it is large."""
    assign_shards(docs, shards, key).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
