"""Session settings and scratch space shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock for time conversions, adaptive
# execution to coalesce small shuffles, split skewed join partitions and turn
# a sort-merge join into a broadcast join once the real build-side size is known.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Product details may repeat a key; the other keys still count.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library depends on to a session and return it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) only have the setting.
        return None


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's intermediate and output tables.

    The folder lives under the shared checkpoint folder that the cluster names
    in ``spark.checkpoint.dir``, so every executor can read what another wrote
    and a lost executor does not take written tables with it.  Only a local
    session without that setting gets a new folder of its own, and the setting
    is then filled in for the rest of the session.
    """
    root = _checkpoint_root(spark)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that "
                "every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="revlake-")
        spark.sparkContext.setCheckpointDir(root)
    root = root.rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared scratch folder and read back.

    This cuts the lineage: a lost executor costs its own tasks only, and later
    steps don't repeat the work behind ``df``.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    # Spark removes shuffle files once the JVM has collected the plan behind
    # them; without a call they would fill the executors' disks until it does.
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)
