"""Session settings and the shared locations jobs write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "talentlake.lake.root"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job relies on.

    Times are compared and labelled in UTC, and adaptive execution stays on so
    that shuffle partitions coalesce and skewed joins split at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # JSON objects may repeat a key; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach).  Only a
    local-mode session without one gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    found = sc.getCheckpointDir()
    if found:
        return found
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="talentlake-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def lake_root(spark: SparkSession) -> str:
    """Root of the lake the jobs write: ``talentlake.lake.root`` or a folder
    beside the session's checkpoints."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/talentlake/lake"


def table_path(spark: SparkSession, layer: str, name: str) -> str:
    return f"{lake_root(spark)}/{layer}/{name}"
