"""Running a streaming query until it has consumed what is available."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from talentlake.session import checkpoint_dir, lake_root, table_path


def run_until_caught_up(writer: DataStreamWriter) -> int:
    """Start the query with an available-now trigger (every micro-batch it
    would run, then stop) and wait for it; returns the batches run."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return len(query.recentProgress)


def stream_locations(spark: SparkSession, layer: str, name: str, source: str) -> tuple[str, str]:
    """Sink table and checkpoint folder of a stream over ``source``.  Both are
    keyed by the source and the lake, so streams over different inputs or into
    different lakes never share state."""
    tag = hashlib.sha1(f"{source}|{lake_root(spark)}".encode()).hexdigest()[:12]
    sink = table_path(spark, layer, f"{name}/source={tag}")
    checkpoint = f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}/{tag}"
    return sink, checkpoint


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created for itself (a one-off checkpoint)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)
