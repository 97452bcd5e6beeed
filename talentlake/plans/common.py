"""Helpers shared by the jobs: reading inputs and publishing lake tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from talentlake.session import configure, table_path
from talentlake.sources.sinks import write_table
from talentlake.sources.tables import read_input

# The instant the dashboards and reports of the jobs are computed for.
AS_OF = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """One input table of the folder, in a session configured for the jobs."""
    configure(spark)
    return read_input(spark, input_dir, name)


def publish(
    df: DataFrame,
    layer: str,
    name: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Replace the lake table ``<layer>/<name>`` with ``df`` and return the
    written table, so later steps read files instead of recomputing the plan."""
    spark = df.sparkSession
    path = table_path(spark, layer, name)
    write_table(df, path, fmt=fmt, partition_by=partition_by)
    return spark.read.format(fmt).load(path)
