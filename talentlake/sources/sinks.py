"""Writers of lake tables.  Each write is one Spark action over the whole plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> str:
    """Replace the table at ``path``."""
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> str:
    """Make the rows of ``df`` the whole partition ``column=value`` of a Parquet
    table.  Without rows the partition becomes empty; others stay as they are."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")
    return path


def publish_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mirror: str | None = None,
    merge_schema: bool = False,
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``df`` once in the primary format and, if asked, a Parquet mirror
    copied from the written primary instead of recomputing the plan."""
    w = df.write.mode("overwrite").format(fmt)
    if merge_schema:
        w = w.option("mergeSchema", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    if mirror is not None:
        spark = df.sparkSession
        written = spark.read.format(fmt).load(path)
        m = written.write.mode("overwrite")
        if partition_by:
            m = m.partitionBy(*partition_by)
        m.parquet(mirror)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """CSV with a header that reads back value for value: quotes are escaped
    by doubling, outer spaces are kept, NULL is an empty field and empty text
    is ``""``."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path
