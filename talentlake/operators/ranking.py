"""Top-k helpers.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps its own k best rows and only
those reach the final merge.  A top-k per group uses ``row_number`` over a
window followed by ``rank <= k``; Spark plans this with a ``WindowGroupLimit``
before the shuffle, so each task forwards at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    k: int | None,
    order: Sequence[Column],
    partition_by: Sequence[str | Column] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based ``rank`` in ``order`` (within ``partition_by``) and keep
    ranks up to ``k`` (all rows when ``k`` is None).  ``order`` must be a total
    order so that ties break deterministically."""
    if not partition_by and k is not None:
        head = df.orderBy(*order).limit(k)
        return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    if not partition_by:
        return rank_all(df, order, rank_col)
    w = Window.partitionBy(*partition_by).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= F.lit(k))
    return ranked


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", parts: int | None = None) -> DataFrame:
    """Add a 1-based ``rank`` over all rows in ``order`` (a total order).

    Rows are range-partitioned by the order, numbered inside each range, and
    shifted by the number of rows in the earlier ranges.  Only one count per
    range reaches the driver.  Range bounds come from a sample, so the ranged
    rows (with their range id) are checkpointed once and both the counts and
    the numbering read that same copy."""
    from talentlake.session import checkpoint_dir

    spark = df.sparkSession
    checkpoint_dir(spark)
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = dict(ranged.groupBy("_part").count().collect())
    offsets, running = [], 0
    for p in range(n):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]).cast("array<bigint>"), F.col("_part") + 1)
    return local.withColumn(rank_col, offset + F.col("_local")).drop("_part", "_local")
