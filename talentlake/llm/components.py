"""Connected components of an undirected graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node
    of ``links`` (a, b).  Nodes without links are not returned.

    Every round each node takes the smallest label among its neighbours and then
    the label of that label, which halves the distance left.

    A node keeps one link, to the smallest b it has; its other b are linked with
    that one instead.  Nodes with the same b then share these links.
    """
    links = links.select("a", "b", F.min("b").over(Window.partitionBy("a")).alias("low"))
    links = links.select("low", F.explode(F.array("a", "b")).alias("node")).distinct().select(F.col("node").alias("a"), F.col("low").alias("b"))
    pairs = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = pairs.join(labels, pairs.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        hooked = labels.join(near, labels.node == near.a).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        hooked = written(hooked, "labels")
        jump = hooked.select(F.col("node").alias("label"), F.col("label").alias("further"))
        stepped = written(hooked.join(jump, "label").select("node", F.col("further").alias("label"), (F.col("further") != F.col("old")).alias("moved")), "labels")
        labels = stepped.select("node", "label")
        if stepped.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
