"""Mixing sources to target weights.

Every source's documents are dealt into blocks by hash, and its blocks are put
into random order.  A source gives as many blocks as its target needs, some of
them twice, and the last one in part.  A binary tree splits these block quotas
among the output shards: each node hands a random half of its units to the left,
so that the sources' counts follow the multivariate hypergeometric law.  Shards
thus hold disjoint draws in the mix's proportions and are shuffled one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.llm.common import WORD, read_table, written

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BLOCKS = 1024
SHARDS = 16


def text_size(text: str | Column) -> Column:
    """The number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """``source_size`` and ``target`` in words per ``source``.

    Sources in code-point order, null last, weigh 5, 2, 1 and so on.  They share
    1.5 times all words by weight, and none gets more than twice its size; the
    rest share what it leaves.  With the sources in order of the share at which
    they are full, the common share is the largest that any step gives.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", (MAX_REPEATS * F.col("source_size")).cast("double"))
    order = Window.orderBy(F.col("most") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    share = (TOTAL_SHARE * F.sum("source_size").over(everything) - full) / open_weight
    sources = sources.withColumn("share", share)
    target = F.least("most", F.max("share").over(everything) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def _block(key: str) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), key), F.lit(BLOCKS))


def _rank(key: str, size: str) -> Column:
    """The order in which a block gives its documents."""
    return F.xxhash64(F.lit("rank"), key, size)


def plan_mix(sized: DataFrame, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """The targets, and the draws: per source and block an array with, for every
    time it is drawn, the shard and, if it is drawn in part, the rank of the
    document that is cut and how many of its words are taken.

    ``sized`` has doc_id, source and size.  Both results are bounded by the
    number of sources.
    """
    targets = written(source_targets(sized), "mix-targets")
    blocks = sized.groupBy("source", _block("doc_id").alias("block")).agg(F.sum("size").alias("words"))
    blocks = blocks.join(F.broadcast(targets).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit("order"), "source", "block"), "block")
    before = F.sum("words").over(order) - F.col("words")
    draws = blocks.withColumn("before", before).withColumn("turn", F.explode(F.array(*map(F.lit, range(MAX_REPEATS)))))
    left = F.round("target").cast("long") - F.col("turn") * F.col("source_size") - F.col("before")
    draws = draws.withColumn("left", left).where("left > 0 and words > 0").withColumn("node", F.lit(0))
    for level in range((shards - 1).bit_length()):
        ranked = Window.partitionBy("node").orderBy(F.xxhash64(F.lit(level), "source", "block", "turn"), "source", "block", "turn")
        half = F.row_number().over(ranked) * 2 > F.count("*").over(Window.partitionBy("node"))
        draws = draws.withColumn("node", F.col("node") * 2 + half.cast("int"))
    draws = written(draws.select("source", "block", "turn", "left", "words", (F.col("node") % shards).alias("shard")), "mix-draws")

    # The one document of a source that is cut lies in the block that its target ends in.
    ends = draws.where("left < words").select(F.col("source").alias("of"), F.col("block").alias("in"), "turn", "left")
    rows = sized.select("source", _block("doc_id").alias("block"), _rank("doc_id", "size").alias("rank"), "size")
    rows = rows.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in"))).drop("of", "in")
    given = F.sum("size").over(Window.partitionBy("source", "block").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cut = rows.withColumn("given", given).where("given >= left and given - size < left")
    cut = cut.groupBy(F.col("source").alias("of"), F.col("block").alias("in"), F.col("turn").alias("at")).agg(
        F.min(F.struct("rank", (F.col("left") - F.col("given") + F.col("size")).alias("words"))).alias("cut")
    )
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")) & (F.col("turn") == F.col("at"))
    draws = draws.join(cut, same, "left").select("source", "block", F.struct("turn", "shard", "cut").alias("draw"))
    return targets, written(draws.groupBy("source", "block").agg(F.sort_array(F.collect_list("draw")).alias("draws")), "mix-blocks")


def take(rows: DataFrame, draws: DataFrame) -> DataFrame:
    """Add ``takes`` to rows with doc_id, source and size: an array of the shard
    and the words taken, for every time the document is in the mix."""
    rank = _rank("doc_id", "size")

    def words(draw: Column) -> Column:
        cut = draw["cut"]
        return F.when(cut.isNull() | (rank < cut["rank"]), F.col("size")).when(rank == cut["rank"], F.least("size", cut["words"])).otherwise(0)

    takes = F.filter(F.transform("draws", lambda d: F.struct(d["turn"].alias("turn"), d["shard"].alias("shard"), words(d).alias("words"))), lambda t: t["words"] > 0)
    draws = draws.withColumnsRenamed({"source": "of", "block": "in"})
    joined = rows.join(draws, F.col("source").eqNullSafe(F.col("of")) & (_block("doc_id") == F.col("in")), "left")
    return joined.withColumn("takes", F.coalesce(takes, F.array().cast("array<struct<turn:int,shard:int,words:bigint>>"))).drop("of", "in", "draws")


def mix_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for every time a document
    is taken, in the shuffled order of its shard.  The text of a document taken
    in part ends after its last word taken.  Texts without words are not taken;
    a null source is a source of its own; an empty table gives an empty mix."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.col("source"), text_size("text").alias("size"))
    _, draws = plan_mix(written(rows.select("doc_id", "source", "size"), "document-sizes"), shards)
    taken = take(rows, draws).select("row", "size", F.explode("takes").alias("take"))
    lead = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1, F.col("take.words").cast("int")), "")
    text = F.when(F.col("take.words") < F.col("size"), lead).otherwise(F.col("row.text"))
    mixed = taken.select(F.col("row").withField("text", text).alias("row"), "take")
    mixed = mixed.repartition("take.shard", F.pmod(F.xxhash64("row.doc_id"), F.lit(BLOCKS)))
    return mixed.sortWithinPartitions("take.shard", F.xxhash64("row.doc_id", "take.turn")).select("row.*")


def document_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and into which shards."""
    docs = read_table(spark, input_dir, "documents")
    sized = written(docs.select(F.col("doc_id").cast("long"), "source", text_size("text").alias("size")), "document-sizes")
    targets, draws = plan_mix(sized)
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda total, t: total + t["words"])
    targets = F.broadcast(targets.withColumnRenamed("source", "of"))
    found = take(sized, draws).join(targets, F.col("source").eqNullSafe(F.col("of")))
    return found.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", F.col("takes.shard").alias("shards"))
