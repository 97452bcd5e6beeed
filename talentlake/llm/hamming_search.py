"""Exact nearest binary codes by multi-index hashing.

Codes are cut into segments, each with a table of its values.  A search looks up
all segment values within a radius that grows step by step.  After radius r every
code within m * (r + 1) - 1 bits has turned up in one of the m tables, so a query
is finished once its k-th verified distance is no larger.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.llm.common import read_table, written

NEIGHBOURS = 10
QUERY_STEP = 100
# Codes are rows of words with so many bits.
WORD_BITS = 64


def sign_codes(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``code``, as many 64-bit words as the vector needs: a bit
    tells whether its value is above zero.  Null vectors and null ids have no code
    and are left out; an empty vector has no words, a null value counts as zero."""
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    starts = F.when(F.size("embedding") > 0, F.sequence(F.lit(1), F.size("embedding"), F.lit(WORD_BITS))).otherwise(F.array().cast("array<int>"))

    def word(start: Column) -> Column:
        bits = F.transform(F.slice("embedding", start, WORD_BITS), lambda x, i: F.when(x > 0, F.call_function("shiftleft", one, i)).otherwise(zero))
        return F.aggregate(bits, zero, lambda a, b: a.bitwiseOR(b))

    return vectors.where("embedding is not null and vec_id is not null").select(F.col("vec_id").cast("long"), F.transform(starts, word).alias("code"))


def _segments(words: int, widths: list[int]) -> Column:
    """(segment, width, value) of each segment of a code; none crosses words."""
    parts = []
    for word in range(words):
        at = 0
        for width in widths:
            value = F.shiftrightunsigned(F.col("code")[word], at).bitwiseAND(F.lit((1 << width) - 1 if width < WORD_BITS else -1).cast("long"))
            parts.append(F.struct(F.lit(len(parts)).alias("segment"), F.lit(width).alias("width"), value.alias("value")))
            at += width
    return F.array(*parts)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows of ``codes`` for every row of ``queries`` (both
    vec_id, code), the row itself excepted: ``query_id``, ``rank``,
    ``neighbour_id`` and ``distance``; ties by id.  Fewer rows give fewer
    neighbours; repeated rows of an id count once.  Where codes have different
    lengths, missing words are zero."""
    words = max(1, codes.agg(F.max(F.size("code"))).first()[0] or 0, queries.agg(F.max(F.size("code"))).first()[0] or 0)
    full = F.concat("code", F.array_repeat(F.lit(0).cast("long"), words - F.size("code"))).alias("code")
    codes, queries = codes.select("vec_id", full).distinct(), queries.select("vec_id", full)
    distance = reduce(add, (F.bit_count(F.col("query")[i].bitwiseXOR(F.col("code")[i])) for i in range(words)))
    # Equal codes are one entry; of their rows only the first k + 1 can be results.
    first = Window.partitionBy("code").orderBy("vec_id")
    rows = written(codes.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1), "code-rows")
    entries = written(rows.groupBy("code").agg(F.count("*").alias("rows")), "codes")
    size = entries.count()
    parts = math.ceil(WORD_BITS / max(1.0, math.log2(max(size, 2))))
    widths = [WORD_BITS // parts + (i < WORD_BITS % parts) for i in range(parts)]
    tables = written(entries.select("code", "rows", F.explode(_segments(words, widths)).alias("s")).select("s.segment", "s.value", "code", "rows"), "segment-tables")
    asked = written(queries.select("code").distinct(), "query-codes")
    open_, found, done = asked, None, []
    # What to look up: each segment's own value, then one more flipped bit per
    # radius, always above the last one, so that no value comes twice.
    probes = asked.select(F.col("code").alias("query"), F.explode(_segments(words, widths)).alias("s")).select("query", "s.*", F.lit(0).alias("next"))
    for radius in range(max(widths) + 1):
        if radius:
            probes = probes.join(open_.select(F.col("code").alias("query")), "query", "left_semi").where("next < width")
            probes = probes.withColumn("bit", F.explode(F.sequence("next", F.col("width") - 1)))
            flipped = F.col("value").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit")))
            probes = probes.select("query", "segment", "width", flipped.alias("value"), (F.col("bit") + 1).alias("next"))
        probes = written(probes, "probes")
        near = probes.join(tables, ["segment", "value"]).select("query", "code", "rows", distance.alias("distance"))
        near = near.distinct() if found is None else near.union(found).distinct()
        # The nearest codes that hold k + 1 rows together, and all at that distance.
        before = F.coalesce(F.sum("rows").over(Window.partitionBy("query").orderBy("distance").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
        near = written(near.withColumn("before", before).where(F.col("before") <= k).drop("before"), "near-codes")
        reach = words * len(widths) * (radius + 1) - 1
        held = near.groupBy("query").agg(F.sum(F.when(F.col("distance") <= reach, F.col("rows")).otherwise(0)).alias("held"))
        sure = written(held.where(F.col("held") > k).select("query"), "finished") if radius < max(widths) else asked.select(F.col("code").alias("query"))
        done.append(near.join(sure, "query", "left_semi"))
        open_ = written(open_.join(sure, open_["code"] == sure["query"], "left_anti"), "open-queries")
        found = near.join(sure, "query", "left_anti")
        if open_.isEmpty():
            break
    matches = reduce(DataFrame.union, done)
    ids = queries.select(F.col("vec_id").alias("query_id"), F.col("code").alias("query")).distinct()
    pairs = ids.join(matches.select("query", "code", "distance"), "query").join(rows.select("code", F.col("vec_id").alias("neighbour_id")), "code").where("query_id != neighbour_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return pairs.select("query_id", rank.alias("rank"), "neighbour_id", "distance").where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten nearest embeddings, by sign codes, of every hundredth one."""
    codes = written(sign_codes(read_table(spark, input_dir, "embeddings")), "sign-codes")
    return nearest_codes(codes, codes.where(F.col("vec_id") % QUERY_STEP == 0))
