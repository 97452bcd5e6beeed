"""Approximate nearest neighbours by inner product, with early abandoning.

Vectors lie in inverted lists around centres fitted on a sample.  Each query scans
the lists whose mean vectors fit it best; how many is fitted too, so that the
sample's own neighbours are found.  Within a list, vectors are rotated at random
and compared one block of dimensions after the other.  After each block a
hypothesis test asks whether a candidate can still reach the query's k-th best
score, and most candidates end there.  The first list gives the bound with which
the others start.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.llm.common import read_table, written

NEIGHBOURS = 20
QUERY_STEP = 20
# About so many vectors fit the centres and the number of probed lists.
SAMPLE = 20_000
TRIALS = 300
LISTS = 4096
RECALL = 0.97
# Rows of one list, and queries, that meet in one task.
GROUP_ROWS = 50_000
BLOCK = 16
# Standard deviations below which a partial score ends a candidate.
DOUBT = 3.0
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Lists:
    """Centres (unit vectors), mean vectors and number of probed lists."""

    centres: np.ndarray
    means: np.ndarray
    probes: int

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The list of each vector: that of the centre with the closest direction."""
        step = max(1, (4 << 20) // len(self.centres))
        parts = [np.argmax(vectors[i : i + step] @ self.centres.T, axis=1) for i in range(0, len(vectors), step)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def fit_lists(sample: np.ndarray, count: int, k: int, seed: int = 7) -> Lists:
    """``count`` lists for vectors like those of ``sample``."""
    rng = np.random.default_rng(seed)
    units = sample / np.linalg.norm(sample, axis=1)[:, None]
    lists = Lists(units[rng.permutation(len(units))[:count]], sample, 1)
    for _ in range(8):
        own = lists.place(units)
        sums = np.zeros_like(lists.centres)
        np.add.at(sums, own, units)
        size = np.linalg.norm(sums, axis=1)[:, None]
        lists.centres = np.where(size > 0, sums / np.where(size > 0, size, 1), lists.centres)
    own = lists.place(units)
    held = np.bincount(own, minlength=len(lists.centres))[:, None]
    sums = np.zeros_like(lists.centres)
    np.add.at(sums, own, sample)
    lists.means = np.where(held > 0, sums / np.maximum(held, 1), lists.centres)
    # How far down its order of lists a query must go for its neighbours in the sample.
    trials = rng.permutation(len(sample))[:TRIALS]
    scores = sample[trials] @ sample.T
    scores[np.arange(len(trials)), trials] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :k]
    place = np.argsort(np.argsort(-(sample[trials] @ lists.means.T), axis=1), axis=1)
    lists.probes = 1 + int(np.quantile(np.take_along_axis(place, own[near], axis=1), RECALL, method="higher"))
    return lists


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The places of each query's k best rows, ties by id."""
    order = np.lexsort((ids, -scores, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def _scan(own: np.ndarray, asked: np.ndarray, bound: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """The ``k`` best of ``vectors`` for each of ``asked``, none below its ``bound``."""
    dims = vectors.shape[1]
    turn = np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]
    turned, columns = asked @ turn, np.ascontiguousarray((vectors @ turn).T)
    lengths, sizes = np.linalg.norm(asked, axis=1), np.linalg.norm(vectors, axis=1)
    bound = bound.copy()
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    step = max(k, (1 << 20) // max(len(asked), 1))
    for begin in range(0, len(ids), step):
        part = slice(begin, begin + step)
        reach = lengths[:, None] * sizes[part]
        score = np.zeros(reach.shape)
        alive = own[:, None] != ids[part]
        for at in range(0, dims, BLOCK):
            done = min(at + BLOCK, dims)
            q, c = turned[:, at:done], columns[at:done, part]
            rows, places = np.nonzero(alive) if alive.mean() < 0.1 else (None, None)
            if rows is None:  # with many left, the whole product costs less
                score += q @ c
            else:
                score[rows, places] += np.einsum("ij,ji->i", q[rows], c[:, places])
            if done < dims:
                # Under a random rotation, a vector whose full score is the bound has this mean and deviation.
                share = done * (dims - done) / (dims * (dims - 1) * (dims + 2))
                least = np.where(np.isfinite(bound), bound, 0)[:, None]
                spread = np.sqrt(share * (reach**2 + np.minimum(least**2, reach**2)))
                alive &= score >= np.where(np.isfinite(bound)[:, None], least * done / dims - DOUBT * spread, -np.inf)
        score[~alive] = -np.inf
        slack = 1e-9 * reach.max(initial=0)
        if score.shape[1] >= k:
            bound = np.maximum(bound, np.partition(score, -k, axis=1)[:, -k] - slack)
        rows, places = np.nonzero((score >= bound[:, None] - slack) & alive)
        # The exact score adds the products in order, so equal vectors tie.
        exact = np.zeros(len(rows))
        for d in range(dims):
            exact += asked[rows, d] * vectors[begin + places, d]
        query, near, exact = (np.concatenate(x) for x in zip(found, (rows, ids[begin + places], exact)))
        keep = _best(query, near, exact, k)
        found = query[keep], near[keep], exact[keep]
        last = np.flatnonzero(np.bincount(found[0], minlength=len(own)) == k)
        if len(last):
            ends = np.searchsorted(found[0], last, side="right") - 1
            bound[last] = np.maximum(bound[last], found[2][ends])
    return found


def _scan_group(vectors: pd.DataFrame, asked: pd.DataFrame, kind: str, k: int) -> pd.DataFrame:
    if not len(vectors) or not len(asked):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    matrix = [np.frombuffer(b"".join(x["vector"]), kind).reshape(len(x), -1).astype(float) for x in (vectors, asked)]
    ids, own, bound = vectors["vec_id"].to_numpy(), asked["query_id"].to_numpy(), asked["bound"].to_numpy()
    parts = []
    for i in range(0, len(own), 512):
        query, near, score = _scan(own[i : i + 512], matrix[1][i : i + 512], bound[i : i + 512], ids, matrix[0], k)
        parts.append(pd.DataFrame({"query_id": own[i : i + 512][query], "vec_id": near, "score": score}))
    return pd.concat(parts)


def _search(placed: DataFrame, asked: DataFrame, kind: str, k: int) -> DataFrame:
    """Scan every list for the queries that probe it.  Long lists and many
    queries are dealt over a grid of tasks."""
    parts = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / GROUP_ROWS).alias(name))
    grid = F.broadcast(parts(placed, "wide").join(parts(asked, "high"), "list"))  # at most LISTS rows
    salt = F.monotonically_increasing_id()
    across = placed.join(grid, "list").withColumn("x", salt % F.col("wide")).withColumn("y", F.explode(F.sequence(F.lit(0).cast("long"), F.col("high") - 1)))
    down = asked.join(grid, "list").withColumn("y", salt % F.col("high")).withColumn("x", F.explode(F.sequence(F.lit(0).cast("long"), F.col("wide") - 1)))
    across, down = across.select("list", "x", "y", "vec_id", "vector"), down.select("list", "x", "y", "query_id", "vector", "bound")
    key = ["list", "x", "y"]
    return across.groupBy(key).cogroup(down.groupBy(key)).applyInPandas(partial(_scan_group, kind=kind, k=k), FOUND)


def _usable(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max("embedding").alias("embedding"))


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def nearest_by_product(vectors: DataFrame, query_step: int = QUERY_STEP, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every vector whose
    id ``query_step`` divides, itself excepted: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties by id.

    Vectors that are null, all zeros or hold a null, a NaN or an infinite value
    take no part, nor do rows without an id.  Of several rows with one id the
    greatest vector counts.  Shorter vectors are filled up with zeros.  Fewer
    vectors give fewer neighbours, an empty table no rows.  Scores are exact;
    a neighbour can be missed, on average fewer than one in ten.
    """
    spark = vectors.sparkSession
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"
    usable = written(_usable(vectors), "usable-vectors")
    total, dims = usable.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    filled = F.concat("embedding", F.array_repeat(F.lit(0).cast("float" if kind == "<f4" else "double"), F.lit(dims) - F.size("embedding")))
    usable = usable.select("vec_id", filled.alias("embedding"))
    sample = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(total)) < SAMPLE).orderBy("vec_id").limit(2 * SAMPLE).toArrow()
    sample = _matrix(sample["embedding"].combine_chunks(), "f8") if len(sample) else np.ones((1, dims))
    lists = fit_lists(sample, int(np.clip(total**0.5 / 2 if total > 1000 else 1, 1, min(LISTS, len(sample)))), k)

    def place(batches):
        for batch in batches:
            matrix = _matrix(batch.column(1), kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists.place(matrix.astype(float))), _binary(matrix)], ["vec_id", "list", "vector"])

    placed = written(usable.mapInArrow(place, "vec_id long, list long, vector binary"), "placed-vectors")
    held = np.zeros(len(lists.centres), np.int64)
    for row in placed.groupBy("list").count().collect():  # at most LISTS rows
        held[row["list"]] = row["count"]

    def probe(batches):
        for batch in batches:
            matrix = np.frombuffer(b"".join(batch.column(1).to_pylist()), kind).reshape(batch.num_rows, -1)
            fit = np.where(held > 0, matrix.astype(float) @ lists.means.T, -np.inf)
            order = np.argsort(-fit, axis=1, kind="stable")
            # Lists with k others at least, so that small ones leave no query short.
            enough = np.sum(np.cumsum(held[order], axis=1) <= k, axis=1) + 1
            wanted = np.minimum(np.maximum(lists.probes, enough), np.count_nonzero(held))
            probed = pa.array([row[:n] for row, n in zip(order, wanted)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), probed], ["query_id", "vector", "lists"])

    asked = placed.where(F.col("vec_id") % query_step == 0).select("vec_id", "vector")
    asked = written(asked.mapInArrow(probe, "query_id long, vector binary, lists array<long>"), "queries")
    first = asked.select("query_id", "vector", F.col("lists")[0].alias("list"), F.lit(float("-inf")).alias("bound"))
    near = written(_search(placed, first, kind, k), "first-neighbours")
    bounds = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("bound"))
    rest = asked.join(bounds, "query_id", "left").select("query_id", "vector", F.explode(F.expr("slice(lists, 2, size(lists))")).alias("list"), F.coalesce("bound", F.lit(float("-inf"))).alias("bound"))
    near = near.union(_search(placed, written(rest, "open-probes"), kind, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    return nearest_by_product(read_table(spark, input_dir, "embeddings"))
