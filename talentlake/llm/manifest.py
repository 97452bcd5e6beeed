"""A manifest of hash trees that proves each document's content.

Every document is a leaf.  The leaves of a source, in order of ``doc_id``, are
hashed in runs of three until one node remains, the source's subroot; the
subroots, in order of source, give the root in the same way.  A document's
proof holds the digests beside its path to the root.

Trees are cut into superblocks of 3**8 neighbouring nodes.  One pass reduces each
superblock to its top node, so even a source with billions of documents needs
few passes.  On the way back each superblock meets, in one cogroup, the digests
that its top needs outside it; there its nodes get their proofs.
"""

from __future__ import annotations

import hashlib
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.llm.common import written

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
ROUNDS = 8
NODES = "tree long, position long, total long, digest string"
PATHS = "tree long, block long, subroot string, steps array<string>"
PROVED = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_digest(*fields: Column) -> Column:
    """The hash of a row: each field as its number of bytes, a colon and its
    text, or as a dash if null, so that no two different rows read the same."""
    texts = [f.cast("string") for f in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``tree`` (the source's place among the sources), ``position`` (the
    leaf's place in its source) and ``total`` (the source's leaves).

    Rows are sorted across tasks once; counts per task and source then give
    every place without a window over a whole source.
    """
    order = [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.asc("leaf"), F.asc("row")]
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
    ordered = written(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered-leaves").withColumn("part", F.shiftright("at", 33))
    runs = ordered.groupBy("part", "source").agg(F.min("at").alias("begin"), F.count("*").alias("n"))
    source = Window.partitionBy("source")
    runs = runs.withColumn("total", F.sum("n").over(source)).withColumn("before", F.sum("n").over(source.orderBy("part")) - F.col("n"))
    # A source starts in the part that holds its first leaf.
    runs = runs.withColumn("starts", (F.col("before") == 0).cast("long"))
    runs = written(runs.withColumn("started", F.sum("starts").over(Window.partitionBy("part").orderBy("begin"))), "leaf-runs")
    parts = runs.groupBy(F.col("part").alias("in_part")).agg(F.sum("starts").alias("starts"))  # one row per task of the sort
    parts = parts.select("in_part", (F.sum("starts").over(Window.orderBy("in_part")) - F.col("starts")).alias("earlier"))
    runs = runs.join(parts, F.col("part") == F.col("in_part")).select(
        F.col("part").alias("in_part"), F.col("source").alias("of_source"), "begin", "before", "total", (F.col("earlier") + F.col("started") - 1).alias("tree")
    )
    found = ordered.join(runs, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("of_source")))
    return found.select("tree", (F.col("at") - F.col("begin") + F.col("before")).alias("position"), "total", F.col("leaf").alias("digest"), "doc_id", "received")


def reduce_nodes(digests: list[str], total: int, rounds: int) -> list[list[str]]:
    """The levels above one superblock of a tree with ``total`` nodes: to the
    tree's root if the superblock holds them all, else as many as every
    superblock has."""
    levels = [digests]
    while len(levels) <= rounds if total > RUN**rounds else len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest(*last[i : i + RUN]) for i in range(0, len(last), RUN)])
    return levels


def _top(rows: pd.DataFrame, rounds: int) -> pd.DataFrame:
    rows, total = rows.sort_values("position"), int(rows["total"].iloc[0])
    top = reduce_nodes(rows["digest"].tolist(), total, rounds)[-1][0]
    span = RUN**rounds
    return pd.DataFrame({"tree": rows["tree"].iloc[:1], "position": rows["position"].iloc[:1] // span, "total": -(-total // span), "digest": top})


def _block(rounds: int) -> Column:
    return F.floor(F.col("position") / RUN**rounds).alias("block")


def _levels(nodes: DataFrame, rounds: int) -> list[DataFrame]:
    """``nodes`` and the top nodes of their superblocks, level by level, until
    every tree has one node."""
    levels = [nodes]
    while True:
        below = levels[-1].select("tree", "position", "total", "digest")
        levels.append(written(below.groupBy("tree", _block(rounds)).applyInPandas(partial(_top, rounds=rounds), NODES), "tree-tops"))
        if (levels[-1].agg(F.max("total")).first()[0] or 0) <= 1:
            return levels


def _steps(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """The digests left and right of a node's path at each level."""
    steps = []
    for level in levels[:-1]:
        first = place - place % RUN
        steps.append(("".join(level[first:place]), "".join(level[place + 1 : first + RUN])))
        place //= RUN
    return steps


def _climb(node: str, steps: list[tuple[str, str]]) -> str:
    for left, right in steps:
        node = digest(left, node, right)
    return node


def _paths(nodes: pd.DataFrame, outer: pd.DataFrame, rounds: int, of_sources: bool) -> pd.DataFrame:
    """The way to the root for each node of an upper level, which is the top of
    a superblock (or, for a subroot, of a whole source) below."""
    nodes = nodes.sort_values("position")
    levels = reduce_nodes(nodes["digest"].tolist(), int(nodes["total"].iloc[0]), rounds)
    steps = [[f"{left}|{right}" for left, right in _steps(levels, i)] + list(outer["steps"].iloc[0]) for i in range(len(nodes))]
    if of_sources:
        return pd.DataFrame({"tree": nodes["position"], "block": 0, "subroot": nodes["digest"], "steps": steps})
    return pd.DataFrame({"tree": nodes["tree"], "block": nodes["position"], "subroot": outer["subroot"].iloc[0], "steps": steps})


def _proofs(leaves: pd.DataFrame, outer: pd.DataFrame, rounds: int, root: str) -> pd.DataFrame:
    """Prove each leaf of a superblock and fold its received leaf to a root."""
    leaves = leaves.sort_values("position")
    levels = reduce_nodes(leaves["digest"].tolist(), int(leaves["total"].iloc[0]), rounds)
    above = [tuple(step.split("|")) for step in outer["steps"].iloc[0]]
    outside = "".join(left + right for left, right in above)
    roots: dict[str, str] = {}  # most received leaves meet in the same top
    proofs, folded = [], []
    for place, received in enumerate(leaves["received"]):
        steps = _steps(levels, place)
        top = _climb(received, steps)
        if top not in roots:
            roots[top] = _climb(top, above)
        proofs.append(digest(*(left + right for left, right in steps), outside))
        folded.append(roots[top])
    return pd.DataFrame({
        "doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": outer["subroot"].iloc[0], "root": root,
        "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded],
    })


def _meet(nodes: DataFrame, outer: DataFrame, rounds: int, function, schema: str, **more) -> DataFrame:
    return nodes.groupBy("tree", _block(rounds)).cogroup(outer.groupBy("tree", "block")).applyInPandas(partial(function, rounds=rounds, **more), schema)


def prove_documents(docs: DataFrame, received: Column | None = None, rounds: int = ROUNDS) -> DataFrame:
    """Build the manifest of ``docs`` and check the texts that arrived.

    ``received`` is each row's text as it arrived, by default the text itself;
    a superblock has 3**``rounds`` nodes.
    Returns one row per document: its leaf, its source's subroot, the root, the
    hash of its proof, the root that its received text folds to with that
    proof, and whether this is the manifest's root.

    Nulls are values of their own in every column; a null source is a source,
    the first.  Documents with the same id follow each other in order of their
    hashes, repeated rows are leaves of their own.  Other columns do not count.
    An empty table gives no rows.
    """
    fields = [F.col(c) for c in COLUMNS]
    arrived = fields[:-1] + [fields[-1] if received is None else received]
    leaves = docs.select("doc_id", "source", leaf_digest(*fields).alias("leaf"), leaf_digest(*arrived).alias("received"))
    leaves = written(_numbered(written(leaves.withColumn("row", F.monotonically_increasing_id()), "leaves")), "numbered-leaves")
    trees = _levels(leaves, rounds)
    subroots = trees[-1]
    sources = subroots.count()
    subroots = subroots.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(sources).cast("long").alias("total"), "digest")
    levels = _levels(subroots, rounds)
    root = (levels[-1].first() or {"digest": ""})["digest"]
    outer = levels[-1].select("tree", F.lit(0).cast("long").alias("block"), F.lit("").alias("subroot"), F.array().cast("array<string>").alias("steps"))
    for i in range(len(levels) - 2, -1, -1):
        outer = written(_meet(levels[i], outer, rounds, _paths, PATHS, of_sources=i == 0), "outer-nodes")
    for level in trees[-2:0:-1]:
        outer = written(_meet(level, outer, rounds, _paths, PATHS, of_sources=False), "outer-nodes")
    return _meet(leaves, outer, rounds, _proofs, PROVED, root=root)
