"""Near-duplicate documents by fast similarity sketches.

A document is its set of word shingles.  Its sketch has many coordinates: in
every round each shingle falls into one hashed place, later rounds fill places
still empty, and the last rounds fill each place by force.  Bands of coordinates
bring similar sets together, and each link is confirmed on the full sets.

Equal sets are one node.  Within a band's bucket every node is first compared
with one hub, which joins a group of copies at a cost linear in its size.  Only
nodes that are still in different components are then compared with each other,
so no link between them is lost.  What two sets have in common follows from the
shingles in which each differs from their hub, so these short lists meet instead
of texts, and only links leave the comparison.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.common import read_table, slices, written
from talentlake.llm.components import connected_components
from talentlake.llm.words import mix, word_hashes

# Two sets with similarity 0.8 share no band with a chance of 5 in ten million.
BANDS, BAND_ROWS = 48, 6
PLACES = BANDS * BAND_ROWS
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
SEEDS = mix(np.arange(1, 2 * PLACES + 1, dtype=np.uint64))
# Two bits of each place, in two rows of 64-bit words.  Of two sets with similarity
# 0.8, more than so many places differ with a chance of about one in a hundred thousand.
SIGNATURE = 5
MOST_DIFFERENT = 70
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# A group of copies is compared with about so many of its members.
HUBS = 8
# Texts compared with one hub in one task.
MEMBERS_PER_TASK = 1000


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles of lower-cased words; with fewer
    words their whole sequence is one shingle, and no words give none."""
    hashes, ends = word_hashes(texts, lower=True)
    found = []
    for a, b in zip(ends, ends[1:]):
        own = hashes[a:b]
        size = min(words, len(own))
        rolled = np.full(len(own) - size + 1 if size else 0, size, np.uint64)
        for i in range(size):
            rolled = mix(rolled) + own[i : len(own) - size + 1 + i]
        found.append(np.unique(mix(rolled)))
    return found


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of PLACES coordinates for each set; the share of equal coordinates
    of two sets tends to their similarity."""
    out = np.full(len(sets) * PLACES, EMPTY)
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for i in range(2 * PLACES):
        if not len(items):
            break
        hashed = mix(items + SEEDS[i])
        place = ((hashed >> np.uint64(32)) * np.uint64(PLACES) >> np.uint64(32)).astype(np.int64) if i < PLACES else i - PLACES
        np.minimum.at(out, owner * PLACES + place, np.uint64(i << 54) | (hashed & np.uint64((1 << 54) - 1)))
        still = (out.reshape(-1, PLACES) == EMPTY).any(axis=1)[owner]
        if not still.all():
            items, owner = items[still], owner[still]
    return out.reshape(-1, PLACES)


def band_hashes(rows: np.ndarray) -> np.ndarray:
    bands = rows.reshape(len(rows), BANDS, BAND_ROWS)
    out = np.broadcast_to(SEEDS[:BANDS], bands.shape[:2])
    for i in range(BAND_ROWS):
        out = mix(out + bands[:, :, i])
    return out.view(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.reshape(-1)))


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """Per document the size of its set, two checksums of it, its bands and its
    signature."""

    def describe(batches):
        for batch in slices(batches, rows=1000, size=4 << 20):
            sets = shingle_sets(batch.column(1), words)
            sizes = np.array([len(s) for s in sets], np.int64)
            sums = [np.array([f(s) for s in sets], np.uint64).view(np.int64) for f in (lambda s: s.sum(dtype=np.uint64), lambda s: mix(s ^ SEEDS[0]).sum(dtype=np.uint64))]
            rows = sketches(sets)
            bits = np.stack([rows & np.uint64(1), rows >> np.uint64(1) & np.uint64(1)], axis=1).astype(np.uint8)
            bits = np.packbits(np.pad(bits, ((0, 0), (0, 0), (0, 64 * SIGNATURE - PLACES))), axis=2).reshape(len(rows), 16 * SIGNATURE)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), *map(pa.array, sums), _lists(band_hashes(rows)), _lists(bits.view(np.int64))],
                ["doc_id", "n_shingles", "sum1", "sum2", "bands", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, n_shingles long, sum1 long, sum2 long, bands array<long>, signature array<long>")


def differences(docs: DataFrame, pairs: DataFrame, words: int, percent: int = 0) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough, with ``size``, the size
    of the set of a, and ``apart``, the shingles that only one of both has.  The
    texts of all a go to their b, whose group is split where it is large."""
    parts = F.ceil(F.col("n") / MEMBERS_PER_TASK).cast("int")
    hubs = written(pairs.groupBy("b").agg(F.count("*").alias("n")).select("b", parts.alias("parts")), "hubs")
    members = pairs.join(hubs, "b").select("a", "b", F.pmod(F.xxhash64("a"), F.col("parts")).cast("int").alias("part"), F.lit(1).alias("role"))
    own = hubs.select(F.col("b").alias("a"), "b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("role"))
    texts = docs.select(F.col("doc_id").cast("long").alias("a"), "text")
    # Where rows share the hub's id, all its parts take the same text.
    rows = members.union(own).join(texts, "a").repartition("b", "part").sortWithinPartitions("b", "part", "role", "a", "text")

    def compare(batches):
        hub, hub_set = None, None
        for batch in slices(batches, rows=1000, size=4 << 20):
            found = []
            sets = shingle_sets(batch.column(4), words)
            for a, b, part, role, own in zip(*(batch.column(i).to_pylist() for i in range(4)), sets):
                if not role:
                    hub, hub_set = (b, part), own
                elif hub == (b, part):
                    apart = np.setxor1d(own, hub_set, assume_unique=True)
                    both = (len(own) + len(hub_set) - len(apart)) // 2
                    if 100 * both >= percent * (both + len(apart)):
                        found.append((a, b, len(own), apart.view(np.int64)))
            if found:
                *numbers, apart = zip(*found)
                yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in numbers), pa.array(apart, pa.list_(pa.int64()))], ["a", "b", "size", "apart"])

    return rows.select("a", "b", "part", "role", "text").mapInArrow(compare, "a long, b long, size long, apart array<long>")


def _cross_links(placed: DataFrame, percent: int) -> DataFrame:
    """The similar pairs (a, b) of different components within the buckets."""
    other = placed.select("band", F.struct("node", "component", "size", "apart", "signature", "bands").alias("other"))
    unlike = [F.col("signature")[i].bitwiseXOR(F.col("other.signature")[i]) for i in range(2 * SIGNATURE)]
    different = reduce(add, (F.bit_count(x.bitwiseOR(y)) for x, y in zip(unlike, unlike[SIGNATURE:])))
    once = F.col("band") == F.array_min(F.array_intersect("bands", "other.bands"))
    # Shingles in which both differ from the hub are the same in both.
    sizes = F.col("size") + F.col("other.size")
    apart = F.size("apart") + F.size("other.apart") - 2 * F.size(F.array_intersect("apart", "other.apart"))
    similar = 100 * (sizes - apart) >= percent * (sizes + apart)
    pairs = placed.join(other, "band").where((F.col("component") < F.col("other.component")) & (different <= MOST_DIFFERENT) & similar & once)
    return pairs.select(F.col("node").alias("a"), F.col("other.node").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Documents are linked where 100 * intersection >= percent * union of their
    sets.  ``component_id`` is the smallest doc_id reachable; the document that
    has it is kept.  A null, empty or blank text has no shingles and no links.
    Rows that share a doc_id are one document.  A null doc_id has no links and
    is kept.
    """
    described = written(_describe(docs, words), "shingle-sets")
    usable = described.where("n_shingles > 0 and doc_id is not null")
    copies = ["n_shingles", "sum1", "sum2"]
    nodes = written(usable.groupBy(copies).agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("signature").alias("signature")), "distinct-sets")
    rows = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("node", F.pmod("band", F.lit(HUBS))).alias("rank"), "node", "n_shingles")).alias("hub")).where("n > 1")
    rows = written(rows.join(shared.select("band", "hub"), "band"), "buckets")

    def alike(x: str, y: str) -> F.Column:
        return 100 * F.least(x, y) >= percent * F.greatest(x, y)

    first = rows.where((F.col("node") != F.col("hub.node")) & alike("n_shingles", "hub.n_shingles"))
    first = written(first.select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct(), "hub-pairs")
    links = written(differences(docs, first, words, percent).select("a", "b"), "links")
    parts = connected_components(links)

    # Buckets that still hold several components beside their hub: compare across
    # them, each pair in the lowest bucket that it shares.
    placed = rows.where(F.col("node") != F.col("hub.node")).join(parts, "node", "left")
    placed = placed.select("band", "node", F.col("hub.node").alias("hub"), F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = written(placed.join(mixed.select("band"), "band"), "mixed-buckets")
    if not placed.isEmpty():
        beside = placed.select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
        beside = written(differences(docs, beside, words).withColumnsRenamed({"a": "node", "b": "hub"}), "differences")
        more = written(_cross_links(placed.join(beside, ["node", "hub"]).join(nodes.select("node", "signature", "bands"), "node"), percent), "links")
        if not more.isEmpty():
            parts = connected_components(links.union(more))

    grouped = nodes.join(parts, "node", "left").select(*copies, F.coalesce("component", "node").alias("component_id"))
    found = described.drop("bands", "signature").join(grouped, copies, "left")
    own = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: one document of each group."""
    groups = near_duplicate_groups(docs)
    gone = groups.where(~F.col("kept")).select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def document_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicate_groups(read_table(spark, input_dir, "documents"), words=2)
