"""Removing byte strings that also stand earlier in the corpus.

A sorted array of all suffixes would be many times the corpus.  A sparse one is
enough: of every stretch of 100 bytes the place whose next 40 bytes hash lowest
is an anchor, so equal stretches have equal anchors.  The anchors' suffixes are
range-partitioned by their leading token (those 40 bytes) at sampled splitters,
and each bucket is sorted by leading token, then by the bytes around it.  Equal
leading tokens never straddle a boundary.  Neighbours that agree in all bytes of
their stretches settle them together; where they differ, as at the edges of a
shared passage, the stretches are sorted one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.llm.common import carried, read_table, send_few_rows, slices, written
from talentlake.llm.words import INVERSE, mix, powers, running_sums, text_bytes

MATCH = 100
GRAM = 40
CODES = mix(np.arange(1, 257, dtype=np.uint64))
SLICE = 1 << 20
# Bits per entry, and at most, of the filters that keep settled text from being
# sent again.  A full filter sends more and changes no result.
FILTER_BITS, FILTER_MOST = 64, 1 << 28
RUN = "lead long, around long, doc long, text_key long, span long"


class Spans:
    """Hashes of any span of a row of bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = running_sums(CODES[data])

    def hashes(self, starts: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[starts + size] - self.sums[starts]) * powers(INVERSE, starts))


def anchor_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring stretches of 100 bytes with the same anchor, over all texts:
    text number, first stretch, number of stretches, hash of the leading token,
    and hash of all their bytes with the anchor's place in them."""
    if len(data) < MATCH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    spans = Spans(data)
    grams = spans.hashes(np.arange(len(data) - GRAM + 1), GRAM)
    # The lowest hash of each stretch by doubling; of equal ones the leftmost.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, reach = MATCH - GRAM + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[: len(anchor)]
    anchor[np.arange(len(anchor)) + MATCH > ends[owner + 1]] = -1
    first = np.flatnonzero((anchor != np.r_[-2, anchor[:-1]]) | (owner != np.r_[-1, owner[:-1]]))
    count = np.diff(np.r_[first, len(anchor)])
    kept = anchor[first] >= 0
    first, count = first[kept], count[kept]
    at = anchor[first]
    around = mix(spans.hashes(first, count + MATCH - 1) + (at - first).astype(np.uint64))
    return owner[first], first, count, grams[at], around


def _keyed(docs: DataFrame) -> DataFrame:
    """A null id comes before all others; the text tells apart rows with one id."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return docs.select(key.alias("doc"), F.xxhash64("text").alias("text_key"), F.col("text").alias("text"))


def _filter(values: DataFrame) -> np.ndarray:
    """A bit array in which the place of each value (one long column) is set."""
    bits = 1 << max(16, min(FILTER_MOST, FILTER_BITS * max(values.count(), 1)).bit_length() - 1)
    place = F.pmod(F.col(values.columns[0]), F.lit(bits))
    words = values.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod({values.columns[0]}, 64) as int))").alias("bits"))
    found = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(bits // 64, np.int64)
    out[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return out


def _holds(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = values.view(np.int64) & (64 * len(bits) - 1)
    return (bits[place >> 6] >> (place & 63)) & 1 == 1


def _repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of every text (256 * start + length - 100) that stand earlier."""
    spark, keyed = docs.sparkSession, _keyed(docs)

    def leads(batches):
        for batch in slices(batches, size=SLICE):
            yield pa.RecordBatch.from_arrays([pa.array(anchor_runs(*text_bytes(batch.column(0)))[3].view(np.int64))], ["lead"])

    again = keyed.select("text").mapInArrow(leads, "lead long").groupBy("lead").count().where("count > 1").select("lead")
    shared = spark.sparkContext.broadcast(_filter(written(again, "repeated-tokens")))

    def runs(batches):
        for batch in slices(batches, size=SLICE):
            owner, first, count, lead, around = anchor_runs(*(found := text_bytes(batch.column(2))))
            kept = _holds(shared.value, lead)
            owner, first, count = owner[kept], first[kept], count[kept]
            keys = [batch.column(i).take(pa.array(owner)) for i in (0, 1)]
            span = ((first - found[1][owner]) << 8) | (count - 1)
            yield pa.RecordBatch.from_arrays([*(pa.array(x[kept].view(np.int64)) for x in (lead, around)), *keys, pa.array(span)], ["lead", "around", "doc", "text_key", "span"])

    suffixes = keyed.mapInArrow(runs, RUN).repartitionByRange("lead")
    bucket = Window.partitionBy("lead")
    suffixes = suffixes.withColumn("place", F.rank().over(Window.partitionBy("lead", "around").orderBy("doc", "span")))
    suffixes = suffixes.withColumn("differ", F.min("around").over(bucket) < F.max("around").over(bucket))
    settled = written(suffixes.where("place > 1 or differ").select("doc", "text_key", "span", "around", (F.col("place") > 1).alias("whole")), "suffix-runs")
    # A run is told from its copies by its document and place.
    run = F.col("around").bitwiseXOR(F.col("doc")).bitwiseXOR(F.shiftleft("span", 12))
    open_ = spark.sparkContext.broadcast(_filter(settled.where("not whole").select(run.alias("run"))))

    def edges(batches):
        for batch in slices(batches, size=SLICE):
            data, ends = text_bytes(batch.column(2))
            owner, first, count, lead, around = anchor_runs(data, ends)
            span = ((first - ends[owner]) << 8) | (count - 1)
            kept = np.flatnonzero(_holds(shared.value, lead) & _holds(open_.value, around.view(np.int64) ^ batch.column(0).to_numpy()[owner] ^ (span << 12)))
            owner, first, count = owner[kept], first[kept], count[kept]
            keys = [batch.column(i).take(pa.array(owner)) for i in (0, 1)]
            texts = pa.array([data[a : a + n].tobytes() for a, n in zip(first.tolist(), (count + MATCH - 1).tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(lead[kept].view(np.int64)), *keys, pa.array(first - ends[owner]), texts], ["lead", "doc", "text_key", "start", "bytes"])

    def stretches(batches):
        for batch in slices(batches, rows=20_000, size=SLICE):
            data, ends = text_bytes(batch.column(3))
            count = np.diff(ends) - MATCH + 1
            owner = np.repeat(np.arange(len(count)), count)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            hashes = Spans(data).hashes(ends[owner] + nth, MATCH).view(np.int64)
            keys = [batch.column(i).take(pa.array(owner)) for i in (0, 1)]
            start = batch.column(2).to_numpy()[owner] + nth
            yield pa.RecordBatch.from_arrays([pa.array(hashes), *keys, pa.array(start << 8)], ["stretch", "doc", "text_key", "span"])

    def later(batches):
        # The first place of the stretch at hand.
        held = (None, None, None)
        for batch in batches:
            stretch, doc, span = (batch.column(i).to_numpy() for i in (0, 1, 3))
            if not len(stretch):
                continue
            new = np.r_[stretch[0] != held[0], stretch[1:] != stretch[:-1]]
            at = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            first_doc, first_span = np.where(at < 0, held[1] or 0, doc[at]), np.where(at < 0, held[2] or 0, span[at])
            held = (stretch[-1], first_doc[-1], first_span[-1])
            kept = np.flatnonzero((doc != first_doc) | (span != first_span))
            yield pa.RecordBatch.from_arrays([batch.column(i).take(pa.array(kept)) for i in (1, 2, 3)], ["doc", "text_key", "span"])

    rows = keyed.mapInArrow(edges, "lead long, doc long, text_key long, start long, bytes binary").repartition("lead").drop("lead")
    rows = rows.mapInArrow(stretches, "stretch long, doc long, text_key long, span long").sortWithinPartitions("stretch", "doc", "span")
    single = rows.mapInArrow(later, "doc long, text_key long, span long")
    return settled.where("whole").select("doc", "text_key", "span").union(single)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Remove from every text each byte that lies in a 100-byte string which also
    starts earlier: in a smaller doc_id, or further ahead in the same text.

    Returns a struct ``row`` with the columns of ``docs``, ``n_bytes``, the
    removed runs as ``removed`` (start, stop) and the bytes that stay as
    ``kept``.  A null text counts as empty.  Rows that share a doc_id are one
    document; equal rows are both kept.  Rows without doc_id come first.
    """
    send_few_rows(docs.sparkSession)
    spans = _repeated_spans(docs).groupBy("doc", "text_key").agg(F.collect_list("span").alias("spans"))
    rows = docs.select(F.struct("*").alias("row"))
    keys = _keyed(docs).columns[:2]
    rows = rows.select("row", F.coalesce(F.col("row.doc_id").cast("long"), F.lit(-(2**63))).alias("d"), F.xxhash64("row.text").alias("t"))
    joined = rows.join(spans, (F.col("d") == F.col(keys[0])) & (F.col("t") == F.col(keys[1])), "left").select("row", "spans")

    def cut(batches):
        for batch in slices(batches, size=SLICE):
            sizes, removed, kept = [], [], []
            data, ends = text_bytes(carried(batch, "text"))
            for i, spans in enumerate(batch.column("spans")):
                own = data[ends[i] : ends[i + 1]]
                sizes.append(len(own))
                span = np.asarray(spans.values.to_numpy() if spans.is_valid else [], np.int64)
                change = np.zeros(len(own) + 1, np.int64)
                np.add.at(change, span >> 8, 1)
                np.add.at(change, (span >> 8) + (span & 255) + MATCH, -1)
                gone = np.cumsum(change)[:-1] > 0
                edge = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
                removed.append([{"start": a, "stop": b} for a, b in edge.reshape(-1, 2).tolist()])
                kept.append(own[~gone].tobytes())
            kinds = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sizes, pa.int64()), pa.array(removed, kinds), pa.array(kept, pa.binary())], ["row", "n_bytes", "removed", "kept"])

    return joined.mapInArrow(cut, f"row {rows.schema['row'].dataType.simpleString()}, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the texts that stay.  Characters cut in two are dropped, and
    a null text stays null."""

    def decode(batches):
        for batch in batches:
            texts = pa.array([x.as_py().decode(errors="ignore") for x in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["row", "text"])

    found = cut_repeats(docs).select("row", "kept")
    found = found.mapInArrow(decode, f"row {found.schema['row'].dataType.simpleString()}, text string")
    return found.select(F.col("row").withField("text", F.when(F.col("row.text").isNotNull(), F.col("text"))).alias("row")).select("row.*")


def document_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """What is removed from each document, with a checksum of the rest."""
    found = cut_repeats(read_table(spark, input_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["stop"] - r["start"])
    return found.select("row.doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
