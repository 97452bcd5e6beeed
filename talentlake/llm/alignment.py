"""How the tokens of two vocabularies line up over a corpus.

A byte-level vocabulary and one of word pieces cut the same bytes.  Places where
both end a token divide a text into groups; tokens of a group are linked.  The
more documents link two ids, the more surely they stand for each other.

A very long text is cut into byte ranges that different tasks align.  A range
knows neither where its first word began nor how its last one goes on: it yields
an open head, closed groups and an open tail.  Neighbouring fragments join into
one, in any grouping, so a tree of joins gives the whole text.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.common import read_table, slices, tokenizer_file, written
from talentlake.llm.pieces import PieceEncoder, spread
from talentlake.llm.tokens import TextEncoder

CHUNK_BYTES = 1 << 16
FAN_IN = 16
SLICE_BYTES = 1 << 20
MAX_UNITS = 300_000
# A blank that follows no white space (of either vocabulary) and starts no run
# of blanks at the end: both vocabularies begin a token here.
CUT = re.compile(
    rb"(?<![\x00-\x20\x7f])(?<!\xc2[\x80-\xa0])(?<!\xe1\x9a\x80)(?<!\xe2\x80[\x80-\x8a\xa8-\xaf])"
    rb"(?<!\xe2\x81\x9f)(?<!\xe3\x80\x80)(?<!\xe2\x96\x81) (?= *[^ ])"
)
FRAGMENT = "row long, doc_id long, place long, head binary, body binary, tail binary, sound boolean"
ALIGNED = "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, slots binary, times binary, codes binary, holders binary"
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    visible ones for themselves, the others in order from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokens:
    """The bytes of a vocabulary's ids."""

    def __init__(self, texts: list[bytes]):
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(texts), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.data[spread(self.begins[ids], self.sizes[ids])]


class Aligner:
    """Aligns texts by a byte-level vocabulary (A) and one of pieces (B).

    Aligned groups are kept as a row of entries, one per token: which vocabulary,
    which id and whether the token is its side's last in the group.
    """

    def __init__(self, path_a: str, path_b: str):
        self.a, self.b = TextEncoder(path_a, MAX_UNITS), PieceEncoder(path_b, MAX_UNITS)
        self.a.tokenizer.encode_special_tokens = True
        alphabet = byte_alphabet()
        size = self.a.tokenizer.get_vocab_size()
        # Special tokens have no bytes of their own: texts that spell them are plain text.
        names = [self.a.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.of_a = Tokens([bytes(map(alphabet.__getitem__, n)) if all(c in alphabet for c in n) else b"" for n in names])
        self.of_b = Tokens(self.b.token_bytes())
        self.many_a, self.many_b = size, len(self.b.pieces)
        written = [f"{i}{end}" for i in range(self.many_a) for end in ",|"] + [f"{i}{end}" for i in range(self.many_b) for end in ",;"]
        self.written = pa.array(written, pa.large_string())

    def align(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The entries of all texts, each with a blank in front, their number per
        text, and which texts both vocabularies give back unchanged; the others
        have no entries."""
        # The piece vocabulary puts the blank in front by itself.
        ids_b, counts_b = self.b.encode(texts.cast(pa.large_string()))
        texts = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts.cast(pa.large_string()), pa.scalar(" ", pa.large_string()))
        ids_a, counts_a = self.a.encode(texts)
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        sound = sizes > 1
        for tokens, ids, counts in ((self.of_a, ids_a, counts_a), (self.of_b, ids_b, counts_b)):
            sound &= np.bincount(np.repeat(np.arange(len(texts)), counts), tokens.sizes[ids], len(texts)) == sizes
        data = np.frombuffer(b"".join(texts.filter(pa.array(sound)).cast(pa.large_binary()).to_pylist()), np.uint8)
        ids_a, ids_b = ids_a[np.repeat(sound, counts_a)], ids_b[np.repeat(sound, counts_b)]
        wrong = np.flatnonzero((self.of_a.joined(ids_a) != data) | (self.of_b.joined(ids_b) != data))
        if len(wrong):
            kept = np.flatnonzero(sound)
            bad = np.unique(kept[np.searchsorted(np.cumsum(sizes[kept]), wrong, side="right")])
            good = ~np.isin(kept, bad)
            ids_a, ids_b = ids_a[np.repeat(good, counts_a[kept])], ids_b[np.repeat(good, counts_b[kept])]
            sound[bad] = False
        entries = self._merge(ids_a.astype(np.int64), ids_b.astype(np.int64))
        return entries, np.where(sound, counts_a + counts_b, 0), sound

    def _merge(self, ids_a: np.ndarray, ids_b: np.ndarray) -> np.ndarray:
        ends_a, ends_b = np.cumsum(self.of_a.sizes[ids_a]), np.cumsum(self.of_b.sizes[ids_b])
        ends = np.zeros((ends_a[-1] if len(ends_a) else 0) + 1, np.uint8)
        ends[ends_a] += 1
        ends[ends_b] += 1
        before = np.cumsum(ends == 2)
        group_a, group_b = before[ends_a - 1], before[ends_b - 1]
        many_a, many_b = np.bincount(group_a), np.bincount(group_b)
        after_a, after_b = np.cumsum(many_a), np.cumsum(many_b)
        place_a, place_b = np.arange(len(ids_a)), np.arange(len(ids_b))
        out = np.empty(len(ids_a) + len(ids_b), np.int32)
        out[place_a + (after_b - many_b)[group_a]] = 2 * ids_a + (place_a == after_a[group_a] - 1)
        out[place_b + after_a[group_b]] = 2 * self.many_a + 2 * ids_b + (place_b == after_b[group_b] - 1)
        return out

    def summarize(self, doc_ids: pa.Array, entries: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """One row per document, and one that lists the distinct links of them
        all (``codes``) with the number of documents that hold each; documents
        refer to these by their places."""
        n = len(counts)
        doc = np.repeat(np.arange(n), counts)
        of_b = entries >= 2 * self.many_a
        closes = of_b & (entries % 2 == 1)
        text = self.written.take(pa.array(entries))
        starts, data = np.frombuffer(text.buffers()[1], np.int64), memoryview(text.buffers()[2] or b"")
        stops = starts[np.r_[0, np.cumsum(counts)]]
        hashes = [hashlib.sha256(data[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(stops[:-1], stops[1:])]
        group = np.cumsum(closes) - closes
        a, b, times, of_group = self._links(group, entries // 2, of_b)
        owner = doc[closes][of_group]
        pairs = self.many_a * self.many_b
        key = owner * pairs + a * self.many_b + b
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
        times = np.add.reduceat(times[order], first) if len(key) else times
        owner, code = np.divmod(key[first], pairs)
        codes, slots, holders = np.unique(code, return_inverse=True, return_counts=True)
        stops = np.searchsorted(owner, np.arange(n + 1))
        count = lambda of, weights=None: pa.array(np.append(np.bincount(of, weights, n).astype(np.int64), 0))
        cut = lambda values: pa.array([values[i:j].astype("<i8").tobytes() for i, j in zip(stops[:-1], stops[1:])] + [None], pa.binary())
        alone = lambda values: pa.array([None] * n + [values.astype("<i8").tobytes()], pa.binary())
        block = pa.array([uuid.uuid4().int >> 65] * (n + 1), pa.int64())
        columns = [
            block, pa.concat_arrays([doc_ids.cast(pa.int64()), pa.nulls(1, pa.int64())]), count(doc[~of_b]), count(doc[of_b]), count(doc[closes]),
            count(owner, times), pa.array(hashes + [""]), cut(slots), cut(times), alone(codes), alone(holders),
        ]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in ALIGNED.split(", ")])

    def _links(self, group: np.ndarray, ids: np.ndarray, of_b: np.ndarray) -> tuple[np.ndarray, ...]:
        """Distinct pairs of ids in each group, how often each occurs and its group.
        Repeats are counted first, so a long group costs its distinct ids only."""
        sides = []
        for mine, offset in ((~of_b, 0), (of_b, self.many_a)):
            key, times = np.unique(group[mine] * (1 << 32) + ids[mine] - offset, return_counts=True)
            sides.append((key >> 32, key & 0xFFFFFFFF, times))
        (group_a, a, times_a), (group_b, b, times_b) = sides
        many = np.bincount(group_b)
        partners = many[group_a]
        at = spread((np.cumsum(many) - many)[group_a], partners)
        return np.repeat(a, partners), b[at], np.repeat(times_a, partners) * times_b[at], np.repeat(group_a, partners)


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per worker process."""
    return Aligner(path_a, path_b)


class Fragment(NamedTuple):
    """A byte range of a text: bytes of the word that began before it, entries of
    the closed groups (none if the range has no cut) and bytes of its last word."""

    head: bytes
    body: bytes | None
    tail: bytes
    sound: bool = True


def closed(aligned: Aligner, data: bytes) -> tuple[bytes, bool]:
    """The entries of whole words, the first with its blank."""
    if not data:
        return b"", True
    entries, _, sound = aligned.align(pa.array([data[1:].decode()]))
    return entries.tobytes(), bool(sound[0])


def fragment(aligned: Aligner, data: bytes) -> Fragment:
    # What precedes the first bytes is unknown, so no cut is sought there.
    cuts = [m.start() for m in CUT.finditer(data, 3)]
    if not cuts:
        return Fragment(data, None, b"")
    body, sound = closed(aligned, data[cuts[0] : cuts[-1]])
    return Fragment(data[: cuts[0]], body, data[cuts[-1] :], sound)


def join(aligned: Aligner, left: Fragment, right: Fragment) -> Fragment:
    """Two neighbouring fragments as one.  The order of joins does not matter."""
    if left.body is None:
        return Fragment(left.head + right.head, right.body, right.tail, right.sound)
    if right.body is None:
        return Fragment(left.head, left.body, left.tail + right.head, left.sound)
    middle, sound = closed(aligned, left.tail + right.head)
    return Fragment(left.head, left.body + middle + right.body, right.tail, left.sound and right.sound and sound)


def complete(aligned: Aligner, whole: Fragment) -> np.ndarray:
    """The entries of a text that one fragment covers."""
    (head, first), (tail, last) = closed(aligned, whole.head), closed(aligned, whole.tail)
    entries = head + (whole.body or b"") + tail if whole.sound and first and last else b""
    return np.frombuffer(entries, np.int32)


def _rows(table) -> list[Fragment]:
    return [Fragment(*row) for row in zip(*(table.column(c).to_pylist() for c in Fragment._fields))]


def _aligned_long(texts: DataFrame, vocabularies: tuple[str, str], chunk_bytes: int) -> DataFrame:
    """Align long texts range by range and join the fragments level by level."""
    names = [c.split()[0] for c in FRAGMENT.split(", ")]
    data = F.concat(F.lit(" "), "text").cast("binary")
    last = F.floor((F.length(data) - 1) / chunk_bytes)
    ranges = texts.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", data.alias("data"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("place"))
    ranges = ranges.select("row", "doc_id", "place", F.substring("data", (F.col("place") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes)).alias("data"))

    def begin(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row, doc_id, place, data = (batch.column(c)[i].as_py() for c in range(4))
                found = fragment(aligner(*vocabularies), data)
                yield pa.RecordBatch.from_pylist([dict(zip(names, (row, doc_id, place, *found)))], schema)

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        whole = reduce(lambda x, y: join(aligner(*vocabularies), x, y), _rows(table))
        first = [table.column(c)[0].as_py() for c in ("row", "doc_id", "place")]
        return pa.Table.from_pylist([dict(zip(names, (*first[:2], first[2] // FAN_IN, *whole)))], schema)

    def end(batches):
        for batch in batches:
            for i, found in enumerate(_rows(batch)):
                entries = complete(aligner(*vocabularies), found)
                yield aligner(*vocabularies).summarize(batch.column("doc_id")[i : i + 1], entries, np.array([len(entries)]))

    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in FRAGMENT.split(", ")])
    found = written(ranges.repartition("row", "place").mapInArrow(begin, FRAGMENT), "text-fragments")
    while (found.agg(F.max("place")).first()[0] or 0) > 0:
        found = written(found.groupBy("row", F.floor(F.col("place") / FAN_IN)).applyInArrow(meet, FRAGMENT), "text-fragments")
    return found.mapInArrow(end, ALIGNED)


def align_documents(docs: DataFrame, path_a: str, path_b: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Align each text's tokens by the byte-level vocabulary ``path_a`` and the
    piece vocabulary ``path_b``, and weigh the links by the whole corpus.

    Returns per document: its tokens of both kinds, groups and links; how many
    links are their A id's best (held by the most documents, ties included); the
    number of documents that hold its links, summed over them; a hash of the
    groups.  Both vocabularies see the text with a blank in front.

    A text that is null, empty or not given back unchanged by both vocabularies
    has no tokens: zeros and an empty hash.  Repeated rows are documents of their
    own, null ids stay.  Other columns do not count.  An empty table gives no rows.
    """
    vocabularies = (path_a, path_b)

    def begin(batches):
        for batch in slices(batches, size=SLICE_BYTES):
            entries, counts, _ = aligner(*vocabularies).align(batch.column(1).fill_null(""))
            yield aligner(*vocabularies).summarize(batch.column(0), entries, counts)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    long = F.coalesce(F.octet_length("text") >= chunk_bytes, F.lit(False))
    aligned = texts.where(~long).mapInArrow(begin, ALIGNED).union(_aligned_long(texts.where(long), vocabularies, chunk_bytes))
    aligned = written(aligned, "aligned-documents")

    def unpack(batches):
        many_b = aligner(*vocabularies).many_b
        for batch in batches:
            for block, codes, holders in zip(*(batch.column(i) for i in range(3))):
                a, b = np.divmod(np.frombuffer(codes.as_py(), np.int64), many_b)
                columns = [np.full(len(a), block.as_py()), np.arange(len(a)), a, b, np.frombuffer(holders.as_py(), np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["block", "slot", "a", "b", "holders"])

    links = aligned.where("codes is not null").select("block", "codes", "holders")
    links = written(links.mapInArrow(unpack, "block long, slot long, a long, b long, holders long"), "block-links")
    totals = written(links.groupBy("a", "b").agg(F.sum("holders").alias("docs")), "links")
    best = F.broadcast(totals.groupBy("a").agg(F.max("docs").alias("most")))  # at most one row per id of A
    totals = totals.join(best, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))
    counted = links.join(totals, ["a", "b"]).select("block", "slot", "docs", "best")

    def weigh(rows: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found.column("slot").to_numpy())
        docs, best = found.column("docs").to_numpy()[order], found.column("best").to_numpy()[order]
        slots, times = ([np.frombuffer(x, np.int64) for x in rows.column(c).to_pylist()] for c in ("slots", "times"))
        sums = [(int(best[s] @ t), int(docs[s] @ t)) if len(s) else (0, 0) for s, t in zip(slots, times)]
        out = rows.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        for i, name in enumerate(("n_best", "count_sum")):
            out = out.append_column(name, pa.array([s[i] for s in sums], pa.int64()))
        return out.append_column("groups_sha256", rows.column("groups_sha256"))

    rows = aligned.where("codes is null").drop("codes", "holders")
    return rows.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(weigh, COUNTED)


def document_alignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """How the tokens of all documents line up between the two vocabularies."""
    docs = read_table(spark, input_dir, "documents")
    return align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
