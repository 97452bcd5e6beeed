"""Packing documents into training sequences with lexically close neighbours.

The corpus is sorted by the documents' leading terms and cut into shards, so that
close documents meet wherever they stood.  Each shard has an inverted BM25 index
of the documents' last parts, with statistics of the whole corpus.  The longest
unused text seeds a sequence; the index returns its nearest unused neighbours
until the window is full or none is left, and the last of them is cut where the
window ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.common import read_table, slices, tokenizer_file, written, written_meanwhile
from talentlake.llm.tokens import encoder

WINDOW = 4096
SHARD_DOCS = 4096
# Known words that a worker keeps while encoding: more take more memory and less time.
KNOWN_WORDS, MANY_KNOWN_WORDS = 400_000, 1_000_000
QUERY_TERMS = 24
# A document goes where the most common of so many of its heaviest terms leads.
LEADING_TERMS = 8
NEIGHBOURS = 48
K1, B = 1.2, 0.75

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, known_words: int = KNOWN_WORDS) -> DataFrame:
    """``doc_id`` and ``ids`` (unsigned 16-bit) of every text with its end id;
    a null text counts as empty."""

    def encode(batches):
        for batch in slices(batches, size=2 << 20, encodes=True):
            ids, counts = encoder(vocabulary, known_words).encode(batch.column(1))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            stops = np.r_[0, np.cumsum(counts + 1)]
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(2 * stops), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column(0), data.cast(pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(encode, "doc_id long, ids binary")


def _read_ids(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint16) for x in column]


def _distinct(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct ids: text number, id and count."""
    parts = []
    for first in range(0, len(texts), 256):
        own = texts[first : first + 256]
        which = np.repeat(np.arange(len(own), dtype=np.uint32), [len(t) for t in own])
        keys, counts = np.unique((which << 16) | np.concatenate(own), return_counts=True)
        parts.append(((keys >> 16).astype(np.int64) + first, keys.astype(np.uint16), counts.astype(np.float32)))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _term_weights(texts: list[np.ndarray], rarity: np.ndarray, mean: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct ids: text number, id and BM25 weight."""
    doc, term, count = _distinct(texts)
    usual = (K1 * (1 - B + B * np.array([len(t) for t in texts]) / mean)).astype(np.float32)
    return doc, term, rarity[term] * count * (K1 + 1) / (count + usual[doc])


def id_weights(encoded: DataFrame) -> tuple[np.ndarray, float]:
    """The inverse document frequency of every id, and the mean length, over all
    encoded texts.  The result is bounded by the vocabulary."""

    def count(batches):
        seen, docs, tokens = np.zeros(1 << 16, np.int64), 0, 0
        for batch in slices(batches):
            texts = _read_ids(batch.column(0))
            seen += np.bincount(_distinct(texts)[1], minlength=1 << 16)
            docs, tokens = docs + len(texts), tokens + sum(map(len, texts))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-2, -1, used]), pa.array(np.r_[docs, tokens, seen[used]])], ["id", "n"])

    counts = {r.id: r.n for r in encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()}
    docs, tokens = counts.pop(-2, 0), counts.pop(-1, 0)
    seen = np.zeros(1 << 16)
    seen[list(counts)] = list(counts.values())
    return np.log1p((docs - seen + 0.5) / (seen + 0.5)).astype(np.float32), tokens / max(docs, 1)


# The columns that sort texts by content.
LEADING = ["first", "second", "third", "row"]


def leading_terms(encoded: DataFrame, rarity: np.ndarray, mean: float, window: int) -> DataFrame:
    """``encoded`` with each text's leading terms, written once.

    A text's leading terms are the most common ones of its heaviest.  Texts that
    agree in the first are sorted by the second and third, so a large group is
    cut between its parts; texts that agree in all can be cut anywhere.
    """

    def lead(batches):
        for batch in slices(batches):
            texts = _read_ids(batch.column(1))
            doc, term, weight = _term_weights([t[len(t) - len(t) % window :] for t in texts], rarity, mean)
            # One number sorts by text, falling weight and term.
            order = np.sort((doc.astype(np.uint64) << 48) | ((0xFFFFFFFF - weight.view(np.uint32)).astype(np.uint64) << 16) | term)
            begins = np.searchsorted(doc, np.arange(len(texts) + 1))
            heavy = [(order[i : min(i + LEADING_TERMS, j)] & 0xFFFF).astype(np.int64) for i, j in zip(begins, begins[1:])]
            leading = np.full((len(texts), 3), -1, np.int32)
            for row, terms in zip(leading, heavy):
                common = terms[np.lexsort((terms, rarity[terms]))[:3]]
                row[: len(common)] = common
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, leading.T.copy())], ["doc_id", "ids", "row", *LEADING[:3]])

    numbered = encoded.withColumn("row", F.monotonically_increasing_id())
    return written(numbered.mapInArrow(lead, "doc_id long, ids binary, row long, first int, second int, third int"), "leading-terms")


class Shard:
    """An inverted index over some texts that serves each of them once."""

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray, mean: float):
        self.lengths = np.array([len(t) for t in texts])
        doc, term, weight = _term_weights(texts, rarity, mean)
        self.doc_terms, self.doc_weights = term, weight
        self.doc_begins = np.searchsorted(doc, np.arange(len(texts) + 1))
        order = np.argsort(term, kind="stable")
        self.docs, self.weights = doc[order], weight[order]
        self.begins = np.r_[0, np.cumsum(np.bincount(term, minlength=1 << 16))]
        self.unused = np.ones(len(texts), np.float32)

    def neighbours(self, seed: int) -> np.ndarray:
        """The nearest unused texts to ``seed``, best first, ties by place."""
        own = slice(self.doc_begins[seed], self.doc_begins[seed + 1])
        terms = self.doc_terms[own][np.argsort(-self.doc_weights[own], kind="stable")[:QUERY_TERMS]]
        scores = np.zeros(len(self.unused), np.float32)
        for term in terms:
            found = slice(self.begins[term], self.begins[term + 1])
            scores[self.docs[found]] += self.weights[found]
        scores *= self.unused
        best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if len(scores) > NEIGHBOURS else np.arange(len(scores))
        best = best[np.lexsort((best, -scores[best]))]
        return best[scores[best] > 0]


class Packer:
    """Fills sequences of one task; one sequence stays open between shards."""

    def __init__(self, first_sequence: int, window: int):
        self.sequence, self.used, self.window = first_sequence, 0, window
        self.full = first_sequence + (1 << 32)
        self.pieces: list[tuple] = []
        self.ids: list[np.ndarray] = []

    def place_full(self, doc: tuple, ids: np.ndarray, start: int) -> None:
        """Give a whole window of a long text a sequence of its own."""
        self.pieces.append((doc[0], start, self.window, doc[1], self.full, 0))
        self.ids.append(ids)
        self.full += 1

    def place(self, doc: tuple, ids: np.ndarray, start: int) -> int:
        """Put as much of ``ids`` as fits into the open sequence."""
        size = min(len(ids), self.window - self.used)
        self.pieces.append((doc[0], start, size, doc[1], self.sequence, self.used))
        self.ids.append(ids[:size])
        self.used += size
        if self.used == self.window:
            self.sequence, self.used = self.sequence + 1, 0
        return size

    def pack(self, docs: list[tuple], texts: list[np.ndarray], rarity: np.ndarray, mean: float) -> None:
        """Pack texts of at most a window each; docs: key, tokens, start of the text."""
        shard = Shard(texts, rarity, mean)
        starts = np.zeros(len(texts), np.int64)

        def take(i: int) -> None:
            starts[i] += self.place(docs[i], texts[i][starts[i] :], docs[i][2] + int(starts[i]))
            shard.unused[i] = starts[i] < len(texts[i])

        for seed in np.argsort(-shard.lengths, kind="stable"):
            while shard.unused[seed]:
                take(seed)
                while self.used and len(near := shard.neighbours(seed)):
                    for i in near:
                        if len(texts[i]) - starts[i] <= self.window - self.used:
                            take(i)
                            if not self.used:
                                break
                    rest = next((i for i in near if self.used and shard.unused[i]), None)
                    if rest is not None:
                        take(rest)

    def flush(self) -> pa.RecordBatch:
        columns = [pa.array(c, pa.int64()) for c in zip(*self.pieces)] or [pa.array([], pa.int64())] * 6
        ids = np.concatenate(self.ids).astype("<u4") if self.ids else np.zeros(0, "<u4")
        stops = 4 * np.r_[0, np.cumsum([len(i) for i in self.ids], dtype=np.int64)]
        data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.ids), [None, pa.py_buffer(stops), pa.py_buffer(ids)])
        self.pieces, self.ids = [], []
        return pa.RecordBatch.from_arrays([*columns, data.cast(pa.binary())], [p.split()[0] for p in PIECES.split(", ")])


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, window: int = WINDOW, known_words: int = KNOWN_WORDS) -> DataFrame:
    """Pack all texts into sequences of ``window`` ids.

    Returns a row per piece: document, start in it, length, the document's
    length, sequence, offset there and the ids (little-endian unsigned 32-bit).
    Every id lies in one piece.  Only the last sequence of each task can be
    shorter than the window.  Rows that share a key are packed each; a null or
    empty text is its end id; an empty table gives no pieces.
    """
    with written_meanwhile(encode_documents(docs, vocabulary, end_id, known_words), "encoded-documents") as encoded:
        rarity, mean = id_weights(encoded)
        led = leading_terms(encoded, rarity, mean, window)
    # Texts with the same leading terms stand together, whatever partition they came from.
    by_content = led.repartitionByRange(*LEADING).sortWithinPartitions(*LEADING).select("doc_id", "ids")

    def pack(batches):
        # A reused worker still holds the words it knew while encoding.
        encoder.cache_clear()
        pa.default_memory_pool().release_unused()
        packer = Packer(TaskContext.get().partitionId() << 33, window)
        docs, texts = [], []
        for batch in slices(batches):
            for key, ids in zip(batch.column(0).to_pylist(), _read_ids(batch.column(1))):
                tail = len(ids) - len(ids) % window
                for start in range(0, tail, window):
                    packer.place_full((key, len(ids)), ids[start : start + window], start)
                if tail < len(ids):
                    docs.append((key, len(ids), tail))
                    texts.append(ids[tail:].copy())
            if len(docs) >= SHARD_DOCS:
                packer.pack(docs, texts, rarity, mean)
                docs, texts = [], []
            yield packer.flush()
        if docs:
            packer.pack(docs, texts, rarity, mean)
        yield packer.flush()

    return by_content.mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, input_dir, "documents"), tokenizer_file("word_bpe_49k.json"), known_words=MANY_KNOWN_WORDS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
