"""Token-id files in patched frame-of-reference blocks.

A file is a row of chunks, each of whole documents and about a million ids.
Blocks of 512 ids store the differences to their minimum, packed at the width
that holds nine tenths of them; the high bits of the rest stand in an exception
list.  The chunk's head has its documents' keys and lengths and where each block
starts, so any span of ids can be read without the ids before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.llm.common import fresh_folder, read_table, slices, tokenizer_file
from talentlake.llm.tokens import encoder

MAGIC = 0x53444954
BLOCK = 512
LANES = BLOCK // 32
CHUNK_IDS = 1 << 20
CHUNKS_PER_FILE = 16
PERCENTILE = 0.9


def _bits(values: np.ndarray) -> np.ndarray:
    """The number of bits each value needs."""
    return np.searchsorted(1 << np.arange(32, dtype=np.uint64), values.astype(np.uint64), side="right")


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 512 values below 2**width as rows of 16 * width words."""
    lanes = np.ascontiguousarray(values.reshape(-1, 32).T)
    out = np.zeros((width, lanes.shape[1]), np.uint32)
    for i in range(32):
        word, shift = divmod(i * width, 32)
        out[word] |= lanes[i] << np.uint32(shift)
        if shift + width > 32:
            out[word + 1] |= lanes[i] >> np.uint32(32 - shift)
    return out.reshape(width, -1, LANES).transpose(1, 0, 2).reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    rows = len(words)
    lanes = np.ascontiguousarray(words.reshape(rows, width, LANES).transpose(1, 0, 2)).reshape(width, -1)
    out = np.zeros((32, lanes.shape[1]), np.uint32)
    for i in range(32 if width else 0):
        word, shift = divmod(i * width, 32)
        out[i] = lanes[word] >> np.uint32(shift)
        if shift + width > 32:
            out[i] |= lanes[word + 1] << np.uint32(32 - shift)
    out &= np.uint32((1 << width) - 1)
    return np.ascontiguousarray(out.T).reshape(rows, BLOCK)


def encode_blocks(ids: np.ndarray) -> bytes:
    """``ids`` (unsigned 32-bit) as blocks behind an index of their starts."""
    blocks = -(-len(ids) // BLOCK)
    full = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    full[: len(ids)] = ids
    full = full.reshape(blocks, BLOCK)
    least = full.min(axis=1, initial=np.uint32(0xFFFFFFFF)) if blocks else np.zeros(0, np.uint32)
    full = full - least[:, None]
    rank = int(PERCENTILE * (BLOCK - 1))
    widths = _bits(np.partition(full, rank, axis=1)[:, rank]) if blocks else np.zeros(0, np.int64)
    at, place = np.nonzero(full >> np.minimum(widths, 31).astype(np.uint32)[:, None] * (widths < 32)[:, None])
    at, place = at[widths[at] < 32], place[widths[at] < 32]
    high = full[at, place] >> widths[at].astype(np.uint32)
    patched = np.bincount(at, minlength=blocks)
    # A block: its packed words, then the places and the high bits of its exceptions.
    sizes = LANES * widths + (patched + 1) // 2 + patched
    starts = np.r_[0, np.cumsum(sizes)].astype(np.uint64)
    body = np.zeros(int(starts[-1]), np.uint32)
    for width in np.unique(widths):
        if width:
            rows = np.flatnonzero(widths == width)
            words = _pack(full[rows] & np.uint32((1 << int(width)) - 1), int(width))
            body[starts[rows].astype(np.int64)[:, None] + np.arange(LANES * width)] = words
    nth = np.arange(len(at)) - np.r_[0, np.cumsum(patched)][at]
    lists = (starts[:-1].astype(np.int64) + LANES * widths)[at]
    body.view(np.uint16)[2 * lists + nth] = place
    body[lists + (patched[at] + 1) // 2 + nth] = high
    head = np.array([len(ids), blocks, len(body)], np.uint64)
    return b"".join(x.tobytes() for x in (head, starts, least, widths.astype(np.uint32), patched.astype(np.uint32), body))


def decode_blocks(data: memoryview, first: int = 0, last: int | None = None) -> tuple[np.ndarray, int]:
    """The ids of blocks ``first`` to ``last`` (all by default), and the number
    of bytes that the encoded ids take."""
    count, blocks, words = (int(x) for x in np.frombuffer(data, np.uint64, 3))
    begin = 24 + 8 * (blocks + 1)
    starts = np.frombuffer(data, np.uint64, blocks + 1, 24).astype(np.int64)
    least, widths, patched = np.frombuffer(data, np.uint32, 3 * blocks, begin).reshape(3, blocks)
    body = np.frombuffer(data, np.uint32, words, begin + 12 * blocks)
    last = blocks if last is None else min(last, blocks)
    chosen = slice(first, last)
    own = starts[:-1][chosen]
    widths, patched = widths[chosen].astype(np.int64), patched[chosen].astype(np.int64)
    out = np.zeros((len(own), BLOCK), np.uint32)
    for width in np.unique(widths):
        if width:
            rows = np.flatnonzero(widths == width)
            out[rows] = _unpack(body[own[rows][:, None] + np.arange(LANES * width)], int(width))
    at = np.repeat(np.arange(len(own)), patched)
    nth = np.arange(len(at)) - np.repeat(np.r_[0, np.cumsum(patched)][:-1], patched)
    lists = (own + LANES * widths)[at]
    place = body.view(np.uint16)[2 * lists + nth]
    out[at, place] |= body[lists + (patched[at] + 1) // 2 + nth] << widths[at].astype(np.uint32)
    out += least[chosen][:, None]
    return out.reshape(-1)[: max(0, count - first * BLOCK)], begin + 12 * blocks + 4 * words


def encode_chunk(keys: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One chunk: head, keys, which keys are null, lengths, blocks."""
    head = np.array([MAGIC, len(lengths)], np.uint64)
    parts = (head, keys.fill_null(0).to_numpy(zero_copy_only=False), keys.is_null().to_numpy(zero_copy_only=False).astype(np.uint64), lengths.astype(np.uint64))
    return b"".join(x.tobytes() for x in parts) + encode_blocks(ids)


def decode_chunks(data: bytes) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Keys, lengths and ids of each chunk of a file."""
    view, at = memoryview(data), 0
    while at < len(data):
        magic, docs = (int(x) for x in np.frombuffer(view, np.uint64, 2, at))
        if magic != MAGIC:
            raise ValueError("not a token file")
        keys, null, lengths = np.frombuffer(view, np.int64, 3 * docs, at + 16).reshape(3, docs)
        at += 16 + 24 * docs
        ids, size = decode_blocks(view[at:])
        at += size + 1  # the writer ends each chunk with a line feed
        yield pa.array(keys, mask=null.astype(bool)), lengths, ids


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 2, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, end it with ``end_id`` and write the ids to ``path``
    in ascending order of ``key``.

    A null or empty text has the end id alone.  Null keys come first; rows with
    the same key follow each other in order of their texts.  An empty table
    gives files without chunks.
    """

    def encode(batches):
        tables, lengths, ids, held = [], [], [], 0
        for batch in slices(batches, size=2 << 20, encodes=True):
            got, counts = encoder(vocabulary).encode(batch.column(1))
            tables.append(batch.column(0).cast(pa.int64()))
            lengths.append(counts + 1)
            ids.append(np.insert(got, np.cumsum(counts), end_id))
            held += len(ids[-1])
            if held >= CHUNK_IDS:
                yield chunk(tables, lengths, ids)
                tables, lengths, ids, held = [], [], [], 0
        if tables:
            yield chunk(tables, lengths, ids)

    def chunk(tables, lengths, ids):
        data = encode_chunk(pa.concat_arrays(tables), np.concatenate(lengths), np.concatenate(ids))
        return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["chunk"])

    (
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key", "text")
        .mapInArrow(encode, "chunk binary")
        .select(F.col("chunk").cast("string"))
        .write.option("maxRecordsPerFile", CHUNKS_PER_FILE)
        .text(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``file`` (part and number, which order the
    files), ``doc_id``, ``start`` in its file, ``n_tokens`` and ``ids`` as
    little-endian unsigned 32-bit integers."""

    def decode(batches):
        for batch in batches:
            for file, data in zip(batch.column(0), batch.column(1)):
                begin = 0
                for keys, lengths, ids in decode_chunks(data.as_py()):
                    stops = np.r_[0, np.cumsum(lengths)]
                    ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(4 * stops), pa.py_buffer(ids)])
                    whole = pa.RecordBatch.from_arrays([pa.array([file.as_py()] * len(lengths)), keys, pa.array(begin + stops[:-1]), pa.array(lengths), ids.cast(pa.binary())], ["file", "doc_id", "start", "n_tokens", "ids"])
                    begin += int(stops[-1])
                    yield from slices([whole])

    name = F.regexp_extract(F.col("path"), r"part-(\d+)[^/]*$", 1).cast("long")
    number = F.regexp_extract(F.col("path"), r"c(\d+)\.txt$", 1).cast("long")
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
        .select(F.struct(name.alias("part"), number.alias("number")).alias("file"), "content")
        .select((F.col("file.part") * 1_000_000 + F.col("file.number")).alias("file"), "content")
        .mapInArrow(decode, "file long, doc_id long, start long, n_tokens long, ids binary")
    )


def document_token_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all documents as token files and return what the files hold: per
    document its start among all ids, its length and a checksum of its ids."""
    path = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, input_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    found = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    found = found.persist()
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return found.join(files, "file").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")
