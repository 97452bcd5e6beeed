"""Choosing text like a target by cross-entropy difference.

Two n-gram models with one vocabulary are counted over the whole corpus: one on
the target documents, one on all, whose counts are scaled to the target's size
so that both are smoothed alike.  A document's score is its mean loss per token
under the target model less that under the background model; low scores are
close to the target.  A document's own tokens are left out of both models, so a
target document scores like an equally good one that is not in the list.

Every pair of tokens has its own count.  Documents are dealt into blocks, and
each block asks once for every pair that other blocks have too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.llm.common import give_back_memory, read_table, slices, tokenizer_file, written
from talentlake.llm.tokens import encoder

VOCABULARY = 1 << 16
# A block of documents ends with the one that brings it to so many tokens.
BLOCK_TOKENS = 1 << 21
# Weight of the single-token model in the pair model, and of a uniform one in it.
PAIR_PRIOR, TOKEN_PRIOR = 50.0, 0.1


def _read_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and how many each text has."""
    texts = [np.frombuffer(x.as_buffer(), np.uint16) for x in batch.column("ids")]
    return np.concatenate(texts), np.array([len(t) for t in texts], np.int64)


def _pairs(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token with the one before it in its text, as one number, and the
    number of its text."""
    texts = np.repeat(np.arange(len(sizes)), sizes)
    inside = texts[1:] == texts[:-1]
    pairs = (ids[:-1].astype(np.uint32) << np.uint32(16)) | ids[1:]
    return pairs[inside], texts[1:][inside]


def count_tokens(encoded: DataFrame) -> np.ndarray:
    """Counts of every token, a row for the target and one for all texts.
    ``encoded`` has ids and target."""

    def count(batches):
        totals = np.zeros((2, VOCABULARY), np.int64)
        for batch in slices(batches):
            ids, sizes = _read_ids(batch)
            target = np.repeat(batch.column("target").to_numpy(zero_copy_only=False), sizes)
            totals += [np.bincount(ids[target], minlength=VOCABULARY), np.bincount(ids, minlength=VOCABULARY)]
        used = np.flatnonzero(totals[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0][used]), pa.array(totals[1][used])], ["token", "target", "all"])

    sums = encoded.select("ids", "target").mapInArrow(count, "token long, target long, all long").groupBy("token").agg(F.sum("target"), F.sum("all"))
    found = sums.toArrow()
    totals = np.zeros((2, VOCABULARY))
    totals[:, found.column(0).to_numpy()] = [found.column(1).to_numpy(), found.column(2).to_numpy()]
    return totals


def count_pairs(encoded: DataFrame) -> DataFrame:
    """``block``, ``pair`` and how often the pair stands in the ``target`` and in
    ``all`` texts of the corpus, for pairs that stand in more than this block."""

    def count(batches):
        for batch in slices(batches, rows=10_000, size=2 * BLOCK_TOKENS):
            blocks = batch.column("block").to_numpy()
            for block in np.unique(blocks):
                part = batch.filter(pa.array(blocks == block))
                pairs, texts = _pairs(*_read_ids(part))
                target = part.column("target").to_numpy(zero_copy_only=False)[texts]
                found, at, counts = np.unique(pairs, return_inverse=True, return_counts=True)
                listed = np.bincount(at[target], minlength=len(found))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), block)), *(pa.array(x.astype(np.int64)) for x in (found, listed, counts))], ["block", "pair", "target", "all"])

    found = encoded.select("ids", "target", "block").mapInArrow(count, "block long, pair long, target long, all long")
    pair = Window.partitionBy("pair")
    sums = found.select("block", "pair", F.sum("target").over(pair).alias("target"), F.sum("all").over(pair).alias("all"), F.count("*").over(pair).alias("places"))
    return sums.where("places > 1").drop("places")


def _losses(ids: np.ndarray, sizes: np.ndarray, target: np.ndarray, pairs: tuple[np.ndarray, np.ndarray], tokens: np.ndarray) -> np.ndarray:
    """Bits of each text of a block under the target and the background model.
    ``pairs`` holds those that other blocks have too, with their two counts."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    own_tokens, token_counts = np.unique(owner << 16 | ids, return_counts=True)
    found, texts = _pairs(ids, sizes)
    found, counts = np.unique(texts << 32 | found, return_counts=True)
    texts, found = found >> 32, found & 0xFFFFFFFF
    before, after = found >> 16, found & 0xFFFF
    own_before, own_after = (token_counts[np.searchsorted(own_tokens, texts << 16 | x)] for x in (before, after))
    distinct, at = np.unique(found, return_inverse=True)
    shared = np.searchsorted(distinct, pairs[0])
    first = ids[(np.cumsum(sizes) - sizes)[sizes > 0]].astype(np.int64)
    starting = np.flatnonzero(sizes)
    own_first = token_counts[np.searchsorted(own_tokens, starting << 16 | first)]
    vocabulary = max(1, np.count_nonzero(tokens[1]))
    totals = tokens.sum(axis=1)
    bits = np.zeros((2, len(sizes)))
    for model, scale in enumerate((1.0, totals[0] / totals[1] if totals[0] else 1.0)):
        own = np.ones(len(sizes)) if model else target.astype(float)

        def single(token, own_count, text):
            return (tokens[model][token] - own[text] * own_count + TOKEN_PRIOR) / (totals[model] - own[text] * sizes[text] + TOKEN_PRIOR * vocabulary)

        all_counts = np.bincount(at, counts * own[texts], minlength=len(distinct))
        all_counts[shared] = pairs[1][model]
        others = all_counts[at] - own[texts] * counts
        context = tokens[model][before] - own[texts] * own_before
        likely = (scale * others + PAIR_PRIOR * single(after, own_after, texts)) / (scale * context + PAIR_PRIOR)
        bits[model] = np.bincount(texts, -counts * np.log2(likely), minlength=len(sizes))
        bits[model][starting] -= np.log2(single(first, own_first, starting))
    return bits


def mark_targets(encoded: DataFrame, targets: DataFrame) -> DataFrame:
    """``encoded`` with ``target``: whether ``targets`` has the doc_id.

    Only ids and row numbers are joined.  The result goes to the texts as one bit
    a row, 64 rows together, so that no text moves for it.
    """
    word, place = F.shiftright("row", 6), F.col("row").bitwiseAND(63).cast("int")
    chosen = targets.select(F.col("doc_id").cast("long")).distinct()
    listed = encoded.select("doc_id", "row").join(chosen, "doc_id").select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), place).alias("bit"))
    listed = written(listed.groupBy("word").agg(F.bit_or("bit").alias("bits")), "targets")
    marked = encoded.withColumn("word", word).join(F.broadcast(listed), "word", "left")
    return marked.select("doc_id", "ids", "block", F.coalesce(F.getbit("bits", place) == 1, F.lit(False)).alias("target"))


def score_documents(docs: DataFrame, targets: DataFrame, vocabulary: str, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``doc_id``, ``n_tokens``, the two losses in bits per token and their
    ``difference`` for every document.

    ``targets`` holds the doc_id of the target documents.  A null or empty text
    has no tokens and null losses.  Without any other target document the target
    model is uniform.  Rows that share a doc_id are scored one by one.
    """

    def encode(batches):
        block, held = TaskContext.get().partitionId() << 32, 0
        row = block
        for batch in slices(batches, size=2 << 20, encodes=True):
            ids, counts = encoder(vocabulary).encode(batch.column(1))
            stops = np.r_[0, np.cumsum(counts)]
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(2 * stops), pa.py_buffer(ids)])
            blocks = block + (held + stops[:-1]) // block_tokens
            held += int(stops[-1])
            rows = np.arange(row, row + len(counts))
            row += len(counts)
            yield pa.RecordBatch.from_arrays([batch.column(0), data.cast(pa.binary()), pa.array(blocks), pa.array(rows)], ["doc_id", "ids", "block", "row"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    encoded = mark_targets(written(rows.mapInArrow(encode, "doc_id long, ids binary, block long, row long"), "encoded-documents"), targets)
    tokens = encoded.sparkSession.sparkContext.broadcast(count_tokens(encoded))

    def score(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        names = ["doc_id", "n_tokens", "target_bits", "background_bits"]
        if not texts.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())], names)
        ids, sizes = _read_ids(texts)
        target = texts.column("target").to_numpy()
        shared = pairs.column("pair").to_numpy(), np.array([pairs.column(c).to_numpy() for c in ("target", "all")])
        bits = _losses(ids, sizes, target, shared, tokens.value)
        found = pa.table([texts.column("doc_id"), pa.array(sizes), *(pa.array(b, mask=sizes == 0) for b in bits)], names)
        give_back_memory()
        return found

    blocks = encoded.groupBy("block").cogroup(count_pairs(encoded).groupBy("block"))
    scored = blocks.applyInArrow(score, "doc_id long, n_tokens long, target_bits double, background_bits double")
    scored = scored.select("doc_id", "n_tokens", *(F.try_divide(f"{m}_bits", "n_tokens").alias(f"{m}_loss") for m in ("target", "background")))
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))


def document_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """How close every document is to those labelled as good."""
    good = read_table(spark, input_dir, "labels").where("quality = 1 and toxic = 0")
    return score_documents(read_table(spark, input_dir, "documents"), good, tokenizer_file("byte_bpe_50k.json"))
