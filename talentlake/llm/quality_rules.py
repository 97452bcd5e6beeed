"""Quality rules on how a public vocabulary splits a text.

Clean text of one language has a steady number of characters per token, a steady
token entropy for its length and few characters that fall back to bytes.
Symbols strewn in, shouting, lists of links and repeated words shift them.  The
bands are taken from the whole corpus, per language and length class.  Equal
texts count once there, so that a text with many copies does not narrow them.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.common import carried, read_table, send_few_rows, slices, tokenizer_file, written
from talentlake.llm.words import mix, word_hashes

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
# A band reaches so many standard deviations (told from the quartiles) from the
# median, and at least so large a part of it.
CHARS_BAND = (5.0, 0.06)
ENTROPY_BAND = (4.0, 0.06)
FALLBACK_BAND = (5.0, 0.04)
# One language can hold most texts: each class meets its bands in so many parts.
CLASS_PARTS = 64

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, chars_per_token double, fallback_share double, token_entropy double"


@lru_cache(maxsize=2)
def _vocabulary(path: str):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def script_of(text: str) -> str:
    """The script of most letters of a text, such as LATIN."""
    scripts: Counter[str] = Counter()
    for char, count in Counter(text).items():
        if char.isalpha():
            scripts[unicodedata.name(char, "?").split()[0]] += count
    return max(scripts, key=lambda s: (scripts[s], s), default="none")


def repeated_words(hashes: np.ndarray) -> int:
    """How many words stand in three-word windows that occur twice or more."""
    if len(hashes) < 4:
        return 0
    windows = mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(hashes), bool)
    for i in range(3):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


def _measure(text: str, hashes: np.ndarray, ids: list[int], is_byte: np.ndarray) -> tuple:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
    chars = len(text) - sum(map(text.count, " \t\n\r\v\f"))
    tokens = np.array(ids, np.int64)
    counts = np.bincount(tokens)
    counts = counts[counts > 0]
    entropy = np.log2(len(ids)) - float(counts @ np.log2(counts)) / len(ids) if ids else 0.0
    return (
        len(hashes), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(hashes),
        len(ids), chars / max(len(ids), 1), float(is_byte[tokens].mean()) if ids else 0.0, entropy,
    )


def measure_texts(docs: DataFrame, vocabulary: str, carry: Sequence[str]) -> DataFrame:
    """Measure every whole text.  Returns the ``carry`` columns in a struct
    ``row`` beside ``language`` (where it is null: the text's script), the hash
    of the text and the measures.  A null text counts as empty and measures 0."""
    send_few_rows(docs.sparkSession)
    row = docs.select(F.struct(*carry).alias("row"), F.xxhash64("text").alias("text_hash"), *(c for c in ("lang", "text") if c not in carry))

    def measure(batches):
        model, is_byte = _vocabulary(vocabulary)
        names = [part.split()[0] for part in MEASURES.split(", ")]
        for batch in slices(batches, size=1 << 20):
            hashes, ends = word_hashes(carried(batch, "text"))
            texts = [t or "" for t in carried(batch, "text").to_pylist()]
            ids = model.encode(texts, num_threads=1)
            found = [_measure(t, hashes[a:b], i, is_byte) for t, a, b, i in zip(texts, ends, ends[1:], ids)]
            language = [lang if lang is not None else script_of(t) for lang, t in zip(carried(batch, "lang").to_pylist(), texts)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(language, pa.string()), batch.column("text_hash"), *(pa.array(x) for x in zip(*found))], ["row", "language", "text_hash", *names])

    return row.mapInArrow(measure, f"row {row.schema['row'].dataType.simpleString()}, language string, text_hash long, {MEASURES}")


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured texts.

    ``measured`` is read twice, so pass a written table.  A text fails the base
    rules with fewer than 50 words or with more than half of its words in
    repeated windows; it is kept if it passes them and lies in all bands of its
    language and length class.  A class of equal texts keeps them all.
    """
    measured = measured.withColumn("length_class", F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))))
    measured = measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    names = ["chars_per_token", "token_entropy", "fallback_share"]
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"{name}_q") for name in names]
    texts = measured.where(~F.col("base_failed")).groupBy("language", "length_class", "text_hash").agg(*(F.min(name).alias(name) for name in names))
    bands = texts.groupBy("language", "length_class").agg(*quartiles)

    def width(name: str, deviations: float) -> F.Column:
        return deviations * (F.col(f"{name}_q")[2] - F.col(f"{name}_q")[0]) / 1.349

    def near(name: str, band: tuple[float, float]) -> F.Column:
        middle = F.col(f"{name}_q")[1]
        return F.abs(F.col(name) - middle) <= F.greatest(width(name, band[0]), band[1] * middle)

    fallback = F.col("fallback_share") <= F.col("fallback_share_q")[1] + F.greatest(width("fallback_share", FALLBACK_BAND[0]), F.lit(FALLBACK_BAND[1]))
    inside = near("chars_per_token", CHARS_BAND) & near("token_entropy", ENTROPY_BAND) & fallback
    bands = bands.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(CLASS_PARTS - 1))))
    measured = measured.withColumn("part", (F.monotonically_increasing_id() % CLASS_PARTS).cast("int"))
    judged = measured.join(bands, ["language", "length_class", "part"], "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).drop("length_class", "part", "text_hash", *(f"{n}_q" for n in names))


def keep_good_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``docs`` whose texts the rules keep, with all their columns."""
    measured = written(measure_texts(docs, vocabulary, docs.columns), "measured-texts")
    return judge(measured).where("kept").select("row.*")


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, input_dir, "documents")
    measured = written(measure_texts(docs, tokenizer_file("piece_bpe_32k.model"), ["doc_id"]), "document-measures")
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge(measured).select("row.doc_id", *first, "language", "n_tokens", "chars_per_token", "fallback_share", "token_entropy")
