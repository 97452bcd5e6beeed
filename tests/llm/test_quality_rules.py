"""Quality rules against a word-by-word count and labelled documents."""

import os
import re
import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa
from pyspark.sql import functions as F

from talentlake.llm.quality_rules import document_quality, keep_good_texts, repeated_words, script_of
from talentlake.llm.words import word_hashes

WORD = re.compile("[^\\x20\\x09-\\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(line in lines[:i] for i, line in enumerate(lines)), len(covered))


@settings(deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab é\n\t\x0b\x1c\x85A", max_size=30)), max_size=6))
def test_word_hashes(texts):
    hashes, ends = word_hashes(pa.array(texts, pa.string()))
    words = [WORD.findall(t or "") for t in texts]
    assert [b - a for a, b in zip(ends, ends[1:])] == [len(w) for w in words]
    flat = sum(words, [])
    assert len(set(hashes.tolist())) == len(set(flat))
    assert [repeated_words(hashes[a:b]) for a, b in zip(ends, ends[1:])] == [plain_counts(t or "")[4] for t in texts]


def test_a_long_text_leaves_no_large_tables_behind():
    text = "some words " * 400_000
    tracemalloc.start()
    try:
        hashes, _ = word_hashes(pa.array([text]))
        assert len(hashes) == 800_000 and len(set(hashes.tolist())) == 2
        del hashes
        assert tracemalloc.get_traced_memory()[0] < 8 << 20
    finally:
        tracemalloc.stop()


def test_case_is_folded_for_ascii_only():
    hashes, _ = word_hashes(pa.array(["Ab aB É é"]), lower=True)
    assert hashes[0] == hashes[1] and hashes[2] != hashes[3]


def test_counts_equal_the_definition(spark, documents, tmp_path):
    texts = ["", None, "one two three one two three", "a\na\n \n b\na", "x&y <b> #1 | 2", "é ü ö " * 40, "word " * 60, "long text " * 20_000]
    documents(list(enumerate(texts))).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in document_quality(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts[:-1]):
        got = rows[i]
        want = plain_counts(text or "")
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == want
        assert got.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (got.base_failed and got.kept)


def test_labelled_documents_are_told_apart(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    judged = document_quality(spark, mid_dir).where("n_words >= 50").join(labels, "doc_id")
    rate = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rate[1] > 0.98 and rate[0] < 0.3


def test_copies_of_a_text_do_not_narrow_the_bands(spark, mid_dir, vocabularies):
    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    good = spark.read.parquet(f"{mid_dir}/labels.parquet").where("quality = 1").select("doc_id")
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").where("lang = 'en'").join(good, "doc_id", "left_semi")
    copied = docs.orderBy("doc_id").where("n_chars between 600 and 900").limit(1)
    copies = copied.withColumn("doc_id", F.explode(F.sequence(F.lit(-5000).cast("long"), F.lit(-1).cast("long"))))
    alone = {r.doc_id for r in keep_good_texts(docs, path).collect()}
    among_copies = {r.doc_id for r in keep_good_texts(docs.unionByName(copies), path).collect()}
    assert len(alone) > 100 and {k for k in among_copies if k >= 0} == alone


def test_filter_keeps_all_columns(spark, documents, vocabularies):
    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    good = " ".join(f"word{i} and{i % 7}" for i in range(60))
    docs = documents([(1, good), (2, "short"), (None, good), (4, None)])
    kept = keep_good_texts(docs, path)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1]
    assert keep_good_texts(documents([]), path).count() == 0


def test_script_of_a_text_without_language():
    assert (script_of("Привет, wor"), script_of("12 !"), script_of("héllo")) == ("CYRILLIC", "none", "LATIN")
