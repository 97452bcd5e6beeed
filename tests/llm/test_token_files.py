"""Token files against the tokenizer library and exact round trips."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from talentlake.llm.token_files import BLOCK, decode_blocks, document_token_index, encode_blocks, read_token_files, write_token_files
from talentlake.llm.tokens import TextEncoder

ODD = ["a  b", "  x \n\n y  ", "", "\t", "a\xa0  b", "ab\x1c!\x1cx", "don't  we'll", "é́ x", "a\x01b \x01 c", "ΑΣ Σ", None, "x\r\ny", "a\n", " ", "\n\n", "\x00 x", " a", "a ", "x \ny", "x\n y", "a  b \x00c"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(vocabularies, name):
    path = os.path.join(vocabularies, name)
    plain, own = Tokenizer.from_file(path), TextEncoder(path, max_units=5)
    for texts in [[t] for t in ODD] + [ODD]:
        ids, counts = own.encode(pa.array(texts, pa.string()))
        want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert ids.tolist() == sum(want, [])
        assert counts.tolist() == [len(w) for w in want]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_encoded_once_whatever_mark_follows(vocabularies, name):
    own = TextEncoder(os.path.join(vocabularies, name))
    own.encode(pa.array(["Some plain words, état. Then 1 other word!"]))
    known = len(own.slots)
    own.encode(pa.array(["Some. plain! words? état, other, word. plain, Then."]))
    # Only the question mark is new.
    assert len(own.slots) == known + 1


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=" \n\tab.,é'1\xa0", max_size=40))
def test_any_text_equals_the_library(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    global _pair
    _pair = globals().get("_pair") or (Tokenizer.from_file(path), TextEncoder(path))
    assert _pair[1].encode(pa.array([text]))[0].tolist() == _pair[0].encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("high", [1, 2, 300, 50_000, 2**32])
@pytest.mark.parametrize("count", [0, 1, BLOCK, 5 * BLOCK + 7])
def test_blocks_round_trip(high, count):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, high, count, dtype=np.uint32)
    ids[::50] = 2**32 - 1 if high > 2 else 0
    data = encode_blocks(ids)
    back, size = decode_blocks(memoryview(data))
    assert size == len(data) and np.array_equal(back, ids)
    assert np.array_equal(decode_blocks(memoryview(data), 2, 3)[0], ids[2 * BLOCK : 3 * BLOCK])


def test_files_hold_every_document_in_order(spark, documents, vocabularies, tmp_path):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    rows = [(i * 7 % 40, f"text number {i}\n" * (i % 5)) for i in range(40)] + [(3, None), (3, ""), (None, "no key"), (99, "long " * 50_000)]
    write_token_files(documents(rows).repartition(3), str(tmp_path / "out"), path)
    found = read_token_files(spark, str(tmp_path / "out")).orderBy("file", "start").collect()
    assert len(found) == len(rows)
    keys = [r.doc_id for r in found]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    tokenizer = Tokenizer.from_file(path)
    want = sorted((k if k is not None else -1, zlib.crc32(np.array(tokenizer.encode(t or "").ids + [2], "<u4").tobytes())) for k, t in rows)
    assert sorted((r.doc_id if r.doc_id is not None else -1, zlib.crc32(r.ids)) for r in found) == want


def test_job_covers_all_ids_without_gaps(spark, documents, tmp_path):
    documents([(i, "word " * i) for i in range(30)]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_token_index(spark, str(tmp_path)).orderBy("doc_id").collect()
    at = 0
    for row in rows:
        assert row.start == at
        at += row.n_tokens
    assert len(rows) == 30


def test_empty_table(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert document_token_index(spark, str(tmp_path)).count() == 0
