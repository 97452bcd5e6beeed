"""Packing: every id in one piece, gapless sequences, close texts together."""

import os
import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from talentlake.llm.packing import SHARD_DOCS, Packer, Shard, pack_documents, packed_documents
from talentlake.session import checkpoint_dir


def packed(spark, df, path):
    df.write.parquet(str(path / "documents.parquet"))
    return packed_documents(spark, str(path)).collect()


def test_every_id_lies_in_one_piece(spark, documents, vocabularies, tmp_path):
    rng = np.random.default_rng(1)
    words = ["alpha", "beta", "gamma", "delta", "rain", "snow", "wind"]
    rows = [(i, " ".join(rng.choice(words, int(n)))) for i, n in enumerate(rng.integers(0, 900, 60))]
    rows += [(100, None), (101, ""), (102, "storm " * 9000), (103, "storm " * 4095)]
    found = packed(spark, documents(rows), tmp_path)
    tokenizer = Tokenizer.from_file(os.path.join(vocabularies, "word_bpe_49k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == {k for k, _ in rows}
    for key, text in rows:
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], 0
        for r in sorted(by_doc[key], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    sizes = []
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        sizes.append(at)
    assert max(sizes) == 4096 and sum(s < 4096 for s in sizes) <= 8


def test_index_returns_the_closest_unused_text():
    texts = [np.array(t, np.uint16) for t in ([5, 6, 7, 9], [5, 6, 7, 8], [1, 2, 3], [5, 1, 2], [5, 6, 7, 9])]
    shard = Shard(texts, np.ones(1 << 16, np.float32), 3.6)
    assert shard.neighbours(0)[:3].tolist() == [0, 4, 1]
    shard.unused[[0, 4]] = 0
    assert shard.neighbours(0).tolist() == [1, 3]


def test_a_window_is_filled_with_neighbours_while_there_are_any():
    near, far = [np.array([5, 6, 7], np.uint16)] * 300, [np.array([1, 2, 3, 4], np.uint16)] * 100
    texts = [np.array([5, 6, 7, 8, 9], np.uint16), *near, *far]
    packer = Packer(0, 800)
    packer.pack([(i, len(t), 0) for i, t in enumerate(texts)], texts, np.ones(1 << 16, np.float32), 3.2)
    assert {p[0] for p in packer.pieces if p[4] == 0} <= set(range(301))


def test_close_texts_meet_from_anywhere_in_the_corpus(spark, documents, vocabularies, tmp_path):
    """Made-up texts: a dozen on each topic, strewn over three shards' worth of documents."""
    rng = np.random.default_rng(2)
    known = Tokenizer.from_file(os.path.join(vocabularies, "word_bpe_49k.json")).get_vocab()
    words = rng.permutation(sorted({w for t in known if len(w := re.sub("[^a-z]", "", t)) > 5}))
    rows = [(i, " ".join(rng.choice(words[i % 1000 * 6 :][:6], 100))) for i in range(3 * SHARD_DOCS)]
    found = defaultdict(list)
    for r in packed(spark, documents(rows).coalesce(1), tmp_path):
        found[r.sequence_id].append(r.doc_id % 1000)
    share = np.mean([max(np.bincount(topics)) / len(topics) for topics in found.values()])
    assert share > 0.6


def test_empty_table(spark, documents, tmp_path):
    assert packed(spark, documents([]), tmp_path) == []


def test_one_copy_of_the_ids_stays(spark, documents, vocabularies):
    folder = Path(checkpoint_dir(spark).removeprefix("file:")) / "talentlake/llm"
    before = set(folder.glob("*"))
    pieces = pack_documents(documents([(1, "one text"), (2, "another text")]), os.path.join(vocabularies, "word_bpe_49k.json"))
    assert [f.name.rpartition("-terms-")[0] for f in set(folder.glob("*")) - before] == ["leading"]
    assert pieces.count() == 2
