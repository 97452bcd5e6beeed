"""Cross-entropy difference on held-out labels and against plain counts."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from talentlake.llm.cross_entropy import PAIR_PRIOR, TOKEN_PRIOR, _pairs, mark_targets, score_documents
from tests.llm.conftest import plan_nodes


def test_held_out_documents_are_ranked(spark, mid_dir, vocabularies):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    good = labels.where("quality = 1 and doc_id % 3 > 0")
    scored = score_documents(docs, good, os.path.join(vocabularies, "byte_bpe_50k.json"))
    rows = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").where("n_tokens > 100").collect()
    one = np.array([r.difference for r in rows if r.quality == 1])
    zero = np.array([r.difference for r in rows if r.quality == 0])
    assert len(one) > 50 and len(zero) > 5
    assert (one[:, None] < zero[None]).mean() > 0.9


def plain_losses(ids, listed):
    """Both losses of every text from counts of the other texts."""
    size = len({t for x in ids for t in x})
    totals = [sum(len(x) for x, own in zip(ids, listed) if own), sum(map(len, ids))]
    models = [[Counter(t for x in texts for t in x), Counter(p for x in texts for p in zip(x, x[1:]))] for texts in ([x for x, own in zip(ids, listed) if own], ids)]

    def loss(text, model, own, scale):
        one, two, total = *models[model], totals[model] - own * len(text)
        own_one, own_two = Counter(text), Counter(zip(text, text[1:]))
        single = lambda t: (one[t] - own * own_one[t] + TOKEN_PRIOR) / (total + TOKEN_PRIOR * size)
        pairs = [(scale * (two[p] - own * own_two[p]) + PAIR_PRIOR * single(p[1])) / (scale * (one[p[0]] - own * own_one[p[0]]) + PAIR_PRIOR) for p in zip(text, text[1:])]
        return -sum(map(math.log2, [single(text[0]), *pairs])) / len(text)

    return [(loss(t, 0, own, 1), loss(t, 1, 1, totals[0] / totals[1])) if t else (0, 0) for t, own in zip(ids, listed)]


@pytest.mark.parametrize("blocks", [{}, {"block_tokens": 3}, {"block_tokens": 1}])
def test_losses_equal_plain_counts(spark, documents, vocabularies, blocks):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    rows = [(1, "a b a b"), (2, "a c c c"), (3, None), (4, ""), (None, "b"), (2, "a c"), (5, "a b b")]
    found = score_documents(documents(rows), spark.createDataFrame([(1,), (1,), (5,), (None,)], "doc_id long"), path, **blocks)
    tokenizer = Tokenizer.from_file(path)
    ids = [tokenizer.encode(t or "").ids for _, t in rows]
    losses = plain_losses(ids, [k in (1, 5) for k, _ in rows])
    want = sorted((k or 0, len(t), *(round(x, 3) for x in both)) for (k, _), t, both in zip(rows, ids, losses))
    got = sorted((r.doc_id or 0, r.n_tokens, round(r.target_loss or 0, 3), round(r.background_loss or 0, 3)) for r in found.collect())
    assert np.allclose(want, got, atol=0.002)
    assert score_documents(documents([]), found.select("doc_id"), path, **blocks).count() == 0


@pytest.mark.parametrize("blocks", [{}, {"block_tokens": 5000}])
def test_no_two_pairs_share_a_count(spark, mid_dir, vocabularies, blocks):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").where("doc_id % 4 = 0")
    rows = docs.select("doc_id", "text").collect()
    tokenizer = Tokenizer.from_file(path)
    ids = [tokenizer.encode(r.text or "").ids for r in rows]
    assert len({p for x in ids for p in zip(x, x[1:])}) > 10_000
    want = {r.doc_id: x for r, x in zip(rows, plain_losses(ids, [r.doc_id % 8 == 0 for r in rows]))}
    found = score_documents(docs, docs.where("doc_id % 8 = 0"), path, **blocks).collect()
    assert len(found) == len(rows)
    assert np.allclose([(r.target_loss or 0, r.background_loss or 0) for r in found], [want[r.doc_id] for r in found], atol=1e-5)


def test_listed_documents_score_like_others(spark, mid_dir, vocabularies):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    good = spark.read.parquet(f"{mid_dir}/labels.parquet").where("quality = 1 and toxic = 0")
    scored = score_documents(docs, good.where("doc_id % 2 = 0"), os.path.join(vocabularies, "byte_bpe_50k.json"))
    rows = scored.join(good, "doc_id").where("n_tokens > 100").collect()
    listed, others = (np.array([r.difference for r in rows if r.doc_id % 2 == i]) for i in (0, 1))
    # The chance that a listed document scores below another one is about even.
    assert 0.4 < (listed[:, None] < others[None]).mean() < 0.6


def test_pairs_keep_their_order_and_text():
    pairs, texts = _pairs(np.array([1, 2, 1, 7, 1, 2], np.uint16), np.array([3, 0, 1, 2]))
    assert pairs.tolist() == [(1 << 16) + 2, (2 << 16) + 1, (1 << 16) + 2] and texts.tolist() == [0, 0, 3]


def test_targets_are_marked_where_the_texts_are(spark):
    rows = [(i // 2 if i % 9 else None, b"", 0, (i % 3 << 32) + i) for i in range(400)]
    encoded = spark.createDataFrame(rows, "doc_id long, ids binary, block long, row long")
    listed = spark.createDataFrame([(i,) for i in [None, *range(0, 200, 7), 7, 1000]], "doc_id long")
    marked = mark_targets(encoded, listed)
    assert sorted((r.doc_id or -1, r.target) for r in marked.collect()) == sorted((r[0] or -1, r[0] is not None and r[0] % 7 == 0) for r in rows)
    assert not [n for n in plan_nodes(marked) if n.getClass().getSimpleName() == "ShuffleExchangeExec"]
