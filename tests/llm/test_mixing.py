"""The mix against targets shared out step by step."""

import re

import pytest

from talentlake.llm.mixing import document_mix, mix_documents

WORD = re.compile("[^\\x20\\x09-\\x0D]+")


def shared_out(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), 1.5 * sum(sizes.values())
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - 2 * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= 2 * sizes[s]:
                target[s] = 2.0 * sizes[s]
                open_.discard(s)
    return target


ROWS = [(i, "word " * (i * 37 % 90), ["b", "a", "é", None, "B", ""][min(i % 11, 5)]) for i in range(400)]
ROWS += [(900, None, "a"), (901, "", "none"), (902, "x " * 20_000, "long"), (903, "one two", "tiny"), (None, "a b c", "a"), (5, "word", "a"), (5, "word", "a")]


def test_every_source_meets_its_target(spark, documents, tmp_path):
    documents(ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_mix(spark, str(tmp_path)).collect()
    assert len(rows) == len(ROWS)
    sizes = {}
    for _, text, source in ROWS:
        sizes[source] = sizes.get(source, 0) + len(WORD.findall(text or ""))
    want, taken = shared_out(sizes), dict.fromkeys(sizes, 0)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 2 for s in sizes)
    again = document_mix(spark, str(tmp_path)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    shards = [s for r in rows for s in r.shards]
    assert len(set(shards)) == 16


def test_mix_repeats_and_cuts_texts(spark, documents):
    docs = documents([(1, " a b  c d", "s"), (2, "e f g h", "t"), (3, None, "t")])
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    texts = sorted((r.doc_id, r.text) for r in mixed.collect())
    # 12 words by weights 5 and 2: the first source stops at 8, the second takes 4.
    assert texts == [(1, " a b  c d"), (1, " a b  c d"), (2, "e f g h")]
    assert mix_documents(documents([])).count() == 0
