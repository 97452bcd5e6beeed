"""Near-duplicate groups against all pairs compared one by one."""

import re

import numpy as np
import pytest

from talentlake.llm import near_duplicates
from talentlake.llm.components import connected_components
from talentlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups, sketches

WORD = re.compile("[^\\x20\\x09-\\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def plain_groups(rows, size):
    sets = {k: shingles(t, size) for k, t in rows}
    keys, parent = sorted(sets), {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {k: (len(sets[k]), root(k), root(k) == k) for k in keys}


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_all_pairs(spark, documents, size):
    rng = np.random.default_rng(size)
    base = [[f"w{x}" for x in rng.integers(0, 500, n)] for n in (30, 60, 200, 12)]
    rows = []
    for i in range(160):
        words = list(base[i % 4])
        for at in rng.integers(0, len(words), rng.integers(0, 2 + len(words) // 12)):
            words[at] = f"new{rng.integers(0, 900)}"
        rows.append((1000 - i, " ".join(words)))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "É a"), (7, "é a"), (8, "É A"), (9, "word " * 30_000), (10, "word word " * 5)]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(documents(rows), words=size).collect()}
    assert found == plain_groups(rows, size)


def test_only_links_leave_a_group_just_under_the_limit(spark, documents, monkeypatch):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(250):
        words = [f"w{j}" for j in range(100)]
        for at in rng.choice(100, 4, replace=False):
            words[at] = f"new{i}-{at}"
        rows.append((i, " ".join(words)))
        if i % 25 == 0:
            rows.append((1000 + i, " ".join(words[:-1])))
    sizes = []

    def written(df, name):
        found = near_duplicates_written(df, name)
        sizes.append(found.count())
        return found

    near_duplicates_written = near_duplicates.written
    monkeypatch.setattr(near_duplicates, "written", written)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(documents(rows), words=2).collect()}
    assert found == plain_groups(rows, 2)
    assert max(sizes) <= near_duplicates.BANDS * len(rows)


def test_one_text_of_each_group_stays(spark, documents):
    text = " ".join(f"w{i}" for i in range(80))
    docs = documents([(1, text), (2, text + " more"), (3, "other words here"), (3, "other words here"), (None, text)])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 3]
    assert near_duplicate_groups(documents([])).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(3)
    items = rng.integers(0, 2**63, 1000, dtype=np.uint64)
    rows = sketches([items[:900], items[100:], items[:1], items[:1]])
    assert abs((rows[0] == rows[1]).mean() - 0.8) < 0.08
    assert (rows[2] == rows[3]).all() and (rows != 2**64 - 1).all()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 200), (300, 200)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 200: 100, 300: 100}
