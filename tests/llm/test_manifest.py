"""The manifest against a tree that is hashed in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from talentlake.llm import manifest


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root of ``nodes``, and each node's neighbours on its way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            run = at[i] // 3 * 3
            path.append((nodes[run : at[i]], nodes[at[i] + 1 : run + 3]))
            at[i] //= 3
        nodes = [hashed(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows, received):
    sources = {}
    for row in sorted(rows, key=lambda r: (r.source is not None, (r.source or "").encode(), r.doc_id is not None, r.doc_id or 0, leaf(r, r.text))):
        sources.setdefault(row.source, []).append(row)
    trees = [climb([leaf(r, r.text) for r in found]) for found in sources.values()]
    root, outer = climb([t[0] for t in trees])
    out = []
    for found, (subroot, paths), above in zip(sources.values(), trees, outer):
        for row, path in zip(found, paths):
            folded = leaf(row, received(row))
            for left, right in path + above:
                folded = hashed(*left, folded, *right)
            proof = hashed(*(d for left, right in path + above for d in left + right))
            out.append((row.doc_id, leaf(row, row.text), subroot, root, proof, folded, folded == root))
    return out


@pytest.mark.parametrize("rounds", [1, 2, 8])
def test_equals_a_plain_tree(documents, rounds):
    """Small superblocks make trees of several levels of them."""
    rng = random.Random(rounds)
    rows = [(i, rng.choice(["", "a\nb", "line\n" * 9, None, "é"]), rng.choice(["hot", "hot", "hot", "b", "ü", "", None])) for i in range(150)]
    rows += [(7, "again", "hot"), (7, "again", "hot"), (None, "no id", "hot"), (None, None, None), (500, "alone", "zz")]
    docs = documents(rows).repartition(5)
    received = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    got = manifest.prove_documents(docs, received, rounds).collect()
    want = expected(docs.collect(), lambda r: r.text.replace("\n", "") if r.text and r.doc_id is not None and r.doc_id % 2 == 0 else r.text)
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert {r.verified for r in got} == {True, False}


def test_untouched_documents_are_verified(documents):
    rows = manifest.prove_documents(documents([(1, "one"), (2, "two", "b")])).collect()
    assert len(rows) == 2 and all(r.verified for r in rows)


def test_single_document_is_its_own_root(documents):
    row = manifest.prove_documents(documents([(1, "one")])).first()
    assert row.leaf == row.subroot == row.root and row.verified


def test_empty_table(documents):
    assert manifest.prove_documents(documents([])).count() == 0
