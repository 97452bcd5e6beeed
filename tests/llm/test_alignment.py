"""Token alignment against a plain walk over both vocabularies' tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from talentlake.llm import alignment
from talentlake.llm.alignment import align_documents
from talentlake.llm.pieces import PieceEncoder

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = [
    "", " ", "a", "a  b", " a", "a ", "a\nb", "\n", "a\n\nb", "\n a", "a \n b", "x▁y", "a ▁", "<|endoftext|> b", "<s> </s>", "<0x41>", "ﬁ é", "a\tb", "a\r\nb;\r",
    "a\x00b", "a\xa0 b", "a　 b", "aaaa" * 99, "=-" * 50, "哈哈 哈" * 9, "\U0001f600 \U0001f600x", "can't we'll", "12345 6", "a   b    c", "end   ", "é à  b",
]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(A)
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=B), alignment.byte_alphabet()


def groups_of(plain, text):
    """Groups of (A ids, B ids), by comparing where tokens end."""
    tokenizer, model, alphabet = plain
    if not text:
        return []
    a = [(i, bytes(alphabet[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text)]
    whole = (" " + text).encode()
    if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return []
    groups, own, at = [], ([], []), [0, 0]
    a, b = a[::-1], b[::-1]
    while a or b:
        side = 0 if a and (at[0] <= at[1] or not b) else 1
        i, data = (a, b)[side].pop()
        own[side].append(i)
        at[side] += len(data)
        if at[0] == at[1]:
            groups.append(own)
            own = ([], [])
    return groups


def expected(plain, texts):
    found = [groups_of(plain, t) for t in texts]
    links = [Counter((a, b) for g in groups for a in g[0] for b in g[1]) for groups in found]
    docs = Counter(pair for c in links for pair in c)
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    out = []
    for groups, own in zip(found, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()),
            sum(n for p, n in own.items() if docs[p] == most[p[0]]), sum(n * docs[p] for p, n in own.items()),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return out


@pytest.mark.parametrize("chunk_bytes", [7, 40, 1 << 16])
def test_equals_a_plain_walk(documents, plain, chunk_bytes):
    """Short ranges send most texts through joined fragments."""
    rng = random.Random(3)
    words = ["the", "data", "café", "x1", "don't", "\n", "", "哈哈", "Ünï,", "</s>", "<|endoftext|>", "\t"]
    texts = ODD + [None] + [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(25)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "a  b"), (None, "no id")]
    got = align_documents(documents(rows).repartition(3), A, B, chunk_bytes).collect()
    want = expected(plain, [t for _, t in rows])
    shown = [(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got]
    assert sorted(shown, key=str) == sorted(((i, *w) for (i, _), w in zip(rows, want)), key=str)


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=" \n\tab.é'1\xa0▁哈", min_size=1, max_size=40), st.lists(st.integers(1, 60), max_size=6), st.randoms())
def test_fragments_join_in_any_order(text, cuts, rng):
    aligned = alignment.aligner(A, B)
    data = (" " + text).encode()
    whole, _, _ = aligned.align(pa.array([text]))
    cuts = sorted({min(c, len(data)) for c in cuts} | {0, len(data)})
    parts = [alignment.fragment(aligned, data[i:j]) for i, j in zip(cuts, cuts[1:])]
    while len(parts) > 1:
        i = rng.randrange(len(parts) - 1)
        parts[i : i + 2] = [alignment.join(aligned, parts[i], parts[i + 1])]
    assert np.array_equal(alignment.complete(aligned, reduce(lambda x, _: x, parts)), whole)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=" \n\tab.;\ré'1▁{}", max_size=30), min_size=1, max_size=5))
def test_piece_ids_equal_the_library(texts):
    global _pair
    _pair = globals().get("_pair") or (SentencePieceProcessor(model_file=B), PieceEncoder(B, 50))
    ids, counts = _pair[1].encode(pa.array(texts, pa.large_string()))
    want = _pair[0].encode(texts)
    assert ids.tolist() == sum(want, []) and counts.tolist() == list(map(len, want))


def test_empty_table(documents):
    assert align_documents(documents([]), A, B).count() == 0
