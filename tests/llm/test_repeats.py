"""Removed repeats against a search through all 100-byte strings."""

import hashlib
import random

from talentlake.llm.repeats import document_repeats, drop_repeats


def plain(rows):
    """Removed places of each text, by id and then by start."""
    seen, out = set(), []
    for key, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((key, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def test_equals_search(spark, documents, tmp_path):
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "été", "a"]) if rng.random() < 0.4 else f"w{rng.randrange(10**6)}"
    passages = [" ".join(word() for _ in range(n)) for n in (12, 18, 40, 90, 300)]
    texts = []
    for _ in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randrange(60))) for _ in range(rng.randrange(1, 6))]
        text = " ".join(parts)
        if rng.random() < 0.3:
            cut = rng.randrange(len(text))
            text = text[:cut] + "x" + text[cut + 1 :]
        texts.append(text)
    texts += [texts[0], texts[0], None, "", "a" * 99, "a" * 100, "a" * 250, "ab" * 200, "The " * 80, passages[2] * 3, "long text " * 9000]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    documents(rows).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(map(tuple, document_repeats(spark, str(tmp_path)).collect()))
    assert found == plain(rows)


def test_text_that_stays(spark, documents):
    text = "é" * 3 + " ".join(str(i) for i in range(100))
    docs = documents([(1, text), (1, text), (2, "new " + text[4:] + " end"), (3, None), (None, "short")])
    found = drop_repeats(docs)
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in found.collect()) == [(0, "short"), (1, text), (1, text), (2, "new  end"), (3, "")]
    assert drop_repeats(documents([])).count() == 0
