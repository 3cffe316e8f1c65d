"""Repeated passages against a plain comparison of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tallywind.llm import passages


def plain(texts, window):
    """For each text: its words, and the numbers of those in windows that start twice or more."""
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    return [(w, {j for i in range(len(w) - window + 1) if count[tuple(w[i:i + window])] > 1
                 for j in range(i, i + window)}) for w in words]


def corpus(rng):
    """Invented texts that share passages of 20 to 90 words, at their edges and in their middle."""
    def fresh(n):
        return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]

    common = [fresh(n) for n in (20, 34, 35, 36, 60, 90)]
    texts = [None, "", " \t\n ", "one", "the same   word " * 40, "a " * 36, "a " * 34]
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            piece = rng.choice(common)
            parts += fresh(rng.randrange(30)) + piece[rng.choice([0, 0, 5]):rng.choice([len(piece), len(piece) - 3])]
        texts.append(rng.choice([" ", "\n", "\x0b"]).join(parts))
    return texts + texts[-3:] + [" ".join(common[4] * 2)]


@pytest.mark.parametrize("block_bytes", [1, 3000, passages.BLOCK_BYTES])
def test_passages_equal_plain_comparison(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes)
    texts = corpus(random.Random(5))
    docs = spark.createDataFrame([(i, t, "old", "b", None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, passages string, body string, block timestamp")
    found = passages.repeated_passages(docs.repartition(3), 35)
    assert found.columns == ["doc_id", "text", "body", "block", "passages"]
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    wanted = plain(texts, 35)
    assert any(0 < len(hit) < len(words) for words, hit in wanted)
    for row in rows:
        words, hit = wanted[row.doc_id]
        assert (row.text, row.body, row.block) == (texts[row.doc_id], "b", None)
        assert row.passages.n_words == len(words)
        assert {i for s in row.passages.spans for i in range(s.start, s.end)} == hit
        assert all(a.end < b.start for a, b in zip(row.passages.spans, row.passages.spans[1:]))
        assert row.passages.rest.encode() == b" ".join(w for i, w in enumerate(words) if i not in hit)


def test_empty_table_and_short_windows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.repeated_passages(docs, 35).count() == 0
    with pytest.raises(ValueError):
        passages.repeated_passages(docs, 10)


def test_run_hashes_and_minima():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 3, 200).astype(np.uint64)
    for length in (1, 2, 12, 35):
        hashes = passages.runs(words, length)
        keys = [tuple(words[i:i + length]) for i in range(len(words) - length + 1)]
        assert len(hashes) == len(keys) and len(set(hashes.tolist())) == len(set(keys)) == len(set(zip(keys, hashes.tolist())))
        assert passages.least(words, length).tolist() == [min(k) for k in keys]
