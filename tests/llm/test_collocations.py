"""Phrase collocations against counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tallywind.llm import collocations as co


def pieces(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [re.findall(r"[^\x20\x09]+", p) for p in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def plain(rows, most, least, share):
    out = []
    for lang in {r[0] or "und" for r in rows}:
        f = Counter(tuple(w[i:i + k]) for own, text in rows if (own or "und") == lang
                    for w in pieces(text) for k in range(1, 5) for i in range(len(w) - k + 1))
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        kept = []
        for p, a in found.items():
            inside = any(len(q) > len(p) and 100 * b >= share * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                         for q, b in found.items())
            if not inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:most], 1)]
    return sorted(out)


def corpus(rng):
    """Invented texts with phrases that often occur whole and sometimes in part."""
    words = [f"w{i}" for i in range(12)] + ["É", "é", "a'b"]
    phrases = [[rng.choice(words) for _ in range(rng.randrange(2, 6))] for _ in range(14)]
    rows = [(None, "Lost words. lost Words!"), ("en", None), ("en", ""), ("en", " ,;\t\n "), ("xx", "one")]
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(8)):
            phrase = rng.choice(phrases)
            parts += phrase[rng.choice([0, 0, 0, 1]):] + [rng.choice(words)] * rng.randrange(2)
            parts[-1] += rng.choice(["", "", ".", ",x", "\x0b"])
        rows.append((rng.choice(["en", "en", "de", None]), rng.choice([" ", "\t "]).join(parts).upper()))
    return rows + rows[-4:]


@pytest.mark.parametrize("most, at_once", [(5, 30), (40, 60), (500, 1_000_000)])
def test_collocations_equal_plain_counts(spark, monkeypatch, most, at_once):
    monkeypatch.setattr(co, "PAIRS_AT_ONCE", at_once)
    rows = corpus(random.Random(11))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, a int")
    got = [tuple(r) for r in co.collocations(docs, most=most, least=3).collect()]
    assert sorted(got) == plain(rows, most, 3, 80)


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([("en", "a few words")], "lang string, text string")
    assert co.collocations(docs).count() == 0
    assert co.collocations(docs.limit(0)).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_score_of_counts_beyond_64_bits(spark):
    a = 10 ** 17 + 7
    row = spark.range(1).select(co.score(*(co.F.lit(x) for x in (a, a + 1, a + 5)))).first()
    assert row[0] == 2_000_000 * a // (2 * a + 6)
