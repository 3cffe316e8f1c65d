"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tallywind.llm.spelling import letter_runs, spelling_variants


def near(a, b):
    """One inserted, deleted or replaced letter apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words, least_length, least_count):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= least_length and c >= least_count}
    out, form = {}, {}
    for w in n:
        others = sorted((x for x in n if near(w, x)), key=lambda x: (-n[x], x))
        form[w] = others[0] if others and n[others[0]] >= 2 * n[w] else None
        out[w] = len(others)
    result = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        result.add((w, form[w], root, n[w], out[w], n[form[w]] if form[w] else None))
    return result


def test_variants_equal_plain_comparison(spark):
    rng = random.Random(2)
    words = [None, "", "short", "aaaaa", "aaaaaa", "aaaaaaa", "élève", "eleve", "elève"] * 5
    for _ in range(25):  # invented words of few letters, then misspelled more and more rarely
        word = "".join(rng.choice("abéß") for _ in range(rng.randrange(4, 14)))
        for times in (24, 12, 6, 6, 3, 2):
            words += [word] * times
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", word[at] * 2, "b" + word[at], "é"]) + word[at + 1:]
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    wanted = plain(words, 5, 3)
    assert any(f and r != f for _, f, r, *_ in wanted) and any(near > 2 for *_, near, _ in wanted)
    got = [tuple(r) for r in spelling_variants(rows).collect()]
    assert len(got) == len(wanted) and set(got) == wanted
    assert spelling_variants(rows.limit(0)).count() == 0


def test_letter_runs(spark):
    texts = spark.createDataFrame([("It's ÉTÉ-Über 2xā",), ("",), (None,)], "t string")
    assert [r[0] for r in texts.select(letter_runs(F.col("t"))).collect()] == [["it", "s", "ÉtÉ", "Über", "x"], [], []]
