"""Shared passages against a plain search for every window."""

from __future__ import annotations

import random
import re

import numpy as np

from tallywind.llm import decontaminate
from tallywind.llm.fmindex import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_overlap(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        windows = {tuple(theirs[i:i + 10]) for i in range(max(1, len(theirs) - 9))} if theirs else set()
        for window in windows:
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add("" if item_id is None else str(item_id))
    return len(own), len(hit), sorted(found)


def tables(rng):
    """Invented texts over few words, so that windows recur, overlap and touch."""
    few = ["red", "Blue", "ÉTÉ", "été", "x1", "so-so"]
    items = [(i, " ".join(rng.choice(few) for _ in range(n))) for i, n in enumerate([3, 9, 10, 11, 25, 25])]
    items += [(7, None), (8, " ... "), (None, "nobody owns this"), (4, "a second text of item four")]
    texts = [None, "", "...", "plain words only"]
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            body = rng.choice(items)[1] or "none"
            parts += [" ".join(rng.choice(few) for _ in range(rng.randrange(12))), body[rng.randrange(4):].upper()]
        texts.append(rng.choice([" ", "\n", ", ", " unknown "]).join(parts))
    return texts + texts[-3:], items


def test_overlap_equals_plain_search(spark, monkeypatch):
    texts, items = tables(random.Random(8))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, overlap string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    wanted = [plain_overlap(t, items) for t in texts]
    for at_once in (500_000, 17):  # one pass, then several
        monkeypatch.setattr(decontaminate, "WINDOWS_AT_ONCE", at_once)
        for row in decontaminate.benchmark_overlap(docs, bench).collect():
            found = row.overlap
            assert (found.n_words, sum(s.end - s.start for s in found.spans), found["items"]) == wanted[row.doc_id]
            assert all(a.end < b.start for a, b in zip(found.spans, found.spans[1:]))
    clean = decontaminate.without_contaminated(docs, bench)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, w in enumerate(wanted) if not w[1]]
    assert decontaminate.benchmark_overlap(docs, bench.limit(0)).where("size(overlap.spans) > 0").count() == 0
    assert decontaminate.benchmark_overlap(docs.limit(0), bench).count() == 0


def test_passages_are_cut_out_of_texts(spark):
    shared = "Alpha beta, gamma delta; epsilon zeta eta theta iota kappa"
    texts = {f"Été before. {shared}! After, as it was.": "Été before. ! After, as it was.", shared.upper(): None,
             f"{shared} {shared}\nend": "\nend", "clean  text, unchanged ": "clean  text, unchanged ", "": "", "...": "..."}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "overlap long, text string")
    bench = spark.createDataFrame([("b", shared)], "item_id string, text string")
    got = {r.overlap: r.text for r in decontaminate.without_passages(docs, bench).collect()}
    assert got == {i: t for i, t in enumerate([*texts.values(), None]) if t is not None or i == len(texts)}


def test_index_finds_and_locates_every_occurrence():
    rng = np.random.default_rng(3)
    text = np.append(rng.choice([0, 1, 2, 3, 9], 3000, p=[0.05, 0.3, 0.3, 0.3, 0.05]), 0)
    index = FMIndex(text, 9)
    phrases = np.array([[0, 0, 1], [0, 2, 1], [3, 3, 3], [1, 2, 9], [9, 9, 9], [0, 0, 5]])
    for phrase, low, high in zip(phrases, *index.search(phrases)):
        body = phrase[phrase > 0]
        there = [i for i in range(len(text) - len(body) + 1) if (text[i:i + len(body)] == body).all()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == there
