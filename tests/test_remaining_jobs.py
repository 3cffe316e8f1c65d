"""Brute-force and law checks for the jobs not covered elsewhere."""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq
from tallywind.plans import votes, wordcount
from tallywind.streaming import jobs

UTC = dt.timezone.utc


def test_approx_top_words_meet_their_bounds(spark, data_root):
    lines = wordcount.lines_from_tables(spark, f"{data_root}/sf0.01")
    exact = {r.word: r["count"] for r in wordcount.word_counts(lines).collect()}
    k = 100
    ck = sorted(exact.values(), reverse=True)[k - 1]
    got = wordcount.approx_top_words(lines, k).collect()
    assert len(got) == k
    for r in got:
        assert abs(r.est_count - exact[r.word]) <= 0.03 * exact[r.word]
        assert exact[r.word] >= 0.97 * ck
    listed = {r.word for r in got}
    assert all(w in listed for w, c in exact.items() if c >= 1.03 * ck)


def test_top_words_of_few_and_of_even_words(spark):
    """Made-up lines: fewer words than asked for, and words that a small sketch cannot tell apart."""
    few = spark.createDataFrame([("f", 1, "a b a"), ("f", 2, "")], "file_path string, line_no long, value string")
    assert [tuple(r) for r in wordcount.approx_top_words(few, 5).collect()] == [(1, "a", 2.0), (2, "b", 1.0)]
    even = spark.range(300).selectExpr("'f' file_path", "id line_no", "concat('w', id, ' w', id % 100) value")
    got = wordcount.approx_top_words(even, 100, tracked=20).collect()
    assert {(r.word, r.est_count) for r in got} == {(f"w{i}", 4.0) for i in range(100)}
