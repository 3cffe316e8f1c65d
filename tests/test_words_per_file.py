"""Word counts per file: how lines are dealt to tasks."""

from __future__ import annotations

from collections import Counter
from math import log

from tallywind.plans import wordcount


def _lines(spark):
    """One large file and many small ones, in a single partition."""
    rows = [("large", f"the word{i}") for i in range(2000)] + [(f"small{i}", "the end") for i in range(50)] + [("empty", "")]
    return spark.createDataFrame(rows, "file_path string, value string").coalesce(1)


def test_lines_are_dealt_out_before_they_are_counted(spark):
    counts = wordcount.word_counts_per_file(_lines(spark))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "REBALANCE_PARTITIONS" in plan            # shares of the advisory size, whatever the input's splits
    assert "hashpartitioning(file_path" in plan      # a file need not be counted by one task
    got = Counter({(r.file_path, r.word): r["count"] for r in counts.collect()})
    assert got["large", "the"] == 2000 and got["small7", "end"] == 1 and len(got) == 2001 + 100


def test_distinctive_words_of_a_large_file(spark):
    scores = wordcount.distinctive_words_per_file(_lines(spark))
    assert "REBALANCE_PARTITIONS" in scores._jdf.queryExecution().executedPlan().toString()
    got = {(r.file_path, r.word): (r["count"], r.files, round(r.score, 6)) for r in scores.collect()}
    assert got["large", "the"] == (2000, 51, round(2000 * log(52 / 51), 6))
    assert got["small7", "end"] == (1, 50, round(log(52 / 50), 6)) and len(got) == 2001 + 100


def test_more_text_is_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(wordcount, "TEXT_SHARE", 1000)
    scores = wordcount.distinctive_words_per_file(_lines(spark))
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REBALANCE_PARTITIONS") == 1   # words are counted once
    assert scores.rdd.getNumPartitions() > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    got = {(r.file_path, r.word): (r["count"], r.files) for r in scores.collect()}
    assert got["large", "the"] == (2000, 51) and got["small7", "end"] == (1, 50) and len(got) == 2001 + 100
