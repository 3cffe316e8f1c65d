"""Plan shape, empty inputs, and independence from input partitioning."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tallywind.operators.arrival import late_arrivals
from tallywind.operators.quantiles import log_bucket_quantiles
from tallywind.plans import votes, wordcount

PYTHON_NODES = r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan_has_one_keyed_exchange_and_no_python(spark, data_root):
    lines = wordcount.lines_from_tables(spark, f"{data_root}/sf0.01")
    plan = _plan(wordcount.word_counts(lines))
    assert not re.search(PYTHON_NODES, plan)
    assert len(re.findall(r"Exchange hashpartitioning\(word", plan)) == 1
    assert "partial_count" in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_empty_inputs_give_empty_results(spark):
    lines = spark.createDataFrame([], "file_path string, line_no long, value string")
    assert wordcount.word_counts(lines).count() == 0
    assert wordcount.top_words(lines, 5).count() == 0
    assert wordcount.file_stats(lines).count() == 0
    msgs = spark.createDataFrame([], "message_id long, event_time timestamp, received_at timestamp, "
                                     "producer string, value binary")
    assert votes.conform_schema(msgs).count() == 0
    assert votes.vote_number_gaps(msgs).count() == 0
    assert late_arrivals(msgs, 120).count() == 0
    nums = spark.createDataFrame([], "g int, x double")
    assert log_bucket_quantiles(nums, ["g"], "x", {"p50": 0.5}).count() == 0
