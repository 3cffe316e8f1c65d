"""Payloads and lines that hold exactly one JSON object; all are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallywind.functions import feed, payload
from tallywind.plans import votes
from tallywind.session import ensure_utc

GOOD = '{"Date":"2025-03-03 09:15:02.417","Number":"17","Vote":"Quorin"}'


def test_votes_with_more_than_one_object_or_line_ends_are_rejected(spark):
    ensure_utc(spark)
    cases = {GOOD: None, f" {GOOD}\n": None, f'{GOOD} {{"x":1}}': "not_object", f"{GOOD}}}": "not_object",
             f"{GOOD}] {{}}": "not_object", GOOD.replace('"17"', '"17\\n"'): "bad_type",
             GOOD.replace("417", "417\\n"): "bad_type",
             GOOD.replace("}", ',"x":{"k":1,"k":2}}'): "undeclared_field", GOOD.replace("}", ',"Vote":"x"}'): "repeated_key", "{}": "missing_field", GOOD.replace('"', "'"): None}
    rows = spark.createDataFrame([(i, c.encode()) for i, c in enumerate(cases)], "message_id long, value binary")
    assert {r.message_id: r.reason for r in votes.parse_votes(rows).collect()} == dict(enumerate(cases.values()))


def test_numbers_keep_their_text(spark):
    body = '{"a":1.50,"b":1e3,"c":7,"d":"x","e":null}'
    rows = payload.with_parsed_payload(spark.createDataFrame([(body.encode(),)], "value binary"))
    assert rows.select(payload.record_fields("value", "obj")).first()[0] == {
        "a": "1.50", "b": "1e3", "c": "7", "d": "x", "e": None}


def test_feed_lines_with_text_behind_the_object_are_invalid(spark):
    ensure_utc(spark)
    post = '{"id":1,"text":"a"}'
    cases = {post: "post", f" {post} ": "post", f"{post} junk": "invalid", f"{post},{post}": "invalid", f"{post}] x": "invalid",
             " ": "invalid", "1": "invalid", '{"delete":null}': "delete", '{"limit":{"track":1}}': "limit", "{}": "other",
             '{"id":1,"text":"a","id":2}': "post", '{"id":1,"text":"a","user":{"id":1,"id":2}}': "post"}
    rows = spark.createDataFrame([(c,) for c in cases], "value string").select("value", feed.parse_line("value").alias("doc"))
    assert {r.value: r.kind for r in rows.select("value", feed.line_kind(F.col("doc")).alias("kind")).collect()} == cases


def test_a_batch_is_rendered_as_one_line(spark):
    batch = spark.createDataFrame([([("a", 1)],)], "b array<struct<x string, y int>>")
    assert batch.select(payload.render_batch("b")).first()[0] == '[{"x":"a","y":1}]'
