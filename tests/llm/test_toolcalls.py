"""Tool calls in invented chats."""

from __future__ import annotations

import json
import random

import pytest

from tallywind.llm import toolcalls

SCHEMAS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False, "properties": {
    "a": {"type": "integer"}, "how": {"enum": ["fast", "slow"]}, "parts": {"type": "array", "items": {"type": "number"}}}}}


def call(name, arguments, key, after=()):
    return json.dumps({"name": name, "id": key, "arguments": arguments, "after": list(after)})


def test_calls_are_linked_ordered_and_checked(spark):
    # made-up turns: (conversation, turn, role, text)
    rows = [(1, 0, "user", "hello"), (1, 1, "call", call("add", {"how": "fast", "a": 1}, "x", ["y", "gone"])),
            (1, 2, "call", call("add", {"a": 2, "parts": [1, "é"]}, "y")), (1, 3, "tool", '{"call_id": "x", "content": "ü\\n"}'),
            (1, 4, "tool", '{"call_id": "x", "content": "late"}'), (1, 5, "call", call("add", {"a": 3}, "x")),
            (1, 6, "call", call("add", {"a": True}, "p", ["x"])), (2, 0, "call", call("none", {}, "x", ["w"])),
            (2, 1, "call", call("add", {"a": 1}, "w", ["x"])), (2, 2, "call", "not json"), (2, 3, "call", None),
            (None, 0, "call", call("add", {"a": 1}, "x"))]
    messages = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, level int")
    found = toolcalls.link_tool_calls(messages, SCHEMAS).collect()
    apart = {(1, 0), (1, 4), (1, 5), (2, 2), (2, 3), (None, 0)}  # messages beside the first calls and their results
    got = {(r.conv_id, r.call_id): r for r in found if (r.conv_id, r.turn) not in apart}
    assert {k: (r.turn, r.level, r.result_turn, r.problem) for k, r in got.items()} == {
        (1, "x"): (1, 1, 3, None), (1, "y"): (2, 0, None, "arguments.parts[1] is not of type number"),
        (1, "p"): (6, 2, None, "arguments.a is not of type integer"), (2, "x"): (0, None, None, "unknown tool"),
        (2, "w"): (1, None, None, "waits for itself")}
    assert got[1, "x"].json == '{"arguments":{"a":1,"how":"fast"},"id":"x","name":"add","result":"ü\\n"}'
    assert toolcalls.link_tool_calls(messages.limit(0), SCHEMAS).count() == 0


def test_every_message_is_in_the_result(spark):
    # made-up turns: ids that start again, broken texts and results that belong to no call
    rows = [(1, 0, "system", "be kind"), (1, 1, "call", call("add", {"a": 1}, "x")), (1, 2, "tool", '{"call_id": "x", "content": "one"}'),
            (1, 3, "call", call("add", {"a": 2}, "x")), (1, 4, "tool", '{"call_id": "x", "content": "two"}'),
            (1, 5, "tool", '{"call_id": "x", "content": "three"}'), (1, 6, "call", "{'id': 'y'}"), (1, 7, "call", "{broken"),
            (1, 8, "tool", '{"call_id": "z", "content": "lost"}'), (1, 9, "call", "{}"), (1, 10, None, None),
            (1, 11, "call", call("add", {"a": 3}, "w", ["x"])), (None, 12, "call", call("add", {"a": 1}, "x")), (None, 13, "user", "hi")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.turn: r for r in toolcalls.link_tool_calls(messages, SCHEMAS).collect()}
    assert {t: (r.call_id, r.level, r.result_turn, r.problem) for t, r in got.items()} == {
        0: (None, None, None, None), 1: ("x", 0, 2, None), 3: ("x", 0, 4, "repeated id"), 5: ("x", None, None, "repeated result"),
        6: ("y", 0, None, "not JSON"), 7: (None, None, None, "not JSON"), 8: ("z", None, None, "no such call"),
        9: (None, None, None, "no id"), 10: (None, None, None, None), 11: ("w", 1, None, None),
        12: ("x", None, None, "no conversation"), 13: (None, None, None, None)}
    assert json.loads(got[3].json)["result"] == "two"
    assert {t: json.loads(got[t].json)["text"] for t in (0, 5, 7, 8, 13)} == {t: rows[t][3] for t in (0, 5, 7, 8, 13)}


def test_schema_faults():
    schema = SCHEMAS["add"]
    assert toolcalls.problem({}, schema) == "arguments lacks a"
    assert toolcalls.problem({"a": 1, "b": 1}, schema) == "arguments has an unknown b"
    assert toolcalls.problem({"a": 1, "how": "odd"}, schema) == "arguments.how is none of the allowed values"
    assert toolcalls.problem([], schema) == "arguments is not of type object"
    either = {"type": ["string", "null"]}
    assert toolcalls.problem(None, either) is None is toolcalls.problem("a", either)
    assert toolcalls.problem(1, either) == "arguments is not of type string or null"


def test_cut_emoji_and_numbers_that_json_lacks(spark):
    rows = [(1, 0, "call", '{"id": "a", "name": "add", "arguments": {"a": 1, "how": "\\ud83d"}}'),
            (1, 1, "call", '{"id": "b", "name": "add", "arguments": {"a": 1, "\\ude00": 2}}'),
            (1, 2, "call", '{"id": "c", "name": "add", "arguments": {"a": NaN}}'),
            (1, 3, "call", '{"id": "d", "name": "add", "arguments": {"a": 1, "parts": [-Infinity]}}')]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.turn: r for r in toolcalls.link_tool_calls(messages, SCHEMAS).collect()}
    assert [got[t].problem for t in range(4)] == [
        "arguments.how is none of the allowed values", "arguments has an unknown \\ude00", "not JSON", "not JSON"]
    assert json.loads(got[0].json)["arguments"]["how"] == "\ud83d"


def plain_levels(calls, after):
    """Levels by trying all calls again until none can be placed any more."""
    level, placed = {}, True
    while placed:
        placed = {c: max((level[n] + 1 for n in after[c] if n in calls), default=0) for c in calls
                  if c not in level and all(n in level for n in after[c] if n in calls)}
        level.update(placed)
    return level


@pytest.mark.parametrize("together", [0, toolcalls.TOGETHER])
def test_order_equals_plain_order(spark, monkeypatch, together):
    """Made-up conversations whose calls need earlier, later, unknown and each other's calls."""
    monkeypatch.setattr(toolcalls, "TOGETHER", together)
    rng = random.Random(3)
    rows, wanted = [], {}
    for conv in range(12):
        calls = [f"c{i}" for i in range(rng.randrange(1, 9))]
        after = {c: [f"c{rng.randrange(i + 1 + (rng.random() < 0.1))}" for _ in range(rng.randrange(3)) if i] + ["gone"] * (i % 2)
                 for i, c in enumerate(calls)}
        after = {c: [n for n in own if n != c or conv == 5] for c, own in after.items()}
        rows += [(conv, i, "call", call("add", {"a": 1}, c, after[c])) for i, c in enumerate(calls)]
        level = plain_levels(calls, after)
        wanted.update({(conv, c): level.get(c) for c in calls})
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {(r.conv_id, r.call_id): r.level for r in toolcalls.link_tool_calls(messages, SCHEMAS).collect()} == wanted
    assert max(filter(None, wanted.values())) > 2


def test_long_chain_needs_no_pass_for_each_level(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(toolcalls, "stored", lambda df, label, keep=toolcalls.stored: passes.append(label) or keep(df, label))
    rows = [("chat", i, "call", call("add", {"a": i}, f"c{i}", [f"c{i - 1}"])) for i in range(1000)]
    messages = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    assert all(r.level == r.turn for r in toolcalls.link_tool_calls(messages, SCHEMAS).collect())
    assert len(passes) < 6
