"""Tool calls in chats: linked to their results, ordered, validated, as canonical JSON."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywind.llm.common import stored

KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def is_of(value: object, kind: str) -> bool:
    """Whether a JSON value has the named type; true and false are no numbers."""
    return isinstance(value, KINDS.get(kind, ())) and not (isinstance(value, bool) and kind in ("integer", "number"))


def problem(value: object, schema: Mapping, at: str = "arguments") -> str | None:
    """The first fault of a JSON value against type, enum, required, properties and items."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(is_of(value, kind) for kind in kinds):
        return f"{at} is not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is none of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at} lacks {name}"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at} has an unknown {name}"
            if name in known and (found := problem(value[name], known[name], f"{at}.{name}")):
                return found
    if isinstance(value, list) and "items" in schema:
        return next((found for i, x in enumerate(value) if (found := problem(x, schema["items"], f"{at}[{i}]"))), None)
    return None


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and characters as they are; halves of surrogate pairs are escaped."""
    return escaped(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def escaped(text: str) -> str:
    """``text`` with escapes for code points that UTF-8 cannot hold."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def parsed(text: str) -> object:
    """A JSON value; NaN and infinities, which JSON lacks, raise ValueError."""
    def refuse(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    return json.loads(text, parse_constant=refuse)


def exchange(role: str, text: str | None, linked: bool, result: str | None, schemas: Mapping[str, Mapping]) -> tuple[str, str | None]:
    """The canonical JSON of a call with its result, and what is wrong with the call; other messages as role and text."""
    plain = canonical({"role": role, "text": text})
    if role not in ("call", "tool"):
        return plain, None
    try:
        body = parsed(text or "")
    except (ValueError, RecursionError):
        return plain, "not JSON"
    if not isinstance(body, dict):
        return plain, "not an object"
    if not linked:
        return plain, "no id"
    if role == "tool":
        return plain, None
    name, arguments = body.get("name"), body.get("arguments")
    fault = problem(arguments, schemas[name]) if isinstance(name, str) and name in schemas else "unknown tool"
    return canonical({"id": body.get("id"), "name": name, "arguments": arguments, "result": result}), fault and escaped(fault)


def serialised(role: Column, text: Column, linked: Column, result: Column, schemas: Mapping[str, Mapping]) -> Column:
    @F.arrow_udf("json string, problem string")
    def lines(*columns: pa.Array) -> pa.Array:
        rows = [exchange(*values, schemas) for values in zip(*(c.to_pylist() for c in columns))]
        return pa.array([{"json": line, "problem": fault} for line, fault in rows],
                        pa.struct([("json", pa.string()), ("problem", pa.string())]))

    return lines(role, text, linked, result)


#: Needs of a conversation that one task orders in memory.
TOGETHER = 200_000
#: A call: its conversation, its id and which use of the id it is.
CALL = ["conv_id", "call_id", "use"]


def needed_calls(calls: DataFrame) -> DataFrame:
    """``CALL`` and the calls it needs as ``needed`` and ``needed_use``.

    An id that was used several times stands for its first call and for the last one before the call that needs it.
    """
    none = F.lit(None)
    wants = calls.select("conv_id", F.explode(F.array_distinct("body.after")).alias("id"), "turn", F.struct("call_id", "use").alias("by"))
    both = wants.where("id is not null").unionByName(calls.select(
        "conv_id", F.col("call_id").alias("id"), "turn", none.cast("struct<call_id:string,use:long>").alias("by")))
    same = Window.partitionBy("conv_id", "id")
    made = F.col("by").isNull().cast("long")
    earlier = F.coalesce(F.sum(made).over(same.orderBy("turn", made).rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    return both.select("conv_id", "id", "by", earlier.alias("earlier"), F.sum(made).over(same).alias("uses")).where(
        "by is not null and uses > 0").select("conv_id", "by.call_id", "by.use", F.col("id").alias("needed"), F.explode(
            F.array_distinct(F.array(F.lit(1).cast("long"), F.greatest("earlier", F.lit(1))))).alias("needed_use"))


def needs_in_order(needs: pa.Table) -> pa.Table:
    """The ``levels`` of the calls of one conversation that need others."""
    waiting, users = Counter(), defaultdict(list)
    for call_id, use, needed, needed_use in zip(*(needs.column(c).to_pylist() for c in (*CALL[1:], "needed", "needed_use"))):
        waiting[call_id, use] += 1
        users[needed, needed_use].append((call_id, use))
    ready, level = [call for call in users if call not in waiting], dict.fromkeys(waiting, 0)
    placed = []
    while ready:
        call = ready.pop()
        for user in users[call]:
            level[user] = max(level[user], level.get(call, 0) + 1)
            waiting[user] -= 1
            if not waiting[user]:
                ready.append(user)
                placed.append(user)
    return pa.table({"conv_id": needs.column("conv_id").combine_chunks()[:1].take(pa.array([0] * len(placed), pa.int64())),
                     "call_id": pa.array([c for c, _ in placed], pa.string()), "use": pa.array([u for _, u in placed], pa.int64()),
                     "level": pa.array([level[c] for c in placed], pa.int32())})


def levels(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """``CALL`` and ``level``: 0 for calls that need no other, else one more than the highest needed.

    Calls that wait for each other in a circle, or for such calls, have no level. A conversation with up to
    ``TOGETHER`` needs is ordered in one go; a larger one takes a pass over all of its needs for each level.
    """
    free = calls.join(needs, CALL, "left_anti").withColumn("level", F.lit(0))
    large = stored(needs.groupBy("conv_id").count().where(F.col("count") > TOGETHER).select("conv_id"), "call-conversations")
    shape = free.select(*CALL, "level").schema
    together = needs.join(large, "conv_id", "left_anti").groupBy("conv_id").applyInArrow(needs_in_order, shape)
    needs = needs.join(large, "conv_id")
    if large.isEmpty():
        return free.union(together)
    placed = stored(calls.join(large, "conv_id", "left_semi").join(needs, CALL, "left_anti").withColumn("level", F.lit(0)), "call-levels")
    done, level = placed, 0
    while not placed.isEmpty():
        level += 1
        open_ = needs.join(done.select("conv_id", F.col("call_id").alias("needed"), F.col("use").alias("needed_use")),
                           ["conv_id", "needed", "needed_use"], "left_anti")
        ready = needs.select(*CALL).distinct().join(open_, CALL, "left_anti")
        placed = stored(ready.join(done, CALL, "left_anti").withColumn("level", F.lit(level)), "call-levels")
        done = done.union(placed)
    return free.union(together).union(done.where("level > 0"))


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """``conv_id``, ``call_id``, ``turn``, ``level``, ``result_turn``, ``json`` and ``problem`` of every message.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. The text of role ``call`` is a JSON
    object with ``id``, ``name``, ``arguments`` and optionally ``after``, the ids of calls it needs;
    that of role ``tool`` has ``call_id`` and ``content``. A result belongs to the last call before it
    with its id, and the first result of a call is part of the call's row. Every other message has a
    row of its own, with its role and text as ``json``. Calls in the order of ``level``, then
    ``turn``, follow all they need; needs that name no call are ignored.

    ``problem`` says what is wrong: faults of the arguments, texts that are no JSON object or lack
    an id, calls that repeat an id or wait for themselves, results without a call or beyond the
    first, and calls and results without a conversation.
    """
    shape = "id string, call_id string, content string, after array<string>"
    tools = F.coalesce(F.col("role").isin("call", "tool"), F.lit(False))
    read = messages.select("conv_id", "turn", "role", "text", F.when(tools, F.from_json("text", shape)).alias("body")).withColumn(
        "call_id", F.when(F.col("role") == "call", F.col("body.id")).otherwise(F.col("body.call_id")))
    known = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    in_turn = Window.partitionBy("conv_id", "call_id").orderBy("turn", "role", "text")
    keyed = stored(read.where(known).withColumn("use", F.sum((F.col("role") == "call").cast("long")).over(
        in_turn.rowsBetween(Window.unboundedPreceding, 0))), "tool-messages")
    calls = keyed.where("role = 'call'")
    results = keyed.where("role = 'tool'").withColumn("nth", F.row_number().over(Window.partitionBy(*CALL).orderBy("turn", "text")))
    needs = stored(needed_calls(calls), "call-needs")
    first = results.where("use > 0 and nth = 1").select(*CALL, F.col("turn").alias("result_turn"), F.col("body.content").alias("result"))
    linked = calls.join(first, CALL, "left").join(levels(calls.select(*CALL), needs), CALL, "left").withColumn(
        "fault", F.when(F.col("use") > 1, "repeated id").when(F.col("level").isNull(), "waits for itself"))
    apart = results.where("use = 0 or nth > 1").withColumn(
        "fault", F.when(F.col("use") == 0, "no such call").otherwise("repeated result"))
    others = read.where(~known).withColumn("fault", F.when(tools & F.col("conv_id").isNull(), "no conversation"))
    rows = linked.unionByName(apart, allowMissingColumns=True).unionByName(others, allowMissingColumns=True)
    return rows.withColumn("line", serialised(F.col("role"), F.col("text"), F.col("call_id").isNotNull(), F.col("result"), schemas)).select(
        "conv_id", "call_id", "turn", "level", "result_turn", "line.json", F.coalesce("line.problem", "fault").alias("problem"))
