"""Audit and compaction of a small, made-up window archive."""

from __future__ import annotations

import datetime as dt

from tallywind.plans import archive

UTC = dt.timezone.utc
AT = dt.datetime(2025, 3, 8, 9, 0, 1, tzinfo=UTC)


def record(vote, number="1", at="2025-03-08 09:00:01.000000 UTC"):
    return f'{{"Date":"d","Number":"{number}","Vote":{vote},"DataflowTimestamp":"{at}","WindowStart":"w","k":null}}'


def test_audit(spark):
    votes = ['"A"', '"A"', '["B", "b c"]', '{"x": 0.50, "y": [1e3, "1.0 "]}', '"lost"', "null"]
    sent = [(i, AT, AT, f'{{"Date": "d", "Number": {"1.50" if i == 2 else 1}, "Vote": {v}}}'.encode()) for i, v in enumerate(votes)]
    messages = spark.createDataFrame(sent + sent[:1], "message_id long, event_time timestamp, received_at timestamp, value binary")
    lines = [record('"A"'), record('"A"'), record('"A"'), record("\"[\\\"B\\\",\\\"b c\\\"]\"", "1.50"),
             record('"{\\"x\\":0.50,\\"y\\":[1e3,\\"1.0 \\"]}"'), record('"cut"')[:-9]]
    rows = [(f"a/20250308T090000/{i}", 1, v) for i, v in enumerate(lines)] + [("a/20250308T090030/0", 1, record('"late"'))]
    got = archive.window_archive_audit(messages, spark.createDataFrame(rows, "file_path string, line_no long, value string"))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [(0, 1, 0, 1), (5, 5, 1, 1)]


def test_compaction_keeps_every_record_and_can_run_again(spark, scratch_dir):
    rows = [(f"a/20250308T09{m:02}00/f", n, record(f'"v{n} "')) for m in (0, 30) for n in range(20)]
    rows += [("a/20250308T100000/f", 1, record('"x"')), ("a/20250308T100000/f", 2, "{cut"), ("b/20250308T100000/f", 1, record('"x"'))]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, value string")
    first = archive.window_archive_compaction(lines, scratch_dir, records_per_file=15)
    assert first.count() == len(rows) - 1 and first.where("hour_key = '20250308T10'").count() == 2
    assert len([f for f in first.inputFiles() if "T09" in f]) in (2, 3)
    again = archive.window_archive_compaction(lines, scratch_dir)
    assert len([f for f in again.inputFiles() if "T09" in f]) == 1
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    assert first.first().extra == {"k": None}
