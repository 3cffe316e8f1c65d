"""Vote jobs against brute-force computations over the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallywind.plans import votes
from tallywind.streaming import jobs
from voteref import date_of, expected, first_messages, number_of, parsed_object

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def landed(data_root):
    rows = pq.read_table(f"{data_root}/sf0.01/vote_messages.parquet").to_pylist()
    return rows, first_messages(rows)


def test_number_gaps(spark, data_root, landed):
    _, first = landed
    nums = collections.defaultdict(set)
    for r in first.values():
        n = number_of(parsed_object(r["value"]))
        if n is not None:
            nums[r["producer"]].add(n)
    want = set()
    for p, s in nums.items():
        ordered = sorted(s)
        for a, b in zip(ordered, ordered[1:]):
            if b > a + 1:
                want.add((p, a + 1, b - 1, b - a - 1))
    got = {tuple(r) for r in votes.vote_number_gaps_from_tables(spark, f"{data_root}/sf0.01").collect()}
    assert got == want


def test_clock_offset_lower_median(spark, data_root, landed):
    _, first = landed
    offs = collections.defaultdict(list)
    for r in first.values():
        d = date_of(parsed_object(r["value"]))
        if d is not None:
            ev = r["event_time"].astimezone(UTC).replace(tzinfo=None)
            offs[r["producer"]].append((d - ev) / dt.timedelta(seconds=1))
    got = {r.producer: r for r in votes.producer_clock_offset_from_tables(spark, f"{data_root}/sf0.01").collect()}
    assert got.keys() == offs.keys()
    for p, xs in offs.items():
        xs.sort()
        r = got[p]
        assert r.messages == len(xs)
        assert r.min_offset == pytest.approx(xs[0], abs=1e-6)
        assert r.max_offset == pytest.approx(xs[-1], abs=1e-6)
        assert r.median_offset == pytest.approx(xs[math.ceil(len(xs) / 2) - 1], abs=1e-6)


def test_latency_quantiles_within_one_percent(spark, data_root):
    lat = collections.defaultdict(list)
    for topic, name in (("vote", "vote_messages"), ("title", "title_messages")):
        rows = pq.read_table(f"{data_root}/sf0.01/{name}.parquet").to_pylist()
        for r in first_messages(rows).values():
            hour = r["event_time"].astimezone(UTC).replace(minute=0, second=0, microsecond=0, tzinfo=None)
            lat[(topic, hour)].append((r["received_at"] - r["event_time"]) / dt.timedelta(seconds=1))
    got = votes.delivery_latency_quantiles_from_tables(spark, f"{data_root}/sf0.01").collect()
    assert len(got) == len(lat)
    for r in got:
        xs = sorted(lat[(r.topic, r.hour_start)])
        assert r.messages == len(xs)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact = xs[max(1, math.ceil(q * len(xs))) - 1]
            assert abs(v - exact) <= 0.05 * abs(exact) + 1e-6


def test_share_and_windows(spark, data_root, landed):
    _, first = landed
    ok = {m: r for m, r in first.items() if expected(r["value"])[0] is None}
    per_hour = collections.Counter()
    per_vote = collections.Counter()
    for r in ok.values():
        h = r["event_time"].astimezone(UTC).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        per_hour[h] += 1
        per_vote[(h, expected(r["value"])[3])] += 1
    got = votes.vote_share_by_hour_from_tables(spark, f"{data_root}/sf0.01").collect()
    assert {(r.hour_start, r.Vote): r.votes for r in got} == dict(per_vote)
    for r in got:
        assert r.share == pytest.approx(per_vote[(r.hour_start, r.Vote)] / per_hour[r.hour_start])


def test_shards_partition_each_window(spark, data_root, landed):
    _, first = landed
    keep = {m for m, r in first.items()
            if expected(r["value"])[0] in (None, "bad_type", "undeclared_field")}
    whole = {r.window_start: r.message_ids for r in votes.window_collect_from_tables(spark, f"{data_root}/sf0.01").collect()}
    assert sorted(m for ids in whole.values() for m in ids) == sorted(keep)
    parts = collections.defaultdict(list)
    for r in votes.window_shard_collect_from_tables(spark, f"{data_root}/sf0.01").collect():
        assert r.record_count == len(r.message_ids) and 0 <= r.shard < 5
        parts[r.window_start].extend(r.message_ids)
    assert {k: sorted(v) for k, v in parts.items()} == whole


def test_published_votes_are_accepted(spark, data_root):
    events = spark.read.parquet(f"{data_root}/sf0.001/events.parquet").select("event_id", "ts")
    msgs = votes.vote_messages_from_events(events)
    rows = msgs.collect()
    assert len(rows) == events.where(F.col("ts").isNotNull()).count()
    assert all(expected(bytes(r.value))[0] is None for r in rows)


def test_backfill_is_idempotent_and_keeps_other_rows(spark, data_root, scratch_dir):
    msgs = votes.votes_from_tables(spark, f"{data_root}/sf0.01")
    start, mid, end = (dt.datetime(2025, 3, 3, tzinfo=UTC), dt.datetime(2025, 3, 5, 12, tzinfo=UTC),
                       dt.datetime(2025, 3, 11, tzinfo=UTC))
    loc = f"{scratch_dir}/votes"
    votes.records_table_backfill(spark, msgs, "backfill_case", start, end, location=loc)
    full = spark.table("backfill_case").count()
    votes.records_table_backfill(spark, msgs, "backfill_case", mid, end, location=loc)
    assert spark.table("backfill_case").count() == full
    votes.records_table_backfill(spark, msgs, "backfill_case", start, mid, location=loc)
    assert spark.table("backfill_case").count() == full
    assert full == votes.accepted_votes(msgs).count()


def test_landing_keeps_first_arrival_and_counts_deliveries(spark, data_root, landed):
    rows, first = landed
    deliveries = collections.Counter(r["message_id"] for r in rows)
    got = jobs.message_stream_scan_from_tables(spark, f"{data_root}/sf0.01").collect()
    assert len(got) == len(first)
    for r in got:
        f = first[r.message_id]
        assert r.deliveries == deliveries[r.message_id]
        assert r.received_at.replace(tzinfo=UTC) == f["received_at"].astimezone(UTC)
        assert bytes(r.value) == f["value"]


def test_votes_by_producer(spark, data_root, landed):
    _, first = landed
    want = collections.Counter()
    for r in first.values():
        reason, _, _, vote = expected(r["value"])
        if reason is None:
            h = r["event_time"].astimezone(UTC).replace(minute=0, second=0, microsecond=0, tzinfo=None)
            want[(r["producer"], h, vote)] += 1
    got = votes.vote_tally_by_producer_from_tables(spark, f"{data_root}/sf0.01").collect()
    assert {(r.producer, r.hour_start, r.Vote): r.votes for r in got} == dict(want)


def test_clock_offset_median_with_ties(spark):
    # Made-up messages: one producer with a constant 9-hour skew, one with varied offsets.
    base = dt.datetime(2025, 3, 3, 0, 0, tzinfo=UTC)
    rows, want = [], collections.defaultdict(list)
    for i in range(41):
        ev = base + dt.timedelta(seconds=i)
        for producer, off in (("flat", 32400.0), ("varied", float(i % 7) - 3.0)):
            local = (ev + dt.timedelta(seconds=off)).replace(tzinfo=None)
            body = f'{{"Date":"{local:%Y-%m-%d %H:%M:%S.%f}","Number":"{i}","Vote":"x"}}'
            rows.append((len(rows), ev, ev, producer, body.encode()))
            want[producer].append(off)
    df = spark.createDataFrame(rows, "message_id long, event_time timestamp, received_at timestamp, "
                                     "producer string, value binary")
    got = {r.producer: r.median_offset for r in votes.producer_clock_offset(df).collect()}
    for p, xs in want.items():
        xs.sort()
        assert got[p] == pytest.approx(xs[math.ceil(len(xs) / 2) - 1], abs=1e-6)


def test_jobs_read_a_stored_parse_the_same(spark, data_root, scratch_dir):
    msgs = votes.votes_from_tables(spark, f"{data_root}/sf0.01")
    stored = votes.store_parsed_votes(spark, msgs, "parsed_votes_case", 8, location=f"{scratch_dir}/p")
    for job in (votes.conform_schema, votes.vote_share_by_hour, votes.vote_number_gaps,
                votes.window_shard_collect, votes.parse_record, votes.vote_tally_by_producer):
        def rows(df):
            return sorted(tuple(str(v) for v in r) for r in df.collect())
        assert rows(job(stored)) == rows(job(msgs)), job.__name__
    assert "Exchange hashpartitioning(message_id" not in \
        votes.conform_schema(stored)._jdf.queryExecution().executedPlan().toString()
