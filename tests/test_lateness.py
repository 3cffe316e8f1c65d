"""Arrival-order lateness, checked against a sequential scan."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest


def sequential_late(path: str, window_us: int, delay_us: int = 0) -> dict:
    t = pq.read_table(path, columns=["message_id", "event_time", "received_at"])
    ts = pa.timestamp("us", tz="UTC")
    r = pc.cast(pc.cast(t["received_at"], ts), pa.int64()).to_pylist()
    e = pc.cast(pc.cast(t["event_time"], ts), pa.int64()).to_pylist()
    rows = sorted(zip(r, t["message_id"].to_pylist(), e))
    late, seen, m, i = {}, set(), None, 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][:2] == rows[i][:2]:
            j += 1
        for _, mid, ev in rows[i:j]:
            if mid not in seen:
                seen.add(mid)
                end = (ev // window_us) * window_us + window_us
                if m is not None and end <= m - delay_us:
                    late[mid] = (m - delay_us - ev) / 1e6
        for _, _, ev in rows[i:j]:
            m = ev if m is None else max(m, ev)
        i = j
    return late


def test_burst_at_one_instant_is_split_across_slices(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from tallywind.operators.watermark import prior_max
    # Made-up arrivals: 4,000 messages landing at the same instant, plus a few others.
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, t + dt.timedelta(seconds=i % 50), t) for i in range(4000)]
    rows += [(10_000 + i, t + dt.timedelta(seconds=-i), t + dt.timedelta(seconds=1)) for i in range(10)]
    df = spark.createDataFrame(rows, "message_id long, event_time timestamp, received_at timestamp")
    out = prior_max(df, ["received_at", "message_id"], slices=8)
    got = {r.message_id: r.p for r in out.select("message_id", F.unix_micros("prior_max").alias("p")).collect()}
    running, want = None, {}
    for mid, ev, rec in sorted(rows, key=lambda r: (r[2], r[0])):
        want[mid] = running
        e = int(ev.timestamp() * 1_000_000)
        running = e if running is None else max(running, e)
    assert got == want
    sizes = out.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 0.5 * len(rows)


@pytest.mark.parametrize("seed, slices", [(1, 3), (2, 8), (3, 16), (4, 1)])
def test_prior_max_on_random_arrivals(spark, seed, slices):
    import datetime as dt
    import random
    from pyspark.sql import functions as F
    from tallywind.operators.watermark import prior_max
    # Made-up arrivals: few distinct arrival instants, so many share one, and
    # event times that jump back and forth.
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(600):
        rec = base + dt.timedelta(seconds=rnd.choice([0, 1, 1, 1, 2, 50, 51]))
        ev = base + dt.timedelta(seconds=rnd.randint(-3600, 3600), microseconds=rnd.randint(0, 999999))
        rows.append((i, ev, rec))
    df = spark.createDataFrame(rows, "message_id long, event_time timestamp, received_at timestamp")
    got = {r.message_id: r.p for r in prior_max(df, ["received_at", "message_id"], slices=slices)
           .select("message_id", F.unix_micros("prior_max").alias("p")).collect()}
    running, want = None, {}
    for mid, ev, rec in sorted(rows, key=lambda r: (r[2], r[0])):
        want[mid] = running
        e = int(ev.timestamp() * 1_000_000)
        running = e if running is None else max(running, e)
    assert got == want


def test_running_maximum_over_two_thousand_slices(spark):
    from tallywind.operators.watermark import prior_max

    rows = [(i * 37 % 5000, i * 7919 % 100_003) for i in range(5000)]
    df = spark.createDataFrame(rows, "n long, t long").selectExpr("n", "timestamp_seconds(t) event_time")
    got = {r.n: r.m for r in prior_max(df, ["n"], slices=2000).selectExpr("n", "unix_seconds(prior_max) m").collect()}
    best = None
    for n, t in sorted(rows):
        assert got[n] == best
        best = t if best is None else max(best, t)
