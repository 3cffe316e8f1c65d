"""Window arithmetic, stable shards and weighted labels."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from tallywind.functions import hashing, timefmt
from tallywind.operators.windows import assign_window

UTC = dt.timezone.utc


@pytest.mark.parametrize("minutes, seconds", [(0.5, 30), (2.05, 122), (2, 120), (1 / 60, 1)])
def test_window_seconds_from_minutes(minutes, seconds):
    assert timefmt.window_seconds_from_minutes(minutes) == seconds


def test_window_too_short_is_rejected():
    with pytest.raises(ValueError):
        timefmt.window_seconds_from_minutes(0.01)


def test_windows_are_half_open_and_epoch_aligned(spark):
    times = [dt.datetime(2024, 1, 1, 0, 0, 10, tzinfo=UTC), dt.datetime(2024, 1, 1, 0, 1, 59, 999999, tzinfo=UTC),
             dt.datetime(2024, 1, 1, 0, 2, 0, tzinfo=UTC), dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    out = assign_window(df, "t", 120).select(F.unix_micros("window_start").alias("s"),
                                             F.unix_micros("window_end").alias("e")).collect()
    base = 1704067200 * 10 ** 6
    assert [(r.s, r.e) for r in out] == [(base, base + 120 * 10 ** 6), (base, base + 120 * 10 ** 6),
                                         (base + 120 * 10 ** 6, base + 240 * 10 ** 6),
                                         (-120 * 10 ** 6, 0)]


def test_utc_text_has_six_fraction_digits(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 9, 0, 0, 5, tzinfo=UTC),)], "t timestamp")
    assert df.select(timefmt.format_utc_timestamp("t")).first()[0] == "2024-01-01 09:00:00.000005 UTC"
    assert df.select(timefmt.window_key("t")).first()[0] == "20240101T090000"


def _u32(i: int) -> int:
    return int(hashlib.md5(str(i).encode()).hexdigest()[:8], 16)


def test_shards_and_labels_match_md5(spark):
    ids = list(range(-5, 2000, 7)) + [2 ** 62]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    out = df.select("id", hashing.shard_of("id", 5).alias("s"), hashing.unit_draw("id").alias("u"),
                    hashing.weighted_label(hashing.unit_draw("id")).alias("l")).collect()
    cum = [0.1, 0.1 + 0.2, 0.1 + 0.2 + 0.3]
    labels = ["Ferrow", "Ilsabet", "Quorin", "Tavesh"]
    for r in out:
        u = _u32(r.id) / 2 ** 32
        assert r.s == _u32(r.id) % 5
        assert r.u == u
        assert r.l == next((lab for lab, c in zip(labels, cum) if u < c), labels[-1])


def test_epoch_seconds_and_window_labels(spark):
    df = spark.createDataFrame([(1704067200.5,)], "s double")
    row = df.select(timefmt.epoch_to_timestamp("s").alias("t")).select(
        F.unix_micros("t").alias("us"),
        timefmt.window_path_label("out", "t", F.col("t") + F.expr("INTERVAL 30 SECONDS"), F.lit(3)).alias("l")).first()
    assert row.us == 1704067200500000
    assert row.l == "out-00:00-00:00-3"
