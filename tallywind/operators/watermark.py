"""Arrival-order watermarks.

A windowed job that reads a topic in arrival order drops a message as late when
its window has already closed: when the window end is at or before ``M - D``, where
``M`` is the greatest event time among all rows that arrived strictly before it
and ``D`` is the allowed delay. Deciding this needs, for every row, the running
maximum of event time over the arrival order - a prefix maximum.

A window function ordered over the whole input would put every row in one task.
Instead the prefix is computed in parallel over ordered slices of the arrival order:

1. the rows are range-partitioned by the order keys, and each partition is a slice. They are
   written with their slice to the shared work folder, so every later read agrees on it, also
   after an executor was lost;
2. each slice reports its maximum; the exclusive prefix over those ``n`` slice maxima is
   a table of ``n`` rows, broadcast back (its size is fixed by ``n``);
3. within each slice a window ordered by arrival gives the running maximum over the
   rows before each row; the slice's prefix is then merged in.

``n`` defaults to ``spark.sql.shuffle.partitions``, the cluster's sizing of shuffle
partitions, so each slice is one shuffle partition's worth of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallywind.functions import timefmt
from tallywind.session import work_path

_SLICE = "_slice"
_EV = "_ev_us"


def _ordinal(df: DataFrame, col: str) -> F.Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp"))
    return F.col(col).cast("long")


def prior_max(df: DataFrame, order: Sequence[str], event_col: str = "event_time",
              out_col: str = "prior_max", initial_us: int | None = None,
              slices: int | None = None) -> DataFrame:
    """Add ``out_col``: the greatest ``event_col`` among rows earlier in ``order``.

    ``order`` columns are timestamps or integers. Rows with equal order keys are
    copies of one delivery and may count one another as earlier; that never changes
    whether a message is late, because a copy carries the message's own event time.
    ``initial_us`` is an optional event time (epoch microseconds) every row treats as
    already arrived - the maximum carried across micro-batches of a stream. Rows with
    no earlier row get NULL.
    """
    spark = df.sparkSession
    if slices is None:
        slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = max(1, int(slices))
    order = list(order)
    names = [f"_o{i}" for i in range(len(order))]
    base_cols = df.columns
    keyed = df.select(*base_cols, *[_ordinal(df, c).alias(n) for c, n in zip(order, names)],
                      F.unix_micros(F.col(event_col).cast("timestamp")).alias(_EV))
    path = work_path(spark, "arrival-slices")
    (keyed.repartitionByRange(slices, *names).withColumn(_SLICE, F.spark_partition_id())
     .write.parquet(path))
    sliced = spark.read.parquet(path)

    slice_max = sliced.groupBy(_SLICE).agg(F.max(_EV).alias("_slice_max"))
    prefix = slice_max.select(
        _SLICE,
        F.max("_slice_max").over(
            Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))

    within = Window.partitionBy(_SLICE).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.max(_EV).over(within))

    joined = local.join(F.broadcast(prefix), _SLICE, "left")
    candidates = [F.col("_local"), F.col("_before")]
    if initial_us is not None:
        candidates.append(F.lit(int(initial_us)))
    return joined.select(*base_cols, F.timestamp_micros(F.greatest(*candidates)).alias(out_col))


def mark_late(df: DataFrame, window_end_col: str, prior_col: str = "prior_max",
              delay_seconds: float = 0.0, late_col: str = "late",
              watermark_col: str | None = None) -> DataFrame:
    """Flag rows whose window end is at or before ``prior - delay``."""
    delay_us = int(round(float(delay_seconds) * timefmt.MICROS_PER_SECOND))
    wm = F.timestamp_micros(F.unix_micros(F.col(prior_col)) - F.lit(delay_us))
    out = df.withColumn(late_col, F.coalesce(F.col(window_end_col) <= wm, F.lit(False)))
    if watermark_col:
        out = out.withColumn(watermark_col, wm)
    return out
