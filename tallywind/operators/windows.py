"""Fixed event-time windows and per-window aggregates.

Windows are epoch-aligned and half-open. They are computed with integer
arithmetic on epoch microseconds (see :func:`tallywind.functions.timefmt.window_start`),
a single projection that stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywind.functions import timefmt


def assign_window(df: DataFrame, ts: str, size_seconds: int, offset_seconds: int = 0,
                  start_col: str = "window_start", end_col: str = "window_end") -> DataFrame:
    """Add the start and end of the window containing ``ts``."""
    if int(size_seconds) < 1:
        raise ValueError("window size must be at least one second")
    start = timefmt.window_start(ts, size_seconds, offset_seconds)
    out = df.withColumn(start_col, start)
    if end_col:
        out = out.withColumn(end_col, timefmt.window_end(start_col, size_seconds))
    return out


def count_per_key(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Occurrences per key: a hash aggregate with a map-side partial count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def top_k(df: DataFrame, k: int, order: Sequence, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a take-ordered: each task keeps its own best ``k``
    and only those reach the final merge, so the input is never sorted globally.
    """
    if int(k) < 1:
        raise ValueError("k must be at least 1")
    head = df.orderBy(*order).limit(int(k))
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a 1-based rank.

    Spark plans this as a group-limited window: rows beyond rank ``k`` are cut in a
    partial pass before the shuffle, so a large group does not move in full.
    """
    if int(k) < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= int(k)))
