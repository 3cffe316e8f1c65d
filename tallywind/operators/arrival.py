"""Messages in arrival order: first arrivals and their lateness.

A windowed job reading a topic in arrival order ``(received_at, message_id)`` counts
a message once, at its first arrival, unless that arrival is late: its window end is
at or before ``M - D``, with ``M`` the greatest event time of every row (any message,
redeliveries included) that arrived strictly before it. :func:`first_arrivals_with_lateness`
computes this for a whole topic in two shuffles: a range partitioning for the prefix
maximum (see :mod:`tallywind.operators.watermark`) and a hash aggregation by message id
that keeps each message's first arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.operators.dedup import first_arrival
from tallywind.operators.watermark import mark_late, prior_max
from tallywind.operators.windows import assign_window

ARRIVAL_ORDER = ("received_at", "message_id")


def first_arrivals_with_lateness(rows: DataFrame, size_seconds: int, delay_seconds: float = 0.0,
                                 columns: Sequence[str] = ("value",),
                                 initial_us: int | None = None) -> DataFrame:
    """One row per message: its first arrival with window bounds, watermark and late flag.

    Output columns: ``message_id, event_time, received_at, *columns, window_start,
    window_end, prior_max, watermark, late``. ``initial_us`` seeds the running maximum
    with the greatest event time (epoch microseconds) seen before these rows, for streams.
    """
    extra = [c for c in columns if c not in ("message_id", "event_time", "received_at")]
    base = rows.select("message_id", "event_time", "received_at", *extra)
    with_prior = prior_max(base, ARRIVAL_ORDER, "event_time", "prior_max", initial_us=initial_us)
    firsts = first_arrival(with_prior, "message_id",
                           ["event_time", "received_at", *extra, "prior_max"],
                           order=("received_at",))
    windowed = assign_window(firsts, "event_time", size_seconds)
    return mark_late(windowed, "window_end", "prior_max", delay_seconds, "late", "watermark")


def on_time_first_arrivals(rows: DataFrame, size_seconds: int, delay_seconds: float = 0.0,
                           columns: Sequence[str] = ("value",)) -> DataFrame:
    """First arrivals a windowed job counts: those not dropped as late."""
    return (first_arrivals_with_lateness(rows, size_seconds, delay_seconds, columns)
            .where(~F.col("late")).drop("late", "prior_max", "watermark"))


def late_arrivals(rows: DataFrame, size_seconds: int, delay_seconds: float = 0.0) -> DataFrame:
    """Audit of the first arrivals a windowed job drops, with their lateness in seconds."""
    marked = first_arrivals_with_lateness(rows, size_seconds, delay_seconds, columns=())
    late = marked.where(F.col("late"))
    lateness = (F.unix_micros("watermark") - F.unix_micros("event_time")).cast("double") / 1e6
    return late.select("message_id", "event_time", "received_at", "window_end", "watermark",
                       lateness.alias("lateness_seconds"))
