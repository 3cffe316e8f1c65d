"""Timestamp rendering and fixed (tumbling) windows.

Instants are rendered on the UTC clock; the session is pinned to UTC by every
job (see :mod:`tallywind.session`). Windows are epoch-aligned and half-open,
``[start, end)``: a time exactly on a boundary starts the later window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display formats: UTC instant with six fraction digits, and the folder key of a window.
UTC_MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS 'UTC'"
WINDOW_KEY_FORMAT = "yyyyMMdd'T'HHmmss"
LOCAL_SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
LOCAL_MILLIS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_utc_timestamp(ts: Column | str) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss.ffffff UTC``."""
    return F.date_format(_col(ts), UTC_MICROS_FORMAT)


def format_local_datetime(ts: Column | str, millis: bool = False) -> Column:
    """Render wall-clock time in whole seconds, or truncated to milliseconds."""
    return F.date_format(_col(ts), LOCAL_MILLIS_FORMAT if millis else LOCAL_SECONDS_FORMAT)


def window_key(start: Column | str) -> Column:
    """Sortable, path-safe window identifier: the start as ``yyyyMMdd'T'HHmmss``."""
    return F.date_format(_col(start), WINDOW_KEY_FORMAT)


def window_path_label(prefix: str, start: Column | str, end: Column | str,
                      shard: Column | str | None = None) -> Column:
    """``prefix-HH:MM-HH:MM`` (plus ``-shard``): a human label, not a unique key."""
    parts = [F.lit(prefix), F.date_format(_col(start), "HH:mm"), F.date_format(_col(end), "HH:mm")]
    if shard is not None:
        parts.append(_col(shard).cast("string"))
    return F.concat_ws("-", *parts)


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Fractional epoch seconds to a UTC instant, kept to the microsecond."""
    return F.timestamp_micros(F.round(_col(seconds).cast("double") * MICROS_PER_SECOND).cast("long"))


def window_seconds_from_minutes(window_size_minutes: float) -> int:
    """Window length in whole seconds for a size in fractional minutes (2.05 -> 122).

    Raises ``ValueError`` before any data is read when the length is under one second.
    """
    seconds = int(math.floor(float(window_size_minutes) * 60))
    if seconds < 1:
        raise ValueError(f"window of {window_size_minutes} minutes is shorter than one second")
    return seconds


def window_start(ts: Column | str, size_seconds: int, offset_seconds: int = 0) -> Column:
    """Start of the epoch-aligned window of ``size_seconds`` containing ``ts``.

    Integer arithmetic on epoch microseconds: the greatest ``offset + k * size`` at or
    before the instant, so the result is exact for any size, unlike a fractional
    division.
    """
    size = int(size_seconds) * MICROS_PER_SECOND
    offset = int(offset_seconds) * MICROS_PER_SECOND
    micros = F.unix_micros(_col(ts))
    shifted = micros - F.lit(offset)
    start = shifted - F.pmod(shifted, F.lit(size)) + F.lit(offset)
    return F.timestamp_micros(start)


def window_end(start: Column | str, size_seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(start)) + F.lit(int(size_seconds) * MICROS_PER_SECOND))


def hour_start(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    return F.date_trunc("hour", _col(ts))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("double") / MICROS_PER_SECOND
