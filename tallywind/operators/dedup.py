"""First-arrival deduplication.

A topic redelivers messages, and a feed repeats lines after a reconnect, so one
logical record can land several times. The first arrival wins: per key, the row
with the least arrival order. The aggregation is a hash aggregate with a partial
(map-side) stage, so a key repeated many times is reduced inside each task before
the shuffle and a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column types whose aggregation buffers are fixed-width, so a hash aggregate applies.
_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType)


def first_arrival(df: DataFrame, key: str | Sequence[str], columns: Sequence[str],
                  order: Sequence[str] = ("received_at",),
                  deliveries_col: str | None = None) -> DataFrame:
    """One row per key holding ``columns`` of its earliest row by ``order``.

    Only the key, ``columns`` and ``order`` are read, so the shuffle carries no
    other field. ``deliveries_col``, when given, counts the rows of each key.
    Rows that tie on ``order`` must be copies of each other (as redelivered copies of
    one message are).
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in columns if c not in keys]
    types = {f.name: f.dataType for f in df.schema.fields}
    fixed = all(isinstance(types[c], _FIXED_WIDTH) for c in cols + list(order))
    if fixed and len(order) == 1 and cols:
        # one min_by per column keeps every buffer fixed-width, so Spark plans a hash
        # aggregate instead of a sort aggregate; rows that tie on the order are copies
        # of one delivery, so the columns still come from one row
        aggs = [F.min_by(c, order[0]).alias(c) for c in cols]
        if deliveries_col:
            aggs.append(F.count(F.lit(1)).alias(deliveries_col))
        return df.groupBy(*keys).agg(*aggs)
    aggs = []
    if cols:
        aggs.append(F.min_by(F.struct(*cols), F.struct(*order)).alias("_first"))
    if deliveries_col:
        aggs.append(F.count(F.lit(1)).alias(deliveries_col))
    if not aggs:
        return df.select(*keys).distinct()
    out = df.groupBy(*keys).agg(*aggs)
    select = list(keys)
    if cols:
        select.append("_first.*")
    if deliveries_col:
        select.append(deliveries_col)
    return out.select(*select)
