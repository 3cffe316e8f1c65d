"""Stable hashing of message ids for write shards and weighted labels.

Random keys would change on a task retry, so every draw is a hash of the id:
the first eight hex digits of the lowercase MD5 of the id's decimal text, read
as an unsigned 32-bit integer. Any engine with MD5 reproduces the same value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default candidate labels and their draw weights, in order.
DEFAULT_LABELS = ("Ferrow", "Ilsabet", "Quorin", "Tavesh")
DEFAULT_WEIGHTS = (0.1, 0.2, 0.3, 0.4)

TWO_POW_32 = float(2 ** 32)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_u32(key: Column | str) -> Column:
    """Unsigned 32-bit integer from the first 8 hex digits of md5(decimal text of key)."""
    head = F.substring(F.md5(_col(key).cast("string")), 1, 8)
    return F.conv(head, 16, 10).cast("long")


def shard_of(key: Column | str, num_shards: int) -> Column:
    """Write shard in ``[0, num_shards)``; a redelivered message lands on the same shard."""
    if int(num_shards) < 1:
        raise ValueError("num_shards must be at least 1")
    return F.pmod(md5_u32(key), F.lit(int(num_shards))).cast("int")


def unit_draw(key: Column | str) -> Column:
    """A reproducible draw in ``[0, 1)``: the 32-bit hash divided by 2**32."""
    return md5_u32(key).cast("double") / F.lit(TWO_POW_32)


def weighted_label(u: Column | str, labels: Sequence[str] = DEFAULT_LABELS,
                   weights: Sequence[float] = DEFAULT_WEIGHTS) -> Column:
    """First label whose running weight sum is strictly above ``u``, else the last label."""
    labels = list(labels)
    weights = [float(w) for w in weights]
    if not labels or len(labels) != len(weights):
        raise ValueError("labels and weights must be non-empty and of equal length")
    u = _col(u)
    running = 0.0
    expr = None
    for label, weight in zip(labels[:-1], weights[:-1]):
        running += weight
        cond = u < F.lit(running)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(labels[-1])
    return expr.otherwise(F.lit(labels[-1]))
