"""Relative-error quantiles from log-spaced histograms.

Rank-error sketches can miss by far in value where a distribution has a long tail
(a few messages hours late among thousands delivered within a second). A value
``x > 0`` is instead put in bucket ``ceil(log(x) / log(gamma))``; every value of a
bucket lies within a factor ``gamma`` of the others, so reporting
``2 * gamma**i / (gamma + 1)`` misses any member by at most ``(gamma - 1) / (gamma + 1)``.

The histogram is an ordinary aggregation by (group, bucket): partial counts in every
task, then a shuffle of at most one row per bucket per task. The number of buckets
per group is bounded by ``log(max / min) / log(gamma)`` whatever the data volume,
so the cumulative scan that locates each quantile runs over a small table.
Zero and negative values get their own buckets (exact zero, mirrored negatives).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bucket ratio: 1.02 gives at most 1 % relative error per reported quantile.
DEFAULT_GAMMA = 1.02
# Values below this magnitude count as zero (one microsecond, for latencies in seconds).
MIN_MAGNITUDE = 1e-6


def log_bucket_quantiles(df: DataFrame, group: Sequence[str], value: str,
                         quantiles: dict[str, float], gamma: float = DEFAULT_GAMMA,
                         count_col: str = "n") -> DataFrame:
    """Per group: the row count and, for each named quantile q, an estimate of the
    smallest value with at least a fraction q of the group's values at or below it."""
    group = list(group)
    lg = math.log(gamma)
    v = F.col(value).cast("double")
    mag = F.abs(v)
    idx = F.ceil(F.log(F.greatest(mag, F.lit(MIN_MAGNITUDE))) / F.lit(lg)).cast("long")
    # signed ordinal: negatives mirrored below zero, zero in the middle
    key = (F.when(mag < MIN_MAGNITUDE, F.lit(0))
           .when(v > 0, F.lit(1))
           .otherwise(F.lit(-1)))
    bucketed = df.select(*group, key.alias("_sign"), idx.alias("_idx"))
    hist = bucketed.groupBy(*group, "_sign", "_idx").agg(F.count(F.lit(1)).alias("_c"))
    order_key = F.col("_sign") * F.lit(1 << 40) + F.when(F.col("_sign") < 0, -F.col("_idx")).otherwise(
        F.when(F.col("_sign") > 0, F.col("_idx")).otherwise(F.lit(0)))
    w_cum = Window.partitionBy(*group).orderBy(order_key).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*group)
    cum = hist.select(*group, "_sign", "_idx", "_c",
                      F.sum("_c").over(w_cum).alias("_cum"),
                      F.sum("_c").over(w_all).alias("_n"))
    rep = (F.lit(2.0) * F.pow(F.lit(gamma), F.col("_idx")) / F.lit(gamma + 1.0))
    rep = F.when(F.col("_sign") == 0, F.lit(0.0)).otherwise(F.col("_sign").cast("double") * rep)
    scored = cum.select(*group, "_cum", "_n", order_key.alias("_ok"), rep.alias("_rep"))
    # each quantile: the representative of the first bucket whose cumulative count
    # reaches its rank (min_by skips the buckets before it, whose ordering is NULL)
    aggs = [F.first("_n").alias(count_col)]
    for name, q in quantiles.items():
        rank = F.greatest(F.ceil(F.col("_n") * F.lit(float(q))), F.lit(1))
        reached = F.when(F.col("_cum") >= rank, F.col("_ok"))
        aggs.append(F.min_by("_rep", reached).alias(name))
    return scored.groupBy(*group).agg(*aggs)
