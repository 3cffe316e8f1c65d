"""Log-bucket quantiles stay within 1 % of the exact quantile."""

from __future__ import annotations

import math
import random

from tallywind.operators.quantiles import log_bucket_quantiles


def test_quantiles_within_relative_error(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(3):
        for _ in range(2000):
            x = rnd.lognormvariate(0, 1) if rnd.random() < 0.97 else rnd.uniform(600, 40000)
            rows.append((g, x))
    rows += [(0, 0.0), (1, -3.0)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: r for r in log_bucket_quantiles(df, ["g"], "x", {"p50": 0.5, "p95": 0.95, "p99": 0.99}).collect()}
    for g in range(3):
        xs = sorted(x for gg, x in rows if gg == g)
        assert got[g].n == len(xs)
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            exact = xs[max(1, math.ceil(q * len(xs))) - 1]
            assert abs(getattr(got[g], name) - exact) <= 0.01 * abs(exact) + 1e-9
