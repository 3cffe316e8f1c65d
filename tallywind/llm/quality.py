"""Quality rules: base limits, then robust multivariate outliers.

Every document becomes a vector of transformed text statistics. Per language and source
the minimum-covariance-determinant estimate describes the bulk of the documents: from two
starts, concentration steps refit mean and covariance on the three quarters of the documents
that lie nearest, until the determinant of the covariance stops falling; the start that ends with the
smaller one counts. A document whose Mahalanobis distance from its group's estimate is beyond the
cutoff is rejected. All of it runs as Spark SQL expressions over all documents; only the narrow
vectors are read again in each step.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.llm.common import stored, table, unused_name
from tallywind.llm.statistics import text_statistics

#: Share of a group's documents that each concentration step fits.
CORE = 0.75
#: What the covariance of a normal sample's nearest 75 % is too small by, in four dimensions:
#: 0.75 / P(chi2 with 6 degrees <= 5.385), 5.385 being the 0.75 quantile with 4 degrees.
CONSISTENCY = 1.487
#: Squared distance that one in a million normal vectors of four dimensions exceeds.
CUTOFF = 33.4
#: Standard deviation added to the estimated one, by dimension of :func:`vector`. It lies at or below what
#: groups of ordinary prose show and matters where all documents of a group are alike.
FLOORS = (0.01, 0.005, 0.01, 0.028)
#: Weight, in documents, of the language's estimate in that of each of its sources.
PRIOR = 50
#: A step counts as progress if the logarithm of a group's determinant falls by this much.
PROGRESS = 0.02
#: The rows of a group are dealt over this many keys, each with a copy of the group's small estimate.
SALTS = 32


def base_failed(stats: Column) -> Column:
    """Fewer than 50 words, or over half of the words in repeated windows."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def vector(stats: Column) -> list[Column]:
    """Logarithm of the mean word length; square root of the share of marks among all characters (which
    evens out the variance of small rates); logarithms of the numbers of words and of different words.

    The last two hang together: how many words a text of a given length repeats shows in their covariance.
    """
    words, chars = (F.greatest(stats[c], F.lit(1)) for c in ("n_words", "word_chars"))
    return [F.log(chars / words), F.sqrt(stats["n_marks"] / chars), F.log(words),
            F.log(F.greatest(stats["n_distinct"], F.lit(1)))]


N = len(FLOORS)
PAIRS = list(combinations_with_replacement(range(N), 2))
X = [f"x{i}" for i in range(N)]
SUMS = ["n", *(f"s{i}" for i in range(N)), *(f"s{i}{j}" for i, j in PAIRS)]


def medians(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """A first estimate from medians, and spreads from the quartiles, without correlation."""
    cuts = rows.groupBy(*groups).agg(*(F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(x) for x in X))
    spread = {i: F.pow((F.col(X[i])[2] - F.col(X[i])[0]) / 1.349, F.lit(2)) for i in range(N)}
    return triangular(cuts.select(*groups, *(F.col(X[i])[1].alias(f"m{i}") for i in range(N)), *(
        (spread[i] if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in PAIRS)), groups)


def fitted(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Mean and covariance of the rows of each group, with the language's as ``PRIOR`` further documents."""
    own = stored(rows.groupBy(*groups).agg(
        F.count(F.lit(1)).cast("double").alias("n"), *(F.sum(X[i]).alias(f"s{i}") for i in range(N)),
        *(F.sum(F.col(X[i]) * F.col(X[j])).alias(f"s{i}{j}") for i, j in PAIRS)), "quality-moments")
    wide = [g for g in groups if g != groups[1]]
    wider = own.groupBy(*wide).agg(*(F.sum(s).alias(f"w_{s}") for s in SUMS))
    both = own.join(wider, wide).select(*groups, *(
        (F.col(s) + PRIOR * F.col(f"w_{s}") / F.col("w_n")).alias(s) for s in SUMS))
    mean = {i: F.col(f"s{i}") / F.col("n") for i in range(N)}
    return triangular(both.select(*groups, *(mean[i].alias(f"m{i}") for i in range(N)), *(
        (CONSISTENCY * (F.col(f"s{i}{j}") / F.col("n") - mean[i] * mean[j])).alias(f"c{i}{j}")
        for i, j in PAIRS)), groups)


def triangular(moments: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Means m, the Cholesky factor l of the covariances c, whose diagonal gets the floors, and the
    logarithm ``size`` of the determinant."""
    out = moments.withColumns({f"c{i}{i}": F.col(f"c{i}{i}") + FLOORS[i] ** 2 for i in range(N)})
    for j in range(N):
        left = {i: sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0)) for i in range(j, N)}
        out = out.withColumn(f"l{j}{j}", F.sqrt(F.greatest(F.col(f"c{j}{j}") - left[j], F.lit(FLOORS[j] ** 2))))
        out = out.withColumns({f"l{i}{j}": (F.col(f"c{j}{i}") - left[i]) / F.col(f"l{j}{j}") for i in range(j + 1, N)})
    size = sum((2 * F.log(f"l{j}{j}") for j in range(N)), F.lit(0.0))
    return out.select(*groups, *(f"m{i}" for i in range(N)), *(f"l{j}{i}" for i, j in PAIRS), size.alias("size"))


def with_distance(rows: DataFrame, estimate: DataFrame, groups: Sequence[str], salt: str) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance ``d2`` from their group's estimate."""
    copies = estimate.drop("size").withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    out = rows.join(copies, [*groups, salt], "left")
    for i in range(N):
        known = sum((F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"z{i}", (F.col(X[i]) - F.col(f"m{i}") - known) / F.col(f"l{i}{i}"))
    return out.select(*rows.columns, sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(N)), F.lit(0.0)).alias("d2"))


def concentrated(rows: DataFrame, estimate: DataFrame, groups: Sequence[str], salt: str) -> DataFrame:
    """The estimate from the ``CORE`` share of each group that lies nearest to the last one."""
    scored = with_distance(rows, estimate, groups, salt)
    cut = stored(scored.groupBy(*groups).agg(F.percentile_approx("d2", CORE, 1000).alias("cut")), "quality-cut")
    copies = cut.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return fitted(scored.join(copies, [*groups, salt]).where("d2 <= cut"), groups)


def least_determinant(rows: DataFrame, groups: Sequence[str], salt: str) -> DataFrame:
    """The estimate of each group. ``rows`` has the ``groups``, ``salt`` and the vector."""
    start = "start_"
    both = rows.withColumn(start, F.explode(F.array(F.lit(0), F.lit(1))))
    keys = [*groups, start]
    first = medians(rows, groups).withColumn(start, F.lit(0)).unionByName(fitted(rows, groups).withColumn(start, F.lit(1)))
    best = stored(first.withColumn("size", F.lit(float("inf"))), "quality-estimate")
    columns = [c for c in best.columns if c not in keys]
    while True:
        step = concentrated(both, best, keys, salt).select(*keys, F.struct(*columns).alias("new"))
        falls = F.col("new.size") < F.col("size") - PROGRESS
        chosen = best.select(*keys, "size", F.struct(*columns).alias("old")).join(step, keys).select(
            *keys, F.when(falls, F.col("new")).otherwise(F.col("old")).alias("one"), falls.alias("falls"))
        stepped = stored(chosen.select(*keys, "one.*", "falls"), "quality-estimate")
        best = stepped.drop("falls")
        if stepped.where("falls").isEmpty():
            return stored(best.groupBy(*groups).agg(F.min_by(F.struct(*columns), "size").alias("one")).select(
                *groups, "one.*"), "quality-estimate")


def quality_verdicts(docs: DataFrame, text: str = "text", groups: Sequence[str] = ("lang", "source"),
                     into: str = "quality", carry: Sequence[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``carry``) with a struct ``into`` of text statistics, ``base_failed``, ``distance`` and ``kept``.

    ``groups`` names the language column, then the source column. Null and empty names are one
    group. A null or empty text has no words and fails the base rules. Repeated rows count each
    time and get equal verdicts. A column of ``docs`` named ``into`` is replaced.
    """
    counted = docs.withColumn(into, text_statistics(F.col(text)))
    salt = unused_name(counted, "salt_")
    counted = counted.withColumn(salt, F.floor(F.rand(0) * SALTS).cast("int"))
    rows = stored(counted.select(*carry, *groups, into, salt) if carry else counted, "quality-statistics")
    keys = [unused_name(rows, f"group_{i}") for i in range(len(groups))]
    named = {k: F.coalesce(F.col(g).cast("string"), F.lit("")) for k, g in zip(keys, groups)}
    stats = F.col(into)
    usable = stored(rows.where(~base_failed(stats)).select(
        *(c.alias(k) for k, c in named.items()), salt, *(c.alias(x) for c, x in zip(vector(stats), X))), "quality-vectors")
    estimate = least_determinant(usable, keys, salt)

    work = {x: unused_name(rows, x) for x in ("row", "d2")}
    narrow = rows.select(F.struct(*rows.drop(salt).columns).alias(work["row"]), salt, *(c.alias(k) for k, c in named.items()),
                         *(c.alias(x) for c, x in zip(vector(stats), X)))
    judged = with_distance(narrow, estimate, keys, salt).select(f"{work['row']}.*", F.col("d2").alias(work["d2"]))
    failed = base_failed(stats)
    return judged.withColumn(into, stats.withField("base_failed", failed).withField(
        "distance", F.sqrt(work["d2"])).withField(
        "kept", ~failed & (F.col(work["d2"]) <= CUTOFF))).drop(work["d2"])


def accepted(docs: DataFrame) -> DataFrame:
    """The documents whose verdict is ``kept``."""
    into = unused_name(docs, "quality")
    return quality_verdicts(docs, into=into).where(F.col(into)["kept"]).select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    judged = quality_verdicts(docs, carry=["doc_id"])
    return judged.select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")))
