"""URL filters: host rules first, then trust and distrust spread over the links between hosts.

Trust starts at hosts that the rules allow and follows links; distrust starts at hosts that the
rules block and goes against them, to the hosts that link there. Both are personalised PageRanks,
computed as joins and sums over host edges. Each seed starts with a score of one, so a host's
verdict depends on the seeds it is linked with, not on how many there are elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.llm.common import stored, table

#: (verdict, host and path); a rule fits the host and its subdomains where the path starts alike.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
#: Hosts of absolute links in a page.
LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
#: Scores are final once a step changes them by no more than this share of the seeds' sum.
TOLERANCE = 1e-9


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_part(url: Column, part: int) -> Column:
    """1: what lies between the first ``://`` and the path; 2: the path, without query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", part)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``, or null."""
    def fits(rule: str) -> Column:
        domain, _, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")

    return F.coalesce(*(F.when(fits(rule), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")))
                        for verdict, rule in sorted(rules, key=lambda r: -len(r[1]))))


def host_edges(pages: DataFrame) -> DataFrame:
    """``(kind, source, target, share)``: of a host's linking pages, the share that links to another.

    Kind ``trust`` follows the links, kind ``distrust`` goes against them.
    """
    links = pages.select("host", F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all("html", F.lit(LINKED_HOST), 1), ascii_lower))).alias("linked")).where(
        "host != '' and host != linked").groupBy("host", "linked").agg(F.count(F.lit(1)).alias("pages"))
    edges = links.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("host").alias("source"), F.col("linked").alias("target"), "pages"),
        F.struct(F.lit("distrust").alias("kind"), F.col("linked").alias("source"), F.col("host").alias("target"), "pages"),
    )).alias("edge")).select("edge.*")
    total = edges.groupBy("kind", "source").agg(F.sum("pages").alias("total"))
    return edges.join(total, ["kind", "source"]).select("kind", "source", "target", (F.col("pages") / F.col("total")).alias("share"))


def summed(scores: DataFrame) -> float:
    return scores.agg(F.sum("score")).first()[0] or 0.0


def spread(seeds: DataFrame, edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``(kind, host, score)``, converged, from the ``seeds`` of the same columns.

    From the seeds' own part on, scores only grow, so the growth of their sum is the summed change.
    """
    kept = seeds.withColumn("score", (1 - DAMPING) * F.col("score"))
    scores, total = kept, summed(kept)
    least, change = tolerance * total / (1 - DAMPING), total
    while change > least:
        passed = scores.join(edges, (scores["kind"] == edges["kind"]) & (scores["host"] == edges["source"])).select(
            edges["kind"], F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"))
        scores = stored(kept.union(passed).groupBy("kind", "host").agg(F.sum("score").alias("score")), "host-scores")
        before, total = total, summed(scores)
        change = total - before
    return scores


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    Host and path are empty where the url is null or has no ``://``. Where no rule fits, a page is
    blocked if its host has more distrust than trust; hosts without either, and empty ones, are
    allowed. A host is trusted or blocked to begin with if the rules allow or block at least half
    of its pages. Repeated rows get equal verdicts; other columns are ignored.
    """
    read = pages.select("page_id", ascii_lower(url_part(F.col("url"), 1)).alias("host"),
                        url_part(F.col("url"), 2).alias("path"), "html")
    judged = stored(read.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).drop("html"), "judged-urls")
    share = {kind: F.avg(F.coalesce(F.col("found.verdict") == verdict, F.lit(False)).cast("int"))
             for kind, verdict in (("trust", "allow"), ("distrust", "block"))}
    hosts = judged.where("host != ''").groupBy("host").agg(*(s.alias(kind) for kind, s in share.items()))
    chosen = hosts.select("host", F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("part"))
                                                      for kind in share))).alias("seed")).where("seed.part >= 0.5")
    # every seed gives the same, so that trust and distrust compare and seeds elsewhere change nothing
    seeds = stored(chosen.select("seed.kind", "host", F.lit(1.0).alias("score")), "host-seeds")
    scores = spread(seeds, stored(host_edges(read), "host-edges"))
    totals = scores.groupBy("host").agg(*(
        F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind) for kind in share))
    distrusted = stored(totals.where("distrust > trust").select("host", F.lit("block").alias("spread")), "host-verdicts")
    return judged.join(distrusted, "host", "left").select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", "spread", F.lit("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the url of every page."""
    return judge_urls(table(spark, folder, "pages"))
