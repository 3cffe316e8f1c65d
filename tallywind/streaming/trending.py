"""Alerts on words that a window has much more often than the windows before it."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywind.functions import payload, timefmt
from tallywind.functions import text as txt
from tallywind.operators.windows import count_per_key
from tallywind.session import work_path
from tallywind.sinks.versions import PART, VersionedTables, day_part
from tallywind.sources.topics import TITLE_TOPIC_SCHEMA, read_topic_stream
from tallywind.streaming.windowed import ClosingWindows, first_per_message, run_windowed

ALERTS = {"alerts": "window_start TIMESTAMP, word STRING, count BIGINT, trailing_mean DOUBLE"}


def trending(counts: DataFrame, size_seconds: int, n: int, factor: float, min_count: int) -> DataFrame:
    """``counts`` (``window_start, word, count``) with ``trailing``, the word's count in the ``n`` windows
    before, for windows that have ``min_count`` of it and over ``factor`` times its mean there.

    The window over a word's own rows adds up what lies in its range, so windows without the word
    need no row.
    """
    number = (F.unix_micros("window_start") / (size_seconds * timefmt.MICROS_PER_SECOND)).cast("long")
    before = Window.partitionBy("word").orderBy("number").rangeBetween(-n, -1)
    rows = counts.withColumn("number", number).withColumn("trailing", F.coalesce(F.sum("count").over(before), F.lit(0)))
    over = F.col("count") * n > F.lit(Decimal(str(factor))) * F.col("trailing")
    return rows.where((F.col("count") >= min_count) & over).drop("number")


def title_words_trending(spark: SparkSession, topic: str | DataFrame, output_table: str, checkpoint: str,
                         size_seconds: int = 120, n: int = 30, factor: float = 3, min_count: int = 3,
                         delay_seconds: float = 0.0, location: str | None = None,
                         available_now: bool = True, drain: bool = False) -> ClosingWindows:
    """Words of title messages whose count in a window exceeds their trailing mean by a factor.

    A closed window is compared with the ``n`` windows before it, in which a word may be absent. One row
    (window_start, word, count, trailing_mean) is appended for each word with at least ``min_count``
    occurrences and more than ``factor`` times its mean. The first window with any word and the ``n - 1``
    after it only serve as history. The counts of the last ``n`` windows are kept with the open windows and
    change in the same commit, so a restart neither loses nor repeats a comparison.
    """
    location = location or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{output_table}"
    alerts = VersionedTables(spark, location, ALERTS)
    alerts.publish("alerts", output_table)
    span_us = size_seconds * timefmt.MICROS_PER_SECOND

    def emit(closing: DataFrame, tag: str) -> Mapping[str, DataFrame]:
        words = first_per_message(closing).select(
            "window_start", F.explode(txt.ascii_tokens(payload.decode_utf8("value"))).alias("word"))
        counts = count_per_key(words, ["window_start", "word"]).persist()
        span = counts.agg(F.min(F.unix_micros("window_start")).alias("first"),
                          F.max(F.unix_micros("window_start")).alias("last")).first()
        if span["first"] is None:
            return {}
        start = job.state.read("start").agg(F.min("first_us")).first()[0]
        first = span["first"] if start is None else start
        history = job.state.read("counts").select("window_start", "word", "count").where(
            F.col("window_start") < F.timestamp_micros(F.lit(span["first"])))
        found = trending(history.unionByName(counts), size_seconds, n, factor, min_count).where(
            (F.col("window_start") >= F.timestamp_micros(F.lit(max(span["first"], first + n * span_us)))))
        # windows close in order, so a batch that is repeated after its alerts were stored shows here
        if alerts.facts.get("last_us", -1) < span["last"]:
            alerts.commit({"alerts": found.select(
                "window_start", "word", "count", (F.col("trailing") / n).alias("trailing_mean"),
                day_part(F.col("window_start")).alias(PART))}, facts={"last_us": span["last"]})
            alerts.publish("alerts", output_table)
        until = F.timestamp_micros(F.unix_micros("window_start") + (n + 1) * span_us)
        kept = {"counts": counts.withColumn("until", until)}
        if start is None:
            kept["start"] = spark.range(1).select(F.lit(first).alias("first_us"),
                                                  F.lit("9999-01-01").cast("timestamp").alias("until"))
        return kept

    job = ClosingWindows(spark, f"{checkpoint}/windows", size_seconds, delay_seconds, ["value"], emit, kept={
        "counts": "window_start TIMESTAMP, word STRING, count BIGINT, until TIMESTAMP",
        "start": "first_us BIGINT, until TIMESTAMP"})
    query = run_windowed(read_topic_stream(spark, topic, TITLE_TOPIC_SCHEMA), job, f"{checkpoint}/query", available_now)
    if available_now:
        query.awaitTermination()
        if drain:
            job.drain()
    return job


def title_words_trending_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the title topic and return all alerts."""
    base = work_path(spark, "trending")
    name = "trending_" + base.rsplit("-", 1)[-1]
    title_words_trending(spark, f"{tables_dir.rstrip('/')}/title_messages.parquet", name, f"{base}/checkpoint",
                         location=f"{base}/alerts", drain=True)
    return spark.table(name)
