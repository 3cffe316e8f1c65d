"""Batch jobs over the vote topic: parsing, validation, windows, shards and monitors.

A vote message carries a flat JSON object with ``Date`` (the producer's wall clock),
``Number`` (a per-producer counter) and ``Vote``. Each message id counts once, at
its first arrival. :func:`parsed_votes` parses every payload once and derives the
status of the object, the first reject reason and the typed fields; every job
below starts from it or from the raw first arrivals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywind.functions import hashing, payload, timefmt
from tallywind.operators.quantiles import log_bucket_quantiles
from tallywind.operators.windows import assign_window, count_per_key
from tallywind.session import work_path
from tallywind.sinks import tables as table_sink
from tallywind.sinks.versions import PART, VersionedTables, day_part
from tallywind.sinks.files import write_topic
from tallywind.sources.tables import read_table
from tallywind.sources.topics import first_deliveries

VOTE_MESSAGES = "vote_messages"
RUNOFF_MESSAGES = "runoff_messages"
TITLE_MESSAGES = "title_messages"
EVENTS = "events"

DEFAULT_WINDOW_MINUTES = 0.5
DEFAULT_NUM_SHARDS = 5
RATE_WINDOW_SECONDS = 30

VOTE_COLUMNS = ["Date", "Number", "Vote", "DataflowTimestamp", "WindowStart"]

# Columns of a stored table of parsed first arrivals; ``reason`` marks such a table.
PARSED_COLUMNS = ["event_time", "received_at", "producer", "value", "status", "reason", "Date",
                  "Number", "Vote", "fields", "any_date", "any_number", "field_types"]
PARSED_MARKER = "reason"

# Reference SQL (DuckDB) over vote_messages / title_messages, used by the tests.
DUPLICATE_DELIVERIES_SQL = r"""
SELECT topic, message_id, CAST(count(*) AS BIGINT) AS deliveries,
       min(received_at) AS first_received, max(received_at) AS last_received,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS spread_seconds
FROM (SELECT 'vote' AS topic, message_id, received_at FROM vote_messages
      UNION ALL SELECT 'title', message_id, received_at FROM title_messages)
GROUP BY topic, message_id HAVING count(*) >= 2
"""

MESSAGE_RATE_PER_WINDOW_SQL = r"""
WITH m AS (SELECT message_id, arg_min(event_time, received_at) AS event_time,
                  arg_min(producer, received_at) AS producer,
                  arg_min(octet_length(value), received_at) AS bytes
           FROM vote_messages GROUP BY message_id)
SELECT time_bucket(INTERVAL 30 SECOND, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       producer, CAST(count(*) AS BIGINT) AS messages, CAST(sum(bytes) AS BIGINT) AS bytes
FROM m GROUP BY 1, 2
"""

SHARD_OF_MESSAGE_SQL = r"""
SELECT DISTINCT message_id,
       CAST((('0x' || substr(md5(CAST(message_id AS VARCHAR)), 1, 8))::BIGINT) % 5 AS INTEGER) AS shard
FROM vote_messages
"""

WEIGHTED_LABEL_SQL = r"""
SELECT message_id, u,
       CASE WHEN u < 0.1 THEN 'Ferrow' WHEN u < 0.30000000000000004 THEN 'Ilsabet'
            WHEN u < 0.6000000000000001 THEN 'Quorin' ELSE 'Tavesh' END AS label
FROM (SELECT DISTINCT message_id,
             (('0x' || substr(md5(CAST(message_id AS VARCHAR)), 1, 8))::BIGINT) / 4294967296.0 AS u
      FROM vote_messages)
"""


def votes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, VOTE_MESSAGES,
                      ["message_id", "event_time", "received_at", "producer", "value"])


def first_votes(messages: DataFrame, columns: Sequence[str] = ("event_time", "producer", "value")
                ) -> DataFrame:
    return first_deliveries(messages, list(columns))


def parse_votes(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``status``, ``obj`` (``map<string,variant>``), ``reason`` and typed
    ``Date``, ``Number``, ``Vote`` (set only for accepted records).

    Each payload is parsed once; see :func:`tallywind.functions.payload.with_parsed_payload`.
    """
    return payload.with_conformed(payload.with_parsed_payload(df, value_col))


def parsed_votes(messages: DataFrame,
                 columns: Sequence[str] = ("event_time", "producer", "value", "status", "reason",
                                           "Date", "Number", "Vote")) -> DataFrame:
    """First arrival of every message with its parse status, reject reason and typed fields.

    Payloads are parsed before the first-arrival aggregation: the shuffle then carries a
    few typed columns rather than payload bytes, and filters on the reason stay above
    the aggregation instead of being pushed into (and repeating) the parse.
    Besides the parse outputs, ``columns`` may name ``fields`` (every key as text),
    ``field_types`` (every key's JSON type), ``any_date`` and ``any_number`` (the typed
    Date and Number whatever the reason).
    """
    if PARSED_MARKER in messages.columns:
        # already parsed first arrivals (see store_parsed_votes): no parse, no shuffle
        return messages.select("message_id", *[c for c in columns if c != "received_at"])
    p = parse_votes(messages)
    extra = {
        "fields": F.when(F.col("status") == "ok", payload.record_fields("value", "obj")),
        "any_date": payload.typed_date("obj"),
        "any_number": payload.typed_number("obj"),
        "field_types": F.when(F.col("status") == "ok", payload.field_types("value", "obj")),
    }
    wanted = [c for c in columns if c in extra]
    p = p.select(*p.columns, *[extra[c].alias(c) for c in wanted]).drop("obj")
    return first_deliveries(p, [c for c in columns if c != "received_at"])


def store_parsed_votes(spark: SparkSession, messages: DataFrame, table: str, buckets: int,
                       location: str | None = None) -> DataFrame:
    """Parse and deduplicate a vote topic once, and store the first arrivals bucketed by
    message id. Every job of this module accepts the stored table in place of the raw
    topic and then skips both the parse and the deduplication shuffle."""
    from tallywind.sinks.tables import save_bucketed
    save_bucketed(parsed_votes(messages, PARSED_COLUMNS), table, "message_id", buckets,
                  location=location)
    return spark.table(table)


# ---------------------------------------------------------------- parsing and validation

def parse_record(messages: DataFrame) -> DataFrame:
    """Per message: parse status and, when it is ``ok``, every key's value as text."""
    return parsed_votes(messages, ["status", "fields"]).select("message_id", "status", "fields")


def parse_record_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_record(votes_from_tables(spark, tables_dir))


def conform_schema(messages: DataFrame) -> DataFrame:
    """Per message: typed ``Date``, ``Number``, ``Vote`` or the first reject reason."""
    return parsed_votes(messages, ["Date", "Number", "Vote", "reason"]).select(
        "message_id", "Date", "Number", "Vote", "reason")


def conform_schema_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_schema(votes_from_tables(spark, tables_dir))


def payload_field_profile(topics: dict[str, DataFrame]) -> DataFrame:
    """Per topic, payload field and JSON type: messages, their share, producers, first and last time.

    Shows what producers send before the typed table rejects it. Shares are of all messages of the
    topic that hold one JSON object; other messages are skipped.
    """
    columns = ["event_time", "producer", "field_types"]
    read = reduce(DataFrame.union, (parsed_votes(messages, columns).select(F.lit(topic).alias("topic"), *columns)
                                    for topic, messages in topics.items())).where("field_types is not null")
    # one more entry, without a field, counts the message itself
    no_field = F.lit(None).cast("string")
    entries = F.concat(F.map_entries("field_types"), F.array(F.struct(no_field.alias("key"), no_field.alias("value"))))
    counted = read.select("topic", "event_time", "producer", F.explode(entries).alias("entry")).groupBy(
        "topic", F.col("entry.key").alias("field"), F.col("entry.value").alias("json_type")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("producer").alias("producers"),
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))
    total = F.max(F.when(F.col("field").isNull(), F.col("messages"))).over(Window.partitionBy("topic"))
    return counted.withColumn("share", F.col("messages") / total).where("field is not null").select(
        "topic", "field", "json_type", "messages", "share", "producers", "first_event_time", "last_event_time")


def payload_field_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_field_profile({"vote": votes_from_tables(spark, tables_dir),
                                  "runoff": read_table(spark, tables_dir, RUNOFF_MESSAGES)})


def rejected_votes(messages: DataFrame) -> DataFrame:
    """Quarantine rows: every rejected message with its payload and reason."""
    p = parsed_votes(messages, ["event_time", "producer", "value", "reason"])
    return p.where(F.col("reason").isNotNull()).select(
        "message_id", "event_time", "producer", "value", "reason")


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Per reason: rejected messages, the smallest such id and distinct producers."""
    return rejects.groupBy("reason").agg(
        F.count_distinct("message_id").alias("messages"),
        F.min("message_id").alias("first_message_id"),
        F.count_distinct("producer").alias("producers"))


def vote_rejects(spark: SparkSession, messages: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rejected messages with payload and reason to a quarantine table and
    summarise them by reason."""
    rejected_votes(messages).write.mode("append").parquet(quarantine_path)
    return reject_summary(spark.read.parquet(quarantine_path))


def vote_rejects_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_rejects(spark, votes_from_tables(spark, tables_dir),
                        work_path(spark, "vote-quarantine"))


def accepted_votes(messages: DataFrame) -> DataFrame:
    """First arrivals that pass every check of the vote table."""
    cols = ["event_time", "producer", "reason", "Date", "Number", "Vote"]
    return parsed_votes(messages, cols).where(F.col("reason").isNull())


def vote_rows(accepted: DataFrame, window_seconds: int) -> DataFrame:
    """Rows of the vote table: typed fields, publish time and window start."""
    return accepted.select(
        "Date", "Number", "Vote",
        F.col("event_time").alias("DataflowTimestamp"),
        timefmt.window_start("event_time", window_seconds).alias("WindowStart"))


# ---------------------------------------------------------------- time and windows

def add_event_metadata(messages: DataFrame,
                       window_size_minutes: float = DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """Publish time and window start of every message, typed and as display text."""
    seconds = timefmt.window_seconds_from_minutes(window_size_minutes)
    firsts = first_votes(messages, ["event_time"])
    ws = timefmt.window_start("event_time", seconds)
    return firsts.select("message_id", "event_time", ws.alias("window_start"),
                         timefmt.format_utc_timestamp("event_time").alias("event_time_text"),
                         timefmt.format_utc_timestamp(ws).alias("window_start_text"))


def add_event_metadata_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_event_metadata(votes_from_tables(spark, tables_dir))


def tumbling_window_minutes(messages: DataFrame,
                            window_size_minutes: float = DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """Window of every message for a size in fractional minutes (whole seconds)."""
    seconds = timefmt.window_seconds_from_minutes(window_size_minutes)
    firsts = first_votes(messages, ["event_time"])
    out = assign_window(firsts, "event_time", seconds)
    return out.select("message_id", F.lit(seconds).cast("int").alias("window_seconds"),
                      "window_start", "window_end")


def tumbling_window_minutes_from_tables(spark: SparkSession, tables_dir: str,
                                        window_size_minutes: float = DEFAULT_WINDOW_MINUTES
                                        ) -> DataFrame:
    timefmt.window_seconds_from_minutes(window_size_minutes)
    return tumbling_window_minutes(votes_from_tables(spark, tables_dir), window_size_minutes)


def archived_votes(messages: DataFrame) -> DataFrame:
    """First arrivals the archives keep: parsed objects with non-null required fields."""
    cols = ["event_time", "producer", "reason", "fields"]
    return parsed_votes(messages, cols).where(payload.archivable("reason"))


def window_collect(messages: DataFrame,
                   window_size_minutes: float = DEFAULT_WINDOW_MINUTES) -> DataFrame:
    """All kept message ids of each window, ascending, with the record count."""
    seconds = timefmt.window_seconds_from_minutes(window_size_minutes)
    kept = assign_window(archived_votes(messages).select("message_id", "event_time"),
                         "event_time", seconds)
    return kept.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.array_sort(F.collect_list("message_id")).alias("message_ids"))


def window_collect_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_collect(votes_from_tables(spark, tables_dir))


def window_shard_collect(messages: DataFrame,
                         window_size_minutes: float = DEFAULT_WINDOW_MINUTES,
                         num_shards: int = DEFAULT_NUM_SHARDS) -> DataFrame:
    """Each window's kept ids split into at most ``num_shards`` disjoint batches."""
    seconds = timefmt.window_seconds_from_minutes(window_size_minutes)
    kept = assign_window(archived_votes(messages).select("message_id", "event_time"),
                         "event_time", seconds, end_col=None)
    sharded = kept.withColumn("shard", hashing.shard_of("message_id", num_shards))
    return sharded.groupBy("window_start", "shard").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.array_sort(F.collect_list("message_id")).alias("message_ids"))


def window_shard_collect_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_shard_collect(votes_from_tables(spark, tables_dir))


def shard_key(messages: DataFrame, num_shards: int = DEFAULT_NUM_SHARDS) -> DataFrame:
    """Stable write shard of every message id."""
    ids = messages.select("message_id").distinct()
    return ids.select("message_id", hashing.shard_of("message_id", num_shards).alias("shard"))


def shard_key_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shard_key(votes_from_tables(spark, tables_dir))


def weighted_label(messages: DataFrame, labels: Sequence[str] = hashing.DEFAULT_LABELS,
                   weights: Sequence[float] = hashing.DEFAULT_WEIGHTS) -> DataFrame:
    """A category per message id, drawn by fixed weights from a hash of the id."""
    ids = messages.select("message_id").distinct()
    u = hashing.unit_draw("message_id")
    return ids.select("message_id", u.alias("u")).withColumn(
        "label", hashing.weighted_label("u", labels, weights))


def weighted_label_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weighted_label(votes_from_tables(spark, tables_dir))


# ---------------------------------------------------------------- tallies and monitors

def vote_share_by_hour(messages: DataFrame) -> DataFrame:
    """Accepted votes per (UTC hour, Vote) and their share of the hour's votes."""
    acc = accepted_votes(messages).select(timefmt.hour_start("event_time").alias("hour_start"),
                                          "Vote")
    counts = count_per_key(acc, ["hour_start", "Vote"], "votes")
    per_hour = F.sum("votes").over(Window.partitionBy("hour_start"))
    return counts.withColumn("share", F.col("votes").cast("double") / per_hour)


def vote_share_by_hour_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_share_by_hour(votes_from_tables(spark, tables_dir))


def vote_tally_by_producer(messages: DataFrame) -> DataFrame:
    """Accepted votes per (producer, UTC hour, Vote) with the Vote's share of that
    producer's hour, to spot a device whose votes run out of line with the others."""
    acc = accepted_votes(messages).select(
        "producer", timefmt.hour_start("event_time").alias("hour_start"), "Vote")
    counts = count_per_key(acc, ["producer", "hour_start", "Vote"], "votes")
    total = F.sum("votes").over(Window.partitionBy("producer", "hour_start"))
    return counts.withColumn("share", F.col("votes").cast("double") / total)


def vote_tally_by_producer_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_tally_by_producer(votes_from_tables(spark, tables_dir))


def message_rate_per_window(messages: DataFrame,
                            size_seconds: int = RATE_WINDOW_SECONDS) -> DataFrame:
    """Messages and payload bytes per (30-second window, producer), payloads unread."""
    sized = messages.select("message_id", "received_at", "event_time", "producer",
                            F.octet_length("value").alias("bytes"))
    firsts = first_deliveries(sized, ["event_time", "producer", "bytes"])
    windowed = assign_window(firsts, "event_time", size_seconds, end_col=None)
    return windowed.groupBy("window_start", "producer").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("bytes").cast("long").alias("bytes"))


def message_rate_per_window_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_rate_per_window(votes_from_tables(spark, tables_dir))


def duplicate_deliveries(votes: DataFrame, titles: DataFrame) -> DataFrame:
    """Messages delivered two or more times, per topic, with their delivery spread."""
    both = (votes.select(F.lit("vote").alias("topic"), "message_id", "received_at")
            .unionByName(titles.select(F.lit("title").alias("topic"), "message_id", "received_at")))
    agg = both.groupBy("topic", "message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    return agg.where(F.col("deliveries") >= 2).withColumn(
        "spread_seconds", timefmt.seconds_between("last_received", "first_received"))


def duplicate_deliveries_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_deliveries(
        read_table(spark, tables_dir, VOTE_MESSAGES, ["message_id", "received_at"]),
        read_table(spark, tables_dir, TITLE_MESSAGES, ["message_id", "received_at"]))


def delivery_latency_quantiles(votes: DataFrame, titles: DataFrame) -> DataFrame:
    """Hourly p50/p95/p99 of delivery latency per topic, within 1 % of the exact value.

    Latency is measured at each message's first arrival; quantiles come from a
    log-spaced histogram (see :mod:`tallywind.operators.quantiles`).
    """
    def firsts(df: DataFrame, topic: str) -> DataFrame:
        f = df.groupBy("message_id").agg(F.min("received_at").alias("received_at"),
                                          F.min_by("event_time", "received_at").alias("event_time"))
        return f.select(F.lit(topic).alias("topic"),
                        timefmt.hour_start("event_time").alias("hour_start"),
                        timefmt.seconds_between("received_at", "event_time").alias("latency"))

    both = firsts(votes, "vote").unionByName(firsts(titles, "title"))
    q = log_bucket_quantiles(both, ["topic", "hour_start"], "latency",
                             {"p50": 0.5, "p95": 0.95, "p99": 0.99}, count_col="messages")
    return q.select("topic", "hour_start", "messages", "p50", "p95", "p99")


def delivery_latency_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["message_id", "event_time", "received_at"]
    return delivery_latency_quantiles(read_table(spark, tables_dir, VOTE_MESSAGES, cols),
                                      read_table(spark, tables_dir, TITLE_MESSAGES, cols))


def vote_number_gaps(messages: DataFrame) -> DataFrame:
    """Maximal runs of missing counter values between each producer's least and
    greatest Number.

    Gap edges are found with anti-joins on ``(producer, Number)``, which hash-partition
    by both columns, so a producer sending a third of all messages still spreads over
    every task; only the gap edges themselves are ranked per producer.
    """
    p = parsed_votes(messages, ["producer", "status", "any_number"])
    nums = p.where(F.col("status") == "ok").select(
        "producer", F.col("any_number").alias("n")).where(F.col("n").isNotNull()).distinct()
    nxt = nums.select("producer", (F.col("n") - 1).alias("n"))
    prv = nums.select("producer", (F.col("n") + 1).alias("n"))
    bounds = nums.groupBy("producer").agg(F.min("n").alias("lo"), F.max("n").alias("hi"))
    # x starts a gap at x+1 when x+1 is absent and x is not the maximum
    starts = (nums.join(nxt, ["producer", "n"], "left_anti").join(bounds, "producer")
              .where(F.col("n") < F.col("hi")).select("producer", (F.col("n") + 1).alias("edge")))
    # y ends a gap at y-1 when y-1 is absent and y is not the minimum
    ends = (nums.join(prv, ["producer", "n"], "left_anti").join(bounds, "producer")
            .where(F.col("n") > F.col("lo")).select("producer", (F.col("n") - 1).alias("edge")))
    w = Window.partitionBy("producer").orderBy("edge")
    s = starts.withColumn("k", F.row_number().over(w)).withColumnRenamed("edge", "gap_start")
    e = ends.withColumn("k", F.row_number().over(w)).withColumnRenamed("edge", "gap_end")
    gaps = s.join(e, ["producer", "k"])
    return gaps.select("producer", "gap_start", "gap_end",
                       (F.col("gap_end") - F.col("gap_start") + 1).alias("missing"))


def vote_number_gaps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vote_number_gaps(votes_from_tables(spark, tables_dir))


def producer_clock_offset(messages: DataFrame, bracket: float = 0.001,
                          accuracy: int = 100_000) -> DataFrame:
    """Per producer: count, min, max and lower median of (payload Date as UTC - event time).

    The exact lower median is found without gathering a producer's values in one task:
    an approximate quantile sketch brackets it (rank error at most ``1/accuracy``),
    exact counts below the bracket fix its rank, and only the distinct values inside
    the narrow bracket, with their counts, are ranked.
    """
    p = parsed_votes(messages, ["event_time", "producer", "status", "any_date"])
    dated = p.where(F.col("status") == "ok").select(
        "producer", "event_time", F.col("any_date").alias("d")).where(F.col("d").isNotNull())
    offs = dated.select("producer", (
        (F.unix_micros(F.col("d").cast("timestamp")) - F.unix_micros("event_time"))
        .cast("double") / 1e6).alias("offset"))
    stats = offs.groupBy("producer").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.percentile_approx("offset", [max(0.0, 0.5 - bracket), min(1.0, 0.5 + bracket)],
                            accuracy).alias("_br"))
    stats = stats.select("*", F.col("_br")[0].alias("_lo"), F.col("_br")[1].alias("_hi"),
                         F.ceil(F.col("messages") / 2).cast("long").alias("_rank"))
    tagged = offs.join(stats.select("producer", "_lo", "_hi"), "producer")
    below = tagged.groupBy("producer").agg(F.count_if(F.col("offset") < F.col("_lo")).alias("_below"))
    # values inside the bracket, collapsed to (value, count) so ties cost one row
    inside = (tagged.where((F.col("offset") >= F.col("_lo")) & (F.col("offset") <= F.col("_hi")))
              .groupBy("producer", "offset").agg(F.count(F.lit(1)).alias("_c")))
    running = F.sum("_c").over(Window.partitionBy("producer").orderBy("offset")
                               .rowsBetween(Window.unboundedPreceding, 0))
    ranked = inside.withColumn("_upto", running)
    picked = (ranked.join(below, "producer").join(stats.select("producer", "_rank"), "producer")
              .where(F.col("_below") + F.col("_upto") >= F.col("_rank"))
              .groupBy("producer").agg(F.min("offset").alias("median_offset")))
    return stats.join(picked, "producer", "left").select(
        "producer", "messages", "min_offset", "max_offset", "median_offset")


def producer_clock_offset_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return producer_clock_offset(votes_from_tables(spark, tables_dir))


# ---------------------------------------------------------------- publishing and backfill

def vote_messages_from_events(events: DataFrame,
                              labels: Sequence[str] = hashing.DEFAULT_LABELS,
                              weights: Sequence[float] = hashing.DEFAULT_WEIGHTS) -> DataFrame:
    """Vote messages as the vote producer sent them, one per event row with a time.

    ``Date`` is the event time to the millisecond, ``Number`` is ``event_id + 1`` and
    ``Vote`` is drawn by weight from a hash of the event id, so a rerun publishes the
    same payloads.
    """
    rows = events.where(F.col("ts").isNotNull())
    ts = F.col("ts").cast("timestamp_ntz")
    vote = hashing.weighted_label(hashing.unit_draw("event_id"), labels, weights)
    body = F.to_json(F.struct(
        timefmt.format_local_datetime(ts, millis=True).alias("Date"),
        (F.col("event_id") + 1).cast("string").alias("Number"),
        vote.alias("Vote")))
    return rows.select("event_id", ts.cast("timestamp").alias("event_time"),
                       payload.encode_utf8(body).alias("value"))


def publish_votes(spark: SparkSession, events: DataFrame, topic_path: str) -> DataFrame:
    """Append vote messages made from events to a topic folder; return its content."""
    write_topic(vote_messages_from_events(events), topic_path, "event_id")
    return spark.read.parquet(topic_path).select("event_time", "value")


def publish_votes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = read_table(spark, tables_dir, EVENTS, ["event_id", "ts"])
    return publish_votes(spark, events, work_path(spark, "vote-topic"))


def vote_table(spark: SparkSession, table: str, location: str | None = None) -> VersionedTables:
    """The vote table and the ids of all messages that were loaded into it or rejected, by day.

    Loads and backfills change both in one step. Without ``location`` they lie in the warehouse. The
    catalog name ``table`` shows the current rows once ``publish`` was called.
    """
    location = location or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{table}"
    return VersionedTables(spark, location, {"votes": table_sink.VOTE_TABLE_DDL, "message_ids": "message_id BIGINT"})


def records_table_backfill(spark: SparkSession, messages: DataFrame, table: str,
                           start: dt.datetime, end: dt.datetime,
                           window_size_minutes: float = DEFAULT_WINDOW_MINUTES,
                           location: str | None = None) -> DataFrame:
    """Rebuild the vote table rows with publish time in ``[start, end)``.

    Works on a table that the streaming load keeps as well as on a new one. For every day the range
    touches, stored rows outside the range are kept and the range is recomputed from the landed
    messages; all of these days are replaced in one commit, also those that end up empty. Other days
    are not read. The messages count as loaded, so a load that resumes adds none of them again.
    A rerun gives the same rows.
    """
    seconds = timefmt.window_seconds_from_minutes(window_size_minutes)
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    tables = vote_table(spark, table, location)
    landed = parsed_votes(messages.where((F.col("event_time") >= lo) & (F.col("event_time") < hi)),
                          ["event_time", "reason", "Date", "Number", "Vote"])
    fresh = vote_rows(landed.where(F.col("reason").isNull()), seconds)
    bounds = spark.range(1).select(day_part(lo), day_part(F.timestamp_micros(F.unix_micros(hi) - 1))).first()
    days = {name: [p for p in tables.parts(name) if bounds[0] <= p <= bounds[1]] for name in tables.schemas}
    in_range = (F.col("DataflowTimestamp") >= lo) & (F.col("DataflowTimestamp") < hi)
    rows = tables.read("votes", days["votes"]).where(~in_range).unionByName(fresh.select(*VOTE_COLUMNS))
    rows = table_sink.require_fields(rows, VOTE_COLUMNS, table)
    ids = landed.join(tables.read("message_ids", days["message_ids"]), "message_id", "left_anti")
    tables.commit({"votes": rows.withColumn(PART, day_part(F.col("DataflowTimestamp"))),
                   "message_ids": ids.withColumn(PART, day_part(F.col("event_time")))},
                  dropped={"votes": days["votes"]})
    tables.publish("votes", table)
    return spark.table(table).where(in_range).select(*VOTE_COLUMNS)


def records_table_backfill_from_tables(spark: SparkSession, tables_dir: str,
                                       start: dt.datetime | None = None,
                                       end: dt.datetime | None = None) -> DataFrame:
    start = start or dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    end = end or dt.datetime(2025, 3, 11, tzinfo=dt.timezone.utc)
    location = work_path(spark, "vote-table")
    name = "votes_" + location.rsplit("-", 1)[-1]
    return records_table_backfill(spark, votes_from_tables(spark, tables_dir), name, start, end,
                                  location=location)
