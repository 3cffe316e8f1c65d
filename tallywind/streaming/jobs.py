"""The Structured Streaming jobs.

Windowed jobs (word counts, message counts, vote tallies and record archives per
window) close windows on the exact arrival-order watermark of
:mod:`tallywind.streaming.windowed`. The other jobs keep no windows: they land
messages, load vote rows, ingest feed posts and maintain vote totals. They write versioned
tables (:mod:`tallywind.sinks.versions`), where one commit per micro-batch adds its rows, the ids
it has seen and its number: a repeated batch is recognised, a repeat of an old message is found
in the table itself, and no state store grows with the age of the job.

Each job takes its input, its outputs and its checkpoint folder. The input is a topic folder, read
as a stream with a declared schema, or any streaming DataFrame with the topic's columns, such as
a broker's topic. ``available_now=True`` processes everything landed so far and stops; ``False``
keeps the query running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallywind.functions import feed as fd
from tallywind.functions import hashing, payload, text as txt, timefmt
from tallywind.operators.windows import count_per_key
from tallywind.plans import votes as vote_plans
from tallywind.plans import feed as feed_plans
from tallywind.session import work_path
from tallywind.sinks import tables as table_sink
from tallywind.sinks.files import JSON_TIMESTAMP_FORMAT
from tallywind.sinks.versions import PART, VersionedTables, day_part
from tallywind.sources.topics import (TITLE_TOPIC_SCHEMA, VOTE_TOPIC_SCHEMA, first_deliveries,
                                      read_topic_stream)
from tallywind.streaming.windowed import (ClosingWindows, first_per_message,
                                          overwrite_partitions, run_windowed)

WORD_WINDOW_SECONDS = 120

FEED_SCHEMA = T.StructType([
    T.StructField("connection_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _dynamic_overwrite_into(df: DataFrame, table: str) -> None:
    """Insert into a partitioned table, replacing only the partitions present in ``df``."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.select(*spark.table(table).columns).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


# ====================================================================== windowed word counts

def _title_word_counts(closing: DataFrame) -> DataFrame:
    msgs = first_per_message(closing)
    words = msgs.select("window_start", "window_end",
                        F.explode(txt.ascii_tokens(payload.decode_utf8("value"))).alias("word"))
    return count_per_key(words, ["word", "window_start", "window_end"])


def windowed_wordcount_to_table(spark: SparkSession, topic: str | DataFrame, output_table: str,
                                checkpoint: str, delay_seconds: float = 0.0,
                                location: str | None = None, available_now: bool = True,
                                drain: bool = False) -> ClosingWindows:
    """Word frequency of title messages per 120-second window, appended as windows close.

    The table (word, count, window_start, window_end; every field required) is created
    if absent; each window's rows are written once, by the micro-batch whose watermark
    passes the window end. The table is partitioned by ``emit_batch``, the micro-batch
    (or final drain) that closed the windows, so a retried batch replaces exactly what
    it wrote. Late messages are dropped and counted (``late_count()`` of the returned job).
    """
    table_sink.create_table_if_absent(
        spark, output_table,
        "word STRING, count BIGINT, window_start TIMESTAMP, window_end TIMESTAMP, emit_batch STRING",
        location=location, partitioned_by=["emit_batch"])

    def emit(closing: DataFrame, tag: str) -> None:
        rows = table_sink.require_fields(_title_word_counts(closing),
                                         ["word", "count", "window_start", "window_end"], output_table)
        _dynamic_overwrite_into(rows.withColumn("emit_batch", F.lit(tag)), output_table)

    job = ClosingWindows(spark, f"{checkpoint}/windows", WORD_WINDOW_SECONDS, delay_seconds,
                         ["value"], emit)
    stream = read_topic_stream(spark, topic, TITLE_TOPIC_SCHEMA)
    q = run_windowed(stream, job, f"{checkpoint}/query", available_now)
    if available_now:
        q.awaitTermination()
        if drain:
            job.drain()
    return job


def windowed_wordcount_to_files(spark: SparkSession, topic: str | DataFrame, output_path: str,
                                checkpoint: str, delay_seconds: float = 0.0,
                                available_now: bool = True, drain: bool = False) -> ClosingWindows:
    """The same counts archived as JSON records under one folder per ``window_key``."""

    def emit(closing: DataFrame, _tag: str) -> None:
        counts = _title_word_counts(closing)
        rows = counts.select("word", "count",
                             timefmt.format_utc_timestamp("window_start").alias("window_start"),
                             timefmt.format_utc_timestamp("window_end").alias("window_end"),
                             timefmt.window_key("window_start").alias("window_key"))
        overwrite_partitions(rows, output_path, ["window_key"], fmt="json")

    job = ClosingWindows(spark, f"{checkpoint}/windows", WORD_WINDOW_SECONDS, delay_seconds,
                         ["value"], emit)
    stream = read_topic_stream(spark, topic, TITLE_TOPIC_SCHEMA)
    q = run_windowed(stream, job, f"{checkpoint}/query", available_now)
    if available_now:
        q.awaitTermination()
        if drain:
            job.drain()
    return job


def read_word_archive(spark: SparkSession, output_path: str) -> DataFrame:
    schema = "word STRING, count BIGINT, window_start STRING, window_end STRING, window_key STRING"
    return spark.read.schema(schema).json(output_path).select(
        "word", "count", "window_start", "window_end", "window_key")


def _append_batch(df: DataFrame, path: str, tag: str) -> None:
    """Write one emission under ``emit_batch=<tag>``, replacing it if the batch is retried."""
    overwrite_partitions(df.withColumn("emit_batch", F.lit(tag)), path, ["emit_batch"], one_file_per_partition=False)


def emit_on_window_close(spark: SparkSession, topic: str | DataFrame, output_path: str,
                         checkpoint: str, delay_seconds: float = 0.0,
                         size_seconds: int = WORD_WINDOW_SECONDS, available_now: bool = True,
                         drain: bool = False) -> ClosingWindows:
    """Messages per window (valid or not), each window written once after it closes."""

    def emit(closing: DataFrame, tag: str) -> None:
        msgs = first_per_message(closing)
        counts = msgs.groupBy("window_start", "window_end").agg(
            F.count(F.lit(1)).alias("messages"))
        _append_batch(counts, output_path, tag)

    job = ClosingWindows(spark, f"{checkpoint}/windows", size_seconds, delay_seconds, [], emit)
    stream = read_topic_stream(spark, topic, TITLE_TOPIC_SCHEMA)
    q = run_windowed(stream, job, f"{checkpoint}/query", available_now)
    if available_now:
        q.awaitTermination()
        if drain:
            job.drain()
    return job


# ====================================================================== windowed votes

def _parsed_closing(closing: DataFrame) -> DataFrame:
    """Parse closing rows, then keep one row per message; parsing before the aggregation
    keeps later filters on the reason from being pushed into the parse."""
    p = vote_plans.parse_votes(closing)
    p = p.withColumn("fields", F.when(F.col("status") == "ok",
                                      payload.record_fields("value", "obj"))).drop("obj")
    return first_per_message(p)


def vote_tally_per_window(spark: SparkSession, topic: str | DataFrame, output_path: str,
                          checkpoint: str, window_size_minutes: float = 0.5,
                          delay_seconds: float = 0.0, available_now: bool = True,
                          drain: bool = False) -> ClosingWindows:
    """Accepted votes per (window, Vote), written once per window after it closes."""
    seconds = timefmt.window_seconds_from_minutes(window_size_minutes)

    def emit(closing: DataFrame, tag: str) -> None:
        acc = _parsed_closing(closing).where(F.col("reason").isNull())
        counts = acc.groupBy("window_start", "window_end", "Vote").agg(
            F.count(F.lit(1)).alias("votes"))
        _append_batch(counts, output_path, tag)

    job = ClosingWindows(spark, f"{checkpoint}/windows", seconds, delay_seconds, ["value"], emit)
    stream = read_topic_stream(spark, topic, VOTE_TOPIC_SCHEMA)
    q = run_windowed(stream, job, f"{checkpoint}/query", available_now)
    if available_now:
        q.awaitTermination()
        if drain:
            job.drain()
    return job


def _archive_rows(parsed: DataFrame) -> DataFrame:
    """Archived vote records: text values, publish time and window start as display text,
    other keys in ``extra``; rejected payloads are left to the quarantine."""
    p = parsed.where(payload.archivable("reason"))
    fields = F.col("fields")
    return p.select(
        timefmt.window_key("window_start").alias("window_key"),
        "message_id",
        F.element_at(fields, F.lit("Date")).alias("Date"),
        F.element_at(fields, F.lit("Number")).alias("Number"),
        F.element_at(fields, F.lit("Vote")).alias("Vote"),
        timefmt.format_utc_timestamp("event_time").alias("DataflowTimestamp"),
        timefmt.format_utc_timestamp("window_start").alias("WindowStart"),
        payload.extra_fields("fields").alias("extra"))


def _quarantine(parsed: DataFrame, path: str, tag: str) -> None:
    bad = parsed.where(~payload.archivable("reason"))
    (bad.select("message_id", "event_time", "value", "reason").withColumn("emit", F.lit(tag))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("emit").parquet(path))


def records_to_window_files(spark: SparkSession, topic: str | DataFrame, output_path: str,
                            window_size_minutes: float = 0.5, delay_seconds: float = 0.0,
                            checkpoint: str | None = None, available_now: bool = True,
                            drain: bool = False) -> ClosingWindows:
    """Archive every vote record of a window together: exactly one JSON file per
    non-empty window, under its ``window_key`` folder, written after the window closes.
    Messages that fail to parse go to ``<output>/_quarantine``."""
    seconds = timefmt.window_seconds_from_minutes(window_size_minutes)
    checkpoint = checkpoint or f"{output_path}/_checkpoint"

    def emit(closing: DataFrame, tag: str) -> None:
        parsed = _parsed_closing(closing).persist()   # read by the archive and the quarantine
        try:
            overwrite_partitions(_archive_rows(parsed).drop("message_id"), output_path,
                                 ["window_key"], fmt="json",
                                 options={"timestampFormat": JSON_TIMESTAMP_FORMAT})
            _quarantine(parsed, f"{output_path}/_quarantine", tag)
        finally:
            parsed.unpersist()

    job = ClosingWindows(spark, f"{checkpoint}/windows", seconds, delay_seconds, ["value"], emit)
    stream = read_topic_stream(spark, topic, VOTE_TOPIC_SCHEMA)
    q = run_windowed(stream, job, f"{checkpoint}/query", available_now)
    if available_now:
        q.awaitTermination()
        if drain:
            job.drain()
    return job


def records_to_sharded_files(spark: SparkSession, topic: str | DataFrame, output_path: str,
                             window_size_minutes: float = 0.5, num_shards: int = 5,
                             delay_seconds: float = 0.0, checkpoint: str | None = None,
                             available_now: bool = True, drain: bool = False) -> ClosingWindows:
    """Archive each window's records split into at most ``num_shards`` files, one per
    non-empty (window, shard), under ``window_key``/``shard`` folders. The shard is a
    hash of the message id, so a replayed epoch writes the same files."""
    seconds = timefmt.window_seconds_from_minutes(window_size_minutes)
    checkpoint = checkpoint or f"{output_path}/_checkpoint"

    def emit(closing: DataFrame, tag: str) -> None:
        parsed = _parsed_closing(closing).persist()   # read by the archive and the quarantine
        try:
            rows = _archive_rows(parsed).withColumn("shard", hashing.shard_of("message_id", num_shards))
            overwrite_partitions(rows.drop("message_id"), output_path, ["window_key", "shard"],
                                 fmt="json")
            _quarantine(parsed, f"{output_path}/_quarantine", tag)
        finally:
            parsed.unpersist()

    job = ClosingWindows(spark, f"{checkpoint}/windows", seconds, delay_seconds, ["value"], emit)
    stream = read_topic_stream(spark, topic, VOTE_TOPIC_SCHEMA)
    q = run_windowed(stream, job, f"{checkpoint}/query", available_now)
    if available_now:
        q.awaitTermination()
        if drain:
            job.drain()
    return job


ARCHIVE_SCHEMA = ("Date STRING, Number STRING, Vote STRING, DataflowTimestamp STRING, "
                  "WindowStart STRING, extra MAP<STRING, STRING>, window_key STRING")


def read_record_archive(spark: SparkSession, output_path: str, sharded: bool = False) -> DataFrame:
    schema = ARCHIVE_SCHEMA + (", shard INT" if sharded else "")
    cols = ["window_key"] + (["shard"] if sharded else []) + [
        "Date", "Number", "Vote", "DataflowTimestamp", "WindowStart", "extra"]
    return spark.read.schema(schema).json(output_path).select(*cols)


# ====================================================================== landing and loads

def _by_batch(stream: DataFrame, tables: VersionedTables, apply: Callable[[DataFrame, int], None],
              checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run ``apply`` on each micro-batch that ``tables`` has not committed yet.

    ``apply`` commits once, with the fact ``epoch``. It reads the batch several times.
    """
    def once(batch: DataFrame, epoch_id: int) -> None:
        if tables.facts.get("epoch", -1) >= epoch_id:
            return
        batch = batch.persist()
        try:
            apply(batch, int(epoch_id))
        finally:
            batch.unpersist()

    return _start(stream.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint), available_now)


LANDED = {"messages": "message_id BIGINT, event_time TIMESTAMP, received_at TIMESTAMP, value BINARY, deliveries BIGINT",
          "repeats": "message_id BIGINT, deliveries BIGINT"}


def message_stream_scan(spark: SparkSession, topic: str | DataFrame, raw_path: str, checkpoint: str,
                        schema: T.StructType = VOTE_TOPIC_SCHEMA,
                        available_now: bool = True) -> StreamingQuery:
    """Land a topic as a raw table keyed by message id.

    A message is written once, at its first arrival, with its deliveries in that batch. Later
    deliveries go to a second, narrow table as counts; :func:`read_landed` adds them up. A repeat has
    the event time of the original, so a batch compares ids with those of its own event days only.
    """
    tables = VersionedTables(spark, raw_path, LANDED)

    def land(batch: DataFrame, epoch: int) -> None:
        firsts = first_deliveries(batch, ["event_time", "received_at", "value"], "deliveries").withColumn(
            PART, day_part(F.col("event_time"))).persist()
        new = tables.unseen(firsts, "messages", "message_id").persist()
        again = firsts.join(new.select("message_id"), "message_id", "left_anti")
        tables.commit({"messages": new, "repeats": again}, facts={"epoch": epoch})
        new.unpersist()
        firsts.unpersist()

    return _by_batch(read_topic_stream(spark, topic, schema), tables, land, checkpoint, available_now)


def read_landed(spark: SparkSession, raw_path: str) -> DataFrame:
    """Every landed message, with all its deliveries so far."""
    tables = VersionedTables(spark, raw_path, LANDED)
    later = tables.read("repeats").groupBy("message_id").agg(F.sum("deliveries").alias("later"))
    return tables.read("messages").join(later, "message_id", "left").select(
        "message_id", "event_time", "received_at", "value",
        (F.col("deliveries") + F.coalesce("later", F.lit(0))).alias("deliveries"))


def _new_votes(batch: DataFrame, tables: VersionedTables, columns: Sequence[str]) -> DataFrame:
    """The batch's votes, parsed and judged, whose ids ``tables`` has not seen."""
    firsts = vote_plans.parsed_votes(batch, ["event_time", "reason", "Date", "Number", "Vote", *columns])
    return tables.unseen(firsts.withColumn(PART, day_part(F.col("event_time"))), "message_ids", "message_id")


def records_to_table(spark: SparkSession, topic: str | DataFrame, output_table: str, checkpoint: str,
                     window_size_minutes: float = 0.5, quarantine_path: str | None = None,
                     location: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Load vote messages into the typed vote table as they arrive.

    Each accepted message becomes one row (Date, Number, Vote, DataflowTimestamp =
    publish time, WindowStart = start of its window); nothing waits for a window.
    Rejected messages go, with their reason, to the quarantine folder, one folder a batch.
    The table can be backfilled with :func:`tallywind.plans.votes.records_table_backfill`.
    """
    seconds = timefmt.window_seconds_from_minutes(window_size_minutes)
    tables = vote_plans.vote_table(spark, output_table, location)
    tables.publish("votes", output_table)

    def load(batch: DataFrame, epoch: int) -> None:
        new = _new_votes(batch, tables, ["producer", "value"]).persist()
        rows = table_sink.require_fields(vote_plans.vote_rows(new.where(F.col("reason").isNull()), seconds),
                                         vote_plans.VOTE_COLUMNS, output_table)
        if quarantine_path:
            new.where(F.col("reason").isNotNull()).select("message_id", "event_time", "producer", "value", "reason").write.mode(
                "overwrite").parquet(f"{quarantine_path}/epoch={epoch}")
        tables.commit({"votes": rows.withColumn(PART, day_part(F.col("DataflowTimestamp"))), "message_ids": new},
                      facts={"epoch": epoch})
        tables.publish("votes", output_table)
        new.unpersist()

    query = _by_batch(read_topic_stream(spark, topic, VOTE_TOPIC_SCHEMA), tables, load, checkpoint, available_now)
    if available_now:
        query.awaitTermination()
    return query


TALLY = {"totals": "Vote STRING, votes BIGINT, first_event_time TIMESTAMP, last_event_time TIMESTAMP",
         "message_ids": "message_id BIGINT"}
#: Parts of the totals table; a batch rewrites those of the candidates it has votes for.
TALLY_BUCKETS = 64


def vote_tally(spark: SparkSession, topic: str | DataFrame, totals_path: str, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Running totals per Vote over accepted first arrivals, upserted after each batch.

    The totals lie in buckets by candidate. A batch adds its own totals to the stored ones in the
    buckets it touches and replaces these; others are neither read nor written. :func:`read_totals` returns
    the current totals.
    """
    tables = VersionedTables(spark, totals_path, TALLY)

    def upsert(batch: DataFrame, epoch: int) -> None:
        new = _new_votes(batch, tables, []).persist()
        own = new.where(F.col("reason").isNull()).groupBy("Vote").agg(
            F.count(F.lit(1)).alias("votes"), F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time")).persist()
        bucket = F.pmod(F.hash("Vote"), F.lit(TALLY_BUCKETS)).cast("string")
        touched = [r[0] for r in own.select(bucket).distinct().collect()]
        totals = tables.read("totals", touched).unionByName(own).groupBy("Vote").agg(
            F.sum("votes").alias("votes"), F.min("first_event_time").alias("first_event_time"),
            F.max("last_event_time").alias("last_event_time"))
        tables.commit({"totals": totals.withColumn(PART, bucket), "message_ids": new},
                      dropped={"totals": touched}, facts={"epoch": epoch})
        own.unpersist()
        new.unpersist()

    return _by_batch(read_topic_stream(spark, topic, VOTE_TOPIC_SCHEMA), tables, upsert, checkpoint, available_now)


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    return VersionedTables(spark, totals_path, TALLY).read("totals")


# ====================================================================== feed

def feed_to_table(spark: SparkSession, feed: str | DataFrame, output_path: str, checkpoint: str,
                  quarantine_path: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Ingest the feed: drop keep-alives, skip notices, quarantine lines that are not
    JSON objects, and append one row per post id (first line wins).

    :func:`tallywind.plans.feed.post_table` reads the table and takes purges of deleted posts.
    """
    tables = feed_plans.post_table(spark, output_path)

    def load(batch: DataFrame, epoch: int) -> None:
        if quarantine_path:
            feed_plans.invalid_lines(batch).select("connection_id", "line_no", "received_at", "value").write.mode(
                "overwrite").parquet(f"{quarantine_path}/epoch={epoch}")
        own = feed_plans.posts(batch).withColumn(PART, day_part(F.col("created_at"))).persist()
        tables.commit({"posts": tables.unseen(own, "posts", "post_id")}, facts={"epoch": epoch})
        own.unpersist()

    query = _by_batch(read_topic_stream(spark, feed, FEED_SCHEMA), tables, load, checkpoint, available_now)
    if available_now:
        query.awaitTermination()
    return query


TRACKED = {"posts": "post_id BIGINT, created_at TIMESTAMP, screen_name STRING, text STRING, matched_terms ARRAY<STRING>"}


def tracked_posts_to_table(spark: SparkSession, feed: str | DataFrame, output_path: str,
                           checkpoint: str, terms: Sequence[str] = ("あ",),
                           available_now: bool = True) -> StreamingQuery:
    """Append posts mentioning any tracked term (case-insensitive) as they arrive; see :func:`read_tracked`."""
    tables = VersionedTables(spark, output_path, TRACKED)

    def load(batch: DataFrame, epoch: int) -> None:
        own = feed_plans.posts(batch, ["post_id", "created_at", "screen_name", "text"])
        hits = own.withColumn("matched_terms", fd.matched_terms("text", list(terms))).where(
            F.size("matched_terms") > 0).withColumn(PART, day_part(F.col("created_at"))).persist()
        tables.commit({"posts": tables.unseen(hits, "posts", "post_id")}, facts={"epoch": epoch})
        hits.unpersist()

    query = _by_batch(read_topic_stream(spark, feed, FEED_SCHEMA), tables, load, checkpoint, available_now)
    if available_now:
        query.awaitTermination()
    return query


def read_tracked(spark: SparkSession, output_path: str) -> DataFrame:
    return VersionedTables(spark, output_path, TRACKED).read("posts")


# ====================================================================== runs over landed tables

def _table_file(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _suffix(path: str) -> str:
    return path.rsplit("-", 1)[-1]


def windowed_wordcount_to_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the title topic through the windowed word count, then close all windows."""
    base = work_path(spark, "title-wordcount")
    name = "title_wordcount_" + _suffix(base)
    windowed_wordcount_to_table(spark, _table_file(tables_dir, "title_messages"), name,
                                f"{base}/checkpoint", location=f"{base}/table", drain=True)
    return spark.table(name).select("word", "count", "window_start", "window_end")


def windowed_wordcount_to_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_path(spark, "title-wordcount-files")
    windowed_wordcount_to_files(spark, _table_file(tables_dir, "title_messages"),
                                f"{base}/archive", f"{base}/checkpoint", drain=True)
    return read_word_archive(spark, f"{base}/archive")


def emit_on_window_close_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_path(spark, "title-windows")
    emit_on_window_close(spark, _table_file(tables_dir, "title_messages"), f"{base}/out",
                         f"{base}/checkpoint", drain=True)
    return spark.read.parquet(f"{base}/out").select("window_start", "window_end", "messages")


def vote_tally_per_window_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_path(spark, "vote-windows")
    vote_tally_per_window(spark, _table_file(tables_dir, "vote_messages"), f"{base}/out",
                          f"{base}/checkpoint", drain=True)
    return spark.read.parquet(f"{base}/out").select("window_start", "window_end", "Vote", "votes")


def records_to_window_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_path(spark, "vote-archive")
    records_to_window_files(spark, _table_file(tables_dir, "vote_messages"), f"{base}/archive",
                            drain=True)
    return read_record_archive(spark, f"{base}/archive")


def records_to_sharded_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_path(spark, "vote-shards")
    records_to_sharded_files(spark, _table_file(tables_dir, "vote_messages"), f"{base}/archive",
                             drain=True)
    return read_record_archive(spark, f"{base}/archive", sharded=True)


def message_stream_scan_from_tables(spark: SparkSession, tables_dir: str,
                                    topic: str = "vote_messages") -> DataFrame:
    base = work_path(spark, "landing")
    schema = VOTE_TOPIC_SCHEMA if topic == "vote_messages" else TITLE_TOPIC_SCHEMA
    q = message_stream_scan(spark, _table_file(tables_dir, topic), f"{base}/raw",
                            f"{base}/checkpoint", schema)
    q.awaitTermination()
    return read_landed(spark, f"{base}/raw")


def records_to_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_path(spark, "vote-load")
    name = "votes_" + _suffix(base)
    records_to_table(spark, _table_file(tables_dir, "vote_messages"), name, f"{base}/checkpoint",
                     quarantine_path=f"{base}/quarantine", location=f"{base}/table")
    return spark.table(name).select(*vote_plans.VOTE_COLUMNS)


def vote_tally_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_path(spark, "vote-tally")
    q = vote_tally(spark, _table_file(tables_dir, "vote_messages"), f"{base}/totals",
                   f"{base}/checkpoint")
    q.awaitTermination()
    return read_totals(spark, f"{base}/totals")


def feed_to_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_path(spark, "feed-load")
    feed_to_table(spark, _table_file(tables_dir, "feed_lines"), f"{base}/posts",
                  f"{base}/checkpoint", quarantine_path=f"{base}/invalid")
    return feed_plans.post_table(spark, f"{base}/posts").read("posts")


def tracked_posts_to_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_path(spark, "feed-tracked")
    tracked_posts_to_table(spark, _table_file(tables_dir, "feed_lines"), f"{base}/posts",
                           f"{base}/checkpoint")
    return read_tracked(spark, f"{base}/posts")
