"""Upkeep of a window archive: an audit against its topic, and compaction by hour.

An archive is read as lines with ``file_path`` (ending in ``<window key>/<file>``), ``line_no`` and
``value``. A line that is exactly one JSON object is a record; others are quarantined.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.functions import feed as fd
from tallywind.functions import payload, timefmt
from tallywind.operators.dedup import first_arrival
from tallywind.plans import votes
from tallywind.session import work_path
from tallywind.sources.tables import read_table

RUNOFF_ARCHIVE = "runoff_archive"
RECORD_KEYS = ("Date", "Number", "Vote", "DataflowTimestamp", "WindowStart")
#: Records of one file of a compacted hour.
RECORDS_PER_FILE = 5_000_000


def archive_lines(lines: DataFrame) -> DataFrame:
    """Lines with their ``window_key`` and ``fields``, null where the line is no record."""
    parsed = lines.select("*", F.explode(F.array(fd.parse_line("value"))).alias("doc"))
    return parsed.select(
        "file_path", "line_no", "value", F.element_at(F.split("file_path", "/"), -2).alias("window_key"),
        F.when(fd.is_object(F.col("doc")), F.from_json("value", "map<string,string>")).alias("fields"))


def window_archive_audit(messages: DataFrame, lines: DataFrame, window_size_minutes: float = 0.5) -> DataFrame:
    """Per window: accepted messages, written records, and those of either without a partner.

    A message and a record are partners when their date, number, vote and publish time agree as
    text. Equal ones are counted on both sides, so nothing is paired row by row.
    """
    size = timefmt.window_seconds_from_minutes(window_size_minutes)
    firsts = first_arrival(messages, "message_id", ["event_time", "value"], order=("received_at",))
    accepted = votes.parse_votes(firsts).where(payload.archivable("reason")).select(
        timefmt.window_start("event_time", size).alias("window_start"),
        F.explode(F.array(payload.record_fields("value", "obj"))).alias("fields"),
        timefmt.format_utc_timestamp("event_time").alias("published"))
    sent = accepted.select("window_start", *(F.col("fields")[k].alias(k) for k in RECORD_KEYS[:3]),
                           "published", F.lit(1).alias("accepted"), F.lit(0).alias("written"))
    records = archive_lines(lines).where("fields is not null")
    written = records.select(
        F.to_timestamp("window_key", timefmt.WINDOW_KEY_FORMAT).alias("window_start"),
        *(F.col("fields")[k].alias(k) for k in RECORD_KEYS[:3]),
        F.col("fields")["DataflowTimestamp"].alias("published"), F.lit(0).alias("accepted"), F.lit(1).alias("written"))
    pairs = sent.union(written).groupBy("window_start", *RECORD_KEYS[:3], "published").agg(
        F.sum("accepted").alias("accepted"), F.sum("written").alias("written"))
    return pairs.groupBy("window_start").agg(
        F.sum("accepted").alias("accepted"), F.sum("written").alias("written"),
        F.sum(F.greatest(F.col("accepted") - F.col("written"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("written") - F.col("accepted"), F.lit(0))).alias("surplus"))


def window_archive_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_archive_audit(read_table(spark, tables_dir, votes.RUNOFF_MESSAGES),
                                read_table(spark, tables_dir, RUNOFF_ARCHIVE))


def window_archive_compaction(lines: DataFrame, output: str, records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Write the records of each hour to one file, more for hours beyond ``records_per_file``.

    Each run writes a folder of its own; once that is whole, one row in ``<output>/current`` makes it
    the one that :func:`read_compacted` reads, so readers see the old hours or the new ones.
    Unreadable lines go to the run's ``quarantine``.
    """
    spark = lines.sparkSession
    run = uuid.uuid4().hex
    read = archive_lines(lines)
    fields = F.col("fields")
    records = read.where("fields is not null").select(
        F.substring("window_key", 1, 11).alias("hour_key"), "window_key", *(fields[k].alias(k) for k in RECORD_KEYS),
        F.map_filter(fields, lambda k, _v: ~k.isin(*RECORD_KEYS)).alias("extra"), "file_path", "line_no")
    files = records.groupBy("hour_key").agg(F.ceil(F.count(F.lit(1)) / records_per_file).alias("files"))
    part = F.pmod(F.xxhash64("file_path", "line_no"), F.col("files"))
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (records.join(files, "hour_key").withColumn("part", part).repartition(writers, "hour_key", "part")
     .drop("files", "part", "file_path", "line_no").write.partitionBy("hour_key").parquet(f"{output}/{run}/records"))
    read.where("fields is null").select("file_path", "line_no", "value").write.parquet(f"{output}/{run}/quarantine")
    spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("at")).write.mode("append").parquet(
        f"{output}/current")
    return read_compacted(spark, output)


def read_compacted(spark: SparkSession, output: str) -> DataFrame:
    """The records of the last complete compaction."""
    run = spark.read.parquet(f"{output}/current").agg(F.max_by("run", "at")).first()[0]
    schema = ", ".join(["window_key string", *(f"{k} string" for k in RECORD_KEYS), "extra map<string,string>", "hour_key string"])
    return spark.read.schema(schema).parquet(f"{output}/{run}/records").select(
        "hour_key", "window_key", *RECORD_KEYS, "extra")


def window_archive_compaction_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_archive_compaction(read_table(spark, tables_dir, RUNOFF_ARCHIVE), work_path(spark, "compacted"))
