"""File sinks: text lines, per-window JSON archives and topic folders.

Window archives are partitioned by ``window_key`` (the start as ``yyyyMMdd'T'HHmmss``),
a unique, sortable folder name; the ``HH:MM`` label of a window is not unique across
days, so it is only ever used for display.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

# JSON writer option: keep all six fraction digits of timestamps.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

#: Characters that Spark escapes in the names of partition folders.
ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
RECORDS = "records.json"


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a folder of the local or a mounted disk; None if it lies in another store."""
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    if (urlsplit(path).scheme or urlsplit(default).scheme) != "file":
        return None
    return os.path.abspath(re.sub("^file:/+", "/", path))


def write_partition_files(df: DataFrame, folder: str, partition_cols: Sequence[str], writers: int,
                          options: Mapping[str, str] | None = None) -> None:
    """Write one JSON file per partition of ``df`` under ``folder``, a disk that all machines share.

    Spark's own writer starts a process for every file, checksum and folder that it makes on such a disk, and moves
    the partitions one after the other at the end; with many small partitions that takes nearly all the time. Here each task
    writes its files under hidden names and renames them when they are whole, so a repeated task or
    batch replaces its files. A partition that holds files of another writer is refused.
    """
    names = list(partition_cols)
    fields = F.struct(*(c for c in df.columns if c not in names))
    lines = df.select(*(F.col(c).cast("string").alias(c) for c in names),
                      F.to_json(fields, dict(options or {})).cast("binary").alias("line"))

    def label(value: str | None) -> str:
        return ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", value) if value else "__HIVE_DEFAULT_PARTITION__"

    def write(rows: Iterable[Row]) -> None:   # names nothing of this library, which workers need not have
        for values, group in groupby(rows, key=lambda row: row[:-1]):
            at = "/".join([folder, *(f"{n}={label(v)}" for n, v in zip(names, values))])
            os.makedirs(at, exist_ok=True)
            if other := [f for f in os.listdir(at) if f != RECORDS and not f.startswith((".", "_"))]:
                raise FileExistsError(f"{at} holds {other[0]}, which another writer made")
            own = f"{at}/.{uuid.uuid4().hex}"
            with open(own, "wb") as out:
                out.writelines(bytes(row[-1]) + b"\n" for row in group)
            os.replace(own, f"{at}/{RECORDS}")

    os.makedirs(folder, exist_ok=True)
    lines.repartition(writers, *names).sortWithinPartitions(*names).foreachPartition(write)


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """One line per row, unordered; each task writes its own part file."""
    df.select(column).write.mode(mode).text(path)


def read_text_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", column)


def write_topic(df: DataFrame, path: str, source_id: str, mode: str = "append") -> None:
    """Publish ``(event_time, value)`` messages to a topic folder readable as a stream.

    A message's id is a hash of its source row's id, its content and, where equal rows
    repeat, its number among them: repeats stay messages of their own, and a retry gives the
    same ids. Messages are received when they are published.
    """
    same = [source_id, "event_time", "value"]
    copy = F.row_number().over(Window.partitionBy(*same).orderBy("event_time"))
    (df.withColumn("copy", copy).select(
        F.xxhash64(*same, "copy").alias("message_id"), "event_time",
        F.col("event_time").alias("received_at"), "value").write.mode(mode).parquet(path))

