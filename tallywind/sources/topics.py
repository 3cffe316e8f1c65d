"""Message topics landed as Parquet: batch reads and file streams.

A topic row is one delivery: ``message_id`` (assigned by the broker), ``event_time``
(publish time), ``received_at`` (landing time) and the raw ``value`` bytes. Arrival
order is ``(received_at, message_id)``. The same message may be delivered more than
once; :func:`first_deliveries` keeps its first arrival.

Streams read a topic folder with a declared schema (file streams never infer one),
so a new file landing in the folder becomes part of the next micro-batch. The same jobs
take a broker's topic as a streaming DataFrame with these columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallywind.operators.dedup import first_arrival
from tallywind.session import ensure_utc

# Declared schemas of the two landed topics.
VOTE_TOPIC_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("producer", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

TITLE_TOPIC_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

ARRIVAL_ORDER = ("received_at", "message_id")


def _is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names one Parquet file rather than a folder of them."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return False  # nothing landed yet: stream the path as a folder
    name = path.rstrip("/")
    return len(files) == 1 and files[0].rstrip("/").endswith(name.split("://")[-1])


def read_topic_stream(spark: SparkSession, path: str | DataFrame, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed topic folder with a declared schema.

    A streaming DataFrame in place of the path, such as a broker's topic with its columns renamed,
    is used as it is; it must have the schema's columns, and only these are read.

    A path naming one Parquet file streams that file alone: the stream watches its
    folder with a file-name filter, so no copy is made.
    """
    ensure_utc(spark)
    if isinstance(path, DataFrame):
        return path.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def first_deliveries(df: DataFrame, columns: Sequence[str],
                     deliveries_col: str | None = None) -> DataFrame:
    """One row per ``message_id``: its first arrival, with ``columns`` of that row."""
    return first_arrival(df, "message_id", columns, order=("received_at",),
                         deliveries_col=deliveries_col)
