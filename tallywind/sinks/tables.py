"""Typed, append-only tables with required fields.

Parquet does not enforce ``NOT NULL``, so the load checks required fields itself:
:func:`require_fields` fails the job on the first null. Tables are
created on first use with their declared schema; every later run appends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schemas of the tables the jobs load.
WORDCOUNT_TABLE_DDL = "date TIMESTAMP_NTZ, word_name STRING, count BIGINT"
VOTE_TABLE_DDL = ("Date TIMESTAMP_NTZ, Number BIGINT, Vote STRING, "
                  "DataflowTimestamp TIMESTAMP, WindowStart TIMESTAMP")


def create_table_if_absent(spark: SparkSession, name: str, ddl: str,
                           location: str | None = None,
                           partitioned_by: Sequence[str] | None = None) -> None:
    """Create a Parquet table with the declared columns unless it exists."""
    where = f" LOCATION '{location}'" if location else ""
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{parts}{where}")


def require_fields(df: DataFrame, fields: Sequence[str], table: str = "table") -> DataFrame:
    """Fail the job when a required field is null; other rows pass unchanged."""
    checked = []
    for c in df.columns:
        if c in fields:
            checked.append(F.when(F.col(c).isNull(), F.raise_error(
                F.lit(f"required field {c} of {table} is null"))).otherwise(F.col(c)).alias(c))
        else:
            checked.append(F.col(c))
    return df.select(*checked)


def append_to_table(df: DataFrame, name: str, required: Sequence[str] | None = None) -> None:
    """Append rows to an existing table, by column name, checking required fields."""
    spark = df.sparkSession
    target_cols = spark.table(name).columns
    out = df.select(*target_cols)
    if required:
        out = require_fields(out, required, name)
    out.write.mode("append").insertInto(name)


def save_bucketed(df: DataFrame, table: str, key: str, buckets: int,
                  location: str | None = None, sort_by: Sequence[str] = ()) -> None:
    """Store ``df`` as a Parquet table bucketed (and sorted) by ``key``.

    Jobs that group or join by ``key`` over the stored table read every bucket in one
    task and need no shuffle; a landed topic that many jobs deduplicate by message id
    pays for the exchange once, here, instead of once per job.
    """
    writer = df.write.mode("overwrite").bucketBy(int(buckets), key).sortBy(key, *sort_by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
