"""Readers for the landed Parquet tables.

Each table lives at ``<folder>/<name>.parquet``. Readers select only the columns a
job uses, so the scan's read schema is pruned to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywind.session import ensure_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table, keeping only ``columns`` when given."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
