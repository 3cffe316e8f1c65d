"""Text lines: the landed line table, or raw text files.

The line table holds ``file_path``, ``line_no`` and ``value`` (the line without its
break). Raw text files are read with Spark's text source, one row per line, which
also accepts globs and compressed files; their path comes from the file metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.session import ensure_utc


def read_text_lines(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read lines as ``(file_path, value)``; ``line_no`` too when the source has it.

    ``fmt`` is ``"parquet"`` for a landed line table or ``"text"`` for raw text files;
    by default a ``.parquet`` path is a table and anything else is text.
    """
    ensure_utc(spark)
    if fmt is None:
        fmt = "parquet" if path.rstrip("/").endswith(".parquet") else "text"
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt != "text":
        raise ValueError(f"unknown text source format {fmt!r}")
    lines = spark.read.text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_path"), "value")
