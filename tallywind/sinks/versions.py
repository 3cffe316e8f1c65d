"""Tables whose current files are named by a list, so that a change appears in one step.

A :class:`VersionedTables` folder holds one or more tables. Their rows lie in parts (a day, a
bucket), and a part in pieces: folders of Parquet files that never change. A commit writes new
pieces first and then the next numbered list of all current pieces, one row in one file. A reader
sees the tables as of one list: before the commit or after it, in all tables at once.

* Appends, replaced parts and dropped parts can be mixed in a commit, together with facts: numbers
  such as the last micro-batch applied, by which a repeated batch is recognised.
* Once a part has ``FAN_IN`` pieces of one size class, they are merged into one of the next, so a
  part that grew in n appends has at most about ``FAN_IN * log(n)`` pieces.
* Superseded pieces and lists stay on disk for readers that still use them; no job lists them.
* One job at a time may write to a folder; a second one fails when it finds its number taken.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FAN_IN = 8
#: The column that names a row's part in what is written.
PART = "part_of"
LIST = ("pieces ARRAY<STRUCT<table_name: STRING, part: STRING, folder: STRING, level: INT>>, "
        "facts MAP<STRING, BIGINT>")


def day_part(time: Column) -> Column:
    """The part of a row by the UTC day of ``time``; rows without a time share one part."""
    return F.coalesce(F.date_format(time, "yyyy-MM-dd"), F.lit("none"))


class Piece(NamedTuple):
    table: str
    part: str
    folder: str
    level: int


class VersionedTables:
    """The tables under ``path``; ``schemas`` gives the columns of each as DDL."""

    def __init__(self, spark: SparkSession, path: str, schemas: Mapping[str, str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schemas = dict(schemas)
        self.number = 0
        self.pieces: list[Piece] = []
        self.facts: dict[str, int] = {}
        self.refresh()

    def _load(self, number: int) -> bool:
        """Take over the list of that number, if it exists."""
        try:
            row = self.spark.read.schema(LIST).parquet(f"{self.path}/lists/{number}").first()
        except AnalysisException:
            return False
        if row is None:
            return False
        self.number, self.facts = number, dict(row["facts"])
        self.pieces = [Piece(*p) for p in row["pieces"]]
        return True

    def refresh(self) -> None:
        """Find the latest list, from the last one known, by steps that double and then halve."""
        step = 1
        while self._load(self.number + step):
            step *= 2
        while step > 1:
            step //= 2
            self._load(self.number + step)

    def parts(self, table: str) -> set[str]:
        return {p.part for p in self.pieces if p.table == table}

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """The table's current rows, of the named parts only if given."""
        wanted = None if parts is None else set(parts)
        folders = [p.folder for p in self.pieces if p.table == table and (wanted is None or p.part in wanted)]
        return self._rows(table, folders)

    def _rows(self, table: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*(f"{self.path}/{f}" for f in folders))

    def _write(self, table: str, rows: DataFrame, level: int = 0) -> list[Piece]:
        folder = f"{table}/{uuid.uuid4().hex}"
        columns = self.spark.createDataFrame([], self.schemas[table]).columns
        rows.select(*columns, F.col(PART).cast("string")).write.partitionBy(PART).parquet(f"{self.path}/{folder}")
        try:
            found = self.spark.read.schema(f"{PART} STRING").parquet(f"{self.path}/{folder}").distinct().collect()
        except AnalysisException:  # no row, no file
            return []
        return [Piece(table, r[0], f"{folder}/{PART}={r[0]}", level) for r in found]

    def _merged(self, pieces: list[Piece]) -> list[Piece]:
        classes = defaultdict(list)
        for piece in pieces:
            classes[piece.table, piece.part, piece.level].append(piece)
        full = next((group for group in classes.values() if len(group) >= FAN_IN), None)
        if full is None:
            return pieces
        first = full[0]
        rows = self._rows(first.table, [p.folder for p in full]).withColumn(PART, F.lit(first.part))
        return self._merged([p for p in pieces if p not in full] + self._write(first.table, rows, first.level + 1))

    def commit(self, added: Mapping[str, DataFrame] | None = None,
               dropped: Mapping[str, Iterable[str]] | None = None, facts: Mapping[str, int] | None = None) -> None:
        """Drop the named parts of each table, add rows, and set facts, all at once.

        Added rows carry their part, a text of letters, digits and dashes, in the column ``PART``. The rows
        may be read from the parts that are dropped. Nothing is visible before the new list is written.
        """
        gone = {(table, part) for table, parts in (dropped or {}).items() for part in parts}
        pieces = [p for p in self.pieces if (p.table, p.part) not in gone]
        for table, rows in (added or {}).items():
            pieces += self._write(table, rows)
        pieces = self._merged(pieces)
        facts = {**self.facts, **(facts or {})}
        (self.spark.createDataFrame([([tuple(p) for p in pieces], facts)], LIST).coalesce(1)
         .write.parquet(f"{self.path}/lists/{self.number + 1}"))
        self.number, self.pieces, self.facts = self.number + 1, pieces, facts

    def unseen(self, rows: DataFrame, table: str, key: str) -> DataFrame:
        """The ``rows`` whose ``key`` is not in the table yet; nulls count as equal.

        A repeat must carry the same part as the row it repeats: only the parts of ``rows`` are read,
        so the cost does not grow with the age of the table, and a repeat is found however late it comes.
        """
        parts = [r[0] for r in rows.select(PART).distinct().collect()]
        known = self.read(table, parts).select(F.col(key).alias("known_key"))
        return rows.join(known, F.col(key).eqNullSafe(F.col("known_key")), "left_anti")

    def publish(self, table: str, name: str) -> None:
        """Let the catalog name ``name`` show the table's current rows; replaces the view in one step."""
        folders = [p.folder.removeprefix(f"{table}/") for p in self.pieces if p.table == table]
        fields = self.spark.createDataFrame([], self.schemas[table]).schema.fields
        if folders:
            body = ", ".join(f"`{f.name}`" for f in fields)
            source = f" FROM parquet.`{self.path}/{table}/{{{','.join(folders)}}}`"
        else:
            body = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
            source = " WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {body}{source}")
