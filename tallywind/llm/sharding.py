"""Shards by jump consistent hashing: the key and the number of shards decide.

When a shard is appended, the rows that move all move into it, one in (number of shards) of all.
No ring table is kept. Everything is a Spark SQL expression.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywind.llm.common import bind, stored, table

#: The linear congruential generator of the published algorithm, modulo 2^64.
MULTIPLIER = Decimal(2862933555777941757)
WORD = Decimal(1 << 64)
HALF = Decimal(1 << 33)
#: Jumps tried at first; the expected number is the logarithm of the number of shards.
JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a long ``key``; a null key counts as 0.

    Products of the generator exceed a long, so its state is a decimal.
    """
    wide = F.coalesce(key, F.lit(0)).cast("decimal(20,0)")
    start = F.struct(F.when(wide < 0, wide + F.lit(WORD)).otherwise(wide).cast("decimal(20,0)").alias("state"),
                     F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(walk: Column) -> Column:
        state = (walk["state"] * F.lit(MULTIPLIER) + F.lit(Decimal(1))) % F.lit(WORD)
        return bind(state.cast("decimal(20,0)"), lambda s: F.struct(
            s.alias("state"), walk["next"].alias("at"),
            F.floor((walk["next"] + 1) * (F.lit(float(1 << 31)) / (
                ((s - s % F.lit(HALF)) / F.lit(HALF)).cast("double") + 1))).cast("long").alias("next")))

    def walked(start: Column, jumps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start,
                           lambda walk, _: F.when(walk["next"] < shards, jump(walk)).otherwise(walk))

    return bind(walked(start, min(JUMPS, shards)), lambda walk: F.when(
        walk["next"] >= shards, walk["at"]).otherwise(walked(walk, shards)["at"])).cast("int")


def numbered(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """``rows`` with gapless numbers from 0 within each ``shard``.

    A shard is cut into slices by a hash of ``order``; rows are ranked within a slice and start
    after the rows of the slices before, so no task sees a whole shard.
    """
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    before = Window.partitionBy(shard).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(shard, "slice").count().select(
        shard, "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(shard, "slice").orderBy(*order))
    return rows.withColumn(slot, within - 1).join(starts, [shard, "slice"]).withColumn(
        slot, (F.col(slot) + F.col("start")).cast("long")).drop("slice", "start")


def place_documents(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard`` of every row.

    ``size`` is the text's UTF-8 bytes plus 16, ``grown_shard`` the shard once there is one more.
    A null text is an empty one. A null id counts as 0; rows with equal ids share a shard and have
    slots of their own. Other columns of ``docs`` are not read.
    """
    body, key = F.coalesce(F.col(text), F.lit("")), F.col(doc_id)
    placed = stored(docs.select(
        key.alias("doc_id"), (F.octet_length(body) + F.lit(16).cast("long")).alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        jump_shard(key, shards).alias("shard"), jump_shard(key, shards + 1).alias("grown_shard")), "shards")
    return numbered(placed, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards."""
    return place_documents(table(spark, folder, "documents"), 40)
