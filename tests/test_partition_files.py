"""Archives of many small partitions: one file each, replaced when written again."""

from __future__ import annotations

import os

import pytest

from tallywind.streaming.windowed import overwrite_partitions

SCHEMA = "window_key string, shard int, text string, extra map<string, string>"
ROWS = [("20240101T000000", 0, "a", {"k": "é"}), ("20240101T000000", 0, None, None), ("20240101T000000", 1, "b\n", {}),
        ("a/b=c %ü", 2, "c", None), (None, None, "d", None)]


def _stored(spark, path):
    return sorted(map(repr, spark.read.schema(SCHEMA).json(path).select("window_key", "shard", "text", "extra").collect()))


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_a_partition_holds_one_file_and_nothing_else(spark, scratch_dir, scheme):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    for _ in range(2):
        overwrite_partitions(rows, f"{scheme}{scratch_dir}/out", ["window_key", "shard"], fmt="json")
    folders = [files for at, _, files in os.walk(f"{scratch_dir}/out") if "shard=" in at]
    assert len(folders) == 4 and all(len(files) == 1 for files in folders)
    assert _stored(spark, f"{scratch_dir}/out") == sorted(map(repr, rows.collect()))


def test_writing_again_replaces_only_the_partitions_given(spark, scratch_dir):
    out = f"{scratch_dir}/out"
    overwrite_partitions(spark.createDataFrame(ROWS, SCHEMA), out, ["window_key", "shard"], fmt="json")
    new = ("20240101T000000", 0, "new", None)
    overwrite_partitions(spark.createDataFrame([new], SCHEMA), out, ["window_key", "shard"], fmt="json")
    assert _stored(spark, out) == sorted(map(repr, spark.createDataFrame([new, *ROWS[2:]], SCHEMA).collect()))


def test_files_of_another_writer_are_not_doubled(spark, scratch_dir):
    rows = spark.createDataFrame(ROWS[:1], SCHEMA)
    rows.write.partitionBy("window_key", "shard").json(f"{scratch_dir}/out")
    with pytest.raises(Exception, match="another writer"):
        overwrite_partitions(rows, f"{scratch_dir}/out", ["window_key", "shard"], fmt="json")
