"""Jump consistent hashing against the published loop, and gapless slots."""

from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from tallywind.llm import sharding


def jump(key: int, shards: int) -> int:
    key, at, following = key % 2**64, -1, 0
    while following < shards:
        at = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((at + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return at


def test_shards_follow_the_published_algorithm(spark):
    keys = [*range(300), -1, -2**63, 2**63 - 1, 10**18]
    rows = spark.createDataFrame([(k,) for k in keys], "k long")
    for shards in (1, 2, 40, 1000):
        got = rows.select("k", sharding.jump_shard(F.col("k"), shards).alias("s")).collect()
        assert all(r.s == jump(r.k, shards) for r in got)


def test_placement(spark):
    texts = ["abc", "é", None, "", "abc"]
    data = [(i % 90 if i % 10 else None, texts[i % 5], "x") for i in range(400)]
    docs = spark.createDataFrame(data, "doc_id long, text string, slot string")
    got = sharding.place_documents(docs, 7).collect()
    assert len(got) == len(data)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.shard == jump(r.doc_id or 0, 7) and r.grown_shard in (r.shard, 7)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted((r.size, r.text_crc32) for r in got) == sorted(
        (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for _, t, _ in data)
    assert sharding.place_documents(docs.limit(0), 7).count() == 0
