"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where over half of its shingles' hashes have it set.
Documents are linked when their fingerprints differ in at most ``radius`` bits, and a group
is what chains of links join.

Two fingerprints within the radius differ in at most ``radius`` of their eight bytes. Each
distinct fingerprint is therefore dealt out once for every choice of that many bytes, keyed
by the others: partners meet under one key at least, and what meets under one key differs in
those bytes alone, so with a radius of 2 no key ever has over 65,536 fingerprints, however
many copies the corpus holds. Bit-sliced comparison finds the links under each key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.llm.bitslice import spanning_links
from tallywind.llm.common import stored, table, unused_name
from tallywind.llm.components import components

SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a UTF-8 text as a signed long; 0 for a text without words."""
    words = text.lower().split()  # of bytes: lower-cases A-Z, splits at ASCII white space
    if not words:
        return 0
    length = min(shingle, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(length))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in joined), ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at:at + BLOCK].view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def simhash(text: Column, shingle: int) -> Column:
    """Fingerprints of whole texts: words in lower case, shingles of ``shingle`` words, repeats
    included. A shorter text is one shingle; a null text is an empty one."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return prints(F.coalesce(text, F.lit("")).cast("binary"))


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs ``(u, v)`` of the distinct ``fingerprint`` values that join all within the radius."""
    if not 1 <= radius <= 3:
        raise ValueError("the radius is 1 to 3 bits")
    fixed = [sum(0xFF << 8 * b for b in range(8) if b not in free) for free in combinations(range(8), radius)]
    fixed = [mask - (1 << 64) if mask >> 63 else mask for mask in fixed]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in fixed))).alias("choice", "rest"))
    groups = keyed.groupBy("choice", "rest").agg(F.collect_list("fingerprint").alias("members")).where(
        F.size("members") > 1).select("members")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            values, ends = members.flatten().to_numpy(), np.cumsum(members.value_lengths().to_numpy())
            found = []
            for start, end in zip([0, *ends[:-1]], ends):
                group = values[start:end]
                pairs = spanning_links(group.view(np.uint64), radius)
                found += [(group[a], group[b]) for a, b in pairs]
            u, v = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"u": pa.array(u), "v": pa.array(v)})

    return groups.mapInArrow(compare, "u long, v long")


def fingerprint_groups(prints: DataFrame, radius: int) -> DataFrame:
    """``(fingerprint, group, component_id)`` of the distinct fingerprints of ``prints``.

    ``prints`` has ``fingerprint`` and ``doc_id``. ``group`` is a fingerprint that names the
    group, ``component_id`` its smallest id; null ids count only where there is no other.
    """
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    joined = components(links(distinct, radius))
    named = distinct.join(joined, distinct["fingerprint"] == joined["u"], "left").select(
        "fingerprint", "least", F.coalesce("v", "fingerprint").alias("group"))
    heads = named.groupBy("group").agg(F.min("least").alias("component_id"))
    return named.join(heads, "group").select("fingerprint", "group", "component_id")


def near_duplicates(docs: DataFrame, shingle: int, radius: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id among the documents that chains of links join, null
    where all their ids are null. Texts without words have fingerprint 0 and are linked like any
    other. Repeated rows stay. Other columns of ``docs`` are not read.
    """
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle).alias("fingerprint")),
                    "simhash-prints")
    return prints.join(fingerprint_groups(prints, radius), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int, radius: int, doc_id: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """One row of ``docs`` per near-duplicate group: that with the smallest id, null ids last.

    Of repeated rows that share this id, one stays.
    """
    own, key = unused_name(docs, "own_fingerprint"), unused_name(docs, "own_key")
    rows = stored(docs.withColumns({own: simhash(F.col(text), shingle),
                                    key: F.coalesce(F.col(doc_id).cast("string"), F.lit(""))}), "simhash-rows")
    prints = rows.select(F.col(own).alias("fingerprint"), F.col(key).alias("key"), F.col(doc_id).alias("doc_id"))
    first = prints.join(fingerprint_groups(prints, radius), "fingerprint").groupBy("group").agg(F.min(
        F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint", "key")).alias("first"))
    first = first.select(F.col("first.fingerprint").alias(own), F.col("first.key").alias(key))
    return rows.join(first, [own, key], "left_semi").dropDuplicates([own, key]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: shingles of three words, two bits."""
    groups = near_duplicates(table(spark, folder, "documents"), shingle=3, radius=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")
