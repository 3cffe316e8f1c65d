"""Benchmark decontamination: find every passage that documents share with benchmark items.

The documents of each task are indexed in shards of bounded size. Words that no benchmark item
has cannot be part of a shared passage, so runs of them are single separators of the index, and
runs of known words too short for any window are left out as well. The windows of the benchmark
are searched in every shard; the words of all occurrences merge into removal spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallywind.llm.common import stored, table, unused_name
from tallywind.llm.fmindex import FMIndex

WINDOW = 10
#: Bytes of text in one shard's index.
SHARD_BYTES = 24 << 20
#: Benchmark windows sent to the executors at once; more take further passes over the documents.
WINDOWS_AT_ONCE = 500_000

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates words.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                 for b in range(256))
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                                     T.StructField("end", T.IntegerType())]))),
    T.StructField("items", T.ArrayType(T.StringType()))])
ARROW_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                         ("items", pa.list_(pa.string()))])


def words_of(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


def window_blocks(items: DataFrame) -> Iterator[list[tuple[tuple[bytes, ...], str]]]:
    """(window, item id) pairs of the ``item_id`` and ``text`` rows, in blocks of bounded size."""
    block = []
    for item_id, text in items.toLocalIterator():
        words = words_of((text or "").encode())
        for at in range(max(1, len(words) - WINDOW + 1) if words else 0):
            block.append((tuple(words[at:at + WINDOW]), item_id or ""))
            if len(block) == WINDOWS_AT_ONCE:
                yield block
                block = []
    yield block


class Phrases:
    """A block of windows as rows of word numbers, each with the ids of its items."""

    def __init__(self, block: list[tuple[tuple[bytes, ...], str]]):
        owners: dict[tuple[bytes, ...], set[str]] = {}
        for window, item in block:
            owners.setdefault(window, set()).add(item)
        self.items = [sorted(x) for x in owners.values()]
        self.numbers = {w: n for n, w in enumerate(dict.fromkeys(w for window in owners for w in window), 1)}
        self.lengths = np.array([len(window) for window in owners], np.int64)
        self.rows = np.zeros((len(owners), WINDOW), np.int64)
        for row, window in enumerate(owners):
            self.rows[row, WINDOW - len(window):] = [self.numbers[w] for w in window]


def indexed_text(symbols: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of known words of ``shortest`` words or more, a separator after each, and their places."""
    known = np.concatenate([[False], symbols > 0, [False]])
    edges = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= shortest]
    lengths = edges[:, 1] - edges[:, 0] + 1
    ends = np.cumsum(lengths)
    places = np.arange(lengths.sum()) + np.repeat(edges[:, 0] - (ends - lengths), lengths)
    text = symbols[np.minimum(places, len(symbols) - 1)]
    text[ends - 1] = 0
    return text, places


def search_shard(texts: list[bytes], phrases: Phrases) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
    """Per text: its number of words, the merged spans of words hit, and the items found."""
    parts = []
    for text in texts:
        words = words_of(text)
        parts += [np.fromiter(map(phrases.numbers.get, words, repeat(0)), np.int32, len(words)), np.zeros(1, np.int32)]
    starts = np.cumsum([0] + [len(p) for p in parts])[:-1:2]  # a separator follows each text
    found = [(len(p), [], set()) for p in parts[::2]]
    if not parts or not len(phrases.rows):
        return found
    symbols = np.concatenate(parts)
    text, places = indexed_text(symbols, int(phrases.lengths.min()))
    if not len(text):
        return found
    index = FMIndex(text, len(phrases.numbers))
    low, high = index.search(phrases.rows)
    hit = np.flatnonzero(low < high)
    counts = (high - low)[hit]
    window = np.repeat(hit, counts)
    rows = np.arange(counts.sum()) + np.repeat(low[hit] - (np.cumsum(counts) - counts), counts)
    at = places[index.locate(rows)]

    cover = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + phrases.lengths[window], -1)
    covered = np.concatenate([[False], np.cumsum(cover) > 0])
    for start, end in np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2):
        doc = int(np.searchsorted(starts, start, "right")) - 1
        found[doc][1].append((int(start - starts[doc]), int(end - starts[doc])))
    owners = np.searchsorted(starts, at, "right") - 1
    for doc, row in np.unique(np.stack([owners, window], axis=1), axis=0):
        found[doc][2].update(phrases.items[row])
    return found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def search(docs: DataFrame, text: str, block: list, into: str) -> DataFrame:
    """``docs`` with ``into``, to which what the block's windows hit is added."""
    phrases = docs.sparkSession.sparkContext.broadcast(Phrases(block))

    def answered(texts: list[bytes], earlier: list[dict | None]) -> pa.Array:
        rows = []
        for (n, spans, items), old in zip(search_shard(texts, phrases.value), earlier):
            old = old or {"spans": [], "items": []}
            spans = merged(spans + [(s["start"], s["end"]) for s in old["spans"]])
            rows.append({"n_words": n, "spans": [{"start": a, "end": b} for a, b in spans],
                         "items": sorted({*items, *old["items"]})})
        return pa.array(rows, ARROW_FOUND)

    @F.arrow_udf(FOUND)
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        texts, earlier, size = [], [], 0
        for bodies, old in batches:
            for body, was in zip(bodies, old):
                texts.append(body.as_py())
                earlier.append(was.as_py())
                size += len(texts[-1])
                if size >= SHARD_BYTES:
                    yield answered(texts, earlier)
                    texts, earlier, size = [], [], 0
        yield answered(texts, earlier)

    old = F.col(into) if into in docs.columns else F.lit(None).cast(FOUND)
    return docs.withColumn(into, found(F.coalesce(F.col(text), F.lit("")).cast("binary"), old))


def benchmark_overlap(docs: DataFrame, items: DataFrame, text: str = "text", into: str = "overlap") -> DataFrame:
    """``docs`` with a struct ``into``: ``n_words``, ``spans`` and ``items``.

    ``items`` has ``item_id`` and ``text``. Every 10 consecutive words of an item are a window; an
    item of fewer words is one window. ``spans`` are the merged (first, one past last) word numbers
    that lie in occurrences of windows, ``items`` the ids, as text, of the items they belong to.
    Null and empty texts have no words. An item without an id is listed as an empty id; items that
    share an id count as one. A column named ``into`` is replaced. Benchmarks of more than
    ``WINDOWS_AT_ONCE`` windows take several passes, each written to the shared folder.
    """
    out = docs.drop(into)
    for number, block in enumerate(window_blocks(items.select(F.col("item_id").cast("string"), "text"))):
        out = search(stored(out, "overlap") if number else out, text, block, into)
    return out


def without_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that share a window with a benchmark item."""
    into = unused_name(docs, "overlap")
    return benchmark_overlap(docs, items, text, into).where(F.size(F.col(into)["items"]) == 0).drop(into)


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without what lies from the first to the last word of each span of word numbers."""
    words = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(TO_WORDS))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:words[start][0]])
        at = words[end - 1][1]
    return b"".join([*kept, text[at:]])


def without_passages(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the passages that they share with benchmark items cut out of their ``text``.

    The rest of a text stays as it is. Documents of which no word is left are dropped; others, also those
    that never had a word, stay. Texts of other documents are unchanged.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([without_spans(t.as_buffer().to_pybytes(), [(s["start"], s["end"]) for s in own.as_py()]).decode()
                         for t, own in zip(texts, spans)], pa.string())

    into = unused_name(docs, "overlap")
    found = benchmark_overlap(docs, items, text, into)
    spans = F.col(into)["spans"]
    hit = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    left = found.where((hit == 0) | (hit < F.col(into)["n_words"]))
    return left.withColumn(text, F.when(F.size(spans) == 0, F.col(text)).otherwise(
        cut(F.coalesce(F.col(text), F.lit("")), spans))).select(*docs.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document shares with the benchmark, and the items they come from."""
    found = benchmark_overlap(table(spark, folder, "documents").select("doc_id", "text"),
                              table(spark, folder, "benchmark"))
    hit = F.aggregate("overlap.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "overlap.n_words", hit.alias("n_hit"), F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("overlap.items"), ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"), "overlap.spans")
