"""Passages that occur more than once in a corpus, found by seed and extend.

Every window of ``window`` words has an anchor: the least hash of its runs of ``SEED`` words.
Equal windows have equal anchors, so only windows around an anchor that also occurs elsewhere can
be repeated. The anchors are matched over the whole corpus first; around those that match, the
windows on both sides are compared, and windows that occur elsewhere merge into the longest spans
whose every window is repeated.

Documents are packed into blocks of a few megabytes. A block tells the others the distinct hashes
it has and learns which of them another block has too. However often a passage occurs, it counts
once for each block, and hashes are dealt out evenly, so that no passage makes one task larger than others.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallywind.llm.common import stored, table

#: Words in the runs that anchors are chosen from; half of the shortest allowed window.
SEED = 12
#: Bytes of text in a block.
BLOCK_BYTES = 2 << 20
#: Bytes of text for each share of the hashes, which one task compares in memory.
SHARE_BYTES = 32 << 20
#: Distinct words whose hashes a worker remembers.
REMEMBERED = 100_000

ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
BLOCKS = "block string, size long, body binary"
SETS = "block string, hashes array<long>"


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


KNOWN = WordHashes()


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring runs of words combined into one."""
    mixed = (left ^ (left >> np.uint64(32))) * ODD[0] + right
    return (mixed ^ (mixed >> np.uint64(29))) * ODD[1]


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each place, put together from runs that double."""
    out, at, power, size = None, 0, hashes, 1
    places = len(hashes) - length + 1
    while True:
        if length & size:
            part = power[at:at + places]
            out = part if out is None else joined(out, part)
            at += size
        if at == length:
            return out
        power = joined(power[:-size], power[size:])
        size *= 2


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each place."""
    places, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:places], values[width - size:width - size + places])


class Windows:
    """The windows of a block's texts: hashes, anchors and the places where they start."""

    def __init__(self, texts: list[bytes], window: int):
        words = [t.split() for t in texts]  # of bytes: splits at ASCII white space
        self.lengths = np.array([len(w) for w in words], np.int64)
        hashes = np.fromiter(map(KNOWN.__getitem__, chain.from_iterable(words)), np.uint64, int(self.lengths.sum()))
        self.ends = np.cumsum(self.lengths)
        self.places = np.zeros(0, np.int64)
        self.anchors = self.hashes = np.zeros(0, np.uint64)
        if len(hashes) >= window:
            inside = np.ones(len(hashes), bool)
            for start, end in zip(self.ends - self.lengths, self.ends):
                inside[max(start, end - window + 1):end] = False
            self.places = np.flatnonzero(inside)
            self.anchors = least(runs(hashes, SEED), window - SEED + 1)[self.places]
            self.hashes = runs(hashes, window)[self.places]

    def covered(self, repeated: np.ndarray, window: int) -> list[list[tuple[int, int]]]:
        """For each text, the merged (first, one past last) word numbers of the ``repeated`` windows."""
        change = np.zeros(int(self.lengths.sum()) + 1, np.int64)
        np.add.at(change, self.places[repeated], 1)
        np.add.at(change, self.places[repeated] + window, -1)
        hit = np.cumsum(change)[:-1] > 0
        out = []
        for start, end in zip(self.ends - self.lengths, self.ends):
            own = np.concatenate([[False], hit[start:end], [False]])
            out.append([(int(a), int(b)) for a, b in np.flatnonzero(own[1:] != own[:-1]).reshape(-1, 2)])
        return out


def blocks(docs: DataFrame, text: str) -> DataFrame:
    """The rows of ``docs`` in blocks of compressed Arrow rows, each with a name and its bytes of text."""
    def packed(rows: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            for batch in rows:
                writer.write_batch(batch)
        return pa.record_batch({"block": pa.array([uuid.uuid4().hex]), "size": pa.array([size]),
                                "body": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            lengths = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(text)], np.int64)
            start = 0
            for at, length in enumerate(lengths, 1):
                size += int(length)
                if size >= BLOCK_BYTES:
                    yield packed([*held, batch.slice(start, at - start)], size)
                    held, size, start = [], 0, at
            if start < len(lengths):
                held.append(batch.slice(start))
        if held:
            yield packed(held, size)

    return docs.mapInArrow(pack, BLOCKS)


def rows_of(body: bytes) -> pa.Table:
    return pa.ipc.open_stream(body).read_all()


def texts_of(rows: pa.Table, text: str) -> list[bytes]:
    return [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in rows.column(text)]


def lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def shared(sets: DataFrame, shares: int) -> DataFrame:
    """``(block, hashes)``: which of its distinct ``hashes`` each block has in common with another.

    Each hash belongs to one of ``shares`` shares, and a share is compared in one task.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, hashes in zip(batch.column(0), batch.column(1)):
                own = hashes.values.to_numpy().view(np.uint64)
                share = (own % np.uint64(shares)).astype(np.int64)
                order = np.argsort(share, kind="stable")
                names, starts = np.unique(share[order], return_index=True)
                yield pa.record_batch({
                    "share": pa.array(names), "block": pa.array([block.as_py()] * len(names), pa.string()),
                    "hashes": lists(np.split(own[order], starts[1:]) if len(names) else [])})

    def compare(group: pa.Table) -> pa.Table:
        hashes = group.column("hashes").combine_chunks()
        own = hashes.flatten().to_numpy()
        order = np.argsort(own)
        ranked = own[order]
        same = np.concatenate([[False], ranked[1:] == ranked[:-1], [False]])
        common = np.zeros(len(own), bool)
        common[order] = same[1:] | same[:-1]
        ends = np.cumsum(hashes.value_lengths().to_numpy())
        return pa.table({"block": group.column("block"), "hashes": lists(
            [part[keep] for part, keep in zip(np.split(own, ends[:-1]), np.split(common, ends[:-1]))])})

    dealt = sets.mapInArrow(deal, f"share long, {SETS}")
    found = dealt.groupBy("share").applyInArrow(compare, SETS)
    return found.where(F.size("hashes") > 0).groupBy("block").agg(F.flatten(F.collect_list("hashes")).alias("hashes"))


def repeated_passages(docs: DataFrame, window: int, text: str = "text", into: str = "passages") -> DataFrame:
    """``docs`` with a struct ``into``: ``n_words``, ``spans`` and ``rest``.

    Words are what ASCII white space separates. ``spans`` are the (first, one past last) word numbers
    of the longest passages whose every ``window`` words in a row also start somewhere else, in this or
    another document; ``rest`` is the text without them, its words joined by one space. A repeated row
    repeats its whole text. Null, empty and shorter texts have no spans. A column named ``into`` is
    replaced. Windows are compared by 64-bit hashes: among 10 billion windows two different ones are
    expected to agree about three times.
    """
    if window < 2 * SEED:
        raise ValueError(f"a window is at least {2 * SEED} words")
    source = docs.drop(into)
    packed = stored(blocks(source, text), "passage-blocks")
    size = packed.agg(F.sum("size")).first()[0] or 0
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = max(spread, -(-size // SHARE_BYTES))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column("block"), batch.column("body")):
                own = Windows(texts_of(rows_of(rows.as_buffer()), text), window)
                yield pa.record_batch({"block": pa.array([block.as_py()]), "hashes": lists([np.unique(own.anchors)])})

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows, seeds in zip(batch.column("block"), batch.column("body"), batch.column("hashes")):
                own = Windows(texts_of(rows_of(rows.as_buffer()), text), window)
                near = np.isin(own.anchors, seeds.values.to_numpy().view(np.uint64))
                yield pa.record_batch({"block": pa.array([block.as_py()]), "hashes": lists([np.unique(own.hashes[near])])})

    span = "struct<start: int, end: int>"
    schema = source.limit(0).withColumn(into, F.lit(None).cast(
        f"struct<n_words: long, spans: array<{span}>, rest: string>")).schema
    arrow = to_arrow_schema(schema)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, elsewhere in zip(batch.column("body"), batch.column("hashes")):
                rows = rows_of(rows.as_buffer())
                texts = texts_of(rows, text)
                own = Windows(texts, window)
                _, number, count = np.unique(own.hashes, return_inverse=True, return_counts=True)
                repeated = count[number] > 1
                if elsewhere.is_valid:
                    repeated |= np.isin(own.hashes, elsewhere.values.to_numpy().view(np.uint64))
                found = []
                for body, spans in zip(texts, own.covered(repeated, window)):
                    words = body.split()
                    n_words = len(words)
                    for start, end in reversed(spans):
                        del words[start:end]
                    found.append({"n_words": n_words, "spans": [{"start": a, "end": b} for a, b in spans],
                                  "rest": b" ".join(words).decode()})
                columns = [rows.column(n).cast(arrow.field(n).type) for n in arrow.names[:-1]]
                yield from pa.table([*columns, pa.array(found, arrow.field(into).type)], schema=arrow).to_batches()

    seeds = shared(packed.mapInArrow(anchors, SETS), shares)
    near = packed.join(seeds, "block").select("block", "body", "hashes").mapInArrow(extended, SETS)
    return packed.join(shared(near, shares), "block", "left").select("body", "hashes").mapInArrow(marked, schema)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the passages of 35 words or more that occur elsewhere."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    removed = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeated_passages(docs.select("doc_id", "text"), window=35).select(
        "doc_id", "passages.n_words", removed.alias("n_removed"),
        F.sha2(F.col("passages.rest").cast("binary"), 256).alias("kept_sha256"), "passages.spans")
