"""Byte-level BPE by merge replay over many words at once.

The distinct words of a block of documents are laid out in one sequence of tokens. An inverted
index tells for each token that a merge can make at which places its two halves stand side by
side. Merges are applied in rank order, each at all its places; only the neighbours of a merged
pair enter the index anew. Documents are then put together from their words' tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.llm.common import table

#: What the vocabulary's texts were split by before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text whose words are encoded together.
BLOCK_CHARS = 1 << 21
#: Words that a Python worker remembers; beyond that it starts anew.
REMEMBERED = 500_000


class Merges:
    """Which tokens merge into which, and the replay of all merges over a list of words."""

    def __init__(self, ranks: dict[bytes, int]):
        halves = ((ranks.get(token[:cut]), ranks.get(token[cut:]), rank)
                  for token, rank in ranks.items() for cut in range(1, len(token)))
        left, right, rank = np.array([x for x in halves if None not in x], np.int64).reshape(-1, 3).T
        order = np.argsort(left << 32 | right)
        self.none = max(ranks.values()) + 1  # neither a token nor a rank
        self.pairs = np.append((left << 32 | right)[order], self.none << 32)
        self.into = np.append(rank[order], self.none)
        self.bytes = np.array([ranks.get(bytes([b]), self.none) for b in range(256)], np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair merges into, or ``none``."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.into[at], self.none)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words, and how many each has: again and again the pair of least rank merges, leftmost first."""
        lengths = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(lengths)
        size = int(ends[-1])
        token = np.append(self.bytes[np.frombuffer(b"".join(words), np.uint8)], self.none)
        owner = np.repeat(np.arange(len(words)), lengths)
        left, right = np.arange(-1, size), np.arange(1, size + 2)
        left[ends - lengths] = right[ends - 1] = size  # beyond a word's ends lies the last place, which merges with nothing
        pair = np.append(self.merged(token[:-1], token[right[:-1]]), self.none)
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def note(places: np.ndarray) -> None:
            """Enter places into the index under the ranks of the pairs that start there."""
            places = places[pair[places] != self.none]
            places = places[np.argsort(pair[places], kind="stable")]
            ranks = pair[places]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for start, end in zip(cuts, cuts[1:]) if len(ranks) else ():
                rank = int(ranks[start])
                if rank not in index:
                    index[rank] = []
                    heappush(waiting, rank)
                index[rank].append(places[start:end])

        def together(places: np.ndarray, rank: int) -> np.ndarray:
            """Which of the sorted places merge now: all that do not overlap, but only a word's first
            if one of its merges makes a pair of lower rank, which comes before the word's others."""
            first = np.append(True, owner[places[1:]] != owner[places[:-1]])[:len(places)]
            if first.all():
                return first
            chained = np.append(False, right[places[:-1]] == places[1:])
            number = np.arange(len(places))
            now = (number - np.maximum.accumulate(np.where(chained, 0, number))) % 2 == 0
            own = np.full(len(places), rank)
            lowest = np.minimum(self.merged(token[left[places]], own), self.merged(own, token[right[right[places]]]))
            lowest = np.minimum(lowest, self.merged(own[:1], own[:1]))
            word = np.cumsum(first) - 1
            early = np.bincount(word, lowest < rank) > 0
            return first | now & ~early[word]

        note(np.arange(size))
        while waiting:
            rank = heappop(waiting)
            places = np.unique(np.concatenate(index.pop(rank)))
            places = places[pair[places] == rank]
            now = together(places, rank)
            places, others = places[now], places[~now]
            gone = right[places]
            token[places], token[gone], pair[gone] = rank, self.none, self.none
            right[places] = right[gone]
            left[right[places]] = places
            before = left[places]
            touched = np.append(before[before < size], places)
            pair[touched] = self.merged(token[touched], token[right[touched]])
            note(np.append(touched, others))
        alive = token[:-1] != self.none
        return token[:-1][alive], np.bincount(owner[alive], minlength=len(words))


class Vocabulary:
    """Token ranks, and the words that this process has encoded before."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.merges = Merges(ranks)
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(PATTERN).findall

    def __reduce__(self):
        return Vocabulary, (self.ranks,)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [self.split(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = {p for text in pieces for p in text if p not in self.known}
        whole = {p: self.ranks.get(p.encode()) for p in new}
        self.known |= {p: rank.to_bytes(4, "little") for p, rank in whole.items() if rank is not None}
        if parts := [p for p, rank in whole.items() if rank is None]:
            tokens, counts = self.merges.replay([p.encode() for p in parts])
            packed, ends = tokens.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
            self.known |= {p: packed[start:end] for p, start, end in zip(parts, [0, *ends], ends)}
        return [b"".join(map(self.known.__getitem__, text)) for text in pieces]


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """The vocabulary of a rank file: a base64 token and its rank in each line."""
    lines = spark.read.text(path).collect()  # as many as the vocabulary has tokens
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in (
        line.value.split() for line in lines if line.value.strip())})


class Codec:
    """Columns that encode texts and decode token ids with one vocabulary."""

    def __init__(self, spark: SparkSession, path: str):
        vocabulary = load_vocabulary(spark, path)
        self.vocabulary = spark.sparkContext.broadcast(vocabulary)
        self.tokens = spark.sparkContext.broadcast(vocabulary.tokens)  # all that decoding needs

    def encode(self, text: Column) -> Column:
        """Ids of whole texts without special tokens, packed as little-endian unsigned 32-bit integers."""
        vocabulary = self.vocabulary

        @F.arrow_udf("binary")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            waiting, size = [], 0
            for batch in batches:
                for text in batch:
                    waiting.append(text.as_py().decode("utf-8", "replace"))
                    size += len(waiting[-1])
                    if size >= BLOCK_CHARS:
                        yield pa.array(vocabulary.value.encode(waiting), pa.binary())
                        waiting, size = [], 0
            yield pa.array(vocabulary.value.encode(waiting), pa.binary())

        return encoded(F.coalesce(text, F.lit("")).cast("binary"))

    def decode(self, ids: Column) -> Column:
        """The bytes that packed token ids stand for."""
        tokens = self.tokens

        def joined(ids: bytes) -> bytes:
            return b"".join(map(tokens.value.__getitem__, np.frombuffer(ids, "<u4").tolist()))

        @F.arrow_udf("binary")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for at in range(0, len(batch), 256):
                    yield pa.array([joined(i.as_py()) for i in batch[at:at + 256]], pa.binary())

        return decoded(F.coalesce(ids, F.lit(b"")))


def encode_documents(docs: DataFrame, path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with ``into``, the packed token ids of ``text``, in place of the text.

    A null text is an empty one and has no ids; repeated rows stay. A column named ``into`` is
    replaced. :meth:`Codec.decode` gives the text's UTF-8 bytes back.
    """
    ids = Codec(docs.sparkSession, path).encode(F.col(text))
    return docs.withColumn(into, ids).drop(*({text} - {into}))


def rank_file() -> str:
    """The multilingual vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    codec = Codec(spark, path or rank_file())
    ids = table(spark, folder, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    both = ids.withColumn("decoded", codec.decode(F.col("ids")))
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
