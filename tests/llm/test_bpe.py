"""Merge replay against the tiktoken library."""

from __future__ import annotations

import base64
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from tallywind.llm import bpe


def texts_for_test():
    """Invented texts: mixed scripts, long runs of one character, odd white space."""
    rng = random.Random(4)
    parts = ["a", "b", "ab", "th", "the", " ", "  ", "=", "====", "中", "文", "é", "er", "'s", "\n", "\t", "7", "😀", "́", "\x00", " ", "Ǆ"]
    return [None, "", " ", "ab" * 20_000 + " " + "=" * 9_000, "<|endoftext|>",
            *("".join(rng.choice(parts) for _ in range(rng.randrange(200))) for _ in range(1500))]


def test_ids_equal_the_library_and_decode_back(spark):
    path = bpe.rank_file()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = texts_for_test()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    encoded = bpe.encode_documents(docs, path)
    assert encoded.columns == ["doc_id", "token_ids"]
    rows = encoded.withColumn("back", bpe.Codec(spark, path).decode(F.col("token_ids"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.back) == text.encode()
    assert bpe.encode_documents(docs.limit(0), path).count() == 0


def test_a_merge_of_lower_rank_comes_first():
    """Invented ranks in which a merge makes a pair that outranks the word's other merges."""
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 300, b"ab": 301, b"ca": 302, b"abab": 303, b"abcab": 304}
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    merges = bpe.Merges(ranks)
    rng = random.Random(1)
    words = ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 30))) for _ in range(3000)]
    tokens, counts = merges.replay([w.encode() for w in words])
    ends = np.cumsum(counts)
    for word, start, end in zip(words, [0, *ends], ends):
        assert tokens[start:end].tolist() == library.encode_ordinary(word), word
