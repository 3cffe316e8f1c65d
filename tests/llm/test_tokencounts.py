"""Tokens by section against a token-by-token count."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tallywind.llm import bpe, tokencounts


def test_each_token_counts_where_its_middle_byte_lies(spark):
    texts = [None, "", "\n\n", "one line", "first  \n  second\n\n\nthird\n", "é\n中文字\n😀", "x" * 9000 + "\n" + "end"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    codec = bpe.Codec(spark, bpe.rank_file())
    body = F.col("text").cast("binary")
    rows = rows.select("i", codec.encode(F.col("text")).alias("ids"), tokencounts.line_spans(body).alias("spans"))
    tokens = codec.vocabulary.value.tokens
    for row in rows.withColumn("n", tokencounts.attributed(codec, F.col("ids"), F.col("spans"))).collect():
        text, at, wanted = (texts[row.i] or "").encode(), 0, [0] * len(row.spans)
        assert [text[s.start:s.end] for s in row.spans] == [line for line in text.split(b"\n") if line]
        for token in np.frombuffer(row.ids, "<u4"):
            size = len(tokens[token])
            middle = at + (size - 1) // 2
            wanted = [n + (s.start <= middle < s.end) for n, s in zip(wanted, row.spans)]
            at += size
        assert at == len(text) and row.n == wanted
