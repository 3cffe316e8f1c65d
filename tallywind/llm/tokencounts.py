"""Token counts by section, from one encoding of the whole document.

Encoding sections by themselves would cut tokens at their edges. Here the document is encoded once;
every token covers a span of the text's bytes, and an interval join with the sections' spans counts
it where its middle byte lies (the earlier one of two). Tokens in no section are counted apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.llm.bpe import Codec, rank_file
from tallywind.llm.common import table

SPANS = "array<struct<start:int,end:int>>"


def line_spans(text: Column) -> Column:
    """The byte spans of a binary UTF-8 text's lines, without the line feeds; empty lines have none."""
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        found = [np.zeros((2, 0), np.int32)]
        for text in texts:
            body = np.frombuffer(text.as_py() or b"", np.uint8)
            ends = np.append(np.flatnonzero(body == 10), len(body))
            starts = np.append(0, ends[:-1] + 1)
            found.append(np.array([starts, ends], np.int32)[:, starts < ends])
        starts, ends = np.concatenate(found, axis=1)
        return lists(np.array([f.shape[1] for f in found[1:]], np.int64),
                     pa.StructArray.from_arrays([pa.array(starts), pa.array(ends)], ["start", "end"]))

    return spans(text)


def lists(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values)


def tokens_in_spans(lengths: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many tokens of the given byte lengths have their middle in each of the sorted spans."""
    stops = np.cumsum(lengths)
    middles = stops - lengths + (lengths - 1) // 2
    return np.searchsorted(middles, ends) - np.searchsorted(middles, starts)


def attributed(codec: Codec, ids: Column, spans: Column) -> Column:
    """Tokens per span, in the order of ``spans``: sorted byte spans that do not overlap."""
    tokens = codec.tokens

    @F.arrow_udf("array<long>")
    def counted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sizes = np.array([len(t) for t in tokens.value], np.int64)
        for packed, sections in batches:
            lengths = sections.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            starts, ends = (c.to_numpy() for c in sections.flatten().flatten())
            stops = np.cumsum(lengths)
            counts = [tokens_in_spans(sizes[np.frombuffer(own.as_py() or b"", "<u4")], starts[a:b], ends[a:b])
                      for own, a, b in zip(packed, stops - lengths, stops)]
            yield lists(lengths, pa.array(np.concatenate([np.zeros(0, np.int64), *counts])))

    return counted(ids, spans)


def document_token_counts(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Per document: all tokens, those of each line with text, and those between lines.

    Null and empty texts have no tokens and no lines; repeated rows stay.
    """
    codec = Codec(spark, path or rank_file())
    body = F.coalesce("text", F.lit("")).cast("binary")
    rows = table(spark, folder, "documents").select(
        "doc_id", codec.encode(F.col("text")).alias("ids"), line_spans(body).alias("lines"))
    rows = rows.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       attributed(codec, F.col("ids"), F.col("lines")).alias("line_tokens"))
    inside = F.aggregate("line_tokens", F.lit(0).cast("long"), lambda n, x: n + x)
    return rows.withColumn("between_lines", F.col("n_tokens") - inside)
