"""Per-document text statistics as Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywind.llm.common import WHITE_SPACE, bind

SYMBOLS = "[#*$%&|<>]"
#: Visible characters that are neither letters nor digits.
MARKS = r"[^\p{L}\p{N}\x00-\x20]"
#: The lower half of a long.
PLACE = (1 << 32) - 1


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a window of three words that occurs twice or more.

    Windows are compared by their 64-bit hash. Sorting (half a hash, place) packed in one long
    brings the few windows together that may be equal; only those are compared in full.
    """
    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        1, F.greatest(F.size(words) - 2, F.lit(0)))

    def in_company(items: Column, key: Callable[[Column], Column]) -> Column:
        """Those of the sorted ``items`` that share their key with a neighbour."""
        return F.filter(items, lambda x, k: key(x).eqNullSafe(key(F.get(items, k - 1)))
                        | key(x).eqNullSafe(key(F.get(items, k + 1))))

    def covered(hashes: Column) -> Column:
        packed = F.array_sort(F.transform(
            hashes, lambda h, i: h.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(i.cast("long"))))
        likely = bind(packed, lambda p: F.transform(
            in_company(p, lambda x: F.shiftright(x, 32)), lambda x: x.bitwiseAND(F.lit(PLACE)).cast("int")))
        places = F.array_sort(F.transform(likely, lambda i: F.struct(F.get(hashes, i).alias("h"), i.alias("i"))))
        return bind(places, lambda p: F.size(F.array_distinct(F.flatten(F.transform(
            in_company(p, lambda x: x["h"]), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))))

    return bind(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes)))


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole ``text``; a null text counts as an empty one.

    ``n_words``, ``n_distinct`` (different words), ``word_chars`` (characters in words), ``n_symbols``,
    ``n_marks`` (visible characters that are neither letters nor digits), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier line) and ``n_repeat_words`` (words in repeated windows of three words).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0)

    def counts(words: Column) -> Column:
        return bind(lines, lambda own: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
            (F.length(text) - F.regexp_count(text, F.lit(WHITE_SPACE))).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count(text, F.lit(MARKS)).cast("long").alias("n_marks"),
            F.size(own).cast("long").alias("n_lines"),
            (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words")))

    return bind(F.array_remove(F.split(text, f"{WHITE_SPACE}+"), ""), counts)
