"""Batch jobs over landed text lines: word frequency, tokens and corpus inventory.

Every job reads the whole line table (all files, repeated lines and backup copies
included) and tokenizes inside the scan stage. Word frequencies are one hash
aggregation: partial counts per task, one shuffle by word, final counts. The
physical plan is ``Scan -> Generate -> HashAggregate(partial) -> Exchange ->
HashAggregate``, with no Python in it.

Each ``*_from_tables`` function takes the folder holding the tables; the others
take DataFrames or explicit input and output locations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywind.functions import text as txt
from tallywind.operators.windows import count_per_key, top_k
from tallywind.session import checkpoint_root, work_path
from tallywind.sinks import files as file_sink
from tallywind.sinks import tables as table_sink
from tallywind.sources.tables import read_table, table_path
from tallywind.sources.text import read_text_lines

TEXT_LINES = "text_lines"

# HLL sketch size for distinct-word estimates: 2**16 buckets, about 0.4 % standard error.
DISTINCT_LG_K = 16
# A frequent-items sketch that tracks m tokens is off by less than 3.5 / m of all tokens; Spark's tracks a million at most.
SKETCH_ERROR = 3.5
MOST_TRACKED = 1_000_000
# Bytes of text whose counts per file and word one task sorts.
TEXT_SHARE = 16 << 20

# Reference SQL (DuckDB) over the table text_lines, used by the tests.
WORD_FREQUENCY_LINES_SQL = r"""
SELECT t || ': ' || CAST(count(*) AS VARCHAR) AS line
FROM (SELECT unnest(regexp_extract_all(value, '[\p{L}\p{N}_'']+')) AS t FROM text_lines)
GROUP BY t
"""

ASCII_WORD_FREQUENCY_SQL = r"""
SELECT t AS word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z'']+')) AS t FROM text_lines)
GROUP BY t
"""

UNICODE_TOKENS_SQL = r"""
SELECT file_path, line_no, CAST(p AS INTEGER) AS position, token
FROM (SELECT file_path, line_no,
             unnest(regexp_extract_all(value, '[\p{L}\p{N}_'']+')) AS token,
             unnest(generate_series(1, len(regexp_extract_all(value, '[\p{L}\p{N}_'']+')))) AS p
      FROM text_lines)
"""

ASCII_TOKENS_SQL = r"""
SELECT file_path, line_no, CAST(p AS INTEGER) AS position, token
FROM (SELECT file_path, line_no,
             unnest(regexp_extract_all(value, '[A-Za-z'']+')) AS token,
             unnest(generate_series(1, len(regexp_extract_all(value, '[A-Za-z'']+')))) AS p
      FROM text_lines)
"""

WORD_FREQUENCY_PER_FILE_SQL = r"""
SELECT file_path, t AS word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT file_path, unnest(regexp_extract_all(value, '[\p{L}\p{N}_'']+')) AS t
      FROM text_lines)
GROUP BY file_path, t
"""

DISTINCTIVE_WORDS_SQL = r"""
WITH counts AS (SELECT file_path, t AS word, count(*) AS count
                FROM (SELECT file_path, unnest(regexp_extract_all(value, '[\p{L}\p{N}_'']+')) AS t FROM text_lines)
                GROUP BY file_path, t),
     spread AS (SELECT word, count(*) AS files FROM counts GROUP BY word),
     every AS (SELECT count(*) AS n FROM (SELECT DISTINCT file_path FROM text_lines))
SELECT file_path, word, count, files, count * ln(n / files) AS score
FROM counts JOIN spread USING (word), every
"""

TOP_100_WORDS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT t AS word, CAST(count(*) AS BIGINT) AS count
      FROM (SELECT unnest(regexp_extract_all(value, '[\p{L}\p{N}_'']+')) AS t FROM text_lines)
      GROUP BY t)
ORDER BY count DESC, word
LIMIT 100
"""

FILE_INVENTORY_SQL = r"""
SELECT file_path,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN regexp_full_match(value, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
                THEN 1 ELSE 0 END) AS BIGINT) AS blank_lines,
       CAST(sum(len(regexp_extract_all(value, '[\p{L}\p{N}_'']+'))) AS BIGINT) AS tokens,
       CAST(max(length(value)) AS INTEGER) AS max_line_chars,
       CAST(max(line_no) AS BIGINT) AS max_line_no
FROM text_lines
GROUP BY file_path
"""


def lines_from_tables(spark: SparkSession, tables_dir: str, columns=("value",)) -> DataFrame:
    return read_table(spark, tables_dir, TEXT_LINES, list(columns))


# ---------------------------------------------------------------- word frequency

def word_counts(lines: DataFrame, pattern: str = txt.UNICODE_WORD, text_col: str = "value",
                word_col: str = "word", count_col: str = "count") -> DataFrame:
    """Occurrences of every distinct token over all lines."""
    toks = lines.select(F.explode(txt.tokens(text_col, pattern)).alias(word_col))
    return count_per_key(toks, [word_col], count_col)


def wordcount_to_text(spark: SparkSession, input_path: str, output_prefix: str) -> DataFrame:
    """Write ``word: count`` lines for every distinct token to ``output_prefix``.

    ``input_path`` is a line table (``.parquet``) or text files, globs allowed.
    Returns the lines as written, read back from the output folder.
    """
    lines = read_text_lines(spark, input_path).select("value")
    counts = word_counts(lines)
    out = counts.select(txt.format_count_line("word", "count").alias("line"))
    file_sink.write_text_lines(out, "line", output_prefix)
    return file_sink.read_text_lines(spark, output_prefix, "line")


def wordcount_to_text_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wordcount_to_text(spark, table_path(tables_dir, TEXT_LINES),
                             work_path(spark, "wordcount-text"))


def stamped_word_counts(lines: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Word counts stamped with the run's wall-clock time, truncated to whole seconds."""
    stamp = run_ts.replace(microsecond=0, tzinfo=None).strftime("%Y-%m-%d %H:%M:%S")
    counts = word_counts(lines, word_col="word_name")
    return counts.select(F.lit(stamp).cast("timestamp_ntz").alias("date"), "word_name", "count")


def wordcount_to_table(spark: SparkSession, input_path: str, output_table: str,
                       run_ts: dt.datetime, location: str | None = None) -> DataFrame:
    """Append this run's stamped word counts to ``output_table``.

    The table is created on first use with every field required; a second run adds
    a second full set. The result is checkpointed before the append, so the rows
    returned are exactly the rows this run appended.
    """
    table_sink.create_table_if_absent(spark, output_table, table_sink.WORDCOUNT_TABLE_DDL,
                                      location=location)
    lines = read_text_lines(spark, input_path).select("value")
    rows = stamped_word_counts(lines, run_ts).checkpoint(eager=True)
    table_sink.append_to_table(rows, output_table, required=["date", "word_name", "count"])
    return rows


def wordcount_to_table_from_tables(spark: SparkSession, tables_dir: str,
                                   run_ts: dt.datetime | None = None) -> DataFrame:
    run_ts = run_ts or dt.datetime(2025, 3, 10, 9, 0, 0)
    location = work_path(spark, "wordcount-table")
    name = "wordcount_" + location.rsplit("-", 1)[-1]
    return wordcount_to_table(spark, table_path(tables_dir, TEXT_LINES), name, run_ts,
                              location=location)


def wordcount_ascii(lines: DataFrame) -> DataFrame:
    """Word frequency with the ASCII-letter tokenizer of the streaming jobs."""
    return word_counts(lines, txt.ASCII_WORD)


def wordcount_ascii_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wordcount_ascii(lines_from_tables(spark, tables_dir))


# ---------------------------------------------------------------- tokens

def tokenize(lines: DataFrame, pattern: str) -> DataFrame:
    """One row per token occurrence with its file, line and 1-based position."""
    return txt.explode_tokens(lines, "value", pattern, token_col="token",
                              position_col="position", keep=["file_path", "line_no"])


def tokenize_unicode_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Unicode word token of every line, with file, line and position."""
    return tokenize(lines_from_tables(spark, tables_dir, ("file_path", "line_no", "value")),
                    txt.UNICODE_WORD)


def tokenize_ascii_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ASCII-letter token of every line, with file, line and position."""
    return tokenize(lines_from_tables(spark, tables_dir, ("file_path", "line_no", "value")),
                    txt.ASCII_WORD)


# ---------------------------------------------------------------- per file

def word_counts_per_file(lines: DataFrame) -> DataFrame:
    """Token occurrences per (file_path, word); paths are compared exactly as stored.

    A task's partial counts hold every pair of file and word that it meets, far more than there are words. The lines
    are therefore dealt out by file first, in shares of the advisory partition size, so that neither large splits of
    the input nor scattered files make large tasks. By a hash, as a large file can then be split.
    """
    shares = lines.select("file_path", "value", F.hash("file_path").alias("file")).hint("rebalance", F.col("file"))
    toks = shares.select("file_path", F.explode(txt.unicode_tokens("value")).alias("word"))
    return count_per_key(toks, ["file_path", "word"])


def word_counts_per_file_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts_per_file(lines_from_tables(spark, tables_dir, ("file_path", "value")))


def distinctive_words_per_file(lines: DataFrame) -> DataFrame:
    """Per (file_path, word): ``count``, the number of ``files`` with the word, and ``score``.

    The score is the count times the logarithm of all files over those with the word, so a word
    that every file has scores 0. Files without words count as files.

    The counts are made once and dealt out by word, to more tasks the more text there is, so that what a task
    sorts stays the same. A word has at most one row for each file.
    """
    every = lines.select("file_path").distinct().agg(F.count(F.lit(1))).scalar()
    size = lines.agg(F.sum(F.octet_length("value")).alias("bytes")).first()["bytes"] or 0
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TEXT_SHARE)
    files = F.count(F.lit(1)).over(Window.partitionBy("word"))
    counts = word_counts_per_file(lines).repartition(tasks, "word").withColumn("files", files)
    return counts.withColumn("score", F.col("count") * F.log(every / F.col("files")))


def distinctive_words_per_file_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinctive_words_per_file(lines_from_tables(spark, tables_dir, ("file_path", "value")))


def file_stats(lines: DataFrame) -> DataFrame:
    """Per-file inventory: lines, blank lines, tokens, longest line and last line number."""
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(txt.is_blank("value")).alias("blank_lines"),
        F.sum(txt.token_count("value")).cast("long").alias("tokens"),
        F.max(F.char_length("value")).cast("int").alias("max_line_chars"),
        F.max("line_no").alias("max_line_no"),
    )


def file_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_stats(lines_from_tables(spark, tables_dir, ("file_path", "line_no", "value")))


# ---------------------------------------------------------------- top and estimates

def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens; ties broken by token in code-point order."""
    counts = word_counts(lines)
    ranked = top_k(counts, k, [F.col("count").desc(), F.col("word").asc()])
    return ranked.select("rank", "word", "count")


def top_words_from_tables(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return top_words(lines_from_tables(spark, tables_dir), k)


def approx_distinct_words(lines: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct tokens (HLL sketch) and the exact token count, in one row.

    Each task folds its tokens into a fixed-size sketch; only sketches are merged, so
    no token is shuffled.
    """
    toks = lines.select(F.explode(txt.unicode_tokens("value")).alias("token"))
    return toks.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("token", lg_k)).cast("double").alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"))


def approx_distinct_words_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_words(lines_from_tables(spark, tables_dir))


def approx_top_words(lines: DataFrame, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """Heavy hitters, named by a sketch and then counted.

    Each task follows at most about ``tracked`` frequent tokens, and only these sketches are merged; a second pass
    counts the tokens they name, so the vocabulary is not shuffled. A token that the sketch lost
    occurs at most ``SKETCH_ERROR / tracked`` of all times. Where the k-th count does not exceed that, a
    larger sketch follows, and beyond ``MOST_TRACKED`` the plain word count.
    """
    checkpoint_root(lines.sparkSession)
    tokens = lines.select(F.explode(txt.unicode_tokens("value")).alias("word"))
    order = [F.col("count").desc(), F.col("word").asc()]
    while tracked <= MOST_TRACKED:
        sketch = tokens.agg(F.call_function("approx_top_k", "word", F.lit(tracked), F.lit(tracked)).alias("top"),
                            F.count(F.lit(1)).alias("n")).checkpoint()
        named = sketch.select(F.explode("top.item").alias("word"))   # at most ``tracked`` rows
        counts = tokens.join(F.broadcast(named), "word").groupBy("word").count()
        ranked = top_k(counts, k, order).checkpoint()
        least = ranked.agg(F.count(F.lit(1)).alias("rows"), F.min("count").alias("count")).first()
        if least["rows"] == k and least["count"] * tracked > SKETCH_ERROR * sketch.first()["n"]:
            break
        tracked *= 10
    else:
        ranked = top_k(word_counts(lines), k, order)
    return ranked.select("rank", "word", F.col("count").cast("double").alias("est_count"))


def approx_top_words_from_tables(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return approx_top_words(lines_from_tables(spark, tables_dir), k)
