"""Tokenizers and count formatting for text columns.

Two tokenizers exist on purpose and neither folds case:

* the Unicode tokenizer of the batch word count keeps maximal runs of Unicode
  letters (category L), Unicode numbers (category N), underscore and the ASCII
  apostrophe U+0027; everything else, including U+2019, combining marks and
  ideographic space, separates tokens;
* the ASCII tokenizer of the streaming jobs keeps maximal runs of A-Z, a-z and
  U+0027, so digits, underscore and accented or non-Latin letters separate tokens.

Both are Java regular expressions evaluated by ``regexp_extract_all`` inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Token patterns: Unicode letters/numbers/underscore/apostrophe, and ASCII letters/apostrophe.
UNICODE_WORD = r"[\p{L}\p{N}_']+"
ASCII_WORD = r"[A-Za-z']+"

TOKENIZERS = {"unicode": UNICODE_WORD, "ascii": ASCII_WORD}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str, pattern: str = UNICODE_WORD) -> Column:
    """Array of all token occurrences of ``text`` in order (empty for no tokens)."""
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def unicode_tokens(text: Column | str) -> Column:
    return tokens(text, UNICODE_WORD)


def ascii_tokens(text: Column | str) -> Column:
    return tokens(text, ASCII_WORD)


def explode_tokens(df: DataFrame, text: str, pattern: str = UNICODE_WORD,
                   token_col: str = "token", position_col: str | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence, optionally with its 1-based position in the text.

    ``keep`` lists the input columns carried to every token row; only those are
    read, so the scan prunes everything else.
    """
    keep = list(keep or [])
    arr = tokens(text, pattern)
    if position_col:
        exploded = df.select(*keep, F.posexplode(arr).alias("_pos", token_col))
        return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias(position_col),
                               token_col)
    return df.select(*keep, F.explode(arr).alias(token_col))


def format_count_line(word: Column | str, count: Column | str) -> Column:
    """Render ``word: count`` as one line of text."""
    return F.format_string("%s: %d", _col(word), _col(count))


def token_count(text: Column | str, pattern: str = UNICODE_WORD) -> Column:
    """Number of token occurrences in ``text``."""
    return F.size(tokens(text, pattern))


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or only Unicode white space."""
    return F.regexp_like(_col(text), F.lit(r"^\p{IsWhite_Space}*$"))
