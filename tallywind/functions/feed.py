"""Lines of a newline-delimited JSON feed: classification and post fields.

Empty lines are keep-alives. Every other line is parsed once with
``try_parse_json`` into a variant, which keeps each value's JSON type: a post is an
object with an integer ``id`` and a string ``text``; a ``delete`` or ``limit`` key
marks a notice; anything that is not one JSON object is invalid (white-space-only
and truncated lines included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer variant types accepted for ids and counters.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# created_at text: weekday, month, day, time, fixed UTC offset, year.
CREATED_AT_PATTERN = r"^[A-Z][a-z]{2} ([A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) \+0000 ([0-9]{4})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_line(value: Column | str) -> Column:
    """The line as a variant, NULL when it is not exactly one JSON value.

    The parser stops after the first value, so the line is parsed as the first element of an
    array whose second is a mark: text behind the value displaces it.
    """
    line = _col(value)
    mark = F.xxhash64(line)
    marked = F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.transform(F.array(marked), lambda m: F.when(
        F.try_variant_get(m, "$[1]", "bigint") == mark, F.try_variant_get(m, "$[0]", "variant")))[0]


def type_of(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def is_object(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def is_integer(doc: Column, path: str) -> Column:
    return F.coalesce(type_of(doc, path).isin(*INTEGER_TYPES), F.lit(False))


def is_string(doc: Column, path: str) -> Column:
    return F.coalesce(type_of(doc, path) == "STRING", F.lit(False))


def has_key(doc: Column, key: str) -> Column:
    """Top-level key present, whatever its value (JSON null included)."""
    return F.try_variant_get(doc, f"$.{key}", "variant").isNotNull()


def is_post(doc: Column) -> Column:
    return is_object(doc) & is_integer(doc, "$.id") & is_string(doc, "$.text")


def line_kind(doc: Column) -> Column:
    """``invalid``, ``post``, ``delete``, ``limit`` or ``other`` for a non-empty line."""
    return (F.when(~is_object(doc), F.lit("invalid"))
            .when(is_post(doc), F.lit("post"))
            .when(has_key(doc, "delete"), F.lit("delete"))
            .when(has_key(doc, "limit"), F.lit("limit"))
            .otherwise(F.lit("other")))


def get_long(doc: Column, path: str) -> Column:
    return F.when(is_integer(doc, path), F.try_variant_get(doc, path, "bigint"))


def get_string(doc: Column, path: str) -> Column:
    return F.when(is_string(doc, path), F.try_variant_get(doc, path, "string"))


def created_at(text: Column | str) -> Column:
    """Parse ``Mon Mar 03 10:15:42 +0000 2025`` as a UTC instant, NULL when malformed."""
    t = _col(text)
    body = F.regexp_extract(t, CREATED_AT_PATTERN, 1)
    year = F.regexp_extract(t, CREATED_AT_PATTERN, 2)
    return F.when(t.rlike(CREATED_AT_PATTERN),
                  F.try_to_timestamp(F.concat_ws(" ", year, body), F.lit("yyyy MMM dd HH:mm:ss")))


def hashtags(doc: Column) -> Column:
    """``entities.hashtags[].text`` in order; empty when there are none."""
    tags = F.try_variant_get(doc, "$.entities.hashtags", "array<variant>")
    texts = F.transform(tags, lambda h: F.try_variant_get(h, "$.text", "string"))
    return F.coalesce(F.filter(texts, lambda x: x.isNotNull()), F.array().cast("array<string>"))


def matched_terms(text: Column | str, terms: list[str]) -> Column:
    """Terms whose lower case occurs in the lower-cased text, in parameter order."""
    low = F.lower(_col(text))
    arr = F.array(*[F.lit(t) for t in terms]) if terms else F.array().cast("array<string>")
    return F.filter(arr, lambda t: F.contains(low, F.lower(t)))
