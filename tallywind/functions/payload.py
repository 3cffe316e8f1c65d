"""Message payloads: UTF-8 decoding, JSON record parsing and typed conformance.

A vote payload is a flat JSON object whose ``Date``, ``Number`` and ``Vote`` arrive as
text. Parsing runs entirely in Spark SQL:

1. the bytes must be well-formed UTF-8 (``is_valid_utf8`` over the raw bytes);
2. after trimming outer white space the text must be one JSON object; single-quoted
   strings are allowed, Python literals such as ``None``, trailing commas, arrays and
   truncated text are not;
3. ``json_object_keys`` lists the top-level keys with repeats, so a repeated key is
   detected before the object is turned into a map;
4. the object is read as ``map<string, variant>``, which keeps each value's JSON type,
   so a quoted ``"17"`` and a bare ``17`` can both be accepted as a number while a
   bare number is refused where text is required.

The same columns serve the archive jobs (open records of text values) and the table
jobs (typed ``Date``, ``Number``, ``Vote`` with exactly one reject reason).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields a vote record must carry, and the metadata keys the table load ignores.
REQUIRED_FIELDS = ("Date", "Number", "Vote")
METADATA_FIELDS = ("DataflowTimestamp", "WindowStart")
DECLARED_FIELDS = REQUIRED_FIELDS + METADATA_FIELDS

# Reject reasons, in the order they are tested; the first that applies is reported.
REJECT_REASONS = ("invalid_utf8", "not_object", "repeated_key", "missing_field",
                  "null_field", "bad_type", "undeclared_field")

# Accepted shapes of the Date text and of a textual Number.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
INTEGER_TEXT_PATTERN = r"^-?[0-9]+\z"

INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# A text, or a number with a fraction or exponent. The parser would write such numbers anew, so
# they are read as texts between marks (a character for private use).
_TEXT_OR_FRACTION = r'''("(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+')|(-?\d++(?=[.eE])[\d.eE+-]*+)'''
_MARK = "\ue000"

# Texts, which stay, and the white space between them.
_SPACE_OUTSIDE_TEXT = r'''("(?:[^"\\]|\\.)*+")|\s+'''

_OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_utf8(value: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (the empty payload is valid)."""
    return F.is_valid_utf8(_col(value).cast("string"))


def decode_utf8(value: Column | str) -> Column:
    """The decoded text, exactly as sent, or NULL when the bytes are not UTF-8."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def encode_utf8(text: Column | str) -> Column:
    """Text to UTF-8 payload bytes."""
    return F.encode(_col(text), "UTF-8")


def render_batch(records: Column | str) -> Column:
    """A record or a batch (array of records) as one line of JSON text."""
    return F.to_json(_col(records))


def trim_outer_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(text), _OUTER_SPACE, "")


def _status_and_object(text: Column, body: Column, keys: Column) -> Column:
    shaped = body.startswith("{") & body.endswith("}")
    unique = F.size(F.array_distinct(keys)) == F.size(keys)
    # the parser stops after the first object: a mark behind it is only found if nothing else follows
    mark = F.xxhash64(body).cast("string")
    marked = F.from_json(F.concat(F.lit("["), body, F.lit(',{"end":"'), mark, F.lit('"}]')), "array<map<string,variant>>")
    alone = F.transform(F.array(marked), lambda m: F.when(
        (F.size(m) == 2) & (F.element_at(F.get(m, F.lit(1)), F.lit("end")).cast("string") == mark), F.get(m, F.lit(0))))[0]
    obj = F.when(keys.isNotNull() & shaped & unique, alone)
    status = (F.when(text.isNull(), F.lit("invalid_utf8"))
              .when(keys.isNull() | ~shaped, F.lit("not_object"))
              .when(~unique, F.lit("repeated_key"))
              .when(obj.isNull(), F.lit("not_object"))
              .otherwise(F.lit("ok")))
    return F.struct(status.alias("status"), obj.alias("obj"))


def with_parsed_payload(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``status`` and ``obj`` to ``df``, parsing each payload exactly once.

    Each intermediate (decoded text, trimmed body, key list) is its own projection,
    so the optimizer keeps one evaluation per row instead of inlining the expression
    at every place that reads it.
    """
    cols = df.columns
    staged = (df.withColumn("_text", decode_utf8(value_col))
              .withColumn("_body", trim_outer_space("_text"))
              .withColumn("_keys", F.json_object_keys("_body")))
    parsed = staged.withColumn("_p", _status_and_object(F.col("_text"), F.col("_body"),
                                                        F.col("_keys")))
    return parsed.select(*cols, F.col("_p.status").alias("status"), F.col("_p.obj").alias("obj"))


def variant_text(v: Column) -> Column:
    """A JSON value as text: strings as sent, numbers and nested values as JSON, null as NULL."""
    return F.when(F.schema_of_variant(v) == "VOID", F.lit(None).cast("string")).otherwise(
        v.cast("string"))


def text_fields(obj: Column | str) -> Column:
    """``map<string, variant>`` to ``map<string, string>`` of :func:`variant_text` values."""
    return F.transform_values(_col(obj), lambda _k, v: variant_text(v))


def record_fields(value: Column | str, obj: Column | str) -> Column:
    """Every key of a parsed payload with its value as text.

    Scalars come from the typed object; when a value is itself an object or array the
    payload is read once more as ``map<string, string>``, which renders nested values as
    compact JSON in their original key order (the typed object keeps keys sorted). Numbers
    with a fraction or exponent are read as quoted text, which keeps their digits.
    """
    o = _col(obj)
    kinds = F.transform_values(o, lambda _k, v: F.schema_of_variant(v))
    plain = F.forall(F.map_values(kinds), lambda k: ~k.rlike("^(OBJECT|ARRAY|DECIMAL|DOUBLE|FLOAT)"))
    body = trim_outer_space(decode_utf8(value))
    marked = F.replace(F.regexp_replace(body, _TEXT_OR_FRACTION, f'$1"{_MARK}$2{_MARK}"'), F.lit(f'"{_MARK}{_MARK}"'), F.lit(""))

    def as_text(key: Column, text: Column) -> Column:
        kind = F.element_at(kinds, key)
        nested = F.regexp_replace(F.regexp_replace(text, f'"{_MARK}([^{_MARK}]*){_MARK}"', "$1"), _SPACE_OUTSIDE_TEXT, "$1")
        return (F.when(kind.rlike("^(OBJECT|ARRAY)"), nested)
                .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), F.replace(text, F.lit(_MARK), F.lit(""))).otherwise(text))

    return F.when(plain, text_fields(o)).otherwise(F.transform_values(F.from_json(marked, "map<string,string>"), as_text))


def field_types(value: Column | str, obj: Column | str) -> Column:
    """The JSON type of every key's value: string, integer, number, boolean, null, object or array.

    An integer is written without fraction or exponent, however large; quoted numbers are strings.
    """
    def json_type(_key: Column, v: Column, text: Column) -> Column:
        kind = F.schema_of_variant(v)
        return (F.when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN"), F.lower(kind))
                .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
                .when(text.rlike(INTEGER_TEXT_PATTERN), "integer").otherwise("number"))

    return F.map_zip_with(_col(obj), record_fields(value, obj), json_type)


def _type_of(obj: Column, key: str) -> Column:
    return F.schema_of_variant(F.element_at(obj, F.lit(key)))


def _value_of(obj: Column, key: str) -> Column:
    return F.element_at(obj, F.lit(key))


def typed_date(obj: Column | str) -> Column:
    """``Date`` as wall-clock TIMESTAMP_NTZ, or NULL when it is not date-time text."""
    obj = _col(obj)
    txt = _value_of(obj, "Date").cast("string")
    ok = (_type_of(obj, "Date") == "STRING") & txt.rlike(DATE_TEXT_PATTERN)
    return F.when(ok, F.regexp_replace(txt, "T", " ").try_cast("timestamp_ntz"))


def typed_number(obj: Column | str) -> Column:
    """``Number`` as BIGINT from a JSON integer or from text of ASCII digits, else NULL."""
    obj = _col(obj)
    v = _value_of(obj, "Number")
    t = _type_of(obj, "Number")
    txt = v.cast("string")
    return (F.when(t.isin(*INTEGER_VARIANT_TYPES), F.try_variant_get(v, "$", "bigint"))
            .when((t == "STRING") & txt.rlike(INTEGER_TEXT_PATTERN), txt.try_cast("bigint")))


def archivable(reason: Column | str) -> Column:
    """Records kept by the archives: a parsed object whose required fields are present and
    non-null, values of any type, undeclared keys kept."""
    r = _col(reason)
    return r.isNull() | r.isin("bad_type", "undeclared_field")


def extra_fields(fields: Column | str) -> Column:
    """Entries of a text-field map whose keys are not declared fields."""
    declared = F.array(*[F.lit(k) for k in DECLARED_FIELDS])
    return F.map_filter(_col(fields), lambda k, _v: ~F.array_contains(declared, k))


def with_conformed(df: DataFrame) -> DataFrame:
    """Add ``reason`` and the typed ``Date``, ``Number``, ``Vote`` to a frame carrying
    ``status`` and ``obj`` (see :func:`with_parsed_payload`).

    The JSON type and value of each required field are extracted once into their own
    columns; the typed values and the reason are derived from those.
    """
    cols = df.columns
    obj = F.col("obj")
    staged = df.select(*cols, *[F.element_at(obj, F.lit(k)).alias(f"_v_{k}") for k in REQUIRED_FIELDS])
    staged = staged.select("*", *[F.schema_of_variant(F.col(f"_v_{k}")).alias(f"_t_{k}")
                                  for k in REQUIRED_FIELDS])
    date_txt = F.col("_v_Date").cast("string")
    num_txt = F.col("_v_Number").cast("string")
    typed = staged.select(
        "*",
        F.when((F.col("_t_Date") == "STRING") & date_txt.rlike(DATE_TEXT_PATTERN),
               F.regexp_replace(date_txt, "T", " ").try_cast("timestamp_ntz")).alias("_Date"),
        F.when(F.col("_t_Number").isin(*INTEGER_VARIANT_TYPES),
               F.try_variant_get(F.col("_v_Number"), "$", "bigint"))
        .when((F.col("_t_Number") == "STRING") & num_txt.rlike(INTEGER_TEXT_PATTERN),
              num_txt.try_cast("bigint")).alias("_Number"),
        F.when(F.col("_t_Vote") == "STRING", F.col("_v_Vote").cast("string")).alias("_Vote"))
    present = F.lit(True)
    non_null = F.lit(True)
    for key in REQUIRED_FIELDS:
        present = present & F.map_contains_key(obj, F.lit(key))
        non_null = non_null & (F.col(f"_t_{key}") != "VOID")
    declared = F.array(*[F.lit(k) for k in DECLARED_FIELDS])
    undeclared = F.size(F.filter(F.map_keys(obj), lambda k: ~F.array_contains(declared, k))) > 0
    reason = (F.when(F.col("status") != "ok", F.col("status"))
              .when(~present, F.lit("missing_field"))
              .when(~non_null, F.lit("null_field"))
              .when(F.col("_Date").isNull() | F.col("_Number").isNull() | F.col("_Vote").isNull(),
                    F.lit("bad_type"))
              .when(undeclared, F.lit("undeclared_field")))
    with_reason = typed.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return with_reason.select(*cols, "reason",
                              F.when(ok, F.col("_Date")).alias("Date"),
                              F.when(ok, F.col("_Number")).alias("Number"),
                              F.when(ok, F.col("_Vote")).alias("Vote"))
