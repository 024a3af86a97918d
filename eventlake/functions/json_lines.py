"""Column expressions that validate and type raw JSON event lines.

A raw line is *valid* when, after trimming white space, it is exactly one JSON object:
no trailing text, no second object, no single quotes, no duplicate keys. Spark's JSON
readers are more lenient than that (FAILFAST skips blank lines, ``from_json`` turns
garbage into a struct of nulls, ``try_parse_json`` ignores trailing text), so the test
combines two built-in parsers:

* ``try_parse_json(text)`` is strict about syntax and rejects duplicate keys;
* ``json_array_length('[' || text || ']') = 1`` and ``json_array_length('[' || text || ',0]') = 2``
  hold together only when ``text`` is exactly one JSON value: after the first value the
  first test needs a closing bracket and the second a comma, so both pass only when
  nothing follows the value. (Each test alone can be fooled by trailing text that
  closes the array itself, such as ``{"a":1}]`` or ``{"a":1},0]``. Text without a
  closing bracket can't do that, so the first test is enough for it.)

Typed fields come from the parsed VARIANT, with the JSON type checked first so that a
``user_id`` written as a string, or an ``amount`` written as text, is null rather than
silently converted. Everything stays inside whole-stage codegen; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Line classes.
BLANK = "blank"
VALID = "valid"
NOT_OBJECT = "not_object"
MALFORMED = "malformed"

# White space as trimmed by the raw zone's producers: every character for which Python's
# str.isspace() holds (ASCII controls \t \n \v \f \r, \x1c-\x1f, space, NEL, NBSP and
# the Unicode space, line and paragraph separators), and the same set as a regex class.
WHITESPACE_CHARS = tuple(c for c in map(chr, range(0x3001)) if c.isspace())
WHITESPACE_CLASS = "[" + "".join(f"\\u{ord(c):04X}" for c in WHITESPACE_CHARS) + "]"

# ISO-8601 date-time with seconds, optional fraction and a required zone (Z or +hh:mm).
ISO_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

# The declared event fields and their JSON types.
DECLARED_FIELDS = ("event", "user_id", "country", "email", "item_id", "amount", "ts")
STRING_FIELDS = ("event", "country", "email", "item_id")

MICROS_PER_DAY = 86_400_000_000


def trim_ws(text: Column) -> Column:
    """Strip leading and trailing white space (the same set Python's ``strip`` uses).

    The regex only runs on the few lines that start or end with white space; the test
    for that is two one-character lookups in a hash set.
    """
    edge = F.substring(text, 1, 1).isin(*WHITESPACE_CHARS) | F.substring(text, -1, 1).isin(*WHITESPACE_CHARS)
    return F.when(edge, F.regexp_replace(text, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")) \
        .otherwise(text)


def line_status(text: Column, doc: Column) -> Column:
    """Classify trimmed ``text`` whose strict parse is ``doc``: blank, valid, not_object or malformed."""
    one_value = ((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
                 & (~text.contains("]") | (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2)))
    parsed = doc.isNotNull() & one_value
    return (F.when(text == "", F.lit(BLANK))
            .when(parsed & text.startswith("{"), F.lit(VALID))
            .when(parsed, F.lit(NOT_OBJECT))
            .otherwise(F.lit(MALFORMED)))


def json_path(key: str) -> str:
    """A JSON path for a top-level key."""
    if key.isidentifier():
        return f"$.{key}"
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def json_type(doc: Column, key: str) -> Column:
    """JSON type of a top-level field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID
    (JSON null), OBJECT<...>, ARRAY<...>; SQL null when the key is absent."""
    return F.schema_of_variant(F.variant_get(doc, json_path(key), "variant"))


def is_number_type(type_name: Column) -> Column:
    return (type_name.isin("BIGINT", "DOUBLE", "FLOAT")) | type_name.startswith("DECIMAL")


def string_field(doc: Column, key: str) -> Column:
    """A field that must be a JSON string; null for any other type or when absent."""
    return F.when(json_type(doc, key) == "STRING", F.variant_get(doc, json_path(key), "string"))


def integer_field(doc: Column, key: str) -> Column:
    """A field that must be a JSON integer fitting a bigint."""
    return F.when(json_type(doc, key) == "BIGINT", F.variant_get(doc, json_path(key), "bigint"))


def amount_field(doc: Column, key: str = "amount") -> Column:
    """A JSON number as decimal(18,2), rounded half up; null for strings and other types."""
    return F.when(is_number_type(json_type(doc, key)),
                  F.try_variant_get(doc, json_path(key), "decimal(18,2)"))


def timestamp_field(doc: Column, key: str = "ts") -> Column:
    """An ISO-8601 string with a zone, as a timestamp (an instant); null otherwise."""
    # What doesn't match gives an empty text, which is no timestamp; the field is looked up once.
    return F.regexp_extract(string_field(doc, key), ISO_TS_PATTERN, 0).try_cast("timestamp")


def field_text(doc: Column, key: str) -> Column:
    """A field rendered as text: strings as they are, other values as JSON; null when absent or JSON null."""
    t = json_type(doc, key)
    return (F.when(t == "STRING", F.variant_get(doc, json_path(key), "string"))
            .when(t.isNotNull() & (t != "VOID"), F.to_json(F.variant_get(doc, json_path(key), "variant"))))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def classify_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Add ``raw`` (trimmed text), ``doc`` (strict VARIANT parse or null) and ``status``.

    Each line is trimmed, parsed and checked exactly once. The three columns come out of
    a one-element ``inline``: the optimizer cannot push a later filter on ``status``
    below a generator, so the filter reads the computed column instead of inlining
    (and re-running) the parse and the checks.
    """
    keep = [F.col(c) for c in lines.columns]
    staged = lines.withColumn("_raw", trim_ws(F.col(text_col)))
    staged = staged.withColumn("_doc", F.try_parse_json(F.col("_raw")))
    once = F.struct(F.col("_raw").alias("raw"), F.col("_doc").alias("doc"),
                    line_status(F.col("_raw"), F.col("_doc")).alias("status"))
    return staged.select(*keep, F.inline(F.array(once)))


def typed_columns(doc: Column) -> list[Column]:
    """The declared event fields, typed: event, user_id, country, email, item_id, amount, ts."""
    return [
        string_field(doc, "event").alias("event"),
        integer_field(doc, "user_id").alias("user_id"),
        string_field(doc, "country").alias("country"),
        string_field(doc, "email").alias("email"),
        string_field(doc, "item_id").alias("item_id"),
        amount_field(doc).alias("amount"),
        timestamp_field(doc).alias("ts"),
    ]
