"""String helpers for null tokens, CSV records, ``key:value`` lines and strict JSON parsing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions import ColumnOrName, as_column

NULL_TOKEN = "\\N"

_JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

# Possessive quantifiers keep the JVM regex engine from recursing once per character of a long field.
_CSV_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_CSV_RECORD = rf"\A(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_VALID_JSON_STRINGS = rf"""(?:[^"']++|{_JSON_STRING})*+\z"""


def nullify_null_token(text: ColumnOrName) -> Column:
    """Replace the ``\\N`` token used in database dumps with null."""
    return F.nullif(as_column(text), F.lit(NULL_TOKEN))


def csv_fields(line: ColumnOrName) -> Column:
    """Split an RFC 4180 record into unquoted fields, or return null if its quoting is malformed.

    Unlike ``from_csv``, this neither tolerates malformed quoting nor treats a backslash as an escape character.
    """
    line = as_column(line)
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})"), 1
    )
    return F.when(line.rlike(_CSV_RECORD), F.transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def line_key(line: ColumnOrName) -> Column:
    """Return the text before the first colon of a ``key:value`` line, or null if there is no colon."""
    return F.when(as_column(line).contains(":"), F.substring_index(line, ":", 1))


def line_value(line: ColumnOrName) -> Column:
    """Return the text after the first colon of a ``key:value`` line, or null if there is no colon."""
    colon_pos = F.instr(line, ":")
    return F.when(colon_pos > 0, F.substr(line, colon_pos + 1))


def to_json_line(*fields: ColumnOrName) -> Column:
    """Serialise fields as a single-line JSON object, with explicit nulls and microsecond timestamps."""
    return F.to_json(
        F.struct(*fields),
        {"ignoreNullFields": "false", "timestampNTZFormat": _JSON_TIMESTAMP_FORMAT},
    )


def to_keyed_json_line(key: ColumnOrName, fields: Sequence[ColumnOrName]) -> Column:
    """Build a ``key:{...}`` line with the fields serialised as a JSON object."""
    return F.concat(as_column(key), F.lit(":"), to_json_line(*fields))


def is_json(text: ColumnOrName, object_only: bool = False) -> Column:
    """Return whether the text is exactly one valid JSON value, or one JSON object if ``object_only`` is set.

    Spark's parsers accept single quotes and raw control characters, so strings are validated with a regex. They also
    ignore content after the first value, so the text is wrapped in an array with its hash as a sentinel, which must
    parse as the second element.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    prefix_pattern = r"\A\s*+\{" if object_only else r"\A"
    return text.rlike(prefix_pattern + _VALID_JSON_STRINGS) & F.get_json_object(
        wrapped, "$[1]"
    ).eqNullSafe(sentinel)


def parse_json_object(
    text: ColumnOrName, fields: Sequence[str], convert: Callable[[Column], Column]
) -> Column:
    """Parse ``fields`` into a struct of variants and apply ``convert``; null unless the text is one JSON object."""
    parsed = F.from_json(text, ", ".join(f"`{name}` variant" for name in fields))
    # ``transform`` over a one-element array binds the parsed value to a variable, so it is evaluated only once.
    return F.when(
        is_json(text, object_only=True), F.get(F.transform(F.array(parsed), convert), 0)
    )


def json_string(value: Column) -> Column:
    """Return a variant as a string if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Return a variant as a double if it is a JSON number, otherwise null. ``"12.5"`` and ``true`` are not coerced."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
