"""Lossless JSON parsing, and column expressions over the parsed values.

In scraped data, the same key may hold a string, a list, a number or JSON null. Spark's VARIANT type distinguishes
these, but it sorts keys, normalizes numbers and rejects duplicate nested keys. This module instead encodes each
value as a string, independent of the session configuration:

- a list or an object is its compact JSON;
- a number, a boolean or JSON null is ``MARKER`` followed by its source literal;
- a string is its decoded content, prefixed with ``MARKER`` if it starts with a bracket or a brace;
- a missing key is SQL null.

Access encoded values only through the functions below.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from reelmill.functions.columns import first_matching_label, with_value

# A random string that is not expected to occur in any scraped page.
MARKER = "~q7Zk2Xw9Vj4Ht6~"
_NULL = f"{MARKER}null"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_OPENING_BRACKET = r"(?:[\[{]|\\u00[57][bB])"
_SCALAR = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null"
# Skips punctuation, keys and plain strings up to the next value that needs a marker. Invalid JSON stays invalid.
_NEXT_VALUE_TO_MARK = (
    rf'\G((?:[\s\[\]{{}},:]++|"(?!{_OPENING_BRACKET}){_STRING_CONTENT}"|"{_STRING_CONTENT}"\s*+:)*+)'
    rf'(?:"({_STRING_CONTENT})"|({_SCALAR})(?=\s*+[,\]}}]))'
)
_MARKED_VALUE = rf'"{MARKER}([^\[{{][^"]*+)"|{MARKER}'


def parse_array(text: Column) -> Column:
    """Parse a JSON array into encoded values. Returns null unless ``text`` is exactly one valid array."""
    return _parse(text, ArrayType(StringType()), f'["{MARKER}"]', 0)


def parse_object(text: Column, keys: Sequence[str] | None = None) -> Column:
    """Parse a JSON object into encoded values by key. Returns null unless ``text`` is exactly one valid object.

    With ``keys``, returns a struct and ignores other keys. Otherwise returns a map that may contain duplicate keys.
    """
    if keys is None:
        schema = MapType(StringType(), StringType())
    else:
        schema = StructType([StructField(key, StringType()) for key in (*keys, MARKER)])
    return _parse(text, schema, f'{{"{MARKER}":"{MARKER}"}}', MARKER)


def has_value(value: Column) -> Column:
    """Return false for a missing key or JSON null. Empty strings and empty lists count as values."""
    return F.isnotnull(value) & (value != _NULL)


def kind(value: Column) -> Column:
    """Return the JSON type (null, string, list, object, boolean or number), or SQL null for a missing key."""
    return first_matching_label(
        {
            "list": value.startswith("["),
            "object": value.startswith("{"),
            "string": _is_string(value),
            "null": value == _NULL,
            "boolean": value.isin(f"{MARKER}true", f"{MARKER}false"),
            "number": F.isnotnull(value),
        }
    )


def as_text(value: Column) -> Column:
    """Return a string's content, or compact JSON for other types, preserving the source's numbers and keys."""
    # Spark escapes characters above U+FFFF inside lists and objects. To restore them, escape everything
    # else a second time and parse the result as a JSON string.
    quoted = F.regexp_replace(F.to_json(F.array(value)), r"(\\{4})|\\(\\uD)", "$1$2")
    has_escapes = value.rlike(r"\A[\[{]") & value.contains(r"\uD")
    unescaped = F.when(has_escapes, _elements(quoted)[0]).otherwise(value)
    return F.when(
        value.contains(MARKER) | value.contains(r"\uD"),
        F.regexp_replace(unescaped, _MARKED_VALUE, "$1"),
    ).otherwise(value)


def as_json(value: Column) -> Column:
    """Serialize the value as compact JSON. Returns SQL null for a missing key."""
    text = as_text(value)
    return F.when(
        _is_string(value), F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    ).otherwise(text)


def string_value(value: Column) -> Column:
    """Return the decoded content of a JSON string, or null for any other type."""
    return F.when(_is_string(value), F.replace(value, F.lit(MARKER)))


def items(value: Column) -> Column:
    """Return a list's non-null elements, any other value as a single-element array, or null if missing.

    Non-string elements are serialized as compact JSON.
    """
    elements = F.when(
        value.startswith("["), F.array_remove(_elements(value), _NULL)
    ).when(value != _NULL, F.array(value))
    return F.transform(elements, as_text)


def joined_text(value: Column, separator: str = "") -> Column:
    """Join the value's items into one string. Returns null if missing."""
    return F.array_join(items(value), separator)


def equality_key(value: Column) -> Column:
    """Return a string key that matches only for equal values, or null if missing."""
    return F.when(value != _NULL, value)


def _is_string(value: Column) -> Column:
    return value.rlike(rf"\A(?![\[{{]|{MARKER}[^\[{{])")


def _elements(json_array: Column) -> Column:
    return F.from_json(json_array, "ARRAY<STRING>")


def _parse(
    text: Column, schema: DataType, sentinel: str, marker_key: int | str
) -> Column:
    """Parse JSON strictly, since ``from_json`` returns partial results for malformed input and ignores trailing text.

    The input is wrapped in an array, followed by a sentinel with ``MARKER`` at the index or key ``marker_key``. The
    sentinel is parsed as the second of two elements only if the input is exactly one value.
    """
    marked = F.regexp_replace(text, _NEXT_VALUE_TO_MARK, f'$1"{MARKER}$2$3"')
    envelope_schema = (
        StructType().add("pair", ArrayType(schema)).add("error", StringType())
    )
    parsed = F.from_json(
        F.concat(F.lit('{"pair":['), marked, F.lit(f",{sentinel}]}}")),
        envelope_schema,
        _STRICT_JSON,
    )

    def unwrap_if_valid(envelope: Column) -> Column:
        second = F.get(envelope["pair"], 1)
        parsed_marker = (
            F.get(second, marker_key)
            if isinstance(marker_key, int)
            else second[marker_key]
        )
        return F.when(
            (parsed_marker == MARKER) & F.isnull(envelope["error"]), envelope["pair"][0]
        )

    return with_value(parsed, unwrap_if_valid)
