"""Lossless JSON parsing with native Spark expressions.

Spark's typed `from_json` silently turns "12" into null, so every field is read as a string and
cast afterwards. That is still lossy in two ways: decimals pass through a double (50.10 becomes
50.1, and long decimals lose precision), and the string "[]" looks like the array []. So
`escape_scalars` first rewrites just those scalars, and integers too long for any type, as strings
with `~` escape markers:

    50.10  ->  "~50.10~"        "[]"  ->  "~~[]"

In this module, a *value* is a field or element of escaped JSON, read as a string. It starts with
`{` or `[` only if it is an object or array, which can be parsed further as is. The `as_*` functions
unescape a value and convert it to the target type.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    create_map,
    exists,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    substr,
    substring_index,
    timestamp_seconds,
    to_json,
    transform,
    when,
)

from gleanery.functions.binding import let

# Accept only standard JSON, and raise the limits so very long strings and numbers are not treated as corrupt.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRICT_JSON_OPTIONS |= dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1))

# Random sentinel field names that the input cannot predict.
_FIRST, _LAST = uuid.uuid4().hex, uuid.uuid4().hex

# All repetition is possessive, so matching takes linear time and cannot overflow the stack on any input.
_STRING_BODY_PATTERN = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_FIELD_NAME_PATTERN = rf'"{_STRING_BODY_PATTERN}"\s*+:\s*+'
_UNAMBIGUOUS_STRING_PATTERN = rf'"(?![{{\[~]|\\u00(?i:7b|5b|7e)){_STRING_BODY_PATTERN}"'
_INTEGER_PATTERN = r"(?!-0)-?\d{1,40}+(?![\d.eE])"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# In Spark's compact JSON output, matches an escaped number (group 1), or the opening quote (group 2) and
# marker of an escaped string. Neither starts at a backslash-escaped quote, and field names never get markers.
_ESCAPED_SCALAR_PATTERN = (
    rf'"~(?<!\\"~)(?:([^~"]++)~"(?!:)|~(?={_STRING_BODY_PATTERN}"(?!:))(?<=(")~~))'
)

# Numbers that equal or round to zero, but whose exponent would make the cast fail or run slowly.
_ZERO_BY_EXPONENT_PATTERN = r"\A(?:[+-]?[0.]++[eE].*|[^eE]*+[eE]-0*+\d{5,})\z"


def escape_scalars(json: Column, every_string: bool = False) -> Column:
    """Escape the scalars that Spark would parse lossily. Invalid JSON stays invalid.

    Set `every_string` to also distinguish quoted integers and booleans from unquoted ones. Only
    `json_type` needs this.
    """
    # Each match starts where the previous one ended and skips whole tokens, so it never begins
    # inside a string.
    field_pattern = (
        _FIELD_NAME_PATTERN
        if every_string
        else f"{_FIELD_NAME_PATTERN}(?:{_UNAMBIGUOUS_STRING_PATTERN})?"
    )
    skip_pattern = rf'(?:{field_pattern}|[^"\d-]+|{_INTEGER_PATTERN})*+'
    scalar_pattern = rf'(?:({_NUMBER_PATTERN})|"({_STRING_BODY_PATTERN})")(?!\s*+:)'
    return regexp_replace(json, rf"\G({skip_pattern}){scalar_pattern}", '$1"~$2~$3"')


def build_struct_schema(field_names: Iterable[str]) -> str:
    """Build a DDL struct schema that reads the given fields as strings."""
    return "struct<" + ",".join(f"`{name}`:string" for name in field_names) + ">"


def parse_strict(json: Column, data_type: str, **options: str) -> Column:
    """Parse `json` as `data_type`, returning null unless the entire input is one JSON value of that type.

    `from_json` ignores trailing content and returns partial results for malformed input. To detect
    both, the input is wrapped as the first of exactly two sentinel fields and parsed with a corrupt
    record column. Input that closes the wrapper early cannot forge the sentinel names.
    """
    parsed = from_json(
        concat(lit(f'{{"both":{{"{_FIRST}":'), json, lit(f',"{_LAST}":null}}}}')),
        f"both map<string,{data_type}>, broken string",
        {**_STRICT_JSON_OPTIONS, **options, "columnNameOfCorruptRecord": "broken"},
    )

    def unwrap_if_valid(result: Column) -> Column:
        wrapper = result["both"]
        is_valid = result["broken"].isNull() & (
            map_keys(wrapper) == lit([_FIRST, _LAST])
        )
        return when(is_valid, get(map_values(wrapper), 0))

    return let(parsed, unwrap_if_valid)


def is_object(value: Column) -> Column:
    return value.startswith("{")


def is_array(value: Column) -> Column:
    return value.startswith("[")


def is_nested(value: Column) -> Column:
    """Return whether the value is an object or array (false for null)."""
    return coalesce(is_object(value) | is_array(value), lit(False))


def parse_fields(value: Column, field_names: Iterable[str]) -> Column:
    """Parse the given fields of an object into a struct of values. Return null for non-objects."""
    return when(
        is_object(value),
        from_json(value, build_struct_schema(field_names), _STRICT_JSON_OPTIONS),
    )


def elements_of(value: Column) -> Column:
    """Parse a JSON array into an array of values. Return null for non-arrays."""
    return when(
        is_array(value), from_json(value, "array<string>", _STRICT_JSON_OPTIONS)
    )


def parse_object_array(value: Column, field_names: Iterable[str]) -> Column:
    """Parse an array of objects into an array of structs of values. Return null for any other input."""
    parsed = when(
        is_array(value),
        from_json(
            value, f"array<{build_struct_schema(field_names)}>", _STRICT_JSON_OPTIONS
        ),
    )
    return let(
        parsed, lambda items: when(~exists(items, lambda item: item.isNull()), items)
    )


def parse_object_as_map(json: Column) -> Column:
    """Parse an escaped JSON object into a map of values. Return an empty map for any other input.

    For duplicate keys, the last occurrence is kept.
    """

    def deduplicate_keys(fields: Column) -> Column:
        keys = map_keys(fields)
        last_entries = F.filter(
            map_entries(fields),
            lambda entry, index: ~array_contains(
                F.slice(keys, index + 2, size(keys)), entry["key"]
            ),
        )
        has_duplicates = size(array_distinct(keys)) < size(keys)
        return when(has_duplicates, map_from_entries(last_entries)).otherwise(fields)

    fields = let(parse_strict(json, "map<string,string>"), deduplicate_keys)
    return coalesce(fields, create_map().cast("map<string,string>"))


def json_type(value: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'object' or 'array'.

    The input must have been escaped with `every_string=True`.
    """
    return (
        when(value.isNull(), "null")
        .when(value.startswith("~~"), "string")
        .when(is_object(value), "object")
        .when(is_array(value), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_json(value: Column) -> Column:
    """Convert an object, array or array element to plain JSON text, preserving number formatting."""
    return (
        when(is_nested(value), _unescape_scalars(value))
        .when(value.startswith("~~"), _quote_json_string(as_text(value)))
        .otherwise(coalesce(btrim(value, lit("~")), lit("null")))
    )


def to_json_object(fields: Column) -> Column:
    """Serialize a map of field names to JSON text as a JSON object."""
    members = transform(
        map_entries(fields),
        lambda field: concat_ws(":", _quote_json_string(field["key"]), field["value"]),
    )
    return concat(lit("{"), array_join(members, ","), lit("}"))


def as_text(value: Column) -> Column:
    """Convert a value to text: strings unquoted, numbers and booleans verbatim, objects and arrays as JSON."""
    return (
        when(value.startswith("~~"), substr(value, lit(3)))
        .when(value.startswith("~"), replace(value, lit("~")))
        .when(is_object(value) | is_array(value), _unescape_scalars(value))
        .otherwise(value)
    )


def as_scalar_text(value: Column) -> Column:
    """Like `as_text`, but return null for an object or array."""
    return when(~is_nested(value), as_text(value))


def as_name(value: Column) -> Column:
    """Extract an object's `name` field as text. Return null for non-objects.

    A fast path skips parsing when `name` is the only field and has no backslashes or escape markers.
    """
    name = substring_index(substring_index(value, '"', 4), '"', -1)
    has_only_name = concat(lit('{"name":"'), name, lit('"}')) == value
    parsed = let(parse_fields(value, ["name"])["name"], as_text)
    return when(
        has_only_name & ~value.contains("\\") & ~value.contains("~"), name
    ).otherwise(parsed)


def as_id(value: Column) -> Column:
    """Parse a quoted or unquoted 64-bit integer. Return null for anything else, such as '', 12.0 or true."""
    return _cast_integer_strict(value, "bigint")


def as_int(value: Column) -> Column:
    """Like `as_id`, but for 32-bit integers."""
    return _cast_integer_strict(value, "int")


def as_epoch(value: Column) -> Column:
    """Convert 32-bit Unix epoch seconds to a timestamp. Epoch milliseconds overflow and yield null."""
    return timestamp_seconds(as_int(value))


def as_number(value: Column) -> Column:
    """Parse a quoted or unquoted number as an exact decimal, rounded half away from zero to nine places."""
    number_text = _extract_signed_digits(
        value, r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
    )
    return regexp_replace(number_text, _ZERO_BY_EXPONENT_PATTERN, "0").try_cast(
        "decimal(38,9)"
    )


def parse_number(text: Column) -> Column:
    """Like `as_number`, but for a field that has already been converted to text."""
    return when(~text.startswith("~"), as_number(text))


def _cast_integer_strict(value: Column, data_type: str) -> Column:
    """Cast to an integer type. Spark's cast is too lenient, so validate by regex unless it round-trips."""
    direct_cast = value.try_cast(data_type)
    validated_cast = _extract_signed_digits(value, r"\d++").try_cast(data_type)
    return when(direct_cast.cast("string") == value, direct_cast).otherwise(
        validated_cast
    )


def _extract_signed_digits(value: Column, digits_pattern: str) -> Column:
    """Extract the sign and digits without surrounding markers or spaces. Return '' if there is no match."""
    return regexp_extract(
        value, rf"\A(?:~~(?!~))?(~?) *+([+-]?{digits_pattern}) *+\1\z", 2
    )


def _unescape_scalars(value: Column) -> Column:
    return regexp_replace(value, _ESCAPED_SCALAR_PATTERN, "$1$2")


def _quote_json_string(text: Column) -> Column:
    return regexp_extract(to_json(array(text)), r"(?s)\A\[(.*)]\z", 1)
