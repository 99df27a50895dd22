"""Strict JSON parsing with typed accessors, built on native Spark functions.

Spark's JSON functions ignore anything after the first value, and reading a member as a string
loses the difference between ``"7"`` and ``7``. Variants keep the type but reject duplicate keys.
:func:`parse_document` therefore adds a prefix to every JSON string and appends an unprefixed
end sentinel before parsing. The other functions operate on the prefixed values that it returns.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    nullif,
    regexp_replace,
    reverse,
    size,
    substr,
    when,
)

from chargetide.functions.arrays import let
from chargetide.functions.numeric import decimal_number

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TAIL_PATTERN = r'((?s:[^"\\]++|\\.)*+"?)'
_STRING_PREFIX = "~"
_END_SENTINEL = "end"


def parse_document(text: Column) -> Column:
    """Parse exactly one strict JSON document. Returns null for any other input and for JSON ``null``."""
    prefixed_text = regexp_replace(
        text, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_PREFIX}$1'
    )
    values = items(concat(lit("["), prefixed_text, lit(f',"{_END_SENTINEL}"]')))
    return let(
        values, lambda parsed: when(get(parsed, 1) == _END_SENTINEL, get(parsed, 0))
    )


def to_display_string(value: Column) -> Column:
    """Render a value as readable text, with the string prefixes removed."""
    return coalesce(
        as_text(value),
        regexp_replace(value, f'"{_STRING_PREFIX}{_STRING_TAIL_PATTERN}', '"$1'),
    )


def is_array(value: Column) -> Column:
    """Return whether the value is a JSON array."""
    return value.startswith("[")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object."""
    return value.startswith("{")


def items(array: Column) -> Column:
    """Return the elements of a JSON array. JSON ``null`` becomes null."""
    return from_json(array, "array<string>", _STRICT_JSON_OPTIONS)


def get_members(value: Column) -> Column:
    """Parse an object into a map for :func:`get_member` and :func:`has_member`. Returns null for other types."""
    return from_json(value, "map<string,string>", _STRICT_JSON_OPTIONS)


def has_member(object_members: Column, name: str) -> Column:
    """Return whether the member is present, even if its value is ``null``."""
    return map_contains_key(object_members, _STRING_PREFIX + name)


def get_member(object_members: Column, name: str) -> Column:
    """Return the value of the last member with exactly this name, or null if it is absent or ``null``."""
    return get(
        reverse(map_values(object_members)),
        _position_from_end(object_members, name) - 1,
    )


def get_member_position(object_members: Column, name: str) -> Column:
    """Return the one-based position of the last member with this name, or null if it is absent."""
    return (
        size(object_members)
        + 1
        - nullif(_position_from_end(object_members, name), lit(0))
    )


def as_text(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return when(value.startswith(_STRING_PREFIX), substr(value, lit(2)))


def as_number(value: Column) -> Column:
    """Convert a JSON number or a decimal string (surrounding whitespace allowed) to a double, otherwise null."""
    return coalesce(
        decimal_number(btrim(as_text(value), lit(" \t\r\n"))), value.try_cast("double")
    )


def _position_from_end(object_members: Column, name: str) -> Column:
    return array_position(
        reverse(map_keys(object_members)), _STRING_PREFIX + name
    ).cast("int")
