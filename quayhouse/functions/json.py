"""Strict JSON parsing that returns null instead of raising on malformed input."""

import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    create_map,
    forall,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    LongType,
    StructField,
    StructType,
)

# Spark allows these two non-standard JSON extensions by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_UNTYPED_SCHEMA = "map<string, string>"
_SENTINEL_FIELD = "__end"
_SENTINEL_SCHEMA = StructType().add(_SENTINEL_FIELD, LongType())

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = "'"
# JSON types keyed by the first character of a tagged value. Any other prefix indicates a number.
_JSON_TYPES_BY_PREFIX = {
    _STRING_TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only JSON whitespace."""
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}\z")


def records(
    text: Column, schema: StructType, renamed: StructType | None = None
) -> Column:
    """Parse the first JSON value in ``text`` into an array of ``schema`` records.

    An object yields one record, an array of objects yields one per element, and anything else
    yields null. Missing or mistyped fields become null without affecting the other fields.
    ``renamed`` is the same schema with the output field names.
    """
    renamed = renamed or schema
    is_flat = all(isinstance(field.dataType, AtomicType) for field in schema)

    def is_complete(record: Column) -> Column:
        not_null_checks = [record[name].isNotNull() for name in renamed.names]
        return functools.reduce(
            operator.and_, not_null_checks, record.isNotNull() & lit(is_flat)
        )

    # A syntax error inside a field can look like a type mismatch, so revalidate if any is null.
    parsed = from_json(text, ArrayType(schema), STRICT_JSON_OPTIONS).cast(
        ArrayType(renamed)
    )
    return _null_unless(
        parsed, lambda items: forall(items, is_complete) | _contains_records(text)
    )


def parse_tagged_records(text: Column, schema: StructType) -> Column:
    """Like ``records``, but parse each string in ``schema`` as a tagged value of any JSON type.

    A tagged value is JSON text or, for a string, its content prefixed with a tag. Read it with
    ``get_json_type`` and ``string_or_null``. Unlike a variant, it allows duplicate object keys.
    """
    tagged_schema = StructType(
        [StructField(_STRING_TAG + field.name, field.dataType) for field in schema]
    )
    return records(_tag_strings(text), tagged_schema, renamed=schema)


def parse_untyped_records(text: Column) -> Column:
    """Like ``records``, but parse each record into a map of all its fields for ``extract_fields``."""
    from_array = from_json(
        _tag_strings(text), f"array<{_UNTYPED_SCHEMA}>", STRICT_JSON_OPTIONS
    )
    from_object = array(
        from_json(_tag_strings(text), _UNTYPED_SCHEMA, STRICT_JSON_OPTIONS)
    )
    return when(
        _contains_records(text),
        when(_starts_with(text, "["), from_array).otherwise(from_object),
    )


def parse_single_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct with the ``schema`` fields; null unless it is exactly one object."""
    return when(
        _starts_with(text, "{"),
        _parse_single_value(text, StructType([*schema, *_SENTINEL_SCHEMA])),
    )


def is_single_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object, ignoring surrounding whitespace."""
    return (
        _starts_with(text, "{")
        & _parse_single_value(text, _SENTINEL_SCHEMA).isNotNull()
    )


def is_single_array(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON array of objects, ignoring surrounding whitespace."""
    return (
        _starts_with(text, "[")
        & _parse_single_value(text, ArrayType(_SENTINEL_SCHEMA)).isNotNull()
    )


def parse_single_untyped_object(text: Column) -> Column:
    """Like ``parse_single_object``, but return a map of all fields for ``extract_fields``."""
    return when(
        is_single_object(text),
        from_json(_tag_strings(text), _UNTYPED_SCHEMA, STRICT_JSON_OPTIONS),
    )


def extract_fields(record: Column) -> Column:
    """Return each ``key`` and tagged ``value`` of an untyped record, keeping the last entry per key."""
    keys = map_keys(record)
    entries = map_entries(record)
    last_per_key = F.filter(
        entries,
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry.key
        ),
    )
    deduplicated = when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        last_per_key
    )
    return transform(
        deduplicated, lambda entry: entry.withField("key", string_or_null(entry.key))
    )


def get_json_type(value: Column) -> Column:
    """Return a tagged value's JSON type: null, boolean, integer, number, string, array or object.

    ``integer`` is a 64-bit number written without a fraction or exponent.
    """
    type_map = create_map(
        *[lit(item) for pair in _JSON_TYPES_BY_PREFIX.items() for item in pair]
    )
    numeric_type = when(value.try_cast("bigint").isNull(), "number").otherwise(
        "integer"
    )
    return when(value.isNull(), "null").otherwise(
        coalesce(type_map[value.substr(1, 1)], numeric_type)
    )


def string_or_null(value: Column) -> Column:
    """Return the content of a tagged value if it is a JSON string, otherwise null."""
    return when(value.startswith(_STRING_TAG), substr(value, lit(2)))


def _tag_strings(text: Column) -> Column:
    return regexp_replace(text, _STRING_PATTERN, f'"{_STRING_TAG}$1')


def _contains_records(text: Column) -> Column:
    """Check that the first value is an object or array of objects. Skipped fields are still syntax-checked."""
    parsed = from_json(text, ArrayType(_SENTINEL_SCHEMA), STRICT_JSON_OPTIONS)
    return forall(parsed, lambda record: record.isNotNull())


def _starts_with(text: Column, bracket: str) -> Column:
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}\{bracket}")


def _null_unless(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it meets ``condition``, else null. Unlike CASE, this evaluates it only once."""
    return get(F.filter(array(value), condition), 0)


def _parse_single_value(text: Column, value_type: DataType) -> Column:
    """Parse ``text`` as ``value_type``; null on trailing content, which Spark silently ignores.

    The text is wrapped in an array, followed by a sentinel of the same shape. The sentinel parses
    as the second and final element only if the text is exactly one value. It contains a hash of
    the text, so the input cannot spoof it.
    """
    checksum = xxhash64(text)
    is_array = isinstance(value_type, ArrayType)
    prefix, suffix = (
        (f',[{{"{_SENTINEL_FIELD}":', "}]]")
        if is_array
        else (f',{{"{_SENTINEL_FIELD}":', "}]")
    )
    wrapped = concat(lit("["), text, lit(prefix), checksum, lit(suffix))

    def ends_with_sentinel(items: Column) -> Column:
        sentinel = get(get(items, 1), 0) if is_array else get(items, 1)
        return (size(items) == 2) & (sentinel[_SENTINEL_FIELD] == checksum)

    parsed = from_json(wrapped, ArrayType(value_type), STRICT_JSON_OPTIONS)
    return get(_null_unless(parsed, ends_with_sentinel), 0)
