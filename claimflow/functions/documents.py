"""Strict, lossless parsing of text expected to contain a single JSON document.

This module works around three limitations of `from_json`:

- It ignores anything after the first value. Each document is therefore parsed as the first element of a
  two-element array. The second is a random sentinel, so input cannot close or extend the array undetected.
- It reformats numbers that are read as strings. `protect_number_literals` first wraps them in marked strings.
- The string "{}" and the object {} are identical when read as strings. `tag_strings` prefixes every string.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from claimflow.functions.measures import lookup_constant

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = f"seal{secrets.token_hex(8)}"
_SENTINEL_OBJECT = f'{{"{_SENTINEL_FIELD}":1}}'
_NUMBER_MARKER = f"#{secrets.token_hex(6)}"
_STRING_TAG = "s"

_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

# In tagged JSON, a value's first character identifies its type. Any other prefix indicates a number.
_JSON_TYPES_BY_PREFIX = {
    _STRING_TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse exactly one JSON object using `schema`. Return null for any other input."""
    return _parse_with_sentinel(
        text,
        _add_sentinel_field(schema),
        _SENTINEL_OBJECT,
        lambda sentinel: sentinel[_SENTINEL_FIELD].isNotNull(),
    )


def parse_objects(text: Column, schema: StructType) -> Column:
    """Parse a JSON object or array of objects into an array of `schema` structs. Return null for any other input."""
    return _parse_object_array(
        text,
        _add_sentinel_field(schema),
        F.isnotnull,
        lambda sentinel: sentinel[_SENTINEL_FIELD].isNotNull(),
    )


def parse_tagged_objects(text: Column) -> Column:
    """Like `parse_objects`, but return each object as tagged JSON text with its number literals preserved."""
    return parse_exact_objects(tag_strings(text))


def parse_exact_objects(text: Column) -> Column:
    """Like `parse_tagged_objects`, but skip tagging, for input that is already tagged or needs no tags."""
    protected = protect_number_literals(text)
    return _parse_object_array(
        protected,
        StringType(),
        lambda value: value.startswith("{"),
        lambda sentinel: sentinel.contains(_SENTINEL_FIELD),
    )


def parse_elements(json_strings: Column, schema: StructType) -> Column:
    """Parse each JSON string in an array separately, so that a malformed element does not affect the others."""
    return F.transform(
        json_strings, lambda text: F.from_json(text, schema, _STRICT_JSON_OPTIONS)
    )


def protect_number_literals(text: Column) -> Column:
    """Wrap JSON numbers in marked strings so parsing cannot reformat them. Undo with `restore_number_literals`."""
    next_number_pattern = (
        rf'\G((?:[^"\d-]++|"{_STRING_TAIL_PATTERN})*+)({_NUMBER_PATTERN})(?!\s*+:)'
    )
    return F.regexp_replace(text, next_number_pattern, f'$1"{_NUMBER_MARKER}$2"')


def restore_number_literals(value: Column) -> Column:
    """Restore the original number literals in a value parsed from the output of `protect_number_literals`."""
    return (
        F.when(~value.contains(_NUMBER_MARKER), value)
        .when(
            value.startswith(_NUMBER_MARKER),
            F.substr(value, F.lit(len(_NUMBER_MARKER) + 1)),
        )
        .otherwise(F.regexp_replace(value, f'"{_NUMBER_MARKER}([^"]*+)"', "$1"))
    )


def tag_strings(text: Column) -> Column:
    """Prefix every key and string value in JSON text with a one-letter type tag."""
    return F.regexp_replace(text, f'"({_STRING_TAIL_PATTERN})', f'"{_STRING_TAG}$1')


def needs_tags(text: Column) -> Column:
    """Check whether any string in the JSON, however escaped, could be mistaken for an object, array or boolean."""
    return text.rlike(r'"(?: *+(?:[{\[]|\\[tnr])|true"|false")|\\u00[0-7]')


def tag_if_string(value: Column) -> Column:
    """Tag a value if it is a string. Expects a value from `parse_exact_objects` on input that needs no tags."""
    is_non_string = value.isin("true", "false") | value.rlike(
        rf"^(?:[{{\[]|{_NUMBER_MARKER})"
    )
    return F.when(is_non_string, value).otherwise(F.concat(F.lit(_STRING_TAG), value))


def untag_strings(value: Column) -> Column:
    """Convert a tagged object or array back to plain JSON text."""
    return F.regexp_replace(
        restore_number_literals(value), f'"{_STRING_TAG}({_STRING_TAIL_PATTERN})', '"$1'
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a tagged value: `string`, `number`, `boolean`, `array`, `object` or `null`."""
    return F.coalesce(
        lookup_constant(
            _JSON_TYPES_BY_PREFIX, F.substring(F.coalesce(value, F.lit("null")), 1, 1)
        ),
        F.lit("number"),
    )


def extract_string(value: Column) -> Column:
    """Return the content of a tagged string, or null for any other value."""
    return F.when(value.startswith(_STRING_TAG), F.substr(value, F.lit(2)))


def extract_fields(value: Column, *names: str, has_tags: bool = True) -> Column:
    """Extract the named fields of a tagged object as a struct of tagged values. All are null for a non-object."""
    prefixes = (_STRING_TAG if has_tags else "", "")
    read_schema, output_schema = (
        StructType([StructField(prefix + name, StringType()) for name in names])
        for prefix in prefixes
    )
    return F.from_json(value, read_schema).cast(output_schema)


def extract_elements(value: Column) -> Column:
    """Return the tagged elements of a tagged array, or null for any other value."""
    return F.from_json(value, "array<string>")


def members_of(value: Column) -> Column:
    """Return the `name` and tagged `value` of each field in a tagged object, keeping the last of any duplicate keys."""

    def deduplicate_entries(fields: Column) -> Column:
        keys = F.map_keys(fields)
        entries = F.map_entries(fields)
        size = F.size(fields)
        last_entries = F.filter(
            entries,
            lambda entry, index: F.array_position(F.reverse(keys), entry.key)
            == size - index,
        )
        return F.when(F.size(F.array_distinct(keys)) == size, entries).otherwise(
            last_entries
        )

    entries = _evaluate_once(
        F.from_json(value, "map<string, string>"), deduplicate_entries
    )
    return F.transform(
        entries,
        lambda entry: F.struct(
            extract_string(entry.key).alias("name"), entry.value.alias("value")
        ),
    )


def _parse_object_array(
    text: Column,
    element_type: DataType,
    is_object: Callable[[Column], Column],
    is_sentinel: Callable[[Column], Column],
) -> Column:
    def parse_document(document: Column) -> Column:
        is_single_object = F.ltrim(document, F.lit(" \t\r\n")).startswith("{")
        array_text = F.when(
            is_single_object, F.concat(F.lit("["), document, F.lit("]"))
        ).otherwise(document)
        parsed = _parse_with_sentinel(
            array_text,
            ArrayType(element_type),
            f"[{_SENTINEL_OBJECT}]",
            lambda sentinel: is_sentinel(F.get(sentinel, 0)),
        )
        return _null_unless(
            parsed,
            lambda objects: F.forall(objects, is_object)
            & ((F.size(objects) == 1) | ~is_single_object),
        )

    return _evaluate_once(text, parse_document)


def _parse_with_sentinel(
    text: Column,
    value_type: DataType,
    sentinel: str,
    is_sentinel: Callable[[Column], Column],
) -> Column:
    pair = F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{sentinel}]")),
        ArrayType(value_type),
        _STRICT_JSON_OPTIONS,
    )
    return F.get(
        _null_unless(
            pair, lambda values: (F.size(values) == 2) & is_sentinel(F.get(values, 1))
        ),
        0,
    )


def _add_sentinel_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_SENTINEL_FIELD, StringType())])


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def _null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return `value` if it satisfies `predicate`, otherwise null. `value` is evaluated only once."""
    return F.get(F.filter(F.array(value), predicate), 0)
