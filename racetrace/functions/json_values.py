"""Strict parsing of JSON arrays of records, of any length.

Plain ``from_json`` is too permissive for response bodies: it treats an error object as a single-record array, ignores
trailing text, coerces numbers to strings and drops the whole array if one element is invalid. Parsing each element
as a separate variant preserves every value's JSON type, so an invalid value does not affect the others.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from racetrace.functions.expressions import let, literal, quoted

# StructField metadata keys that control how a field is parsed.
ACCEPTS_INTEGERS = "accepts_integers"
JSON_KEY = "json_key"
_BESIDES = "besides"

# Variant types accepted for each column type.
_COMPATIBLE_VARIANT_TYPES = {
    LongType(): ("BIGINT",),
    DoubleType(): ("BIGINT", "DECIMAL", "DOUBLE"),
    StringType(): ("STRING",),
    BooleanType(): ("BOOLEAN",),
}

_MAX_STRING_LENGTH = 2**31 - 1
_STRICT_JSON_OPTIONS = f"'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '{_MAX_STRING_LENGTH}'"


def text_or_integer_field(name: str) -> StructField:
    """Create a string field that also accepts JSON integers, casting them to strings."""
    return StructField(name, StringType(), metadata={ACCEPTS_INTEGERS: True})


def alias_field(field: StructField, name: str) -> StructField:
    """Return a field that reads the same JSON key into a different column name."""
    return StructField(
        name, field.dataType, metadata={JSON_KEY: field.name, **field.metadata}
    )


def extra_keys_field(name: str, excluded_keys: Sequence[str]) -> StructField:
    """Create a string field that collects all keys except ``excluded_keys`` as a JSON object; null if there are none."""
    return StructField(name, StringType(), metadata={_BESIDES: list(excluded_keys)})


def json_type(value: str) -> str:
    """Return the JSON type of a variant: null, boolean, integer, number, string, array or object."""
    return f"""
        CASE left(schema_of_variant({value}), 3)
            WHEN 'VOI' THEN 'null' WHEN 'BOO' THEN 'boolean' WHEN 'BIG' THEN 'integer'
            WHEN 'STR' THEN 'string' WHEN 'ARR' THEN 'array' WHEN 'OBJ' THEN 'object'
            ELSE 'number'
        END"""


def is_json_array(body: str) -> str:
    """Check whether ``body`` is exactly one well-formed JSON array, scanning it without decoding its values."""
    # Only a single JSON value is valid both after a key and inside brackets. The parser ignores trailing text, so
    # append a checksum, which the body cannot forge, to verify that it consumed the entire input.
    probe = f"""concat('{{"a":', {body}, ',"b":[', {body}, '],"checksum":', xxhash64({body}), '}}')"""
    options = f"map({_STRICT_JSON_OPTIONS}, 'maxNestingDepth', '{_MAX_STRING_LENGTH}', 'maxNumLen', '{_MAX_STRING_LENGTH}')"
    is_fully_parsed = f"from_json({probe}, 'checksum BIGINT', {options}).checksum <=> xxhash64({body})"
    return rf"IF({body} RLIKE r'\A\s*\[', {is_fully_parsed}, false)"


def json_array_length(body: str) -> str:
    """Return the length of a JSON array, or null if ``body`` is not exactly one well-formed array."""
    return f"IF({is_json_array(body)}, bigint(coalesce(json_array_length({body}), {_raise_decode_error(body)})), NULL)"


def parse_json_objects(body: str) -> str:
    """Parse a JSON array into maps from key to variant. Non-object elements become null."""
    return f"transform({_parse_array_elements(body)}, element -> {_variant_to_map('element')})"


def parse_json_records(body: str, schema: StructType) -> str:
    """Parse a JSON array into structs of ``schema``, or return null if ``body`` is not exactly one well-formed array.

    Missing fields and type mismatches become null, unknown fields are ignored, and non-object elements become
    null structs. The job fails if a well-formed array contains an element that Spark cannot store in a variant.
    """
    field_exprs = ", ".join(
        f"{_extract_typed_field('element', field)} AS {quoted(field.name)}"
        for field in schema
    )
    is_object = "try_variant_get(element, '$', 'STRUCT<>') IS NOT NULL"
    return f"transform({_parse_array_elements(body)}, element -> IF({is_object}, struct({field_exprs}), NULL))"


def _parse_array_elements(body: str) -> str:
    # The parser stops after the first value. The appended checksum is parsed as the second element of the
    # wrapper array only if the body contains exactly one value with no trailing text.
    checksum = f"xxhash64({body})"
    return f"""
        transform(
            array(from_json(concat('[', {body}, ',[', {checksum}, ']]'), 'ARRAY<ARRAY<VARIANT>>', map({_STRICT_JSON_OPTIONS}))),
            pair -> CASE WHEN try_cast(get(get(pair, 1), 0) AS BIGINT) = {checksum} THEN pair[0]
                         WHEN {is_json_array(body)} THEN {_raise_decode_error(body)} END
        )[0]"""


def _raise_decode_error(body: str) -> str:
    return f"raise_error('an element of this JSON array is too large or too deep to decode: ' || left({body}, 80))"


def _variant_to_map(element: str) -> str:
    return f"try_variant_get({element}, '$', 'MAP<STRING, VARIANT>')"


def _extract_typed_field(element: str, field: StructField) -> str:
    if _BESIDES in field.metadata:
        declared_keys = f"array({', '.join(map(literal, field.metadata[_BESIDES]))})"
        extra_entries = f"map_filter({_variant_to_map(element)}, (key, value) -> NOT array_contains({declared_keys}, key))"
        return let(
            "others", extra_entries, "IF(size(others) = 0, NULL, to_json(others))"
        )

    key = field.metadata.get(JSON_KEY, field.name)
    # A JSON path lookup avoids copying the other entries, but the path syntax cannot express every key.
    is_simple_key = re.fullmatch(r"\w+", key, re.ASCII)
    lookup_args = (
        f"{element}, '$.{key}'"
        if is_simple_key
        else f"{_variant_to_map(element)}[{literal(key)}], '$'"
    )
    if field.dataType == VariantType():
        return f"try_variant_get({lookup_args})"
    if field.dataType not in _COMPATIBLE_VARIANT_TYPES:
        raise TypeError(
            f"cannot decode field {field.name!r} as {field.dataType.simpleString()}"
        )
    accepted_types = _COMPATIBLE_VARIANT_TYPES[field.dataType] + (
        ("BIGINT",) if field.metadata.get(ACCEPTS_INTEGERS) else ()
    )
    actual_type = (
        f"substring_index(schema_of_variant(try_variant_get({lookup_args})), '(', 1)"
    )
    return (
        f"CASE WHEN {actual_type} IN ({', '.join(map(repr, accepted_types))}) "
        f"THEN try_variant_get({lookup_args}, '{field.dataType.simpleString()}') END"
    )
