"""Finding the type that holds the values of several, at any depth, and bringing a value into it.

Structs get all fields of all, matched by name in any case. Arrays and maps merge what they hold. Numbers widen, and a
date widens to the timestamp beside it. Only where nothing else fits does a value become text: a plain one as it is
spelled, an instant as ISO-8601 in UTC, and a nested one as JSON.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from racetrace.functions.expressions import literal, quoted
from racetrace.functions.text import label
from racetrace.functions.timestamps import format_utc_timestamp

# The integer types from the narrowest on, with the decimal digits that each can need.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_MAX_DECIMAL_PRECISION = 38
_NESTED_TYPES = (StructType, ArrayType, MapType)


def merge_types(kinds: Iterable[DataType]) -> DataType:
    """The narrowest type for the values of all the given ones. Everything in it is nullable."""
    kinds = [kind for kind in kinds if kind != NullType()]

    def all_are(family: type) -> bool:
        return all(isinstance(kind, family) for kind in kinds)

    if not kinds:
        return NullType()
    if all_are(StructType):
        by_name: dict[str, list[StructField]] = {}
        for field in (field for kind in kinds for field in kind):
            by_name.setdefault(field.name.lower(), []).append(field)
        return StructType(
            [
                StructField(
                    alike[0].name, merge_types(field.dataType for field in alike)
                )
                for alike in by_name.values()
            ]
        )
    if all_are(ArrayType):
        return ArrayType(merge_types(kind.elementType for kind in kinds))
    if all_are(MapType):
        return MapType(
            merge_types(kind.keyType for kind in kinds),
            merge_types(kind.valueType for kind in kinds),
        )
    if all_are(NumericType):
        return _widen_numeric_types(set(kinds))
    widened = set(kinds) - {DateType()}
    if widened in ({TimestampNTZType()}, {TimestampType()}):
        return widened.pop()
    return kinds[0] if len(set(kinds)) == 1 else StringType()


def conform_value(value: str, kind: DataType, merged: DataType) -> str:
    """A value of one type as one of a type that was merged from it. Fields that it lacks are null; null stays null."""
    if kind.simpleString() == merged.simpleString():
        return value
    if kind == NullType():
        return f"CAST(NULL AS {_type_to_ddl(merged)})"
    if isinstance(merged, StructType):
        fields = ", ".join(
            f"{literal(name)}, {sql}"
            for name, sql in conform_fields(kind, merged, value).items()
        )
        return f"IF({value} IS NULL, NULL, named_struct({fields}))"
    # Each level's variable needs a name of its own.
    item = f"_item{len(merged.simpleString())}"
    if isinstance(merged, ArrayType):
        return f"transform({value}, {item} -> {conform_value(item, kind.elementType, merged.elementType)})"
    if isinstance(merged, MapType):
        key = conform_value(f"{item}.key", kind.keyType, merged.keyType)
        held = conform_value(f"{item}.value", kind.valueType, merged.valueType)
        return f"map_from_entries(transform(map_entries({value}), {item} -> struct({key} AS key, {held} AS value)))"
    if merged == TimestampType():
        return f"timestamp_seconds(unix_date({value}) * 86400L)"
    if merged != StringType():
        return f"CAST({value} AS {_type_to_ddl(merged)})"
    if isinstance(kind, _NESTED_TYPES):
        return f"to_json({value}, map('ignoreNullFields', 'false', 'timeZone', 'UTC'))"
    return format_utc_timestamp(value) if kind == TimestampType() else label(value)


def conform_fields(
    kind: StructType, merged: StructType, struct: str | None = None
) -> dict[str, str]:
    """By name, each field of the merged type, taken from a ``struct`` or else from the columns of a table."""
    own = {field.name.lower(): field for field in kind}
    prefix = "" if struct is None else f"{struct}."
    found = (
        (field, own.get(field.name.lower(), StructField(field.name, NullType())))
        for field in merged
    )
    return {
        field.name: conform_value(
            prefix + quoted(had.name), had.dataType, field.dataType
        )
        for field, had in found
    }


def _widen_numeric_types(kinds: set[DataType]) -> DataType:
    if len(kinds) == 1:
        return kinds.pop()
    if kinds <= _INTEGER_DIGITS.keys():
        return max(kinds, key=_INTEGER_DIGITS.get)
    if kinds & {FloatType(), DoubleType()}:
        return DoubleType()
    decimals = [
        DecimalType(_INTEGER_DIGITS[kind]) if kind in _INTEGER_DIGITS else kind
        for kind in kinds
    ]
    scale = max(kind.scale for kind in decimals)
    digits = max(kind.precision - kind.scale for kind in decimals) + scale
    return (
        DecimalType(digits, scale) if digits <= _MAX_DECIMAL_PRECISION else DoubleType()
    )


def _type_to_ddl(kind: DataType) -> str:
    """A type in SQL, with its field names quoted."""
    if isinstance(kind, StructType):
        return f"STRUCT<{', '.join(f'{quoted(field.name)}: {_type_to_ddl(field.dataType)}' for field in kind)}>"
    if isinstance(kind, ArrayType):
        return f"ARRAY<{_type_to_ddl(kind.elementType)}>"
    if isinstance(kind, MapType):
        return f"MAP<{_type_to_ddl(kind.keyType)}, {_type_to_ddl(kind.valueType)}>"
    return kind.simpleString()
