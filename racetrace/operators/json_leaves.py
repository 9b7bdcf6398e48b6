"""Flatten arbitrarily nested JSON into its string, number and boolean leaf values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from racetrace.functions.expressions import alias_exprs, quoted
from racetrace.functions.json_values import json_type
from racetrace.storage.workspace import materialize

_MAX_DEPTH_PER_PASS = 16

_IS_NESTED = "kind IN ('array', 'object')"
_MEMBERS_EXPR = """
    coalesce(
        map_entries(try_variant_get(parsed, '$', 'MAP<STRING, VARIANT>')),
        transform(try_variant_get(parsed, '$', 'ARRAY<VARIANT>'), (value, n) -> struct(string(n) AS key, value))
    )"""


def flatten_json(df: DataFrame, column: str) -> DataFrame:
    """Return one row per string, number or boolean at any depth of the JSON object or array in ``column``.

    Other columns are preserved. ``path`` is the value's JSON Pointer, and its JSON type determines whether it is
    stored in ``text_value``, ``number_value`` or ``bool_value``. Each pass over the remaining nested values expands
    more levels than the previous one, up to ``_MAX_DEPTH_PER_PASS``.
    """
    other_cols = [quoted(name) for name in df.columns if name != column]
    nested = df.selectExpr(
        *other_cols, "'' AS path", "'object' AS kind", f"{quoted(column)} AS content"
    )
    passes = []
    while not passes or not nested.isEmpty():
        for _ in range(min(4 ** len(passes), _MAX_DEPTH_PER_PASS)):
            nested = _explode_nested(nested, other_cols)
        passes.append(materialize(nested, "json-levels"))
        nested = passes[-1].where(_IS_NESTED)

    value_cols = alias_exprs(
        text_value="IF(kind = 'string', content, NULL)",
        number_value="double(IF(kind IN ('integer', 'number'), content, NULL))",
        bool_value="boolean(IF(kind = 'boolean', content, NULL))",
    )
    leaves = reduce(DataFrame.union, passes).where(
        f"NOT {_IS_NESTED} AND content IS NOT NULL"
    )
    return leaves.select(*other_cols, "path", *value_cols)


def _explode_nested(df: DataFrame, other_cols: list[str]) -> DataFrame:
    """Explode each array and object into one row per member. Scalar values pass through unchanged."""
    return (
        df.select(
            "*",
            *alias_exprs(
                is_nested=_IS_NESTED, parsed="parse_json(IF(is_nested, content, NULL))"
            ),
        )
        .selectExpr(
            *other_cols,
            "path",
            "IF(is_nested, NULL, struct(kind, content)) AS leaf",
            f"inline_outer({_MEMBERS_EXPR}) AS (name, member)",
        )
        .selectExpr(
            *other_cols,
            "concat_ws('/', path, replace(replace(name, '~', '~0'), '/', '~1')) AS path",
            f"coalesce(leaf.kind, {json_type('member')}) AS kind",
            "coalesce(leaf.content, string(member)) AS content",
        )
    )
