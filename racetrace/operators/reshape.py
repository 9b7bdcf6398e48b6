"""DataFrame reshaping: pivot and unpivot, schema-merging unions, and label and color columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from racetrace.functions.expressions import join_column_names, alias_exprs, quoted
from racetrace.functions.text import label
from racetrace.functions.type_merge import conform_fields, merge_types


def project(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns according to ``column_mapping`` (old name to new name)."""
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in column_mapping.items())
    )


def with_labels(df: DataFrame, **source_columns: str) -> DataFrame:
    """Add one label column per keyword argument by formatting the given numeric column as text."""
    return df.select(
        "*",
        *alias_exprs(
            **{name: label(quoted(column)) for name, column in source_columns.items()}
        ),
    )


def to_wide(
    df: DataFrame,
    index: Sequence[str],
    series_col: str,
    value_col: str,
    column_names: Mapping[object, str],
) -> DataFrame:
    """Pivot to one row per ``index`` and one column per series, named according to ``column_names``.

    The caller supplies the pivot values, so the output schema never depends on the data.
    """
    wide_df = (
        df.groupBy(*index).pivot(series_col, list(column_names)).agg(F.max(value_col))
    )
    return wide_df.toDF(*index, *column_names.values())


def to_long(
    df: DataFrame,
    index: str,
    series_col: str,
    value_col: str,
    value_type: str = "bigint",
) -> DataFrame:
    """Unpivot every column except ``index``. Null values are kept to represent gaps in a series."""
    columns = [quoted(name) for name in df.columns if name != index]
    if not columns:
        return df.select(
            index,
            *alias_exprs(
                **{series_col: "string(NULL)", value_col: f"CAST(NULL AS {value_type})"}
            ),
        ).limit(0)
    long_df = df.unpivot(index, columns, series_col, value_col)
    return long_df.withColumn(value_col, long_df[value_col].cast(value_type))


def union_batches(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union batches with schema merging, matching columns and nested fields by name.

    Missing fields are filled with null and numeric types are widened. Any other type conflict casts only the affected
    field to string, at any nesting depth; see :mod:`racetrace.functions.type_merge`.
    """
    batches = [first, *others]
    merged_schema = merge_types(batch.schema for batch in batches)
    conformed_batches = (
        batch.select(*alias_exprs(**conform_fields(batch.schema, merged_schema)))
        for batch in batches
    )
    return reduce(DataFrame.union, conformed_batches)


def assign_series_colors(
    df: DataFrame, palette: DataFrame, group: Sequence[str], series_col: str
) -> DataFrame:
    """Add ``color`` by assigning palette colors round-robin to each group's series, in ascending order.

    ``df`` must have one row per group and series.
    """
    index_expr = f"row_number() OVER (PARTITION BY {join_column_names(group)} ORDER BY {quoted(series_col)}) - 1"
    return with_colors(
        df.selectExpr("*", f"{index_expr} AS _turn"), palette, "_turn"
    ).drop("_turn")


def with_colors(df: DataFrame, palette: DataFrame, index_col: str) -> DataFrame:
    """Add ``color`` by looking up the 0-based ``index_col`` in the palette, modulo the palette size.

    The palette (``slot``, ``color``) is a small, fixed lookup table that does not grow with the data. An empty
    palette yields null colors.
    """
    colors = palette.agg(
        expr("sort_array(collect_list(struct(slot, color))).color")
    ).scalar()
    color_expr = f"get(_colors, try_mod({quoted(index_col)}, size(_colors))) AS color"
    return df.withColumn("_colors", colors).selectExpr("*", color_expr).drop("_colors")
