"""Read and write files containing JSON arrays of records."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import BooleanType, StructField, StructType, VariantType

from racetrace.functions.expressions import alias_exprs
from racetrace.functions.json_values import (
    parse_json_objects,
    parse_json_records,
    json_type,
    alias_field,
    text_or_integer_field,
)
from racetrace.schemas import DOUBLE, LONG, TEXT
from racetrace.session import configure
from racetrace.storage.formats import create_empty_df

MAX_COLUMNS = 10_000


def write_json_arrays(bodies_df: DataFrame, folder: str) -> None:
    """Write the JSON arrays in the ``body`` column one per line, so that the output files are splittable.

    Replacing line breaks with spaces is safe because JSON only allows them between tokens.
    """
    bodies_df.selectExpr(r"replace(replace(body, '\n', ' '), '\r', ' ')").write.text(
        folder
    )


def read_json_arrays(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    expected: StructType | None = None,
    whole_files: bool = False,
) -> DataFrame:
    """Read JSON arrays into one row per object. Input that is not a JSON array fails the job.

    Args:
        schema: the exact columns to read. If omitted, the schema is inferred in an extra pass over all records.
        expected: columns to put first, with these types, when inferring the schema; null if no record has them.
        whole_files: treat each file as one multiline array instead of one array per line.
    """
    arrays_df = (
        configure(spark)
        .read.text(path, wholetext=whole_files)
        .where(r"value RLIKE r'\S'")
    )
    if schema is not None:
        return _explode_records(arrays_df, schema)
    expected = expected or StructType()
    records_df = _explode_records(arrays_df, infer_schema(arrays_df, "value", expected))
    return create_empty_df(spark, expected).unionByName(
        records_df, allowMissingColumns=True
    )


def infer_schema(arrays_df: DataFrame, column: str, expected: StructType) -> StructType:
    """Infer a schema from the keys and value types of all records in a column of JSON arrays.

    Spark column names are case-insensitive. When keys differ only by case, the expected key (or else the most
    frequent one) keeps its name, and the others get a numeric suffix, as in ``Temp_2``.
    """
    key_stats = (
        arrays_df.selectExpr(f"explode({parse_json_objects(column)}) AS record")
        .selectExpr("explode(record) AS (name, content)")
        .groupBy("name", *alias_exprs(kind=json_type("content")))
        .count()
        .groupBy("name")
        .agg(*alias_exprs(kinds="collect_set(kind)", records="sum(count)"))
        .orderBy(desc("records"), "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(key_stats) > MAX_COLUMNS:
        raise ValueError(
            f"the records have more than {MAX_COLUMNS} different keys; declare a schema"
        )
    fields = []
    used_names = {name.lower() for name in expected.names}
    source_names = {row.name.lower() for row in key_stats}
    for name, json_types, _ in key_stats:
        field = (
            expected[name]
            if name in expected.names
            else _infer_field(name, set(json_types) - {"null"})
        )
        if name not in expected.names and name.lower() in used_names:
            aliases = (f"{name}_{suffix}" for suffix in count(2))
            field = alias_field(
                field,
                next(
                    alias
                    for alias in aliases
                    if alias.lower() not in used_names | source_names
                ),
            )
        fields.append(field)
        used_names.add(field.name.lower())
    return StructType(sorted(fields, key=lambda field: field.name.lower()))


def _explode_records(arrays_df: DataFrame, schema: StructType) -> DataFrame:
    error_expr = "raise_error('not a JSON array: ' || _metadata.file_path)"
    return (
        arrays_df.selectExpr(
            f"explode(coalesce({parse_json_records('value', schema)}, {error_expr})) AS record"
        )
        .where("record IS NOT NULL")
        .select("record.*")
    )


def _infer_field(name: str, json_types: set[str]) -> StructField:
    if json_types <= {"string"}:
        return StructField(name, TEXT)
    if json_types == {"integer"}:
        return StructField(name, LONG)
    if json_types <= {"integer", "number"}:
        return StructField(name, DOUBLE)
    if json_types == {"integer", "string"}:
        return text_or_integer_field(name)
    return StructField(
        name, BooleanType() if json_types == {"boolean"} else VariantType()
    )
