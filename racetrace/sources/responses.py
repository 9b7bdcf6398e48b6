"""Filter and parse a log of raw API calls.

A response is *valid* if it has status 200 and its body is a single well-formed JSON array. A request's
*latest valid response* is the one with the highest ``response_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from racetrace.functions.expressions import literal, alias_exprs, quoted
from racetrace.functions.json_values import (
    is_json_array,
    json_array_length,
    parse_json_records,
)
from racetrace.functions.requests import extract_request_key
from racetrace.operators.skew import spread
from racetrace.sources.resources import POSITIONS, Resource

REQUEST_KEY = ("base_url", "request")

IS_VALID_RESPONSE = f"(status <=> 200 AND {is_json_array('body')})"
# Null for invalid responses.
RECORD_COUNT = f"IF(status = 200, {json_array_length('body')}, NULL)"


def filter_by_resource(responses_df: DataFrame, resource: Resource) -> DataFrame:
    """Return the calls made to the given resource."""
    return responses_df.where(f"startswith(request, {literal(resource.prefix)})")


def decoded(calls: DataFrame, schema: StructType) -> DataFrame:
    """Add ``records``, the body parsed as an array of typed records; null for invalid responses."""
    return calls.select(
        "*",
        *alias_exprs(
            records=f"CASE WHEN status = 200 THEN {parse_json_records('body', schema)} END"
        ),
    )


def with_outcome(parsed_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: ``http_error``, ``not_array``, ``empty`` or ``record``."""
    outcome_expr = """
        CASE WHEN NOT status <=> 200 THEN 'http_error'
             WHEN records IS NULL THEN 'not_array'
             WHEN size(records) = 0 THEN 'empty'
             ELSE 'record' END"""
    return parsed_df.select("*", *alias_exprs(outcome=outcome_expr))


def get_latest_valid_responses(
    calls: DataFrame, key: Sequence[str] = REQUEST_KEY, **aggregates: str
) -> DataFrame:
    """Return the latest valid ``response_id``, ``status`` and ``body`` per key (null if none), plus ``aggregates``.

    Bodies are only validated here, so superseded ones are never parsed into records.
    """
    validated_df = calls.withColumn(
        "response_id", expr(f"IF({IS_VALID_RESPONSE}, response_id, NULL)")
    )
    latest_exprs = {name: f"max_by({name}, response_id)" for name in ("status", "body")}
    return validated_df.groupBy(*key).agg(
        *alias_exprs(response_id="max(response_id)", **latest_exprs, **aggregates)
    )


def answers(
    responses_df: DataFrame, resource: Resource, key: Sequence[str] = REQUEST_KEY
) -> DataFrame:
    """Return the latest valid ``response_id`` and ``records`` per request to a resource. Omit requests with none."""
    candidates_df = spread(
        filter_by_resource(responses_df, resource).where("status = 200"), *key
    )
    latest_df = get_latest_valid_responses(candidates_df, key).where(
        "response_id IS NOT NULL"
    )
    return decoded(latest_df, resource.schema).drop("status", "body")


def get_position_calls(responses_df: DataFrame) -> DataFrame:
    """Return the position calls, with ``session_key`` extracted from each request."""
    return (
        filter_by_resource(responses_df, POSITIONS)
        .select(
            "*",
            *alias_exprs(
                session_key=extract_request_key("request", POSITIONS.template)
            ),
        )
        .where("session_key IS NOT NULL")
    )


def explode_records(
    parsed_df: DataFrame, *keep_columns: str, keep_empty: bool = False
) -> DataFrame:
    """Explode ``records`` into one row per record, with ``keep_columns``, its index as ``src_seq``, and its fields.

    A column in ``keep_columns`` overrides a field of the same name. With ``keep_empty``, rows without records are
    kept, with a null index and null fields. For chunked responses, the index is offset by ``first_index``.
    """
    field_names = parsed_df.schema["records"].dataType.elementType.names
    offset_expr = (
        "coalesce(first_index, 0L)" if "first_index" in parsed_df.columns else "0L"
    )
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    return parsed_df.selectExpr(
        "*", f"{explode_fn}(records) AS (_index, _record)"
    ).selectExpr(
        *map(quoted, keep_columns),
        f"{offset_expr} + _index AS src_seq",
        *(
            f"_record.{quoted(name)}"
            for name in field_names
            if name not in keep_columns
        ),
    )
