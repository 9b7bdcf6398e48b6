"""Feed health metrics from the call log: failures, rate limit violations and payload schema profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from racetrace.functions.expressions import alias_exprs
from racetrace.functions.json_values import parse_json_objects, json_type
from racetrace.functions.requests import extract_resource_name
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.running import lag
from racetrace.operators.skew import spread
from racetrace.sources.resources import Resource
from racetrace.sources.responses import (
    IS_VALID_RESPONSE,
    REQUEST_KEY,
    filter_by_resource,
)

# Every call matches exactly one of these outcomes.
_OUTCOME_CONDITIONS = {
    "good": "is_good",
    "bad_body": "status = 200 AND NOT is_good",
    "throttled": "status = 429",
    "failed": "status IS NULL OR status NOT IN (200, 429)",
}


def build_call_report(
    responses: DataFrame, rate_limited_resource: Resource, min_interval: float
) -> DataFrame:
    """Count each feed's calls by outcome, distinct requests, unanswered requests and rate limit violations.

    A call to ``rate_limited_resource`` is ``too_fast`` if it is less than ``min_interval`` seconds after the previous one.
    """
    outcome_counts_df = (
        spread(responses, *REQUEST_KEY)
        .select(*REQUEST_KEY, "status", *alias_exprs(is_good=IS_VALID_RESPONSE))
        .groupBy(*REQUEST_KEY)
        .agg(
            *alias_exprs(
                calls="count(*)",
                **{
                    name: f"count_if({condition})"
                    for name, condition in _OUTCOME_CONDITIONS.items()
                },
            )
        )
        .groupBy("base_url")
        .agg(
            *alias_exprs(
                **{name: f"sum({name})" for name in ("calls", *_OUTCOME_CONDITIONS)},
                requests="count(*)",
                unanswered="count_if(good = 0)",
            )
        )
    )
    rate_limited_calls_df = filter_by_resource(responses, rate_limited_resource).select(
        "base_url", "fetched_at", "response_id"
    )
    violation_counts_df = (
        OrderedGroups.of(
            rate_limited_calls_df, ["base_url"], ["fetched_at", "response_id"]
        )
        .over(before=lag("fetched_at"))
        .aggregate(
            too_fast=f"count_if(fetched_at - before < make_dt_interval(0, 0, 0, {min_interval:.6f}))"
        )
        .rows()
    )
    return outcome_counts_df.join(violation_counts_df, "base_url", "left").fillna(
        {"too_fast": 0}
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count ``records`` and ``feeds`` per resource, top-level field and JSON type.

    ``absent`` counts the resource's records that lack the field. All valid responses are included, even superseded ones.
    """
    # Append a null sentinel entry to each record, so the same pass also counts total records.
    entries_expr = "concat(map_entries(record), array(NULL))"
    return (
        spread(responses.where("status = 200"), "response_id")
        .select(
            "base_url",
            *alias_exprs(
                resource=extract_resource_name("request"),
                record=f"explode({parse_json_objects('body')})",
            ),
        )
        .selectExpr(
            "base_url", "resource", f"inline({entries_expr}) AS (field, content)"
        )
        .groupBy(
            "resource", "field", "base_url", *alias_exprs(kind=json_type("content"))
        )
        .count()
        .groupBy(
            "resource",
            "field",
            *alias_exprs(json_type="IF(kind = 'integer', 'number', kind)"),
        )
        .agg(*alias_exprs(records="sum(count)", feeds="count(DISTINCT base_url)"))
        .select(
            "*",
            *alias_exprs(absent="""
                    sum(IF(field IS NULL, records, 0)) OVER (PARTITION BY resource)
                    - sum(records) OVER (PARTITION BY resource, field)"""),
        )
        .where("field IS NOT NULL")
    )
