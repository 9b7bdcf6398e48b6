"""A Spark data source that lazily reads one resource from any number of feeds::

    register(spark)
    spark.read.format("timing_feed").options(resource="meetings", year=2023).load("https://feed.example/v1/")

Options:
    path: the argument to ``load``: a feed's base URL, or a list of them.
    feed_table: alternatively, a Parquet directory of distinct ``base_url`` values. Its rows are read only on executors.
    request_table: alternatively, the URI returned by :func:`request_table`, which defines per-feed requests.
    resource: ``meetings``, ``sessions``, ``positions`` or ``weather``. Selects the request template and the schema.
    template: a custom request template, such as ``laps?session_key={session_key}``. Requires an explicit schema.
    <placeholder>: the value, or comma-separated values, for each template placeholder. Filtering is server-side.
    unanswered: how to handle failed requests: ``fail`` (default), ``skip``, or ``report`` to emit a ``problem`` row.
    raw: if true, return one call log row per call, including failed calls, instead of parsed records.
    poll_interval: minimum seconds between streaming micro-batches; 10 by default.
    feeds_per_partition, and the attributes of :class:`racetrace.sources.http.CallPolicy`.

Each feed is assigned to one partition, so its rate limit holds across all workers. Every action calls the feeds again;
materialize the result before reusing it.

With ``spark.readStream``, every micro-batch issues all requests once. Feeds are not replayable, so a rerun batch gets
the current responses. This suits jobs in which a newer response supersedes an older one, such as
:class:`racetrace.streaming.ingest.ResponseIngest`.

This module is pickled by value for the workers, as are the modules it imports.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from itertools import product
from string import Formatter
from urllib.parse import quote_plus

import pyarrow as pa
from pyarrow import dataset
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructField, StructType

from racetrace.functions.json_values import ACCEPTS_INTEGERS, JSON_KEY
from racetrace.functions.requests import render_request
from racetrace.schemas import BOOLEAN, DOUBLE, LONG, RESPONSES, TEXT, build_schema
from racetrace.session import get_shuffle_partitions
from racetrace.sources import http
from racetrace.sources.resources import RESOURCES_BY_TABLE
from racetrace.storage.folders import to_arrow_uri
from racetrace.storage.workspace import new_work_folder
from racetrace.workers import register_pickle_by_value

register_pickle_by_value(http.__name__)
register_pickle_by_value(__name__)

FORMAT = "timing_feed"

# These columns are populated by the source rather than parsed from the records.
_METADATA_SCHEMA = build_schema(base_url=TEXT, request=TEXT, src_seq=LONG, problem=TEXT)

_RESOURCES = {
    name: (resource.template, resource.schema)
    for name, (resource, _) in RESOURCES_BY_TABLE.items()
}
_ARROW_TYPES = {
    LONG: pa.int64(),
    DOUBLE: pa.float64(),
    TEXT: pa.string(),
    BOOLEAN: pa.bool_(),
}
_FEEDS_PER_PARTITION = 32
_ROWS_PER_BATCH = 10_000
_POLL_INTERVAL = 10


def register(spark: SparkSession) -> None:
    """Register the data source with a session."""
    spark.dataSource.register(FeedSource)


def request_table(parent_df: DataFrame, template: str) -> str:
    """Write each parent row's ``base_url`` and request to Parquet, and return the URI for the ``request_table`` option.

    The template is rendered from the parent columns. Requests are deduplicated, and those with a null are dropped.
    All of a feed's requests go in one file, and each file becomes one partition. Requests are read only on executors.
    """
    spark = parent_df.sparkSession
    output_dir = new_work_folder(parent_df.sparkSession, "requests")
    requests_df = (
        parent_df.selectExpr("base_url", f"{render_request(template)} AS request")
        .dropna()
        .distinct()
    )
    partitioned_df = requests_df.repartition(
        get_shuffle_partitions(spark), "base_url"
    ).sortWithinPartitions("request")
    partitioned_df.write.option("maxRecordsPerFile", 0).parquet(output_dir)
    return to_arrow_uri(spark, output_dir)


class FeedSource(DataSource):
    """Reads one row per JSON array element. Missing or mistyped fields are null, and unknown fields are ignored."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        if _is_raw(self.options):
            return RESPONSES
        if self.options.get("resource") not in _RESOURCES:
            raise ValueError(
                f"give the reader a schema, or one of the resources {', '.join(_RESOURCES)}"
            )
        error_columns = (
            ["request", "problem"] if self.options.get("unanswered") == "report" else []
        )
        record_schema = _RESOURCES[self.options["resource"]][1]
        return StructType(
            [
                _METADATA_SCHEMA["base_url"],
                _METADATA_SCHEMA["src_seq"],
                *record_schema,
                *(_METADATA_SCHEMA[name] for name in error_columns),
            ]
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        return _FeedReader(self.options, schema)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FeedStreamReader(
            self.reader(schema),
            float(self.options.get("poll_interval", _POLL_INTERVAL)),
        )


@dataclass
class _Feeds(InputPartition):
    """A slice (``rows``) of either a list of base URLs or one row group of the feed table."""

    origin: Sequence[str] | dataset.Fragment
    rows: slice

    def base_urls(self) -> list[str]:
        source = self.origin
        if isinstance(source, dataset.Fragment):
            return (
                source.to_table(columns=["base_url"])["base_url"][self.rows]
                .drop_null()
                .to_pylist()
            )
        return list(source[self.rows])


@dataclass
class _OwnRequests(InputPartition):
    """A partition backed by one file of a request table."""

    file: dataset.Fragment


class _FeedStreamReader(DataSourceStreamReader):
    """Polls the feeds, using each poll's due time as the offset so that a restarted stream never reuses one."""

    def __init__(self, reader: DataSourceReader, interval: float) -> None:
        self._reader, self._interval = reader, interval
        self._offset = self.initialOffset()
        self._next_poll = -math.inf

    def initialOffset(self) -> dict:
        return {"due_at": 0}

    def latestOffset(self) -> dict:
        if time.monotonic() >= self._next_poll:
            self._offset, self._next_poll = {
                "due_at": time.time_ns()
            }, time.monotonic() + self._interval
        return self._offset

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return self._reader.partitions()

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self._reader.read(partition)


class _FeedReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self._options, self._schema = options, schema
        self._unanswered = options.get("unanswered", "fail")
        if self._unanswered not in ("fail", "skip", "report"):
            raise ValueError("unanswered must be fail, skip or report")
        if self._unanswered == "report" and "problem" not in schema.names:
            raise ValueError("reporting needs a text column named problem")
        if _is_raw(options):
            if schema != RESPONSES:
                raise ValueError(
                    "raw calls have the columns of a call log, and take no other schema"
                )
        elif unsupported_columns := [
            field.name for field in schema if field.dataType not in _ARROW_TYPES
        ]:
            raise TypeError(
                f"only bigint, double, string and boolean can be decoded, unlike {', '.join(unsupported_columns)}"
            )
        self._requests = [] if "request_table" in options else _requests(options)
        policy_fields = [
            field for field in fields(http.CallPolicy) if field.name in options
        ]
        self._policy = http.CallPolicy(
            **{
                field.name: type(field.default)(options[field.name])
                for field in policy_fields
            }
        )

    def partitions(self) -> list[_Feeds | _OwnRequests]:
        partition_size = int(
            self._options.get("feeds_per_partition", _FEEDS_PER_PARTITION)
        )
        if "request_table" in self._options:
            files = dataset.dataset(
                self._options["request_table"], format="parquet"
            ).get_fragments()
            input_partitions = list(map(_OwnRequests, files))
        elif "feed_table" in self._options:
            files = dataset.dataset(
                self._options["feed_table"], format="parquet"
            ).get_fragments()
            row_groups = [
                group for file in files for group in file.split_by_row_group()
            ]
            input_partitions = [
                _Feeds(group, slice(n, n + partition_size))
                for group in row_groups
                for n in range(0, group.count_rows(), partition_size)
            ]
        elif "path" in self._options or "paths" in self._options:
            paths = (
                json.loads(self._options["paths"])
                if "paths" in self._options
                else [self._options["path"]]
            )
            base_urls = list(dict.fromkeys(paths))
            input_partitions = [
                _Feeds(base_urls[n : n + partition_size], slice(None))
                for n in range(0, len(base_urls), partition_size)
            ]
        else:
            raise ValueError(
                "name the feeds in load(), or in the option feed_table or request_table"
            )
        return input_partitions or [_Feeds([], slice(None))]

    def read(self, partition: _Feeds | _OwnRequests) -> Iterator[pa.RecordBatch]:
        if isinstance(partition, _OwnRequests):
            request_batches = partition.file.to_batches(columns=["base_url", "request"])
        else:
            base_urls = partition.base_urls()
            request_batches = (
                pa.record_batch(
                    {"base_url": base_urls, "request": [request] * len(base_urls)}
                )
                for request in self._requests
            )
        if _is_raw(self._options):
            return self._policy.call_all(request_batches)
        return (
            batch
            for call, is_final in self._policy.calls(request_batches)
            if is_final
            for batch in self._rows(call)
        )

    def _rows(self, call: dict) -> Iterator[pa.RecordBatch]:
        elements = _parse_json_array(call["body"]) if call["status"] == 200 else None
        if elements is not None:
            for start in range(0, len(elements), _ROWS_PER_BATCH):
                chunk = elements[start : start + _ROWS_PER_BATCH]
                yield self._batch(call, chunk, range(start, start + len(chunk)), None)
            return
        error_message = {None: "no response", 200: "not a JSON array"}.get(
            call["status"], f"status {call['status']}"
        )
        if self._unanswered == "fail":
            raise OSError(f"{call['base_url']}{call['request']}: {error_message}")
        if self._unanswered == "report":
            yield self._batch(call, [None], [None], error_message)

    def _batch(
        self, call: dict, elements: list, indexes: Sequence, error_message: str | None
    ) -> pa.RecordBatch:
        records = [element if isinstance(element, dict) else {} for element in elements]
        call_metadata = {
            "base_url": call["base_url"],
            "request": call["request"],
            "problem": error_message,
        }
        metadata_columns = {
            "src_seq": indexes,
            **{name: [value] * len(records) for name, value in call_metadata.items()},
        }
        columns = (
            (
                metadata_columns[field.name]
                if field.name in metadata_columns
                else _extract_column(records, field)
            )
            for field in self._schema
        )
        schema = pa.schema(
            [(field.name, _ARROW_TYPES[field.dataType]) for field in self._schema]
        )
        return pa.record_batch(list(columns), schema)


def _is_raw(options: Mapping[str, str]) -> bool:
    return options.get("raw", "false").lower() == "true"


def _requests(options: Mapping[str, str]) -> list[str]:
    """Render the request template for every combination of placeholder values."""
    if "template" not in options and options.get("resource") not in _RESOURCES:
        raise ValueError(
            f"give a template, or one of the resources {', '.join(_RESOURCES)}"
        )
    template = (
        options["template"]
        if "template" in options
        else _RESOURCES[options["resource"]][0]
    )
    placeholders = list(
        dict.fromkeys(name for _, name, _, _ in Formatter().parse(template) if name)
    )
    if missing := [name for name in placeholders if name not in options]:
        raise ValueError(f"{template} needs the option {', '.join(missing)}")
    placeholder_values = (
        dict.fromkeys(map(quote_plus, options[name].split(",")))
        for name in placeholders
    )
    return [
        template.format_map(dict(zip(placeholders, values, strict=True)))
        for values in product(*placeholder_values)
    ]


def _parse_json_array(body: str | None) -> list | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        parsed = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, list) else None


def _extract_column(records: list[dict], field: StructField) -> list:
    """Extract one field from each record, returning null where the JSON type does not match."""
    values = (
        record.get(field.metadata.get(JSON_KEY, field.name)) for record in records
    )
    if field.dataType == LONG:
        return [value if _is_bigint(value) else None for value in values]
    if field.dataType == DOUBLE:
        return [
            _to_double(value) if type(value) in (int, float) else None
            for value in values
        ]
    if field.dataType == BOOLEAN:
        return [value if type(value) is bool else None for value in values]
    if field.metadata.get(ACCEPTS_INTEGERS):
        values = (str(value) if _is_bigint(value) else value for value in values)
    # JSON strings can contain unpaired surrogates, which UTF-8 cannot encode.
    return [
        value.encode(errors="replace") if type(value) is str else None
        for value in values
    ]


def _is_bigint(value: object) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def _to_double(number: float) -> float:
    try:
        return float(number)
    except OverflowError:
        return math.inf if number > 0 else -math.inf
