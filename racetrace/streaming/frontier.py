"""Keyed streaming state for extending a timeline without reading its history.

A session's starters and current standings can be derived from a few *state records*: each driver's first record,
each driver's latest record with a position, and the latest record overall. The state records of a union are always
among the state records of its inputs. The result is therefore independent of arrival order and batching, and each task
can pre-aggregate before the shuffle, so even a hot session sends only a few rows to the state operator.

This module is pickled by value for the workers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from racetrace.functions.expressions import alias_exprs
from racetrace.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_NULL_TIMESTAMP = -(2**63)

# Encode records as non-null integers, because pandas casts integer columns with nulls to float.
_RECORD_EXPRESSIONS = {
    "session_key": "session_key",
    "has_driver": "driver_number IS NOT NULL",
    "driver": "coalesce(driver_number, 0)",
    "moment": f"coalesce(unix_micros(instant), {_NULL_TIMESTAMP}L)",
    "arrival": f"coalesce(src_seq, {2**63 - 1}L)",
    "has_position": "position IS NOT NULL",
    "place": "coalesce(position, 0)",
}
_COLUMNS = list(_RECORD_EXPRESSIONS)
_SESSION, _HAS_DRIVER, _DRIVER, _MOMENT, _ARRIVAL, _HAS_POSITION, _ = range(
    len(_COLUMNS)
)


def carry_forward_standings(records: DataFrame) -> DataFrame:
    """For each micro-batch, emit the previous standings of the sessions that it continues.

    A batch continues a session if all its records are later than all previous ones. Such a session emits one row per
    starter plus one with a null driver, all at its previous latest ``instant``. New sessions and sessions with a
    late record emit nothing.
    """
    encoded = records.select(
        *alias_exprs(
            **{name: f"bigint({expr})" for name, expr in _RECORD_EXPRESSIONS.items()}
        )
    )
    return (
        encoded.mapInPandas(_preaggregate_batches, encoded.schema)
        .groupBy("session_key")
        .applyInPandasWithState(
            _update_session_state,
            encoded.schema,
            "landmarks binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr(
            "session_key",
            "IF(has_driver = 1, driver, NULL) AS driver_number",
            "IF(has_position = 1, place, NULL) AS position",
            "arrival AS src_seq",
            f"timestamp_micros(nullif(moment, {_NULL_TIMESTAMP}L)) AS instant",
        )
    )


def _preaggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (
        pd.DataFrame(_select_state_records(batch.to_numpy(np.int64)), columns=_COLUMNS)
        for batch in batches
    )


def _update_session_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
        -1, len(_COLUMNS)
    )
    incoming = previous[:0]
    for batch in batches:
        incoming = _select_state_records(
            np.vstack([incoming, batch.to_numpy(np.int64)])
        )
    state.update(
        (
            _select_state_records(np.vstack([previous, incoming]))
            .astype("<i8")
            .tobytes(),
        )
    )
    if len(previous) and incoming[:, _MOMENT].min() > previous[:, _MOMENT].max():
        yield pd.DataFrame(_compute_standings(previous), columns=_COLUMNS)


def _select_state_records(records: np.ndarray) -> np.ndarray:
    latest_indices = _first_index_per_group(records, [_SESSION], ~records[:, _MOMENT])
    return records[
        np.unique(np.concatenate([*_first_and_latest_indices(records), latest_indices]))
    ]


def _compute_standings(state_records: np.ndarray) -> np.ndarray:
    """Return one session's starters with their positions, plus a row without a driver, all at the latest timestamp."""
    first, latest = (
        state_records[indices] for indices in _first_and_latest_indices(state_records)
    )
    start_time = state_records[:, _MOMENT].min()
    # At the start time, the first record applies even without a position. Later records apply only if they have one.
    has_update = (latest[:, _HAS_POSITION] == 1) & (latest[:, _MOMENT] > start_time)
    is_starter = (first[:, _HAS_DRIVER] == 1) & (first[:, _MOMENT] == start_time)
    standings = np.vstack(
        [np.where(has_update[:, None], latest, first)[is_starter], state_records[:1]]
    )
    standings[-1, _HAS_DRIVER], standings[:, _MOMENT] = (
        0,
        state_records[:, _MOMENT].max(),
    )
    return standings


def _first_and_latest_indices(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and latest record indices per session and driver. The latest prefers records with a position."""
    driver_key = [_SESSION, _HAS_DRIVER, _DRIVER]
    event_time = records[:, _MOMENT]
    arrival_seq = records[:, _ARRIVAL]
    first_indices = _first_index_per_group(records, driver_key, event_time, arrival_seq)
    return first_indices, _first_index_per_group(
        records, driver_key, ~records[:, _HAS_POSITION], ~event_time, arrival_seq
    )


def _first_index_per_group(
    records: np.ndarray, group_columns: list[int], *sort_keys: np.ndarray
) -> np.ndarray:
    """Return the index of each group's first record when ordered by ``sort_keys``."""
    sorted_indices = np.lexsort((*reversed(sort_keys), *records[:, group_columns].T))
    keys = records[sorted_indices][:, group_columns]
    is_group_start = np.ones(len(records), bool)
    is_group_start[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    return sorted_indices[is_group_start]
