"""Tests for the forecast models: example generation, held-out accuracy and data leakage."""

from __future__ import annotations

import numpy as np
import pytest

from racetrace import schemas
from racetrace.plans import estimates
from racetrace.racing import forecasts
from racetrace.sources.tables import Tables
from tests.support import ask, timestamp_at, make_df, position, collect_tuples

HALFWAY_POSITIONS_SQL = """
    SELECT session_key, driver_number,
           last(position ORDER BY instant) FILTER (2 * epoch_us(instant) <= epoch_us(starts) + epoch_us(ends)) AS half,
           last(position ORDER BY instant)
    FROM changes JOIN races USING (session_key) WHERE year {} 2024
    GROUP BY ALL HAVING half IS NOT NULL ORDER BY ALL"""
START_POSITIONS_SQL = """
    SELECT session_key, driver_number, start_position, finish_position BETWEEN 1 AND 3
    FROM race_results WHERE year {} 2024 ORDER BY ALL"""


@pytest.mark.parametrize(
    ("plan", "examples"),
    [
        (estimates.finish_position_model, HALFWAY_POSITIONS_SQL),
        (estimates.podium_probability_model, START_POSITIONS_SQL),
    ],
)
def test_every_held_out_example_in_edge_case_data_has_finite_prediction(
    spark, odd_dir, plan, examples
):
    actual = collect_tuples(plan(spark, odd_dir))
    assert [row[:4] for row in actual] == ask(odd_dir, examples.format(">="))
    assert actual and np.isfinite([row[4] for row in actual]).all()


def test_finish_model_is_on_par_with_linear_baseline(spark, medium_dir, tmp_path):
    training, held_out = (
        np.array(ask(medium_dir, HALFWAY_POSITIONS_SQL.format(op)))
        for op in ("<", ">=")
    )
    linear_model = np.polynomial.Polynomial.fit(training[:, 2], training[:, 3], 1)
    baseline_mse = np.mean((linear_model(held_out[:, 2]) - held_out[:, 3]) ** 2)

    tables = Tables(spark, medium_dir)
    examples_df = forecasts.build_halfway_examples(tables.sessions, tables.positions)
    forecast = forecasts.forecast_finishes(examples_df, 2024, str(tmp_path))
    model_mse = np.mean(
        [
            (pred - label) ** 2
            for pred, label in collect_tuples(
                forecast.scored.select("predicted_position", "finish_position")
            )
        ]
    )
    metrics = spark.read.json(f"{forecast.folder}/errors").first()
    assert (metrics.model_mse, metrics.baseline_mse) == pytest.approx(
        (model_mse, baseline_mse)
    )
    assert model_mse**0.5 <= 1.02 * baseline_mse**0.5


def test_podium_model_is_on_par_with_start_position_rate_baseline(
    spark, medium_dir, tmp_path
):
    training, held_out = (
        np.array(ask(medium_dir, START_POSITIONS_SQL.format(op))) for op in ("<", ">=")
    )
    podium_rates = {
        start: training[training[:, 2] == start, 3].mean()
        for start in set(training[:, 2])
    }
    baseline_mse = np.mean(
        [
            (podium_rates.get(start, training[:, 3].mean()) - podium) ** 2
            for *_, start, podium in held_out
        ]
    )

    tables = Tables(spark, medium_dir)
    examples_df = forecasts.build_podium_examples(tables.sessions, tables.positions)
    forecast = forecasts.forecast_podiums(examples_df, 2024, str(tmp_path))
    model_mse = np.mean(
        [
            (pred - label) ** 2
            for pred, label in collect_tuples(
                forecast.scored.select("probability", "podium")
            )
        ]
    )
    metrics = spark.read.json(f"{forecast.folder}/errors").first()
    assert (metrics.model_mse, metrics.baseline_mse) == pytest.approx(
        (model_mse, baseline_mse)
    )
    assert model_mse <= 1.05 * baseline_mse


def test_features_do_not_leak_future_data(spark, either_path):
    session_names = {1: "Race", 2: "Qualifying", 3: "Practice 1"}
    session_fields = dict(
        meeting_key=1, year=2024, date_start=timestamp_at(0), date_end=timestamp_at(100)
    )
    sessions_df = make_df(
        spark,
        schemas.SESSIONS,
        [
            dict(session_key=k, session_name=n, **session_fields)
            for k, n in session_names.items()
        ],
    )
    race_rows = [
        position(0, 0, 8, 1),
        position(1, 10, 7, 4),
        position(2, 50, 7, 99),
        position(3, 50.000001, 7, 2),
    ]
    places = [(-60, 6), (-30, 5), (0, 1), (5, 1)]
    qualifying_rows = [
        position(n, seconds, 7, place, session=2)
        for n, (seconds, place) in enumerate(places)
    ]
    positions_df = make_df(
        spark,
        schemas.POSITIONS,
        [*race_rows, *qualifying_rows, position(0, -90, 7, 9, 3)],
    )

    assert collect_tuples(forecasts.build_halfway_examples(sessions_df, positions_df))[
        0
    ] == (1, 7, 2024, 99, 2, 4, 4, 2)
    assert collect_tuples(forecasts.build_podium_examples(sessions_df, positions_df))[
        0
    ] == (1, 7, 2024, 4, 5, 9, True, 2)


def test_plausible_position_range_depends_on_field_size(spark):
    session_fields = dict(
        session_name="Race",
        year=2024,
        date_start=timestamp_at(0),
        date_end=timestamp_at(100),
    )
    sessions_df = make_df(
        spark,
        schemas.SESSIONS,
        [dict(session_key=key, **session_fields) for key in (1, 2)],
    )
    large_race = [position(car, 0, car, car) for car in range(1, 61)]
    small_race = [position(0, 0, 55, 55, session=2)]
    examples_df = forecasts.build_halfway_examples(
        sessions_df, make_df(spark, schemas.POSITIONS, large_race + small_race)
    )
    assert collect_tuples(
        examples_df.where("driver_number = 55").select("field", "last_plausible")
    ) == [(1, None), (60, 55)]


def test_models_fit_on_single_training_example(spark, tmp_path):
    podium_schema = "year bigint, start_position bigint, qualifying_form bigint, other_form bigint, podium boolean"
    podiums_df = make_df(
        spark,
        podium_schema,
        [(2023, 5, None, None, False), (2024, -1, None, None, True)],
    )
    podiums_df = podiums_df.selectExpr("*", "20 AS field")
    assert collect_tuples(
        forecasts.forecast_podiums(podiums_df, 2024, str(tmp_path)).scored.select(
            "probability"
        )
    ) == [(0.0,)]

    finish_columns = [
        "year",
        "halfway_position",
        "finish_position",
        "first_plausible",
        "last_plausible",
    ]
    finishes_df = make_df(
        spark,
        ", ".join(f"{n} bigint" for n in finish_columns),
        [(2023, 5, 6, 5, 5), (2024, 99, 1, None, None)],
    )
    scored_df = forecasts.forecast_finishes(
        finishes_df.selectExpr("*", "20 AS field"), 2024, str(tmp_path)
    ).scored
    assert collect_tuples(scored_df.select("predicted_position")) == [(6.0,)]
