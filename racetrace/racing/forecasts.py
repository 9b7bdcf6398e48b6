"""Race result forecasts, trained on earlier seasons and evaluated on later ones."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from racetrace.functions.expressions import literal, alias_exprs
from racetrace.functions.timestamps import micros_between
from racetrace.operators.ordered import OrderedGroups
from racetrace.operators.running import last_non_null
from racetrace.operators.skew import SizeHint, hash_join
from racetrace.racing.log import (
    BY_MEETING,
    QUALIFYING,
    RACE,
    filter_complete_records,
    deduplicate_by_arrival,
    races,
    schedule,
)
from racetrace.racing.results import compute_session_results
from racetrace.session import run_concurrently
from racetrace.storage.formats import JSON_RECORDS
from racetrace.storage.versioned import VersionStore
from racetrace.storage.workspace import materialize

log = logging.getLogger(__name__)

# The ``field`` column is the number of cars known to be in the race at prediction time.
_MIDFIELD_EXPR = "(field + 1) / 2"


@dataclass(frozen=True)
class Forecast:
    """The scored held-out examples, and the folder containing the saved ``model`` and its ``errors``.

    If there are no training examples, ``scored`` is empty and ``folder`` is None.
    """

    scored: DataFrame
    folder: str | None = None


def build_halfway_examples(sessions: DataFrame, positions: DataFrame) -> DataFrame:
    """Build one example per race and driver seen by halfway: the features known then, and the ``finish_position``."""
    race_schedule = (
        schedule(races(sessions))
        .where("starts IS NOT NULL AND ends IS NOT NULL")
        .drop("meeting_key")
    )
    records = filter_complete_records(
        positions.join(race_schedule, "session_key")
    ).select(
        "*",
        *alias_exprs(
            early=f"2 * {micros_between('starts', 'instant')} <= {micros_between('starts', 'ends')}"
        ),
    )
    plausible_filter = (
        f"FILTER (WHERE {_plausible_position_expr('position', 'cars')} IS NOT NULL)"
    )
    first_half_driver_expr = "IF(first_early IS NULL, NULL, driver_number)"
    return (
        deduplicate_by_arrival(records, "year", "early")
        # Pre-aggregate to one row per car and position, so the window partition stays small for a race of any length.
        .groupBy("session_key", "driver_number", "year", "position")
        .agg(
            *alias_exprs(
                first_early="min(instant) FILTER (WHERE early)",
                last_early="max(instant) FILTER (WHERE early)",
                last_seen="max(instant)",
            )
        )
        .selectExpr(
            "*",
            f"size(collect_set({first_half_driver_expr}) OVER (PARTITION BY session_key)) AS cars",
        )
        .groupBy("session_key", "driver_number", "year")
        .agg(
            *alias_exprs(
                halfway_position="max_by(position, last_early)",
                finish_position="max_by(position, last_seen)",
                first_plausible=f"min_by(position, first_early) {plausible_filter}",
                last_plausible=f"max_by(position, last_early) {plausible_filter}",
                field="max(cars)",
            )
        )
        .where("halfway_position IS NOT NULL")
    )


def forecast_finishes(
    examples: DataFrame, first_held_out_year: int, output_dir: str
) -> Forecast:
    """Add ``predicted_position``, from a linear regression on the halfway and starting positions.

    The baseline is a least-squares fit on the reported halfway position alone. It is also the fallback
    when that position is implausible: such outliers may or may not persist, and are too rare to train on.
    """
    features = [
        f"coalesce({name}, {_MIDFIELD_EXPR})"
        for name in ("last_plausible", "first_plausible")
    ]
    training, held_out = _train_test_split_by_season(
        examples,
        first_held_out_year,
        "finish_position",
        features=features,
        reported=["halfway_position"],
    )
    if training.isEmpty():
        return Forecast(examples.selectExpr("*", "0D AS predicted_position").limit(0))

    spark = examples.sparkSession
    estimators = {
        "model": LinearRegression(solver="normal", predictionCol="learned"),
        "baseline": LinearRegression(
            solver="normal", featuresCol="reported", predictionCol="baseline"
        ),
    }
    with VersionStore(spark, output_dir).writing() as version_dir:
        fit_tasks = [
            partial(_fit_and_save, estimator, training, f"{version_dir}/{name}")
            for name, estimator in estimators.items()
        ]
        model, baseline = run_concurrently(spark, fit_tasks)
        scored = model.transform(baseline.transform(held_out)).select(
            "*",
            *alias_exprs(
                prediction="IF(halfway_position <=> last_plausible, learned, baseline)"
            ),
        )
        _report_error_metrics(scored, version_dir)
    return Forecast(
        scored.selectExpr(*examples.columns, "prediction AS predicted_position"),
        version_dir,
    )


def build_podium_examples(sessions: DataFrame, positions: DataFrame) -> DataFrame:
    """Build one example per race and driver: the ``start_position``, pre-race form and the ``podium`` label.

    Form is the car's latest position in that weekend's qualifying, and in its practices and sprints,
    strictly before the race's first position change. It is computed as an as-of join: race starts and
    position changes are unioned into one ordered sequence per meeting and car, then forward-filled.
    """
    session_lookup = sessions.select(
        "session_key", "meeting_key", "year", "session_name"
    ).distinct()
    race_starts = (
        compute_session_results(positions, races(sessions))
        .join(session_lookup, "session_key")
        .selectExpr(
            "meeting_key",
            "session_key",
            "driver_number",
            "min(first_seen) OVER (PARTITION BY session_key) AS instant",
            "0 AS is_change",
            "year",
            "start_position",
            "finish_position BETWEEN 1 AND 3 AS podium",
            "count(*) OVER (PARTITION BY session_key) AS field",
        )
    )
    non_race_sessions = session_lookup.where(
        f"NOT session_name <=> {literal(RACE)}"
    ).selectExpr(
        "session_key",
        "meeting_key",
        f"session_name <=> {literal(QUALIFYING)} AS in_qualifying",
        "1 AS is_change",
    )
    records = filter_complete_records(
        hash_join(positions.drop("meeting_key"), non_race_sessions, "session_key")
    )
    passthrough_columns = [
        "meeting_key",
        "is_change",
        "in_qualifying",
        "year",
        "start_position",
        "podium",
        "field",
    ]
    return (
        OrderedGroups.of(
            race_starts.unionByName(records, allowMissingColumns=True),
            BY_MEETING,
            ["instant", "is_change", "session_key"],
            reduce=lambda df: deduplicate_by_arrival(df, *passthrough_columns),
            sized_by=SizeHint(positions.select("session_key"), lookup=session_lookup),
        )
        .over(
            "driver_number",
            qualifying_form=last_non_null(
                "IF(in_qualifying AND position >= 1, position, NULL)"
            ),
            other_form=last_non_null(
                "IF(NOT in_qualifying AND position >= 1, position, NULL)"
            ),
        )
        .rows()
        .where("is_change = 0")
        .select(
            "session_key",
            "driver_number",
            "year",
            "start_position",
            "qualifying_form",
            "other_form",
            "podium",
            "field",
        )
    )


def forecast_podiums(
    examples: DataFrame, first_held_out_year: int, output_dir: str
) -> Forecast:
    """Add the ``probability`` of a podium, from a logistic regression on the starting position and pre-race form.

    The baseline is the podium rate per starting position in the training set.
    """
    qualifying_form = _plausible_position_expr("qualifying_form")
    other_form = _plausible_position_expr("other_form")
    start = f"coalesce({_plausible_position_expr('start_position')}, {qualifying_form}, {_MIDFIELD_EXPR})"
    features = [
        start,
        f"ln({start})",
        f"ln(coalesce({qualifying_form}, {start}))",
        f"ln(coalesce({other_form}, {start}))",
    ]
    training, held_out = _train_test_split_by_season(
        examples, first_held_out_year, "podium", features=features
    )
    overall_rate = training.agg(avg("label")).first()[0]
    if overall_rate is None:
        return Forecast(examples.selectExpr("*", "0D AS probability").limit(0))

    baseline_rates = training.groupBy("start_position").agg(
        *alias_exprs(baseline="avg(label)")
    )
    with VersionStore(examples.sparkSession, output_dir).writing() as version_dir:
        model = _fit_and_save(
            LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4),
            training,
            f"{version_dir}/model",
        )
        scored = model.transform(held_out).withColumn(
            "prediction", vector_to_array("probability")[1]
        )
        _report_error_metrics(
            scored.join(baseline_rates, "start_position", "left").fillna(
                {"baseline": overall_rate}
            ),
            version_dir,
        )
    return Forecast(
        scored.selectExpr(*examples.columns, "prediction AS probability"), version_dir
    )


def _plausible_position_expr(
    position_column: str, field_size_column: str = "field"
) -> str:
    """Return a SQL expression that nulls out positions outside 1 to twice the known field size.

    Such values must be feed errors, even if half of the cars have not been reported yet.
    """
    return f"IF({position_column} BETWEEN 1 AND 2 * {field_size_column}, {position_column}, NULL)"


def _train_test_split_by_season(
    examples: DataFrame,
    first_held_out_year: int,
    label_column: str,
    **feature_sets: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Materialize the examples, add ``label`` and a feature vector per keyword, and split into (training, held-out)."""
    vector_columns = {
        name: array_to_vector(
            expr(f"CAST(array({', '.join(features)}) AS ARRAY<DOUBLE>)")
        )
        for name, features in feature_sets.items()
    }
    labeled_df = materialize(examples, "examples").withColumns(
        {"label": expr(f"double({label_column})"), **vector_columns}
    )
    is_held_out = col("year") >= first_held_out_year
    return labeled_df.where(~is_held_out), labeled_df.where(is_held_out)


def _fit_and_save(learner: Estimator, training: DataFrame, path: str) -> Model:
    """Fit, save and reload a model, so that predictions come from the persisted copy."""
    model = learner.fit(training)
    model.save(path)
    return type(model).load(path)


def _report_error_metrics(scored: DataFrame, output_dir: str) -> None:
    metrics = scored.agg(
        *alias_exprs(
            examples="count(*)",
            model_mse="avg(pow(prediction - label, 2))",
            baseline_mse="avg(pow(baseline - label, 2))",
        )
    ).selectExpr(
        "*", "sqrt(model_mse) AS model_rmse", "sqrt(baseline_mse) AS baseline_rmse"
    )
    JSON_RECORDS.write(metrics, f"{output_dir}/errors")
    log.info(
        "held-out errors: %s",
        JSON_RECORDS.read(
            scored.sparkSession, metrics.schema, f"{output_dir}/errors"
        ).first(),
    )
