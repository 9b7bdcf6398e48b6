"""Stream-stream interval join of position records and weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from racetrace.functions.expressions import alias_exprs
from racetrace.functions.timestamps import (
    MICROS_PER_SECOND,
    micros_between,
    epoch_period_index,
)
from racetrace.operators.pruning import prune_by_keys
from racetrace.racing.log import with_valid_instant
from racetrace.schemas import DOUBLE, INSTANT, LONG, TEXT, build_schema
from racetrace.session import in_bounded_tasks, compute_num_tasks
from racetrace.storage.versioned import VersionedTable
from racetrace.storage.workspace import cached
from racetrace.streaming.job import StreamJob

# An era is 64 periods. A batch spans few eras regardless of its meeting count, so eras are used for file pruning.
_ERA_SQL_TEMPLATE = "shiftright({period}, 6)"

# Join key. A slot is a time bucket: every row goes to its own period's slot, and readings also go to the next one.
_SLOT_KEY = ["meeting_key", "slot"]

# Position records and weather readings share one table. Readings have a null session_key.
_SEEN_ROWS_SCHEMA = build_schema(
    meeting_key=LONG,
    session_key=LONG,
    src_seq=LONG,
    instant=INSTANT,
    period=LONG,
    era=LONG,
    driver_number=LONG,
    position=LONG,
    condition=TEXT,
    temperature=DOUBLE,
)
# Each batch's row count per meeting and era, including duplicates.
_ERA_STATS_SCHEMA = build_schema(meeting_key=LONG, era=LONG, row_count=LONG)
_MATCHES_SCHEMA = build_schema(
    session_key=LONG,
    src_seq=LONG,
    weather_seq=LONG,
    driver_number=LONG,
    position=LONG,
    datetime=INSTANT,
    observed_at=INSTANT,
    temperature=DOUBLE,
    condition=TEXT,
)


class WeatherMatch(StreamJob):
    """Joins each record, exactly once, to every reading of its meeting taken less than ``max_age_seconds`` before it.

    Without a watermark, Spark's built-in stream-stream join would keep both streams entirely in its state store,
    and it cannot split a hot key. Instead, seen rows are stored in a table, from which a batch reads only its own and
    adjacent periods per meeting. The maximum age is also the period length, so it cannot be changed later.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_age_seconds: int = 180
    ) -> None:
        super().__init__(spark, folder)
        self._max_age_seconds = max_age_seconds
        self.seen = VersionedTable(
            spark,
            f"{folder}/seen",
            _SEEN_ROWS_SCHEMA,
            layout=["era", "meeting_key", "period"],
        )
        self.tallies = VersionedTable(
            spark, f"{folder}/tallies", _ERA_STATS_SCHEMA, layout=["era", "meeting_key"]
        )
        self.table = VersionedTable(spark, f"{folder}/matches", _MATCHES_SCHEMA)

    def read(self) -> DataFrame:
        """Return the matches written so far."""
        return self.table.read()

    def seen_near(self, incoming: DataFrame) -> DataFrame:
        """Return the stored rows that the incoming rows could duplicate or match."""
        periods = _get_adjacent_periods(incoming)
        stored = _prune_by_era(self.seen.read(), _get_adjacent_eras(incoming))
        return stored.join(periods.distinct(), periods.columns, "left_semi").select(
            *_SEEN_ROWS_SCHEMA.names
        )

    def _with_period(self, df: DataFrame) -> DataFrame:
        period = epoch_period_index("instant", self._max_age_seconds)
        return df.select(
            "*",
            *alias_exprs(period=period, era=_ERA_SQL_TEMPLATE.format(period="period")),
        )

    def _writer(self, positions: DataFrame, weather: DataFrame) -> DataStreamWriter:
        combined = with_valid_instant(
            positions.where("meeting_key IS NOT NULL").unionByName(
                weather, allowMissingColumns=True
            )
        )
        return self._per_batch(
            self._with_period(combined).select(*_SEEN_ROWS_SCHEMA.names), self._store
        )

    def _store(self, batch_df: DataFrame, tag: str) -> None:
        # One-time backfill for a job folder that has rows but no era stats yet.
        if not self.tallies.is_ready() and self.seen.is_ready():
            self.tallies.append(_compute_era_stats(self.seen.read()))
        # Aggregate the batch once. Its row count and eras then come from the cached stats without rescanning it.
        with cached(batch_df) as incoming, cached(
            _compute_era_stats(incoming)
        ) as era_stats:
            with cached(self._in_slots(incoming, _total(era_stats))) as slotted:
                # This write order ensures that a batch replayed after a failure identifies the same rows as new.
                self.table.append(self._new_matches(slotted), tag)
                self.tallies.append(era_stats, tag)
                self.seen.append(
                    self._with_period(slotted).where("is_new AND slot = period"), tag
                )

    def _stored_for(
        self, incoming: DataFrame, incoming_count: int
    ) -> tuple[DataFrame, int]:
        """Return a superset of the stored rows near ``incoming``, and an upper bound on its size from the era stats."""
        if not self.seen.is_ready():
            return self.seen.read(), 0
        eras = _get_adjacent_eras(incoming)
        era_stats = self.tallies.read()
        if compute_num_tasks(self.spark, incoming_count) <= 1:
            return self.seen_near(incoming), _total(
                era_stats.join(eras, eras.columns, "left_semi")
            )
        # For a large batch, selecting exactly the adjacent periods would shuffle the stored rows again. Extra rows are
        # harmless but must be counted, so apply the same filter to the rows and the stats.
        stored = self.seen.read().selectExpr("*", "false AS is_tally")
        combined = stored.unionByName(
            era_stats.selectExpr("*", "true AS is_tally"), allowMissingColumns=True
        )
        pruned = _prune_by_era(combined, eras)
        return pruned.where("NOT is_tally").select(*_SEEN_ROWS_SCHEMA.names), _total(
            pruned.where("is_tally")
        )

    def _in_slots(self, incoming: DataFrame, incoming_count: int) -> DataFrame:
        """Assign incoming and nearby stored rows to slots and deduplicate them. The join reuses the same shuffle."""
        stored, stored_count = self._stored_for(incoming, incoming_count)
        slotted = (
            incoming.selectExpr("*", "true AS is_new")
            .unionByName(stored.selectExpr("*", "false AS is_new"))
            .selectExpr(
                "*",
                "explode(IF(session_key IS NULL, array(period, period + 1), array(period))) AS slot",
            )
            .drop("period", "era")
        )
        return (
            in_bounded_tasks(slotted, _SLOT_KEY, incoming_count + stored_count)
            .groupBy(*slotted.drop("temperature", "is_new").columns)
            .agg(
                *alias_exprs(
                    temperature="any_value(temperature)", is_new="bool_and(is_new)"
                )
            )
        )

    def _new_matches(self, slotted: DataFrame) -> DataFrame:
        records = slotted.where("session_key IS NOT NULL").drop(
            "temperature", "condition"
        )
        readings = slotted.where("session_key IS NULL").selectExpr(
            *_SLOT_KEY,
            "src_seq AS weather_seq",
            "instant AS observed_at",
            "temperature",
            "condition",
            "is_new AS is_new_reading",
        )
        max_age_micros = self._max_age_seconds * MICROS_PER_SECOND - 1
        return (
            records.join(readings.hint("merge"), _SLOT_KEY)
            .where(
                f"(is_new OR is_new_reading) AND {micros_between('observed_at', 'instant')} BETWEEN 0 AND {max_age_micros}"
            )
            .withColumnRenamed("instant", "datetime")
        )


def _get_adjacent_periods(incoming: DataFrame) -> DataFrame:
    return incoming.selectExpr(
        "meeting_key", "explode(sequence(period - 1, period + 1)) AS period"
    )


def _get_adjacent_eras(incoming: DataFrame) -> DataFrame:
    """Return the meetings and eras that cover the periods from :func:`_get_adjacent_periods`."""
    first_era = _ERA_SQL_TEMPLATE.format(period="first_period - 1")
    last_era = _ERA_SQL_TEMPLATE.format(period="last_period + 1")
    return _compute_era_stats(incoming).selectExpr(
        "meeting_key", f"explode(sequence({first_era}, {last_era})) AS era"
    )


def _prune_by_era(stored: DataFrame, eras: DataFrame) -> DataFrame:
    return prune_by_keys(stored, eras, "era", "meeting_key")


def _compute_era_stats(df: DataFrame) -> DataFrame:
    return df.groupBy("meeting_key", "era").agg(
        *alias_exprs(
            row_count="count(*)", first_period="min(period)", last_period="max(period)"
        )
    )


def _total(era_stats: DataFrame) -> int:
    return era_stats.selectExpr("sum(row_count)").first()[0] or 0
