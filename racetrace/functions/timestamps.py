"""ISO-8601 text and instants. Nothing here depends on the session's time zone."""

from __future__ import annotations

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# A whole date and time, at most six fraction digits and an explicit offset. The calendar has no year 0.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def instant(text: str) -> str:
    """The instant that ISO-8601 text names, or null for anything else.

    The pattern rejects the looser spellings that a cast accepts; the cast rejects impossible dates.
    """
    return f"CASE WHEN {text} RLIKE r'{ISO_TIMESTAMP_PATTERN}' THEN try_cast({text} AS TIMESTAMP) END"


def from_utc_ntz(clock: str) -> str:
    """The instant at which a UTC clock shows a timestamp without zone."""
    seconds = f"CAST({clock} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(20, 6))"
    return f"timestamp_micros(bigint({seconds} * {MICROS_PER_SECOND}))"


def micros_between(earlier: str, later: str) -> str:
    """The microseconds from one instant to another."""
    return f"(unix_micros({later}) - unix_micros({earlier}))"


def epoch_period_index(moment: str, seconds: int) -> str:
    """The number of whole periods of that length from the epoch to an instant; negative before it."""
    width = seconds * MICROS_PER_SECOND
    return (
        f"((unix_micros({moment}) - pmod(unix_micros({moment}), {width})) DIV {width})"
    )


def period_start(moment: str, seconds: int) -> str:
    """The start of the UTC-aligned period of that length that holds an instant."""
    return f"timestamp_seconds({epoch_period_index(moment, seconds)} * {seconds})"


def utc_month_index(moment: str) -> str:
    """A number for an instant's UTC calendar month that rises by one from month to month."""
    day = f"date_from_unix_date(int({epoch_period_index(moment, SECONDS_PER_DAY)}))"
    return f"(year({day}) * 12 + month({day}))"


def format_utc_timestamp(moment: str) -> str:
    """An instant as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``, a spelling that sorts in time order."""
    clock = f"timestampadd(SECOND, {epoch_period_index(moment, 1)}, TIMESTAMP_NTZ '1970-01-01')"
    fraction = f"lpad(string(pmod(unix_micros({moment}), {MICROS_PER_SECOND})), 6, '0')"
    return f"concat(replace(string({clock}), ' ', 'T'), '.', {fraction}, '+00:00')"
