"""Schemas for feed records, stored tables and intermediate datasets passed between stages."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from racetrace.functions.json_values import text_or_integer_field

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
INSTANT = TimestampType()
BOOLEAN = BooleanType()


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Prune a schema to the named fields, so that a job decodes only what it uses."""
    return StructType([schema[name] for name in names])


_LOCATION_FIELDS = {
    "location": TEXT,
    "circuit_key": LONG,
    "circuit_short_name": TEXT,
    "country_key": LONG,
    "country_code": TEXT,
    "country_name": TEXT,
    "gmt_offset": TEXT,
}

MEETINGS = build_schema(
    meeting_key=LONG,
    meeting_name=TEXT,
    meeting_official_name=TEXT,
    year=LONG,
    date_start=TEXT,
    **_LOCATION_FIELDS,
)
SESSIONS = build_schema(
    session_key=LONG,
    meeting_key=LONG,
    session_name=TEXT,
    session_type=TEXT,
    year=LONG,
    date_start=TEXT,
    date_end=TEXT,
    **_LOCATION_FIELDS,
)

POSITION_RECORD = build_schema(
    session_key=LONG, meeting_key=LONG, driver_number=LONG, position=LONG, date=TEXT
)
WEATHER_RECORD = build_schema(
    meeting_key=LONG,
    date=TEXT,
    temperature=DOUBLE,
    condition=TEXT,
    humidity=DOUBLE,
    wind_speed=DOUBLE,
)
# Some feeds also report pressure and wind direction, the latter in degrees or as a compass point.
EXTENDED_WEATHER_RECORD = build_schema(*WEATHER_RECORD, pressure=DOUBLE).add(
    text_or_integer_field("wind_direction")
)

# Tables are unordered, so src_seq stores each record's index in its source response.
POSITIONS = build_schema(*POSITION_RECORD, src_seq=LONG)
WEATHER = build_schema(*WEATHER_RECORD, src_seq=LONG)

DRIVERS = build_schema(
    session_key=LONG,
    driver_number=LONG,
    driver_key=LONG,
    full_name=TEXT,
    team_name=TEXT,
)
TEAMS = build_schema(team_name=TEXT, color=TEXT)
PALETTE = build_schema(slot=LONG, color=TEXT)
RESPONSES = build_schema(
    response_id=LONG,
    base_url=TEXT,
    request=TEXT,
    fetched_at=TimestampNTZType(),
    status=LONG,
    body=TEXT,
)

SESSION_DATA = build_schema(
    location=TEXT,
    session_name=TEXT,
    meeting_key=LONG,
    session_key=LONG,
    driver_number=LONG,
    position=LONG,
    datetime=INSTANT,
)
TIMELINE = build_schema(
    session_key=LONG, event_no=LONG, driver_number=LONG, position=LONG
)
