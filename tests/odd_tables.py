"""Small tables with every kind of dirt. All of it, the broken dates and bodies too, is made up for the tests."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from itertools import count

from tests.support import call

_MEETINGS = [
    (1, "Port Avelune", 2023),
    (2, "Port Avelune", 2024),
    (3, "port avelune", 2023),
    (4, "São Ñ", 2022),
    (5, None, 2024),
    (6, "São Ñ", None),
]
_LOST_MEETING = 7
_CANCELLED_MEETING = 8
_LOST_SESSION = 999
_WEEKEND_SESSIONS = ["Practice 1", "Qualifying", "Qualifying", "Sprint", "Race", "Race"]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2023-02-30T10:00:00Z",
    "2023-04-01 10:00:00Z",
    "2023-04-01T10:00:00+18:30",
]
_TEAMS = ["Alpha", "Alpha", "Émeraude", "Émeraude", " émeraude", "Unlisted", "", None]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Return shuffled rows, including some duplicates, keyed by table name."""
    rng = random.Random(seed)
    meetings = [
        dict(meeting_key=k, location=location, year=y, meeting_name=f'The "{k}"\nCup')
        for k, location, y in _MEETINGS
    ]
    meetings.append(dict(meeting_key=_CANCELLED_MEETING, location="Nowhere", year=2023))
    sessions = []
    positions = []
    weather = []
    drivers = []
    for meeting_key, _, year in [*_MEETINGS, (_LOST_MEETING, None, 2023)]:
        seq_counter = count()
        for slot, name in enumerate(_WEEKEND_SESSIONS):
            start = datetime(
                year or 2023, meeting_key, 2, 3 * slot, tzinfo=timezone.utc
            )
            session = _make_session(
                rng, 100 * meeting_key + (slot * 5) % 6, meeting_key, year, name, start
            )
            sessions.append(session)
            weather += _make_weather_readings(rng, meeting_key, start, seq_counter)
            drivers += _make_entry_list(rng, session["session_key"], meeting_key)
            if meeting_key == 1 or rng.random() < 0.9:
                positions += _make_position_log(
                    rng,
                    session["session_key"],
                    meeting_key,
                    start,
                    undated=meeting_key > 2,
                )
    positions += _make_position_log(
        rng,
        _LOST_SESSION,
        1,
        datetime(1969, 12, 31, 23, 55, tzinfo=timezone.utc),
        undated=False,
    )

    base_tables = dict(
        meetings=meetings,
        sessions=sessions,
        positions=positions,
        weather=weather,
        drivers=drivers,
    )
    tables = {
        name: rows + rng.sample(rows, len(rows) // 6)
        for name, rows in base_tables.items()
    }
    tables["api_responses"] = _make_call_log(
        rng, meetings, sessions, positions, weather
    )
    tables["teams"] = [
        dict(team_name=name, color=color)
        for name, color in [
            ("Alpha", None),
            ("ÉMERAUDE", "#00AA00"),
            ("Émeraude ", "#009900"),
        ]
    ]
    tables["palette"] = [
        dict(slot=slot, color=f"#00000{slot}") for slot in (9, 2, 5, 7)
    ]
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _format_timestamp(rng: random.Random, timestamp: datetime) -> str:
    text = timestamp.astimezone(
        timezone(timedelta(minutes=rng.choice([0, 0, 0, 330, -420])))
    ).isoformat()
    return text.replace("+00:00", "Z") if rng.random() < 0.3 else text


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _make_session(
    rng: random.Random,
    session_key: int,
    meeting_key: int,
    year: int | None,
    name: str,
    start: datetime,
) -> dict:
    end = _format_timestamp(rng, start + timedelta(minutes=10))
    before_start = _format_timestamp(rng, start - timedelta(minutes=1))
    return dict(
        session_key=session_key,
        meeting_key=meeting_key,
        session_name=(
            name
            if meeting_key <= 2
            else _maybe_edge_case(rng, name, "race", "Race ", None)
        ),
        session_type=_maybe_edge_case(
            rng, {"Practice 1": "Practice", "Sprint": "Race"}.get(name, name), None
        ),
        year=year,
        date_start=_maybe_edge_case(rng, _format_timestamp(rng, start), None),
        date_end=_maybe_edge_case(rng, end, before_start, "to be confirmed"),
        location="Not the meeting's",
    )


def _make_position_log(
    rng: random.Random,
    session_key: int,
    meeting_key: int,
    start: datetime,
    undated: bool,
) -> list[dict]:
    order, timestamp = rng.sample([1, 2, 3, 7, 10, 20], 6), start
    events = [
        (timestamp, car, position)
        for position, car in enumerate(order, start=1)
        if rng.random() < 0.95
    ]
    for _ in range(rng.choice([0, 8, 25, 70]) if meeting_key > 1 else 60):
        timestamp += timedelta(
            seconds=rng.choice([0.000001, 0.5, 4, 4, 30, 30.000001, 120, 121])
        )
        previous_order = list(order)
        order.insert(rng.randrange(6), order.pop(rng.randrange(6)))
        events += [
            (timestamp, car, n + 1)
            for n, car in enumerate(order)
            if previous_order[n] != car or rng.random() < 0.05
        ]
    for timestamp, car, position in rng.sample(events, len(events) // 8):
        events.insert(
            rng.randrange(len(events)),
            (timestamp, car, rng.choice([position, position + 1])),
        )
    rows = [
        dict(
            session_key=session_key,
            meeting_key=_maybe_edge_case(rng, meeting_key, None, meeting_key + 1),
            driver_number=_maybe_edge_case(rng, car, car, None, 44),
            position=_maybe_edge_case(rng, position, None, None, 0, -1, 99),
            date=_format_timestamp(rng, timestamp),
            src_seq=2 * n,
        )
        for n, (timestamp, car, position) in enumerate(events)
    ]
    for row in rng.sample(rows, rng.choice([0, 0, 1, 3]) if undated else 0):
        row.update(
            date=rng.choice(_INVALID_TIMESTAMPS),
            driver_number=rng.choice([row["driver_number"], None]),
        )
    return rows


def _make_weather_readings(
    rng: random.Random, meeting_key: int, start: datetime, seq_counter: count
) -> list[dict]:
    return [
        dict(
            meeting_key=meeting_key,
            date=_maybe_edge_case(
                rng,
                _format_timestamp(rng, start + timedelta(minutes=minute)),
                *_INVALID_TIMESTAMPS,
            ),
            temperature=_maybe_edge_case(
                rng, rng.randrange(300) / 10, None, float("nan"), float("-inf")
            ),
            condition=_maybe_edge_case(rng, "clear", " Rain ", "rain", "rain", None),
            humidity=_maybe_edge_case(rng, 55.5, None),
            src_seq=next(seq_counter),
        )
        for minute in rng.choice([[], [10, -3, 0, 0, 3, 10, 11], [4, 4, 6]])
    ]


def _make_entry_list(
    rng: random.Random, session_key: int, meeting_key: int
) -> list[dict]:
    driver_key_offset = 1000 * (meeting_key % 2)
    return [
        dict(
            session_key=session_key,
            driver_number=car,
            driver_key=_maybe_edge_case(
                rng, driver_key_offset + car, None, driver_key_offset + 1
            ),
            full_name=rng.choice(
                [f"Zoë {car}", f" Zoë {car} ", f"ZOË {car}", " ", None]
            ),
            team_name=rng.choice(_TEAMS),
        )
        for car in (1, 2, 3, 7, 10, 20, 77)
        if rng.random() < 0.9
    ]


def _make_call_log(
    rng: random.Random, meetings: list, sessions: list, positions: list, weather: list
) -> list[dict]:
    calls = []

    def add_responses(feed: str, request: str, records: list) -> None:
        body = json.dumps(
            records, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        failures = [
            (429, '{"detail": "slow"}'),
            (503, "[]"),
            (None, None),
            (200, body[:-1]),
            (200, "{}"),
            (200, ""),
        ]
        successes = [(200, json.dumps(records[:1]))] * rng.randrange(2) + [(200, body)]
        failures_before, failures_after = (
            rng.sample(failures, rng.randrange(2)) for _ in range(2)
        )
        for status, text in failures_before + successes + failures_after:
            calls.append(
                call(len(calls), request, text, status, f"https://{feed}.example/")
            )
            calls[-1]["fetched_at"] = datetime(2025, 1, 1) + timedelta(
                seconds=rng.randrange(150) / 10
            )

    def filter_records(rows: list[dict], **filters: int) -> list[dict]:
        return [dict(row) for row in rows if filters.items() <= row.items()]

    for feed, meeting_keys in {
        "whole": [1, 3, 3],
        "gap": [4],
        "keyless": [2],
        "same-keys": [1],
        "idle": [],
    }.items():
        meeting_rows = [
            record
            for key in meeting_keys
            for record in filter_records(meetings, meeting_key=key)
        ]
        add_responses(
            feed,
            "meetings?year=2023",
            meeting_rows + ([{"meeting_key": "2"}, 5] if feed == "keyless" else []),
        )
        add_responses(feed, "meetings?year=2022", meeting_rows[:1])
        for key in sorted(set(meeting_keys)):
            session_rows = filter_records(sessions, meeting_key=key) + [
                dict(session_key=-key, session_name="Race", year="x")
            ]
            session_rows[0]["location"] = None
            add_responses(
                feed,
                f"sessions?meeting_key={key}",
                session_rows
                + session_rows[-2:-1]
                + ([{}] if feed == "keyless" else []),
            )
            readings = [
                _revise_reading(rng, row)
                for row in filter_records(weather, meeting_key=key)
            ]
            add_responses(feed, f"weather?meeting_key={key}", [*readings, None])
            for session in session_rows[1:] if feed == "gap" else session_rows:
                position_rows = (
                    filter_records(positions, session_key=session["session_key"])
                    or positions[:20]
                )
                revised_rows = [
                    _revise_position(rng, row)
                    for row in position_rows[: rng.choice([0, 30, 30, 60])]
                ]
                add_responses(
                    feed, f"position?session_key={session['session_key']}", revised_rows
                )
    calls.append(
        call(len(calls), "meetings?year=2023", None, 500, "https://down.example/")
    )
    calls.append(
        call(
            len(calls),
            "status",
            '[{"a": 1, "a": "x", "A": [1]}]',
            200,
            "https://down.example/",
        )
    )
    return calls


def _revise_reading(rng: random.Random, row: dict) -> dict:
    extra_fields = rng.choice(
        [
            {},
            {"pressure": 1013, "wind_direction": 270},
            {"wind_direction": "NW"},
            {"wind_direction": 1.5},
        ]
    )
    return {**row, "temperature": rng.choice([20, 20.5, "warm"]), **extra_fields}


def _revise_position(rng: random.Random, row: dict) -> object:
    overrides = [
        {"position": "NC"},
        {"position": 2.0},
        {"session_key": None},
        {"note": {"by": True}},
        {"position": 6},
    ]
    return (
        {**row, **_maybe_edge_case(rng, {}, *overrides)}
        if rng.random() < 0.995
        else "no object"
    )
