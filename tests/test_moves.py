"""Tests for overtake detection when race positions span many range buckets."""

from __future__ import annotations

import random

from racetrace import schemas
from racetrace.racing import moves
from racetrace.racing.log import get_position_changes
from tests.support import make_df, position, collect_tuples


def test_detects_each_overtake_once_across_wide_position_range(spark):
    rng = random.Random(6)
    positions = [*range(-3, 200), 10**15, -(10**15)]
    car_positions = {
        car: (rng.choice(positions), rng.choice(positions)) for car in range(150)
    }
    log = [
        position(2 * car + step, step, car, pos)
        for car, start_end in car_positions.items()
        for step, pos in enumerate(start_end)
    ]
    overtakes_df = moves.passes(
        get_position_changes(make_df(spark, schemas.POSITIONS, log))
    ).rows()
    assert collect_tuples(overtakes_df.select("passer", "passed")) == [
        (a, b)
        for a in car_positions
        for b in car_positions
        if car_positions[a][0] > car_positions[b][0]
        and car_positions[a][1] < car_positions[b][1]
    ]
