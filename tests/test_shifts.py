"""Lasting changes of demand, and distinct routes of any days from stored summaries."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilens.plans import shifts, sketches
from taxilens.sources.tables import TRIP_SCHEMA
from tests.conftest import trip

FIRST = dt.date(2024, 1, 1)


def least_cost(y, shortest, penalty):
    """All divisions of a short series, best first: by cost, number of runs and their first days."""
    found = []
    for more in range(len(y) // shortest):
        for cut in combinations(range(1, len(y)), more):
            runs = [0, *cut, len(y)]
            if min(b - a for a, b in zip(runs, runs[1:])) >= shortest:
                cost = penalty * more + sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(runs, runs[1:]))
                found.append((round(cost, 6), more, list(cut)))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(12))
def test_best_runs_equal_trying_all(seed):
    draw = np.random.default_rng(seed)
    y = draw.integers(0, 3, 17) + 2.0 * (np.arange(17) >= draw.integers(3, 15)) if seed else np.zeros(17)
    assert shifts.best_runs(y, 3, seed / 3) == least_cost(y, 3, seed / 3)


def test_finds_a_planted_change_and_none_in_a_weekly_pattern(spark):
    per_day = {1: lambda d: 2 + d % 7 // 5, 2: lambda d: (2 if d < 30 else 6) + d % 7 // 5 + d % 2}
    rows = [trip(1, f"{FIRST + dt.timedelta(days=d)} 10:00:00", zone, 1, 1.0, 1, 1.0, 1.0) for zone, n in per_day.items() for d in range(63) for _ in range(n(d))]
    got = shifts.demand_shifts(spark.createDataFrame(rows, TRIP_SCHEMA), FIRST, FIRST + dt.timedelta(days=62)).collect()
    assert [(r[0], r[1]) for r in got] == [(2, FIRST + dt.timedelta(days=30))]
    assert got[0][2] < 3.5 < 6 < got[0][3]


def test_stored_days_answer_any_range(spark, scratch_dir):
    rows = [trip(1, f"{FIRST + dt.timedelta(days=i % 9)} 10:00:00", i % 50, i % 31, 1.0, 1, 1.0, 1.0) for i in range(4000)]
    rows += [trip(1, None, 1, 1, 1.0, 1, 1.0, 1.0), trip(1, "2024-01-02 10:00:00", None, 1, 1.0, 1, 1.0, 1.0)]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    sketches.store_route_days(trips, f"{scratch_dir}/once")
    for odd in (1, 0):
        sketches.store_route_days(trips.where(F.col("PULocationID") % 2 == odd), f"{scratch_dir}/twice")
    day = lambda d: FIRST + dt.timedelta(days=d)
    ranges = [(day(0), day(0)), (day(2), day(6)), (day(0), day(30)), (day(40), day(50))]
    answers = [sorted(map(tuple, sketches.any_range_routes(spark.read.parquet(f"{scratch_dir}/{name}"), ranges).collect())) for name in ("once", "twice")]
    assert answers[0] == answers[1]
    for first, last, routes, count in answers[0]:
        inside = [r for r in rows[:4000] if first <= r[1].date() <= last]
        exact = len({r[7:9] for r in inside})
        assert count == len(inside) and abs(routes - exact) <= max(2, 0.05 * exact)
