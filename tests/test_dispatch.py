"""Free cars for bookings against plain Python, with ties, repeated records and unknown places."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from taxilens.plans import dispatch
from taxilens.sources.tables import RIDE_SCHEMA, TRIP_SCHEMA
from tests.conftest import trip

START = dt.datetime(2024, 1, 1)


def made_up(seed: int, bookings: int, trips: int):
    """Bookings and trips at whole half minutes, so that many fall on one instant."""
    draw = random.Random(seed)

    def at():
        return None if draw.random() < 0.03 else START + dt.timedelta(seconds=30 * draw.randrange(600))

    zones = [1, 1, 1, 2, 3, 264]
    rides = [(i, at(), draw.choice([*zones, 7, None]), None) for i in range(bookings)]
    ended = []
    for i in range(trips):
        end = at()
        ended.append(trip(1, "2024-01-01 00:00:00", 5, draw.choice(zones), float(i % 5), 1, 1.0, 1.0, dropoff=end and str(end), source=f"raw/2024-0{1 + i % 2}.csv"))
    return rides, ended + ended[:20]


def tables(spark, rides, trips):
    return spark.createDataFrame(rides, RIDE_SCHEMA).repartition(3), spark.createDataFrame(trips, TRIP_SCHEMA).repartition(3)


def free_cars(trips, distinct):
    """Times at which cars came free, per known zone; a record sent again in a later file is one car."""
    found = defaultdict(list)
    for record in {t[:-1] for t in trips} if distinct else trips:
        if record[2] and record[8] != 264:
            found[record[8]].append(record[2])
    return {zone: sorted(times) for zone, times in found.items()}


@pytest.mark.parametrize("bookings, trips", [(300, 200), (50, 0)])
def test_nearest_free_car(spark, bookings, trips):
    rides, ended = made_up(3, bookings, trips)
    cars = free_cars(ended, distinct=False)
    want = {}
    for ride, at, zone, _ in rides:
        earlier = [t for t in cars.get(zone, []) if at and t <= at]
        want[ride] = (max(earlier), (at - max(earlier)).total_seconds() / 60) if earlier else (None, None)
    got = dispatch.nearest_free_car(*tables(spark, rides, ended)).collect()
    assert len(got) == len(rides) and {r[0]: (r[1], r[2]) for r in got} == want


@pytest.mark.parametrize("seed, bookings, trips", [(1, 300, 250), (2, 100, 400), (3, 400, 100), (4, 20, 0)])
def test_served_bookings(spark, seed, bookings, trips):
    rides, ended = made_up(seed, bookings, trips)
    cars = free_cars(ended, distinct=True)
    want = {ride: None for ride, *_ in rides}
    for ride, at, zone, _ in sorted((r for r in rides if r[1]), key=lambda r: (r[1], r[0])):
        in_reach = [t for t in cars.get(zone, []) if at - dt.timedelta(minutes=15) <= t <= at]
        if in_reach:
            want[ride] = in_reach[0]
            cars[zone].remove(in_reach[0])
    got = dispatch.served_bookings(*tables(spark, rides, ended), stretch_minutes=40).collect()
    assert len(got) == len(rides) and dict(map(tuple, got)) == want


def test_bookings_are_served_in_more_tasks_if_there_are_more(spark):
    rides, ended = made_up(5, 300, 300)
    served = dispatch.served_bookings(*tables(spark, rides, ended), stretch_minutes=30, task_rows=10)
    assert served.rdd.getNumPartitions() > 40
