"""Moves of empty cars against all ways to move them, and estimates of minutes on held-out trips."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilens.plans import fleet, moves
from taxilens.sources.tables import trips_in, zones_in


@pytest.mark.parametrize("seed", range(40))
def test_no_cheaper_way_to_move_cars(seed):
    draw = np.random.default_rng(seed)
    spare, lacking = draw.integers(1, 4, draw.integers(1, 4)), draw.integers(1, 4, draw.integers(1, 4))
    minutes = draw.integers(0, 9, (len(spare), len(lacking))).astype(float)
    sent = moves.cheapest_moves(spare, lacking, minutes)
    assert (sent >= 0).all() and (sent.sum(1) <= spare).all() and (sent.sum(0) <= lacking).all()
    assert sent.sum() == min(spare.sum(), lacking.sum())
    # One line per car: the smaller side's cars get any of the other side's places.
    few, many, cost = np.repeat(np.arange(len(spare)), spare), np.repeat(np.arange(len(lacking)), lacking), minutes
    if len(few) > len(many):
        few, many, cost = many, few, minutes.T
    if len(many) <= 7:
        assert (sent * minutes).sum() == min(cost[few, list(order)].sum() for order in set(permutations(many, len(few))))


def test_moves_fit_what_zones_have_and_lack(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    trips, zones = trips_in(spark, folder), zones_in(spark, folder)
    known = set(moves.zone_ids(zones.where("Borough != 'Unknown'")))
    extra = {(r["hour_start"], r["location_id"]): r["arrivals"] - r["departures"] for r in fleet.zone_car_balance(trips).collect() if r["location_id"] in known}
    got = moves.empty_car_moves(trips, zones).collect()
    gives, gets, moved = Counter(), Counter(), Counter()
    for r in got:
        assert r["cars"] > 0 and r["minutes"] >= 0
        gives[r["hour_start"], r["from_location_id"]] += r["cars"]
        gets[r["hour_start"], r["to_location_id"]] += r["cars"]
        moved[r["hour_start"]] += r["cars"]
    assert all(n <= extra[k] for k, n in gives.items()) and all(n <= -extra[k] for k, n in gets.items())
    for hour in {h for h, _ in extra}:
        here = [n for (h, _), n in extra.items() if h == hour]
        assert moved[hour] == min(sum(n for n in here if n > 0), -sum(n for n in here if n < 0))


def test_estimates_are_as_good_as_the_zones_medians_on_later_trips(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    trips, zones = trips_in(spark, folder), zones_in(spark, folder)
    got = moves.travel_time_estimates(trips, zones, date(2023, 11, 1), date(2024, 3, 31)).toPandas()
    assert len(got) == len(moves.zone_ids(zones)) ** 2 and (got["estimated_minutes"] >= 0).all()
    learnt = moves.timed_trips(trips.where((F.col(fleet.PICKUP) >= "2023-11-01") & (F.col(fleet.PICKUP) < "2024-04-01"))).toPandas()
    later = moves.timed_trips(trips.where((F.col(fleet.PICKUP) >= "2024-04-01") & (F.col(fleet.PICKUP) < "2024-05-01"))).toPandas()
    later = later.merge(got, on=["pu_location_id", "do_location_id"])
    medians = [later[key].map(learnt.groupby(key)["minutes"].median()).fillna(learnt["minutes"].median()) for key in ("pu_location_id", "do_location_id")]
    usual = (later["minutes"] - sum(medians) / 2).abs().mean()
    assert (later["minutes"] - later["estimated_minutes"]).abs().mean() <= 1.01 * usual
