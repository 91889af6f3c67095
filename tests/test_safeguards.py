"""Limits that must not change answers, input checks, and reports over any range of days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taxilens.operators.lookup import RepeatedKeyError, join_lookup
from taxilens.plans import analytics, insights, network
from taxilens.sources.csv_lines import parse_timestamp
from taxilens.sources.tables import TRIP_SCHEMA, ZONE_SCHEMA
from taxilens.workspace import unnamed_root
from tests.conftest import EDGE_ZONES, trip


def test_a_repeated_lookup_key_is_rejected_beyond_the_broadcast_bound(spark):
    facts = spark.createDataFrame([(1,)], "id int")
    lookup = spark.createDataFrame([(k, "x") for k in (5, 4, 3, 2, 1, 1)], "key int, name string")
    with pytest.raises(RepeatedKeyError):
        join_lookup(facts, lookup, "id", "key", {"name": "name"}, max_broadcast_rows=2)


def test_only_a_local_session_may_leave_the_shared_folder_unset():
    assert unnamed_root("local[4]", "/warehouse") == "/warehouse"
    for master in ("spark://host:7077", "yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError):
            unnamed_root(master, "/warehouse")


def test_timestamps_need_whole_seconds_below_sixty(spark):
    texts = ["2024-01-02 10:20:59", "2024-01-02 10:20:60", "2024-01-02 10:20:30.5", "01/02/2024 10:20:60 AM", "01/02/2024 10:20:05 PM"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 2, 10, 20, 59), None, None, None, dt.datetime(2024, 1, 2, 22, 20, 5)]


def test_communities_merge_until_no_merge_gains(spark):
    # Sixty zones in a chain of heavy links, with light links between its two halves.
    rows = []
    for z in range(1, 60):
        rows += [trip(1, "2024-01-01 10:00:00", z, z + 1, 1.0, 1, 5.0, 6.0)] * (1 if z == 30 else 3)
    found = network.zone_communities(spark.createDataFrame(rows, TRIP_SCHEMA))
    sizes = {r["community"]: r["community_zones"] for r in found.collect()}
    assert sum(sizes.values()) == 60
    weight = sum(3 if z != 30 else 1 for z in range(1, 60))
    label = {r["location_id"]: r["community"] for r in found.collect()}
    degree, between = dict.fromkeys(sizes, 0), {}
    for z in range(1, 60):
        w, a, b = (1 if z == 30 else 3), label[z], label[z + 1]
        degree[a] += w
        degree[b] += w
        if a != b:
            between[a, b] = between.get((a, b), 0) + w
    assert all(w / weight / 2 <= degree[a] * degree[b] / (2 * weight) ** 2 for (a, b), w in between.items())


def test_range_insights_include_both_end_days_across_a_month(spark):
    days = ["2024-01-30 23:59:59", "2024-01-31 00:00:00", "2024-02-01 12:00:00", "2024-02-05 23:59:59", "2024-02-06 00:00:00"]
    trips = spark.createDataFrame([trip(1, d, 1, 2, 1.0, 1, 5.0, 6.0) for d in days], TRIP_SCHEMA)
    zones = spark.createDataFrame(EDGE_ZONES, ZONE_SCHEMA)
    rows = insights.date_range_insights(trips, zones, dt.date(2024, 1, 31), dt.date(2024, 2, 5)).collect()
    matrix = [r["value"] for r in rows if r["insight"] == "weekday_hour_matrix"]
    assert sum(matrix) == 3
    assert [(r["trip_date"], r["value"]) for r in rows if r["insight"] == "week_start_dates"] == [(dt.date(2024, 2, 5), None)]
    assert {(r["day_type"], r["value"]) for r in rows if r["insight"] == "top_zones_by_day_type"} == {("Weekday", 3.0), ("Weekend", 0.0)}


def test_tip_share_divides_sums_of_trips_with_a_known_tip(spark):
    tips = [(10.0, 2.0), (30.0, 3.0), (99.0, None)]
    rows = [trip(1, "2024-01-05 10:00:00", 1, 2, 1.0, 1, fare, fare, tip_amount=tip) for fare, tip in tips]
    rows.append(trip(1, None, 1, 2, 1.0, 2, 0.0, 0.0, tip_amount=0.0))
    got = {tuple(r) for r in analytics.tip_share_by_payment(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()}
    assert got == {(2024, 1, 1, 3, 5.0, 40.0, 0.125), (None, None, 2, 1, 0.0, 0.0, None)}


def test_travel_time_is_the_exact_median_of_plausible_trips(spark):
    ends = ["10:04:00", "10:08:00", "10:10:30", "10:30:00", "09:00:00"]
    rows = [trip(1, "2024-01-05 10:00:00", 1, 2, 1.0, 1, 5.0, 5.0, dropoff=f"2024-01-05 {end}") for end in ends]
    rows.append(trip(1, "2024-01-05 10:00:00", None, 2, 1.0, 1, 5.0, 5.0))
    got = analytics.zone_pair_travel_time(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(1, 2, 10, 4, 9.25)]
