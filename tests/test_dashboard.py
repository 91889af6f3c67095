"""The dashboard's summary table: any order of files, files that come again, and reports over any days."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from taxilens.plans import dashboard
from taxilens.plans.report import monthly_report
from taxilens.sources.tables import TRIP_SCHEMA, trips_in, zones_in
from tests.conftest import EDGE_TRIPS, trip


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def applied(trips, files, path):
    for name in files:
        dashboard.apply_file(trips, name, path)
    return rows(dashboard.read_dashboard_store(trips.sparkSession, path))


def test_order_and_repeats_of_files_do_not_matter(spark, edge_trips, scratch_dir):
    files = ["raw/2024-01.csv", "raw/2024-02.csv"]
    once = applied(edge_trips, files, os.path.join(scratch_dir, "a"))
    assert once == applied(edge_trips, [*reversed(files), *files], os.path.join(scratch_dir, "b"))
    assert sum(r[4] for r in once) == len(EDGE_TRIPS) - 1


def test_a_file_that_comes_again_replaces_only_its_own_rows(spark, scratch_dir):
    late = trip(1, "2024-01-31 23:00:00", 1, 2, 1.0, 1, 7.0, 8.0, source="raw/2024-02.csv")
    first = [trip(1, f"2024-01-{day} 10:00:00", 1, 2, 1.0, 1, 5.0, 6.0) for day in (30, 31)]
    path = os.path.join(scratch_dir, "store")
    applied(spark.createDataFrame([*first, late], TRIP_SCHEMA), ["raw/2024-01.csv", "raw/2024-02.csv"], path)
    other_day = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if "2024-02.csv" in d]
    got = applied(spark.createDataFrame(first[:1], TRIP_SCHEMA), ["raw/2024-01.csv"], path)
    assert got == [(dt.date(2024, 1, 30), 10, 1, 1, 1, 6.0, 5.0), (dt.date(2024, 1, 31), 23, 1, 1, 1, 8.0, 7.0)]
    assert other_day and all(map(os.path.exists, other_day))


@pytest.mark.parametrize("first, last", [(dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (dt.date(2023, 12, 20), dt.date(2024, 2, 3))])
def test_reports_of_any_days_follow_from_the_store(spark, small_dir, scratch_dir, first, last):
    trips, zones = trips_in(spark, small_dir), zones_in(spark, small_dir)
    files = [r[0] for r in trips.select("source_file").distinct().collect()]
    random.Random(1).shuffle(files)
    path = os.path.join(scratch_dir, "store")
    applied(trips, files, path)
    assert rows(dashboard.range_report(spark, path, zones, first, last)) == rows(monthly_report(trips, zones, (first, last)))
