"""Months published from raw files, and restated as later files arrive."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from tests.conftest import trip
from taxilens.plans import fleet, quality, restatement, rollup
from taxilens.sources.tables import TRIP_SCHEMA


def _rows(rows):
    plain = (tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)
    return sorted(plain, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_a_file_restates_only_months_it_adds_to(spark, scratch_dir):
    first = [trip(1, "2024-01-05 10:00:00", 1, 2, 1.0, 1, 5.0, 6.0), trip(1, "2023-12-31 10:00:00", 1, 2, 1.0, 1, 5.0, 7.0), trip(1, None, 1, 2, 1.0, 1, 5.0, 7.0)]
    resent = {"source": "raw/2024-02.csv"}
    second = [
        trip(1, "2024-01-05 10:00:00", 1, 2, 1.0, 1, 5.0, 6.0, **resent), trip(2, "2024-01-06 10:00:00", 1, 2, 1.0, 1, 5.0, None, **resent),
        trip(1, "2023-12-31 10:00:00", 1, 2, 1.0, 1, 5.0, 7.0, **resent), trip(2, "2024-02-06 10:00:00", 1, 2, 1.0, 1, 5.0, 8.0, **resent),
    ]
    one, two = spark.createDataFrame(first * 2, TRIP_SCHEMA), spark.createDataFrame(second, TRIP_SCHEMA)
    trips_path, rollup_path = os.path.join(scratch_dir, "trips"), os.path.join(scratch_dir, "rollup")

    def files():
        return {os.path.join(at, f) for path in (trips_path, rollup_path) for at, _, names in os.walk(path) for f in names if f.startswith("part-")}

    restatement.apply_file(one, trips_path, rollup_path)
    before = files()
    restatement.apply_file(two, trips_path, rollup_path)
    after = files()
    assert {f for f in before if "year=2023" in f} == {f for f in after if "year=2023" in f}
    restatement.apply_file(two, trips_path, rollup_path)
    restatement.apply_file(one, trips_path, rollup_path)
    assert files() == after
    published = spark.read.parquet(trips_path)
    assert _rows(restatement.month_restatement(published).collect()) == _rows([
        (2023, 12, "raw/2024-01.csv", 1, 7.0, 1, 7.0), (2024, 1, "raw/2024-01.csv", 1, 6.0, 1, 6.0),
        (2024, 1, "raw/2024-02.csv", 1, 0.0, 2, 6.0), (2024, 2, "raw/2024-02.csv", 1, 8.0, 1, 8.0),
    ])
    assert _rows(rollup.read_od_rollup(spark, rollup_path).collect()) == _rows(rollup.od_rollup(published).collect())


def test_restating_takes_more_tasks_for_more_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 20)
    tasks, write = [], restatement.materialize
    monkeypatch.setattr(restatement, "materialize", lambda df, label: tasks.append(df.rdd.getNumPartitions()) or write(df, label))
    trips = spark.createDataFrame([trip(1, "2024-01-01 00:00:00", i, 2, 1.0, 1, 10.0, 12.0) for i in range(400)], TRIP_SCHEMA)
    restatement.apply_file(trips, f"{scratch_dir}/trips", f"{scratch_dir}/rollup")
    assert tasks == [21] and spark.read.parquet(f"{scratch_dir}/trips").count() == 400


def test_fleet_counts_trips_over_month_bounds_and_touching_ends(spark):
    rides = [("2023-12-31 23:30:00", "2024-01-01 00:30:00"), ("2024-01-01 00:30:00", "2024-01-01 02:00:00"), ("2024-01-31 23:30:00", "2024-02-01 01:00:00"), ("2024-01-02 00:00:00", "2024-01-03 00:00:01")]
    trips = spark.createDataFrame([trip(1, b, 1, 2, 1.0, 1, 5.0, 6.0, dropoff=e) for b, e in rides], TRIP_SCHEMA)
    hours = fleet.fleet_in_use(trips, "2024-01")
    assert hours.count() == 31 * 24
    busy = hours.where("peak_trips > 0").orderBy("hour_start").select(F.hour("hour_start"), "peak_trips", "avg_trips").collect()
    assert [tuple(r) for r in busy] == [(0, 1, 1.0), (1, 1, 1.0), (23, 1, 0.5)]
