"""Laws the results must obey whatever the data: totals that add up, rows kept, repartitioning changing nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from taxilens.functions import in_month
from taxilens.plans import analytics, insights, quality, report
from taxilens.plans.rollup import od_rollup
from taxilens.sources.tables import TRIP_SCHEMA, trips_in, zones_in
from tests.conftest import trip


@pytest.fixture(scope="module")
def tables(spark, data_root):
    # The odd-rows copy (NULLs, repeated rows and keys) when present, else sf0.01.
    odd = os.path.join(data_root, "odd")
    d = odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.01")
    return trips_in(spark, d), zones_in(spark, d)


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_month_totals_add_up(tables):
    trips, zones = tables
    in_jan = trips.where(in_month("tpep_pickup_datetime", "2024-01")).count()
    assert _sum(report.daily_trips(trips), "trip_count") == in_jan
    assert _sum(report.hourly_trips(trips), "trip_count") == in_jan
    assert _sum(insights.daily_trips_by_dropoff_borough(trips, zones), "trip_count") == in_jan
    matrix = insights.weekday_hour_matrix(trips)
    assert sum(_sum(matrix, f"h{h:02d}") for h in range(24)) == in_jan
    assert _sum(insights.zone_day_type_counts(trips, zones), "total_trips") == in_jan


def test_rollup_counts_add_up_to_rows_with_a_vendor(tables):
    trips, _ = tables
    assert _sum(od_rollup(trips), "trip_count") == trips.where(F.col("VendorID").isNotNull()).count()


def test_enrichment_and_quarantine_keep_every_row(tables):
    trips, zones = tables
    n = trips.count()
    assert insights.enrich_trips(trips, zones).count() == n
    classified = quality.classify_trips(trips)
    assert classified.count() == n
    assert classified.where((F.col("status") == "accepted") != (F.size("reasons") == 0)).count() == 0


def test_dedupe_copies_add_up_and_dedupe_is_idempotent(tables):
    trips, _ = tables
    once = quality.dedupe_trips(trips)
    assert _sum(once, "copies") == trips.count()
    twice = quality.dedupe_trips(once.drop("copies"))
    assert twice.count() == once.count() and _sum(twice, "copies") == once.count()


def test_copies_meet_in_tasks_whose_number_grows_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 20)
    rows = [trip(1, "2024-01-01 00:00:00", i % 200, 2, zero, 1, 10.0, 12.0, source=f"raw/2024-0{f}.csv") for i in range(400) for f, zero in ((1, 0.0), (2, -0.0))]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    once = quality.dedupe_trips(trips)
    assert once.rdd.getNumPartitions() == 41
    assert {(r["source_file"], r["copies"]) for r in once.collect()} == {("raw/2024-01.csv", 4)} and once.count() == 200
    per_file = quality.repeated_trip_records(trips)
    assert ", 41)" in per_file._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in per_file.collect()) == [("raw/2024-01.csv", 400, 200, 200, 0), ("raw/2024-02.csv", 400, 200, 200, 200)]


def test_shares_add_up_to_one(tables):
    trips, _ = tables
    for r in analytics.payment_mix_by_zone(trips).groupBy("pu_location_id").agg(F.sum("share").alias("s")).collect():
        assert abs(r["s"] - 1) < 1e-9
    for r in analytics.vendor_monthly_share(trips).groupBy("year", "month").agg(F.sum("trip_share").alias("s")).collect():
        assert abs(r["s"] - 1) < 1e-9


def test_running_total_ends_at_the_month_revenue(tables):
    trips, _ = tables
    daily = analytics.daily_revenue_running_total(trips).withColumn("ym", F.date_format("trip_date", "yyyy-MM"))
    last = daily.groupBy("ym").agg(F.max_by("month_to_date_revenue", "trip_date").alias("mtd"), F.sum("daily_revenue").alias("rev"))
    for r in last.collect():
        assert abs(r["mtd"] - r["rev"]) < 1e-6


def test_repartitioning_the_input_changes_nothing(tables):
    trips, zones = tables
    a = sorted(map(tuple, analytics.borough_flow_matrix(trips, zones).collect()), key=str)
    b = sorted(map(tuple, analytics.borough_flow_matrix(trips.repartition(13, "total_amount"), zones).collect()), key=str)
    assert a == b
