"""Golden results of the report and insight queries on the hand-built edge trips."""

from __future__ import annotations

import datetime as dt

from taxilens.plans import insights, report
from taxilens.plans.rollup import od_rollup


def d(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def test_daily_trips_counts_every_row_of_the_month_in_date_order(edge_trips):
    rows = [tuple(r) for r in report.daily_trips(edge_trips).collect()]
    assert rows == [(d(1), 2), (d(5), 1), (d(6), 1), (d(7), 1), (d(8), 1), (d(31), 1)]


def test_busiest_pickup_zones_drops_unknown_ids_and_merges_shared_names(edge_trips, edge_zones):
    rows = [tuple(r) for r in report.busiest_pickup_zones(edge_trips, edge_zones).collect()]
    assert rows == [("Alpha", 2), ("Beta", 2), ("N/A", 1)]


def test_daily_revenue_sums_exactly_and_keeps_all_null_days(edge_trips):
    rows = [tuple(r) for r in report.daily_revenue(edge_trips).collect()]
    assert rows == [(d(1), 36.0), (d(5), 6.0), (d(6), 30.0), (d(7), 9.0), (d(8), -7.0), (d(31), None)]


def test_avg_fare_by_payment_keeps_the_null_code(edge_trips):
    rows = {r["payment_type"]: r["avg_fare"] for r in report.avg_fare_by_payment(edge_trips).collect()}
    assert rows == {1: 8.0, 2: 5.0, 3: 3.0, None: 8.0}


def test_hourly_trips(edge_trips):
    assert [tuple(r) for r in report.hourly_trips(edge_trips).collect()] == [(0, 3), (8, 2), (23, 2)]


def test_weekday_hour_matrix_has_null_cells_and_fixed_columns(edge_trips):
    rows = report.month_trips(edge_trips)
    wide = insights.weekday_hour_matrix(edge_trips).collect()
    assert [r["iso_dow"] for r in wide] == [1, 3, 5, 6, 7]
    monday = wide[0].asDict()
    assert monday["day_name"] == "Monday" and monday["h00"] == 2 and monday["h08"] == 1 and monday["h01"] is None
    assert len(wide[0]) == 26
    assert sum(v for r in wide for k, v in r.asDict().items() if k.startswith("h") and v) == rows.count()


def test_top_revenue_zones_lets_the_null_zone_compete(edge_trips, edge_zones):
    rows = [tuple(r) for r in insights.top_revenue_zones(edge_trips, edge_zones).collect()]
    assert rows == [("Alpha", 36.0), ("Beta", 36.0), (None, 2.0), ("N/A", None)]


def test_daily_trips_by_dropoff_borough(edge_trips, edge_zones):
    rows = {tuple(r) for r in insights.daily_trips_by_dropoff_borough(edge_trips, edge_zones).collect()}
    assert rows == {
        (d(1), 1, "North", 2), (d(5), 5, "South", 1), (d(6), 6, "North", 1),
        (d(7), 7, None, 1), (d(8), 1, "North", 1), (d(31), 3, "South", 1),
    }


def test_top_zones_by_day_type_drops_the_null_zone_after_the_cut(edge_trips, edge_zones):
    rows = [tuple(r) for r in insights.top_zones_by_day_type(edge_trips, edge_zones).collect()]
    assert rows == [("Alpha", 2, 2, 0), ("Beta", 2, 1, 1), ("N/A", 1, 1, 0)]
    for _, total, weekday, weekend in rows:
        assert weekday + weekend == total


def test_week_start_dates(edge_trips):
    assert [r["trip_date"] for r in insights.week_start_dates(edge_trips).collect()] == [d(1), d(8)]


def test_od_rollup_is_unfiltered_and_counts_vendors(edge_trips):
    rows = {tuple(r) for r in od_rollup(edge_trips).collect()}
    assert rows == {
        (2023, 12, 1, 2, 1, 6.0, 19.0),
        (2024, 1, 1, 2, 1, 3.0, 36.0),
        (2024, 1, 2, 3, 1, None, 6.0),
        (2024, 1, 3, 1, 1, 1.0, 30.0),
        (2024, 1, 4, 4, 1, 0.0, None),
        (2024, 1, 99, 99, 1, 3.0, 9.0),
        (2024, 1, None, 1, 1, 1.5, -7.0),
        (2024, 2, 1, 2, 1, 5.0, 18.0),
        (None, None, 2, 1, 1, 1.0, 5.0),
    }


def test_enrich_keeps_row_count_and_labels_null_pickup_as_weekday(edge_trips, edge_zones):
    enriched = insights.enrich_trips(edge_trips, edge_zones)
    assert enriched.count() == edge_trips.count()
    null_row = enriched.where("tpep_pickup_datetime IS NULL").first()
    assert null_row["day_type"] == "Weekday" and null_row["day_name"] is None and null_row["iso_dow"] is None


def test_monthly_report_stacks_the_five_results(edge_trips, edge_zones):
    long = report.monthly_report(edge_trips, edge_zones)
    by_report = {}
    for r in long.collect():
        by_report.setdefault(r["report"], []).append(r)
    assert sum(r["value"] for r in by_report["daily_trips"]) == 7
    assert sum(r["value"] for r in by_report["hourly_trips"]) == 7
    assert len(by_report["busiest_pickup_zones"]) == 3
    assert {r["payment_type"] for r in by_report["avg_fare_by_payment"]} == {1, 2, 3, None}


def test_zone_insights_agree_with_the_standalone_queries(spark, small_dir):
    from taxilens.sources.tables import trips_in, zones_in

    trips, zones = trips_in(spark, small_dir), zones_in(spark, small_dir)
    long = insights.zone_insights(trips, zones).collect()
    parts = {}
    for r in long:
        parts.setdefault(r["insight"], []).append(r)

    matrix = insights.weekday_hour_matrix(trips).collect()
    want_cells = {(r["iso_dow"], h): r[f"h{h:02d}"] for r in matrix for h in range(24) if r[f"h{h:02d}"] is not None}
    assert {(r["iso_dow"], r["hour"]): r["value"] for r in parts["weekday_hour_matrix"]} == want_cells

    revenue = [(r["pu_zone"], r["total_revenue"]) for r in insights.top_revenue_zones(trips, zones).collect()]
    key = lambda t: (t[0] is None, t[0] or "")
    assert sorted(((r["zone"], r["value"]) for r in parts["top_revenue_zones"]), key=key) == sorted(revenue, key=key)

    by_borough = {(r["trip_date"], r["iso_dow"], r["do_borough"]): r["trip_count"] for r in insights.daily_trips_by_dropoff_borough(trips, zones).collect()}
    assert {(r["trip_date"], r["iso_dow"], r["borough"]): r["value"] for r in parts["daily_trips_by_dropoff_borough"]} == by_borough

    split = {(r["pu_zone"], m): r[m] for r in insights.top_zones_by_day_type(trips, zones).collect() for m in ("overall_total_trips", "weekday_trips", "weekend_trips")}
    assert {(r["zone"], r["metric"]): r["value"] for r in parts["top_zones_by_day_type"]} == split

    mondays = [r["trip_date"] for r in insights.week_start_dates(trips).collect()]
    assert sorted(r["trip_date"] for r in parts["week_start_dates"]) == mondays


def test_lookup_join_fallback_salts_and_gives_the_same_rows(spark, small_dir):
    from taxilens.operators.lookup import join_lookup
    from taxilens.sources.tables import trips_in, zones_in

    trips, zones = trips_in(spark, small_dir), zones_in(spark, small_dir)
    labels = {"Borough": "pu_borough", "Zone": "pu_zone"}
    broadcast = join_lookup(trips, zones, "PULocationID", "LocationID", labels)
    salted = join_lookup(trips, zones, "PULocationID", "LocationID", labels, max_broadcast_rows=1)
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan or "__lk_salt" in plan
    assert salted.columns == broadcast.columns
    assert sorted(map(str, salted.collect())) == sorted(map(str, broadcast.collect()))
    inner = join_lookup(trips, zones, "PULocationID", "LocationID", labels, how="inner", max_broadcast_rows=1)
    assert inner.count() == join_lookup(trips, zones, "PULocationID", "LocationID", labels, how="inner").count()


def test_wall_clock_results_ignore_the_session_time_zone(spark):
    from pyspark.sql import functions as F

    from taxilens.plans.analytics import trip_duration_by_hour
    from taxilens.sources.tables import TRIP_SCHEMA
    from tests.conftest import trip

    # Made-up trips on the night clocks spring forward in New York: 02:30 does not exist there.
    rows = [
        trip(1, "2024-03-10 02:30:00", 1, 2, 1.0, 1, 5.0, 6.0, dropoff="2024-03-10 02:50:00"),
        trip(1, "2024-03-10 01:50:00", 1, 2, 1.0, 1, 5.0, 6.0, dropoff="2024-03-10 03:10:00"),
    ]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(rows, TRIP_SCHEMA)
        got = {r["hour"]: (r["trip_count"], r["avg_minutes"]) for r in trip_duration_by_hour(df).collect()}
        hours = sorted(r[0] for r in df.select(F.hour("tpep_pickup_datetime")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == {1: (1, 80.0), 2: (1, 20.0)}
    assert hours == [1, 2]


def test_period_keys_are_zero_padded_text(spark):
    from pyspark.sql import functions as F

    from taxilens.functions.calendar import period_keys

    df = spark.createDataFrame([("2024-03-05 07:08:09",), (None,)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    rows = df.select(*[c.alias(k) for k, c in period_keys("t").items()]).collect()
    assert tuple(rows[0]) == ("2024-03-05", "2024-03", "2024", "03")
    assert tuple(rows[1]) == (None, None, None, None)
