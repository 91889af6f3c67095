"""Physical plans: filters reach the scan, columns are pruned, lookups are broadcast, top-k stays distributed."""

from __future__ import annotations

import pytest

from taxilens import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return lambda name: getattr(jobs, name)(spark, small_dir)


def test_month_filter_is_pushed_into_the_scan_and_columns_are_pruned(run):
    text = formatted(run("daily_trips"))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-01T00:00)" in text
    assert "LessThan(tpep_pickup_datetime,2024-02-01T00:00)" in text
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in text


def test_zone_lookup_is_broadcast_and_top_k_is_take_ordered(run):
    text = formatted(run("top_revenue_zones"))
    assert "BroadcastHashJoin" in text
    assert "TakeOrderedAndProject" in text
    assert "SortMergeJoin" not in text


def test_aggregates_combine_before_the_shuffle(run):
    text = formatted(run("borough_flow_matrix"))
    assert "partial_sum" in text and "partial_count" in text


@pytest.mark.parametrize(
    "name",
    [
        "daily_trips", "busiest_pickup_zones", "weekday_hour_matrix", "top_zones_by_day_type", "top_routes",
        "zone_monthly_summary", "monthly_kpis", "trip_quality_summary", "dedupe_trips", "repeated_trip_records",
        "parse_trip_csv", "malformed_csv_lines", "approx_fare_quantiles", "unknown_zone_ids", "daily_trips_filled",
    ],
)
def test_no_python_udf_in_the_plan(run, name):
    text = formatted(run(name))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert op not in text


def test_unknown_zone_ids_scans_trips_once(run):
    text = formatted(run("unknown_zone_ids"))
    assert text.count("trips.parquet]") == 1


def test_published_month_is_read_by_partition_pruning(spark, scratch_dir, edge_trips):
    import os

    from taxilens.plans import refresh
    from taxilens.sources.warehouse import month_partition
    from taxilens.workspace import new_table_name

    table = new_table_name("trips")
    loc = os.path.join(scratch_dir, "trips")
    refresh.load_month_partition(spark, refresh.file_rows(edge_trips, "2024-01"), table, loc, "2024-01")
    text = formatted(month_partition(spark, table, "2024-01"))
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text and "= 2024)" in text


def test_monthly_report_scans_the_trips_once(spark, small_dir):
    from taxilens.plans import report
    from taxilens.sources.tables import trips_in, zones_in

    df = report.monthly_report(trips_in(spark, small_dir), zones_in(spark, small_dir))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("trips.parquet") == 1


def test_enrichment_never_shuffles_the_trips(run):
    text = plan_of(run("enrich_trips"))
    assert text.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in text
