"""Named jobs over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder holding ``trips``,
``taxi_zones`` and ``trip_csv_lines`` (one ``<name>.parquet`` each), reads
what it needs and returns the job's result as a lazy ``DataFrame``. Jobs that
publish tables write them to a fresh folder under the session's shared root
(see :mod:`taxilens.workspace`) and return what they read back.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from taxilens.functions import in_month, months_between
from taxilens.plans import analytics, dashboard, dispatch, fleet, highlights, insights, models, moves, network, quality, refresh, report, restatement, rollup, shifts, sketches
from taxilens.sources import csv_lines
from taxilens.sources.tables import RIDE_SCHEMA, TRIP_SCHEMA, csv_lines_in, rides_in, table_path, trips_in, zones_in
from taxilens.streaming import aggregates as stream_aggregates
from taxilens.streaming import dedupe as stream_dedupe
from taxilens.streaming import ingest as stream_ingest
from taxilens.streaming import quiet as stream_quiet
from taxilens.streaming import supply as stream_supply
from taxilens.streaming.common import as_file_pattern, file_stream
from taxilens.sources.warehouse import create_month_table, month_partition, replace_month
from taxilens.sources.zone_lookup import CatalogTable, as_trip_lookup, publish_zone_lookup as publish_lookup, read_published_lookup
from taxilens.workspace import new_location

REPORT_MONTH = "2024-01"


def run_warehouse(spark: SparkSession, label: str = "warehouse") -> refresh.Warehouse:
    """A fresh set of published tables for one run, under the session's shared root."""
    root = new_location(spark, label)
    tag = uuid.uuid4().hex[:12]
    return refresh.Warehouse(
        trip_table=f"trips_{tag}",
        trip_location=f"{root}/trips",
        rollup_table=f"od_rollup_{tag}",
        rollup_location=f"{root}/od_rollup",
        report_table=f"monthly_report_{tag}",
        report_location=f"{root}/monthly_report",
        lookup=CatalogTable(f"taxi_zone_lookup_{tag}", f"{root}/taxi_zone_lookup"),
    )


def published_zones_for_run(spark: SparkSession, zones: DataFrame) -> DataFrame:
    """Publish ``zones`` to a fresh relational table and read it back in trip-join column names."""
    target = run_warehouse(spark, "lookup").lookup
    publish_lookup(zones, target)
    return as_trip_lookup(read_published_lookup(spark, target))


# --- monthly report -------------------------------------------------------

def daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records per pickup date of January 2024."""
    return report.daily_trips(trips_in(spark, data_dir))


def busiest_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten busiest pickup zone names of January 2024, read through the published lookup table."""
    return report.busiest_pickup_zones(trips_in(spark, data_dir), published_zones_for_run(spark, zones_in(spark, data_dir)))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per pickup date of January 2024."""
    return report.daily_revenue(trips_in(spark, data_dir))


def avg_fare_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean metered fare per payment type in January 2024."""
    return report.avg_fare_by_payment(trips_in(spark, data_dir))


def hourly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup hour over January 2024."""
    return report.hourly_trips(trips_in(spark, data_dir))


# --- exploration insights ---------------------------------------------------

def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with zone labels and calendar columns."""
    return insights.enrich_trips(trips_in(spark, data_dir), zones_in(spark, data_dir))


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday × hour trip matrix of January 2024."""
    return insights.weekday_hour_matrix(trips_in(spark, data_dir))


def top_revenue_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten pickup zone names with the highest revenue in January 2024."""
    return insights.top_revenue_zones(trips_in(spark, data_dir), zones_in(spark, data_dir))


def daily_trips_by_dropoff_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup date and drop-off borough in January 2024."""
    return insights.daily_trips_by_dropoff_borough(trips_in(spark, data_dir), zones_in(spark, data_dir))


def top_zones_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten busiest pickup zones of January 2024 split into weekday and weekend trips."""
    return insights.top_zones_by_day_type(trips_in(spark, data_dir), zones_in(spark, data_dir))


def zone_day_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday and weekend trips of every pickup zone name in January 2024."""
    return insights.zone_day_type_counts(trips_in(spark, data_dir), zones_in(spark, data_dir))


def week_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mondays of January 2024 with trips."""
    return insights.week_start_dates(trips_in(spark, data_dir))


def zone_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five exploration insights of January 2024 as one long table."""
    return insights.zone_insights(trips_in(spark, data_dir), zones_in(spark, data_dir))


def date_range_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five exploration insights from 16 January to 15 February 2024 as one long table."""
    days = date(2024, 1, 16), date(2024, 2, 15)
    return insights.date_range_insights(trips_in(spark, data_dir), zones_in(spark, data_dir), *days)


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The January 2024 report (five results, one long table) computed from published tables.

    Every trip picked up in the month, whatever file delivered it, is loaded
    into the month's partition of a published trip table; the lookup is
    published to a relational table; the report reads both back.
    """
    wh = run_warehouse(spark, "report")
    trips = trips_in(spark, data_dir)
    create_month_table(spark, wh.trip_table, trips, wh.trip_location)
    replace_month(spark, wh.trip_table, trips.where(in_month("tpep_pickup_datetime", REPORT_MONTH)), REPORT_MONTH)
    publish_lookup(zones_in(spark, data_dir), wh.lookup)
    zones = as_trip_lookup(read_published_lookup(spark, wh.lookup))
    return report.monthly_report(month_partition(spark, wh.trip_table, REPORT_MONTH), zones, REPORT_MONTH)


# --- publishing and the monthly path ------------------------------------------

def monthly_od_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the OD rollup of every trip row as Parquet partitioned by year and month; read it back."""
    path = new_location(spark, "od_rollup")
    rollup.publish_od_rollup(trips_in(spark, data_dir), path)
    return rollup.read_od_rollup(spark, path)


def zone_totals_from_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pickup-zone totals computed from the published rollup, not from trips."""
    path = new_location(spark, "od_rollup")
    rollup.publish_od_rollup(trips_in(spark, data_dir), path)
    return rollup.zone_totals_from_rollup(rollup.read_od_rollup(spark, path))


def publish_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone lookup (columns by position, repeated ids rejected) and read it back."""
    target = run_warehouse(spark, "lookup").lookup
    publish_lookup(zones_in(spark, data_dir), target)
    return read_published_lookup(spark, target)


def load_month_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each month 2023-11 … 2024-04 from its own file into a partitioned table; read the table back."""
    wh = run_warehouse(spark, "trip_table")
    trips = trips_in(spark, data_dir)
    for month in months_between("2023-11", "2024-04"):
        refresh.load_month_partition(
            spark, refresh.file_rows(trips, month), wh.trip_table, wh.trip_location, month, count_excluded=False
        )
    return spark.table(wh.trip_table)


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly path for January 2024; return the published trip partition."""
    wh = run_warehouse(spark, "refresh")
    result = refresh.monthly_refresh(spark, trips_in(spark, data_dir), zones_in(spark, data_dir), wh, REPORT_MONTH)
    return result.partition


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2023-11 … 2024-04 with a progress log; return the published rollup."""
    wh = run_warehouse(spark, "backfill")
    progress = wh.trip_location.rsplit("/", 1)[0] + "/progress"
    months = months_between("2023-11", "2024-04")
    return refresh.backfill_months(spark, trips_in(spark, data_dir), wh, progress, months)


# --- analytics ------------------------------------------------------------------

def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten busiest zone-id routes of every pickup month."""
    return analytics.top_routes(trips_in(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue between pickup and drop-off borough per month."""
    return analytics.borough_flow_matrix(trips_in(spark, data_dir), zones_in(spark, data_dir))


def zone_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and pickup zone id: trips, revenue, mean fare and distance, labels."""
    return analytics.zone_monthly_summary(trips_in(spark, data_dir), zones_in(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per pickup month."""
    return analytics.monthly_kpis(trips_in(spark, data_dir))


def zone_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone trips against the previous calendar month."""
    return analytics.zone_month_over_month(trips_in(spark, data_dir))


def zone_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones ranked by revenue within each month."""
    return analytics.zone_revenue_rank(trips_in(spark, data_dir))


def daily_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with its month-to-date running total."""
    return analytics.daily_revenue_running_total(trips_in(spark, data_dir))


def hourly_trips_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per month, pickup borough and hour."""
    return analytics.hourly_trips_by_borough(trips_in(spark, data_dir), zones_in(spark, data_dir))


def payment_mix_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and share per payment type for every pickup zone id."""
    return analytics.payment_mix_by_zone(trips_in(spark, data_dir))


def distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and revenue per month and distance band."""
    return analytics.distance_bands(trips_in(spark, data_dir))


def fare_per_mile_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare per mile of every pickup zone id."""
    return analytics.fare_per_mile_by_zone(trips_in(spark, data_dir))


def vendor_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's trips, revenue and share per month."""
    return analytics.vendor_monthly_share(trips_in(spark, data_dir))


def day_type_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average trips per day at each hour of January 2024, weekdays and weekends."""
    return analytics.day_type_hourly_profile(spark, trips_in(spark, data_dir), REPORT_MONTH)


def peak_hour_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest pickup hour of every zone id and its share."""
    return analytics.peak_hour_by_zone(trips_in(spark, data_dir))


def trip_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip duration statistics per pickup hour."""
    return analytics.trip_duration_by_hour(trips_in(spark, data_dir))


def same_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips ending in their pickup zone, per zone id."""
    return analytics.same_zone_trips(trips_in(spark, data_dir))


def daily_trips_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled daily trips and revenue per pickup zone name in January 2024."""
    return analytics.daily_trips_filled(trips_in(spark, data_dir), zones_in(spark, data_dir), REPORT_MONTH)


def borough_payment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """January 2024 borough × payment type cube with subtotals."""
    return analytics.borough_payment_cube(trips_in(spark, data_dir), zones_in(spark, data_dir), REPORT_MONTH)



# --- data quality --------------------------------------------------------------

def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips into an accepted table and a quarantine table with reasons; read both back."""
    root = new_location(spark, "quarantine")
    tables = f"{root}/accepted_trips", f"{root}/quarantined_trips"
    quality.write_quarantine(trips_in(spark, data_dir), *tables)
    return quality.read_classified(spark, *tables)


def trip_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, rows failing each of eight checks."""
    return quality.trip_quality_summary(trips_in(spark, data_dir), zones_in(spark, data_dir))


def repeated_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, repeats within the file and records resent from earlier files."""
    return quality.repeated_trip_records(trips_in(spark, data_dir))


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct trip record with its first file and copy count."""
    return quality.dedupe_trips(trips_in(spark, data_dir))


def late_arriving_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows picked up outside the month of the file that delivered them."""
    return quality.late_arriving_trips(trips_in(spark, data_dir))


def unknown_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids used by trips but missing from the lookup."""
    return quality.unknown_zone_ids(trips_in(spark, data_dir), zones_in(spark, data_dir))


def total_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, rows whose total differs from the sum of its components."""
    return quality.total_amount_mismatches(trips_in(spark, data_dir))


def zone_lookup_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues found in the zone lookup before publishing it."""
    return quality.zone_lookup_issues(zones_in(spark, data_dir))


# --- fleet and restated months ---------------------------------------------------


def fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars carrying riders at once in every hour of January 2024."""
    return fleet.fleet_in_use(trips_in(spark, data_dir), REPORT_MONTH)


def zone_car_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars arriving in and leaving every zone, hour by hour through January 2024."""
    return fleet.zone_car_balance(trips_in(spark, data_dir), REPORT_MONTH)


def month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the months file by file; how every file moved each month's trips and revenue."""
    root = new_location(spark, "restatement")
    restatement.apply_files(trips_in(spark, data_dir), f"{root}/trips", f"{root}/od_rollup")
    return restatement.month_restatement(spark.read.parquet(f"{root}/trips"))


def raw_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """January 2024 from its raw CSV files to published tables; the month's report."""
    lines, zones = csv_lines_in(spark, data_dir), zones_in(spark, data_dir)
    return refresh.raw_month_refresh(spark, lines, zones, run_warehouse(spark), REPORT_MONTH).report


# --- raw CSV -------------------------------------------------------------------

def parse_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip rows from every raw CSV line, bound by header name."""
    return csv_lines.parse_trip_csv(csv_lines_in(spark, data_dir))


def read_month_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip rows of January 2024's raw files."""
    return csv_lines.read_month_file(csv_lines_in(spark, data_dir), REPORT_MONTH)


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines that cannot be read cleanly, with every reason, written apart from parsed trips."""
    root = new_location(spark, "csv_ingest")
    csv_lines.write_ingest(csv_lines_in(spark, data_dir), f"{root}/trips", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select("file_name", "line_number", "reasons", "line")


def csv_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw CSV file: header differences and line counts by outcome."""
    return csv_lines.csv_file_summary(csv_lines_in(spark, data_dir))



# --- sketches and samples ---------------------------------------------------------

def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct zone-id routes per pickup month."""
    return sketches.approx_distinct_routes(trips_in(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quartiles and 90th percentile per payment type in January 2024."""
    return sketches.approx_fare_quantiles(trips_in(spark, data_dir), REPORT_MONTH)


def approx_median_distance_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median trip distance per pickup zone id."""
    return sketches.approx_median_distance_by_zone(trips_in(spark, data_dir))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes holding at least half a percent of all trips."""
    return sketches.approx_top_routes(trips_in(spark, data_dir))


def sampled_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and revenue estimated from a 10% Bernoulli sample."""
    return sketches.sampled_monthly_revenue(trips_in(spark, data_dir))


def any_range_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct routes and trips of a day, of a month over New Year, of January 2024 and of all six months."""
    path = new_location(spark, "route_days")
    sketches.store_route_days(trips_in(spark, data_dir), path)
    ranges = [(date(2024, 2, 29), date(2024, 2, 29)), (date(2023, 12, 15), date(2024, 1, 14)), (date(2024, 1, 1), date(2024, 1, 31)), (date(2023, 11, 1), date(2024, 4, 30))]
    return sketches.any_range_routes(spark.read.parquet(path), ranges)


# --- the flow graph ---------------------------------------------------------------

def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every zone in the trip flow graph."""
    return network.zone_flow_rank(trips_in(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of zones with dense mutual trip flow."""
    return network.zone_communities(trips_in(spark, data_dir))



# --- streaming -------------------------------------------------------------------

def _trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_stream(spark, as_file_pattern(table_path(data_dir, "trips")), TRIP_SCHEMA)


def streaming_hourly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trips and revenue maintained from the trip stream; the published table read back."""
    root = new_location(spark, "stream_hourly")
    stream_aggregates.stream_hourly_trips(_trip_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return stream_aggregates.read_hourly_trips(spark, f"{root}/table")


def streaming_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trips and revenue per pickup zone name from the trip stream."""
    root = new_location(spark, "stream_zone_revenue")
    stream_aggregates.stream_zone_revenue(_trip_stream(spark, data_dir), zones_in(spark, data_dir), f"{root}/snapshots", f"{root}/checkpoint")
    return stream_aggregates.read_zone_revenue(spark, f"{root}/snapshots")


def streaming_od_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The OD rollup kept current from the trip stream by upserting changed groups."""
    root = new_location(spark, "stream_od_rollup")
    stream_aggregates.stream_od_rollup(_trip_stream(spark, data_dir), f"{root}/rollup", f"{root}/checkpoint")
    return stream_aggregates.read_rollup_table(spark, f"{root}/rollup")


def streaming_sliding_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone over 15-minute windows sliding every 5 minutes, from the trip stream."""
    root = new_location(spark, "stream_sliding")
    stream_aggregates.stream_sliding_zone_demand(_trip_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return stream_aggregates.read_sliding_zone_demand(spark, f"{root}/table")


def streaming_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trip record emitted once from the trip stream."""
    root = new_location(spark, "stream_dedupe")
    stream_dedupe.stream_dedupe_trips(_trip_stream(spark, data_dir), f"{root}/out", f"{root}/checkpoint")
    return stream_dedupe.read_deduped(spark, f"{root}/out")


def streaming_quiet_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell of 30 minutes or more without a pickup in a zone, from the trip stream."""
    root = new_location(spark, "stream_quiet")
    stream_quiet.stream_quiet_zones(_trip_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return stream_quiet.read_quiet_zones(spark, f"{root}/table")


def streaming_booking_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every booking, how many cars had just come free in its zone, from the streams of bookings and trips."""
    root = new_location(spark, "stream_supply")
    rides = file_stream(spark, as_file_pattern(table_path(data_dir, "app_rides")), RIDE_SCHEMA)
    stream_supply.stream_bookings(rides, f"{root}/bookings", f"{root}/checkpoint-bookings")
    stream_supply.stream_free_cars(_trip_stream(spark, data_dir), f"{root}/cars", f"{root}/checkpoint-cars")
    return stream_supply.read_booking_supply(spark, f"{root}/bookings", f"{root}/cars")


def streaming_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines ingested as a stream into the trip and quarantine tables; the trip table read back."""
    root = new_location(spark, "stream_csv_ingest")
    lines = file_stream(spark, as_file_pattern(table_path(data_dir, "trip_csv_lines")), stream_ingest.LINE_SCHEMA)
    stream_ingest.stream_csv_ingest(lines, f"{root}/trips", f"{root}/quarantine", f"{root}/landed", f"{root}/checkpoint")
    return stream_ingest.read_ingested(spark, f"{root}/trips")



# --- models --------------------------------------------------------------------

def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare model trained on 2023-11 … 2024-03 and judged on 2024-04 against a distance-band baseline."""
    return models.fare_model(trips_in(spark, data_dir))


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups per zone forecast for 2024-04-24 … 2024-04-30 from the weeks before."""
    return models.hourly_demand_forecast(trips_in(spark, data_dir))


def fare_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with a total, scored by how unusual its total is among its peers."""
    return models.fare_anomalies(trips_in(spark, data_dir))


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones clustered by weekly demand shape."""
    return models.zone_demand_clusters(trips_in(spark, data_dir))



# --- dashboard -------------------------------------------------------------------

def dashboard_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table behind the dashboard, after every delivered file was applied to it in turn."""
    trips = trips_in(spark, data_dir)
    path = new_location(spark, "dashboard")
    for (source_file,) in trips.select("source_file").distinct().orderBy("source_file").collect():
        dashboard.apply_file(trips, source_file, path)
    return dashboard.read_dashboard_store(spark, path)


# --- report highlights -----------------------------------------------------------

def airport_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month, trips and revenue from airport pickup zones and their share."""
    return highlights.airport_revenue_share(trips_in(spark, data_dir), zones_in(spark, data_dir))


def dropoff_borough_share_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """January 2024 drop-off boroughs on weekdays and weekends, with shares."""
    return highlights.dropoff_borough_share_by_day_type(trips_in(spark, data_dir), zones_in(spark, data_dir), REPORT_MONTH)


def zone_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """January 2024 pickups per weekday and per weekend day of every named pickup zone."""
    return highlights.zone_trips_per_day(trips_in(spark, data_dir), zones_in(spark, data_dir), REPORT_MONTH)


def tip_share_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips as a share of metered fares per pickup month and payment type."""
    return analytics.tip_share_by_payment(trips_in(spark, data_dir))


def zone_pair_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median trip minutes per pickup and drop-off zone and hour of day."""
    return analytics.zone_pair_travel_time(trips_in(spark, data_dir))


def demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from November 2023 to April 2024 on which a zone's daily trips changed lastingly."""
    return shifts.demand_shifts(trips_in(spark, data_dir))


# --- cars for bookings -------------------------------------------------------------

def nearest_free_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every booking, when a car last came free in its zone and how many minutes ago."""
    return dispatch.nearest_free_car(rides_in(spark, data_dir), trips_in(spark, data_dir))


def served_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every booking, when the car that serves it came free; no car serves two."""
    return dispatch.served_bookings(rides_in(spark, data_dir), trips_in(spark, data_dir))


def empty_car_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest moves of empty cars between zones in every hour of January 2024."""
    return moves.empty_car_moves(trips_in(spark, data_dir), zones_in(spark, data_dir), REPORT_MONTH)


def travel_time_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual trip minutes between any two zones, learnt from November 2023 to March 2024."""
    return moves.travel_time_estimates(trips_in(spark, data_dir), zones_in(spark, data_dir), date(2023, 11, 1), date(2024, 3, 31))
