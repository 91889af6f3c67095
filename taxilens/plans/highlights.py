"""Business highlights of the monthly report: airport revenue, destination boroughs by day type, zone demand per day.

These answer the questions the monthly report is read for: how much money
airport pickups bring, where riders go on weekdays and weekends, and which
pickup zones need more cars on an average weekday. Each is a pre-aggregate by
zone id with labels attached afterwards through a checked broadcast lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions import as_money, iso_dow, month_days
from taxilens.operators.lookup import join_lookup
from taxilens.plans.report import DEFAULT_MONTH, PICKUP, month_trips

# The lookup's service_zone value of the airport zones.
AIRPORTS = "Airports"


def airport_revenue_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup month: trips and exact revenue picked up in airport zones, and their share of all."""
    per_zone = trips.where(F.col(PICKUP).isNotNull()).groupBy(
        F.year(PICKUP).cast("int").alias("year"), F.month(PICKUP).cast("int").alias("month"), "PULocationID"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(as_money("total_amount")).alias("rev"))
    labelled = join_lookup(per_zone, zones, "PULocationID", "LocationID", {"service_zone": "pu_service_zone"})
    airport = F.coalesce(F.col("pu_service_zone") == F.lit(AIRPORTS), F.lit(False))
    zero = F.lit(0).cast("decimal(28,2)")
    monthly = labelled.groupBy("year", "month").agg(
        F.sum(F.when(airport, F.col("n")).otherwise(0)).cast("bigint").alias("airport_trips"),
        F.coalesce(F.sum(F.when(airport, F.col("rev"))), zero).alias("airport_rev"),
        F.sum("n").cast("bigint").alias("total_trips"),
        F.coalesce(F.sum("rev"), zero).alias("total_rev"),
    )
    return monthly.select(
        "year", "month", "airport_trips",
        F.col("airport_rev").cast("double").alias("airport_revenue"),
        "total_trips",
        F.col("total_rev").cast("double").alias("total_revenue"),
        (F.col("airport_trips") / F.col("total_trips")).alias("airport_trip_share"),
        F.try_divide(F.col("airport_rev").cast("double"), F.col("total_rev").cast("double")).alias("airport_revenue_share"),
    )


def dropoff_borough_share_by_day_type(trips: DataFrame, zones: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Trips per drop-off borough on weekdays and on weekends of ``month``, with each borough's share."""
    weekend = iso_dow(PICKUP).isin(6, 7)
    per_zone = month_trips(trips, month).groupBy(
        F.when(weekend, F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("day_type"), "DOLocationID"
    ).agg(F.count(F.lit(1)).alias("n"))
    labelled = join_lookup(per_zone, zones, "DOLocationID", "LocationID", {"Borough": "do_borough"})
    counts = labelled.groupBy("day_type", "do_borough").agg(F.sum("n").cast("bigint").alias("trip_count"))
    day_total = F.sum("trip_count").over(Window.partitionBy("day_type"))
    return counts.select("day_type", "do_borough", "trip_count", (F.col("trip_count") / day_total).cast("double").alias("share"))


def zone_trips_per_day(trips: DataFrame, zones: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Average pickups per calendar weekday and per weekend day for every pickup zone name of ``month``.

    Trips whose pickup id is NULL, unknown or unnamed are left out. Averages
    divide by the number of calendar days of each type in the month, whether
    or not the zone had trips on them.
    """
    weekend = iso_dow(PICKUP).isin(6, 7)
    per_zone = month_trips(trips, month).groupBy("PULocationID").agg(
        F.count_if(~weekend).alias("wd"), F.count_if(weekend).alias("we")
    )
    labelled = join_lookup(per_zone, zones, "PULocationID", "LocationID", {"Zone": "pu_zone"}, how="inner")
    counts = labelled.where(F.col("pu_zone").isNotNull()).groupBy("pu_zone").agg(
        F.sum("wd").cast("bigint").alias("weekday_trips"), F.sum("we").cast("bigint").alias("weekend_trips")
    )
    days = month_days(month)
    weekend_days = sum(1 for d in days if d.weekday() >= 5)
    weekday_days = len(days) - weekend_days
    return counts.select(
        "pu_zone", "weekday_trips", "weekend_trips",
        F.lit(weekday_days).alias("weekdays"), F.lit(weekend_days).alias("weekend_days"),
        (F.col("weekday_trips") / F.lit(float(weekday_days))).alias("trips_per_weekday"),
        (F.col("weekend_trips") / F.lit(float(weekend_days))).alias("trips_per_weekend_day"),
    )
