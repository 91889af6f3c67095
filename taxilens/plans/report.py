"""The monthly report: five results over one month of trips.

Each result is a small aggregate of the month's trips. The month filter
compares the raw pickup timestamp, so it reaches the Parquet scan (and, on
the published table, prunes to one ``year``/``month`` partition).
``monthly_report`` stacks all five into one long table so a single action
materialises the whole report.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions import as_money, exact_mean, exact_sum, in_date_range, in_month
from taxilens.operators.lookup import with_pickup_zone
from taxilens.operators.ranking import top_k

DEFAULT_MONTH = "2024-01"
PICKUP = "tpep_pickup_datetime"


def month_trips(trips: DataFrame, month: str | tuple[date, date] = DEFAULT_MONTH) -> DataFrame:
    """Trips whose pickup lies in ``month``, or from a first to a last day, both included."""
    return trips.where(in_month(PICKUP, month) if isinstance(month, str) else in_date_range(PICKUP, *month))


def daily_trips(trips: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Trip records per pickup date of ``month``, by date."""
    return (
        month_trips(trips, month)
        .groupBy(F.to_date(PICKUP).alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("trip_date")
    )


def busiest_pickup_zones(trips: DataFrame, zones: DataFrame, month: str = DEFAULT_MONTH, k: int = 10) -> DataFrame:
    """Top ``k`` pickup zone names by trips; trips whose id is not in the lookup are left out."""
    matched = with_pickup_zone(month_trips(trips, month).select("PULocationID"), zones, ("Zone",), how="inner")
    counts = matched.groupBy("pu_zone").agg(F.count(F.lit(1)).alias("trip_count"))
    return top_k(counts, "trip_count", "pu_zone", k)


def daily_revenue(trips: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Exact sum of ``total_amount`` per pickup date of ``month``, by date."""
    return (
        month_trips(trips, month)
        .groupBy(F.to_date(PICKUP).alias("trip_date"))
        .agg(exact_sum("total_amount").alias("total_revenue"))
        .orderBy("trip_date")
    )


def avg_fare_by_payment(trips: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Mean metered fare per payment type code (codes are not decoded)."""
    return month_trips(trips, month).groupBy("payment_type").agg(exact_mean("fare_amount").alias("avg_fare"))


def hourly_trips(trips: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Trips per wall-clock pickup hour over the whole month, by hour."""
    return (
        month_trips(trips, month)
        .groupBy(F.hour(PICKUP).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("hour")
    )


REPORT_COLUMNS = ["report", "trip_date", "hour", "pu_zone", "payment_type", "value"]


def _long(df: DataFrame, report: str, measure: str) -> DataFrame:
    present = set(df.columns)
    typed = {"trip_date": "date", "hour": "int", "pu_zone": "string", "payment_type": "int"}
    return df.select(
        F.lit(report).alias("report"),
        *[(F.col(c) if c in present else F.lit(None)).cast(t).alias(c) for c, t in typed.items()],
        F.col(measure).cast("double").alias("value"),
    )


def trip_cube(trips: DataFrame) -> DataFrame:
    """One pass over ``trips``: counts and exact sums per (date, hour, payment type, pickup zone id).

    Every report result is a roll-up of this table, whose size is bounded by
    days × hours × payment codes × zones, whatever the number of trips.
    """
    return trips.groupBy(
        F.to_date(PICKUP).alias("trip_date"),
        F.hour(PICKUP).cast("int").alias("hour"),
        "payment_type",
        "PULocationID",
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(as_money("total_amount")).alias("rev"),
        F.sum(as_money("fare_amount")).alias("fare"),
        F.count("fare_amount").alias("nf"),
    )


def monthly_report(trips: DataFrame, zones: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """All five report results as one long table: ``report`` names the result, ``value`` its measure.

    The five results roll up one shared month cube. The cube is persisted
    (it is small: bounded by days × hours × payment codes × zones), so the
    trips are scanned and shuffled once for all five results.
    """
    return cube_report(trip_cube(month_trips(trips, month)).persist(StorageLevel.MEMORY_AND_DISK), zones)


def cube_report(cube: DataFrame, zones: DataFrame) -> DataFrame:
    """The long report table over all days of ``cube``, which has the columns of :func:`trip_cube`."""
    n = F.sum("n").cast("bigint")
    daily = cube.groupBy("trip_date").agg(n.alias("trip_count"))
    matched = with_pickup_zone(cube, zones, ("Zone",), how="inner")
    busiest = top_k(matched.groupBy("pu_zone").agg(n.alias("trip_count")), "trip_count", "pu_zone")
    revenue = cube.groupBy("trip_date").agg(F.sum("rev").cast("double").alias("total_revenue"))
    fares = cube.groupBy("payment_type").agg(F.try_divide(F.sum("fare").cast("double"), F.sum("nf")).alias("avg_fare"))
    hourly = cube.groupBy("hour").agg(n.alias("trip_count"))
    parts = [
        _long(daily, "daily_trips", "trip_count"),
        _long(busiest, "busiest_pickup_zones", "trip_count"),
        _long(revenue, "daily_revenue", "total_revenue"),
        _long(fares, "avg_fare_by_payment", "avg_fare"),
        _long(hourly, "hourly_trips", "trip_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
