"""Exploration insights over one month of enriched trips.

``enrich_trips`` attaches pickup and drop-off zone labels and calendar
columns to every trip. The insight queries each join only the lookup role
they need (an unused left join would otherwise stay in the plan), and
``zone_insights`` derives all five from one shared enriched frame.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions import as_money, calendar_columns, exact_sum, iso_dow, name_of_iso_dow
from taxilens.operators.lookup import with_dropoff_zone, with_pickup_zone
from taxilens.operators.ranking import top_k
from taxilens.operators.reshape import pivot_counts
from taxilens.plans.report import DEFAULT_MONTH, PICKUP, month_trips

HOUR_COLUMNS = [f"h{h:02d}" for h in range(24)]


def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with pickup/drop-off borough, zone and service zone, plus calendar columns."""
    labels = ("Borough", "Zone", "service_zone")
    out = with_pickup_zone(trips, zones, labels)
    out = with_dropoff_zone(out, zones, labels)
    return out.withColumns(calendar_columns(PICKUP))


def weekday_hour_matrix(trips: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Trips per weekday (rows) and hour (24 columns ``h00``…``h23``); empty cells NULL."""
    base = month_trips(trips, month).select(iso_dow(PICKUP).alias("iso_dow"), F.hour(PICKUP).alias("hour"))
    wide = pivot_counts(base, ["iso_dow"], "hour", list(range(24)), HOUR_COLUMNS)
    return wide.select("iso_dow", name_of_iso_dow("iso_dow").alias("day_name"), *HOUR_COLUMNS).orderBy("iso_dow")


def pickup_zone_name(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with ``pu_zone``: the matched Zone text, or NULL (NULL, unmatched or unnamed id)."""
    return with_pickup_zone(trips, zones, ("Zone",))


def top_revenue_zones(trips: DataFrame, zones: DataFrame, month: str = DEFAULT_MONTH, k: int = 10) -> DataFrame:
    """Top ``k`` pickup zone names by exact revenue; trips without a zone name compete as one NULL zone."""
    named = pickup_zone_name(month_trips(trips, month).select("PULocationID", "total_amount"), zones)
    revenue = named.groupBy("pu_zone").agg(exact_sum("total_amount").alias("total_revenue"))
    return top_k(revenue, "total_revenue", "pu_zone", k)


def daily_trips_by_dropoff_borough(trips: DataFrame, zones: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Trips per pickup date and drop-off borough (NULL borough kept), with the ISO weekday."""
    base = month_trips(trips, month).select(PICKUP, "DOLocationID")
    enriched = with_dropoff_zone(base, zones, ("Borough",))
    return enriched.groupBy(
        F.to_date(PICKUP).alias("trip_date"), iso_dow(PICKUP).alias("iso_dow"), F.col("do_borough")
    ).agg(F.count(PICKUP).alias("trip_count"))


def zone_day_type_counts(trips: DataFrame, zones: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Weekday and weekend trips for every pickup zone name (NULL zone included), zero-filled."""
    named = pickup_zone_name(month_trips(trips, month).select(PICKUP, "PULocationID"), zones)
    weekend = iso_dow(PICKUP).isin(6, 7)
    return named.groupBy("pu_zone").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(~weekend).alias("weekday_trips"),
        F.count_if(weekend).alias("weekend_trips"),
    )


def top_zones_by_day_type(trips: DataFrame, zones: DataFrame, month: str = DEFAULT_MONTH, k: int = 10) -> DataFrame:
    """Top ``k`` pickup zones by trips, split into weekday and weekend trips.

    The NULL zone competes for a place and is dropped afterwards, so fewer
    than ``k`` rows may come back.
    """
    counts = zone_day_type_counts(trips, zones, month).withColumnRenamed("total_trips", "overall_total_trips")
    top = top_k(counts, "overall_total_trips", "pu_zone", k)
    return (
        top.where(F.col("pu_zone").isNotNull())
        .select("pu_zone", "overall_total_trips", "weekday_trips", "weekend_trips")
        .orderBy(F.col("overall_total_trips").desc(), F.col("pu_zone").asc())
    )


def week_start_dates(trips: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """The Mondays of ``month`` with at least one pickup, ascending."""
    days = month_trips(trips, month).select(F.to_date(PICKUP).alias("trip_date")).where(iso_dow("trip_date") == 1)
    return days.distinct().orderBy("trip_date")


INSIGHT_COLUMNS = ["insight", "trip_date", "iso_dow", "day_name", "hour", "zone", "borough", "metric", "value"]


def zone_insights(trips: DataFrame, zones: DataFrame, month: str | tuple[date, date] = DEFAULT_MONTH) -> DataFrame:
    """The five exploration insights for ``month`` (or a first and last day) from one shared enriched frame, as one long table.

    ``insight`` names the result: ``weekday_hour_matrix`` (one row per
    weekday and hour with trips), ``top_revenue_zones``,
    ``daily_trips_by_dropoff_borough``, ``top_zones_by_day_type`` (metrics
    ``overall_total_trips``, ``weekday_trips``, ``weekend_trips``) and
    ``week_start_dates``. ``metric`` names the measure held in ``value``.
    """
    base = month_trips(trips, month).select(PICKUP, "PULocationID", "DOLocationID", "total_amount")
    labelled = with_dropoff_zone(with_pickup_zone(base, zones, ("Zone",)), zones, ("Borough",))
    # One shared, persisted cube per (date, hour, pickup zone name, drop-off
    # borough): bounded by days × hours × names × boroughs, and every insight
    # below is a roll-up of it, so the month is scanned once.
    cube = labelled.groupBy(
        F.to_date(PICKUP).alias("trip_date"), F.hour(PICKUP).cast("int").alias("hour"), "pu_zone", "do_borough"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(as_money("total_amount")).alias("rev"))
    enriched = cube.withColumn("iso_dow", iso_dow("trip_date")).persist(StorageLevel.MEMORY_AND_DISK)

    def shape(df: DataFrame, insight: str, metric: str, value: str, **cols: str) -> DataFrame:
        typed = {"trip_date": "date", "iso_dow": "int", "day_name": "string", "hour": "int", "zone": "string", "borough": "string"}
        return df.select(
            F.lit(insight).alias("insight"),
            *[(F.col(cols[c]) if c in cols else F.lit(None)).cast(t).alias(c) for c, t in typed.items()],
            F.lit(metric).alias("metric"),
            F.col(value).cast("double").alias("value"),
        )

    trips_sum = F.sum("n")
    matrix = enriched.groupBy("iso_dow", "hour").agg(trips_sum.alias("trips")).withColumn("day_name", name_of_iso_dow("iso_dow"))
    revenue = top_k(enriched.groupBy("pu_zone").agg(F.sum("rev").cast("double").alias("total_revenue")), "total_revenue", "pu_zone")
    by_borough = enriched.groupBy("trip_date", "iso_dow", "do_borough").agg(trips_sum.alias("trips"))
    weekend = F.col("iso_dow").isin(6, 7)
    split = enriched.groupBy("pu_zone").agg(
        trips_sum.alias("overall_total_trips"),
        F.sum(F.when(~weekend, F.col("n")).otherwise(0)).alias("weekday_trips"),
        F.sum(F.when(weekend, F.col("n")).otherwise(0)).alias("weekend_trips"),
    )
    split = top_k(split, "overall_total_trips", "pu_zone").where(F.col("pu_zone").isNotNull())
    split_long = split.select(
        "pu_zone", F.explode(F.map_from_arrays(
            F.array(*[F.lit(m) for m in ("overall_total_trips", "weekday_trips", "weekend_trips")]),
            F.array(F.col("overall_total_trips"), F.col("weekday_trips"), F.col("weekend_trips")),
        )).alias("metric", "trips")
    )
    mondays = enriched.where(F.col("iso_dow") == 1).select("trip_date").distinct().withColumn("one", F.lit(1))

    parts = [
        shape(matrix, "weekday_hour_matrix", "trip_count", "trips", iso_dow="iso_dow", day_name="day_name", hour="hour"),
        shape(revenue, "top_revenue_zones", "total_revenue", "total_revenue", zone="pu_zone"),
        shape(by_borough, "daily_trips_by_dropoff_borough", "trip_count", "trips", trip_date="trip_date", iso_dow="iso_dow", borough="do_borough"),
        split_long.select(
            F.lit("top_zones_by_day_type").alias("insight"),
            *[F.lit(None).cast(t).alias(c) for c, t in (("trip_date", "date"), ("iso_dow", "int"), ("day_name", "string"), ("hour", "int"))],
            F.col("pu_zone").alias("zone"), F.lit(None).cast("string").alias("borough"),
            F.col("metric"), F.col("trips").cast("double").alias("value"),
        ),
        shape(mondays, "week_start_dates", "week_start", "one", trip_date="trip_date"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_range_insights(trips: DataFrame, zones: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """The five exploration insights over a range of days, both included, as one long table.

    A zone's weekday and weekend trips are two rows, told apart by ``day_type``.
    Week starts have no ``value``.
    """
    found = zone_insights(trips, zones, (first_day, last_day)).where(F.col("metric") != "overall_total_trips")
    kind = F.when(F.col("metric") == "weekday_trips", "Weekday").when(F.col("metric") == "weekend_trips", "Weekend")
    value = F.when(F.col("metric") != "week_start", F.col("value"))
    return found.select("insight", "trip_date", "iso_dow", "hour", F.col("zone").alias("pu_zone"), F.col("borough").alias("do_borough"), kind.alias("day_type"), value.alias("value"))
