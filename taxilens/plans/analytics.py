"""Monthly, zone and route analytics over the trip table.

Pattern used throughout: aggregate trips by zone *ids* first (a partial +
final hash aggregate, so a hot pickup zone costs one row per task in the
shuffle), then attach zone labels to the small aggregate with a checked
broadcast join, then re-aggregate by label if needed. Money stays an exact
``DECIMAL`` through every level and becomes ``double`` only at the end.
Windows run only over aggregated rows, whose number is bounded by the key
space (months × zones × …), never by the number of trips.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.functions import as_money, exact_mean, exact_sum, iso_dow, month_bounds, month_days
from taxilens.functions.calendar import wall_micros
from taxilens.operators.lookup import with_pickup_zone, join_lookup
from taxilens.operators.ranking import top_k_per_group
from taxilens.plans.report import DEFAULT_MONTH, PICKUP, month_trips



def _year() -> Column:
    return F.year(PICKUP).cast("int").alias("year")


def _month() -> Column:
    return F.month(PICKUP).cast("int").alias("month")


def _with_pickup(trips: DataFrame) -> DataFrame:
    return trips.where(F.col(PICKUP).isNotNull())


def _money_sum(c: str) -> Column:
    """Exact decimal sum kept as decimal for re-aggregation."""
    return F.sum(as_money(c))



# --- routes and flows ---------------------------------------------------------

def top_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest (pickup id, drop-off id) routes of every pickup month, ranked 1..k."""
    routes = _with_pickup(trips).groupBy(
        _year(), _month(),
        F.col("PULocationID").alias("pu_location_id"), F.col("DOLocationID").alias("do_location_id"),
    ).agg(F.count(F.lit(1)).alias("trip_count"))
    order = [F.col("trip_count").desc(), F.col("pu_location_id").asc_nulls_last(), F.col("do_location_id").asc_nulls_last()]
    ranked = top_k_per_group(routes, ["year", "month"], order, k)
    return ranked.select("year", "month", "rank", "pu_location_id", "do_location_id", "trip_count")


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and exact revenue per pickup month, pickup borough and drop-off borough."""
    routes = _with_pickup(trips).groupBy(_year(), _month(), "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("n"), _money_sum("total_amount").alias("rev")
    )
    labelled = join_lookup(routes, zones, "PULocationID", "LocationID", {"Borough": "pu_borough"})
    labelled = join_lookup(labelled, zones, "DOLocationID", "LocationID", {"Borough": "do_borough"})
    return labelled.groupBy("year", "month", "pu_borough", "do_borough").agg(
        F.sum("n").cast("bigint").alias("trip_count"), F.sum("rev").cast("double").alias("total_revenue")
    )


def hourly_trips_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup month, pickup borough and wall-clock hour."""
    per_zone = _with_pickup(trips).groupBy(
        _year(), _month(), "PULocationID", F.hour(PICKUP).cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    labelled = join_lookup(per_zone, zones, "PULocationID", "LocationID", {"Borough": "pu_borough"})
    return labelled.groupBy("year", "month", "pu_borough", "hour").agg(F.sum("n").cast("bigint").alias("trip_count"))


# --- zones ------------------------------------------------------------------------

def zone_monthly_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup month and pickup zone id: trips, exact revenue, mean fare and distance, with labels."""
    per_zone = _with_pickup(trips).groupBy(_year(), _month(), F.col("PULocationID")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_mean("trip_distance").alias("avg_distance"),
    )
    labelled = join_lookup(per_zone, zones, "PULocationID", "LocationID", {"Borough": "pu_borough", "Zone": "pu_zone"})
    return labelled.select(
        "year", "month", F.col("PULocationID").alias("pu_location_id"), "pu_borough", "pu_zone",
        "trip_count", "total_revenue", "avg_fare", "avg_distance",
    )


def zone_month_over_month(trips: DataFrame) -> DataFrame:
    """Per pickup zone id and month: trips against the same zone's previous calendar month."""
    counts = trips.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull()).groupBy(
        F.col("PULocationID").alias("pu_location_id"), _year(), _month()
    ).agg(F.count(F.lit(1)).alias("trip_count"))
    counts = counts.withColumn("idx", F.col("year") * 12 + F.col("month") - 1)
    prev = counts.select(
        F.col("pu_location_id").alias("p_zone"), (F.col("idx") + 1).alias("p_idx"), F.col("trip_count").alias("p_count")
    )
    joined = counts.join(prev, (counts.pu_location_id == prev.p_zone) & (counts.idx == prev.p_idx), "left")
    prev_count = F.coalesce(F.col("p_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "pu_location_id", "year", "month", "trip_count",
        prev_count.alias("prev_trip_count"),
        (F.col("trip_count") - prev_count).cast("bigint").alias("change"),
        F.when(prev_count > 0, (F.col("trip_count") - prev_count) / prev_count).cast("double").alias("growth"),
    )


def zone_revenue_rank(trips: DataFrame) -> DataFrame:
    """Rank every pickup zone id by exact revenue within each pickup month (ties share, NULL last)."""
    per_zone = _with_pickup(trips).groupBy(
        _year(), _month(), F.col("PULocationID").alias("pu_location_id")
    ).agg(_money_sum("total_amount").alias("rev"))
    w = Window.partitionBy("year", "month").orderBy(F.col("rev").desc_nulls_last())
    return per_zone.select(
        "year", "month", "pu_location_id",
        F.col("rev").cast("double").alias("total_revenue"),
        F.rank().over(w).cast("int").alias("revenue_rank"),
    )


def payment_mix_by_zone(trips: DataFrame) -> DataFrame:
    """For every pickup zone id, trips and share of trips per payment type code."""
    counts = trips.groupBy(F.col("PULocationID").alias("pu_location_id"), "payment_type").agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    zone_total = F.sum("trip_count").over(Window.partitionBy("pu_location_id"))
    return counts.select("pu_location_id", "payment_type", "trip_count", (F.col("trip_count") / zone_total).cast("double").alias("share"))


def fare_per_mile_by_zone(trips: DataFrame) -> DataFrame:
    """Per pickup zone id: exact fare and distance totals over trips with positive distance and fare."""
    kept = trips.where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
    per_zone = kept.groupBy(F.col("PULocationID").alias("pu_location_id")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("fare_amount").alias("total_fare"),
        exact_sum("trip_distance").alias("total_distance"),
    )
    return per_zone.withColumn("fare_per_mile", (F.col("total_fare") / F.col("total_distance")).cast("double"))


def peak_hour_by_zone(trips: DataFrame) -> DataFrame:
    """For each pickup zone id, the pickup hour with most trips (smallest hour on ties) and its share."""
    per_hour = trips.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull()).groupBy(
        F.col("PULocationID").alias("pu_location_id"), F.hour(PICKUP).alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    # Largest count wins; on equal counts the larger negated hour, i.e. the smaller hour.
    per_zone = per_hour.groupBy("pu_location_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour"))).alias("peak"),
        F.sum("n").cast("bigint").alias("zone_trips"),
    )
    return per_zone.select(
        "pu_location_id",
        (-F.col("peak.neg_hour")).cast("int").alias("peak_hour"),
        F.col("peak.n").cast("bigint").alias("peak_trips"),
        "zone_trips",
        (F.col("peak.n") / F.col("zone_trips")).cast("double").alias("peak_share"),
    )


def same_zone_trips(trips: DataFrame) -> DataFrame:
    """Per pickup zone id: trips ending in the same zone, their share and mean distance."""
    same = F.col("DOLocationID") == F.col("PULocationID")
    same_dist = F.when(same, as_money("trip_distance"))
    per_zone = trips.where(F.col("PULocationID").isNotNull()).groupBy(F.col("PULocationID").alias("pu_location_id")).agg(
        F.count(F.lit(1)).alias("zone_trips"),
        F.count_if(same).alias("same_zone_trips"),
        (F.sum(same_dist).cast("double") / F.count(same_dist)).alias("avg_same_zone_distance"),
    )
    return per_zone.select(
        "pu_location_id", "zone_trips", "same_zone_trips",
        (F.col("same_zone_trips") / F.col("zone_trips")).cast("double").alias("same_zone_share"),
        "avg_same_zone_distance",
    )


# --- months, days and hours --------------------------------------------------------

def monthly_kpis(trips: DataFrame) -> DataFrame:
    """Headline figures per pickup month.

    One shuffle of a (month, date, zone) pre-aggregate feeds every figure,
    including both distinct counts, instead of expanding each trip row for
    each distinct aggregate.
    """
    fine = _with_pickup(trips).groupBy(
        _year(), _month(), F.to_date(PICKUP).alias("d"), F.col("PULocationID").alias("z")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("VendorID").alias("nv"),
        _money_sum("total_amount").alias("rev"),
        _money_sum("fare_amount").alias("fare"),
        F.count("fare_amount").alias("nf"),
        _money_sum("trip_distance").alias("dist"),
        F.count("trip_distance").alias("nd"),
    )
    return fine.groupBy("year", "month").agg(
        F.sum("n").cast("bigint").alias("trip_count"),
        F.sum("nv").cast("bigint").alias("vendor_trip_count"),
        F.sum("rev").cast("double").alias("total_revenue"),
        (F.sum("fare").cast("double") / F.sum("nf")).alias("avg_fare"),
        (F.sum("dist").cast("double") / F.sum("nd")).alias("avg_distance"),
        F.count_distinct("z").alias("pickup_zones"),
        F.count_distinct("d").alias("active_days"),
    )


def daily_revenue_running_total(trips: DataFrame) -> DataFrame:
    """Daily exact revenue (0 when none) with its month-to-date running total, for every pickup date."""
    daily = _with_pickup(trips).groupBy(F.to_date(PICKUP).alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.coalesce(_money_sum("total_amount"), F.lit(0).cast("decimal(18,2)")).alias("rev"),
    )
    w = (
        Window.partitionBy(F.year("trip_date"), F.month("trip_date"))
        .orderBy("trip_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "trip_date", "trip_count",
        F.col("rev").cast("double").alias("daily_revenue"),
        F.sum("rev").over(w).cast("double").alias("month_to_date_revenue"),
    )


# Trip distance bands in miles: label, lower bound (exclusive), upper bound (inclusive).
DISTANCE_BANDS = [
    ("0-1", 0, 1),
    ("1-2", 1, 2),
    ("2-5", 2, 5),
    ("5-10", 5, 10),
    ("10-20", 10, 20),
    ("20-50", 20, 50),
]


def distance_band(distance: Column | str) -> Column:
    """Band label of a trip distance; NULL distance gives NULL."""
    d = F.col(distance) if isinstance(distance, str) else distance
    expr = F.when(d < 0, F.lit("negative")).when(d == 0, F.lit("zero"))
    for label, low, high in DISTANCE_BANDS:
        expr = expr.when((d > low) & (d <= high), F.lit(label))
    return expr.when(d > 50, F.lit("50+"))


def distance_bands(trips: DataFrame) -> DataFrame:
    """Trips, mean fare and exact revenue per pickup month and distance band."""
    return _with_pickup(trips).groupBy(_year(), _month(), distance_band("trip_distance").alias("band")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_sum("total_amount").alias("total_revenue"),
    )


def vendor_monthly_share(trips: DataFrame) -> DataFrame:
    """Per pickup month and vendor code: trips, exact revenue and share of the month's trips."""
    per_vendor = _with_pickup(trips).groupBy(_year(), _month(), F.col("VendorID").alias("vendor_id")).agg(
        F.count(F.lit(1)).alias("trip_count"), exact_sum("total_amount").alias("total_revenue")
    )
    month_total = F.sum("trip_count").over(Window.partitionBy("year", "month"))
    return per_vendor.withColumn("trip_share", (F.col("trip_count") / month_total).cast("double"))


def _day_type_calendar(month: str) -> dict[str, int]:
    days = month_days(month)
    weekend = sum(1 for d in days if d.weekday() >= 5)
    return {"Weekday": len(days) - weekend, "Weekend": weekend}


def day_type_hourly_profile(spark: SparkSession, trips: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Average trips per calendar day at each hour, for weekdays and weekends of ``month`` (48 rows)."""
    weekend = iso_dow(PICKUP).isin(6, 7)
    counts = month_trips(trips, month).groupBy(
        F.when(weekend, F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("dt"), F.hour(PICKUP).alias("h")
    ).agg(F.count(F.lit(1)).alias("n"))
    days = _day_type_calendar(month)
    grid = spark.range(48).select(
        F.when(F.col("id") < 24, F.lit("Weekday")).otherwise(F.lit("Weekend")).alias("day_type"),
        (F.col("id") % 24).cast("int").alias("hour"),
    ).withColumn(
        "calendar_days", F.when(F.col("day_type") == "Weekday", F.lit(days["Weekday"])).otherwise(F.lit(days["Weekend"])).cast("int")
    )
    joined = grid.join(F.broadcast(counts), (grid.day_type == counts.dt) & (grid.hour == counts.h), "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select(
        "day_type", "hour", n.alias("trip_count"), "calendar_days",
        F.try_divide(n.cast("double"), F.col("calendar_days")).alias("avg_trips_per_day"),
    )


def trip_duration_by_hour(trips: DataFrame, max_minutes: float = 1440.0) -> DataFrame:
    """Mean, count and maximum trip duration (minutes) per pickup hour over plausible durations."""
    us = wall_micros("tpep_dropoff_datetime") - wall_micros(PICKUP)
    both = trips.where(F.col(PICKUP).isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()).select(
        F.hour(PICKUP).cast("int").alias("hour"), us.alias("us")
    )
    kept = (F.col("us") >= 0) & (F.col("us") <= int(max_minutes * 60_000_000))
    kept_us = F.when(kept, F.col("us"))
    per_hour = both.groupBy("hour").agg(
        F.count(kept_us).alias("trip_count"),
        (F.sum(kept_us).cast("double") / F.count(kept_us) / 60_000_000.0).alias("avg_minutes"),
        (F.max(kept_us) / 60_000_000.0).cast("double").alias("max_minutes"),
        F.count_if(~kept).alias("excluded_rows"),
    )
    return per_hour.where(F.col("trip_count") > 0)


def daily_trips_filled(trips: DataFrame, zones: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Trips and exact revenue per pickup zone name and day of ``month``; every day present, missing days 0.

    Each zone's days are generated by exploding the month's date sequence
    (31 rows per zone at most) and left-joined to the zone-day aggregate.
    """
    named = with_pickup_zone(month_trips(trips, month).select(PICKUP, "PULocationID", "total_amount"), zones, ("Zone",))
    named = named.where(F.col("pu_zone").isNotNull())
    per_day = named.groupBy(F.col("pu_zone").alias("z"), F.to_date(PICKUP).alias("d")).agg(
        F.count(F.lit(1)).alias("n"), _money_sum("total_amount").alias("rev")
    )
    start, end = month_bounds(month)
    last = (end - _dt.timedelta(days=1)).date()
    grid = per_day.select("z").distinct().select(
        F.col("z").alias("pu_zone"),
        F.explode(F.sequence(F.lit(start.date()), F.lit(last))).alias("trip_date"),
    )
    joined = grid.join(per_day, (grid.pu_zone == per_day.z) & (grid.trip_date == per_day.d), "left")
    return joined.select(
        "pu_zone", "trip_date",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("trip_count"),
        F.coalesce(F.col("rev"), F.lit(0).cast("decimal(18,2)")).cast("double").alias("total_revenue"),
    )


def borough_payment_cube(trips: DataFrame, zones: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Trips and revenue by pickup borough × payment type with borough, payment and grand subtotals.

    The cube runs over a (zone id, payment type) pre-aggregate, so its
    four-fold row expansion touches a few thousand rows, not every trip.
    """
    per_zone = month_trips(trips, month).groupBy("PULocationID", "payment_type").agg(
        F.count(F.lit(1)).alias("n"), _money_sum("total_amount").alias("rev")
    )
    labelled = join_lookup(per_zone, zones, "PULocationID", "LocationID", {"Borough": "pu_borough"})
    cube = labelled.cube("pu_borough", "payment_type").agg(
        F.grouping_id().alias("gid"), F.sum("n").cast("bigint").alias("trip_count"), F.sum("rev").cast("double").alias("total_revenue")
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("cell"))
        .when(F.col("gid") == 1, F.lit("borough"))
        .when(F.col("gid") == 2, F.lit("payment"))
        .otherwise(F.lit("total"))
    )
    return cube.select(level.alias("level"), "pu_borough", "payment_type", "trip_count", "total_revenue")


def tip_share_by_payment(trips: DataFrame) -> DataFrame:
    """Tips as a share of metered fares per pickup month and payment type.

    Both sums leave out trips whose tip is unknown; the share is that of the
    sums, and NULL where there are no fares to divide by.
    """
    known_fare = F.when(F.col("tip_amount").isNotNull(), F.col("fare_amount"))
    groups = trips.groupBy(F.year(PICKUP).alias("year"), F.month(PICKUP).alias("month"), "payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("tip_amount").alias("total_tips"),
        exact_sum(known_fare).alias("total_fares"),
    )
    return groups.withColumn("tip_share", F.try_divide("total_tips", "total_fares"))


def zone_pair_travel_time(trips: DataFrame, max_minutes: int = 1440) -> DataFrame:
    """Exact median trip minutes per pickup zone, drop-off zone and pickup hour, over plausible durations."""
    micros = wall_micros("tpep_dropoff_datetime") - wall_micros(PICKUP)
    timed = trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()).select(
        F.col("PULocationID").alias("pu_location_id"), F.col("DOLocationID").alias("do_location_id"), F.hour(PICKUP).alias("hour"), micros.alias("us")
    )
    return timed.where(F.col("us").between(0, max_minutes * 60_000_000)).groupBy("pu_location_id", "do_location_id", "hour").agg(
        F.count(F.lit(1)).alias("trip_count"), (F.median("us") / 60_000_000.0).alias("median_minutes")
    )
