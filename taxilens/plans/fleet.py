"""How many cars are out, and where they gather, hour by hour through a month.

Both answers count distinct trip records, so a record that was repeated or sent again
is one trip. Trips are reduced to changes (a car starts or ends a ride, leaves or
reaches a zone), which are summed per instant or per zone and hour before anything is
ordered; what is ordered grows with the clock, not with the trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions import in_month
from taxilens.functions.calendar import between_instants, hour_start, month_bounds, ntz_literal, wall_micros
from taxilens.plans.quality import dedupe_trips
from taxilens.plans.report import DEFAULT_MONTH, PICKUP

DROPOFF = "tpep_dropoff_datetime"
HOUR = 3_600_000_000


def fleet_in_use(trips: DataFrame, month: str = DEFAULT_MONTH, max_minutes: int = 1440) -> DataFrame:
    """Per clock hour of ``month``: the most trips underway at one instant, and their average over the hour.

    A trip is underway from its pickup up to, but not including, its drop-off. Trips
    that take no time or more than ``max_minutes`` are left out; of trips that reach
    over a bound of the month, the part inside counts.
    """
    start, end = month_bounds(month)
    first = int((start - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    hours = int((end - start).total_seconds()) // 3600
    near = between_instants(PICKUP, start - dt.timedelta(minutes=max_minutes), end) & (F.col(DROPOFF) > ntz_literal(start))
    lasting = wall_micros(DROPOFF) - wall_micros(PICKUP)
    rides = dedupe_trips(trips.where(near & (lasting > 0) & (lasting <= max_minutes * 60_000_000)))

    def change(at, by):
        return F.struct((at - first).alias("at"), F.lit(by).cast("long").alias("by"))

    starts_and_ends = F.array(change(F.greatest(wall_micros(PICKUP), F.lit(first)), 1), change(wall_micros(DROPOFF), -1))
    changes = rides.select(F.inline(starts_and_ends)).where(F.col("at") < hours * HOUR)
    every_hour = trips.sparkSession.range(hours).select((F.col("id") * HOUR).alias("at"), F.lit(0).cast("long").alias("by"))
    instants = changes.union(every_hour).groupBy("at").agg(F.sum("by").alias("by")).withColumn("hour", F.floor(F.col("at") / HOUR).cast("int"))
    so_far = F.sum("by").over(Window.partitionBy("hour").orderBy("at"))
    per_hour = instants.withColumn("underway", so_far).groupBy("hour").agg(
        F.max("underway").alias("most"), F.sum("by").alias("by"), F.sum(F.col("by") * (HOUR - F.col("at") % HOUR)).alias("micros")
    )
    # One row per hour of the month is left, so one task can carry the count from hour to hour.
    carried = F.coalesce(F.sum("by").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return per_hour.withColumn("carried", carried).select(
        (ntz_literal(start) + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start"),
        (F.col("carried") + F.col("most")).alias("peak_trips"),
        ((F.col("carried") * HOUR + F.col("micros")) / HOUR).alias("avg_trips"),
    )


def zone_car_balance(trips: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Per zone id and clock hour of ``month``: cars arriving and leaving, and arrivals minus departures since the month began.

    A balance below 0 means that cars came in empty. The two ends of a trip count each
    by itself, where its zone id is known and its time lies in the month.
    """
    records = dedupe_trips(trips.where(in_month(PICKUP, month) | in_month(DROPOFF, month)))

    def move(zone, at, arrivals, departures):
        return F.struct(F.col(zone).alias("location_id"), F.col(at).alias("at"), F.lit(arrivals).alias("arrivals"), F.lit(departures).alias("departures"))

    moves = records.select(F.inline(F.array(move("PULocationID", PICKUP, 0, 1), move("DOLocationID", DROPOFF, 1, 0))))
    hourly = moves.where(F.col("location_id").isNotNull() & in_month("at", month)).groupBy("location_id", hour_start("at").alias("hour_start")).agg(
        F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")
    )
    since_start = Window.partitionBy("location_id").orderBy("hour_start")
    return hourly.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(since_start))
