"""Free cars for bookings: when one last came free, and which bookings the fleet can serve.

A car comes free where and when a trip ends. Bookings and cars meet in stretches of one
zone and some time, so a busy zone is spread over many tasks. What a stretch needs to know
of earlier ones is one row per stretch, whose number grows with the clock and not with the trips.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from taxilens.functions.calendar import wall_micros
from taxilens.plans.quality import dedupe_trips
from taxilens.workspace import materialize

DROPOFF = "tpep_dropoff_datetime"
#: Zone ids that stand for unknown places, where no car can be sent from.
UNKNOWN_ZONES = (264, 265)
MINUTE = 60_000_000


def can_meet(zone: str, at: str) -> Column:
    """Whether a car or booking has a time and a known zone."""
    return F.coalesce(~F.col(zone).isin(*UNKNOWN_ZONES) & F.col(at).isNotNull(), F.lit(False))


def nearest_free_car(rides: DataFrame, trips: DataFrame, stretch_minutes: int = 10) -> DataFrame:
    """For every booking the last drop-off in its zone, up to the very instant of the booking, and the minutes since.

    An as-of join: inside a stretch, drop-offs and bookings are put in one order and the
    latest drop-off so far is kept; before the first of a stretch, the latest of earlier
    stretches counts. Bookings without time, known zone or earlier drop-off have NULLs.
    """
    length = stretch_minutes * MINUTE

    def events(df, zone, at, ride, free):
        placed = df.where(can_meet(zone, at)).select(F.col(zone).alias("zone"), F.col(at).alias("at"), ride.alias("ride_id"), free.alias("free_at"))
        return placed.withColumn("stretch", F.floor(wall_micros("at") / length))

    nothing = F.lit(None).cast("timestamp_ntz")
    # Drop-offs at one instant are one event, however many there are.
    dropoffs = trips.select("DOLocationID", DROPOFF).distinct()
    both = events(dropoffs, "DOLocationID", DROPOFF, F.lit(None).cast("long"), F.col(DROPOFF)).union(events(rides, "pickup_zone_id", "booked_at", F.col("ride_id"), nothing))
    # NULL ride ids may belong to bookings, so a drop-off is told by its time; it comes first at its instant.
    so_far = Window.partitionBy("zone", "stretch").orderBy("at", F.col("free_at").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("last", F.max("free_at").over(so_far)).where(F.col("free_at").isNull())
    earlier = Window.partitionBy("zone").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = both.groupBy("zone", "stretch").agg(F.max("free_at").alias("latest")).select("zone", "stretch", F.max("latest").over(earlier).alias("before"))
    met = inside.join(before, ["zone", "stretch"]).select("ride_id", F.coalesce("last", "before").alias("last_free_at"), "at")
    others = rides.where(~can_meet("pickup_zone_id", "booked_at")).select("ride_id", nothing.alias("last_free_at"), F.col("booked_at").alias("at"))
    return met.union(others).select("ride_id", "last_free_at", ((wall_micros("at") - wall_micros("last_free_at")) / MINUTE).alias("minutes_since"))


def free_cars(bookings: DataFrame, cars: DataFrame, patience_minutes: int = 15, stretch_minutes: int = 60) -> DataFrame:
    """For every booking, how many cars came free in its zone up to ``patience_minutes`` before it, both ends included.

    ``bookings`` has ``ride_id``, ``pickup_zone_id`` and ``booked_at``, none of the last two NULL;
    ``cars`` counts ``cars`` per ``zone`` and instant ``at``, in one row or several. A car that
    stays in reach into the next stretch is counted there too.
    """
    length, reach = stretch_minutes * MINUTE, patience_minutes * MINUTE
    timed = cars.groupBy("zone", "at").agg(F.sum("cars").alias("cars")).select("zone", wall_micros("at").alias("micros"), "cars")
    first, last = F.floor(F.col("micros") / length), F.floor((F.col("micros") + reach) / length)
    come = timed.select("zone", F.explode(F.sequence(first, last)).alias("stretch"), "micros", "cars", F.lit(None).cast("struct<ride_id bigint, booked_at timestamp_ntz>").alias("booking"))
    asked = bookings.select(F.col("pickup_zone_id").alias("zone"), wall_micros("booked_at").alias("micros"), F.struct("ride_id", "booked_at").alias("booking"))
    asked = asked.select("zone", F.floor(F.col("micros") / length).alias("stretch"), "micros", F.lit(0).cast("bigint").alias("cars"), "booking")
    within = Window.partitionBy("zone", "stretch").orderBy("micros").rangeBetween(-reach, 0)
    counted = come.union(asked).withColumn("free_cars", F.sum("cars").over(within)).where(F.col("booking").isNotNull())
    return counted.select("booking.ride_id", F.col("zone").alias("pickup_zone_id"), "booking.booked_at", "free_cars")


# Bookings of a zone take cars in order, each the first to come free of those still there. So
# the cars taken have rising numbers, and all that a booking needs to know of the past is the
# number of the next car. With `gone` cars too old for a booking and `come` cars free by then,
# it turns next into min(max(next, gone) + 1, come). A chain of such steps is again of the form
# min(max(next + n, low), high), so every stretch of bookings comes down to three numbers.


def _stretches(table: pa.Table, patience: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """The stretches of a table sorted by zone, stretch, bookings before cars, and time.

    For each: its first row, its number of bookings, the times of all cars in reach, and per booking
    how many cars are too old and how many have come.
    """
    zone, stretch, is_car, at = (table[name].to_numpy() for name in ("zone", "stretch", "is_car", "at"))
    cuts = np.flatnonzero((zone[1:] != zone[:-1]) | (stretch[1:] != stretch[:-1])) + 1
    for first, last in pairwise([0, *cuts.tolist(), len(at)]):
        bookings = int(np.searchsorted(is_car[first:last], True))
        wanted, cars = at[first : first + bookings], at[first + bookings : last]
        yield first, bookings, cars, np.searchsorted(cars, wanted - patience, "left"), np.searchsorted(cars, wanted, "right")


def served_bookings(rides: DataFrame, trips: DataFrame, patience_minutes: int = 15, stretch_minutes: int = 10080, task_rows: int = 200_000) -> DataFrame:
    """When the car of every booking came free: in its zone, at most ``patience_minutes`` before, and for no other booking.

    Bookings are served in order of time, then id; each takes the car that has waited
    longest. No other choice serves more bookings. Records that were delivered more than once are
    one car. A stretch of bookings is worked on by itself, first to see what it does to the
    row of waiting cars and then, once the stretches before it are known, to deal cars out.
    A task takes as many stretches as make about ``task_rows`` cars and bookings.
    """
    patience, length = patience_minutes * MINUTE, stretch_minutes * MINUTE
    cars = dedupe_trips(trips.where(can_meet("DOLocationID", DROPOFF)))
    free = cars.select(F.col("DOLocationID").alias("zone"), wall_micros(DROPOFF).alias("at"))
    number = F.floor(F.col("at") / length)
    # A car can wait into the next stretch, and then stands in both.
    free = free.withColumn("stretch", F.explode(F.array_distinct(F.array(number, F.floor((F.col("at") + patience) / length))))).select("zone", "stretch", "at", F.lit(0).cast("long").alias("ride_id"), F.lit(True).alias("is_car"))
    wanted = rides.where(can_meet("pickup_zone_id", "booked_at")).select(F.col("pickup_zone_id").alias("zone"), wall_micros("booked_at").alias("at"), "ride_id")
    wanted = wanted.select("zone", number.alias("stretch"), "at", "ride_id", F.lit(False).alias("is_car"))
    events = materialize(free.union(wanted), "cars_and_bookings")

    tasks = events.count() // task_rows + 1
    order = [(name, "ascending") for name in ("zone", "stretch", "is_car", "at", "ride_id")]

    def effect(table: pa.Table) -> pa.Table:
        table, found = table.sort_by(order), []
        for first, n, _, gone, come in _stretches(table, patience):
            low, high = -1, 1 << 62
            for g, c in zip(gone.tolist(), come.tolist()):
                low, high = min(max(low, g) + 1, c), min(max(high, g) + 1, c)
            found.append((first, n, low, high))
        first, n, low, high = np.array(found, np.int64).T
        return pa.table({"zone": table["zone"].take(first), "stretch": table["stretch"].take(first), "n": n, "low": low, "high": high})

    def starts(stretches: pd.DataFrame) -> pd.DataFrame:
        stretches = stretches.sort_values("stretch")
        following, found = 0, []
        for before, n, low, high in stretches[["before", "n", "low", "high"]].itertuples(index=False):
            found.append(following - before)
            if n:
                following = min(max(following - before + n, low), high) + before
        return stretches[["zone", "stretch"]].assign(following=found)

    def deal(table: pa.Table) -> pa.Table:
        table = table.sort_by(order)
        at, following_at = np.full(len(table), -1, np.int64), table["following"].to_numpy()
        for first, n, cars, gone, come in _stretches(table, patience):
            following = int(following_at[first])
            for i, g, c in zip(range(first, first + n), gone.tolist(), come.tolist()):
                following = max(following, g)
                if following < c:
                    at[i] = cars[following]
                    following += 1
        dealt = pa.table({"ride_id": table["ride_id"], "at": pa.array(at, mask=at < 0)})
        return dealt.filter(pc.invert(table["is_car"]))

    def by_task(rows: DataFrame) -> GroupedData:
        return rows.withColumn("task", F.pmod(F.xxhash64("zone", "stretch"), F.lit(tasks))).repartition(tasks, "task").groupBy("task")

    effects = by_task(events).applyInArrow(effect, "zone int, stretch long, n long, low long, high long")
    # Cars are numbered within a stretch from the oldest that can still be there; `before` turns that into numbers of the zone.
    own = events.where("is_car").groupBy("zone", "stretch").agg(F.count_if(number == F.col("stretch")).alias("cars"), F.count_if(number != F.col("stretch")).alias("carried"))
    older = Window.partitionBy("zone").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    numbered = effects.join(own, ["zone", "stretch"], "left").withColumn("before", F.coalesce(F.sum("cars").over(older), F.lit(0)) - F.coalesce("carried", F.lit(0)))
    known = numbered.groupBy("zone").applyInPandas(starts, "zone int, stretch long, following long")
    # One row per zone and stretch, however many trips there are.
    dealt = by_task(events.join(F.broadcast(known), ["zone", "stretch"])).applyInArrow(deal, "ride_id long, at long")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    times = dealt.select("ride_id", (epoch + F.make_dt_interval(secs=(F.col("at") / 1_000_000).cast("decimal(18,6)"))).alias("car_free_at"))
    others = rides.where(~can_meet("pickup_zone_id", "booked_at")).select("ride_id", F.lit(None).cast("timestamp_ntz").alias("car_free_at"))
    return times.union(others)
