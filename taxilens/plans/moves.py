"""Moving empty cars to where they are missing, and how long it takes to get there.

What is planned and estimated is one row per zone and hour, or per pair of zones. That
is bounded by the lookup and the clock, however many trips there are.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.calendar import in_date_range, wall_micros
from taxilens.plans.fleet import zone_car_balance
from taxilens.plans.report import DEFAULT_MONTH, PICKUP

#: Zones whose pairs fit into every task.
MOST_ZONES = 3000


def zone_ids(zones: DataFrame) -> list[int]:
    """All ids of the lookup, whose number is checked."""
    found = sorted(r[0] for r in zones.where(F.col("LocationID").isNotNull()).select("LocationID").distinct().limit(MOST_ZONES + 1).collect())
    if len(found) > MOST_ZONES:
        raise ValueError(f"the zone lookup has more than {MOST_ZONES} ids")
    return found


def timed_trips(trips: DataFrame, max_minutes: int = 1440) -> DataFrame:
    """Trips between two zones with a plausible duration, in minutes."""
    micros = wall_micros("tpep_dropoff_datetime") - wall_micros(PICKUP)
    both = trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull() & micros.between(0, max_minutes * 60_000_000))
    return both.select(F.col("PULocationID").alias("pu_location_id"), F.col("DOLocationID").alias("do_location_id"), (micros / 60_000_000).alias("minutes"))


def cheapest_moves(spare: np.ndarray, lacking: np.ndarray, minutes: np.ndarray) -> np.ndarray:
    """How many cars go from each place with spare ones to each that lacks some, in the least time summed over cars.

    As many as possible move: all spare ones, or as many as are lacking. Cars of one place after
    the other are sent along the cheapest way, which may send cars of earlier places elsewhere.
    """
    if spare.sum() > lacking.sum():
        return cheapest_moves(lacking, spare, minutes.T).T
    sent, room = np.zeros(minutes.shape, np.int64), lacking.astype(np.int64).copy()
    price_from, price_to = np.zeros(len(spare)), np.zeros(len(lacking))
    for place, left in enumerate(spare.tolist()):
        while left:
            # Nearest first through all goals; from a full one, its cars' places are searched on.
            away = minutes[place] - price_from[place] - price_to
            via, reached, at = np.full(len(lacking), place), np.zeros(len(lacking), bool), {place: 0.0}
            came_by = {}
            while True:
                goal = int(np.where(reached, np.inf, away).argmin())
                reached[goal] = True
                if room[goal]:
                    break
                for other in np.flatnonzero(sent[:, goal]):
                    if other not in at:
                        at[other], came_by[other] = away[goal], goal
                        farther = away[goal] + minutes[other] - price_from[other] - price_to
                        nearer = ~reached & (farther < away)
                        away[nearer], via[nearer] = farther[nearer], other
            for source, distance in at.items():
                price_from[source] += away[goal] - distance
            price_to[reached] -= away[goal] - away[reached]
            way, step = [], goal
            while True:
                way.append((int(via[step]), step))
                if via[step] == place:
                    break
                step = came_by[via[step]]
            number = min([left, int(room[goal]), *(int(sent[source, came_by[source]]) for source, _ in way[:-1])])
            for source, to in way:
                sent[source, to] += number
                if source != place:
                    sent[source, came_by[source]] -= number
            room[goal] -= number
            left -= number
    return sent


def empty_car_moves(trips: DataFrame, zones: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Per hour of ``month``: the moves of empty cars that take the least time, from zones where more arrive than leave.

    ``minutes`` is the usual (median) duration of trips from one zone to the other, or
    of all trips where there are none. Zones outside the lookup or of unknown place take no part.
    """
    known = zone_ids(zones.where(F.col("Borough") != "Unknown"))
    timed = timed_trips(trips)
    usual = timed.agg(F.median("minutes")).first()[0]
    pairs = timed.where(F.col("pu_location_id").isin(known) & F.col("do_location_id").isin(known)).groupBy("pu_location_id", "do_location_id").agg(F.median("minutes").alias("minutes"))
    table = np.full((len(known), len(known)), usual or 0.0)
    found = pairs.toPandas()
    table[np.searchsorted(known, found["pu_location_id"]), np.searchsorted(known, found["do_location_id"])] = found["minutes"]
    shared = trips.sparkSession.sparkContext.broadcast((np.array(known), table))

    def plan(hour: pd.DataFrame) -> pd.DataFrame:
        ids, table = shared.value
        more, fewer = (hour[hour["extra"] * sign > 0].sort_values("location_id") for sign in (1, -1))
        minutes = table[np.ix_(np.searchsorted(ids, more["location_id"]), np.searchsorted(ids, fewer["location_id"]))]
        cars = cheapest_moves(more["extra"].to_numpy(), -fewer["extra"].to_numpy(), minutes)
        source, goal = np.nonzero(cars)
        return pd.DataFrame({
            "hour_start": hour["hour_start"].iloc[0], "from_location_id": more["location_id"].to_numpy()[source], "to_location_id": fewer["location_id"].to_numpy()[goal],
            "cars": cars[source, goal], "minutes": minutes[source, goal],
        })

    hourly = zone_car_balance(trips, month).where(F.col("location_id").isin(known)).select("hour_start", "location_id", (F.col("arrivals") - F.col("departures")).cast("long").alias("extra"))
    return hourly.where("extra != 0").groupBy("hour_start").applyInPandas(plan, "hour_start timestamp_ntz, from_location_id int, to_location_id int, cars long, minutes double")


def travel_time_estimates(trips: DataFrame, zones: DataFrame, first_day: date, last_day: date, doubt: float = 20.0, enough: int = 1000) -> DataFrame:
    """Usual trip minutes between any two zones of the lookup, learnt from trips picked up between two days.

    The start is the mean of what is usual from the one zone and to the other. How pairs
    differ from that is learnt as products of a few numbers per zone, so pairs without trips
    profit from similar ones. A pair's own median counts the more, the more trips it has:
    half at ``doubt`` trips, alone from ``enough`` on.
    """
    ids = zone_ids(zones)
    timed = timed_trips(trips.where(in_date_range(PICKUP, first_day, last_day))).persist()
    usual = F.lit(timed.agg(F.coalesce(F.median("minutes"), F.lit(0.0))).first()[0])
    pairs = timed.groupBy("pu_location_id", "do_location_id").agg(F.count("*").alias("trip_count"), F.median("minutes").alias("own"))
    out_of = timed.groupBy("pu_location_id").agg(F.median("minutes").alias("out_of"))
    into = timed.groupBy("do_location_id").agg(F.median("minutes").alias("into"))
    every = zones.sparkSession.createDataFrame([(i,) for i in ids], "pu_location_id int").select("pu_location_id", F.explode(F.lit(ids).cast("array<int>")).alias("do_location_id"))
    start = (F.coalesce("out_of", usual) + F.coalesce("into", usual)) / 2
    known = every.join(pairs, ["pu_location_id", "do_location_id"], "left").join(out_of, "pu_location_id", "left").join(into, "do_location_id", "left").withColumn("start", start)
    known = known.select("pu_location_id", "do_location_id", F.coalesce("trip_count", F.lit(0)).alias("trip_count"), "own", "start").persist()
    trust = F.col("trip_count") / (F.col("trip_count") + doubt)
    lessons = known.where("trip_count > 0").select("pu_location_id", "do_location_id", ((F.col("own") - F.col("start")) * trust).cast("float").alias("differs"))
    timed.unpersist()
    differs = F.lit(0.0)
    if not lessons.isEmpty():
        model = ALS(rank=4, maxIter=5, regParam=0.3, seed=1, userCol="pu_location_id", itemCol="do_location_id", ratingCol="differs").fit(lessons)
        known = known.join(model.userFactors.toDF("pu_location_id", "of_source"), "pu_location_id", "left").join(model.itemFactors.toDF("do_location_id", "of_goal"), "do_location_id", "left")
        product = F.aggregate(F.zip_with("of_source", "of_goal", lambda a, b: (a * b).cast("double")), F.lit(0.0), lambda total, x: total + x)
        differs = F.coalesce(product, F.lit(0.0))
    others = F.greatest(F.lit(0.0), F.col("start") + differs)
    estimate = F.when(F.col("trip_count") >= enough, F.col("own")).when(F.col("trip_count") > 0, F.col("own") * trust + others * (1 - trust)).otherwise(others)
    return known.select("pu_location_id", "do_location_id", "trip_count", estimate.alias("estimated_minutes"))
