"""Approximate aggregates and sampled estimates.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald–Khanna sketch behind ``percentile_approx``; both are partial
aggregates whose per-task state has a fixed size, so they merge cheaply after
the shuffle whatever the group size. Heavy-hitter routes come from an exact
partial + final count: the route key space is bounded by the zone count
squared, so the exact aggregate is smaller than any sketch would need to be.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions import as_money, in_month
from taxilens.plans.report import DEFAULT_MONTH, PICKUP
from taxilens.workspace import ensure_checkpoint_dir

QUANTILES = [0.25, 0.5, 0.75, 0.9]
# Rank accuracy of percentile_approx: relative rank error at most 1 / ACCURACY.
ACCURACY = 10_000


def approx_distinct_routes(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (pickup id, drop-off id) pairs per pickup month, with the exact row count."""
    rows = trips.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    route = F.col("PULocationID").cast("long") * F.lit(1 << 32) + F.col("DOLocationID").cast("long")
    return rows.groupBy(F.year(PICKUP).cast("int").alias("year"), F.month(PICKUP).cast("int").alias("month")).agg(
        F.approx_count_distinct(route, rsd).cast("bigint").alias("distinct_routes"),
        F.count(F.lit(1)).alias("trip_count"),
    )


def approx_fare_quantiles(trips: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Approximate quartiles and 90th percentile of the metered fare per payment type in ``month``."""
    q = F.percentile_approx("fare_amount", QUANTILES, ACCURACY)
    per_type = trips.where(in_month(PICKUP, month)).groupBy("payment_type").agg(
        F.count("fare_amount").alias("n"), q.alias("q")
    )
    return per_type.select(
        "payment_type", "n", *[F.get("q", i).cast("double").alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)]
    )


def approx_median_distance_by_zone(trips: DataFrame) -> DataFrame:
    """Approximate median trip distance per pickup zone id over every row with a distance."""
    return trips.where(F.col("trip_distance").isNotNull()).groupBy(F.col("PULocationID").alias("pu_location_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("trip_distance", 0.5, ACCURACY).cast("double").alias("median_distance"),
    )


def approx_top_routes(trips: DataFrame, share: float = 0.005) -> DataFrame:
    """Routes holding at least ``share`` of all trips, with their counts and the total row count.

    The route counts are materialised once (checkpointed to the session's
    checkpoint folder); the total is a scalar summed from them, so the trips
    are scanned a single time and no window gathers all routes in one task.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    routes = trips.groupBy(
        F.col("PULocationID").alias("pu_location_id"), F.col("DOLocationID").alias("do_location_id")
    ).agg(F.count(F.lit(1)).alias("est_trips")).checkpoint(eager=True)
    total = routes.agg(F.sum("est_trips")).first()[0] or 0
    return routes.where(F.col("est_trips") >= F.lit(share * total)).withColumn("total_rows", F.lit(total).cast("bigint"))


def sampled_monthly_revenue(trips: DataFrame, fraction: float = 0.1, seed: int | None = 17) -> DataFrame:
    """Per pickup month, trips and revenue estimated from a Bernoulli sample of rows kept with probability ``fraction``."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    sample = trips.where(F.col(PICKUP).isNotNull()).sample(withReplacement=False, fraction=fraction, seed=seed)
    per_month = sample.groupBy(F.year(PICKUP).cast("int").alias("year"), F.month(PICKUP).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("sampled_rows"), F.sum(as_money("total_amount")).alias("rev")
    )
    return per_month.select(
        "year", "month", "sampled_rows",
        (F.col("sampled_rows") / F.lit(fraction)).alias("est_trips"),
        (F.coalesce(F.col("rev").cast("double"), F.lit(0.0)) / F.lit(fraction)).alias("est_revenue"),
    )


# --- distinct routes of any range of days --------------------------------------------

def store_route_days(trips: DataFrame, path: str) -> None:
    """Add one row per pickup day of ``trips`` to the summaries at ``path``: its trips, and a sketch of its routes.

    A sketch keeps the smallest hashes of a day's routes, some ten thousand at most, however
    many trips there are. Sketches merge without counting a route twice, in any order. Trips of a
    day that arrive later may be added by themselves.
    """
    known = trips.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    route = F.concat_ws(">", "PULocationID", "DOLocationID")
    days = known.groupBy(F.to_date(PICKUP).alias("day")).agg(F.count("*").alias("trip_count"), F.theta_sketch_agg(route, 14).alias("routes"))
    days.write.mode("append").parquet(path)


def any_range_routes(summaries: DataFrame, ranges: list[tuple[date, date]]) -> DataFrame:
    """Distinct routes (exact for some ten thousand, else estimated within about 2%) and trips of each range of days, both ends included.

    Reads only the daily ``summaries``. Ranges without trips have zeros.
    """
    asked = summaries.sparkSession.createDataFrame(list(dict.fromkeys(ranges)), "first_day date, last_day date")
    every = F.array(*(F.struct(F.lit(first).alias("first_day"), F.lit(last).alias("last_day")) for first, last in dict.fromkeys(ranges)))
    within = summaries.select("*", F.inline(F.filter(every, lambda r: F.col("day").between(r["first_day"], r["last_day"]))))
    found = within.groupBy("first_day", "last_day").agg(F.theta_sketch_estimate(F.theta_union_agg("routes", 14)).alias("distinct_routes"), F.sum("trip_count").alias("trip_count"))
    return asked.join(found, ["first_day", "last_day"], "left").na.fill(0, ["distinct_routes", "trip_count"]).select("first_day", "last_day", "distinct_routes", "trip_count")
