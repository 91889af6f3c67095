"""The monthly origin–destination (OD) rollup and what is derived from it.

The rollup is one row per pickup month and (pickup zone id, drop-off zone id)
pair. It is computed with a single partial + final hash aggregate: each task
combines its rows before the shuffle, so a hot route (an airport holds a
tenth of all trips) costs one row per task in the exchange, not one per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions import exact_mean, exact_sum
from taxilens.sources.warehouse import write_partitioned

PICKUP = "tpep_pickup_datetime"
ROLLUP_COLUMNS = ["year", "month", "pu_location_id", "do_location_id", "trip_count", "avg_distance", "total_revenue"]


def od_rollup(trips: DataFrame) -> DataFrame:
    """One row per (year, month, pickup id, drop-off id) over every trip row, unfiltered.

    ``trip_count`` counts rows with a ``VendorID`` (so it can be 0); NULL is a
    value of its own in every key.
    """
    return trips.groupBy(
        F.year(PICKUP).cast("int").alias("year"),
        F.month(PICKUP).cast("int").alias("month"),
        F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"),
    ).agg(
        F.count("VendorID").alias("trip_count"),
        exact_mean("trip_distance").alias("avg_distance"),
        exact_sum("total_amount").alias("total_revenue"),
    )


def publish_od_rollup(trips: DataFrame, path: str) -> None:
    """Write the rollup of ``trips`` to ``path`` as Parquet partitioned by year and month, replacing it."""
    write_partitioned(od_rollup(trips), path)


def read_od_rollup(spark: SparkSession, path: str) -> DataFrame:
    """A published rollup in its column order (partition values read back as int)."""
    df = spark.read.parquet(path)
    return df.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        *ROLLUP_COLUMNS[2:],
    )


def zone_totals_from_rollup(rollup: DataFrame) -> DataFrame:
    """Monthly pickup-zone totals from the rollup alone: vendor trips, routes and exact revenue.

    Route means are never averaged; revenue sums are exact because each route
    total is itself an exact two-decimal sum.
    """
    return rollup.groupBy("year", "month", "pu_location_id").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"),
        F.count(F.lit(1)).alias("routes"),
        exact_sum("total_revenue").alias("total_revenue"),
    )
