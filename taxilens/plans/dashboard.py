"""A small summary table behind an interactive dashboard.

The store keeps counts and exact sums per pickup day, hour, zone and payment type, in one
folder for each pickup month and delivered file. Its size depends on the calendar and not on the
number of trips. A file replaces only its own folders, so files may come in any order, and
again after a stop, and what other files said of a day stays as it is. Readers add up the
files of the days that they ask for.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions.calendar import pickup_month_key
from taxilens.plans.report import PICKUP, cube_report, trip_cube
from taxilens.sources.warehouse import dataset_exists

STORE_SCHEMA = (
    "trip_date date, hour int, payment_type int, PULocationID int, n bigint, rev decimal(28,2), fare decimal(28,2), nf bigint, "
    "pickup_month string, source_file string"
)
MEASURES = ("n", "rev", "fare", "nf")


def apply_file(trips: DataFrame, source_file: str | None, path: str) -> None:
    """Bring the store at ``path`` up to date with the rows that ``source_file`` delivered.

    A file that comes again replaces what it said before. A month that it no longer has
    trips of gets a row that counts none, since only folders with rows are replaced.
    """
    spark = trips.sparkSession
    delivered = trips.where(F.col("source_file").eqNullSafe(F.lit(source_file)) & F.col(PICKUP).isNotNull())
    cube = trip_cube(delivered).withColumns({"pickup_month": pickup_month_key("trip_date"), "source_file": F.lit(source_file).cast("string")})
    if dataset_exists(spark, path):
        held = _stored(spark, path).where(F.col("source_file").eqNullSafe(F.lit(source_file))).select("pickup_month", "source_file").distinct()
        gone = held.join(cube.select("pickup_month").distinct(), "pickup_month", "left_anti")
        cube = cube.unionByName(gone.withColumn("n", F.lit(0).cast("bigint")), allowMissingColumns=True)
    even = cube.hint("rebalance", "pickup_month")
    even.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pickup_month", "source_file").parquet(path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def day_cube(spark: SparkSession, path: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """The stored groups from ``first`` to ``last`` day, both included, added up over files."""
    rows = _stored(spark, path).where("n > 0")
    if first is not None:
        rows = rows.where((F.col("trip_date") >= F.lit(first)) & (F.col("pickup_month") >= f"{first:%Y-%m}"))
    if last is not None:
        rows = rows.where((F.col("trip_date") <= F.lit(last)) & (F.col("pickup_month") <= f"{last:%Y-%m}"))
    return rows.groupBy("trip_date", "hour", "PULocationID", "payment_type").agg(*(F.sum(c).alias(c) for c in MEASURES))


def read_dashboard_store(spark: SparkSession, path: str) -> DataFrame:
    """The whole summary table: trips, revenue and metered fares of every group."""
    return day_cube(spark, path).select(
        "trip_date", "hour", F.col("PULocationID").alias("pu_location_id"), "payment_type",
        F.col("n").alias("trip_count"), F.col("rev").cast("double").alias("total_revenue"), F.col("fare").cast("double").alias("total_fare"),
    )


def range_report(spark: SparkSession, path: str, zones: DataFrame, first: date, last: date) -> DataFrame:
    """The five report results over any range of days, from the store and the zone lookup alone."""
    return cube_report(day_cube(spark, path, first, last), zones)
