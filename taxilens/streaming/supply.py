"""Cars that had just come free for every booking, while bookings and trips stream in.

Each stream is taken in by itself, in any order and however late. Trip records sent again are
dropped by Spark's state store; what stays of the others is the number of cars per zone and
instant. Bookings and these counts meet when the supply is read, so a trip that arrives after
the bookings it served still counts for them, and no booking waits for a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.plans.dispatch import DROPOFF, can_meet, free_cars
from taxilens.sources.warehouse import dataset_exists
from taxilens.streaming.common import read_batches, run_to_completion, write_batch_partition
from taxilens.streaming.dedupe import distinct_records

CARS = "zone int, at timestamp_ntz, cars bigint"
BOOKINGS = "ride_id bigint, pickup_zone_id int, booked_at timestamp_ntz"


def stream_free_cars(trips: DataFrame, path: str, checkpoint: str) -> None:
    """Append the cars that came free to the counts at ``path``, every record once."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.col("DOLocationID").alias("zone"), F.col(DROPOFF).alias("at")).agg(F.count("*").alias("cars"))
        write_batch_partition(counts, path, batch_id)

    freed = distinct_records(trips.where(can_meet("DOLocationID", DROPOFF)))
    run_to_completion(freed.writeStream.outputMode("append").foreachBatch(sink), checkpoint)


def stream_bookings(rides: DataFrame, path: str, checkpoint: str) -> None:
    """Append the bookings with a time and a zone to the table at ``path``."""
    placed = rides.where(F.col("booked_at").isNotNull() & F.col("pickup_zone_id").isNotNull()).select("ride_id", "pickup_zone_id", "booked_at")
    run_to_completion(placed.writeStream.foreachBatch(lambda batch, batch_id: write_batch_partition(batch, path, batch_id)), checkpoint)


def read_booking_supply(spark: SparkSession, bookings_path: str, cars_path: str) -> DataFrame:
    """Every booking so far with the number of cars that came free in its zone in the 15 minutes before it."""
    def landed(path: str, schema: str) -> DataFrame:
        return read_batches(spark, path) if dataset_exists(spark, path) else spark.createDataFrame([], schema)

    return free_cars(landed(bookings_path, BOOKINGS), landed(cars_path, CARS))
