"""Continuously maintained trip aggregates.

Each job reads trip records as a stream, keeps exact running aggregates in
Spark's state store (no watermark: a late record is never dropped, however
far its pickup lies behind the others) and publishes them through an
idempotent sink, so a stop and restart from the checkpoint neither loses nor
double-counts rows. Money is summed as exact decimals in the state.

Results with many groups (hourly windows, OD routes, sliding windows) are
emitted in *update* mode and upserted into a partitioned table: each
micro-batch rewrites only the partitions it touched. The zone revenue
result is bounded by the lookup size and is kept as complete snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions import as_money
from taxilens.operators.lookup import with_pickup_zone
from taxilens.streaming.common import read_latest_snapshot, run_to_completion, upsert_partitions, write_snapshot

PICKUP = "tpep_pickup_datetime"


def _money_state(c: str):
    return F.sum(as_money(c))


# --- hourly trips ---------------------------------------------------------------

def hourly_window_counts(trips: DataFrame) -> DataFrame:
    """Streaming aggregate: trips and exact revenue per one-hour pickup window."""
    w = F.window(PICKUP, "1 hour")
    return trips.where(F.col(PICKUP).isNotNull()).groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("trip_count"), _money_state("total_amount").alias("rev")
    ).select(
        F.col("w.start").alias("window_start"),
        "trip_count",
        F.col("rev").cast("double").alias("total_revenue"),
        F.to_date(F.col("w.start")).cast("string").alias("window_date"),
    )


def stream_hourly_trips(trips: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep trips and revenue per pickup hour window current in the table at ``table_path``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, table_path, ["window_start"], ["window_date"])

    run_to_completion(hourly_window_counts(trips).writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def read_hourly_trips(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select("window_start", "trip_count", "total_revenue")


# --- zone revenue ----------------------------------------------------------------

def zone_revenue_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Streaming aggregate: trips and exact revenue per pickup zone name (one NULL group)."""
    named = with_pickup_zone(trips.select("PULocationID", "total_amount"), zones, ("Zone",))
    return named.groupBy("pu_zone").agg(F.count(F.lit(1)).alias("trip_count"), _money_state("total_amount").alias("rev")).select(
        "pu_zone", "trip_count", F.col("rev").cast("double").alias("total_revenue")
    )


def stream_zone_revenue(trips: DataFrame, zones: DataFrame, snapshot_path: str, checkpoint: str) -> None:
    """Keep running trips and revenue per pickup zone name as snapshots under ``snapshot_path``."""
    run_to_completion(
        zone_revenue_counts(trips, zones).writeStream.outputMode("complete").foreachBatch(
            lambda batch, batch_id: write_snapshot(batch, snapshot_path, batch_id)
        ),
        checkpoint,
    )


def read_zone_revenue(spark: SparkSession, snapshot_path: str) -> DataFrame:
    return read_latest_snapshot(spark, snapshot_path)


# --- OD rollup ------------------------------------------------------------------------

def od_rollup_state(trips: DataFrame) -> DataFrame:
    """Streaming aggregate holding what the OD rollup needs per (year, month, pickup id, drop-off id)."""
    return trips.groupBy(
        F.year(PICKUP).cast("int").alias("year"),
        F.month(PICKUP).cast("int").alias("month"),
        F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"),
    ).agg(
        F.count("VendorID").alias("trip_count"),
        _money_state("trip_distance").alias("dist"),
        F.count("trip_distance").alias("nd"),
        _money_state("total_amount").alias("rev"),
    ).select(
        "year", "month", "pu_location_id", "do_location_id", "trip_count",
        (F.col("dist").cast("double") / F.col("nd")).alias("avg_distance"),
        F.col("rev").cast("double").alias("total_revenue"),
    )


def stream_od_rollup(trips: DataFrame, rollup_path: str, checkpoint: str) -> None:
    """Upsert changed OD rollup groups into the rollup table partitioned by year and month."""
    keys = ["year", "month", "pu_location_id", "do_location_id"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, rollup_path, keys, ["year", "month"])

    run_to_completion(od_rollup_state(trips).writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def read_rollup_table(spark: SparkSession, rollup_path: str) -> DataFrame:
    df = spark.read.parquet(rollup_path)
    return df.select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        "pu_location_id", "do_location_id", "trip_count", "avg_distance", "total_revenue",
    )


# --- sliding zone demand -----------------------------------------------------------------

def sliding_zone_counts(trips: DataFrame, length: str = "15 minutes", slide: str = "5 minutes") -> DataFrame:
    """Streaming aggregate: pickups per zone id over sliding windows (each pickup in length/slide windows)."""
    rows = trips.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull())
    return rows.groupBy(F.col("PULocationID").alias("pu_location_id"), F.window(PICKUP, length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("trip_count")
    ).select(
        "pu_location_id",
        F.col("w.start").alias("window_start"),
        "trip_count",
        F.to_date(F.col("w.start")).cast("string").alias("window_date"),
    )


def stream_sliding_zone_demand(trips: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep per-zone sliding-window pickup counts current in the table at ``table_path``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, table_path, ["pu_location_id", "window_start"], ["window_date"])

    run_to_completion(sliding_zone_counts(trips).writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def read_sliding_zone_demand(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select("pu_location_id", "window_start", "trip_count")
