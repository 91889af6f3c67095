"""Zones without a pickup for half an hour, as trips stream in.

Two pickups within one half hour of the clock are never 30 minutes apart, so only the first
and the last pickup of every zone and half hour matter. Spark's state store keeps these two,
and the published table has one row for each. It grows with the clock and not with the
trips. Late rows, however late, can only widen such a row or add one. Quiet spells are read
from the table as the gaps between rows, so a spell that a late row ends early or divides is
never reported beside its correction, and a restart reports none twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.functions.calendar import pickup_month_key, wall_micros
from taxilens.streaming.common import run_to_completion, upsert_partitions

PICKUP = "tpep_pickup_datetime"
QUIET_MICROS = 30 * 60 * 1_000_000


def busy_half_hours(trips: DataFrame) -> DataFrame:
    """Streaming aggregate: first and last pickup of every zone and half hour with a pickup."""
    known = trips.where(F.col(PICKUP).isNotNull() & F.col("PULocationID").isNotNull())
    found = known.groupBy(F.col("PULocationID").alias("pu_location_id"), F.window(PICKUP, "30 minutes").alias("w")).agg(
        F.min(PICKUP).alias("first_pickup"), F.max(PICKUP).alias("last_pickup")
    )
    return found.select("pu_location_id", F.col("w.start").alias("half_hour"), "first_pickup", "last_pickup", pickup_month_key(F.col("w.start")).alias("pickup_month"))


def stream_quiet_zones(trips: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep the busy half hours of all zones current in the table at ``table_path``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, table_path, ["pu_location_id", "half_hour"], ["pickup_month"])

    run_to_completion(busy_half_hours(trips).writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def read_quiet_zones(spark: SparkSession, table_path: str) -> DataFrame:
    """Every pickup after which its zone had none for 30 minutes or more, and the next one; NULL if none has come yet."""
    following = F.lead("first_pickup").over(Window.partitionBy("pu_location_id").orderBy("half_hour"))
    gaps = spark.read.parquet(table_path).select("pu_location_id", F.col("last_pickup").alias("quiet_since"), following.alias("next_pickup"))
    return gaps.where(F.col("next_pickup").isNull() | (wall_micros("next_pickup") - wall_micros("quiet_since") >= QUIET_MICROS))
