"""Restating published months when later files deliver more of their trips.

The published trip table holds every distinct record once, with the first file that
delivered it, partitioned by pickup month; the rollup table follows it. Applying a
file republishes only the months that it adds records to. The rollup of a month is
replaced before its trips, so a stop in between is noticed and mended when the file is
applied again, and applying a file that is already in changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions import as_money
from taxilens.plans.quality import copies_together
from taxilens.plans.report import PICKUP
from taxilens.plans.rollup import od_rollup
from taxilens.sources.tables import TRIP_COLUMNS
from taxilens.sources.warehouse import dataset_exists, replace_months
from taxilens.workspace import materialize

MONTH = ["year", "month"]


def apply_file(delivered: DataFrame, trips_path: str, rollup_path: str) -> None:
    """Add the trip rows ``delivered`` to the published months; rows without a pickup time are left out."""
    spark = delivered.sparkSession
    dated = delivered.where(F.col(PICKUP).isNotNull()).withColumns({"year": F.year(PICKUP), "month": F.month(PICKUP)})
    rows = dated.withColumn("published", F.lit(None).cast("string"))
    if dataset_exists(spark, trips_path):
        # Months are few, and joined by a shuffle each would land whole in one task.
        current = spark.read.parquet(trips_path).join(F.broadcast(dated.select(*MONTH).distinct()), MONTH, "left_semi")
        rows = rows.unionByName(current.withColumn("published", F.col("source_file")))
    merged = materialize(
        copies_together(rows).groupBy("record", *TRIP_COLUMNS, *MONTH)
        .agg(F.min("source_file").alias("source_file"), F.min("published").alias("published")).drop("record"),
        "restated-months",
    )
    changed = merged.where(F.col("published").isNull() | (F.col("source_file") < F.col("published"))).select(*MONTH).distinct()
    restated = merged.join(F.broadcast(changed), MONTH, "left_semi").drop("published")
    replace_months(od_rollup(restated), rollup_path)
    replace_months(restated, trips_path)


def apply_files(trips: DataFrame, trips_path: str, rollup_path: str) -> None:
    """Apply every monthly file in ``trips``, oldest first."""
    for (name,) in trips.select("source_file").distinct().orderBy("source_file").collect():
        apply_file(trips.where(F.col("source_file") == name), trips_path, rollup_path)


def month_restatement(published: DataFrame) -> DataFrame:
    """Per pickup month and file: the trips and revenue that the file added, and the month's totals up to it."""
    added = published.groupBy(*MONTH, "source_file").agg(
        F.count("*").alias("added_trips"), F.coalesce(F.sum(as_money("total_amount")), F.lit(0).cast("decimal(28,2)")).alias("revenue")
    )
    so_far = Window.partitionBy(*MONTH).orderBy("source_file")
    return added.select(
        *MONTH, "source_file", "added_trips", F.col("revenue").cast("double").alias("added_revenue"),
        F.sum("added_trips").over(so_far).alias("trips_to_date"), F.sum("revenue").over(so_far).cast("double").alias("revenue_to_date"),
    )
