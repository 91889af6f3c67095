"""Reading the trip, CSV-line and zone tables, with their canonical schemas.

Source columns are matched by name case-insensitively (monthly files spell
``VendorID`` and ``vendorid`` alike) and cast to one fixed type each; a column
the source lacks becomes NULL. Projection and casts are plain ``select``
expressions, so Parquet scans still prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The trip record columns in delivery order, with their types.
TRIP_FIELDS: list[tuple[str, object]] = [
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TimestampNTZType()),
    ("tpep_dropoff_datetime", TimestampNTZType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", IntegerType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", IntegerType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("airport_fee", DoubleType()),
]
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]
TRIP_SCHEMA = StructType(
    [StructField(n, t, True) for n, t in TRIP_FIELDS] + [StructField("source_file", StringType(), True)]
)
TRIP_TABLE_COLUMNS = TRIP_COLUMNS + ["source_file"]

# Fare components that make up total_amount.
FARE_COMPONENTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]

ZONE_FIELDS = [("LocationID", IntegerType()), ("Borough", StringType()), ("Zone", StringType()), ("service_zone", StringType())]
ZONE_SCHEMA = StructType([StructField(n, t, True) for n, t in ZONE_FIELDS])

RIDE_FIELDS = [("ride_id", LongType()), ("booked_at", TimestampNTZType()), ("pickup_zone_id", IntegerType()), ("dropoff_zone_id", IntegerType())]
RIDE_SCHEMA = StructType([StructField(n, t, True) for n, t in RIDE_FIELDS])


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by case-insensitive name, cast to its types.

    Columns ``df`` lacks become typed NULLs; extra columns are dropped.
    """
    by_lower = {c.lower(): c for c in df.columns}
    exprs = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            exprs.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            exprs.append(F.col(f"`{src}`").alias(field.name))
        else:
            exprs.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
    return df.select(*exprs)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """The trip table (Parquet) in its canonical schema."""
    return conform(spark.read.parquet(path), TRIP_SCHEMA)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup (Parquet) in its canonical schema."""
    return conform(spark.read.parquet(path), ZONE_SCHEMA)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV lines: ``line_id, file_name, line_number, line``."""
    return spark.read.parquet(path).select("line_id", "file_name", "line_number", "line")


def trips_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, table_path(data_dir, "trips"))


def zones_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, table_path(data_dir, "taxi_zones"))


def rides_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides booked in the app, in their canonical schema."""
    return conform(spark.read.parquet(table_path(data_dir, "app_rides")), RIDE_SCHEMA)


def csv_lines_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_csv_lines(spark, table_path(data_dir, "trip_csv_lines"))
