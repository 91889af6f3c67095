"""Shared fixtures: one local Spark session, the test-data folder and small hand-built tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from taxilens.sources.tables import TRIP_SCHEMA, ZONE_SCHEMA


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="taxilens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("taxilens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="taxilens-case-")


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def trip(vendor, pickup, pu, do, dist, pay, fare, total, dropoff="keep", source="raw/2024-01.csv", **extra):
    """One trips row; unspecified fare components are 0.0 and the drop-off is 10 minutes after pickup."""
    p = ts(pickup)
    d = (p + dt.timedelta(minutes=10) if p else None) if dropoff == "keep" else ts(dropoff)
    row = {
        "VendorID": vendor, "tpep_pickup_datetime": p, "tpep_dropoff_datetime": d, "passenger_count": 1,
        "trip_distance": dist, "RatecodeID": 1, "store_and_fwd_flag": "N", "PULocationID": pu, "DOLocationID": do,
        "payment_type": pay, "fare_amount": fare, "extra": 0.0, "mta_tax": 0.0, "tip_amount": 0.0, "tolls_amount": 0.0,
        "improvement_surcharge": 0.0, "total_amount": total, "congestion_surcharge": 0.0, "airport_fee": 0.0,
        "source_file": source,
    }
    row.update(extra)
    return tuple(row[f.name] for f in TRIP_SCHEMA.fields)


# Edge trips: rows on both month bounds, a NULL vendor, NULL distance, fare and total,
# an id missing from the lookup, a NULL pickup id, a refund, and rows outside January.
EDGE_TRIPS = [
    trip(1, "2024-01-01 00:00:00", 1, 2, 2.00, 1, 10.00, 12.00),
    trip(None, "2024-01-01 00:30:00", 1, 2, 4.00, 1, 20.00, 24.00),
    trip(2, "2024-01-05 23:59:59", 2, 3, None, 2, 5.00, 6.00),
    trip(2, "2024-01-06 00:00:00", 3, 1, 1.00, 2, None, 30.00),
    trip(1, "2024-01-07 08:15:00", 99, 99, 3.00, None, 8.00, 9.00),
    trip(1, "2024-01-08 08:45:00", None, 1, 1.50, 1, -6.00, -7.00),
    trip(2, "2024-01-31 23:59:59", 4, 4, 0.00, 3, 3.00, None),
    trip(1, "2024-02-01 00:00:00", 1, 2, 5.00, 1, 15.00, 18.00, source="raw/2024-02.csv"),
    trip(1, "2023-12-31 23:59:59", 1, 2, 6.00, 1, 16.00, 19.00),
    trip(2, None, 2, 1, 1.00, 2, 4.00, 5.00),
]

EDGE_ZONES = [(1, "North", "Alpha", "Core"), (2, "North", "Beta", "Core"), (3, "South", "Beta", "Outer"), (4, "South", "N/A", "Outer")]


@pytest.fixture()
def edge_trips(spark):
    return spark.createDataFrame(EDGE_TRIPS, TRIP_SCHEMA)


@pytest.fixture()
def edge_zones(spark):
    return spark.createDataFrame(EDGE_ZONES, ZONE_SCHEMA)
