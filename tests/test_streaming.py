"""Streaming jobs: results equal the batch answers whatever the batches, and restarts add nothing twice."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from taxilens.plans.rollup import od_rollup
from taxilens.plans.quality import dedupe_trips
from taxilens.sources import csv_lines
from taxilens.sources.tables import RIDE_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA, trips_in
from taxilens.streaming import aggregates, dedupe, ingest, quiet, supply
from taxilens.streaming.common import file_stream
from tests.conftest import trip


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def parts(spark, small_dir):
    """The smallest trip table split by delivered file, latest file first (so late rows arrive first)."""
    trips = trips_in(spark, small_dir)
    files = sorted((r[0] for r in trips.select("source_file").distinct().collect()), reverse=True)
    return trips, [trips.where(F.col("source_file") == f) for f in files]


def _land(part, landing, i):
    part.coalesce(1).write.parquet(os.path.join(landing, f"part={i:03d}"))


def test_od_rollup_stream_with_restart_equals_batch(spark, parts, scratch_dir):
    trips, pieces = parts
    landing, table, cp = (os.path.join(scratch_dir, x) for x in ("landing", "rollup", "cp"))
    for i, p in enumerate(pieces[:3]):
        _land(p, landing, i)
    aggregates.stream_od_rollup(file_stream(spark, landing, TRIP_SCHEMA, 1), table, cp)
    for i, p in enumerate(pieces[3:], start=3):
        _land(p, landing, i)
    aggregates.stream_od_rollup(file_stream(spark, landing, TRIP_SCHEMA, 2), table, cp)
    assert _rows(aggregates.read_rollup_table(spark, table)) == _rows(od_rollup(trips))


def test_hourly_and_sliding_streams_keep_late_rows(spark, parts, scratch_dir):
    trips, pieces = parts
    landing = os.path.join(scratch_dir, "landing")
    for i, p in enumerate(pieces):
        _land(p, landing, i)
    hourly = os.path.join(scratch_dir, "hourly")
    aggregates.stream_hourly_trips(file_stream(spark, landing, TRIP_SCHEMA, 2), hourly, os.path.join(scratch_dir, "cp1"))
    got = aggregates.read_hourly_trips(spark, hourly)
    with_pickup = trips.where(F.col("tpep_pickup_datetime").isNotNull())
    assert got.agg(F.sum("trip_count")).first()[0] == with_pickup.count()
    assert got.count() == with_pickup.select(F.date_trunc("hour", "tpep_pickup_datetime")).distinct().count()
    sliding = os.path.join(scratch_dir, "sliding")
    aggregates.stream_sliding_zone_demand(file_stream(spark, landing, TRIP_SCHEMA, 3), sliding, os.path.join(scratch_dir, "cp2"))
    counted = with_pickup.where(F.col("PULocationID").isNotNull()).count()
    assert aggregates.read_sliding_zone_demand(spark, sliding).agg(F.sum("trip_count")).first()[0] == 3 * counted


def test_zone_revenue_stream_equals_batch(spark, parts, scratch_dir, small_dir):
    from taxilens.plans.insights import pickup_zone_name
    from taxilens.sources.tables import zones_in

    trips, pieces = parts
    zones = zones_in(spark, small_dir)
    landing = os.path.join(scratch_dir, "landing")
    for i, p in enumerate(pieces):
        _land(p, landing, i)
    snaps = os.path.join(scratch_dir, "snaps")
    aggregates.stream_zone_revenue(file_stream(spark, landing, TRIP_SCHEMA, 2), zones, snaps, os.path.join(scratch_dir, "cp"))
    got = {r["pu_zone"]: r["trip_count"] for r in aggregates.read_zone_revenue(spark, snaps).collect()}
    want = {r["pu_zone"]: r["count"] for r in pickup_zone_name(trips, zones).groupBy("pu_zone").count().collect()}
    assert got == want


def test_dedupe_stream_emits_each_record_once_across_restarts(spark, parts, scratch_dir):
    trips, pieces = parts
    landing, out, cp = (os.path.join(scratch_dir, x) for x in ("landing", "out", "cp"))
    for i, p in enumerate(pieces[:2]):
        _land(p, landing, i)
    dedupe.stream_dedupe_trips(file_stream(spark, landing, TRIP_SCHEMA, 1), out, cp)
    for i, p in enumerate(pieces[2:], start=2):
        _land(p, landing, i)
    dedupe.stream_dedupe_trips(file_stream(spark, landing, TRIP_SCHEMA, 1), out, cp)
    got = dedupe.read_deduped(spark, out)
    assert got.count() == dedupe_trips(trips).count()
    assert _rows(got) == _rows(dedupe_trips(trips).select(*TRIP_COLUMNS))


HEADER = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge,airport_fee"
GOOD = "1,2024-01-02 03:04:05,2024-01-02 03:14:05,1,1.50,1,N,10,20,1,9.00,0,0.5,1,0,1,12.50,2.5,0"
BAD = "2,N/A,2024-01-02 03:14:05,1,1.50,1,N,10,20,1,$9.00,0,0.5,1,0,1,12.50,2.5,0"


def _csv(landing, name, lines):
    path = os.path.join(landing, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_csv_ingest_from_landing_files_is_exactly_once(spark, scratch_dir):
    landing, trips_path, quarantine, registry, cp = (
        os.path.join(scratch_dir, x) for x in ("landing", "trips", "quarantine", "registry", "cp")
    )
    _csv(landing, "raw/2024-01/part-00000.csv", [HEADER, GOOD, BAD, "", GOOD])
    ingest.stream_csv_ingest(ingest.landing_lines(spark, landing), trips_path, quarantine, registry, cp)
    _csv(landing, "raw/2024-02/part-00000.csv", [HEADER.lower(), GOOD])
    # The first file lands again, unchanged; it must not be ingested twice.
    _csv(landing, "raw/2024-01/part-00000.csv", [HEADER, GOOD, BAD, "", GOOD])
    ingest.stream_csv_ingest(ingest.landing_lines(spark, landing), trips_path, quarantine, registry, cp)
    got = ingest.read_ingested(spark, trips_path)
    keys = sorted((r["file_name"], r["line_number"]) for r in got.collect())
    assert keys == [("raw/2024-01/part-00000.csv", 2), ("raw/2024-01/part-00000.csv", 3), ("raw/2024-01/part-00000.csv", 5), ("raw/2024-02/part-00000.csv", 2)]
    bad = spark.read.parquet(quarantine).drop("batch_id").collect()
    assert sorted((r["line_number"], tuple(r["reasons"])) for r in bad) == [(3, ("bad_number", "bad_timestamp")), (4, ("blank",))]
    expected = csv_lines.parse_trip_csv(
        spark.createDataFrame(
            [(0, "raw/2024-01/part-00000.csv", 1, HEADER), (1, "raw/2024-01/part-00000.csv", 2, GOOD)],
            "line_id bigint, file_name string, line_number bigint, line string",
        )
    ).first()
    first = got.where((F.col("file_name") == "raw/2024-01/part-00000.csv") & (F.col("line_number") == 2)).first()
    assert first == expected


def test_hourly_stream_restarted_midway_equals_batch(spark, parts, scratch_dir):
    from taxilens.functions.calendar import hour_start
    from taxilens.functions.money import exact_sum

    trips, pieces = parts
    landing, table, cp = (os.path.join(scratch_dir, x) for x in ("landing", "hourly", "cp"))
    for i, p in enumerate(pieces[:2]):
        _land(p, landing, i)
    aggregates.stream_hourly_trips(file_stream(spark, landing, TRIP_SCHEMA, 1), table, cp)
    for i, p in enumerate(pieces[2:], start=2):
        _land(p, landing, i)
    aggregates.stream_hourly_trips(file_stream(spark, landing, TRIP_SCHEMA, 1), table, cp)
    want = trips.where(F.col("tpep_pickup_datetime").isNotNull()).groupBy(hour_start("tpep_pickup_datetime").alias("window_start")).agg(
        F.count(F.lit(1)).alias("trip_count"), exact_sum("total_amount").alias("total_revenue")
    )
    assert _rows(aggregates.read_hourly_trips(spark, table)) == _rows(want)


def test_csv_ingest_of_files_spread_over_batches_loses_and_repeats_nothing(spark, scratch_dir):
    landing, trips_path, quarantine, landed, cp = (os.path.join(scratch_dir, x) for x in ("lines", "trips", "quarantine", "landed", "cp"))
    early, late = "raw/2024-01/part-00000.csv", "raw/2024-01/part-00001.csv"
    pieces = [
        [(0, early, 1, HEADER), (1, early, 2, GOOD), (2, late, 3, GOOD)],
        [(3, early, 3, GOOD), (4, early, 2, GOOD), (5, late, 2, BAD)],
        [(6, late, 1, HEADER.lower()), (7, late, 4, GOOD), (8, early, 4, "")],
    ]
    for i, piece in enumerate(pieces):
        _land(spark.createDataFrame(piece, ingest.LINE_SCHEMA), landing, i)
        ingest.stream_csv_ingest(file_stream(spark, landing, ingest.LINE_SCHEMA, 1), trips_path, quarantine, landed, cp)
    got = ingest.read_ingested(spark, trips_path)
    every = spark.createDataFrame([row for piece in pieces for row in piece if row[0] != 4], ingest.LINE_SCHEMA)
    assert _rows(got) == _rows(csv_lines.parse_trip_csv(every))
    assert got.count() == 5
    bad = spark.read.parquet(quarantine).select("file_name", "line_number").collect()
    assert sorted(map(tuple, bad)) == [(early, 4), (late, 2)]


def test_csv_ingest_numbers_split_files_and_skips_other_files(spark, scratch_dir):
    landing, trips_path, quarantine, landed, cp = (os.path.join(scratch_dir, x) for x in ("landing", "trips", "quarantine", "landed", "cp"))
    name, other = "raw/2024-01/part-00000.csv", "raw/2024-02/part-00000.csv"
    lines = [HEADER] + [GOOD if i % 7 else "" for i in range(300)]
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        for file in (name, other):
            _csv(landing, file, lines)
            ingest.stream_csv_ingest(ingest.landing_lines(spark, landing), trips_path, quarantine, landed, cp)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    want = [(file, i + 1) for file in (name, other) for i, line in enumerate(lines) if i and line]
    assert sorted((r["file_name"], r["line_number"]) for r in ingest.read_ingested(spark, trips_path).collect()) == want
    batch = spark.createDataFrame([(0, other, 1, HEADER)], ingest.LINE_SCHEMA)
    earlier = ingest.earlier_lines(batch, 2, landed)
    assert {r["file_name"] for r in earlier.collect()} == {other}
    assert "GreaterThanOrEqual(file_name" in earlier._jdf.queryExecution().toString()


def _in_batches(spark, rows, schema, landing, run):
    """Land made-up ``rows`` in five files, with a stop after the second."""
    for i in range(5):
        _land(spark.createDataFrame(rows[i::5], schema), landing, i)
        if i in (1, 4):
            run(file_stream(spark, landing, schema, 1))


def test_quiet_zones_with_restart_and_late_rows(spark, scratch_dir):
    draw = random.Random(5)
    start = dt.datetime(2024, 1, 31, 12)
    times = [start + dt.timedelta(minutes=10 * draw.randrange(200)) for _ in range(150)] + [dt.datetime(2070, 1, 1), None]
    rows = [trip(1, at and str(at), draw.choice([1, 1, 2, 999, None]), 2, 1.0, 1, 1.0, 1.0) for at in times]
    rows += rows[:20]
    landing, table, cp = (os.path.join(scratch_dir, x) for x in ("landing", "table", "cp"))
    _in_batches(spark, rows, TRIP_SCHEMA, landing, lambda stream: quiet.stream_quiet_zones(stream, table, cp))
    want = []
    for zone in (1, 2, 999):
        at = sorted({r[1] for r in rows if r[7] == zone and r[1]})
        want += [(zone, a, b) for a, b in zip(at, [*at[1:], None]) if b is None or b - a >= dt.timedelta(minutes=30)]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in quiet.read_quiet_zones(spark, table).collect())


@pytest.mark.parametrize("cars_first", [True, False])
def test_booking_supply_whichever_stream_comes_first(spark, scratch_dir, cars_first):
    draw = random.Random(6)

    def at():
        return None if draw.random() < 0.03 else dt.datetime(2024, 1, 1) + dt.timedelta(minutes=draw.randrange(300))

    trips = [trip(i % 3, "2024-01-01 00:00:00", 5, draw.choice([1, 1, 2, 264]), 1.0, 1, 1.0, 1.0, dropoff=(t := at()) and str(t)) for i in range(300)]
    # Some records arrive again in a later file.
    trips += [(*t[:-1], "raw/2024-02.csv") for t in trips[:60]]
    rides = [(i, at(), draw.choice([1, 1, 2, 3, 264, None]), None) for i in range(200)]
    bookings, cars = (os.path.join(scratch_dir, x) for x in ("bookings", "cars"))
    steps = [
        lambda: _in_batches(spark, trips, TRIP_SCHEMA, cars + "-in", lambda stream: supply.stream_free_cars(stream, cars, cars + "-cp")),
        lambda: _in_batches(spark, rides, RIDE_SCHEMA, bookings + "-in", lambda stream: supply.stream_bookings(stream, bookings, bookings + "-cp")),
    ]
    (steps if cars_first else steps[::-1])[0]()
    if not cars_first:
        assert {r["free_cars"] for r in supply.read_booking_supply(spark, bookings, cars).collect()} == {0}
    steps[cars_first]()
    free = [(t[8], t[2]) for t in {t[:-1] for t in trips} if t[2] and t[8] != 264]
    wait = dt.timedelta(minutes=15)
    want = {ride: sum(zone == z and when - wait <= t <= when for z, t in free) for ride, when, zone, _ in rides if when and zone}
    got = supply.read_booking_supply(spark, bookings, cars).collect()
    assert len(got) == len(want) and {r["ride_id"]: r["free_cars"] for r in got} == want and max(want.values()) > 5
