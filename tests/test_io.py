"""Reading, publishing and reloading: CSV variants, the relational lookup and month partitions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from taxilens.plans import refresh
from taxilens.sources import csv_lines
from taxilens.sources.warehouse import month_partition
from taxilens.sources.zone_lookup import (
    CatalogTable,
    RepeatedLocationError,
    publish_zone_lookup,
    read_published_lookup,
    read_zone_csv,
)
from taxilens.workspace import new_table_name


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_zone_csv_names_columns_by_position_and_keeps_text(spark, scratch_dir):
    path = _write(
        os.path.join(scratch_dir, "zones.csv"),
        'id,b,name,sz\n1,North,"Alpha, East",Core\n2,North,N/A,N/A\n3,South,Café ,\n4,Unknown,,\n',
    )
    rows = {r["location_id"]: r for r in read_zone_csv(spark, path).collect()}
    assert rows[1]["zone"] == "Alpha, East"
    assert rows[2]["zone"] == "N/A" and rows[2]["service_zone"] == "N/A"
    assert rows[3]["zone"] == "Café " and rows[3]["service_zone"] is None
    assert rows[4]["zone"] is None


def test_publish_rejects_repeated_ids_and_leaves_table_unchanged(spark, scratch_dir):
    target = CatalogTable(new_table_name("lookup"), os.path.join(scratch_dir, "lookup"))
    first = spark.createDataFrame([(1, "North", "Alpha", "Core"), (2, "South", "Beta", None)], "a int, b string, c string, d string")
    publish_zone_lookup(first, target)
    repeated = spark.createDataFrame([(1, "X", "Y", "Z"), (1, "X", "W", "Z")], "a int, b string, c string, d string")
    with pytest.raises(RepeatedLocationError):
        publish_zone_lookup(repeated, target)
    assert sorted(tuple(r) for r in read_published_lookup(spark, target).collect()) == [(1, "North", "Alpha", "Core"), (2, "South", "Beta", None)]


def test_publishing_twice_keeps_only_the_second_version(spark, scratch_dir):
    target = CatalogTable(new_table_name("lookup"), os.path.join(scratch_dir, "lookup"))
    publish_zone_lookup(spark.createDataFrame([(1, "N", "A", "C")], "a int, b string, c string, d string"), target)
    publish_zone_lookup(spark.createDataFrame([(2, "S", "B", "O")], "a int, b string, c string, d string"), target)
    assert [tuple(r) for r in read_published_lookup(spark, target).collect()] == [(2, "S", "B", "O")]


def test_month_loads_replace_only_their_partition(spark, scratch_dir, edge_trips):
    table = new_table_name("trips")
    loc = os.path.join(scratch_dir, "trips")
    jan = refresh.file_rows(edge_trips, "2024-01")
    feb = refresh.file_rows(edge_trips, "2024-02")
    excluded = refresh.load_month_partition(spark, jan, table, loc, "2024-01")
    assert excluded == 2  # the December pickup and the NULL pickup delivered in January's file
    refresh.load_month_partition(spark, feb, table, loc, "2024-02")
    refresh.load_month_partition(spark, jan, table, loc, "2024-01")
    assert month_partition(spark, table, "2024-01").count() == 7
    assert month_partition(spark, table, "2024-02").count() == 1
    refresh.load_month_partition(spark, jan.limit(0), table, loc, "2024-01")
    assert month_partition(spark, table, "2024-01").count() == 0
    assert month_partition(spark, table, "2024-02").count() == 1


def test_a_stray_row_in_another_file_leaves_its_month_unchanged(spark, scratch_dir, edge_trips):
    table = new_table_name("trips")
    loc = os.path.join(scratch_dir, "trips")
    refresh.load_month_partition(spark, refresh.file_rows(edge_trips, "2024-01"), table, loc, "2024-01")
    stray = edge_trips.where(F.col("source_file") == "raw/2024-01.csv").limit(1).withColumn("source_file", F.lit("raw/2024-02.csv"))
    refresh.load_month_partition(spark, stray, table, loc, "2024-02")
    assert month_partition(spark, table, "2024-01").count() == 7
    assert month_partition(spark, table, "2024-02").count() == 0


def _lines(spark, files: dict[str, list[str]]):
    rows = []
    for name, lines in files.items():
        rows += [(len(rows) + i, name, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_number bigint, line string")


HEADER = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge,airport_fee"


def test_csv_binds_by_header_name_and_nulls_malformed_values(spark):
    lower_swapped = HEADER.lower().replace("payment_type,fare_amount", "fare_amount,payment_type") + ",cbd_fee"
    lines = _lines(spark, {
        "raw/2024-01/part-00000.csv": [
            HEADER,
            "1,2024-01-02 03:04:05,2024-01-02 03:14:05,1,1.50,1,N,10,20,1,9.00,0,0.5,1,0,1,12.50,2.5,0",
            "2,N/A,2024-13-45 25:61:00,1,2,1,N,10,20,1,$12.50,0,0,0,0,0,12..5,NaN,0",
            "",
            '"1","2024-01-03 00:00:00","2024-01-03 00:10:00","1","1.00","1","N","5","6","2","7.00","0","0","0","0","0","7.00","0","0"',
            "1,2024-01-04 00:00:00,2024-01-04 00:10:00,1,1.0",
            "1,2024-01-04 00:00:00,2024-01-04 00:10:00,1,1.0,1,N,5,6,2,7.00,0,0,0,0,0,7.00,0,0,junk",
        ],
        "raw/2023-11/part-00000.csv": [
            lower_swapped,
            "2,11/16/2023 08:22:14 PM,11/16/2023 12:40:55 AM,2,0.54,2,N,261,111,70.00,1,1.00,0.50,13.59,0.00,1.00,88.59,2.50,0.00,9",
        ],
    })
    parsed = {(r["file_name"], r["line_number"]): r for r in csv_lines.parse_trip_csv(lines).collect()}
    assert len(parsed) == 6  # blank line dropped
    ok = parsed[("raw/2024-01/part-00000.csv", 2)]
    assert ok["pickup_ts"] == dt.datetime(2024, 1, 2, 3, 4, 5) and float(ok["total_amount"]) == 12.5
    bad = parsed[("raw/2024-01/part-00000.csv", 3)]
    assert bad["pickup_ts"] is None and bad["dropoff_ts"] is None and bad["fare_amount"] is None
    assert bad["total_amount"] is None and bad["congestion_surcharge"] is None and bad["vendor_id"] == 2
    assert parsed[("raw/2024-01/part-00000.csv", 5)]["pu_location_id"] == 5
    assert parsed[("raw/2024-01/part-00000.csv", 6)]["total_amount"] is None
    nov = parsed[("raw/2023-11/part-00000.csv", 2)]
    assert nov["pickup_ts"] == dt.datetime(2023, 11, 16, 20, 22, 14) and nov["dropoff_ts"] == dt.datetime(2023, 11, 16, 0, 40, 55)
    assert float(nov["fare_amount"]) == 70.0 and nov["payment_type"] == 1

    reasons = {r["line_number"]: r["reasons"] for r in csv_lines.malformed_csv_lines(lines).collect() if r["file_name"].startswith("raw/2024-01")}
    assert reasons == {3: ["bad_number", "bad_timestamp"], 4: ["blank"], 6: ["too_few_fields"], 7: ["too_many_fields"]}

    summary = {r["file_name"]: r for r in csv_lines.csv_file_summary(lines).collect()}
    nov_summary = summary["raw/2023-11/part-00000.csv"]
    assert nov_summary["missing_columns"] == [] and nov_summary["extra_columns"] == ["cbd_fee"]
    jan = summary["raw/2024-01/part-00000.csv"]
    assert (jan["data_lines"], jan["blank_lines"], jan["malformed_lines"], jan["parsed_rows"]) == (6, 1, 3, 5)


def _warehouse(scratch_dir, tag):
    from taxilens.plans.refresh import Warehouse

    root = os.path.join(scratch_dir, tag)
    return Warehouse(
        trip_table=new_table_name("trips"), trip_location=os.path.join(root, "trips"),
        rollup_table=new_table_name("rollup"), rollup_location=os.path.join(root, "rollup"),
        report_table=new_table_name("report"), report_location=os.path.join(root, "report"),
        lookup=CatalogTable(new_table_name("lookup"), os.path.join(root, "lookup")),
    )


def test_backfill_is_the_same_whatever_the_order_repetition_or_interruption(spark, scratch_dir, small_dir):
    from taxilens.sources.tables import trips_in

    trips = trips_in(spark, small_dir)
    months = ["2023-11", "2023-12", "2024-01", "2024-02", "2024-03", "2024-04"]

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))

    plain = _warehouse(scratch_dir, "plain")
    want = rows(refresh.backfill_months(spark, trips, plain, os.path.join(scratch_dir, "plain-progress"), months))

    shuffled = _warehouse(scratch_dir, "shuffled")
    progress = os.path.join(scratch_dir, "shuffled-progress")
    # A stopped run: February's trip partition was loaded but never recorded as complete.
    refresh.load_month_partition(spark, refresh.file_rows(trips, "2024-02"), shuffled.trip_table, shuffled.trip_location, "2024-02")
    refresh.backfill_months(spark, trips, shuffled, progress, list(reversed(months[2:])))
    refresh.backfill_months(spark, trips, shuffled, progress, months)  # completed months are skipped
    got = refresh.backfill_months(spark, trips, shuffled, progress, months[:3], redo_completed=True)
    assert rows(refresh.published_rollup(spark, shuffled, months)) == want
    assert rows(got) == [r for r in want if (r[0], r[1]) in {(2023, 11), (2023, 12), (2024, 1)}]


def test_monthly_refresh_twice_gives_identical_tables(spark, scratch_dir, small_dir):
    from taxilens.sources.tables import trips_in, zones_in

    trips, zones = trips_in(spark, small_dir), zones_in(spark, small_dir)
    wh = _warehouse(scratch_dir, "refresh")
    first = refresh.monthly_refresh(spark, trips, zones, wh, "2024-01")
    snapshot = (sorted(map(str, first.partition.collect())), sorted(map(str, first.report.collect())))
    second = refresh.monthly_refresh(spark, trips, zones, wh, "2024-01")
    assert (sorted(map(str, second.partition.collect())), sorted(map(str, second.report.collect()))) == snapshot
    assert first.excluded_rows == second.excluded_rows > 0
    assert first.file_rows == trips.where(F.col("source_file") == "raw/2024-01.csv").count()
    assert second.partition.count() == first.file_rows - first.excluded_rows


def test_raw_csv_files_read_in_place_match_the_line_parser(spark, scratch_dir, small_dir):
    from taxilens.sources import raw_files
    from taxilens.sources.tables import csv_lines_in

    lines = csv_lines_in(spark, small_dir)
    by_file = {}
    for r in lines.select("file_name", "line_number", "line").collect():
        by_file.setdefault(r["file_name"], []).append((r["line_number"], r["line"]))
    root = os.path.join(scratch_dir, "landing")
    for name, rows in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(text for _, text in sorted(rows)) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")  # force several splits per file
    try:
        read = raw_files.read_lines(spark, root)
        got_lines = sorted((r["file_name"], r["line_number"], r["line"]) for r in read.collect())
        parsed = sorted(map(str, raw_files.scan_trip_csv(spark, root).collect()))
        month = sorted(map(str, raw_files.scan_month_files(spark, root, "2024-01").collect()))
        nothing = raw_files.scan_month_files(spark, root, "2030-01").count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got_lines == sorted((r["file_name"], r["line_number"], r["line"]) for r in lines.collect())
    assert parsed == sorted(map(str, csv_lines.parse_trip_csv(lines).collect()))
    assert month == sorted(map(str, csv_lines.read_month_file(lines, "2024-01").collect()))
    assert nothing == 0
