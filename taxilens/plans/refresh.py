"""The monthly data path: publish a month's trips, its rollup, the lookup and the report.

Every step replaces exactly what it owns: partition M of the trip table,
partition M of the rollup table, the whole lookup table and partition M of
the report table. A rerun, or a restart after a stop at any point, therefore
leaves the same tables and no duplicates. Rows of month M's file whose pickup
lies outside M (late, bogus or NULL pickups) are excluded and counted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions import in_month, parse_month
from taxilens.plans.report import monthly_report
from taxilens.plans.rollup import ROLLUP_COLUMNS, od_rollup
from taxilens.sources.csv_lines import as_trips, read_month_file
from taxilens.sources.tables import TRIP_TABLE_COLUMNS
from taxilens.sources.warehouse import create_month_table, month_partition, replace_month
from taxilens.sources.zone_lookup import (
    CatalogTable,
    JdbcTable,
    as_trip_lookup,
    publish_zone_lookup,
    read_published_lookup,
)
from taxilens.workspace import materialize

PICKUP = "tpep_pickup_datetime"


@dataclass(frozen=True)
class Warehouse:
    """Where the monthly path publishes: three month-partitioned catalog tables and the lookup."""

    trip_table: str
    trip_location: str
    rollup_table: str
    rollup_location: str
    report_table: str
    report_location: str
    lookup: JdbcTable | CatalogTable


@dataclass
class RefreshResult:
    month: str
    file_rows: int
    excluded_rows: int
    partition: DataFrame
    report: DataFrame


def file_rows(trips: DataFrame, month: str) -> DataFrame:
    """The rows delivered in month ``month``'s file, ``raw/YYYY-MM.csv``."""
    parse_month(month)
    return trips.where(F.col("source_file") == F.lit(f"raw/{month}.csv"))


def load_month_partition(
    spark: SparkSession, rows: DataFrame, table: str, location: str, month: str, count_excluded: bool = True
) -> int | None:
    """Load ``rows`` into partition ``month`` of ``table`` (created if missing); return rows left out.

    Only rows whose pickup lies in ``month`` are loaded; the partition is
    replaced as a whole, so loading twice leaves no duplicates and loading no
    rows leaves it empty. Other partitions are never touched. Counting the
    rows left out costs a second pass over ``rows``; with
    ``count_excluded=False`` it is skipped and ``None`` is returned.
    """
    if not count_excluded:
        _replace_with_month_rows(spark, rows, table, location, month)
        return None
    return load_month_rows(spark, rows, table, location, month)[1]


def _replace_with_month_rows(spark: SparkSession, rows: DataFrame, table: str, location: str, month: str) -> DataFrame:
    rows = rows.select(*TRIP_TABLE_COLUMNS)
    create_month_table(spark, table, rows, location)
    replace_month(spark, table, rows.where(in_month(PICKUP, month)), month)
    return rows


def load_month_rows(spark: SparkSession, rows: DataFrame, table: str, location: str, month: str) -> tuple[int, int]:
    """Like :func:`load_month_partition`; returns ``(rows given, rows left out)`` from one counting pass."""
    rows = _replace_with_month_rows(spark, rows, table, location, month)
    inside = F.coalesce(in_month(PICKUP, month), F.lit(False))
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(~inside).alias("out")).first()
    return counts["n"], counts["out"]


def publish_rollup_month(spark: SparkSession, warehouse: Warehouse, month: str) -> None:
    """Recompute partition ``month`` of the rollup table from the published trip partition."""
    trips = month_partition(spark, warehouse.trip_table, month)
    rollup = od_rollup(trips).select(*ROLLUP_COLUMNS)
    create_month_table(spark, warehouse.rollup_table, rollup, warehouse.rollup_location)
    replace_month(spark, warehouse.rollup_table, rollup.drop("year", "month"), month)


def publish_report_month(spark: SparkSession, warehouse: Warehouse, month: str) -> DataFrame:
    """Compute the month's report from the published tables and store it as partition ``month``."""
    trips = month_partition(spark, warehouse.trip_table, month)
    zones = as_trip_lookup(read_published_lookup(spark, warehouse.lookup))
    report = monthly_report(trips, zones, month)
    create_month_table(spark, warehouse.report_table, report, warehouse.report_location)
    replace_month(spark, warehouse.report_table, report, month)
    return month_partition(spark, warehouse.report_table, month).drop("year", "month")


def monthly_refresh(spark: SparkSession, trips: DataFrame, zones: DataFrame, warehouse: Warehouse, month: str) -> RefreshResult:
    """Run the whole monthly path for ``month`` from the trip rows of its file and the lookup."""
    return publish_month(spark, file_rows(trips, month), zones, warehouse, month)


def raw_month_refresh(spark: SparkSession, lines: DataFrame, zones: DataFrame, warehouse: Warehouse, month: str) -> RefreshResult:
    """Run the whole monthly path for ``month`` from the lines of its raw CSV files and the lookup.

    The text is parsed once, into a table that the counts and the partition are taken from.
    """
    rows = materialize(as_trips(read_month_file(lines, month)), "month-rows")
    return publish_month(spark, rows, zones, warehouse, month)


def publish_month(spark: SparkSession, rows: DataFrame, zones: DataFrame, warehouse: Warehouse, month: str) -> RefreshResult:
    """Publish the trips of ``rows`` that lie in ``month``, their rollup, the lookup and the report."""
    given, excluded = load_month_rows(spark, rows, warehouse.trip_table, warehouse.trip_location, month)
    publish_rollup_month(spark, warehouse, month)
    publish_zone_lookup(zones, warehouse.lookup)
    report = publish_report_month(spark, warehouse, month)
    partition = month_partition(spark, warehouse.trip_table, month)
    return RefreshResult(month, given, excluded, partition, report)


# --- backfill ---------------------------------------------------------------

def completed_months(spark: SparkSession, progress_path: str) -> set[str]:
    """Months recorded as complete in the progress log at ``progress_path``."""
    try:
        log = spark.read.parquet(progress_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise
    return {r["month"] for r in log.select("month").distinct().collect()}


def record_completed(spark: SparkSession, progress_path: str, month: str) -> None:
    """Append ``month`` to the progress log (written after its partitions are published)."""
    spark.createDataFrame([(month,)], "month string").withColumn("completed_at", F.current_timestamp()).write.mode(
        "append"
    ).parquet(progress_path)


def backfill_months(
    spark: SparkSession,
    trips: DataFrame,
    warehouse: Warehouse,
    progress_path: str,
    months: list[str],
    redo_completed: bool = False,
) -> DataFrame:
    """Publish trip and rollup partitions for every month in ``months`` and return the rollup table.

    A month already in the progress log is skipped unless ``redo_completed``;
    a month stopped part-way has no log entry and is simply redone. Each
    month's partitions are replaced, never added to, so any order, repetition
    or interruption of the runs gives the same rollup.
    """
    done = set() if redo_completed else completed_months(spark, progress_path)
    for month in months:
        if month in done:
            continue
        load_month_partition(
            spark, file_rows(trips, month), warehouse.trip_table, warehouse.trip_location, month, count_excluded=False
        )
        publish_rollup_month(spark, warehouse, month)
        record_completed(spark, progress_path, month)
        done.add(month)
    return published_rollup(spark, warehouse, months)


def published_rollup(spark: SparkSession, warehouse: Warehouse, months: list[str]) -> DataFrame:
    """The rollup table restricted to ``months``, in rollup column order."""
    keys = [parse_month(m) for m in months]
    cond = F.lit(False)
    for y, m in keys:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return spark.table(warehouse.rollup_table).where(cond).select(*ROLLUP_COLUMNS)
