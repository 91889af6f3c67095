"""Data-quality checks on delivered trip records and on the zone lookup.

Row-level checks are plain column predicates evaluated in one pass; per-file
summaries are a single hash aggregate keyed by ``source_file`` (a handful of
files, each combined map-side before the shuffle). Record identity for
repeats is "all columns except ``source_file``": grouping on those columns
treats NULL as equal to NULL and compares numbers exactly, and the partial
aggregate collapses copies before the shuffle, so even a record repeated
across a third of all rows reaches the reducer as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from taxilens.functions import as_money, file_month, pickup_month_key
from taxilens.operators.lookup import checked_lookup, join_lookup
from taxilens.sources.tables import FARE_COMPONENTS, TRIP_COLUMNS, TRIP_SCHEMA, TRIP_TABLE_COLUMNS

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The eight per-file checks, in report order.
CHECKS = [
    "no_pickup",
    "outside_file_month",
    "bad_dropoff",
    "unknown_pickup_zone",
    "unknown_dropoff_zone",
    "zero_distance",
    "negative_total",
    "no_total",
]


def no_pickup() -> Column:
    return F.col(PICKUP).isNull()


def outside_file_month() -> Column:
    """Pickup present and not in the month named by ``source_file`` (never true for a NULL pickup)."""
    return F.col(PICKUP).isNotNull() & F.coalesce(pickup_month_key(PICKUP) != file_month("source_file"), F.lit(True))


def bad_dropoff() -> Column:
    return F.col(DROPOFF).isNull() | (F.col(PICKUP).isNotNull() & (F.col(DROPOFF) < F.col(PICKUP)))


def no_total() -> Column:
    return F.col("total_amount").isNull()


# --- quarantine -----------------------------------------------------------------

def classify_trips(trips: DataFrame) -> DataFrame:
    """Every trip row with ``status`` (accepted / quarantined) and its sorted ``reasons``."""
    reasons = F.array_compact(
        F.array(
            F.when(bad_dropoff(), F.lit("bad_dropoff")),
            F.when(no_pickup(), F.lit("no_pickup")),
            F.when(no_total(), F.lit("no_total")),
            F.when(outside_file_month(), F.lit("outside_file_month")),
        )
    )
    out = trips.select(*TRIP_TABLE_COLUMNS, reasons.alias("reasons"))
    status = F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("quarantined"))
    return out.select(*TRIP_TABLE_COLUMNS, status.alias("status"), "reasons")


REASONS_SCHEMA = StructType([*TRIP_SCHEMA.fields, StructField("reasons", ArrayType(StringType()), True)])


def write_quarantine(trips: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write accepted trips as one table, and as another those that failed a check, with their reasons."""
    classified = classify_trips(trips)
    classified.where(F.col("status") == "accepted").select(*TRIP_TABLE_COLUMNS).write.mode("overwrite").parquet(accepted_path)
    classified.where(F.col("status") == "quarantined").select(*TRIP_TABLE_COLUMNS, "reasons").write.mode("overwrite").parquet(quarantine_path)


def read_classified(spark: SparkSession, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Both tables that :func:`write_quarantine` wrote as one, with ``status`` (works when either is empty)."""
    accepted = spark.read.schema(TRIP_SCHEMA).parquet(accepted_path).withColumn("reasons", F.array().cast("array<string>"))
    tables = {"accepted": accepted, "quarantined": spark.read.schema(REASONS_SCHEMA).parquet(quarantine_path)}
    parts = [table.select(*TRIP_TABLE_COLUMNS, F.lit(status).alias("status"), "reasons") for status, table in tables.items()]
    return parts[0].union(parts[1])


# --- per-file checks ----------------------------------------------------------------

def _known(df: DataFrame, zones: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` plus boolean ``flag``: whether ``key`` is a LocationID of the lookup."""
    ids = zones.select("LocationID", F.lit(True).alias("known"))
    joined = join_lookup(df, ids, key, "LocationID", {"known": flag})
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def trip_quality_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per delivered file and each of the eight checks: rows failing it, and the file's rows."""
    base = trips.select("source_file", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance", "total_amount")
    base = _known(_known(base, zones, "PULocationID", "pu_known"), zones, "DOLocationID", "do_known")
    conditions = {
        "no_pickup": no_pickup(),
        "outside_file_month": outside_file_month(),
        "bad_dropoff": bad_dropoff(),
        "unknown_pickup_zone": ~F.col("pu_known"),
        "unknown_dropoff_zone": ~F.col("do_known"),
        "zero_distance": F.col("trip_distance") == 0,
        "negative_total": F.col("total_amount") < 0,
        "no_total": no_total(),
    }
    per_file = base.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"), *[F.count_if(c).alias(n) for n, c in conditions.items()]
    )
    long = per_file.unpivot(["source_file", "total_rows"], CHECKS, "check", "failed_rows")
    return long.select("source_file", "check", F.col("failed_rows").cast("bigint"), "total_rows")


def late_arriving_trips(trips: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from their file's month (NULL pickups included), per file and pickup month."""
    late = trips.where(F.col(PICKUP).isNull() | outside_file_month())
    return late.groupBy(
        "source_file",
        F.year(PICKUP).cast("int").alias("pickup_year"),
        F.month(PICKUP).cast("int").alias("pickup_month"),
    ).agg(F.count(F.lit(1)).alias("row_count"))


def total_amount_mismatches(trips: DataFrame) -> DataFrame:
    """Per file: rows whose total differs from the exact sum of its components (NULL as 0) by more than 0.005."""
    parts = sum((F.coalesce(as_money(c), F.lit(0).cast("decimal(18,2)")) for c in FARE_COMPONENTS[1:]), F.coalesce(as_money(FARE_COMPONENTS[0]), F.lit(0).cast("decimal(18,2)")))
    diff = as_money("total_amount") - parts
    mismatch = F.col("total_amount").isNotNull() & (F.abs(diff) > F.lit(0.005))
    return trips.groupBy("source_file").agg(
        F.count("total_amount").alias("checked_rows"),
        F.count_if(mismatch).alias("mismatched_rows"),
        F.coalesce(F.sum(F.when(mismatch, diff)), F.lit(0).cast("decimal(18,2)")).cast("double").alias("total_difference"),
    )


def unknown_zone_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and drop-off ids (NULL included) missing from the lookup, with trips and exact revenue.

    Both roles come from one scan: each row is expanded into its two roles,
    and the partial aggregate collapses them to one row per (role, id) per
    task before the shuffle. The anti join then runs on that small result.
    """
    roles = trips.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
            )
        ).alias("r"),
        "total_amount",
    ).select("r.role", "r.location_id", "total_amount")
    per_id = roles.groupBy("role", "location_id").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum(as_money("total_amount")).alias("rev")
    )
    ids, small = checked_lookup(zones, "LocationID")
    known = ids.select(F.col("LocationID").alias("known_id"))
    if small:
        known = F.broadcast(known)
    missing = per_id.join(known, per_id.location_id == known.known_id, "left_anti")
    return missing.select("role", "location_id", "trip_count", F.col("rev").cast("double").alias("total_revenue"))


# --- repeated records --------------------------------------------------------------

#: Trip rows that one task compares with each other.
TASK_ROWS = 500_000


def copies_together(trips: DataFrame) -> DataFrame:
    """The same rows with a hash of their record, ``record``, dealt so that copies meet in one task.

    There are as many tasks as make about ``TASK_ROWS`` rows each, so what a task
    holds does not grow with the table. Group by ``record`` and the columns.
    """
    tasks = max(trips.sparkSession.sparkContext.defaultParallelism, trips.count() // TASK_ROWS + 1)
    return trips.withColumn("record", F.xxhash64(*TRIP_COLUMNS)).repartition(tasks, "record")


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per distinct record, kept with its earliest delivering file and its number of copies."""
    return copies_together(trips).groupBy("record", *TRIP_COLUMNS).agg(
        F.min("source_file").alias("source_file"), F.count(F.lit(1)).alias("copies")
    ).select(*TRIP_TABLE_COLUMNS, "copies")


def repeated_trip_records(trips: DataFrame) -> DataFrame:
    """Per file: rows, distinct records, repeats within the file, and records already sent in an earlier file."""
    per_file = copies_together(trips).groupBy("record", *TRIP_COLUMNS, "source_file").agg(F.count(F.lit(1)).alias("n"))
    first_file = F.min("source_file").over(Window.partitionBy("record", *TRIP_COLUMNS))
    tagged = per_file.select("source_file", "n", (F.col("source_file") > first_file).alias("resent"))
    out = tagged.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if("resent").alias("resent_records"),
    )
    return out.select(
        "source_file", "total_rows", "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "resent_records",
    )


# --- the zone lookup -------------------------------------------------------------------

# Zone texts that stand for "no real zone".
PLACEHOLDER_ZONES = ["N/A", "Unknown"]


def zone_lookup_issues(zones: DataFrame) -> DataFrame:
    """One row per (location_id, issue) found in the lookup; no rows when it is clean."""
    by_id = Window.partitionBy("LocationID")
    by_zone = Window.partitionBy("Zone")
    by_folded = Window.partitionBy(F.lower("Zone"))
    flagged = zones.select(
        "LocationID",
        F.array_compact(
            F.array(
                F.when(F.count(F.lit(1)).over(by_id) > 1, F.lit("repeated_id")),
                F.when(F.col("Borough").isNull(), F.lit("null_borough")),
                F.when(F.col("Zone").isNull(), F.lit("null_zone")),
                F.when(F.col("Zone").isin(*PLACEHOLDER_ZONES), F.lit("placeholder_zone")),
                F.when(F.col("Zone").rlike(r"^\s|\s$"), F.lit("untrimmed_zone")),
                F.when(F.col("Zone").isNotNull() & (F.size(F.collect_set("LocationID").over(by_zone)) > 1), F.lit("shared_zone")),
                F.when(F.col("Zone").isNotNull() & (F.size(F.collect_set("Zone").over(by_folded)) > 1), F.lit("case_variant_zone")),
            )
        ).alias("issues"),
    )
    return flagged.select(F.col("LocationID").alias("location_id"), F.explode("issues").alias("issue")).distinct()
