"""Parsing raw monthly trip CSV text into typed trip rows.

Input is one row per line of the raw files: ``file_name, line_number, line``
(line 1 of every file is its header). Headers differ between months in case,
column order and trailing columns, so fields bind to columns by header name.
All parsing is expressed with built-in column functions, so it runs inside
whole-stage code generation on the executors:

* each file's header is reduced to one small row holding, per trip column,
  the 1-based position of that column in the header (0 when absent); that
  table has one row per file and is broadcast after a size check (a salted
  shuffle join otherwise);
* each data line is split at every comma, surrounding double quotes are
  removed, empty fields become NULL, and each trip column picks its field by
  position;
* values are parsed with ``try_`` functions, so a malformed value becomes NULL
  and the row is kept.

Timestamps are accepted as ``YYYY-MM-DD HH:MM:SS`` or
``MM/DD/YYYY hh:mm:ss AM|PM`` and built as wall-clock ``TIMESTAMP_NTZ``
values with no time-zone conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from taxilens.operators.lookup import join_lookup
from taxilens.sources.tables import TRIP_SCHEMA
from taxilens.workspace import ensure_checkpoint_dir

# Header names of the trip columns (matched case-insensitively), output name and kind.
CSV_COLUMNS: list[tuple[str, str, str]] = [
    ("VendorID", "vendor_id", "int"),
    ("tpep_pickup_datetime", "pickup_ts", "timestamp"),
    ("tpep_dropoff_datetime", "dropoff_ts", "timestamp"),
    ("passenger_count", "passenger_count", "int"),
    ("trip_distance", "trip_distance", "decimal"),
    ("RatecodeID", "ratecode_id", "int"),
    ("store_and_fwd_flag", "store_and_fwd_flag", "text"),
    ("PULocationID", "pu_location_id", "int"),
    ("DOLocationID", "do_location_id", "int"),
    ("payment_type", "payment_type", "int"),
    ("fare_amount", "fare_amount", "decimal"),
    ("extra", "extra", "decimal"),
    ("mta_tax", "mta_tax", "decimal"),
    ("tip_amount", "tip_amount", "decimal"),
    ("tolls_amount", "tolls_amount", "decimal"),
    ("improvement_surcharge", "improvement_surcharge", "decimal"),
    ("total_amount", "total_amount", "decimal"),
    ("congestion_surcharge", "congestion_surcharge", "decimal"),
    ("airport_fee", "airport_fee", "decimal"),
]
EXPECTED_HEADER = [h.lower() for h, _, _ in CSV_COLUMNS]
PARSED_COLUMNS = ["file_name", "line_number"] + [out for _, out, _ in CSV_COLUMNS]
AMOUNT = DecimalType(12, 2)

_ISO_TS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)$"
_US_TS = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):([0-5]\d) ([AaPp][Mm])$"


def _idx(name: str) -> str:
    return f"_pos_{name}"


def split_fields(text: Column) -> Column:
    """Split a CSV line at every comma; strip surrounding double quotes."""
    return F.transform(F.split(text, ",", -1), lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))


def header_positions(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name``, the header field count, its lower-cased names, and per trip column its 1-based position (0 if absent)."""
    headers = lines.where(F.col("line_number") == 1).select(
        "file_name", F.transform(split_fields(F.col("line")), lambda f: F.lower(F.trim(f))).alias("header")
    )
    return headers.select(
        "file_name",
        F.size("header").alias("header_fields"),
        "header",
        *[F.array_position("header", F.lit(h.lower())).cast("int").alias(_idx(out)) for h, out, _ in CSV_COLUMNS],
    )


def parse_timestamp(value: Column) -> Column:
    """Wall-clock timestamp from either accepted layout; NULL when it does not parse."""
    iso = [F.regexp_extract(value, _ISO_TS, i) for i in range(1, 7)]
    us = [F.regexp_extract(value, _US_TS, i) for i in range(1, 8)]
    iso_ts = F.try_make_timestamp_ntz(
        iso[0].try_cast("int"), iso[1].try_cast("int"), iso[2].try_cast("int"),
        iso[3].try_cast("int"), iso[4].try_cast("int"), iso[5].try_cast("decimal(16,6)"),
    )
    h12 = us[3].try_cast("int")
    pm = F.upper(us[6]) == F.lit("PM")
    hour24 = F.when((h12 >= 1) & (h12 <= 12), (h12 % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0)))
    us_ts = F.try_make_timestamp_ntz(
        us[2].try_cast("int"), us[0].try_cast("int"), us[1].try_cast("int"),
        hour24, us[4].try_cast("int"), us[5].try_cast("decimal(16,6)"),
    )
    return (
        F.when(value.rlike(_ISO_TS), iso_ts)
        .when(value.rlike(_US_TS), us_ts)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def parse_value(raw: Column, kind: str) -> Column:
    """Typed value of one raw field (already NULL when empty)."""
    if kind == "int":
        return raw.try_cast("int")
    if kind == "decimal":
        return F.when(raw.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"), raw.try_cast(AMOUNT))
    if kind == "timestamp":
        return parse_timestamp(raw)
    return raw


def bound_lines(lines: DataFrame, max_broadcast_rows: int = 100_000) -> DataFrame:
    """Data lines (line_number > 1) with their fields and their file's header positions.

    Adds ``fields`` (array of raw field text, NULL for empty) and
    ``raw_<column>`` for each trip column.
    """
    headers = header_positions(lines)
    data = lines.where(F.col("line_number") > 1).select("file_name", "line_number", "line")
    # One header row per file: broadcast after a size check, else a salted
    # shuffle join (one file may hold a large share of all lines).
    carried = {c: c for c in headers.columns if c != "file_name"}
    joined = join_lookup(data, headers, "file_name", "file_name", carried, max_broadcast_rows=max_broadcast_rows)
    fields = F.transform(split_fields(F.col("line")), lambda f: F.nullif(f, F.lit("")))
    joined = joined.withColumn("fields", fields)
    raw = {
        f"raw_{out}": F.when(F.col(_idx(out)) > 0, F.get(F.col("fields"), F.col(_idx(out)) - 1))
        for _, out, _ in CSV_COLUMNS
    }
    return joined.withColumns(raw)


def parse_bound(bound: DataFrame) -> DataFrame:
    """Typed trip rows from :func:`bound_lines` output (blank lines dropped)."""
    return bound.where(F.col("line") != "").select(
        "file_name",
        "line_number",
        *[parse_value(F.col(f"raw_{out}"), kind).alias(out) for _, out, kind in CSV_COLUMNS],
    )


def parse_trip_csv(lines: DataFrame) -> DataFrame:
    """Typed trip rows, one per non-blank data line; malformed values become NULL."""
    return parse_bound(bound_lines(lines))


def line_reasons(bound: DataFrame) -> Column:
    """Sorted, distinct reasons a bound data line cannot be read cleanly (empty array when clean)."""
    blank = F.col("line") == ""
    n = F.size("fields")
    bad_ts = F.lit(False)
    bad_num = F.lit(False)
    for _, out, kind in CSV_COLUMNS:
        raw = F.col(f"raw_{out}")
        failed = raw.isNotNull() & parse_value(raw, kind).isNull()
        if kind == "timestamp":
            bad_ts = bad_ts | F.coalesce(failed, F.lit(False))
        elif kind in ("int", "decimal"):
            bad_num = bad_num | F.coalesce(failed, F.lit(False))
    reasons = F.array_compact(
        F.array(
            F.when(bad_num, F.lit("bad_number")),
            F.when(bad_ts, F.lit("bad_timestamp")),
            F.when(n < F.col("header_fields"), F.lit("too_few_fields")),
            F.when(n > F.col("header_fields"), F.lit("too_many_fields")),
        )
    )
    return F.when(blank, F.array(F.lit("blank"))).otherwise(reasons)


def malformed_csv_lines(lines: DataFrame) -> DataFrame:
    """Data lines with at least one reason, with the reasons and the original text."""
    bound = bound_lines(lines)
    return (
        bound.select("file_name", "line_number", line_reasons(bound).alias("reasons"), "line")
        .where(F.size("reasons") > 0)
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed columns and its reasons (for writing trips and quarantine in one pass)."""
    bound = bound_lines(lines)
    return bound.select(
        "file_name",
        "line_number",
        "line",
        line_reasons(bound).alias("reasons"),
        *[parse_value(F.col(f"raw_{out}"), kind).alias(out) for _, out, kind in CSV_COLUMNS],
    )


def csv_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: header differences from the expected trip columns and line counts by outcome."""
    headers = header_positions(lines).select(
        "file_name",
        F.array_sort(F.array_except(F.array(*[F.lit(h) for h in EXPECTED_HEADER]), F.col("header"))).alias("missing_columns"),
        F.array_sort(F.array_except(F.col("header"), F.array(*[F.lit(h) for h in EXPECTED_HEADER]))).alias("extra_columns"),
    )
    bound = bound_lines(lines)
    counts = bound.select("file_name", (F.col("line") == "").alias("blank"), line_reasons(bound).alias("reasons")).groupBy(
        "file_name"
    ).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(~F.col("blank") & (F.size("reasons") > 0)).alias("malformed_lines"),
        F.count_if(~F.col("blank")).alias("parsed_rows"),
    )
    out = headers.join(counts, "file_name", "left")
    return out.select(
        "file_name",
        F.regexp_extract("file_name", r"^raw/([^/]+)/", 1).alias("delivered_month"),
        "missing_columns",
        "extra_columns",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "blank_lines", "malformed_lines", "parsed_rows")],
    )


def month_lines(lines: DataFrame, month: str) -> DataFrame:
    """Lines of the files delivered for ``month`` (``raw/YYYY-MM/…``); the prefix test reaches the scan."""
    return lines.where(F.col("file_name").startswith(f"raw/{month}/"))


def read_month_file(lines: DataFrame, month: str) -> DataFrame:
    """Typed trip rows of month ``month``'s raw files, not filtered by pickup, with ``delivered_month``."""
    return parse_trip_csv(month_lines(lines, month)).withColumn("delivered_month", F.lit(month))


def as_trips(parsed: DataFrame) -> DataFrame:
    """Parsed rows under the names and types of the trips table; ``source_file`` is the raw file's name."""
    columns = [F.col(out).cast(TRIP_SCHEMA[name].dataType).alias(name) for name, out, _ in CSV_COLUMNS]
    return parsed.select(*columns, F.col("file_name").alias("source_file"))


def write_ingest(lines: DataFrame, trips_path: str, quarantine_path: str) -> None:
    """Parse ``lines`` once, appending typed rows to ``trips_path`` and malformed lines to ``quarantine_path``.

    The classified lines are checkpointed first (to the session's checkpoint
    folder), so both writes read one materialised result instead of parsing
    the text twice, and a lost executor recomputes only its own part.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    classified = classify_lines(lines).checkpoint(eager=True)
    classified.where(F.col("line") != "").select(*PARSED_COLUMNS).write.mode("append").parquet(trips_path)
    classified.where(F.size("reasons") > 0).select("file_name", "line_number", "reasons", "line").write.mode(
        "append"
    ).parquet(quarantine_path)
