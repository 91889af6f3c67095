"""Calendar columns and reporting-period predicates on wall-clock pickup times.

Pickup times are wall-clock ``TIMESTAMP_NTZ`` values: no time-zone or
daylight-saving shift is ever applied. Every function here returns a Spark
``Column`` so that it stays inside whole-stage code generation, and period
predicates compare the raw timestamp against literals so that Catalyst pushes
them into the Parquet scan as ``PushedFilters``.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first; position + 1 is the ISO weekday number.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

WEEKEND = "Weekend"
WEEKDAY = "Weekday"

_PERIOD = re.compile(r"^(\d{4})-(\d{2})$")


def parse_month(month: str) -> tuple[int, int]:
    """``'YYYY-MM'`` → ``(year, month)``; raises ``ValueError`` on anything else."""
    m = _PERIOD.match(month or "")
    if not m or not 1 <= int(m.group(2)) <= 12:
        raise ValueError(f"month must look like YYYY-MM, got {month!r}")
    return int(m.group(1)), int(m.group(2))


def month_bounds(month: str) -> tuple[_dt.datetime, _dt.datetime]:
    """First instant of ``month`` and first instant of the next month."""
    y, m = parse_month(month)
    start = _dt.datetime(y, m, 1)
    end = _dt.datetime(y + (m == 12), m % 12 + 1, 1)
    return start, end


def month_days(month: str) -> list[_dt.date]:
    """Every calendar date of ``month``."""
    start, end = month_bounds(month)
    return [(start + _dt.timedelta(days=i)).date() for i in range((end - start).days)]


def months_between(first: str, last: str) -> list[str]:
    """Inclusive list of ``YYYY-MM`` periods from ``first`` to ``last``."""
    y, m = parse_month(first)
    ly, lm = parse_month(last)
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def ntz_literal(value: _dt.datetime) -> Column:
    """A wall-clock timestamp literal (folded to a constant by Catalyst)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def between_instants(ts: Column | str, start: _dt.datetime, end: _dt.datetime) -> Column:
    """``start <= ts < end``; NULL timestamps are in no range."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= ntz_literal(start)) & (ts < ntz_literal(end))


def in_month(ts: Column | str, month: str) -> Column:
    """Pickup lies in calendar month ``month`` (``YYYY-MM``)."""
    start, end = month_bounds(month)
    return between_instants(ts, start, end)


def in_date_range(ts: Column | str, first_day: _dt.date, last_day: _dt.date) -> Column:
    """Pickup lies between two dates, both inclusive."""
    start = _dt.datetime.combine(first_day, _dt.time())
    end = _dt.datetime.combine(last_day + _dt.timedelta(days=1), _dt.time())
    return between_instants(ts, start, end)


def iso_dow(ts: Column | str) -> Column:
    """Monday 1 … Sunday 7 (Spark's ``dayofweek`` starts on Sunday)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.weekday(F.to_date(ts)) + 1).cast("int")


def name_of_iso_dow(dow: Column | str) -> Column:
    """Full English day name of an ISO weekday number (1 = Monday)."""
    dow = F.col(dow) if isinstance(dow, str) else dow
    # ``get`` is 0-based and NULL-safe; ``element_at`` on a literal array
    # returns the last element for a NULL index.
    return F.get(F.array(*[F.lit(d) for d in DAY_NAMES]), dow - 1)


def day_name(ts: Column | str) -> Column:
    """Full English day name, from a fixed list rather than a locale."""
    return name_of_iso_dow(iso_dow(ts))


def day_type(ts: Column | str) -> Column:
    """``'Weekend'`` on Saturday and Sunday, otherwise ``'Weekday'`` (NULL included)."""
    return F.when(iso_dow(ts).isin(6, 7), F.lit(WEEKEND)).otherwise(F.lit(WEEKDAY))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """All calendar columns derived from one timestamp, for ``withColumns``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return {
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "trip_date": F.to_date(ts),
        "hour": F.hour(ts).cast("int"),
        "day_name": day_name(ts),
        "iso_dow": iso_dow(ts),
        "day_type": day_type(ts),
    }


def file_month(source_file: Column | str) -> Column:
    """``'YYYY-MM'`` of a delivered file name such as ``raw/2024-01.csv``."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.nullif(F.regexp_extract(c, r"(\d{4}-\d{2})", 1), F.lit(""))


def pickup_month_key(ts: Column | str) -> Column:
    """``'YYYY-MM'`` key of a pickup, for comparing against a file's month (NULL for a NULL pickup)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def hour_start(ts: Column | str) -> Column:
    """The wall-clock hour a timestamp falls in, as ``TIMESTAMP_NTZ`` (no zone or daylight-saving shift)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def wall_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, ignoring the session time zone.

    Differences of these values are true wall-clock durations: unlike
    ``timestamp_diff``, which goes through the session zone, they never gain
    or lose an hour across a daylight-saving change.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    as_utc = F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
        F.extract(F.lit("SECONDS"), ts), F.lit("UTC"),
    )
    return F.unix_micros(as_utc)


def period_keys(ts: Column | str) -> dict[str, Column]:
    """Text keys of a wall-clock timestamp: ``day`` (``YYYY-MM-DD``), ``period`` (``YYYY-MM``), ``year`` and ``month`` (two digits).

    Built from the calendar fields, not from ``date_format`` on the timestamp,
    so no session time zone is involved.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    present = ts.isNotNull()
    return {
        "day": F.to_date(ts).cast("string"),
        "period": F.when(present, F.format_string("%04d-%02d", F.year(ts), F.month(ts))),
        "year": F.when(present, F.format_string("%04d", F.year(ts))),
        "month": F.when(present, F.format_string("%02d", F.month(ts))),
    }
