"""Column-level building blocks: calendar columns, periods, exact measures, text parsing."""

from taxilens.functions.calendar import (
    DAY_NAMES,
    calendar_columns,
    day_name,
    day_type,
    file_month,
    in_date_range,
    in_month,
    iso_dow,
    month_bounds,
    month_days,
    months_between,
    name_of_iso_dow,
    parse_month,
    pickup_month_key,
)
from taxilens.functions.money import as_money, exact_mean, exact_sum

__all__ = [
    "DAY_NAMES",
    "as_money",
    "calendar_columns",
    "day_name",
    "day_type",
    "exact_mean",
    "exact_sum",
    "file_month",
    "in_date_range",
    "in_month",
    "iso_dow",
    "month_bounds",
    "month_days",
    "months_between",
    "name_of_iso_dow",
    "parse_month",
    "pickup_month_key",
]
