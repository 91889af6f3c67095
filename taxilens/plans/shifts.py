"""Lasting changes in how many trips a zone has per day.

Trips are counted per zone and day first; what is searched is one number per zone and day.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.calendar import in_date_range
from taxilens.plans.report import PICKUP


def best_runs(y: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """First positions of the runs, after the first one, that divide ``y`` at the least cost.

    The cost is the squared distance of all values from their run's mean, and
    ``penalty`` for every run but the first. Runs have ``shortest`` values or more. Of
    equally good divisions the one with fewest runs counts, then the one with the earliest runs.
    """
    total, square = np.r_[0.0, np.cumsum(y)], np.r_[0.0, np.cumsum(y * y)]
    alike = 1e-9 * (square[-1] + penalty)
    # The best division of the first values, by their number: cost and where its runs begin.
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (-penalty, ())}
    for end in range(min(shortest, len(y)), len(y) + 1):
        begins = np.array([b for b in best if b == 0 or end - b >= shortest])
        within = square[end] - square[begins] - (total[end] - total[begins]) ** 2 / (end - begins)
        costs = within + penalty + np.array([best[b][0] for b in begins])
        ties = [best[b][1] + (int(b),) for b in begins[costs <= costs.min() + alike]]
        best[end] = (costs.min(), min(ties, key=lambda runs: (len(runs), runs)))
    return list(best[len(y)][1][1:])


def demand_shifts(trips: DataFrame, first_day: dt.date = dt.date(2023, 11, 1), last_day: dt.date = dt.date(2024, 4, 30), shortest: int = 14) -> DataFrame:
    """Days on which a pickup zone's daily trips changed for good, with the daily trips before and after.

    The weekly pattern (the zone's mean for the same weekday) is taken out first. A change
    counts if it explains more than chance does: more than ``5 ln(days)`` times the
    variance from day to day. Zones without a change have no row.
    """
    days = (last_day - first_day).days + 1
    counted = trips.where(in_date_range(PICKUP, first_day, last_day) & F.col("PULocationID").isNotNull())
    daily = counted.groupBy(F.col("PULocationID").alias("pu_location_id"), F.date_diff(F.to_date(PICKUP), F.lit(first_day)).alias("day")).agg(F.count("*").alias("n"))

    def search(zone: pd.DataFrame) -> pd.DataFrame:
        n = np.bincount(zone["day"], zone["n"], days)
        weekday = np.arange(days) % 7
        y = n - (np.bincount(weekday, n) / np.bincount(weekday))[weekday]
        spread = np.mean(np.diff(y) ** 2) / 2 if days > 1 else 0.0
        runs = [0, *best_runs(y, shortest, 5 * np.log(days) * spread), days]
        means = [n[a:b].mean() for a, b in zip(runs, runs[1:])]
        found = [(zone["pu_location_id"].iloc[0], first_day + dt.timedelta(days=at), before, after) for at, before, after in zip(runs[1:-1], means, means[1:])]
        return pd.DataFrame(found, columns=["pu_location_id", "shift_date", "trips_per_day_before", "trips_per_day_after"])

    return daily.groupBy("pu_location_id").applyInPandas(search, "pu_location_id int, shift_date date, trips_per_day_before double, trips_per_day_after double")
