"""Top-k and ranking over aggregated results.

Top-k keeps ``orderBy`` and ``limit`` adjacent so Catalyst plans a
``TakeOrderedAndProject``: each task keeps its own k best rows and only
those reach the final merge, so no partition ever holds the whole input.
Ranks within groups run on already-aggregated data (one row per group), whose
size is bounded by the key space, not by the trip count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, name: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULL last), ties by ``name`` ascending, NULL last."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(name).asc_nulls_last()).limit(k)


def rank_within(df: DataFrame, groups: list[str], order: list[Column], rank_col: str = "rank", dense: bool = False) -> DataFrame:
    """Add a 1-based ``row_number`` (or ``rank`` with gaps when ``dense``) within ``groups``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    fn = F.rank() if dense else F.row_number()
    return df.withColumn(rank_col, fn.over(w).cast("int"))


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered 1..k.

    Spark plans the filter on ``row_number`` as a group limit that prunes
    rows before the window sort completes.
    """
    return rank_within(df, groups, order, rank_col).where(F.col(rank_col) <= k)
