"""Exact money and distance measures.

Amounts arrive as doubles holding two decimals. Summing doubles makes the
result depend on partitioning and row order, so sums run over
``DECIMAL(18,2)`` (exact, order independent) and turn into ``double`` only
at the end. Means divide that exact sum by the count of non-NULL values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c: Column | str) -> Column:
    """Round a two-decimal double to an exact decimal."""
    return _c(c).cast(MONEY)


def exact_sum(c: Column | str) -> Column:
    """Sum of non-NULL values as double; NULL when the group has none."""
    return F.sum(as_money(c)).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Mean of non-NULL values, from an exact sum; NULL when there are none."""
    return (F.sum(as_money(c)).cast("double") / F.count(_c(c))).cast("double")
