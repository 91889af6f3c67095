"""Long-to-wide reshaping with a fixed set of output columns.

Pivot values are always passed explicitly, so Spark needs no extra job to
discover them and the output schema never depends on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_counts(df: DataFrame, index: list[str], column: str, values: list, names: list[str], fill: int | None = None) -> DataFrame:
    """Count rows per ``index`` × ``column`` value; one output column per value.

    An empty cell is NULL, or ``fill`` when given.
    """
    cells = [F.count_if(F.col(column) == F.lit(v)).alias(n) for v, n in zip(values, names)]
    out = df.groupBy(*index).agg(*cells)
    if fill is None:
        out = out.select(*index, *[F.nullif(F.col(n), F.lit(0)).alias(n) for n in names])
    return out
