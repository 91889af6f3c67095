"""Link all pairs of vectors whose cosine similarity reaches a threshold, by cover trees.

Vectors are scaled to length one, where a cosine is a distance. Each part of the
vectors is a cover tree: nodes of one level cover their members within a radius, and
the radius halves from level to level. Two parts are compared by going down both
trees together. A pair of nodes is left out as soon as the distance of their centres
exceeds both covering radii and the threshold's distance; single vectors that remain
are compared exactly, in double precision.

Equal vectors are folded into one first and counted with their number. A task returns
how many links each vector has and a spanning forest of its links, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.components import groups
from taxilens.llm.rows import ROW, settled
from taxilens.llm.vector_search import usable

#: Covering radii below the root.
RADII = (0.5, 0.25)
#: Rounding of single precision, which only finds the node pairs to look into.
SLACK = 1e-3
#: Vectors of a block whose distances are held at a time.
BLOCK = 1024


class Node:
    """A centre, the vectors it covers, their largest distance from it, and the nodes of the next level."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: int, radii: tuple[float, ...]):
        self.rows, self.centre = rows, centre
        self.radius = float(np.sqrt(max(0.0, 2 - 2 * float((points[rows] @ points[centre]).min())))) if len(rows) > 1 else 0.0
        self.children = cover(points, rows, radii) if radii and len(rows) > 1 else []


def cover(points: np.ndarray, rows: np.ndarray, radii: tuple[float, ...]) -> list[Node]:
    """Nodes whose centres lie further apart than the first radius and cover all ``rows`` within it."""
    near, nodes = 1 - radii[0] ** 2 / 2, []
    while len(rows):
        some = rows[:BLOCK]
        close = points[some] @ points[some].T >= near
        free = np.ones(len(some), bool)
        centres = []
        for i in range(len(some)):
            if free[i]:
                centres.append(i)
                free &= ~close[i]
        centres = some[centres]
        cosine = points[rows] @ points[centres].T
        cosine[np.searchsorted(rows, centres), np.arange(len(centres))] = 2
        owner, covered = cosine.argmax(1), cosine.max(1) >= near
        order = np.argsort(owner[covered], kind="stable")
        for members in np.split(rows[covered][order], np.flatnonzero(np.diff(owner[covered][order])) + 1):
            nodes.append(Node(points, members, centres[owner[np.searchsorted(rows, members[0])]], radii[1:]))
        rows = rows[~covered]
    return nodes


def close_blocks(a: np.ndarray, b: np.ndarray, left: list[Node], right: list[Node], reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and of ``b`` that may hold close pairs; all such pairs are in one of the blocks."""
    centre, wide = b[[n.centre for n in right]], np.array([n.radius for n in right], np.float32)
    for low in range(0, len(left), BLOCK):
        some = left[low : low + BLOCK]
        cosine = a[[n.centre for n in some]] @ centre.T
        widest = min(2.0, max(n.radius for n in some) + float(wide.max()) + reach + SLACK)
        for i, j in zip(*np.nonzero(cosine >= 1 - widest**2 / 2)):
            one, other = some[i], right[j]
            if 2 - 2 * cosine[i, j] > (one.radius + other.radius + reach + SLACK) ** 2:
                continue
            if one.children and other.children:
                yield from close_blocks(a, b, one.children, other.children, reach)
            else:
                yield one.rows, other.rows


def links(a: np.ndarray, b: np.ndarray, times_a: np.ndarray, times_b: np.ndarray, same: bool, least: float) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """How many vectors each row of ``a`` and of ``b`` links with, and a spanning forest of the links.

    With ``same``, ``a`` and ``b`` are one part, and only ``a`` is counted.
    """
    count_a, count_b, forest = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64), []
    fast_a, fast_b = a.astype(np.float32), b.astype(np.float32)
    tree_a = cover(fast_a, np.arange(len(a)), RADII)
    tree_b = tree_a if same else cover(fast_b, np.arange(len(b)), RADII)
    for rows_a, rows_b in close_blocks(fast_a, fast_b, tree_a, tree_b, float(np.sqrt(2 - 2 * least))):
        for low in range(0, len(rows_a), BLOCK):
            some = rows_a[low : low + BLOCK]
            linked = a[some] @ b[rows_b].T >= least
            if same:
                linked |= some[:, None] == rows_b
            count_a[some] += linked @ times_b[rows_b]
            count_b[rows_b] += times_a[some] @ linked
            i, j = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
            linked = linked[np.ix_(i, j)]
            label, before = np.arange(len(i)), None
            while len(i) and (before is None or (label != before).any()):
                before = label
                across = np.where(linked, label[:, None], len(i)).min(0)
                label = np.minimum(label, np.where(linked, across, len(i)).min(1))
            if len(i):
                forest += [(some[i], some[i[label]], 0), (rows_b[j], some[i[across]], 1)]
    return count_a, count_b, forest


def vector_groups(vectors: DataFrame, least: float = 0.95, part_size: int = 8192) -> DataFrame:
    """For each row of ``vectors`` (row key, ``id``, ``vector``): ``n_links``, ``group_id`` and ``first``.

    ``n_links`` counts the other rows with a cosine of ``least`` or more, ``group_id``
    is the smallest id that links lead to. Vectors that are null, zero or not finite
    link with nothing, and vectors of different lengths never link.
    """
    wide = F.transform("vector", lambda x: x.cast("double"))
    valid = vectors.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)).select(ROW, wide.alias("vector"))
    distinct = settled(valid.groupBy("vector").agg(F.min(ROW).alias("row"), F.count("*").alias("times")))
    parts = distinct.count() // part_size + 1
    part = F.pmod(F.xxhash64("row"), F.lit(parts))
    met = distinct.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    pairs = met.select("row", "times", "vector", "part", F.size("vector").alias("length"), F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        points = table["vector"].combine_chunks().values.to_numpy().reshape(table.num_rows, -1)
        points = points / np.abs(points).max(1, keepdims=True)
        points /= np.sqrt((points * points).sum(1, keepdims=True))
        row, times, side = table["row"].to_numpy(), table["times"].to_numpy(), table["part"].to_numpy()
        same = table["low"][0].as_py() == table["high"][0].as_py()
        a = side == table["low"][0].as_py()
        b = a if same else ~a
        out = [(np.zeros(0, np.int64),) * 3]
        if a.any() and b.any():
            count_a, count_b, forest = links(points[a], points[b], times[a], times[b], same, least)
            out.append((row[a], row[a], count_a))
            if not same:
                out.append((row[b], row[b], count_b))
            out += [(row[b if second else a][x], row[a][y], np.zeros(len(x), np.int64)) for x, y, second in forest]
        return pa.table({name: np.concatenate(values) for name, values in zip(("a", "b", "n"), zip(*out))})

    found = settled(pairs.groupBy("low", "high", "length").applyInArrow(compare, "a long, b long, n long").where("a <> b or n > 0"))
    counts = found.where("a = b").groupBy("a").agg((F.sum("n") - 1).alias("n_links"))
    copies = valid.join(distinct.select("vector", "row"), "vector").select(ROW, "row")
    counted = copies.join(counts, F.col("row") == F.col("a")).select(ROW, "n_links")
    together = groups(vectors, found.select("a", "b").where("a <> b").union(copies))
    return together.join(counted, ROW, "left").withColumn("n_links", F.coalesce("n_links", F.lit(0)))
