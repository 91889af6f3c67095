"""Short codes for vectors: each part of a vector is replaced by the number of a codebook entry.

A codebook per part position is trained by ball k-means. The parts that belong to an
entry form a ball around it, as wide as its farthest part. Only entries less than twice
that radius away are its neighbours. A part closer to its entry than half the way to
the nearest neighbour is in the ball's stable core and needs no comparison. The others
lie in rings: the farther out, the more neighbours can be nearer, and exact distances
are computed to those only. The results are those of comparing everything with everything.

Balls are formed per task, of the parts it holds. Positions are trained side by side on
the parts dealt over the cluster; between rounds only codes and sums of entries are kept.

All numbers are whole, so results don't depend on how rows are dealt. Ties go to the
lower entry. Without vectors or entries there are no codes; ids may be null or repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from taxilens.llm.vector_parts import as_table, in_parts, kept, moved, squared_distances, summed


@dataclass(frozen=True)
class Codes:
    """``members`` has ``id``, ``code`` (a byte per part) and ``error`` (squared distances, summed over parts).

    ``codebooks`` has one matrix per part position, a row per entry.
    """

    members: DataFrame
    codebooks: list[np.ndarray]


@dataclass(frozen=True)
class Surroundings:
    """For every entry all others by distance: their numbers and squared distances."""

    others: np.ndarray
    gaps: np.ndarray


def surroundings(entries: np.ndarray) -> Surroundings:
    apart = squared_distances(entries, entries)
    np.fill_diagonal(apart, -1)
    others = np.argsort(apart, axis=1, kind="stable")[:, 1:]
    return Surroundings(others.astype(np.uint8 if len(entries) <= 256 else np.int32), np.take_along_axis(apart, others, axis=1))


def reassigned(x: np.ndarray, own: np.ndarray, entries: np.ndarray, around: Surroundings) -> np.ndarray:
    """The nearest entry of every part, starting from the one it had; lower numbers win ties."""
    away = x.astype(np.int64) - entries[own]
    distance = (away * away).sum(1)
    order = np.argsort(own, kind="stable")
    new = own.copy()
    entry, first = np.unique(own[order], return_index=True)
    for a, members in zip(entry, np.split(order, first[1:])):
        # Half the way to a neighbour is within a part's distance if the squared gap is at most 4 times its square.
        radius = distance[members].max()
        neighbours = np.searchsorted(around.gaps[a], 4 * radius, "right")
        if not neighbours:
            continue
        ring = np.searchsorted(around.gaps[a][:neighbours], 4 * distance[members], "right")
        inner, outer = 0, 4
        while inner < neighbours:
            here = members[(ring > inner) & (ring <= outer)]
            if len(here):
                candidates = np.sort(np.r_[around.others[a][:outer].astype(int), a])
                new[here] = candidates[squared_distances(x[here], entries[candidates]).argmin(1)]
            inner, outer = outer, outer * 2
    return new


def encode(rows: DataFrame, codebooks: list[np.ndarray], rounds: int = 4) -> Codes:
    """Train ``codebooks`` for some rounds, starting from the given ones, then code every vector.

    ``rows`` has ``id`` and ``vector`` (whole numbers, cut into as many parts of equal
    size as there are codebooks, each of the same number of entries, 256 at most).
    """
    result = StructType([StructField("id", rows.schema["id"].dataType), StructField("code", BinaryType()), StructField("error", LongType())])
    size, parts = len(codebooks[0]), len(codebooks)
    if not size:
        return Codes(rows.sparkSession.createDataFrame([], result), codebooks)
    context = rows.sparkSession.sparkContext
    ids, cells = in_parts(rows, parts)
    dealt = cells.getNumPartitions()

    shared = context.broadcast([(book, None) for book in codebooks])
    codes = kept(cells.map(lambda cell, shared=shared: (cell[0], squared_distances(cell[1], shared.value[cell[0][1]][0]).argmin(1)), True))
    for _ in range(rounds):
        totals = cells.join(codes, dealt).map(lambda cell: (cell[0][1], summed(*cell[1], size))).reduceByKey(np.add).collectAsMap()
        codebooks = [moved(book, totals[part]) if part in totals else book for part, book in enumerate(codebooks)]
        shared = context.broadcast([(book, surroundings(book)) for book in codebooks])
        codes = kept(cells.join(codes, dealt).map(lambda cell, shared=shared: (cell[0], reassigned(*cell[1], *shared.value[cell[0][1]])), True))

    def with_error(cell):
        (chunk, part), (x, code) = cell
        away = x.astype(np.int64) - shared.value[part][0][code]
        return (chunk, part), (code.astype(np.uint8), (away * away).sum(1))

    def columns(by_part):
        code = np.stack([by_part[part][0] for part in range(parts)], axis=1)
        return [[row.tobytes() for row in code], sum(by_part[part][1] for part in range(parts))]

    return Codes(as_table(cells.join(codes, dealt).map(with_error), ids, result, columns), codebooks)
