"""Centroid clusters and vector codes against plain numpy, through their queries."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from taxilens.llm import queries

ODD = [None, [0.0, None] + [1.0] * 62, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [1.0, 2.0], []]


def vectors(number: int) -> np.ndarray:
    pick = np.random.default_rng(7)
    centres = pick.normal(0, 0.1, (50, 64))
    near = centres[pick.integers(0, 50, number)] + pick.normal(0, 1, (number, 64)) * pick.choice([0, 0.01, 0.1], (number, 1))
    return near.astype(np.float32)


def table(spark, folder, points, odd=ODD):
    """An embeddings table in several files, with unusable vectors, equal ones, a repeated id and a clashing extra column."""
    rows = [(3 * i + 1, p.tolist(), i % 4 or None, "x") for i, p in enumerate(points)]
    rows += [(9000 + i, v, 1, "x") for i, v in enumerate(odd)] + rows[-1:]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, cluster string")
    df.repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return [(r[0], np.array(r[1], np.float64), r[2]) for r in rows if r[1] and len(r[1]) == 64 and None not in r[1] and np.isfinite(r[1]).all()]


def nearest(x, centres):
    distance = ((x[:, None].astype(object if np.abs(x).max() > 1e8 else int) - centres[None]) ** 2).sum(-1)
    return distance.argmin(1), distance.min(1)


def lloyd(x, centres, rounds):
    centres = centres.copy()
    for _ in range(rounds):
        own, _ = nearest(x, centres)
        for c in set(own):
            centres[c] = x[own == c].sum(0) // (own == c).sum()
    return (*nearest(x, centres), centres)


def sha(numbers):
    return hashlib.sha256(",".join(str(int(x)) for x in numbers).encode()).hexdigest()


@pytest.mark.parametrize("number", [700, 25])
def test_clusters_equal_plain_rounds(spark, scratch_dir, number):
    usable = table(spark, scratch_dir, vectors(number))
    x = np.array([np.floor(256 * v) for _, v, _ in usable]).astype(int)
    first = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"2:{usable[i][0]}".encode()).hexdigest(), x[i].tolist()))[:40]
    own, distance, centres = lloyd(x, x[first], 5)
    want = sorted((usable[i][0], own[i], distance[i], distance[own == own[i]].sum(), distance.sum(), sha(centres[own[i]])) for i in range(len(x)))
    assert sorted(map(tuple, queries.vector_clusters(spark, scratch_dir).collect())) == want


@pytest.mark.parametrize("number", [900, 100])
def test_codes_equal_plain_rounds(spark, scratch_dir, number):
    usable = table(spark, scratch_dir, vectors(number))
    x = np.array([np.floor(1024 * v) for _, v, _ in usable]).astype(int)
    first = sorted(range(len(x)), key=lambda i: (usable[i][0], x[i].tolist()))[:256]
    found = [lloyd(part, part[first], 4) for part in np.split(x, 4, axis=1)]
    error = sum(f[1] for f in found)
    of_label = defaultdict(int)
    for (_, _, label), e in zip(usable, error):
        of_label[label] += e
    books = sha(np.concatenate([f[2].ravel() for f in found]))
    want = sorted((u[0], "".join(f"{f[0][i]:02x}" for f in found), error[i], of_label[u[2]], books) for i, u in enumerate(usable))
    assert sorted(map(tuple, queries.vector_codes_of_parts(spark, scratch_dir).collect())) == want


def test_no_usable_vectors(spark, scratch_dir):
    table(spark, scratch_dir, np.zeros((0, 64)), [None, [float("nan")]])
    assert queries.vector_clusters(spark, scratch_dir).count() == 0
    assert queries.vector_codes_of_parts(spark, scratch_dir).count() == 0


def test_huge_components_do_not_overflow(spark, scratch_dir):
    points = vectors(60).copy()
    points[3], points[4, 0] = 3e38, -3e38
    table(spark, scratch_dir, points)
    assert all(r["distance"] >= 0 for r in queries.vector_clusters(spark, scratch_dir).collect())
    assert all(r["error"] >= 0 for r in queries.vector_codes_of_parts(spark, scratch_dir).collect())
