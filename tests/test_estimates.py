"""Sketches, samples and the flow graph, checked against brute-force answers on the smallest scale."""

from __future__ import annotations

import math

import numpy as np
import pytest

from taxilens.plans import network, sketches
from taxilens.sources.tables import trips_in


@pytest.fixture(scope="module")
def trips(spark, small_dir):
    return trips_in(spark, small_dir)


@pytest.fixture(scope="module")
def trips_pd(trips):
    return trips.toPandas()


def test_approx_distinct_routes_within_tolerance(trips, trips_pd):
    df = trips_pd.dropna(subset=["tpep_pickup_datetime", "PULocationID", "DOLocationID"])
    exact = df.groupby([df.tpep_pickup_datetime.dt.year, df.tpep_pickup_datetime.dt.month]).apply(
        lambda g: (len(g[["PULocationID", "DOLocationID"]].drop_duplicates()), len(g))
    )
    got = {(r["year"], r["month"]): (r["distinct_routes"], r["trip_count"]) for r in sketches.approx_distinct_routes(trips).collect()}
    assert set(got) == set(exact.index)
    for key, (distinct, rows) in exact.items():
        est, n = got[key]
        assert n == rows
        assert abs(est - distinct) <= max(0.05 * distinct, 2)


def _rank_ok(values: np.ndarray, v: float, q: float) -> bool:
    n = len(values)
    lo = np.searchsorted(values, v, side="left")
    hi = np.searchsorted(values, v, side="right")
    target = q * n
    return lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_fare_quantiles_rank_error(trips, trips_pd):
    df = trips_pd[(trips_pd.tpep_pickup_datetime >= "2024-01-01") & (trips_pd.tpep_pickup_datetime < "2024-02-01")]
    rows = sketches.approx_fare_quantiles(trips, "2024-01").collect()
    assert len(rows) == df.payment_type.nunique(dropna=False)
    for r in rows:
        vals = np.sort(df[df.payment_type == r["payment_type"]].fare_amount.dropna().to_numpy())
        assert r["n"] == len(vals)
        for q, col in zip(sketches.QUANTILES, ["p25", "p50", "p75", "p90"]):
            assert _rank_ok(vals, r[col], q)


def test_approx_median_distance_by_zone(trips, trips_pd):
    df = trips_pd.dropna(subset=["trip_distance"])
    for r in sketches.approx_median_distance_by_zone(trips).collect():
        zone = df[df.PULocationID.isna()] if r["pu_location_id"] is None else df[df.PULocationID == r["pu_location_id"]]
        vals = np.sort(zone.trip_distance.to_numpy())
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["median_distance"], 0.5)


def test_approx_top_routes_contains_every_heavy_route(trips, trips_pd):
    n = len(trips_pd)
    counts = trips_pd.groupby(["PULocationID", "DOLocationID"], dropna=False).size()
    got = {(r["pu_location_id"], r["do_location_id"]): r for r in sketches.approx_top_routes(trips).collect()}
    for (pu, do), c in counts.items():
        key = (None if pd_isna(pu) else int(pu), int(do))
        if c >= 0.005 * n:
            assert key in got and abs(got[key]["est_trips"] - c) <= 0.001 * n
        if c < 0.004 * n:
            assert key not in got
    assert all(r["total_rows"] == n for r in got.values())


def pd_isna(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def test_sampled_monthly_revenue_error_bound(trips, trips_pd):
    f = 0.1
    df = trips_pd.dropna(subset=["tpep_pickup_datetime"])
    grouped = df.groupby([df.tpep_pickup_datetime.dt.year, df.tpep_pickup_datetime.dt.month])
    for r in sketches.sampled_monthly_revenue(trips, f, seed=3).collect():
        g = grouped.get_group((r["year"], r["month"]))
        s = float((g.total_amount.fillna(0) ** 2).sum())
        assert abs(r["est_revenue"] - g.total_amount.sum()) <= 3 * math.sqrt((1 - f) / f * s) + 1e-6
        assert abs(r["est_trips"] - len(g)) <= 3 * math.sqrt((1 - f) / f * len(g)) + 1
        assert r["est_trips"] == r["sampled_rows"] / f


def test_zone_flow_rank_is_the_pagerank_fixed_point(trips, trips_pd):
    both = trips_pd.dropna(subset=["PULocationID", "DOLocationID"])
    nodes = sorted(set(trips_pd.PULocationID.dropna().astype(int)) | set(trips_pd.DOLocationID.dropna().astype(int)))
    idx = {v: i for i, v in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b in both[["PULocationID", "DOLocationID"]].astype(int).itertuples(index=False):
        w[idx[a], idx[b]] += 1
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    x = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        x = 0.15 / len(nodes) + 0.85 * (x @ p + x[out == 0].sum() / len(nodes))
    rows = network.zone_flow_rank(trips).collect()
    assert len(rows) == len(nodes)
    assert abs(sum(r["rank"] for r in rows) - 1) < 1e-9
    for r in rows:
        i = idx[r["location_id"]]
        assert abs(r["rank"] - x[i]) <= 1e-6 * x[i]
        assert r["out_trips"] == out[i] and r["in_trips"] == w[:, i].sum()


def test_zone_communities_recover_planted_groups(spark):
    # Made-up flows: two tight triangles joined by a weak link.
    rows = []
    for a, b, k in [(1, 2, 50), (2, 3, 50), (1, 3, 50), (4, 5, 50), (5, 6, 50), (4, 6, 50), (3, 4, 2)]:
        rows += [(a, b)] * k
    df = spark.createDataFrame(rows, "PULocationID int, DOLocationID int")
    got = {r["location_id"]: r["community"] for r in network.zone_communities(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4}
