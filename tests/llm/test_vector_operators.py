"""Vector search and vector groups against brute force, odd vectors included."""

from __future__ import annotations

import time
from pathlib import Path

import numpy as np
from pyspark import InheritableThread
from pyspark.sql import functions as F

from taxilens.llm import vector_copies, vector_search
from taxilens.llm.components import components
from taxilens.llm.rows import picked
from taxilens.workspace import shuffles_dropped

ODD = [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [1.0, 2.0], []]


def vectors():
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(30, 8))
    near = centres[pick.integers(0, 30, 500)] + pick.normal(size=(500, 8)) * pick.choice([0, 0.05, 0.3], (500, 1))
    return near.astype(np.float32)


def test_search_finds_the_best_with_ties_by_id(spark):
    points = np.floor(vectors() * 4).astype(int)
    ids = np.random.default_rng(3).permutation(len(points))
    df = spark.createDataFrame([(int(i), p.tolist()) for i, p in zip(ids, points)], "id long, vector array<long>")
    found = vector_search.nearest(picked(df, id="id", vector="vector"), F.col("id") % 20 == 0, 7, shard_size=90, block_size=10)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["id"]))
    want = {int(q): sorted((-int(a @ b), int(i)) for i, b in zip(ids, points) if i != q)[:7] for q, a in zip(ids, points) if q % 20 == 0}
    assert got == want


def test_search_keeps_large_ids_whole_beside_null_ones(spark):
    ids = [None, *(2**60 + i for i in range(6))]
    df = spark.createDataFrame([(i, [1, 2]) for i in ids], "id long, vector array<long>")
    found = vector_search.nearest(picked(df, id="id", vector="vector"), F.lit(True), 10).collect()
    assert all([r["id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == [i for i in [*ids[1:], None] if i != q] for q in ids)


def test_search_is_exact_for_large_numbers_and_any_length(spark):
    pick = np.random.default_rng(4)
    points = [[2**28 + int(x) for x in pick.integers(0, 9, pick.choice([0, 3, 8, 8, 8, 12]))] for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(points)), "id long, vector array<long>")
    found = vector_search.nearest(picked(df, id="id", vector="vector"), F.col("id") % 20 == 0, 7, shard_size=90, block_size=10)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["id"]))
    assert got == {q: sorted((-sum(a * b for a, b in zip(points[q], p)), i) for i, p in enumerate(points) if i != q)[:7] for q in range(0, 300, 20)}


def test_groups_link_exactly_the_close_pairs(spark):
    points = vectors()
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000 + i, v) for i, v in enumerate(ODD)]
    df = spark.createDataFrame(rows, "id long, vector array<float>")
    got = {r["id"]: r for r in vector_copies.vector_groups(picked(df, id="id", vector="vector"), 0.95, part_size=120).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    group = np.arange(len(points))
    for _ in range(len(points)):
        group = np.where(close, group, len(points)).min(1)
    for i in range(len(points)):
        assert (got[i]["n_links"], got[i]["group_id"], got[i]["first"]) == (close[i].sum() - 1, group[i], group[i] == i)
    assert all(got[1000 + i]["n_links"] == 0 and got[1000 + i]["group_id"] == 1000 + i for i in range(len(ODD)))


def test_components_of_a_path_and_of_nothing(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20], "a long, b long")
    assert {r["node"]: r["root"] for r in components(links).collect()} == {i: 0 if i <= 20 else 21 for i in range(41) if i not in (0, 21)}
    assert components(links.where("a < 0")).count() == 0


def test_components_equal_a_search_of_random_links(spark):
    random = np.random.default_rng(4)
    pairs = [(int(a), int(b)) for a, b in random.integers(0, 300, (220, 2))] + [(400 + i, 399) for i in range(50)]
    least = {n: n for pair in pairs for n in pair}
    for _ in least:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {n: root for n, root in least.items() if n != root}


def test_rounds_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def files():
        return {p.name for folder in folders for p in Path(folder).rglob("shuffle_*.data")}

    before, setting = files(), spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    links = components(spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long"))
    for _ in range(50):  # Spark removes them in the background.
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before and links.count() == 20
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == setting


def test_jobs_left_running_end_with_their_shuffles(spark):
    def slow(rows):
        time.sleep(25)
        return rows

    failed = []

    def count():
        try:
            spark.sparkContext.range(1, numSlices=1).mapPartitions(slow).count()
        except Exception as error:
            failed.append(error)

    with shuffles_dropped(spark):
        left = InheritableThread(target=count)
        left.start()
        time.sleep(3)
    left.join(15)
    assert failed and not left.is_alive()


def test_empty_tables(spark):
    none = picked(spark.createDataFrame([], "id long, vector array<long>"), id="id", vector="vector")
    assert vector_search.nearest(none, F.lit(True)).count() == 0
    assert vector_copies.vector_groups(none).count() == 0
