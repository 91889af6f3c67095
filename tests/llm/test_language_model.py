"""The language model: counts against plain Python, probabilities that add up, and held-out texts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from taxilens.llm import language_model as lm
from taxilens.llm import queries

ODD = [None, "", " \t\r\n", "ONE  one\vÉÉ éé\fone", "\x00 \x1f\xa0", "word " * 300_000, "new"]


def sentences(number: int) -> list[str]:
    """Made-up texts in which every word but the first follows from the one before."""
    draw = np.random.default_rng(5)
    return [" ".join(f"w{(start + i) % 40}" for i in range(30)) for start in draw.integers(0, 40, number)]


def write(spark, folder, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(3).write.parquet(f"{folder}/documents.parquet")


def by_counts(texts):
    """Token counts and the score by counts alone, worked out word by word."""
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    count = Counter(w for words, h in zip(tokens, held) if not h for w in words)
    total = sum(count.values())
    chance = lambda w: math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1)))
    return [(i, h, len(words), sum(count[w] > 0 for w in words), total, sum(map(chance, words))) for i, (words, h) in enumerate(zip(tokens, held))]


def test_counts_and_held_out_texts(spark, scratch_dir):
    texts = sentences(400) + ODD * 3
    write(spark, scratch_dir, texts)
    got = sorted(queries.text_log_probabilities(spark, scratch_dir).collect())
    for row, want in zip(got, by_counts(texts), strict=True):
        assert tuple(row)[:5] == want[:5]
        assert row["base_score"] == pytest.approx(want[5], rel=1e-9)
        assert math.isfinite(row["score"]) and row["score"] < 0
    held = [r for r in got[:400] if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_learns_which_units_follow_each_other():
    frequency = np.r_[np.full(40, 100.0), np.full(lm.START - 40, 0.5)]
    columns = [pa.array([((np.arange(30) + start) % 40).astype(np.int16).tobytes() for start in range(first, first + 40)]) for first in (0, 7)]
    network = lm.untrained(frequency)
    for seed in range(150):
        network, seen = lm.learn(network, lm.contexts(columns[0]), frequency, 0.1, seed)
    assert seen == 1200
    two, one, token, text = next(lm.contexts(columns[1]))
    assert (two[:3].tolist(), one[:3].tolist(), text[[0, 29, 30]].tolist()) == ([lm.START, lm.START, 7], [lm.START, 7, 8], [0, 0, 1])
    scores = (network.second[two] + network.first[one]) @ network.target.T + network.bias
    inside = two != lm.START
    assert (scores.argmax(1) == token)[inside].mean() > 0.95


def test_probabilities_add_up_to_one(spark):
    counts = spark.createDataFrame([(f"w{i}", 1 + 5000 // (i + 1)) for i in range(6000)], "word string, n long")
    known = lm.vocabulary(counts)
    network = lm.untrained(known.frequency)
    sums = lm.normalisers(counts, network)
    scores = (network.second[3] + network.first[7]) @ network.target.T + network.bias - sums[3, 7]
    assert np.exp(scores).sum() == pytest.approx(1, abs=1e-4)
    assert known.unit[-1] == lm.LAST and (np.diff(known.unit[:-1]) >= 0).all() and known.unit[-2] < lm.LAST
    assert 0 < known.unseen < 1


@pytest.mark.parametrize("texts", [[], ["only held out"] * 1, [None]])
def test_next_to_nothing_to_learn_from(spark, scratch_dir, texts):
    write(spark, scratch_dir, texts)
    rows = queries.text_log_probabilities(spark, scratch_dir).collect()
    assert len(rows) == len(texts) and all(math.isfinite(r["score"]) for r in rows)
