"""Score the quality of documents by co-training two classifiers.

One classifier sees what a text says: the n-grams of its words. The other sees only
the page around the words: its size, its lines, its share of capitals, digits and
signs, its language and where it came from. Few documents are labelled, so the two
teach each other: in every round each labels the unlabelled documents it is surest
about, and the other learns from them. At the end, on labelled documents that neither
learned from, the two scores are calibrated and combined into one probability.

Training uses bounded samples, whose sizes are parameters; every document is scored,
in the task that reads it. Null and empty texts are scored by their page alone.
Without labels of both kinds every document gets the share of good ones, 0.5 if there
are no labels at all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm import subwords
from taxilens.llm.text_hash import mixed

#: Cells that languages and sources are hashed into.
CELLS = 16
#: An average over a long text is small, so it is scaled up.
SCALE = 100.0
SURE = 0.95


def page_features(text: Column, lang: Column, source: Column) -> Column:
    """What the second classifier sees, as an array of numbers. Each is 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    size = F.length(text)

    def share(letters: str) -> Column:
        return F.regexp_count(text, F.lit(letters)) / F.greatest(size, F.lit(1))

    lines = F.regexp_count(text, F.lit("\n")) + 1
    numbers = [F.log1p(size), F.log1p(lines), F.log1p(size / lines), share(r"\p{Lu}"), share("[0-9]"), share(r"[^\p{L}\p{N}\s]"), share(r"\s")]
    cells = [(F.pmod(F.xxhash64(F.lit(k), c), F.lit(CELLS)) == i).cast("double") for k, c in enumerate((lang, source)) for i in range(CELLS)]
    return F.array(*(n.cast("double") for n in numbers), *cells)


def fit(size: int, score: Callable[[np.ndarray], np.ndarray], slope: Callable[[np.ndarray], np.ndarray], width: int, label: np.ndarray, weight: np.ndarray, steps: int = 40, decay: float = 1e-3) -> np.ndarray:
    """Logistic regression on ``size`` rows; the last of the ``width + 1`` numbers returned is the bias.

    ``score`` turns weights into a number per row, ``slope`` turns errors of rows into
    a number per weight.
    """
    now, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        error = (sigmoid(score(now[:-1]) + now[-1]) - label) * weight
        change = np.r_[slope(error) + decay * now[:-1] / max(size, 1), error.sum()]
        mean, square = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change**2
        now = now - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return now


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -700, 700)))


@dataclass(frozen=True)
class QualityModel:
    """Both classifiers, and how their scores combine: two factors and a bias."""

    words: np.ndarray
    page: np.ndarray
    combined: np.ndarray

    def score(self, text: Column, lang: Column, source: Column) -> Column:
        """Probability that a document is good."""
        words, page, combined = self.words, self.page, self.combined

        @F.arrow_udf("double")
        def content(texts: pa.Array) -> pa.Array:
            return pa.array(subwords.average(texts, words[:-1]) * SCALE + words[-1])

        weights = F.array(*(F.lit(float(w)) for w in page[:-1]))
        around = F.aggregate(F.zip_with(page_features(text, lang, source), weights, lambda x, w: x * w), F.lit(float(page[-1])), lambda a, b: a + b)
        total = content(subwords.padded(text)) * float(combined[0]) + around * float(combined[1]) + float(combined[2])
        return 1 / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), total))))


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int, unlabelled: int) -> DataFrame:
    """Labelled documents, at most ``per_class`` of each kind, and others without a label (-1), chosen by a hash of their id.

    ``docs`` has ``id``, ``text``, ``lang`` and ``source``, ``labels`` has ``id`` and ``label``.
    """
    known = labels.where(F.col("id").isNotNull() & F.col("label").isin(0, 1)).groupBy("id").agg(F.max("label").cast("int").alias("label"))
    ids = docs.select("id").where("id is not null").distinct().join(labels.select("id"), "id", "left_anti").withColumn("label", F.lit(-1))
    order = F.xxhash64("id")
    chosen = ids.orderBy(order, "id").limit(unlabelled)
    for label in (0, 1):
        chosen = chosen.union(known.where(F.col("label") == label).orderBy(order, "id").limit(per_class))
    return docs.join(F.broadcast(chosen), "id").select("id", "label", "text", page_features(F.col("text"), F.col("lang"), F.col("source")).alias("page"))


def co_train(docs: DataFrame, labels: DataFrame, per_class: int = 1200, unlabelled: int = 1500, rounds: int = 3, taught: int = 150) -> QualityModel:
    """Train both classifiers on a bounded sample; each teaches the other at most ``taught`` documents of each kind a round."""
    rows, by_text = subwords.sample_features(training_sample(docs, labels, per_class, unlabelled), SCALE)
    label, size = rows["label"].to_numpy(), rows.num_rows
    good, bad = (label == 1).sum(), (label == 0).sum()
    if not good or not bad:
        prior = np.log((good + 0.5) / (bad + 0.5))
        return QualityModel(np.zeros((1 << subwords.BITS) + 1), np.zeros(2 * CELLS + 8), np.array([0, 0, prior]))
    page = np.array(rows["page"].to_pylist(), float)
    width = page.shape[1]
    centre, spread = page.mean(0), page.std(0) + 1e-6
    page = (page - centre) / spread

    total = labels.where(F.col("label").isin(0, 1)).agg(F.avg("label")).first()[0]
    judge = (label >= 0) & (mixed(rows["id"].to_numpy().astype(np.uint64)) % 4 == 0)
    views = [
        (by_text.times, by_text.transposed(1 << subwords.BITS).times, 1 << subwords.BITS),
        (lambda w: page @ w, lambda e: page.T @ e, width),
    ]
    lessons = [np.where(judge, -1, label) for _ in views]
    for round_ in range(rounds):
        models, scores = [], []
        for (score, slope, n), lesson in zip(views, lessons):
            known = lesson >= 0
            weight = np.where(known, np.where(lesson == 1, 0.5 / max((lesson == 1).sum(), 1), 0.5 / max((lesson == 0).sum(), 1)), 0)
            models.append(fit(size, score, slope, n, lesson == 1, weight))
            scores.append(score(models[-1][:-1]) + models[-1][-1])
        if round_ == rounds - 1:
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            for kind, surety in ((1, scores[teacher]), (0, -scores[teacher])):
                new = np.flatnonzero((label < 0) & (lessons[pupil] < 0) & (sigmoid(surety) >= SURE))
                lessons[pupil][new[np.argsort(-surety[new], kind="stable")[:taught]]] = kind

    judge = judge if len(np.unique(label[judge])) == 2 else label >= 0
    both, truth = np.stack(scores, 1)[judge], label[judge] == 1
    scale = np.abs(both).mean(0) + 1e-6
    weight = np.where(truth, total / truth.sum(), (1 - total) / (~truth).sum())
    combined = fit(len(both), lambda w: both / scale @ w, lambda e: (both / scale).T @ e, 2, truth, weight, steps=200)
    words, around = models
    return QualityModel(words, np.r_[around[:-1] / spread, around[-1] - (around[:-1] * centre / spread).sum()], np.r_[combined[:-1] / scale, combined[-1]])
