"""Toxicity scores from averaged subword embeddings.

Every character n-gram of a word has an embedding; a text is the average of its
n-grams' embeddings, and a softmax over two classes reads that average. The
embeddings and the softmax are trained together. A misspelt or compounded word
shares most n-grams with words seen in training, so it scores like them.

For two classes the softmax depends on the difference of the class vectors only,
so a trained model comes down to one weight per n-gram bucket. Scoring is one
pass over the text in the tasks that read it, with no shuffle.

Null and empty texts, and texts without letters or digits, get the score of an
average that is zero. Without labelled rows every text counts as not toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm import subwords

#: The average of a long text is small, so it is scaled up before the softmax.
SCALE = 100.0


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of every n-gram bucket, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic, from 0 to 1."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            return pa.array(1 / (1 + np.exp(-np.clip(subwords.average(texts, weights) + bias, -700, 700))))

        return probability(subwords.padded(text))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: tuple[int, int]) -> DataFrame:
    """Texts of a bounded number of labelled documents of each class, chosen by a hash of their id.

    ``docs`` has ``id`` and ``text``, ``labels`` has ``id`` and ``label`` (0 or
    1). ``per_class`` bounds the rows with label 0 and with label 1.
    """
    known = labels.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("label").alias("label"))
    some = [known.where(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(n) for c, n in enumerate(per_class)]
    return docs.join(F.broadcast(some[0].union(some[1])), "id").select("text", "label")


def train(sample: DataFrame, positive_share: float, dimension: int = 8, epochs: int = 100, decay: float = 2e-5) -> ToxicityModel:
    """Fit embeddings and softmax on a bounded sample (``text``, ``label``).

    ``positive_share`` is the share of label 1 among all labelled rows, which the
    sample is weighted to.
    """
    rows, by_text = subwords.sample_features(sample.select("text", F.col("label").cast("int").alias("label")), SCALE)
    label = rows["label"].to_numpy().astype(float)
    size, positives = len(label), label.sum()
    if not 0 < positives < size:
        return ToxicityModel(np.zeros(1 << subwords.BITS, np.float32), float(np.log((positives + 0.5) / (size - positives + 1.5))))
    by_bucket = by_text.transposed(1 << subwords.BITS)
    used = np.flatnonzero(np.diff(by_bucket.first))
    weights = np.zeros(1 << subwords.BITS, np.float32)

    importance = np.where(label == 1, positive_share / positives, (1 - positive_share) / (size - positives))
    random = np.random.default_rng(0)
    parts = [random.normal(0, 0.1, (len(used), dimension)), random.normal(0, 0.5, dimension), np.zeros(1)]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, epochs + 1 if len(used) else 1):
        vectors, softmax, bias = parts
        weights[used] = vectors @ softmax
        logit = bias[0] + by_text.times(weights).astype(float)
        error = (1 / (1 + np.exp(-np.clip(logit, -700, 700))) - label) * importance
        pull = by_bucket.times(error.astype(np.float32))[used]
        for k, slope in enumerate((np.outer(pull, softmax) + decay * vectors, vectors.T @ pull, np.array([error.sum()]))):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.99 * square[k] + 0.01 * slope**2
            parts[k] = parts[k] - 0.05 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    weights[used] = SCALE * (parts[0] @ parts[1])
    return ToxicityModel(weights, float(parts[2][0]))


def fitted(docs: DataFrame, labels: DataFrame, per_class: tuple[int, int] = (2400, 1200)) -> ToxicityModel:
    """Train on at most ``per_class`` labelled documents without and with toxicity.

    No more than a third of them are toxic, so n-grams that all toxic texts share are
    not taken for common ones.

    ``docs`` has ``id`` and ``text``, ``labels`` has ``id`` and ``label``.
    """
    labels = labels.where(F.col("label").isin(0, 1))
    share = labels.agg(F.avg("label")).first()[0]
    return train(labelled_sample(docs, labels, per_class), share or 0.0)
