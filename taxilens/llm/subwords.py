"""Character n-grams of words as hashed features, and models that are linear in their average.

Texts come as ``' ' + lower-case text + ' '``, so every word has a blank on both
sides and no n-gram reaches from one text into the next.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StructType

from taxilens.llm.rows import settled
from taxilens.llm.text_hash import column_bytes

#: Lengths in bytes, the blanks around a word included.
LENGTHS = (3, 4, 5, 6)
BITS = 17
#: Bytes looked at together, which bounds the memory that a long text takes.
PIECE = 1 << 19
#: Entries of a sample's features looked at together, and fetched together.
PART, FETCHED = 1 << 18, 1 << 20
#: A rare n-gram tells classes apart if its shares in them differ by more than this many standard errors.
TELLING = 3.0
#: A common one does if its shares differ by this much.
GREAT = 0.5
#: Letters and digits of ASCII in lower case, and every byte of other letters; all else parts words.
LETTERS = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def padded(text: Column) -> Column:
    """A text as these functions expect it; null counts as empty."""
    return F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" "))


def pieces(data: np.ndarray) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]]:
    """For each stretch of bytes: its bounds and, per length, which n-grams begin there and their buckets."""
    for low in range(0, len(data), PIECE):
        high = min(low + PIECE, len(data))
        codes = LETTERS[data[low : high + LENGTHS[-1]]].astype(np.uint32)
        blanks = np.r_[np.int32(0), np.cumsum(codes == 32, dtype=np.int32)]
        found, total = [], codes
        for n in range(2, LENGTHS[-1] + 1):
            total = total[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
            if n in LENGTHS:
                here = total[: high - low]
                inside = blanks[n - 1 : n - 1 + len(here)] == blanks[1 : 1 + len(here)]
                found.append((inside, ((here ^ (here >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)))
        yield low, high, found


def average(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """For each text the mean weight of its n-grams; 0 where it has none."""
    data, offsets = column_bytes(texts)
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for low, high, found in pieces(data):
        value, number = np.zeros(high - low), np.zeros(high - low)
        for inside, buckets in found:
            value[: len(buckets)] += weights[buckets] * inside
            number[: len(buckets)] += inside
        first, last = np.searchsorted(offsets, low, "right") - 1, np.searchsorted(offsets, high, "left")
        cuts = np.maximum(offsets[first:last] - low, 0)
        total[first:last] += np.add.reduceat(value, cuts)
        count[first:last] += np.add.reduceat(number, cuts)
    return total / np.maximum(count, 1)


def shares(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of one text and the share of its n-grams that each holds."""
    at, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for _, _, found in pieces(text):
        new, times = np.unique(np.concatenate([buckets[inside] for inside, buckets in found]), return_counts=True)
        at, which = np.unique(np.r_[at, new], return_inverse=True)
        counts = np.bincount(which, np.r_[counts, times], len(at))
    return at.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = column_bytes(batch["text"])
        others = batch.drop_columns(["text"])
        for i in range(batch.num_rows):
            buckets, part = shares(data[offsets[i] : offsets[i + 1]])
            yield others.slice(i, 1).append_column("buckets", pa.array([buckets], pa.list_(pa.int32()))).append_column("shares", pa.array([part], pa.list_(pa.float32())))


def _in_file(size: int, kind: type) -> np.ndarray:
    """An array of zeros that lies in a file without a name; the file goes with the array."""
    with tempfile.TemporaryFile() as file:
        # Written in full, so that a full disk is an error here and not later.
        for low in range(0, max(size, 1), PART):
            file.write(np.zeros(min(PART, max(size, 1) - low), kind))
        file.flush()
        return np.asarray(np.memmap(file, kind, "r+", shape=max(size, 1)))[:size]


@dataclass(frozen=True)
class Entries:
    """A sparse matrix, row by row: where each row begins (and the end), and the column and value of every entry.

    Columns and values lie in files and are read part by part, so the memory that
    learning from them takes does not grow with the number of entries.
    """

    first: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def unfilled(cls, first: np.ndarray, size: int) -> Entries:
        """Room for so many entries."""
        return cls(first, _in_file(size, np.int32), _in_file(size, np.float32))

    def parts(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each stretch of rows: its bounds, and the columns and values of its entries."""
        low, rows = 0, len(self.first) - 1
        while low < rows:
            high = max(int(np.searchsorted(self.first, self.first[low] + PART, "right")) - 1, low + 1)
            here = slice(self.first[low], self.first[high])
            yield low, high, self.column[here], self.value[here]
            low = high

    def times(self, vector: np.ndarray) -> np.ndarray:
        """The product with a vector, in the vector's precision."""
        total = np.zeros(len(self.first) - 1, vector.dtype)
        for low, high, column, value in self.parts():
            begin = self.first[low : high + 1] - self.first[low]
            filled = np.flatnonzero(np.diff(begin))
            if len(filled):
                total[low + filled] = np.add.reduceat(vector[column] * value, begin[filled])
        return total

    def transposed(self, columns: int) -> Entries:
        """The same matrix column by column."""
        counts = np.zeros(columns, np.int64)
        for _, _, column, _ in self.parts():
            counts += np.bincount(column, minlength=columns)
        turned = Entries.unfilled(np.r_[0, np.cumsum(counts)], int(counts.sum()))
        free = turned.first[:-1].copy()
        for low, high, column, value in self.parts():
            order = np.argsort(column, kind="stable")
            new, begin, times = np.unique(column[order], return_index=True, return_counts=True)
            to = np.arange(len(order)) + np.repeat(free[new] - begin, times)
            turned.column[to] = np.repeat(np.arange(low, high), np.diff(self.first[low : high + 1]))[order]
            turned.value[to] = value[order]
            free[new] += times
        return turned


def sample_features(sample: DataFrame, scale: float, rare: int = 40, common: float = 0.35) -> tuple[pa.Table, Entries]:
    """Bring the features of a bounded sample to the Spark driver, into files there.

    N-grams in fewer than ``rare`` texts of the sample (a hundredth of it, if that is
    less) or in more than the share ``common`` stay only if they tell texts with ``label``
    1 from those with 0: rare ones if chance hardly explains the difference, common ones
    if it is great. The others tell nothing that carries over and are
    left out before. Returns the columns of ``sample`` but ``text``, and a row of entries
    for each text: its n-gram buckets, with ``scale`` times their share of its n-grams.
    """
    texts = sample.withColumn("text", padded(F.col("text")))
    schema = StructType([f for f in texts.schema if f.name != "text"]).add("buckets", ArrayType(IntegerType())).add("shares", ArrayType(FloatType()))
    found = settled(texts.mapInArrow(_with_features, schema))
    sizes = dict(found.groupBy("label").count().collect())
    size, ones, zeros = sum(sizes.values()), sizes.get(1, 0), sizes.get(0, 0)
    having = found.select("label", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros")).toArrow()
    n, with_one, with_zero = (having[c].to_numpy() for c in ("n", "ones", "zeros"))
    apart = np.abs(with_one / max(ones, 1) - with_zero / max(zeros, 1))
    overall = (with_one + with_zero) / max(ones + zeros, 1)
    chance = np.sqrt(overall * (1 - overall) * (1 / max(ones, 1) + 1 / max(zeros, 1)))
    low, high = min(rare, max(2, size // 100)), max(common * size, 2)
    keep = np.where(n < low, (apart > TELLING * chance) & (n > 1), (n <= high) | (apart >= GREAT))
    telling = np.zeros(1 << BITS, bool)
    telling[having["bucket"].to_numpy()[keep]] = True

    def only_telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [[x.values.to_numpy() for x in batch[c]] for c in ("buckets", "shares")]
            keep = [telling[buckets] for buckets in lists[0]]
            yield pa.record_batch([pa.array([x[k].tobytes() for x, k in zip(each, keep)], pa.binary()) for each in lists], ["buckets", "shares"])

    # One partition is fetched at a time. The order is that of the rows in `found`, however they are dealt out.
    numbered = found.select("buckets", "shares", F.monotonically_increasing_id().alias("at"))
    dealt = numbered.repartitionByRange(1 + int(n.sum()) // FETCHED, "at").sortWithinPartitions("at")
    rows = found.drop("buckets", "shares").toArrow()
    first = np.zeros(rows.num_rows + 1, np.int64)
    features = Entries.unfilled(first, int(n[keep].sum()))
    for i, text in enumerate(dealt.mapInArrow(only_telling, "buckets binary, shares binary").toLocalIterator()):
        buckets = np.frombuffer(text["buckets"], np.int32)
        first[i + 1] = first[i] + len(buckets)
        features.column[first[i] : first[i + 1]] = buckets
        features.value[first[i] : first[i + 1]] = np.frombuffer(text["shares"], np.float32) * np.float32(scale)
    return rows, features
