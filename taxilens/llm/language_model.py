"""Log-probabilities of texts by a log-bilinear neural language model, and by word counts alone.

Every text is its words (ASCII letters in lower case, parted by ASCII white space) and one
end, which is the empty word. All training texts are counted in full.

The network predicts *units*: the commonest words are units of their own, other common
words share a unit with words about as common, and all rare or unseen words share
the last one. Within a unit a word has its share of the unit's counts; words never seen
together get the chance that leaving single training tokens out shows. A context is the two
units before a token. Each has a vector per position; their sum, times a unit's own vector,
plus the unit's bias, is the unit's score.

Training is noise-contrastive: the model learns to tell real units from units drawn by
frequency, so it needs no sum over all units. Each task goes through its own texts, and the
models of all tasks are averaged after every round. For scoring, one batched matrix product
per context unit gives the sums that make probabilities of scores, once for all contexts.

Common words are those with at least a 2**20th of all tokens, so their number is bounded
and tasks can hold them; rare ones are joined with their counts. Null texts count as
empty, null ids as training texts. Without training texts every token is taken for unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxilens.llm.rows import ROW, settled
from taxilens.llm.text_hash import column_bytes
from taxilens.workspace import materialize

#: Words with a smaller share of all tokens than one in so many are rare.
RARE = 1 << 20
#: Commonest words that are units of their own; the others share units by doubling ranks.
SINGLE = 1000
#: The unit of rare and unseen words, and what stands before a text.
LAST = SINGLE + 1 + (RARE // SINGLE).bit_length()
START = LAST + 1
DIMENSION = 16
#: Real tokens learnt from at a time, and units drawn to tell them from.
BATCH, NOISE = 4096, 64
#: Tokens held in matrices at a time, which bounds the memory that long texts take.
PIECE = 1 << 18


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a column, one text after the other, each with its end; and where each text begins (and the last ends)."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    ended = pc.if_else(pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " "))
    lists = pc.ascii_split_whitespace(ended)
    return lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()


def word_counts(texts: DataFrame) -> DataFrame:
    """How often every word stands in ``texts`` (one column, ``text``)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(words(batch["text"])[0])
            yield pa.record_batch([found.field("values"), found.field("counts")], ["word", "n"])

    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """The common words, commonest first, with their counts; and the totals of all words."""

    common: pa.Array
    count: np.ndarray
    tokens: int
    distinct: int
    rare_tokens: int
    singletons: int

    @property
    def unit(self) -> np.ndarray:
        """The unit of every common word, and last that of all others."""
        rank = np.arange(len(self.count))
        shared = SINGLE + np.log2(np.maximum(rank, SINGLE) / SINGLE).astype(int)
        return np.r_[np.where(rank < SINGLE, rank, shared), LAST].astype(np.int16)

    @property
    def frequency(self) -> np.ndarray:
        """How many tokens every unit has, with a little for those without any."""
        return np.bincount(self.unit, np.r_[self.count, self.rare_tokens], START) + 0.5

    @property
    def unseen(self) -> float:
        """The chance that a token of the last unit in a new text is a word never seen.

        Leaving every training token out in turn, singletons become unseen words, and the
        least common of the common words rare ones.
        """
        edge = int(self.count[self.count == self.count[-1]].sum()) if len(self.count) else 0
        return (self.singletons + 0.5) / (self.rare_tokens + edge + 1)

    def base(self, count):
        """Log10 probability of words by their counts alone (numbers or a column), with 0.1 added to each."""
        log10 = F.log10 if not isinstance(count, np.ndarray) else np.log10
        return log10((count + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals and common words of ``counts`` (``word``, ``n``)."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # A word seen once counts as rare at any size: without this one place it would be unseen.
    common = counts.where(F.col("n") >= max(2, tokens / RARE)).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    count = common["n"].to_numpy()
    singletons = counts.where(F.col("n") == 1).count()
    return Vocabulary(common["word"].combine_chunks(), count, tokens, distinct, tokens - int(count.sum()), singletons)


def encoded(texts: DataFrame, known: Vocabulary) -> DataFrame:
    """Every text as units, with sums over its common words, and its other words with how often it has them.

    ``texts`` has ``text``; its other columns are kept.
    """
    common, unit, count = known.common, known.unit, known.count
    in_unit = np.r_[np.log10(count / np.bincount(unit[:-1], count, START)[unit[:-1]]), 0.0]
    base = np.r_[known.base(count), 0.0]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, at = words(batch["text"])
            place = pc.fill_null(pc.index_in(flat, value_set=common), len(common)).to_numpy()
            other = np.flatnonzero(place == len(common))
            coded = flat.take(pa.array(other)).dictionary_encode()
            text = np.searchsorted(at, other, "right") - 1
            pair, times = np.unique(text * max(len(coded.dictionary), 1) + coded.indices.to_numpy(), return_counts=True)
            text, word = np.divmod(pair, max(len(coded.dictionary), 1))
            ends = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
            units = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer((at * 2).astype(np.int32)), pa.py_buffer(unit[place])])
            columns = {
                "units": units,
                "n_tokens": np.diff(at).astype(np.int64),
                "n_common": np.add.reduceat((place < len(common)).astype(np.int64), at[:-1]),
                "base": np.add.reduceat(base[place], at[:-1]),
                "in_unit": np.add.reduceat(in_unit[place], at[:-1]),
                "words": pa.ListArray.from_arrays(ends, coded.dictionary.take(pa.array(word))),
                "times": pa.ListArray.from_arrays(ends, pa.array(times, pa.int64())),
            }
            kept = batch.drop_columns(["text"])
            yield pa.record_batch([*kept.columns, *(pa.array(c) for c in columns.values())], [*kept.schema.names, *columns])

    added = StructType.fromDDL("units binary, n_tokens long, n_common long, base double, in_unit double, words array<string>, times array<long>")
    return texts.mapInArrow(encode, StructType(texts.drop("text").schema.fields + added.fields))


@dataclass(frozen=True)
class Network:
    """A vector per unit for each of the two places before a token, and a vector and bias per predicted unit."""

    second: np.ndarray
    first: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    @property
    def parts(self) -> list[np.ndarray]:
        return [self.second, self.first, self.target, self.bias]


def untrained(frequency: np.ndarray) -> Network:
    """A network that predicts every unit by its frequency, whatever the context."""
    draw = np.random.default_rng(0)
    vectors = [draw.normal(0, 0.1, (n, DIMENSION)).astype(np.float32) for n in (START + 1, START + 1, START)]
    return Network(*vectors, np.log(frequency / frequency.sum()).astype(np.float32))


def contexts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Tokens of a column of units in bounded pieces: the unit two before, the one before, the token's own, and its text."""
    data, offsets = column_bytes(column)
    units, at = data.view(np.int16), offsets // 2
    for low in range(0, len(units), PIECE):
        place = np.arange(low, min(low + PIECE, len(units)))
        text = np.searchsorted(at, place, "right") - 1
        into = place - at[text]
        # Numpy takes rows by its own index type several times faster.
        own = units[place].astype(np.intp)
        yield np.where(into > 1, units[np.maximum(place - 2, 0)], START).astype(np.intp), np.where(into > 0, units[np.maximum(place - 1, 0)], START).astype(np.intp), own, text


def _logistic(x: np.ndarray) -> np.ndarray:
    """The logistic function, computed in place: new arrays cost more time than the arithmetic."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _added(rows: np.ndarray, columns: np.ndarray, number: int) -> np.ndarray:
    """Sums of the values that have the same row number; ``columns`` has a line per column."""
    return np.stack([np.bincount(rows, column, number) for column in columns], axis=1).astype(np.float32)


def learn(network: Network, pieces: Iterator[tuple], frequency: np.ndarray, rate: float, seed: int = 0) -> tuple[Network, int]:
    """Go once through ``pieces`` of tokens by noise-contrastive estimation; also returns how many tokens there were."""
    second, first, target, bias = (p.copy() for p in network.parts)
    slopes = [np.full(p.shape, 1e-2, np.float32) for p in network.parts]
    share = frequency / frequency.sum()
    expected = np.log(NOISE * share).astype(np.float32)
    draw, seen = np.random.default_rng(seed), 0
    for piece in pieces:
        order = draw.permutation(len(piece[2]))
        seen += len(order)
        for start in range(0, len(order), BATCH):
            two, one, token = (p[order[start : start + BATCH]] for p in piece[:3])
            noise = draw.choice(START, NOISE, p=share)
            context, own, others = second.take(two, 0) + first.take(one, 0), target.take(token, 0), target.take(noise, 0)
            real = _logistic((context * own).sum(1) + (bias - expected).take(token))
            drawn = context @ others.T
            drawn += (bias - expected).take(noise)
            drawn = _logistic(drawn)
            up = (1 - real)[:, None]
            pull = up * own - drawn @ others
            of_target = _added(token, np.vstack([(up * context).T, up.T]), START)
            np.subtract.at(of_target, noise, np.hstack([drawn.T @ context, drawn.sum(0)[:, None]]))
            columns = np.ascontiguousarray(pull.T, np.float64)
            steps = [_added(two, columns, START + 1), _added(one, columns, START + 1), of_target[:, :-1], of_target[:, -1]]
            for part, slope, step in zip((second, first, target, bias), slopes, steps):
                step = step / len(token)
                slope += step * step
                part += rate * step / np.sqrt(slope)
    return Network(second, first, target, bias), seen


def trained(texts: DataFrame, frequency: np.ndarray, rounds: int = 3, rate: float = 0.1) -> Network:
    """A network that went through all ``texts`` (``units``) once a round."""
    network = untrained(frequency)
    context = texts.sparkSession.sparkContext
    for step in range(rounds):
        start = context.broadcast(network)

        def one_task(batches: Iterator[pa.RecordBatch], start=start, step=step) -> Iterator[pa.RecordBatch]:
            pieces = (piece for batch in batches for piece in contexts(batch["units"]))
            made, seen = learn(start.value, pieces, frequency, rate, rounds * TaskContext.get().partitionId() + step)
            if seen:
                flat = np.concatenate([p.ravel() for p in made.parts]).astype(np.float64) * seen
                yield pa.record_batch([pa.array([np.r_[flat, seen].tobytes()])], ["model"])

        models = texts.select("units").mapInArrow(one_task, "model binary").rdd.map(lambda r: np.frombuffer(r[0]))
        total = models.treeReduce(np.add) if not texts.isEmpty() else None
        if total is None:
            break
        ends = np.cumsum([p.size for p in network.parts])
        network = Network(*((p / total[-1]).astype(np.float32).reshape(old.shape) for p, old in zip(np.split(total[:-1], ends[:-1]), network.parts)))
    return network


def normalisers(frame: DataFrame, network: Network) -> np.ndarray:
    """For every pair of context units, the logarithm of the summed exponentials of all units' scores."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for two in batch["id"].to_numpy():
                scores = (network.second[two] + network.first) @ network.target.T + network.bias
                top = scores.max(1)
                yield pa.record_batch([pa.array([two]), pa.array([(np.log(np.exp(scores - top[:, None]).sum(1)) + top).astype(np.float32).tobytes()])], ["id", "row"])

    rows = frame.sparkSession.range(START + 1).mapInArrow(sums, "id long, row binary").collect()
    return np.stack([np.frombuffer(r["row"], np.float32) for r in sorted(rows)])


def scores(texts: DataFrame, training: str = "training") -> DataFrame:
    """Log10 probabilities of all texts, and the counts behind them.

    ``texts`` has ``text``, ``ROW`` and a boolean column ``training`` that marks what may
    be learnt from. Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (by counts alone) and ``score`` (by the network) to the other columns.
    """
    texts = texts.withColumn("text", F.coalesce("text", F.lit("")))
    counts = settled(word_counts(texts.where(training).select("text")))
    known = vocabulary(counts)
    coded = materialize(encoded(texts, known), "encoded-texts")
    network = trained(coded.where(training), known.frequency)
    shared = coded.sparkSession.sparkContext.broadcast((network, normalisers(coded, network)))

    @F.arrow_udf("double")
    def by_units(column: pa.Array) -> pa.Array:
        network, sums = shared.value
        total = np.zeros(len(column))
        for two, one, token, text in contexts(column):
            own = network.target.take(token, 0)
            score = ((network.second.take(two, 0) + network.first.take(one, 0)) * own).sum(1) + network.bias.take(token) - sums[two, one]
            total += np.bincount(text, score, len(column))
        return pa.array(total / np.log(10))

    rare = coded.select(ROW, F.explode(F.arrays_zip("words", "times")).alias("w")).select(ROW, F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    n = F.coalesce("n", F.lit(0))
    in_last = F.when(n > 0, F.log10((1 - known.unseen) * n / max(known.rare_tokens, 1))).otherwise(F.log10(F.lit(known.unseen)))
    of_text = rare.join(counts, "word", "left").groupBy(ROW).agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("known"), F.sum(F.col("times") * known.base(n)).alias("more"), F.sum(F.col("times") * in_last).alias("within")
    )
    scored = coded.withColumn("network", by_units("units")).drop("units", "words", "times")
    zero = F.lit(0)
    return scored.join(of_text, ROW, "left").select(
        *(c for c in texts.columns if c != "text"),
        "n_tokens",
        (F.col("n_common") + F.coalesce("known", zero)).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", zero)).alias("base_score"),
        (F.col("network") + F.col("in_unit") + F.coalesce("within", zero)).alias("score"),
    )
