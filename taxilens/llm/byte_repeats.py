"""Remove every stretch of bytes that already stands earlier in the corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a
document with a smaller id, or further up in the same one. Strings are judged on the
input, overlaps count, and no string reaches from one document into the next.

1. *Seeds.* Every string of ``length`` bytes picks the 32-byte seed inside it with the
   smallest hash. Equal strings pick equal seeds, so strings need comparing only where
   seeds are equal. Neighbouring strings mostly share a seed; they form one stretch,
   about one for every 30 bytes of text, and only its hashes are shuffled.
2. *Whole stretches.* Where a whole stretch equals an earlier one, all its strings do.
3. *Suffix sort.* Where seeds agree but the stretches around them differ, as at the ends
   of a copied passage, the text of these stretches is brought together and their
   suffixes are merge sorted. Two suffixes are compared by their common extension,
   found by binary search over prefix hashes. Suffixes that sort side by side as equal
   are compared byte by byte, and all but the earliest of them are repeats.

Texts are UTF-8; a null text counts as empty. Rows with equal ids are ordered by their
place in the input; a null id comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.llm.rows import ROW, picked, settled
from taxilens.llm.text_hash import column_bytes, inverse_powers, mixed, prefix_hashes, span_hashes

LENGTH, SEED = 100, 32
#: Bytes of one document looked at together.
PIECE = 1 << 19
#: A seed in more different stretches than this brings its strings together one by one, so no group outgrows a task.
CROWDED = 1000
LOW = np.uint64(0xFFFFFFFF)


def _stretches(text: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Seed hash, hash of the whole stretch, first string and number of strings, of every stretch of a text."""
    wide = length - SEED + 1
    for low in range(0, len(text) - length + 1, PIECE):
        part = text[low : low + PIECE + length - 1]
        prefix = prefix_hashes(part)
        at = np.arange(len(part) - SEED + 1)
        seeds = span_hashes(prefix, at, at + SEED)
        least = (mixed(seeds) & ~LOW) | at.astype(np.uint64)
        span = 1
        while span < wide:
            step = min(span, wide - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        chosen = (least & LOW).astype(np.int64)
        first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        end = np.r_[first[1:], len(chosen)]
        inside = (chosen[first] - first).astype(np.uint64) * np.uint64(256) + (end - first).astype(np.uint64)
        yield seeds[chosen[first]], mixed(span_hashes(prefix, first, end - 1 + length) + mixed(inside)), first + low, end - first


def suffix_order(data: np.ndarray, prefix: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge sort of the suffixes of ``data`` at ``starts``, as far as ``length`` bytes; and which equal the one before.

    All runs of one width are merged at once: each suffix finds its rank in the
    neighbouring run by binary search. Only suffixes with the same first 8 bytes need
    their common extension.
    """
    inverse = inverse_powers(len(prefix))
    head = np.ascontiguousarray(data[starts[:, None] + np.arange(8)]).view(">u8").ravel().astype(np.uint64)

    def compare(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        out = np.where(head[i] < head[j], -1, 1)
        alike = np.flatnonzero(head[i] == head[j])
        out[alike] = extend(order[i[alike]], order[j[alike]])
        return out

    def extend(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same, differs = np.zeros(len(a), np.int64), np.full(len(a), length + 1)
        while (differs - same > 1).any():
            middle = (same + differs) // 2
            equal = (prefix[a + middle] - prefix[a]) * inverse[a] == (prefix[b + middle] - prefix[b]) * inverse[b]
            same, differs = np.where(equal, middle, same), np.where(equal, differs, middle)
        next_ = np.minimum(same, length - 1)
        return np.where(same == length, 0, data[a + next_].astype(np.int64) - data[b + next_])

    order, size, width = starts.copy(), len(starts), 1
    place = np.arange(size)
    while width < size:
        block, right = place // (2 * width) * 2 * width, place // width % 2
        low = np.minimum(block + width * (1 - right), size)
        other = low.copy()
        high = np.minimum(low + width, size)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            against = compare(middle, open_)
            before = np.where(right[open_] == 1, against <= 0, against < 0)
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        merged = np.empty_like(place)
        merged[block + (place - block) % width + low - other] = place
        order, head, width = order[merged], head[merged], width * 2
    equal = np.zeros(size, bool)
    equal[1:] = compare(place[1:], place[:-1]) == 0
    for at in np.array_split(np.flatnonzero(equal), equal.sum() // 10_000 + 1):
        reach = np.arange(length)
        equal[at] = (data[order[at][:, None] + reach] == data[order[at - 1][:, None] + reach]).all(1)
    return order, equal


def _joined(row: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches in order, those that touch made into one."""
    order = np.lexsort((start, row))
    row, start, count = row[order], start[order], count[order]
    if not len(row):
        return row, start, count
    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (start[1:] > start[:-1] + count[:-1])])
    return row[first], start[first], np.add.reduceat(count, first)


def _again(place: np.ndarray, row: np.ndarray, start: np.ndarray, *content: np.ndarray) -> np.ndarray:
    """Indices of the entries whose content also stands at an earlier place."""
    order = np.lexsort((start, row, place, *content))
    same = np.ones(len(order) - 1 if len(order) else 0, bool)
    for values in content:
        same &= values[order[1:]] == values[order[:-1]]
    return order[1:][same]


def _place() -> Column:
    """What orders documents: their id, null before all others."""
    return F.coalesce(F.col("id").cast("long"), F.lit(-(1 << 63))).alias("place")


def _whole_stretches(texts: DataFrame, length: int) -> DataFrame:
    """Compare stretches by their hashes.

    For each row of ``texts`` (row key, ``place``, ``text``) that shares seeds:
    ``repeats``, the stretches known to repeat, and ``open``, those to be sorted.
    """

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch["text"])
            parts = [(np.full(len(s[0]), i), *s) for i in range(batch.num_rows) for s in _stretches(data[offsets[i] : offsets[i + 1]], length)]
            if not parts:
                continue
            doc, seed, stretch, start, count = (np.concatenate(p) for p in zip(*parts))
            row, place = batch[ROW].to_numpy()[doc], batch["place"].to_numpy()[doc]
            again = _again(place, row, start, stretch, seed)
            new = np.ones(len(row), bool)
            new[again] = False
            known, at, many = _joined(row[again], start[again], count[again])
            key = mixed(known.astype(np.uint64) * np.uint64(3) + mixed(at.astype(np.uint64)))
            columns = {ROW: (row[new], known), "place": (place[new], np.zeros(len(known), np.int64)), "seed": (seed[new].view(np.int64), key.view(np.int64)), "stretch": (stretch[new].view(np.int64), np.zeros(len(known), np.int64)), "start": (start[new], at), "count": (count[new], -many)}
            yield pa.record_batch({name: np.concatenate(values) for name, values in columns.items()})

    order = Window.partitionBy("seed", "stretch").orderBy("place", ROW, "start")
    found = texts.mapInArrow(seeds, f"{ROW} long, place long, seed long, stretch long, start long, count long").repartition("seed").withColumn("first", F.row_number().over(order) == 1)
    found = found.withColumn("stretches", F.count_if("first").over(Window.partitionBy("seed")))
    repeat = ~F.col("first") | (F.col("count") < 0)
    open_ = F.when(~repeat, F.struct("seed", "stretches", "start", "count"))
    known = settled(
        found.where(repeat | (F.col("stretches") > 1))
        .groupBy(ROW)
        .agg(F.collect_list(F.when(repeat, F.struct("start", F.abs("count").alias("count")))).alias("repeats"), F.collect_list(open_).alias("open"))
    )
    return known


def _sort_group(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Suffix sort the strings of the stretches in ``rows``; those that stand earlier too."""
    known = rows["count"].to_numpy() < 0
    row, place, start, count = (rows[c].to_numpy() for c in (ROW, "place", "start", "count"))
    data, offsets = column_bytes(rows["part"].chunk(0))
    number = np.where(known, 0, count)
    owner = np.repeat(np.arange(len(row)), number)
    step = np.arange(len(owner)) - (np.cumsum(number) - number)[owner]
    starts, prefix = offsets[owner] + step, prefix_hashes(data)
    _, which, times = np.unique(span_hashes(prefix, starts, starts + length), return_inverse=True, return_counts=True)
    starts, owner, step = (x[times[which] > 1] for x in (starts, owner, step))
    order, equal = suffix_order(data, prefix, starts, length)
    sorted_ = np.searchsorted(starts, order)
    owner, step = owner[sorted_], step[sorted_]
    again = _again(place[owner], row[owner], start[owner] + step, np.cumsum(~equal))
    found = np.r_[row[owner[again]], row[known]], np.r_[(start[owner] + step)[again], start[known]], np.r_[np.ones(len(again), np.int64), -count[known]]
    return pa.record_batch(dict(zip((ROW, "start", "count"), _joined(*found))))


def _sorted_stretches(texts: DataFrame, known: DataFrame, length: int) -> DataFrame:
    """Bring the text of ``open`` stretches together by seed and sort it: ``more`` repeats for each row.

    ``texts`` is shuffled by row key just as for the final cut, so Spark does it once.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch["text"])
            doc = np.repeat(np.arange(batch.num_rows), np.diff(batch["open"].offsets.to_numpy()))
            key, stretches, start, count = (batch["open"].flatten().field(k).to_numpy() for k in range(4))
            crowded = stretches > CROWDED
            number = np.where(crowded, count, 1)
            owner = np.repeat(np.arange(len(doc)), number)
            start = start[owner] + np.arange(len(owner)) - (np.cumsum(number) - number)[owner]
            doc, key, alone, count = doc[owner], key[owner], crowded[owner], np.where(crowded, 1, count)[owner]
            row, place = batch[ROW].to_numpy()[doc], batch["place"].to_numpy()[doc]
            begin = offsets[doc] + start
            for at in np.array_split(np.flatnonzero(alone), alone.sum() // 10_000 + 1):
                strings = data[begin[at][:, None] + np.arange(length)].astype(np.uint64) + np.uint64(1)
                key[at] = mixed((strings * inverse_powers(length)[:length]).sum(1, dtype=np.uint64)).view(np.int64)
            single = np.flatnonzero(alone)
            again = single[_again(place[single], row[single], start[single], key[single])]
            count[again] = -1
            parts = [data[b : b + n - 1 + length].tobytes() if n > 0 else b"" for b, n in zip(begin.tolist(), count.tolist())]
            yield pa.record_batch({ROW: row, "place": place, "key": key, "start": start, "count": count, "part": pa.array(parts, pa.binary())})

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
            key = rows["key"].to_numpy()
            full = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if full:
                yield _sort_group(rows.slice(0, full).combine_chunks(), length)
            held = rows.slice(full)
        if held is not None and held.num_rows:
            yield _sort_group(held.combine_chunks(), length)

    asked = known.where(F.size("open") > 0).select(ROW, "open")
    parts = texts.join(asked, ROW).select(ROW, _place(), "text", "open").mapInArrow(gather, f"{ROW} long, place long, key long, start long, count long, part binary")
    sorted_ = parts.repartition("key").sortWithinPartitions("key").mapInArrow(sort, f"{ROW} long, start long, count long")
    return sorted_.groupBy(ROW).agg(F.collect_list(F.struct("start", "count")).alias("more"))


def drop_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """For each row of ``docs``: ``id``, ``n_bytes``, the ``removed`` runs (``start``, ``end``) and the bytes ``kept``.

    ``length`` is at least 64 and at most 200.
    """
    rows = picked(docs, id=id_column, text=text_column)
    texts = rows.select(ROW, "id", F.coalesce("text", F.lit("")).alias("text"))
    known = _whole_stretches(texts.select(ROW, _place(), "text"), length)
    more = _sorted_stretches(texts, known, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch["text"])
            bounds = batch["spans"].offsets.to_numpy()
            starts, counts = (batch["spans"].flatten().field(k).to_numpy() for k in range(2))
            removed, kept = [], []
            first = int(bounds[0])
            for i in range(batch.num_rows):
                text, at = data[offsets[i] : offsets[i + 1]], slice(int(bounds[i]) - first, int(bounds[i + 1]) - first)
                order = np.argsort(starts[at], kind="stable")
                start = starts[at][order]
                end = np.maximum.accumulate(start + counts[at][order] - 1 + length)
                new = np.flatnonzero(np.r_[True, start[1:] > end[:-1]]) if len(start) else np.zeros(0, np.int64)
                runs = list(zip(start[new].tolist(), np.r_[end[new[1:] - 1], end[-1:]].tolist()))
                edges = [0, *(x for run in runs for x in run), len(text)]
                removed.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
            yield pa.record_batch({"id": batch["id"], "n_bytes": pa.array(np.diff(offsets)), "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), "kept": pa.array(kept, pa.binary())})

    none = F.array().cast("array<struct<start:long,count:long>>")
    spans = F.concat(F.coalesce("repeats", none), F.coalesce("more", none)).alias("spans")
    joined = texts.join(known.select(ROW, "repeats"), ROW, "left").join(more, ROW, "left").select("id", "text", spans)
    return joined.mapInArrow(cut, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
