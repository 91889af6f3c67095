"""Pack documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut into pieces of that length.
Pieces go, longest first, into the open sequence that they fill best. When none has
room, a new one is opened. Its length is the one that costs least per token when it is
filled with the longest pieces still to be placed, so lengths are chosen to suit the
pieces that are left. In the end every sequence shrinks to the shortest permitted length that
holds its contents. No piece is lost or cut again.

Pieces are dealt at random into groups of about ``group_pieces``, each packed by one
task, so a task's memory is bounded however large the corpus is.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.rows import ROW, picked, settled

LENGTHS = (512, 1024, 2048, 4096, 8192)


def _cost(length: int, need: int, waiting: Counter, sizes: int, lengths: Sequence[int], overhead: int) -> float:
    """Cost per token of a sequence with a piece of ``need`` and then the longest waiting pieces that fit.

    ``sizes`` has a bit for each size of a waiting piece.
    """
    room = length - need
    fitting = sizes & ((2 << room) - 1)
    while fitting:
        size = fitting.bit_length() - 1
        room -= size * min(waiting[size], room // size)
        fitting &= (1 << min(size, room + 1)) - 1
    filled = length - room
    return (lengths[bisect_left(lengths, filled)] + overhead) / filled


def best_fit(pieces: Sequence[int], lengths: Sequence[int], overhead: int = 32) -> tuple[list[int], list[int], list[int]]:
    """For each piece its sequence and its offset there; and the length of each sequence.

    A sequence costs its length plus ``overhead``. No piece is longer than the
    last of ``lengths``, which ascend.
    """
    order = sorted(range(len(pieces)), key=lambda i: -pieces[i])
    waiting, rooms, with_room = Counter(pieces), {}, 0
    sizes = sum(1 << size for size in waiting)
    where, offset, used, opened = [0] * len(pieces), [0] * len(pieces), [], []
    for i in order:
        need = pieces[i]
        waiting[need] -= 1
        if not waiting[need]:
            sizes ^= 1 << need
        fitting = with_room >> need << need
        if fitting:
            room = (fitting & -fitting).bit_length() - 1
            k = rooms[room].pop()
            if not rooms[room]:
                with_room ^= 1 << room
        else:
            k = len(used)
            used.append(0)
            opened.append(min(lengths[bisect_left(lengths, need) :], key=lambda length: _cost(length, need, waiting, sizes, lengths, overhead)))
        where[i], offset[i] = k, used[k]
        used[k] += need
        room = opened[k] - used[k]
        if room:
            rooms.setdefault(room, []).append(k)
            with_room |= 1 << room
    return where, offset, [lengths[bisect_left(lengths, n)] for n in used]


def pack(items: DataFrame, lengths: Sequence[int] = LENGTHS, group_pieces: int = 50_000) -> DataFrame:
    """Pack ``items`` (``id``, ``length`` in tokens, row key).

    Returns a row per piece: the row key, ``id``, its ``start`` and ``length`` in the document, the
    ``sequence`` that it goes to, its ``offset`` there and that sequence's ``capacity``.
    Items that are empty or of null length give one row without a sequence.
    """
    lengths, most = sorted(lengths), max(lengths)
    size = F.coalesce(F.col("length"), F.lit(0)).cast("long")
    starts = F.when(size > 0, F.sequence(F.lit(0).cast("long"), size - 1, F.lit(most).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))
    pieces = settled(items.select(ROW, "id", size.alias("size"), F.explode(starts).alias("start")).select(ROW, "id", "start", F.least(F.lit(most), F.col("size") - F.col("start")).alias("length")))
    groups = pieces.count() // group_pieces + 1
    kind = pieces.schema["id"].dataType.simpleString()

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([(ROW, "ascending"), ("start", "ascending")])
        where, offset, capacity = best_fit(table["length"].to_pylist(), lengths)
        first = table["group"][0].as_py() << 32
        return table.select([ROW, "id", "start", "length"]).append_column("sequence", pa.array([first + k for k in where], pa.int64())).append_column("offset", pa.array(offset, pa.int64())).append_column("capacity", pa.array([capacity[k] for k in where], pa.int64()))

    full = pieces.where("length > 0").withColumn("group", F.pmod(F.xxhash64(ROW, "start"), F.lit(groups)))
    columns = f"{ROW} long, id {kind}, start long, length long, sequence long, offset long, capacity long"
    none = F.lit(None).cast("long")
    empty = pieces.where("length = 0").select(ROW, "id", "start", "length", none.alias("sequence"), none.alias("offset"), none.alias("capacity"))
    return full.groupBy("group").applyInArrow(packed, columns).unionByName(empty)


def pack_texts(docs: DataFrame, word: str, id_column: str = "doc_id", text_column: str = "text", lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Pack the texts of ``docs``, measured in matches of the pattern ``word``; every piece comes with its text.

    Adds ``copy``, a number for each row of ``docs``, as ids may come several times. The pieces
    of a copy, in order of ``start``, make up its text again.
    """
    rows = picked(docs, id=id_column, text=text_column).withColumn("length", F.regexp_count("text", F.lit(word)).cast("long"))
    most = max(lengths)

    def cut(words):
        part = lambda start: F.array_join(F.slice(words, (start + 1).cast("int"), F.when(start + most < F.col("length"), most).otherwise(F.size(words)).cast("int")), "")
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(most).cast("long")), lambda start: F.struct(start.alias("start"), part(start).alias("text")))

    # A word with the space before it, or the space after the last one.
    pieces = F.flatten(F.transform(F.array(F.regexp_extract_all("text", F.lit(rf"\s*{word}|\s+$"), F.lit(0))), cut))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("text")))
    texts = rows.select(ROW, F.inline(F.when(F.col("length") > most, pieces).otherwise(whole)))
    return pack(rows, lengths).join(texts, [ROW, "start"]).select(F.col("id").alias(id_column), F.col(ROW).alias("copy"), "start", "length", "sequence", "offset", "capacity", "text")
