"""Remove lines that belong to passages which already stand earlier in the corpus.

A passage counts when it has at least ``min_words`` words. It may begin and end inside
a line: the lines that lie in it as a whole go, the partly equal ones at its ends stay.

Only lines that occur more than once can be in two copies of a passage. Around each of
them the text is hashed in every window of ``min_words`` words that holds the line, or
in the line itself if that is longer. A line in a repeated passage has such a window
inside the passage, and so has its other copy, so joining equal windows finds it
wherever the passage begins. The copy in the document with the smallest id, or earlier
in the same document, stays.

Lines are compared without blanks at their ends, windows word by word. Lines without
words never count and stay. A null text stays null. Rows with equal ids are ordered by
their place in the input. Everything runs as Spark expressions.

Texts are shuffled once: the search for windows and the cut both read them from the
same shuffle, which therefore holds the same columns for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.llm.rows import ROW, picked, settled, whole

WORD = r"\S+"
#: White space that can stand at the ends of a line.
BLANKS = " \t\r\f\x0b"


def shared_lines(docs: DataFrame) -> DataFrame:
    """Lines with words that occur more than once: row key, number, and the words from ``start`` to ``end`` that they are."""
    described = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line"), F.xxhash64(F.trim(line, F.lit(BLANKS))).alias("hash"), F.regexp_count(line, F.lit(WORD)).cast("long").alias("words")))
    lines = docs.select(ROW, F.explode(F.filter(described, lambda line: line["words"] > 0)).alias("l")).select(ROW, "l.*")
    before = Window.partitionBy(ROW).orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("end", F.sum("words").over(before))
    common = lines.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    return lines.join(common, "hash").select(ROW, "line", (F.col("end") - F.col("words")).alias("start"), "end")


def windows_around(docs: DataFrame, lines: DataFrame, min_words: int) -> DataFrame:
    """Every window of ``min_words`` words, or of one longer line, that holds one of ``lines``: ``start``, ``end`` and ``digest``."""
    held = lines.groupBy(ROW).agg(F.collect_list(F.struct("start", "end")).alias("lines"))

    def codes(words):
        def around(line):
            width = F.greatest(F.lit(min_words).cast("long"), line["end"] - line["start"])
            first, last = F.greatest(F.lit(0).cast("long"), line["end"] - width), F.least(line["start"], F.size(words) - width)
            starts = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<long>"))
            return F.transform(starts, lambda start: F.shiftleft(width, 32) + start)

        return F.array_distinct(F.flatten(F.transform("lines", around)))

    def hashed(words):
        def window(code):
            start, width = code.bitwiseAND(F.lit((1 << 32) - 1)), F.shiftright(code, 32)
            return F.struct(start.alias("start"), (start + width).alias("end"), F.xxhash64(F.slice(words, (start + 1).cast("int"), width.cast("int"))).alias("digest"))

        return F.transform(codes(words), window)

    words = F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word))
    found = F.flatten(F.transform(F.array(words), hashed))
    return docs.join(held, ROW).select(ROW, "id", F.explode(found).alias("w")).select(ROW, "id", "w.*")


def repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """For each row of ``docs`` (``id``, ``text``, row key) that repeats earlier lines: the numbers of those lines."""
    lines = settled(shared_lines(docs))
    windows = windows_around(docs, lines, min_words)
    place = F.struct("id", ROW, "start")
    earliest = windows.groupBy("digest").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = windows.join(earliest, "digest").where(place > F.col("earliest"))
    none = F.lit(None).cast("long")
    events = later.select(ROW, "start", F.lit(-1).alias("line"), none.alias("end"), F.col("end").alias("reach")).union(lines.select(ROW, "start", "line", "end", none))
    so_far = Window.partitionBy(ROW).orderBy("start", "line").rowsBetween(Window.unboundedPreceding, 0)
    inside = events.withColumn("reach", F.max("reach").over(so_far)).where("line >= 0 and reach >= end")
    return inside.groupBy(ROW).agg(F.collect_set("line").alias("repeated"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` without the lines of repeated passages, and the columns ``n_lines`` and ``n_removed`` added."""
    texts = picked(docs, id=id_column, text=text_column)
    repeated = repeated_lines(texts, min_words)
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "repeated")
    cut = texts.join(repeated, ROW, "left").select(
        ROW,
        "id",
        F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: lines[i]), "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("__lines"),
        F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("__removed"),
    )
    moved = {docs.columns.index(id_column): "id", docs.columns.index(text_column): "text"}
    others = whole(docs).drop(*(f"__c{i}" for i in moved))
    columns = [F.col(moved.get(i, f"__c{i}")).alias(f"__c{i}") for i in range(len(docs.columns))]
    return cut.join(others, ROW).select(*columns, "__lines", "__removed").toDF(*docs.columns, "n_lines", "n_removed")
