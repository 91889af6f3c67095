"""Find credentials in texts, and tell copied examples from live ones by who has them.

Assignments (``password = ...``), access key ids and long hexadecimal strings are
always reported. Other long strings of mixed letters and digits are candidates too,
but on their own prove little. What tells is how widely a value is spread: its hash is
counted over the whole corpus by repositories and by owners. A value that several
owners have is an example from some manual; a value that stays with one or two is
likely to be somebody's. Candidates of the weak kind are reported only if they are
owner-specific and overlap none of the others.

All of it is Spark expressions. A null text counts as empty. A null owner or
repository counts as one of its own. Rows with equal ids are reported one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.llm.rows import ROW, picked, settled

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: What each kind looks like, in the order in which kinds are listed.
KINDS = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}", "opaque": r"[A-Za-z0-9+/_-]{20,}"}
#: Kinds that are reported whoever has them.
CERTAIN = ("assign", "access", "hex")
#: Shortest value that an assignment counts with.
SHORTEST = 6


def _matches(text: Column, kind: int, pattern: str) -> Column:
    """Matches of a pattern, each with the length of the text since the one before."""
    gaps = F.transform(F.split(text, pattern, -1), lambda part: F.length(part)).alias("gap")
    found = F.arrays_zip(gaps, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    return F.transform(F.filter(found, lambda m: m["match"].isNotNull()), lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("at"), m["gap"].alias("gap"), m["match"].alias("match")))


def candidates(docs: DataFrame) -> DataFrame:
    """A row per candidate in ``docs`` (row key, ``text``, ...): ``kind``, ``start`` and ``end`` in characters, and the hash of its ``value``."""
    kept = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    found = docs.select(*kept, F.explode(F.flatten(F.array(*(_matches(text, k, p) for k, p in enumerate(KINDS.values()))))).alias("m")).select(*kept, "m.*")
    before = Window.partitionBy(ROW, "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = found.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(before)).withColumn("start", F.col("end") - F.length("match"))
    value = F.when(F.col("kind") == 0, F.regexp_extract("match", ASSIGNMENT, 2)).otherwise(F.col("match"))
    mixed = F.col("match").rlike("[A-Z]") & F.col("match").rlike("[a-z]") & F.col("match").rlike("[0-9]")
    real = ((F.col("kind") != 0) | (F.length(value) >= SHORTEST)) & ((F.col("kind") != len(CERTAIN)) | mixed)
    return placed.where(real).select(*kept, "kind", "start", "end", F.sha2(value, 256).alias("value"))


def spread(found: DataFrame) -> DataFrame:
    """How many ``owners`` and ``repositories`` have each ``value``."""
    places = found.groupBy("value", "owner", "repository").agg(F.count("*").alias("times"))
    owners = places.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", owner_column: str = "source", repository_column: str = "doc_id", example_owners: int = 3) -> DataFrame:
    """A row per secret found: ``id`` and row key, ``kind``, ``start``, ``end``, ``value`` (hash), ``owners``, ``repositories``, and ``live``.

    A value is live if fewer than ``example_owners`` owners have it.
    """
    found = settled(candidates(picked(docs, id=id_column, text=text_column, owner=owner_column, repository=repository_column)))
    known = found.join(spread(found), "value").withColumn("live", F.col("owners") < example_owners)
    certain = F.col("kind") < len(CERTAIN)
    near = Window.partitionBy(ROW).orderBy("start")
    reached = F.max(F.when(certain, F.col("end"))).over(near.rangeBetween(Window.unboundedPreceding, 0))
    ahead = F.min(F.when(certain, F.col("start"))).over(near.rangeBetween(0, Window.unboundedFollowing))
    marked = known.withColumn("apart", (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (ahead.isNull() | (ahead >= F.col("end"))))
    names = F.array(*(F.lit(k) for k in KINDS))
    return marked.where(certain | (F.col("live") & F.col("apart"))).select(ROW, "id", F.col("kind").alias("rank"), names[F.col("kind")].alias("kind"), "start", "end", "value", "owners", "repositories", "live")
