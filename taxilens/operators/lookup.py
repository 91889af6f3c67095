"""Joining trips to the zone lookup.

The lookup is a dimension of a few hundred rows, but a caller may hand in any
table. Before joining it we count its rows and check that its key is unique, so
a left join can never multiply trips and only a small lookup is broadcast. A lookup beyond the bound is joined with
an ordinary shuffle join instead; adaptive execution then handles skewed keys
such as a busy airport zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 200_000
# Salt buckets for the shuffle-join fallback: a hot key's rows spread over this many tasks.
DEFAULT_SALT_BUCKETS = 16


class RepeatedKeyError(ValueError):
    """The lookup holds a key more than once."""


def checked_lookup(lookup: DataFrame, key: str, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Return ``(lookup, small)``: ``small`` says whether it may be broadcast.

    Raises :class:`RepeatedKeyError` when a non-NULL key repeats, whatever the
    size of the lookup.
    """
    per_key = lookup.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    row = per_key.agg(F.sum("n").alias("rows"), F.max(F.when(F.col(key).isNotNull(), F.col("n"))).alias("most")).first()
    if (row["most"] or 0) > 1:
        raise RepeatedKeyError(f"lookup repeats values of {key}")
    return lookup, (row["rows"] or 0) <= max_broadcast_rows


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    columns: dict[str, str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Attach ``lookup`` columns (renamed by ``columns``: source → output) to ``facts``.

    ``how='left'`` keeps every fact row (NULL labels when unmatched);
    ``how='inner'`` drops facts whose key is NULL or unmatched.

    A lookup proven small is broadcast. A larger one is joined by shuffle with
    a salted key: each fact row gets a bucket from a hash of its own values
    (deterministic, so a retried task sends rows where they went before) and
    the lookup is replicated once per bucket, so the rows of one hot key
    (an airport zone, say) are spread over ``salt_buckets`` tasks.
    """
    _, small = checked_lookup(lookup, lookup_key, max_broadcast_rows)
    side_key = f"__lk_{fact_key}"
    side = lookup.select(F.col(lookup_key).alias(side_key), *[F.col(s).alias(o) for s, o in columns.items()])
    if small:
        joined = facts.join(F.broadcast(side), facts[fact_key] == side[side_key], how)
        return joined.drop(side_key)
    salt = "__lk_salt"
    salted_facts = facts.withColumn(salt, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in facts.columns]), F.lit(salt_buckets)))
    salted_side = side.withColumn(salt, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))))
    cond = (salted_facts[fact_key] == salted_side[side_key]) & (salted_facts[salt] == salted_side[salt])
    joined = salted_facts.join(salted_side, cond, how)
    return joined.drop(salted_side[salt]).drop(salted_facts[salt]).drop(side_key)


PICKUP_LABELS = {"Borough": "pu_borough", "Zone": "pu_zone", "service_zone": "pu_service_zone"}
DROPOFF_LABELS = {"Borough": "do_borough", "Zone": "do_zone", "service_zone": "do_service_zone"}


def with_pickup_zone(trips: DataFrame, zones: DataFrame, labels: tuple[str, ...] = ("Borough", "Zone"), how: str = "left") -> DataFrame:
    """Trips plus pickup labels (``pu_borough``, ``pu_zone`` …) from the lookup."""
    return join_lookup(trips, zones, "PULocationID", "LocationID", {k: PICKUP_LABELS[k] for k in labels}, how)


def with_dropoff_zone(trips: DataFrame, zones: DataFrame, labels: tuple[str, ...] = ("Borough", "Zone"), how: str = "left") -> DataFrame:
    """Trips plus drop-off labels (``do_borough``, ``do_zone`` …) from the lookup."""
    return join_lookup(trips, zones, "DOLocationID", "LocationID", {k: DROPOFF_LABELS[k] for k in labels}, how)
