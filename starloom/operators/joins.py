"""Join helpers: key lookups with a size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows. Dimension rows
# are a few short strings and a key, so this stays far below executor memory.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    Above the bound the join is left to the planner: a shuffle join, which
    adaptive execution may still turn into a broadcast from measured sizes
    or split where one key is hot.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def key_lookup(dim: DataFrame, natural_key: str, surrogate_key: str) -> DataFrame:
    """One row per non-null natural id with the smallest surrogate key.

    Deduplicating first keeps a lookup join from multiplying rows when a
    dimension holds an id twice.
    """
    return (
        dim.where(F.col(natural_key).isNotNull())
        .groupBy(natural_key)
        .agg(F.min(surrogate_key).alias(surrogate_key))
    )


def attribute_lookup(dim: DataFrame, surrogate_key: str, natural_key: str) -> DataFrame:
    """One row per non-null surrogate key with the smallest natural id."""
    return (
        dim.where(F.col(surrogate_key).isNotNull())
        .groupBy(surrogate_key)
        .agg(F.min(natural_key).alias(natural_key))
    )
