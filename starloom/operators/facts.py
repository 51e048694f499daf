"""Fact rows: surrogate-key resolution and the upsert by the key grain.

The fact's grain is the combination of its dimension keys, but nothing makes
that combination unique. An upsert therefore replaces *all* stored rows of a
combination with *all* batch rows of it, which equals a row-level merge when
the combinations are unique and makes a replay of the same batch a no-op.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import bounded_broadcast, key_lookup
from starloom.schema import FactSpec

BUCKET_COLUMN = "_date_bucket"

# A hashed key combination takes some hundred bytes in every executor, so only
# those of a batch of at most this many rows are broadcast.
BROADCAST_COMBINATIONS = 200_000


def resolve_keys(silver: DataFrame, dims: dict[str, DataFrame], spec: FactSpec) -> DataFrame:
    """Swap natural ids for surrogate keys, keeping every silver row.

    Each row takes the smallest key among the dimension rows with exactly its
    id; a NULL or unknown id gives a NULL key. Dimensions are reduced to one
    row per id first, so a dimension holding an id twice cannot multiply fact
    rows, and are broadcast after a row-count check.
    """
    out = silver
    for d in spec.dimensions:
        lookup = key_lookup(dims[d.table], d.natural_key, d.surrogate_key)
        out = out.join(bounded_broadcast(lookup), d.natural_key, "left")
    return out.select(*spec.columns)


def date_bucket(spec: FactSpec) -> Column:
    """The storage partition of a fact row: a range of consecutive date keys."""
    return F.expr(spec.bucket_sql).cast("long")


def grain_condition(left: str, right: str, keys: tuple[str, ...]) -> Column:
    """Equality on every key, with NULL equal to NULL (a hashable equi-join)."""
    return reduce(lambda a, b: a & b, (F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys))


def replace_grain(stored: DataFrame, batch: DataFrame, spec: FactSpec) -> DataFrame:
    """Stored rows whose key combination the batch does not hold, plus the batch.

    The batch's combinations are distinct per task before the shuffle and the
    removal is a NULL-safe anti join on the four keys, a broadcast join only for
    small batches.
    """
    combos = batch.select(*spec.keys).distinct()
    if batch.limit(BROADCAST_COMBINATIONS + 1).count() <= BROADCAST_COMBINATIONS:
        combos = F.broadcast(combos)
    kept = stored.alias("s").join(combos.alias("b"), grain_condition("s", "b", spec.keys), "left_anti")
    return kept.select(*spec.columns).unionByName(batch.select(*spec.columns))


def with_bucket(df: DataFrame, spec: FactSpec) -> DataFrame:
    """Add the storage bucket and cluster rows by it, so each bucket is written
    by as few tasks as possible. Adaptive execution splits a bucket holding many
    rows over several tasks. No range boundaries are sampled, which would compute
    the rows twice."""
    return df.withColumn(BUCKET_COLUMN, date_bucket(spec)).hint("rebalance", F.col(BUCKET_COLUMN))


def touched_buckets(date_keys: list[int], spec: FactSpec) -> list[str]:
    """The storage buckets (part names) holding the given date keys."""
    return sorted({str(k if spec.date_bucket_width == 1 else k // spec.date_bucket_width) for k in date_keys})

