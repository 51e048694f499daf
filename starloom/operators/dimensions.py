"""Type-1 dimensions: members of a batch, surrogate keys and the upsert.

A dimension holds one row per natural id with a surrogate key. A load keeps
every stored row with its key, overwrites the attributes of ids the batch
mentions and appends the ids it has not seen before with new keys, numbered
consecutively above the stored maximum in binary order of the id. Because the
numbering depends only on the stored maximum and the batch, a rerun of the
same batch issues the same keys, and a batch whose members are all stored
issues none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import first_token
from starloom.operators.joins import bounded_broadcast
from starloom.operators.ranking import POSITION, global_positions
from starloom.schema import DimensionSpec

_MEMBER = "_member"


def batch_members(batch: DataFrame, spec: DimensionSpec, order: str = "date_id") -> DataFrame:
    """One row per distinct non-null natural id of the batch with its attributes.

    A derived attribute (the model's brand) is computed from the id. Other
    attributes come from the id's row with the greatest ``order`` value, ties
    going to the greatest attribute with NULL lowest: a maximum over a struct,
    which every task combines partially before the shuffle, so an id holding a
    third of the batch costs no more than any other.
    """
    key = F.col(spec.natural_key)
    rows = batch.where(key.isNotNull())
    if not spec.attributes:
        return rows.select(spec.natural_key).distinct()
    if spec.derived_attribute:
        return rows.select(spec.natural_key).distinct().withColumn(spec.derived_attribute, first_token(spec.natural_key))
    latest = F.max(F.struct(F.col(order), *(F.col(a) for a in spec.attributes))).alias("_latest")
    return rows.groupBy(spec.natural_key).agg(latest).select(
        spec.natural_key, *(F.col(f"_latest.{a}").alias(a) for a in spec.attributes)
    )


def max_key(dim: DataFrame, surrogate_key: str) -> int:
    """The largest stored key, or 0 for an empty dimension (one scalar)."""
    return dim.agg(F.coalesce(F.max(surrogate_key), F.lit(0))).first()[0]


def assign_keys(members: DataFrame, natural_key: str, surrogate_key: str, base: int) -> DataFrame:
    """Number members ``base + 1, base + 2, ...`` in binary order of the id.

    The numbering is a global position in id order computed without a
    single-task window (see ``starloom.operators.ranking``).
    """
    ranked = global_positions(members, [F.col(natural_key).asc()])
    return ranked.withColumn(surrogate_key, F.col(POSITION) + F.lit(base + 1)).drop(POSITION)


def upsert_dimension(stored: DataFrame, members: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The dimension after a Type-1 load of ``members``.

    Stored rows keep their keys; those whose id is a member take the member's
    attributes, NULLs included. Members with no stored row get new keys above
    the stored maximum. A stored id that occurs twice keeps both rows.
    """
    nk, sk = spec.natural_key, spec.surrogate_key
    stored = stored.select(*spec.columns)
    kept = stored
    if spec.attributes:
        # The stored side is the one kept whole; the members are looked up.
        flagged = members.withColumn(_MEMBER, F.lit(True))
        kept = stored.alias("s").join(bounded_broadcast(flagged).alias("m"), nk, "left").select(
            nk,
            *(
                F.when(F.col(f"m.{_MEMBER}"), F.col(f"m.{a}")).otherwise(F.col(f"s.{a}")).alias(a)
                for a in spec.attributes
            ),
            F.col(f"s.{sk}").alias(sk),
        )
    known = stored.select(nk).where(F.col(nk).isNotNull())
    new = members.join(bounded_broadcast(known), nk, "left_anti")
    if new.isEmpty():
        # Every member is stored: no key to issue, so no numbering jobs.
        return kept
    keyed = assign_keys(new, nk, sk, max_key(stored, sk)).select(*spec.columns)
    return kept.unionByName(keyed)
