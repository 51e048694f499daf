"""Schemas and the car-sales star configuration.

This is the one module that knows the car-sales column names. Operators take
column names and specs as arguments, so another star can be loaded by writing
another configuration like this one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Source table: the relational sales table, bronze and the landed files all
# share this shape. Ids are VARCHAR(200) and names VARCHAR(2000) at the source.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("branch_id", T.StringType()),
        T.StructField("dealer_id", T.StringType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("date_id", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("dealer_name", T.StringType()),
    ]
)
SOURCE_COLUMNS = tuple(f.name for f in SOURCE_SCHEMA.fields)

# Declared length limits of the source table, in characters.
ID_COLUMNS = ("branch_id", "dealer_id", "model_id", "date_id")
NAME_COLUMNS = ("branch_name", "dealer_name")
ID_MAX_LENGTH = 200
NAME_MAX_LENGTH = 2000
COLUMN_MAX_LENGTH = {
    **{c: ID_MAX_LENGTH for c in ID_COLUMNS},
    **{c: NAME_MAX_LENGTH for c in NAME_COLUMNS},
}

SILVER_SCHEMA = T.StructType(
    SOURCE_SCHEMA.fields
    + [
        T.StructField("car_brand", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("rev_per_unit", T.DoubleType()),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

WATERMARK_SCHEMA = T.StructType([T.StructField("last_load_date", T.StringType())])

# The column whose stored high-water mark selects each increment.
CURSOR_COLUMN = "date_id"


@dataclass(frozen=True)
class DimensionSpec:
    """A Type-1 dimension: one row per natural id with a surrogate key.

    ``attributes`` are copied from the batch; ``derived_attribute`` names an
    attribute computed from the natural id itself (the model's brand), which
    therefore needs no latest-row rule.
    """

    name: str
    table: str
    natural_key: str
    attributes: tuple[str, ...]
    surrogate_key: str
    derived_attribute: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.natural_key, *self.attributes, self.surrogate_key)

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField(self.natural_key, T.StringType())]
        fields += [T.StructField(a, T.StringType()) for a in self.attributes]
        fields.append(T.StructField(self.surrogate_key, T.LongType()))
        return T.StructType(fields)


DIM_MODEL = DimensionSpec(
    "model", "dim_model", "model_id", ("car_brand",), "dim_model_key", derived_attribute="car_brand"
)
DIM_BRANCH = DimensionSpec("branch", "dim_branch", "branch_id", ("branch_name",), "dim_branch_key")
DIM_DEALER = DimensionSpec("dealer", "dim_dealer", "dealer_id", ("dealer_name",), "dim_dealer_key")
DIM_DATE = DimensionSpec("date", "dim_date", "date_id", (), "dim_date_key")

# Load order: the fact needs every dimension first.
DIMENSIONS = (DIM_MODEL, DIM_BRANCH, DIM_DEALER, DIM_DATE)


@dataclass(frozen=True)
class FactSpec:
    """A fact table: measures plus one surrogate key per dimension.

    The stored fact is laid out in partitions of ``date_bucket_width``
    consecutive date keys, so an increment rewrites only the partitions its
    sale days fall in.
    """

    table: str
    measures: tuple[str, ...]
    dimensions: tuple[DimensionSpec, ...]
    date_dimension: DimensionSpec
    date_bucket_width: int = 1

    @property
    def bucket_sql(self) -> str:
        """The storage partition of a row: a range of consecutive date keys."""
        key = self.date_dimension.surrogate_key
        return key if self.date_bucket_width == 1 else f"floor({key} / {self.date_bucket_width})"

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(d.surrogate_key for d in self.dimensions)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.measures, *self.keys)

    @property
    def schema(self) -> T.StructType:
        measure_types = {"rev_per_unit": T.DoubleType()}
        fields = [T.StructField(m, measure_types.get(m, T.LongType())) for m in self.measures]
        fields += [T.StructField(k, T.LongType()) for k in self.keys]
        return T.StructType(fields)


FACT_SALES = FactSpec(
    table="fact_sales",
    measures=("revenue", "units_sold", "rev_per_unit"),
    dimensions=DIMENSIONS,
    date_dimension=DIM_DATE,
)

DIM_BY_NAME = {d.name: d for d in DIMENSIONS}

# Tables that may be stored whole at first and rewritten part by part later,
# with the expression that names the part a row belongs to.
INGESTED_TABLE = "landed_source"
# The folder of a landed file; '.' for a bare file name, because a stored part
# needs a name.
FOLDER_SQL = "regexp_replace(regexp_extract(file_path, '^(.*)/[^/]*$', 1), '^$', '.')"
PART_EXPRESSIONS = {FACT_SALES.table: FACT_SALES.bucket_sql, INGESTED_TABLE: FOLDER_SQL}
