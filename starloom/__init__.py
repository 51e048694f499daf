"""starloom: incremental star-schema loading and reporting on Spark.

The library loads sales records from a relational source or from landed
extract files, selects new rows with a stored high-water mark, refines them
through bronze and silver layers, maintains Type-1 dimensions with stable
surrogate keys and upserts a fact table so that every load is safe to repeat.
It also ships the reports and data-quality checks a warehouse team runs over
those tables.

Everything is expressed with the DataFrame and Spark SQL APIs so that
Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles; Python runs only on the driver to assemble plans.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
