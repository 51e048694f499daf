"""Column expressions built only from Spark's native functions.

They stay inside whole-stage code generation; none calls into Python.
"""

from starloom.functions.columns import (
    date_from_id,
    date_from_parts,
    date_label,
    first_token,
    nth_token,
    ratio,
    well_formed_date_id,
)

__all__ = [
    "date_from_id",
    "date_from_parts",
    "date_label",
    "first_token",
    "nth_token",
    "ratio",
    "well_formed_date_id",
]
