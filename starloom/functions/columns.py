"""Scalar column functions used by silver, the loaders and the reports."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date id is 'DT' followed by the sale day as yyyymmdd.
DATE_ID_PATTERN = r"\ADT[0-9]{8}\z"
DATE_ID_PREFIX_LENGTH = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_token(c: Column | str, sep: str = "-") -> Column:
    """Text up to the first ``sep``, or all of it when there is none."""
    return F.substring_index(_col(c), sep, 1)


def nth_token(c: Column | str, n: int, sep: str = "-") -> Column:
    """The ``n``-th token (0-based) between separators; NULL when missing.

    Empty tokens are kept, so ``'A-'`` and ``'A--R'`` give ``''`` for n=1.
    ``split`` takes a regular expression, hence the escape.
    """
    return F.get(F.split(_col(c), re.escape(sep), -1), n)


def date_label(year: Column | str, month: Column | str, day: Column | str, sep: str = "-") -> Column:
    """Unpadded ``year-month-day`` text that skips NULL parts (``''`` if all are)."""
    return F.concat_ws(sep, *(_col(p).cast("string") for p in (year, month, day)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL for a zero or NULL operand."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def well_formed_date_id(c: Column | str) -> Column:
    """True when the id is 'DT' plus eight digits naming a real calendar day."""
    return _col(c).rlike(DATE_ID_PATTERN) & date_from_id(c).isNotNull()


def date_from_id(c: Column | str) -> Column:
    """The sale day of a 'DTyyyymmdd' id, NULL when it names no real day."""
    digits = F.substring(_col(c), DATE_ID_PREFIX_LENGTH + 1, 8)
    # Year 0000 names no day of the Gregorian calendar.
    shaped = _col(c).rlike(DATE_ID_PATTERN) & (F.substring(digits, 1, 4) != F.lit("0000"))
    return F.when(shaped, F.try_to_date(digits, "yyyyMMdd"))


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The calendar day named by integer parts, NULL when they name none."""
    text = F.format_string("%04d-%02d-%02d", _col(year), _col(month), _col(day))
    valid_range = (_col(year).between(1, 9999)) & _col(month).between(1, 12) & _col(day).between(1, 31)
    return F.when(valid_range, F.try_to_date(text, "yyyy-MM-dd"))
