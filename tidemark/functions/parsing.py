"""Strict parsing of dirty text into typed values, NULL when the text does not fit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
PLAIN_DECIMAL_PATTERN = r"^ *-?[0-9]+(\.[0-9]+)? *\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_date(column) -> Column:
    """True when the text is exactly yyyy-MM-dd naming a real calendar date."""
    return iso_date(column).isNotNull()


def iso_date(column) -> Column:
    """The date named by text that is exactly yyyy-MM-dd, else NULL."""
    col = _col(column)
    shaped = (F.length(col) == 10) & col.rlike(ISO_DATE_PATTERN)
    return F.when(shaped, F.try_to_date(col, "yyyy-MM-dd"))


def plain_decimal(column, precision: int = 10, scale: int = 2) -> Column:
    """A plain decimal number (optional '-', digits, optional fraction, surrounding
    spaces allowed) converted to ``decimal(precision, scale)``; NULL otherwise,
    also when it does not fit."""
    col = _col(column)
    return F.when(col.rlike(PLAIN_DECIMAL_PATTERN), F.trim(col).try_cast(f"decimal({precision},{scale})"))


def truncate_to_int(column) -> Column:
    """Truncate a number toward zero to int, NULL when out of range."""
    col = _col(column)
    return F.when(col >= 0, F.floor(col)).otherwise(F.ceil(col)).try_cast("int")
