"""Strict text-to-type parsing for raw filing values.

Raw files arrive as text.  A value becomes a typed value only when its text has the
expected shape; everything else ('N/A', '$12.50', '1,200', '2022/09/08', '') becomes
NULL instead of failing the load.  All of it stays inside Spark's expression engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text exactly YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Decimal text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: str | Column) -> Column:
    """DATE for text exactly YYYY-MM-DD that names a real day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_decimal(c: str | Column) -> Column:
    """DOUBLE for plain decimal text (sign, fraction and exponent allowed), else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT_PATTERN), c.try_cast("double"))


def parse_whole(c: str | Column, type_name: str = "bigint") -> Column:
    """Decimal text truncated toward zero to a whole number; NULL when out of range."""
    number = parse_decimal(c)
    digits = F.regexp_extract(_col(c), r"^[+-]?[0-9]+", 0)
    # Digits are read as they stand: a double holds only whole numbers up to 2^53 exactly.
    plain = F.when(digits == "", F.lit("0")).otherwise(digits).try_cast(type_name)
    return F.when(number.isNotNull() & ~_col(c).rlike("[eE]"), plain).otherwise(number.try_cast(type_name))
