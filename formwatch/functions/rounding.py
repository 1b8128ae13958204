"""Exact half-up rounding and plain decimal text.

Rounding a floating mean can land on either side of a .5 boundary depending on the
order of summation, so means of whole numbers and ratios of counts are rounded with
integer arithmetic: round(n / d, p) = sign(n) * ((2 * 10^p * |n| + d) div (2 * d)) / 10^p.
Means of fractional values are summed as decimals, which are exact in any order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used to sum fractional values exactly (prices, market values).
EXACT_SCALE = 12
EXACT_DECIMAL = f"decimal(38,{EXACT_SCALE})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(numerator: str | Column, denominator: str | Column, places: int = 2) -> Column:
    """numerator / denominator rounded half away from zero; NULL when the denominator is 0
    or NULL.  Both inputs are whole numbers."""
    n = _col(numerator).cast("bigint")
    d = _col(denominator).cast("bigint")
    scale = 10 ** places
    steps = F.lit(2 * scale).cast("bigint") * F.abs(n) + F.abs(d)
    sign = (F.signum(n) * F.signum(d)).cast("bigint")
    whole = sign * F.call_function("div", steps, F.abs(d) * F.lit(2).cast("bigint"))
    return F.when(d != 0, whole / F.lit(float(scale)))


def mean_half_up_whole(c: str | Column, places: int = 2) -> Column:
    """Aggregate: mean of a whole-number column, rounded half up; NULL when no values."""
    c = _col(c)
    return half_up_ratio(F.sum(c), F.count(c), places)


def exact_sum(c: str | Column) -> Column:
    """Aggregate: exact decimal sum of a fractional column; NULL when there are no values
    or when one of them or the sum is too large for the decimal."""
    c = _col(c)
    exact = c.try_cast(EXACT_DECIMAL)
    return F.when(F.count(exact) == F.count(c), F.try_sum(exact))


def scaled_sum(c: str | Column, divisor: int, places: int) -> Column:
    """Aggregate: sum / divisor rounded half up, from the double sum where no exact one exists."""
    exact = F.round(exact_sum(c) / F.lit(divisor), places).cast("double")
    return F.coalesce(exact, F.round(F.sum(_col(c)) / F.lit(divisor), places))


def mean_half_up_fraction(c: str | Column, places: int = 2) -> Column:
    """Aggregate: mean of a fractional column, summed exactly where the values
    fit a decimal, rounded half up."""
    c = _col(c)
    exact = F.round(F.try_divide(exact_sum(c), F.count(c)), places).cast("double")
    return F.coalesce(exact, F.round(F.avg(c), places))


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Half-up rounding of a fractional value through its shortest decimal form."""
    return F.round(_col(c).try_cast(EXACT_DECIMAL), places).cast("double")


def exact_product(whole: str | Column, fraction: str | Column, places: int = 2) -> Column:
    """whole x fraction computed as decimals (exact for the fraction's shortest decimal
    form) and rounded half up; NULL if either is NULL or the product overflows."""
    product = F.try_multiply(_col(whole).cast("decimal(20,0)"), _col(fraction).try_cast(EXACT_DECIMAL))
    return F.round(product, places).cast("double")


def _fixed(c: Column, places: int) -> Column:
    return F.round(c.cast(EXACT_DECIMAL), places).cast(f"decimal(38,{places})").cast("string")


def plain_decimal_text(c: str | Column, places: int = 2) -> Column:
    """Text of a value rounded half up to ``places`` with trailing zeros dropped down to
    one decimal: 66.33, 65.5, 70.0.  No exponent, no thousands separators."""
    fixed = _fixed(_col(c), places)
    trimmed = F.regexp_replace(fixed, r"0+$", "")
    return F.regexp_replace(trimmed, r"[.]$", ".0")


def fixed_decimal_text(c: str | Column, places: int = 2) -> Column:
    """Text of a value rounded half up with exactly ``places`` decimals: 3.05, 0.00."""
    return _fixed(_col(c), places)
