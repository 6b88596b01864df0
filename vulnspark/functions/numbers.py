"""Exact rounding and number formatting.

Ratios are rounded half-up from exact integers, never from a floating-point
quotient, so 1.005 rounds to 1.01 on every engine.  Arithmetic is done in
DECIMAL(38, 0), which neither overflows nor loses digits at any realistic
row count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _wide(value: Column | int) -> Column:
    return (value if isinstance(value, Column) else F.lit(value)).cast(_WIDE)


def _floor_div(numerator: Column, denominator: Column) -> Column:
    """Exact integer division rounding toward negative infinity; denominator > 0.

    The difference is an exact multiple of the denominator, so the decimal
    quotient is an exact integer.
    """
    return ((numerator - F.pmod(numerator, denominator)) / denominator).cast(_WIDE)


def _half_up_steps(numerator: Column, denominator: Column, steps_per_unit: int) -> Column:
    """round(steps_per_unit * numerator / denominator) half-up, as an exact integer."""
    num, den = _wide(numerator), _wide(denominator)
    return _floor_div(_wide(2 * steps_per_unit) * num + den, _wide(2) * den)


def half_up_ratio(numerator: Column, denominator: Column, places: int = 2, scale: int = 1) -> Column:
    """round(scale * numerator / denominator, places) half-up, as DOUBLE.

    numerator and denominator are integers; null when the denominator is null
    or not positive.
    """
    ten = 10**places
    steps = _half_up_steps(numerator, denominator, scale * ten)
    return F.when(_wide(denominator) > 0, steps.cast("double") / F.lit(float(ten)))


def percentage(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole rounded half-up."""
    return half_up_ratio(part, whole, places, scale=100)


def thousandths(value: Column) -> Column:
    """A score such as 9.8 as the exact integer 9800."""
    return F.round(value * F.lit(1000)).cast("long")


def half_up_mean(sum_thousandths: Column, count: Column, places: int = 2) -> Column:
    """Mean of values that were summed as thousandths, rounded half-up."""
    return half_up_ratio(sum_thousandths, _wide(count) * _wide(1000), places)


def format_count(n: Column) -> Column:
    """Integer with comma thousands separators: 32924 -> '32,924'."""
    return F.format_number(n, 0)


def one_decimal_ratio_text(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half-up to one place, written as '1.5' or '2.0'."""
    tenths = _half_up_steps(numerator, denominator, 10)
    whole = _floor_div(tenths, _wide(10))
    text = F.concat(whole.cast("string"), F.lit("."), (tenths - whole * _wide(10)).cast("string"))
    return F.when(_wide(denominator) > 0, text)
