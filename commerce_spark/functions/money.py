"""Exact money arithmetic on decimal columns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(value) -> Column:
    """A decimal literal with exactly the digits given (never a float)."""
    d = Decimal(str(value))
    sign, digits, exponent = d.as_tuple()
    scale = max(-exponent, 0)
    precision = max(len(digits) + max(exponent, 0), scale + 1)
    return F.lit(str(d)).cast(f"decimal({precision},{scale})")


def mean_half_up(total: Column, count: Column, scale: int = 2, precision: int = 12) -> Column:
    """Mean of a decimal sum over a count, rounded half away from zero, computed exactly.

    Spark's decimal ``avg`` first rounds to six places, and rounding that again can
    differ from rounding the exact mean once; exact integer division avoids both.
    ``total`` must have at most ``scale`` decimals. Null when the count is 0.
    """
    units = (total * F.lit(10 ** scale)).cast("decimal(38,0)")
    twice = (F.abs(units) * 2 + count).cast("decimal(38,0)")
    denominator = (count * 2).cast("decimal(38,0)")
    quotient = ((twice - F.pmod(twice, denominator)) / denominator).cast("decimal(38,0)")
    signed = F.when(units < 0, -quotient).otherwise(quotient)
    return F.when(count > 0, (signed / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})"))


def money_text(col: Column) -> Column:
    """'$' plus the amount with thousands separators and two decimals: '$1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(col, 2))
