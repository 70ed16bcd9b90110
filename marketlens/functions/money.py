"""Exact money arithmetic.

Money is ``decimal(10,2)``. A sale total is the exact product of an integer
quantity and a money price; it fits the money type only up to 99999999.99.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.schema import MONEY_MAX


def exact_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity x unit_price as ``decimal(21,2)``; never overflows."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return q.cast("decimal(10,0)") * p.cast("decimal(10,2)")


def fits_money(amount: Column) -> Column:
    """The amount fits ``decimal(10,2)`` (absolute value at most 99999999.99)."""
    return F.abs(amount) <= F.lit(MONEY_MAX).cast("decimal(10,2)")


def round_half_away(numerator: Column, denominator: Column, scale: int) -> Column:
    """numerator / denominator rounded half away from zero at ``scale`` decimals,
    computed on integers so that no intermediate rounding happens. Both inputs
    must be integral; null when the denominator is 0 or either side is null."""
    factor = 10 ** scale
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    an, ad = F.abs(n), F.abs(d)
    scaled = F.floor((an * F.lit(2 * factor) + ad) / (ad * F.lit(2)))
    value = (scaled * sign).cast("decimal(38,0)") / F.lit(factor)
    return F.when(d != 0, value)
