"""Integer division and exact monetary totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def divide_toward_zero(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero: -1500 divided by 1000 is -1."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Return the floored quotient for a positive divisor: -1 divided by 7 is -1."""
    return divide_toward_zero(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def to_money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, replacing null with 0."""
    return F.zeroifnull(amount).cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of a group's non-null amounts, or 0 if there are none."""
    return to_money(F.sum(amount))
