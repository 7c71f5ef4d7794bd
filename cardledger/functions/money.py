"""Exact money arithmetic on ``decimal(19,4)`` columns.

Money never passes through floating point. Spark's ``round`` on decimals
rounds half away from zero, which is how the ledger rounds to cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.schemas import MONEY

SUM_TYPE = "decimal(29,4)"   # sum of decimal(19,4)
MEAN_TYPE = "decimal(23,8)"  # mean of decimal(19,4), rounded half up to 8 places


def zero() -> Column:
    """Exact zero of the sum type."""
    return F.lit(0).cast(SUM_TYPE)


def to_cents(amount: Column) -> Column:
    """Round an amount to 2 decimals, half away from zero, kept as money."""
    return F.round(amount, 2).cast(MONEY)


def mean(amount: str | Column) -> Column:
    """Exact mean of non-NULL money, as ``decimal(23,8)``."""
    return F.avg(amount)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
