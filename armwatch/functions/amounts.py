"""Amount classes.

NaN is never small or large.  Spark orders NaN above every number, so a bare
``amount >= 500`` would call NaN large; every test here guards against it.
Zero and negative amounts (refunds) are small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def _number(amount: Column) -> Column:
    return amount.isNotNull() & ~F.isnan(amount)


def is_small(amount: Column, small_below) -> Column:
    return F.coalesce(_number(amount) & (amount < _c(small_below)), F.lit(False))


def is_large(amount: Column, large_from, inclusive) -> Column:
    bound = _c(large_from)
    test = F.when(_c(inclusive), amount >= bound).otherwise(amount > bound)
    return F.coalesce(_number(amount) & test, F.lit(False))


def amount_class(amount: Column, small_below, large_from, inclusive) -> Column:
    """'small', 'large' or 'neutral'."""
    return (F.when(is_small(amount, small_below), F.lit("small"))
            .when(is_large(amount, large_from, inclusive), F.lit("large"))
            .otherwise(F.lit("neutral")))
