"""Money, ratio and event-count expressions.

Money is summed and averaged as decimals and rounded half-up once, at the
end, then returned as double.  Summing doubles would let the order of
additions decide the last cent; decimals make every figure independent of
partitioning.  Ratios divide exact values and return NULL, never an error,
on a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.schema import CART, PURCHASE, REMOVE, VIEW

# Exact money type: 21 integer and 9 fractional digits for one price; sums
# widen to 38 digits.
MONEY = T.DecimalType(30, 9)
# Type used when dividing money by money: sums up to 10^15 keep 10 fractional
# digits in the quotient.
MONEY_RATIO = T.DecimalType(24, 9)
# Type used when dividing counts by counts.
COUNT_RATIO = T.DecimalType(20, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str = "price") -> Column:
    """A price as an exact decimal."""
    return _col(c).cast(MONEY)


def round_money(c: Column, digits: int = 2) -> Column:
    """Round an exact decimal half-up and return it as double."""
    return F.round(c, digits).cast("double")


def money_sum(c: Column | str = "price") -> Column:
    """Exact decimal sum of prices; NULL when there are none."""
    return F.sum(money(c))


def money_sum_where(cond: Column, c: Column | str = "price") -> Column:
    """Exact decimal sum of prices over rows meeting ``cond``; 0 when none."""
    return F.coalesce(F.sum(F.when(cond, money(c))), F.lit(0).cast(MONEY))


def money_mean(c: Column | str = "price") -> Column:
    """Exact decimal mean of prices."""
    return F.avg(money(c))


def count_pct(num: Column | str, den: Column | str, digits: int) -> Column:
    """``num / den * 100`` for counts, rounded half-up; NULL when den is 0."""
    q = F.try_divide(_col(num).cast(COUNT_RATIO) * F.lit(100), _col(den).cast(COUNT_RATIO))
    return F.round(q, digits).cast("double")


def money_pct(num: Column | str, den: Column | str, digits: int) -> Column:
    """``num / den * 100`` for exact money values, rounded half-up; NULL on 0."""
    q = F.try_divide(_col(num).cast(MONEY_RATIO) * F.lit(100), _col(den).cast(MONEY_RATIO))
    return F.round(q, digits).cast("double")


def is_type(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def count_type(event_type: str) -> Column:
    """Rows of one event type."""
    return F.count_if(is_type(event_type))


def views() -> Column:
    return count_type(VIEW)


def carts() -> Column:
    return count_type(CART)


def purchases() -> Column:
    return count_type(PURCHASE)


def removals() -> Column:
    return count_type(REMOVE)


def spend() -> Column:
    """Exact decimal sum of purchase prices, 0 when there are none."""
    return money_sum_where(is_type(PURCHASE))
