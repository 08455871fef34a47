"""Exact decimal arithmetic for prices and percentages.

Spark's ``avg`` on decimals keeps only a few extra digits, so rounding it again
can be off by a cent. Means here are ``sum / count`` in decimals and rounded
once, half away from zero (``round``, not ``bround``). Literals are integers so
that no expression falls back to doubles. With ANSI mode on, a zero divisor or
an overflowing cast raises instead of giving NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from autoledger.schema import MONEY, PERCENT, TOTAL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def discount_applied(discount: Column | str) -> Column:
    """The discount percent, 0.00 where it is NULL."""
    return F.coalesce(_col(discount), F.lit(0)).cast(PERCENT)


def base_price(price: Column | str, discount: Column | str) -> Column:
    """List price before discount: price * 100 / (100 - discount), to the cent.

    Raises on a discount of 100 (division by zero) and on a list price that
    does not fit decimal(9,2).
    """
    d = discount_applied(discount)
    return F.round(_col(price) * F.lit(100) / (F.lit(100) - d), 2).cast(MONEY)


def final_from_base(base: Column | str, discount: Column | str) -> Column:
    """Price after discount: base * (100 - discount) / 100, to the cent."""
    d = discount_applied(discount)
    return F.round(_col(base) * (F.lit(100) - d) / F.lit(100), 2).cast("decimal(12,2)")


def exact_sum(c: Column | str) -> Column:
    """Exact decimal sum of a money column."""
    return F.sum(_col(c)).cast(TOTAL)


def exact_mean(c: Column | str, scale: int = 2, out=MONEY) -> Column:
    """Mean of the non-NULL values, exact and rounded once; NULL when there are none."""
    col = _col(c)
    n = F.count(col)
    total = F.sum(col)
    return F.when(n > 0, F.round(total / n.cast("decimal(20,0)"), scale)).cast(out)


def percentage(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 * part / whole for counts, rounded half away from zero to decimal(5,2)."""
    return F.round(
        part.cast("decimal(20,0)") * F.lit(100) / whole.cast("decimal(20,0)"), scale
    ).cast(PERCENT)


def mean_of(total: Column | str, n: Column | str, scale: int = 2, out=MONEY) -> Column:
    """Exact ``total / n`` rounded once, for pre-aggregated sums and counts; NULL if n = 0."""
    t = _col(total)
    cnt = _col(n)
    return F.when(cnt > 0, F.round(t / cnt.cast("decimal(20,0)"), scale)).cast(out)
