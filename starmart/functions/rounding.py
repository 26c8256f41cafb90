"""Exact decimal averages.

Averages in the marts stay in decimals until a sink converts them.  An average
check is the total divided by the line count, rounded half-even to cents.  A
mean price is rounded half-up to six places first (as a decimal ``avg`` is) and
then half-even to cents.  The mean can be computed from pre-aggregated sums and
counts, which lets the marts aggregate before joining; :func:`mean_from_sum`
reproduces the result of ``bround(avg(x), 2)`` exactly from ``sum(x)`` and
``count(x)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_even(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded half-even to ``scale`` places; NULL when total is NULL."""
    return F.bround(total / count, scale)


def mean_from_sum(total: Column, count: Column, money_scale: int = 2) -> Column:
    """``bround(avg(x), 2)`` of a ``decimal(p, money_scale)`` column from its sum and count.

    The six-place half-up mean is computed in whole micro-units with exact integer
    division, ``sign(a) * floor((2 * |a| * 10^k + n) / 2n)``, then rounded half-even
    to cents.  NULL when ``count`` is 0 or NULL.
    """
    d38 = "decimal(38,0)"
    shift = 10 ** (6 - money_scale)
    units = (total * F.lit(10 ** money_scale)).cast(d38)
    numerator = (F.abs(units) * F.lit(2 * shift) + count).cast(d38)
    denominator = (count * F.lit(2)).cast(d38)
    quotient = ((numerator - numerator % denominator) / denominator).cast(d38)
    micro = F.when(units < 0, -quotient).otherwise(quotient)
    six_places = micro / F.lit(1_000_000).cast("decimal(7,0)")
    return F.when(count > 0, F.bround(six_places, 2))


def pct_change(new: Column, old: Column) -> Column:
    """``100 * (new - old) / old`` as a double; NULL when either is NULL or old is 0."""
    return F.try_divide((new - old).cast("double") * F.lit(100.0), old.cast("double"))
