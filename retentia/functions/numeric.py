"""Null-aware clipping and half-to-even rounding, the numeric conventions of
every formula in the package.

Rounding is done as ``rint(x * 10**k) / 10**k``: scale, round half to even,
scale back. That is how the business figures were defined, and it is not the
same as Spark's ``round`` (half up) on values such as 143.41 / 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(x, low: float, high: float) -> Column:
    """min(max(x, low), high); null stays null (greatest/least skip nulls)."""
    x = col_(x)
    return F.when(x.isNull(), F.lit(None)).otherwise(
        F.least(F.greatest(x, F.lit(low)), F.lit(high)))


def round_even(x, places: int) -> Column:
    """Scale by 10**places, round half to even, scale back."""
    scale = float(10 ** places)
    return F.rint(col_(x) * F.lit(scale)) / F.lit(scale)


def r2(x) -> Column:
    return round_even(x, 2)


def r4(x) -> Column:
    return round_even(x, 4)


def nan_to_null(x) -> Column:
    x = col_(x)
    return F.when(F.isnan(x), F.lit(None).cast(T.DoubleType())).otherwise(x)


# Sums and means go through an exact decimal accumulator, so a figure does
# not depend on partitioning or task order. The exact figure is turned into
# the nearest double and rounded half to even like every other figure. (A
# mean that lies exactly half-way between two rounded values is where
# floating-point engines disagree among themselves; this rule is stable.)
_EXACT = T.DecimalType(38, 10)


def _exact_or_double(x, exact, plain) -> Column:
    """The exact figure, or the floating-point one when a value or the total
    is too large for the accumulator."""
    x = col_(x)
    value = x.try_cast(_EXACT)
    fits = F.count_if(x.isNotNull() & value.isNull()) == 0
    return F.coalesce(F.when(fits, exact(value)).cast(T.DoubleType()), plain(x.cast(T.DoubleType())))


def exact_sum(x) -> Column:
    return _exact_or_double(x, F.try_sum, F.sum)


def exact_avg(x) -> Column:
    return _exact_or_double(x, F.try_avg, F.avg)


def sum_rounded(x, places: int = 2, empty_as_zero: bool = True) -> Column:
    total = round_even(exact_sum(x), places)
    return F.coalesce(total, F.lit(0.0)) if empty_as_zero else total


def avg_rounded(x, places: int, empty_as_zero: bool = False) -> Column:
    mean = round_even(exact_avg(x), places)
    return F.coalesce(mean, F.lit(0.0)) if empty_as_zero else mean


def safe_ratio(num, den) -> Column:
    """num / den, 0 when the denominator is 0 (as metrics define it)."""
    num, den = col_(num), col_(den)
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)
