"""Numeric column helpers shared by every report.

Rounding, division and summation follow one convention everywhere, because
rounded values feed sorts, ranks and bins: a last-digit difference would change
which rows a report returns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type used for order-independent sums of doubles.
EXACT_SUM_TYPE = "decimal(28,8)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that aggregates skip it as a missing value."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Scale, round half to even on the scaled value, unscale."""
    scale = float(10**digits)
    return F.rint(col_(c) * scale) / scale


def safe_div(numerator: str | Column, denominator: str | Column) -> Column:
    """Division where a zero or missing divisor gives NULL."""
    den = col_(denominator)
    return F.try_divide(col_(numerator), F.when(den != 0, den))


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """100 x numerator / denominator, NULL for a zero or missing denominator."""
    return safe_div(col_(numerator).cast("double") * 100.0, col_(denominator))


def exact_sum(c: str | Column) -> Column:
    """Sum of doubles that does not depend on the order rows arrive in.

    Distributed double sums vary with partitioning in the last bits; summing as
    a fixed-point decimal makes the result repeatable. NULL when no value.
    """
    return F.sum(col_(c).cast(EXACT_SUM_TYPE)).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values, summed exactly; NULL when there is none."""
    return safe_div(exact_sum(c), F.count(col_(c)))


def sum_or_zero(c: str | Column) -> Column:
    """Exact sum that is 0, not NULL, over no values."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both values are present.

    NULL with fewer than two such rows or when either side is constant there.
    """
    xc, yc = col_(x), col_(y)
    r = F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))
    return F.when(varies(xc, yc) & varies(yc, xc), r)


def varies(x: Column, y: Column) -> Column:
    """Whether x has two different values where y is present too.

    A sum of squares can't tell: merged over partitions, it leaves a remainder.
    """
    present = F.when(y.isNotNull(), x)
    return F.min(present) < F.max(present)
