"""Column expressions shared by the operators; all are Spark built-ins."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_floor(c: str | Column) -> Column:
    """First day of the date's calendar month, as a date."""
    return F.trunc(col(c), "month")


def month_distance(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from earlier to later (negative when later is earlier)."""
    a, b = col(later), col(earlier)
    return (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))


def percent_half_up(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * n / d rounded half away from zero to 2 places, as a double.

    n and d are money with two decimals.  The quotient is formed in whole cents
    with integer division, so ties and near-ties round exactly whatever the
    size of the sums.  Null when d is 0 or null.
    """
    n = (col(numerator) * 100).cast(T.DecimalType(38, 0))
    d = (col(denominator) * 100).cast(T.DecimalType(38, 0))
    sign = F.signum(n) * F.signum(d)
    whole = _half_up_hundredths(n, d)
    return F.when(d != 0, sign * whole.cast(T.DoubleType()) / 100.0).cast(T.DoubleType())


def _half_up_hundredths(n: Column, d: Column) -> Column:
    """round_half_up(10000 * |n| / |d|) as an exact integer (floor of (2a + b) / 2b)."""
    num = F.abs(n) * 20000 + F.abs(d)
    den = F.abs(d) * 2
    guess = F.floor(F.try_divide(num, F.when(den != 0, den)))
    # The decimal quotient is rounded to a few places; step the floor by one
    # where that rounding crossed an integer, so the result is exact.
    return (
        F.when(guess * den > num, guess - 1)
        .when((guess + 1) * den <= num, guess + 1)
        .otherwise(guess)
    )


def fraction(numerator: str | Column, denominator: str | Column) -> Column:
    """n / d as an unrounded double; null when d is 0 or null."""
    d = col(denominator).cast(T.DoubleType())
    return F.when(d != 0, col(numerator).cast(T.DoubleType()) / d)


def to_cents(c: str | Column) -> Column:
    """A money amount with two decimals as an exact count of cents (bigint).

    Sums and running totals over bigint stay in fixed-width, code-generated
    arithmetic; wide decimals would fall back to arbitrary-precision objects.
    Overflow raises under ANSI mode rather than wrapping.
    """
    return (col(c) * 100).cast(T.LongType())


def from_cents(c: str | Column, data_type: T.DecimalType) -> Column:
    """A count of cents back to a two-decimal money type."""
    return (col(c).cast(T.DecimalType(20, 0)) * F.lit(Decimal("0.01"))).cast(data_type)
