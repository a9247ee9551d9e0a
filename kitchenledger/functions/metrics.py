"""Column builders shared by the reports: means, shares and half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean(values: Column) -> Column:
    """Exact-sum mean as a double: sum (decimal or integer) over the non-null count.

    Summing decimals exactly and dividing once keeps the result independent of
    how rows were split across partitions. Null when there are no values.
    """
    return F.try_divide(F.sum(values).cast("double"), F.count(values))


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double; null when whole is zero or null."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def percent_half_up(part: Column, whole: Column, places: int) -> Column:
    """100 * part / whole rounded half up to ``places`` decimals, from integer counts.

    Rounding works on the integer ratio (floor((2 * 100 * 10^p * part + whole) / (2 * whole)))
    so it is exact; Spark's ``round`` on a double can misround values like 28.5.
    Null when whole is zero or null.
    """
    scale = 10 ** places
    num = part.cast("double") * (200 * scale) + whole.cast("double")
    den = whole.cast("double") * 2
    return F.when(whole > 0, F.floor(num / den).cast("double") / scale)


def round_half_up(x: Column) -> Column:
    """Whole-number rounding with halves up (towards +infinity), as floor(x + 0.5)."""
    return F.floor(x + F.lit(0.5))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true."""
    return F.count_if(cond)
