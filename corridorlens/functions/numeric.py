"""Rounding, percentages and exact means.

Reports round half to even on the double, as ``numpy.round`` does: scale by a
power of ten, round to the nearest integer (ties to even) and scale back. Spark's
``round`` rounds half up and ``bround`` works on the decimal expansion, so
neither gives the same last digit on every value.

Means of money are taken from an exact decimal sum, so that they do not depend
on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sum amounts as decimals with six places; decimal(38, 6) leaves 32 integer
# digits, so the sum cannot overflow for values below EXACT_SUM_LIMIT.
SUM_TYPE = "decimal(38,6)"
EXACT_SUM_LIMIT = 1e20


def rnd(x: Column, places: int) -> Column:
    """Round half to even to ``places`` decimals; never returns negative zero."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def pct(part: Column, whole: Column) -> Column:
    """Share of ``part`` in ``whole`` in percent, one decimal; null when ``whole`` is 0."""
    return rnd(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), 1)


def exact_sum(x: Column) -> Column:
    """Aggregate: exact decimal sum of a double column (nulls skipped)."""
    return F.sum(x.try_cast(SUM_TYPE))


def exact_mean(x: Column) -> Column:
    """Aggregate: exact decimal sum of ``x`` divided by its count, as a double.

    Null when there is no non-null value. A group with a value too large for the
    decimal sum, or an infinity, gets the double average of all its values instead.
    """
    mean = F.try_divide(exact_sum(x).cast("double"), F.count(x).cast("double"))
    return F.when(F.max(F.abs(x)) < F.lit(EXACT_SUM_LIMIT), mean).otherwise(F.avg(x))


def count_where(cond: Column) -> Column:
    """Aggregate: number of rows where ``cond`` is true (nulls count as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
