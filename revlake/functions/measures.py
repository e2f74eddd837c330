"""Aggregate measures shared by the marts and dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlake.functions.scalars import col


def rows() -> Column:
    return F.count(F.lit(1))


def distinct_count(c: Column | str) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(col(c))


def sample_stddev(c: Column | str) -> Column:
    """Sample standard deviation; NULL with fewer than two values."""
    return F.stddev_samp(col(c))


def count_where(pred: Column) -> Column:
    """Rows where the predicate is true; 0 when none."""
    return F.count_if(F.coalesce(pred, F.lit(False)))


def fraction(pred: Column) -> Column:
    """Share of rows where the predicate is true, from 0 to 1, unrounded.
    Rows where it is unknown count in the denominator."""
    return F.avg(F.when(pred, F.lit(1.0)).otherwise(F.lit(0.0)))


def _exact_div(num: Column, den: Column) -> Column:
    """Quotient of two non-negative longs rounded down, without floating error."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def percentage(n: Column | str, d: Column | str) -> Column:
    """``100 * n / d`` rounded to 2 places, halves away from zero; NULL when
    ``d`` is 0.  Computed on integers, so counts give exact results."""
    num = col(n).cast("long")
    den = col(d).cast("long")
    hundredths = _exact_div(F.abs(num) * 20000 + den, den * 2)
    return F.when(den != 0, F.signum(num) * hundredths / F.lit(100.0))


def nps(high: Column | str, low: Column | str, n: Column | str) -> Column:
    """Net promoter score: percentage of high minus low ratings, -100 to 100."""
    return percentage(col(high) - col(low), n)


def int_mean(c: Column | str) -> Column:
    """Mean of an integer column truncated toward zero, NULL without values."""
    x = col(c)
    total = F.sum(x.cast("long"))
    n = F.count(x)
    return F.when(n > 0, (F.signum(total) * _exact_div(F.abs(total), n)).cast("long"))


def price_performance_ratio(avg_rating: Column | str, price: Column | str) -> Column:
    """Mean rating per unit of price, NULL unless the price is positive."""
    p = col(price)
    return F.when(p > 0, col(avg_rating) / p)
