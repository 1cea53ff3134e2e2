"""Aggregate column expressions that follow the sample conventions used throughout the studies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bias_adjusted_skew(value: Column | str) -> Column:
    """Sample skewness ``G1 = g1 * sqrt(n(n-1)) / (n-2)``; null for fewer than 3 values or no spread.

    Spark's ``skewness`` is the population ``g1``; the adjustment makes it match the usual sample
    estimator of statistics packages.
    """
    v = F.col(value) if isinstance(value, str) else value
    n = F.count(v).cast("double")
    return F.when(
        (n >= 3) & (F.stddev_pop(v) > 0),
        F.skewness(v) * F.sqrt(n * (n - 1)) / (n - 2),
    )


def sample_std(value: Column | str) -> Column:
    """Sample standard deviation (divisor n - 1), null for fewer than 2 values."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.count(v) >= 2, F.stddev_samp(v))


def pearson(a: Column | str, b: Column | str) -> Column:
    """Pearson r over rows where both are non-null; null when either side is constant there."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    both = ca.isNotNull() & cb.isNotNull()
    xa, xb = F.when(both, ca), F.when(both, cb)
    return F.when(
        (F.count(xa) >= 2) & (F.stddev_pop(xa) > 0) & (F.stddev_pop(xb) > 0),
        F.corr(xa, xb),
    )
