"""Profiling operators: per-column summaries, level frequencies, correlations and the tables behind charts.

All columns are summarised in one pass by unpivoting to ``(column, value)`` and aggregating per
column, instead of one job per column. Spark expands the rows inside the scan stage and the
aggregation is partial on the map side, so only one small row per column and task is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.stats import bias_adjusted_skew, sample_std
from kestrel.operators.quantiles import exact_quantiles

# Beyond this many bandwidths a Gaussian kernel term is below the smallest double (exp(-800) = 0.0).
KERNEL_REACH = 40.0


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), value_type: str = "double",
                name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` to rows ``(keep..., name, value)``; nulls are kept as null values."""
    cast = df.select(*keep, *[F.col(c).cast(value_type).alias(c) for c in columns])
    return cast.unpivot(list(keep), list(columns), name, value)


def column_names(spark, columns: Sequence[str], name: str = "column") -> DataFrame:
    """A small frame of column names with their order."""
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)], f"{name} string, _order int")


def numeric_summary(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (),
                    with_skew: bool = False) -> DataFrame:
    """One row per column: n, n_null, mean, std (sample), min, max, optional skew and quantiles q0..

    Quantiles are exact (see :func:`exact_quantiles`).
    """
    long = long_values(df, columns)
    aggs = [
        F.count("value").alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.avg("value").alias("mean"),
        sample_std("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    if with_skew:
        aggs.append(bias_adjusted_skew("value").alias("skew"))
    out = long.groupBy("column").agg(*aggs)
    if probs:
        qs = exact_quantiles(long, ["column"], "value", probs).drop("n")
        out = out.join(qs, "column", "left")
    return out


def level_frequencies(df: DataFrame, columns: Sequence[str], rank_levels: bool = True) -> DataFrame:
    """Per column and non-null level: count, pct of all rows (nulls in the denominator), rank.

    Ranks order levels by count descending, then level in code-point order, from 1.
    """
    long = long_values(df, columns, value_type="string", value="level")
    counts = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("column"))
    out = counts.withColumn("pct", F.lit(100.0) * F.col("count") / total).where(F.col("level").isNotNull())
    if rank_levels:
        w = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("level"))
        out = out.withColumn("rank", F.row_number().over(w).cast("int"))
    return out


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every pair (a before b), over rows where both are non-null.

    Each row is expanded to one ``(pair, a, b)`` row per complete pair and aggregated per pair, so the
    aggregate stays small however many columns there are.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    cells = F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.when(F.col(b).isNotNull(), F.col(a)).alias("a"), F.when(F.col(a).isNotNull(), F.col(b)).alias("b"))
        for a, b in pairs
    ])
    long = cast.select(F.explode(cells).alias("p")).select("p.*")
    return long.groupBy("col_a", "col_b").agg(
        F.count("a").alias("n"),
        F.when((F.count("a") >= 2) & (F.stddev_pop("a") > 0) & (F.stddev_pop("b") > 0), F.corr("a", "b")).alias("r"),
    )


def _bin_index(value: Column, lo: Column, width: Column, bins: int) -> Column:
    """1-based equal-width bin: bin b holds [lo+(b-1)w, lo+bw); the last bin also holds the maximum."""
    idx = F.lit(1)
    for b in range(1, bins):
        idx = idx + F.when(value >= lo + F.lit(b) * width, 1).otherwise(0)
    return F.when(width == 0, F.lit(1)).otherwise(idx)


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bin counts per column, all bins present (empty bins count 0), with their edges."""
    long = long_values(df, columns).where(F.col("value").isNotNull())
    ranges = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = long.join(F.broadcast(ranges), "column").withColumn(
        "bin", _bin_index(F.col("value"), F.col("lo"), F.col("w"), bins))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return (
        grid.join(counts, ["column", "bin"], "left")
        .select(
            "column", "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def box_summary(df: DataFrame, columns: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, IQR, whisker ends within ``whisker`` IQR of the box, and counts beyond the fences."""
    long = long_values(df, columns).where(F.col("value").isNotNull())
    quarts = exact_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75]).select(
        "column", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    fences = quarts.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "_lo", F.col("q1") - whisker * F.col("iqr")).withColumn("_hi", F.col("q3") + whisker * F.col("iqr"))
    v = F.col("value")
    ends = long.join(F.broadcast(fences.select("column", "_lo", "_hi")), "column").groupBy("column").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if(v < F.col("_lo")).alias("n_low"),
        F.count_if(v > F.col("_hi")).alias("n_high"),
    )
    return fences.join(ends, "column").select(
        "column", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_low", "n_high")


def kernel_density(df: DataFrame, columns: Sequence[str], points: int = 1000) -> DataFrame:
    """Gaussian kernel density per column on ``points`` evenly spaced grid points.

    The grid spans ``[lo - d/2, hi + d/2]`` with ``d = hi - lo``; bandwidth ``h = s * n^(-1/5)`` with
    ``s`` the sample deviation. Repeated values are counted first, so each distinct value is
    evaluated once. A value only reaches the grid points within ``KERNEL_REACH`` bandwidths of it:
    beyond that the Gaussian term underflows to exactly 0.0 in double precision, so the band gives
    the same sums as the full grid while the work per value shrinks as the bandwidth does.
    """
    long = long_values(df, columns).where(F.col("value").isNotNull())
    stats = long.groupBy("column").agg(
        F.count("value").alias("_n"), F.min("value").alias("_lo"), F.max("value").alias("_hi"),
        F.stddev_samp("value").alias("_s"),
    ).withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    span = F.col("_hi") - F.col("_lo")
    start = F.col("_lo") - span / 2
    step = (2 * span) / F.lit(float(points - 1))

    def grid_x(i):
        return F.col("_lo") - span / 2 + i * (2 * span) / F.lit(float(points - 1))

    grid = stats.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).select(
        "column", "i", "_h", grid_x(F.col("i")).alias("x"))
    distinct_values = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_c"))
    reach = F.lit(KERNEL_REACH) * F.col("_h")
    first = F.greatest(F.lit(0), F.floor((F.col("value") - reach - start) / step).cast("int") - 1)
    last = F.least(F.lit(points - 1), F.ceil((F.col("value") + reach - start) / step).cast("int") + 1)
    banded = distinct_values.join(F.broadcast(stats.where(F.col("_h") > 0)), "column").where(first <= last).withColumn(
        "i", F.explode(F.sequence(first, last)))
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    x = grid_x(F.col("i"))
    kernel = F.col("_c") * F.exp(-F.pow(x - F.col("value"), 2) / (2 * F.pow(F.col("_h"), 2)))
    dens = banded.groupBy("column", "i").agg(F.sum(kernel / norm).alias("density"))
    return grid.join(dens, ["column", "i"], "left").select(
        "column", "i", "x", F.when(F.col("_h") > 0, F.coalesce(F.col("density"), F.lit(0.0))).alias("density"))


def pair_density(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Two-dimensional equal-width bin counts for every pair of columns (non-empty cells only)."""
    ranges = df.agg(*[F.min(c).cast("double").alias(f"lo_{c}") for c in columns],
                    *[F.max(c).cast("double").alias(f"hi_{c}") for c in columns]).first()
    binned = df.select(*[
        _bin_index(F.col(c), F.lit(ranges[f"lo_{c}"]),
                   (F.lit(ranges[f"hi_{c}"]) - F.lit(ranges[f"lo_{c}"])) / F.lit(float(bins)), bins).alias(c)
        for c in columns
    ])
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    cells = F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
        for a, b in pairs
    ])
    return (
        binned.select(F.explode(cells).alias("c")).select("c.*")
        .groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("count"))
    )
