"""Exact row positions without a single-partition window.

``row_number`` over a window with no (or a low-cardinality) partition key sends a whole table, or a
whole class, through one task. Here rows are first cut into buckets that are monotone in the sort
order; bucket sizes are counted (a small aggregate), turned into running offsets, and each row's
position is its bucket offset plus its ``row_number`` inside the bucket. Every bucket is sorted by a
different task, so the work spreads over the cluster however skewed the grouping key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _quantile_buckets(df: DataFrame, column: str, num_buckets: int) -> Column:
    probs = [i / num_buckets for i in range(1, num_buckets)]
    bounds = sorted(set(df.approxQuantile(column, probs, 1.0 / (4 * num_buckets))))
    value = F.col(column).cast("double")
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + F.when(value > F.lit(b), 1).otherwise(0)
    return bucket


def with_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    pos_col: str = "pos",
    bucket: Column | None = None,
    num_buckets: int = DEFAULT_BUCKETS,
    small_groups: bool = True,
) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row inside its ``by`` group in ``order``.

    ``order`` must be a total order (end it with a unique key). ``bucket`` is an integer column that
    never decreases along ``order``; by default it comes from approximate quantiles of the first
    order column. ``small_groups`` says that the ``by`` groups are few (such as class labels), so the
    offset table (groups x buckets rows) is broadcast.
    """
    by = list(by)
    if bucket is None:
        first = order[0]
        if not isinstance(first, str):
            raise ValueError("give a bucket column when the first order key is an expression")
        bucket = _quantile_buckets(df, first, num_buckets)
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    if small_groups:
        offsets = F.broadcast(offsets)
    inner = Window.partitionBy(*by, "_bucket").orderBy(*order)
    return (
        with_bucket.join(offsets, by + ["_bucket"])
        .withColumn(pos_col, (F.col("_offset") + F.row_number().over(inner) - 1).cast("long"))
        .drop("_bucket", "_offset")
    )


def with_running_sum(
    df: DataFrame,
    order: Sequence[Column | str],
    values: str | Sequence[str],
    out_cols: str | Sequence[str],
    by: Sequence[str] = (),
    bucket: Column | None = None,
    num_buckets: int = DEFAULT_BUCKETS,
    small_groups: bool = True,
) -> DataFrame:
    """Add ``out_cols``: the sums of ``values`` over the rows strictly before each row in ``order``.

    Same bucketing scheme as :func:`with_positions`: bucket totals give offsets, and a window
    partitioned by bucket adds the running sum inside each bucket.
    """
    values = [values] if isinstance(values, str) else list(values)
    out_cols = [out_cols] if isinstance(out_cols, str) else list(out_cols)
    by = list(by)
    if bucket is None:
        first = order[0]
        if not isinstance(first, str):
            raise ValueError("give a bucket column when the first order key is an expression")
        bucket = _quantile_buckets(df, first, num_buckets)
    with_bucket = df.withColumn("_bucket", bucket)
    totals = with_bucket.groupBy(*by, "_bucket").agg(*[F.sum(v).alias(f"_t{i}") for i, v in enumerate(values)])
    running = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", *[
        F.coalesce(F.sum(f"_t{i}").over(running), F.lit(0)).alias(f"_o{i}") for i in range(len(values))])
    if small_groups:
        offsets = F.broadcast(offsets)
    inner = Window.partitionBy(*by, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = with_bucket.join(offsets, by + ["_bucket"])
    for i, (v, o) in enumerate(zip(values, out_cols)):
        out = out.withColumn(o, F.col(f"_o{i}") + F.coalesce(F.sum(v).over(inner), F.lit(0)))
    return out.drop("_bucket", *[f"_o{i}" for i in range(len(values))])
