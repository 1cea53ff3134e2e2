"""Trailing fixed-width windows without one task per partition key.

A ``Window.partitionBy(run)`` frame sends a whole run through one task, and one run may hold a large
share of all rows. Here each row gets an exact position inside its group (bucketed, see
:func:`with_positions`), is copied to the ``width`` positions whose window contains it, and the copies
are aggregated by ``(group, position)``. Every group is spread over many tasks; the cost is one
``width``-fold expansion of the (narrow) value columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.positions import with_positions


def trailing_means(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    values: dict[str, Column],
    width: int,
    bucket: Column,
) -> DataFrame:
    """Add, for each name in ``values``, the mean of the expression over the row and the
    ``width - 1`` rows before it in ``order`` within ``by``; null until the window is full or when
    any value in it is null.
    """
    by = list(by)
    ranked = with_positions(df, list(order), by=by, pos_col="_pos", bucket=bucket, small_groups=False)
    names = list(values)
    narrow = ranked.select(*by, "_pos", *[values[n].alias(n) for n in names])
    copies = narrow.withColumn("_shift", F.explode(F.sequence(F.lit(0), F.lit(width - 1)))).withColumn(
        "_anchor", F.col("_pos") + F.col("_shift"))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for n in names:
        aggs += [F.avg(n).alias(f"_avg_{n}"), F.count(n).alias(f"_cnt_{n}")]
    windows = copies.groupBy(*by, "_anchor").agg(*aggs).withColumnRenamed("_anchor", "_pos")
    out = ranked.join(windows, by + ["_pos"])
    result = out.select(
        *ranked.columns,
        *[F.when((F.col("_rows") == width) & (F.col(f"_cnt_{n}") == width), F.col(f"_avg_{n}")).alias(n) for n in names],
    )
    return result.drop("_pos")
