"""Repeatable splits, folds and class weights.

Every assignment is a function of a seed and the row key only (see :mod:`kestrel.functions.hashing`).
Exact part sizes come from exact positions (:func:`with_positions`), bucketed on the uniform draw
itself, so no class is ever ranked by a single task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.hashing import uniform
from kestrel.operators.positions import DEFAULT_BUCKETS, with_positions


def seeded_positions(df: DataFrame, key: str, salt: str, by: list[str], pos_col: str,
                     num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact 0-based positions within ``by`` in the order of a seeded draw of ``key`` (ties by key)."""
    draw = uniform(salt, key)
    with_draw = df.withColumn("_u", draw)
    bucket = F.floor(F.col("_u") * num_buckets).cast("int")
    return with_positions(with_draw, ["_u", key], by=by, pos_col=pos_col, bucket=bucket).drop("_u")


def _class_counts(df: DataFrame, label: str) -> dict:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def stratified_test_sizes(counts: dict, share: Fraction) -> dict:
    """Per-class test sizes: each within 1 of ``share * n_c`` and summing to ``ceil(share * n)``.

    Classes start at ``floor(share * n_c)``; the remaining rows go to the classes with the largest
    fractional parts, the smaller label first on ties.
    """
    num, den = share.numerator, share.denominator
    sizes = {c: (n * num) // den for c, n in counts.items()}
    total = sum(counts.values())
    want = -((-total * num) // den)
    extra = want - sum(sizes.values())
    order = sorted(counts, key=lambda c: (-((counts[c] * num) % den), c))
    for c in order[:extra]:
        sizes[c] += 1
    return sizes


def _lookup(label: str, mapping: dict, default) -> Column:
    expr = None
    for k, v in mapping.items():
        cond = F.col(label) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.3, seed: int = 1,
                     split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train' / 'test') keeping each class's share in both parts.

    Within a class the rows with the smallest draws go to test; the per-class test counts come from
    :func:`stratified_test_sizes` (class counts are a tiny driver-side table).
    """
    share = Fraction(test_share).limit_denominator(100000)
    sizes = stratified_test_sizes(_class_counts(df, label), share)
    ranked = seeded_positions(df, key, f"split-{seed}", [label], "_pos")
    return ranked.withColumn(
        split_col, F.when(F.col("_pos") < _lookup(label, sizes, 0), "test").otherwise("train")).drop("_pos")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 10, seed: int = 1,
                     fold_col: str = "fold") -> DataFrame:
    """Add ``fold`` in 1..k: rows of each class are dealt round-robin in draw order."""
    ranked = seeded_positions(df, key, f"fold-{seed}", [label], "_pos")
    return ranked.withColumn(fold_col, (F.col("_pos") % k + 1).cast("int")).drop("_pos")


def holdout_order(df: DataFrame, key: str, train_per: int = 300, out_of: int = 395, seed: int = 1) -> DataFrame:
    """Add ``split`` and ``order``: ``round(train_per * n / out_of)`` rows (halves up) train, in draw order."""
    n = df.count()
    n_train = (2 * train_per * n + out_of) // (2 * out_of)
    ranked = seeded_positions(df, key, f"holdout-{seed}", [], "_pos")
    is_train = F.col("_pos") < n_train
    return ranked.select(
        *df.columns,
        F.when(is_train, "train").otherwise("test").alias("split"),
        F.when(is_train, F.col("_pos") + 1).cast("int").alias("order"),
    )


def contiguous_folds(df: DataFrame, key: str, k: int = 10, fold_col: str = "fold") -> DataFrame:
    """Add ``fold`` in 1..k over rows in ``key`` order: folds 1..(n mod k) get one extra row."""
    n = df.count()
    q, r = divmod(n, k)
    ranked = with_positions(df, [key], pos_col="_pos")
    big = F.col("_pos") < r * (q + 1)
    fold = F.when(big, F.floor(F.col("_pos") / (q + 1)) + 1)
    if q > 0:
        fold = fold.otherwise(F.floor((F.col("_pos") - r * (q + 1)) / q) + r + 1)
    return ranked.withColumn(fold_col, fold.cast("int")).drop("_pos")


def balanced_weights(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Add ``weight = n / (classes * n_c)`` so every class carries the same total weight."""
    counts = _class_counts(df, label)
    n, classes = sum(counts.values()), len(counts)
    weights = {c: n / (classes * m) for c, m in counts.items()}
    return df.withColumn(weight_col, _lookup(label, weights, None).cast("double"))
