"""Operators on small frames built here, including odd rows (nulls, ties, repeats, constants)."""

import math
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.functions.stats import bias_adjusted_skew
from kestrel.operators.positions import with_positions, with_running_sum
from kestrel.operators.profile import histograms, level_frequencies
from kestrel.operators.splits import contiguous_folds, stratified_folds, stratified_split, stratified_test_sizes


def test_bias_adjusted_skew_matches_sample_estimator(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 100]], "x double")
    got = df.agg(bias_adjusted_skew("x")).first()[0]
    assert got == pytest.approx(2.232396, abs=1e-6)


def test_skew_is_null_for_constant_or_tiny_columns(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,)], "x double")
    assert df.agg(bias_adjusted_skew("x")).first()[0] is None
    assert df.limit(2).agg(bias_adjusted_skew("x")).first()[0] is None


def test_positions_are_exact_ranks_within_groups(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), int(rng.integers(0, 3)), float(rng.integers(0, 20))) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, g int, v double")
    got = with_positions(df, ["v", "id"], by=["g"], num_buckets=7).collect()
    for g in range(3):
        mine = sorted((r["pos"], r["id"]) for r in got if r["g"] == g)
        want = sorted((v, i) for i, gg, v in rows if gg == g)
        assert [i for _, i in mine] == [i for _, i in want]
        assert [p for p, _ in mine] == list(range(len(want)))


def test_running_sums_exclude_the_current_row(spark):
    df = spark.createDataFrame([(i, float(i % 5)) for i in range(300)], "id long, v double")
    got = sorted(with_running_sum(df, ["id"], "v", "before", num_buckets=9).collect(), key=lambda r: r["id"])
    total = 0.0
    for r in got:
        assert r["before"] == pytest.approx(total)
        total += r["v"]


def test_stratified_sizes_follow_class_shares():
    from fractions import Fraction

    sizes = stratified_test_sizes({0: 7, 1: 4}, Fraction(3, 10))
    assert sum(sizes.values()) == math.ceil(0.3 * 11)
    assert all(abs(sizes[c] - 0.3 * n) < 1 for c, n in {0: 7, 1: 4}.items())


def test_split_and_folds_do_not_depend_on_partitioning(spark):
    rows = [(i, int(i % 7 == 0)) for i in range(1, 2001)]
    a = spark.createDataFrame(rows, "id long, label int").repartition(1)
    b = spark.createDataFrame(rows[::-1], "id long, label int").repartition(13)
    sa = {r["id"]: r["split"] for r in stratified_split(a, "id", "label").collect()}
    sb = {r["id"]: r["split"] for r in stratified_split(b, "id", "label").collect()}
    assert sa == sb
    fa = {r["id"]: r["fold"] for r in stratified_folds(a, "id", "label", 10).collect()}
    fb = {r["id"]: r["fold"] for r in stratified_folds(b, "id", "label", 10).collect()}
    assert fa == fb
    for label in (0, 1):
        sizes = np.bincount([fa[i] for i, lab in rows if lab == label])[1:]
        assert sizes.max() - sizes.min() <= 1


def test_contiguous_folds_have_earlier_folds_larger(spark):
    df = spark.createDataFrame([(i * 3,) for i in range(103)], "id long")
    got = sorted((r["id"], r["fold"]) for r in contiguous_folds(df, "id", 10).collect())
    folds = [f for _, f in got]
    assert folds == sorted(folds)
    sizes = np.bincount(folds)[1:]
    assert list(sizes) == [11, 11, 11] + [10] * 7


def test_level_frequencies_count_nulls_in_the_denominator(spark):
    df = spark.createDataFrame([("A",)] * 97 + [("B",)] * 2 + [(None,)], "c string")
    got = {r["level"]: r for r in level_frequencies(df, ["c"]).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"]["pct"] == pytest.approx(97.0)
    assert got["A"]["rank"] == 1 and got["B"]["rank"] == 2


def test_histogram_bins_include_the_maximum_and_keep_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (0.05,), (1.0,), (None,)], "x double")
    got = sorted(histograms(df, ["x"]).collect(), key=lambda r: r["bin"])
    assert [r["count"] for r in got] == [2, 0, 0, 0, 0, 0, 0, 0, 0, 1]
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert [r["count"] for r in sorted(histograms(const, ["x"]).collect(), key=lambda r: r["bin"])][0] == 2


def test_array_features_unaffected_by_null_filter(spark):
    df = spark.createDataFrame([(1, [1.0, None]), (2, [1.0, 2.0])], "id long, f array<double>")
    kept = df.where(F.size(F.filter("f", lambda x: x.isNull())) == 0).collect()
    assert [r["id"] for r in kept] == [2]


def test_drop_repeated_matches_drop_duplicates(spark):
    from kestrel.operators.dedupe import drop_repeated

    rows = [(1, "a", 1.0), (1, "a", 1.0), (2, None, 2.0), (3, "c", None), (3, "c", None), (3, "c", None),
            (None, "n", 0.0), (None, "n", 0.0)]
    df = spark.createDataFrame(rows, "id long, s string, v double")
    got = sorted(drop_repeated(df, ["id"]).collect(), key=lambda r: (r["id"] is None, r["id"]))
    want = sorted(df.dropDuplicates(["id"]).collect(), key=lambda r: (r["id"] is None, r["id"]))
    assert got == want


def test_level_plan_thresholds(spark):
    from kestrel.plans.claims import level_plan_from

    def plan(train_values, test_values):
        train = spark.createDataFrame([(v,) for v in train_values], "c string")
        test = spark.createDataFrame([(v,) for v in test_values], "c string")
        return {r["level"]: r for r in level_plan_from(train, test, ["c"]).collect()}

    kept = plan(["A"] * 99 + ["B"], ["A", "B"])
    assert not kept["A"]["dropped"] and kept["A"]["cleaned"] == "A"
    dropped = plan(["A"] * 199 + ["B"], ["A", "B"])
    assert dropped["A"]["dropped"] and dropped["A"]["cleaned"] is None
    rare = plan(["A"] * 97 + ["B"] * 2 + ["C"], ["A", "B", "C", "D"])
    assert rare["B"]["cleaned"] == "B" and rare["C"]["cleaned"] == "rare"
    assert rare["D"]["train_count"] == 0 and rare["D"]["cleaned"] == "rare"
    one_sided = plan(["A"] * 50 + ["B"] * 50 + [None], ["A"])
    assert one_sided["B"]["cleaned"] is None and one_sided["A"]["cleaned"] == "A"
