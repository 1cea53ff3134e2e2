"""Small hand-checked cases for thresholds, rounding and the grading and update rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.functions import rules
from kestrel.operators.metrics import confusion
from kestrel.operators.rolling import trailing_means
from kestrel.operators.splits import balanced_weights, contiguous_folds
from kestrel.plans import claims, driving, spend

VALUES = [1.0, 2.0, 3.0, 4.0, 100.0]


def test_tukey_fences_flag_only_the_far_value(spark):
    rows = [(i, *([v] * 6)) for i, v in enumerate(VALUES)]
    logs = spark.createDataFrame(rows, "customer_id long, " + ", ".join(f"{c} double" for c in spend.LOG_COLUMNS))
    fences = spend.tukey_fences(logs)
    assert fences["log_fresh"] == pytest.approx((-1.0, 7.0))
    flagged = {r["customer_id"]: r["n_flags"] for r in spend.flag_outliers(logs, fences).collect()}
    assert flagged == {0: 0, 1: 0, 2: 0, 3: 0, 4: 6}


def test_levels_seen_in_one_table_become_null(spark):
    train = spark.createDataFrame([("A",)] * 50 + [("B",)] * 50, "c string")
    test = spark.createDataFrame([("A",), ("C",)], "c string")
    plan = {r["level"]: r["cleaned"] for r in claims.level_plan_from(train, test, ["c"]).collect()}
    assert plan == {"A": "A", "B": None, "C": None}


def test_fold_sizes_and_balanced_weights(spark):
    folds = contiguous_folds(spark.createDataFrame([(i,) for i in range(23)], "id long"), "id", 10)
    assert list(np.bincount([r["fold"] for r in folds.collect()])[1:]) == [3, 3, 3] + [2] * 7
    labels = spark.createDataFrame([(0,)] * 90 + [(1,)] * 10, "label int")
    weights = {r["label"]: r["weight"] for r in balanced_weights(labels, "label").collect()}
    assert weights[0] == pytest.approx(5 / 9) and weights[1] == pytest.approx(5.0)


def test_half_even_rounding_and_fair_loss(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "x double")
    assert [r[0] for r in df.select(F.bround("x", 0)).collect()] == [0.0, 2.0, 2.0]
    res = spark.createDataFrame([(0.0,), (0.7,), (-2.1,)], "x double")
    grad, hess = claims.fair_gradient(F.col("x"))
    got = [(r[0], r[1]) for r in res.select(grad, hess).collect()]
    for (g, h), (wg, wh) in zip(got, [(0.0, 1.0), (0.35, 0.25), (-0.525, 0.0625)]):
        assert g == pytest.approx(wg) and h == pytest.approx(wh)


def test_rolling_mean_waits_for_a_full_window(spark):
    df = spark.createDataFrame([(1, False, i, float(i)) for i in range(1, 13)], "run_id long, testing boolean, trial int, r double")
    out = trailing_means(df, ["run_id"], ["testing", "trial"], {"m": F.col("r")}, 10, F.lit(0))
    got = [r["m"] for r in sorted(out.collect(), key=lambda r: r["trial"])]
    assert got[:9] == [None] * 9 and got[9:] == [5.5, 6.5, 7.5]


def test_f1_and_label_auc(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4
    row = confusion(spark.createDataFrame(rows, "label int, prediction int")).first()
    assert row["f1"] == pytest.approx(2 / 3) and row["label_auc"] == pytest.approx(17 / 24)


def test_action_value_update_rule(spark):
    schema = "step_id long, run_id long, mode string, waypoint string, light string, oncoming string, " \
             "left string, action string, alpha double, reward double"
    steps = spark.createDataFrame([(i, 1, "default-learning", "left", "red", "none", "none", "none", 0.5, r)
                                   for i, r in enumerate([2.0, -10.0, 1.0])], schema)
    values = {r["action"]: r["q"] for r in driving.action_values_from(steps).collect()}
    assert values["none"] == pytest.approx(-1.75)
    assert values["forward"] == 0.0


def test_grading_rules(spark):
    trials = spark.createDataFrame(
        [(1, True, t, 1 if t == 0 else 0, 0, 0, 0, 1) for t in range(3)]
        + [(2, True, t, 1 if t == 0 else 0, 0, 0, 0, 1) for t in range(4)],
        "run_id long, testing boolean, trial int, n1 long, n2 long, n3 long, n4 long, success int")
    grades = {r["run_id"]: r["safety"] for r in driving.grades_from_trials(trials).collect()}
    assert grades == {1: "B", 2: "A"}
    shares = spark.createDataFrame([(s / 10,) for s in (10, 9, 8, 7, 6, 5)], "share double")
    assert [r[0] for r in shares.select(rules.reliability_grade(F.col("share"))).collect()] == [
        "A+", "A", "B", "C", "D", "F"]


def test_small_rates_are_written_out(spark):
    from kestrel.plans.driving import plain_decimal

    values = [0.0005, 0.00012345, 0.95, 0.0, 1.0, 2.5e-07, -0.0003, None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    texts = [r[0] for r in rows.orderBy("i").select(plain_decimal(F.col("v"))).collect()]
    assert texts == ["0.0005", "0.00012345", "0.95", "0.0", "1.0", "0.00000025", "-0.0003", None]


def test_repeated_keys_take_one_scan_and_one_shuffle(spark, small_dir):
    from kestrel.plans.driving import clean_steps

    plan = clean_steps(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and plan.count("Exchange hashpartitioning") == 1
