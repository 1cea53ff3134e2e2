"""Reviews and lists that a team acts on: settings compared, policies audited, calls and students ranked, test groups."""

import tempfile

import numpy as np
from kestrel.plans import driving_review, spend


def test_policy_audit_judges_all_tied_best_actions(spark):
    def state(run, light, waypoint, values, updates=(1, 1, 1, 1)):
        return [(run, waypoint, light, "none", "none", action, float(q), n)
                for action, q, n in zip(("none", "forward", "left", "right"), values, updates)]

    values = spark.createDataFrame(
        state(1, "red", "forward", (2, -9, -9, 1))            # waits at a red light: the best there is
        + state(1, "green", "forward", (0, 1, 2, 0), (0, 3, 3, 0))  # turns left where it should go on: lawful only
        + state(2, "red", "left", (0, 0, 0, 0), (0, 0, 0, 0)),  # nothing learned: all four tie, two run the light
        "run_id long, waypoint string, light string, oncoming string, left string, action string, q double, n_updates long")
    states = {(r["run_id"], r["light"]): r for r in driving_review.judged_states(values).collect()}
    got = {k: (r["worst_violation"], r["optimal"], r["untried"], len(r["best_actions"])) for k, r in states.items()}
    assert got == {(1, "red"): (0, True, False, 1), (1, "green"): (0, False, True, 1), (2, "red"): (2, False, True, 4)}


def test_settings_are_best_unless_beaten(spark):
    rows = []

    def run(run_id, mode, alpha, epsilons, tests, log="steps"):
        for trial, epsilon in epsilons:
            rows.append((log, run_id, False, trial, mode, alpha, epsilon, 10, 0, 0, 0, 0, 1))
        for trial, (good, bad, success) in enumerate(tests, 1):
            rows.append((log, run_id, True, trial, mode, 0.0, 0.0, good, bad, 0, 0, 0, success))

    run(1, "x", 0.5, [(2, 1.0), (5, 0.7), (9, 0.0)], [(9, 1, 1), (10, 0, 1)])      # decay 0.1, success 1, bad 0.05
    run(1, "x", 0.5, [(1, 1.0), (2, 0.9)], [(10, 0, 0), (9, 1, 1)], log="trials")  # another run of the same settings
    run(2, "y", 0.5, [(1, 1.0)], [(10, 0, 0), (10, 0, 1)])                         # no decay, success 0.5, bad 0
    run(3, "z", None, [(1, 1.0), (2, 1.0)], [(5, 5, 1), (5, 5, 0)])                # beaten by both
    run(4, "x", 0.1, [], [(10, 0, 1)])                                             # never trained
    run(5, "x", 0.1, [(1, 1.0)], [])                                               # never tested
    run(6, "w", 0.5, [(1, 1.0)], [(10, 0, 0), (10, 0, 1)])                         # as good as y: both stay
    trials = spark.createDataFrame(
        rows, "log string, run_id long, testing boolean, trial int, mode string, alpha double, epsilon double, "
              "n0 long, n1 long, n2 long, n3 long, n4 long, success int")
    got = {r["mode"]: r.asDict() for r in driving_review.compared_settings(trials).collect()}
    assert set(got) == {"x", "y", "z", "w"}
    assert (got["x"]["alpha"], got["x"]["decay"], got["x"]["n_runs"], got["x"]["n_trials"]) == (0.5, 0.1, 2, 4)
    assert (got["x"]["success_rate"], got["x"]["bad_rate"]) == (0.75, 0.05)
    assert got["y"]["decay"] is None and got["z"]["alpha"] is None and got["z"]["decay"] == 0.0
    assert {m: r["best"] for m, r in got.items()} == {"x": True, "y": True, "z": False, "w": True}


def test_test_groups_keep_segments_and_balance_arms(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spend.run_spend_test_groups(spark, small_dir, out)
    groups = {r["customer_id"]: r for r in spark.read.parquet(f"{out}/groups").collect()}
    assert set(groups) == {r["customer_id"] for r in spend.spend_log_table(spark, small_dir).collect()}
    flagged = {r["customer_id"] for r in spend.spend_tukey_outliers(spark, small_dir).collect()}
    assert {i for i, r in groups.items() if r["outlier"]} == flagged
    assert all(groups[r["customer_id"]]["segment"] == r["segment"] for r in spend.spend_segments(spark, small_dir).collect())
    arms = {}
    for r in spark.read.parquet(f"{out}/arms").collect():
        arms.setdefault(r["segment"], {})[r["arm"]] = r["customers"]
    assert all(abs(a.get("control", 0) - a.get("test", 0)) <= 1 for a in arms.values())
