"""Policy replay, pass factors and the treatments of unknown attributes."""

import numpy as np
import pytest

from helpers import assert_same
from kestrel.plans import driving_review

NAMES = ["age", "job_cook", "job_pilot", "job_unknown", "loan_no", "loan_yes"]


def test_policy_replay_equals_every_run_in_every_situation(spark, sf_dir, duck_sf):
    assert_same(driving_review.driving_policy_replay(spark, sf_dir), duck_sf, driving_review.DRIVING_POLICY_REPLAY_SQL, ["run_id"])


def test_policy_replay_on_dirty_steps(spark, odd_dir, duck_odd):
    assert_same(driving_review.driving_policy_replay(spark, odd_dir), duck_odd, driving_review.DRIVING_POLICY_REPLAY_SQL, ["run_id"])


def labelled(spark, rows):
    return spark.createDataFrame(rows, "features array<double>, label int")
