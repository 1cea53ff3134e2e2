"""Traffic rules, rewards and grading rules of the driving study, as column expressions.

Shared by the batch jobs and the streaming jobs so both apply exactly the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four moves an agent can take; 'none' means staying idle.
ACTIONS = ["none", "forward", "left", "right"]
# Base reward of each violation class 1..4 (class 0 is a legal move).
VIOLATION_REWARDS = {1: -5.0, 2: -10.0, 3: -20.0, 4: -40.0}


def normalised_action(raw: Column | str = "action") -> Column:
    """Trimmed, lower-cased action text; null when it is not one of the four moves."""
    c = F.col(raw) if isinstance(raw, str) else raw
    text = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(text.isin(*ACTIONS), text)


def car(field: str) -> Column:
    """Another car's intended move from ``inputs``; a missing car reads as 'none'."""
    return F.coalesce(F.col("inputs")[field], F.lit("none"))


def violation(action: Column | str = "action", light: Column | str = "light", oncoming: Column | str = "oncoming",
              left: Column | str = "left", right: Column | str = "right") -> Column:
    """Violation class 0..4 of a move; the first matching rule wins.

    4: forward or left on red while the car on the left or right goes forward;
    4: left on red while the oncoming car turns right; 2: forward or left on red;
    3: left on green while the oncoming car goes forward or right;
    3: right on red while the car on the left goes forward;
    1: idle on green while the oncoming car is not turning left; otherwise 0.
    """
    a, lt, on, lf, rt = (F.col(x) if isinstance(x, str) else x for x in (action, light, oncoming, left, right))
    red, green = lt == "red", lt == "green"
    fwd_or_left = a.isin("forward", "left")
    return (
        F.when(fwd_or_left & red & ((lf == "forward") | (rt == "forward")), 4)
        .when((a == "left") & red & (on == "right"), 4)
        .when(fwd_or_left & red, 2)
        .when((a == "left") & green & on.isin("forward", "right"), 3)
        .when((a == "right") & red & (lf == "forward"), 3)
        .when((a == "none") & green & (on != "left"), 1)
        .otherwise(0)
    )


def rule_reward(violation_col: Column | str, action: Column | str, waypoint: Column | str, light: Column | str,
                t: Column | str, deadline: Column | str) -> Column:
    """Noise-free reward of a step.

    A legal move earns ``2 - penalty`` when it follows the waypoint or idles at a red light, else
    ``1 - penalty``; ``penalty = (10^f - 1) / 9`` with ``f = t / (t + deadline)``, or 0 without a
    deadline. Violations earn their fixed class reward. Null when ``t + deadline <= 0``.
    """
    v, a, w, lt, tt, d = (F.col(x) if isinstance(x, str) else x for x in (violation_col, action, waypoint, light, t, deadline))
    f = tt.cast("double") / (tt + d).cast("double")
    penalty = F.when(d.isNull(), F.lit(0.0)).otherwise((F.pow(F.lit(10.0), f) - 1) / 9)
    good = (a == w) | ((a == "none") & (lt == "red"))
    legal = F.when(good, 2 - penalty).otherwise(1 - penalty)
    by_class = F.when(v == 0, legal)
    for cls, value in VIOLATION_REWARDS.items():
        by_class = by_class.when(v == cls, F.lit(value))
    return F.when(d.isNotNull() & ((tt + d) <= 0), F.lit(None).cast("double")).otherwise(by_class)


def safety_grade(m: Column, s1: Column, s2: Column, s3: Column, s4: Column) -> Column:
    """Safety grade from the testing trials' violation sums: worst class seen decides."""
    return (
        F.when((s1 == 0) & (s2 == 0) & (s3 == 0) & (s4 == 0), "A+")
        .when(s4 > 0, "F")
        .when(s3 > 0, "D")
        .when(s2 > 0, "C")
        .when(s1 >= F.floor(m / 2), "B")
        .otherwise("A")
    )


def reliability_grade(share: Column) -> Column:
    """Reliability grade from the share of testing trials that arrived in time."""
    return (
        F.when(share == 1, "A+")
        .when(share >= 0.9, "A")
        .when(share >= 0.8, "B")
        .when(share >= 0.7, "C")
        .when(share >= 0.6, "D")
        .otherwise("F")
    )
