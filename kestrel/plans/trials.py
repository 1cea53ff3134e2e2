"""Trial logs written by driving runs: parse the dictionary text cells, then report and grade runs.

Each log row summarises one trial; ``parameters`` holds the exploration and learning rates as
``{'e': E, 'a': A}`` (keys in either order) and ``actions`` the count of steps per violation class as
``{0: n0, 1: n1, 2: n2, 3: n3, 4: n4}``. Rows whose text does not parse are quarantined, and runs with
fewer than ten good trials are refused as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.dedupe import drop_repeated
from kestrel.plans.driving import grades_from_trials, rolling_report, rolling_sql
from kestrel.sources.tables import read_table, write_parquet

MIN_TRIALS = 10
TRIAL_KEY = ["run_id", "testing", "trial"]

# A decimal number as Python writes floats, e.g. 0.95, 1.0, 1e-05.
_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_PARAMS_SHAPE = rf"^\{{\s*'[ea]'\s*:\s*{_NUMBER}\s*,\s*'[ea]'\s*:\s*{_NUMBER}\s*\}}$"
_ACTIONS_SHAPE = r"^\{\s*\d+\s*:\s*\d+\s*(?:,\s*\d+\s*:\s*\d+\s*){4}\}$"


def _param(key: str):
    return F.regexp_extract(F.col("parameters"), rf"'{key}'\s*:\s*({_NUMBER})", 1)


def _count(key: int):
    return F.regexp_extract(F.col("actions"), rf"[{{,]\s*{key}\s*:\s*(\d+)\s*[,}}]", 1)


def parsed_trials(raw: DataFrame) -> DataFrame:
    """Raw trial rows (one per key) with parsed fields and a ``reason`` (null for good rows)."""
    e, a = _param("e"), _param("a")
    counts = [_count(k) for k in range(5)]
    params_ok = F.col("parameters").rlike(_PARAMS_SHAPE) & (e != "") & (a != "")
    actions_ok = F.col("actions").rlike(_ACTIONS_SHAPE)
    for c in counts:
        actions_ok = actions_ok & (c != "")
    reason = (
        F.when(F.col("parameters").isNull(), "parameters is null")
        .when(~F.coalesce(params_ok, F.lit(False)), "parameters do not parse to keys e and a")
        .when(F.col("actions").isNull(), "actions is null")
        .when(~F.coalesce(actions_ok, F.lit(False)), "actions do not parse to keys 0 to 4")
        .when(~F.col("testing").isin("True", "False") | F.col("testing").isNull(), "testing is not True or False")
    )
    return raw.select(
        "run_id", "mode", "trial", "testing", "parameters", "actions", "initial_deadline", "final_deadline",
        "net_reward", "success", reason.alias("reason"),
        (F.col("testing") == "True").alias("_testing"),
        e.try_cast("double").alias("epsilon"), a.try_cast("double").alias("alpha"),
        *[c.try_cast("bigint").alias(f"n{k}") for k, c in enumerate(counts)],
    )


def _accepted_and_refused(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = drop_repeated(read_table(spark, base_dir, "trial_log"), TRIAL_KEY)
    parsed = parsed_trials(raw)
    good = parsed.where(F.col("reason").isNull())
    sizes = good.groupBy("run_id").agg(F.count(F.lit(1)).alias("_good"))
    with_size = parsed.join(sizes, "run_id", "left").withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(F.coalesce(F.col("_good"), F.lit(0)) < MIN_TRIALS,
                                                      F.lit(f"run has fewer than {MIN_TRIALS} good trials"))))
    return with_size.where(F.col("reason").isNull()), with_size.where(F.col("reason").isNotNull())


def accepted_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed trials of accepted runs, with mode for partitioning."""
    accepted, _ = _accepted_and_refused(spark, base_dir)
    return accepted.select(
        "run_id", "mode", F.col("_testing").alias("testing"), "trial", "epsilon", "alpha",
        *[f"n{k}" for k in range(5)], (F.col("initial_deadline") - F.col("final_deadline")).alias("steps"),
        "net_reward", F.col("success").cast("int").alias("success"))


def trial_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per good trial of every accepted run."""
    return accepted_trials(spark, base_dir).drop("mode")


def run_trial_log_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write the typed trial table partitioned by mode and the quarantine with reasons."""
    write_parquet(accepted_trials(spark, base_dir), f"{out_dir}/trials", partition_by=["mode"])
    _, refused = _accepted_and_refused(spark, base_dir)
    bad = refused.select("run_id", "mode", "trial", "testing", "parameters", "actions", "initial_deadline",
                         "final_deadline", "net_reward", "success", "reason")
    write_parquet(bad, f"{out_dir}/quarantine")
    return {"accepted": accepted_trials(spark, base_dir).count(), "quarantined": bad.count()}


def trial_rolling_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-trial rolling report per run: reward per step, reliability, class rates and bad rate."""
    report = rolling_report(trial_log_ingest(spark, base_dir), "steps")
    return report.select(*TRIAL_KEY, "reward_per_step", "reliability", *[f"rate_{k}" for k in range(5)], "bad_rate")


def trial_safety_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Safety grade per run from its testing trials."""
    return grades_from_trials(trial_log_ingest(spark, base_dir)).select(
        "run_id", "n_trials", F.col("safety").alias("grade"))


def trial_reliability_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reliability grade per run from its testing trials."""
    return grades_from_trials(trial_log_ingest(spark, base_dir)).select(
        "run_id", "n_trials", "share", F.col("reliability").alias("grade"))


_SQL_NUMBER = "[-+]?(?:\\d+\\.?\\d*|\\.\\d+)(?:[eE][-+]?\\d+)?"
_SQL_PARAMS = "^\\{\\s*'[ea]'\\s*:\\s*" + _SQL_NUMBER + "\\s*,\\s*'[ea]'\\s*:\\s*" + _SQL_NUMBER + "\\s*\\}$"
_SQL_ACTIONS = "^\\{\\s*\\d+\\s*:\\s*\\d+\\s*(?:,\\s*\\d+\\s*:\\s*\\d+\\s*){4}\\}$"


def _sql_count(k: int) -> str:
    return f"regexp_extract(actions, '[{{,]\\s*{k}\\s*:\\s*(\\d+)\\s*[,}}]', 1)"


def _sql_param(key: str) -> str:
    return f"regexp_extract(parameters, '''{key}''\\s*:\\s*(" + _SQL_NUMBER + ")', 1)"


ACCEPTED_TRIALS_SQL = (
    "WITH d AS (SELECT DISTINCT ON (run_id, testing, trial) * FROM trial_log), "
    f"p AS (SELECT *, {_sql_param('e')} AS e_txt, {_sql_param('a')} AS a_txt, "
    + ", ".join(f"{_sql_count(k)} AS c{k}" for k in range(5))
    + " FROM d), "
    "g AS (SELECT * FROM p WHERE parameters IS NOT NULL AND regexp_matches(parameters, '"
    + _SQL_PARAMS.replace("'", "''") + "') "
    "AND e_txt <> '' AND a_txt <> '' AND actions IS NOT NULL "
    f"AND regexp_matches(actions, '{_SQL_ACTIONS}') AND "
    + " AND ".join(f"c{k} <> ''" for k in range(5))
    + " AND testing IN ('True', 'False')), "
    "ok AS (SELECT * FROM g WHERE run_id IN (SELECT run_id FROM g GROUP BY run_id HAVING count(*) >= 10)) "
    "SELECT run_id, testing = 'True' AS testing, trial, e_txt::DOUBLE AS epsilon, a_txt::DOUBLE AS alpha, "
    + ", ".join(f"c{k}::BIGINT AS n{k}" for k in range(5))
    + ", initial_deadline - final_deadline AS steps, net_reward, success::INTEGER AS success FROM ok"
)
TRIAL_LOG_INGEST_SQL = ACCEPTED_TRIALS_SQL
TRIAL_ROLLING_REPORT_SQL = f"WITH e AS ({ACCEPTED_TRIALS_SQL}) {rolling_sql('e', 'steps::DOUBLE')}"
_TRIAL_GRADES = (
    f"WITH e AS ({ACCEPTED_TRIALS_SQL}), g AS (SELECT run_id, count(*) AS n_trials, avg(success) AS share, "
    "sum(n1) AS s1, sum(n2) AS s2, sum(n3) AS s3, sum(n4) AS s4 FROM e WHERE testing GROUP BY run_id) "
)
TRIAL_SAFETY_GRADE_SQL = (
    _TRIAL_GRADES + "SELECT run_id, n_trials, CASE WHEN s1 = 0 AND s2 = 0 AND s3 = 0 AND s4 = 0 THEN 'A+' "
    "WHEN s4 > 0 THEN 'F' WHEN s3 > 0 THEN 'D' WHEN s2 > 0 THEN 'C' WHEN s1 >= floor(n_trials / 2) THEN 'B' "
    "ELSE 'A' END AS grade FROM g"
)
TRIAL_RELIABILITY_GRADE_SQL = (
    _TRIAL_GRADES + "SELECT run_id, n_trials, share, CASE WHEN share = 1 THEN 'A+' WHEN share >= 0.9 THEN 'A' "
    "WHEN share >= 0.8 THEN 'B' WHEN share >= 0.7 THEN 'C' WHEN share >= 0.6 THEN 'D' ELSE 'F' END AS grade FROM g"
)
