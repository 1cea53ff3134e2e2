"""Driving-agent decision logs: audit, score and roll up logged steps, learn action values, grade runs.

The input is the step log of agents learning at intersections (one row per step). Ingest
normalises the action text, drops repeated deliveries and quarantines bad steps. Every step gets its
violation class and noise-free rule reward; steps roll up to one row per trial; learning runs get
their action-value table (an exponentially weighted average of rewards per state and action); runs
are graded for safety and reliability on their testing trials.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import rules
from kestrel.functions.hashing import uniform, uniform_sql
from kestrel.operators.dedupe import drop_repeated
from kestrel.operators.positions import with_running_sum
from kestrel.operators.rolling import trailing_means
from kestrel.sources.tables import read_table, write_csv, write_parquet

STATE = ["waypoint", "light", "oncoming", "left"]
TRIAL = ["run_id", "testing", "trial"]
NO_LEARNING = "no-learning"
TRIAL_BUCKET = 256


def step_fields(raw: DataFrame) -> DataFrame:
    """Raw steps with the normalised action and a ``reason`` that is null for good steps."""
    return raw.withColumn("norm_action", rules.normalised_action("action")).withColumn(
        "reason",
        F.when(F.col("action").isNull(), "action is null")
        .when(F.col("norm_action").isNull(), "action is not none, forward, left or right")
        .when(F.col("reward").isNull(), "reward is null"),
    )


def clean_steps_from(raw: DataFrame) -> DataFrame:
    """Good steps of a raw step frame (already free of repeated step ids), with flat inputs."""
    return step_fields(raw).where(F.col("reason").isNull()).select(
        "step_id", "run_id", "mode", "testing", "trial", "t", "deadline", "waypoint",
        F.col("inputs")["light"].alias("light"), rules.car("oncoming").alias("oncoming"),
        rules.car("left").alias("left"), rules.car("right").alias("right"),
        F.col("norm_action").alias("action"), "reward", "alpha", "epsilon", "arrived", "logged_at",
    )


def clean_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good steps, one row per step id, with the normalised action and missing cars read as 'none'."""
    raw = drop_repeated(read_table(spark, base_dir, "drive_steps"), ["step_id"])
    return clean_steps_from(raw)


def step_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_steps(spark, base_dir).select("step_id", "run_id", "testing", "trial", "t", "action", "reward")


def run_step_log_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write the clean step table partitioned by mode and the quarantine; return row counts."""
    raw = read_table(spark, base_dir, "drive_steps")
    unique = drop_repeated(raw, ["step_id"])
    write_parquet(clean_steps_from(unique), f"{out_dir}/steps", partition_by=["mode"])
    bad = step_fields(unique).where(F.col("reason").isNotNull()).drop("norm_action")
    write_parquet(bad, f"{out_dir}/quarantine")
    read, kept_unique = raw.count(), unique.count()
    quarantined = bad.count()
    return {"read": read, "repeated": read - kept_unique, "quarantined": quarantined,
            "kept": kept_unique - quarantined}


def audited_steps(steps: DataFrame) -> DataFrame:
    return steps.withColumn("violation", rules.violation().cast("int"))


def step_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation class 0..4 of every clean step."""
    return audited_steps(clean_steps(spark, base_dir)).select("step_id", "violation")


def step_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Noise-free rule reward of every clean step and the noise implied by its logged reward."""
    audited = audited_steps(clean_steps(spark, base_dir))
    reward_rule = rules.rule_reward("violation", "action", "waypoint", "light", "t", "deadline")
    return audited.select("step_id", "violation", reward_rule.alias("reward_rule"), "reward").select(
        "step_id", "violation", "reward_rule", (F.col("reward") - F.col("reward_rule")).alias("noise"))


def rollup_steps(audited: DataFrame, extra=()) -> DataFrame:
    """One row per trial from audited steps: counts, net reward, deadlines and success (plus ``extra``
    aggregates, computed in the same pass)."""
    v = F.col("violation")
    arrived_in_time = F.col("arrived") & (F.col("deadline").isNull() | (F.col("deadline") >= 0))
    return audited.groupBy(*TRIAL).agg(
        *extra,
        F.count(F.lit(1)).alias("n_steps"),
        F.sum("reward").alias("net_reward"),
        *[F.count_if(v == k).alias(f"n{k}") for k in range(5)],
        F.min_by("deadline", "t").cast("int").alias("initial_deadline"),
        (F.max_by("deadline", "t") - 1).cast("int").alias("final_deadline"),
        F.max(F.when(arrived_in_time, 1).otherwise(0)).cast("int").alias("success"),
    )


def episode_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (run, testing, trial): steps, net reward, class counts, deadlines, success."""
    return rollup_steps(audited_steps(clean_steps(spark, base_dir)))


def plain_decimal(value: Column) -> Column:
    """The shortest text of a number that reads back to it, with small numbers written out (0.0005, not 5.0E-4)."""
    text = value.cast("string")
    power = F.regexp_extract(text, r"E-(\d+)$", 1)
    sign = F.when(value < 0, "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(text, r"E.*|[-.]", ""), "0+$", "")
    zeros = F.repeat(F.lit("0"), F.coalesce(power.try_cast("int"), F.lit(1)) - 1)
    return F.when(power == "", text).otherwise(F.concat(sign, F.lit("0."), zeros, digits))


def trial_log_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-trial log rows with parameters and action counts as dictionary text."""
    audited = audited_steps(clean_steps(spark, base_dir))
    joined = rollup_steps(audited, extra=[F.first("mode").alias("mode"), F.max("epsilon").alias("epsilon"),
                                          F.max("alpha").alias("alpha")])
    parameters = F.format_string("{'e': %s, 'a': %s}", plain_decimal(F.col("epsilon")), plain_decimal(F.col("alpha")))
    actions = F.format_string("{0: %d, 1: %d, 2: %d, 3: %d, 4: %d}", *[F.col(f"n{k}") for k in range(5)])
    return joined.select(
        "run_id", "mode", "trial", F.when(F.col("testing"), "True").otherwise("False").alias("testing"),
        parameters.alias("parameters"), "initial_deadline", "final_deadline", "net_reward",
        actions.alias("actions"), "success",
    )


def trial_log_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return trial_log_rows(spark, base_dir)


def run_trial_log_export(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write one headed CSV file set per run mode, rows of each run in trial order (training first)."""
    rows = trial_log_rows(spark, base_dir)
    ordered = rows.repartition("mode", "run_id").sortWithinPartitions("run_id", "testing", "trial")
    return write_csv(ordered, f"{out_dir}/trial_logs", partition_by=["mode"])


VALUE_KEY = ["run_id", *STATE, "action"]


def value_updates(steps: DataFrame) -> DataFrame:
    """Per (run, state, action) of learning runs, the effect of the given steps on its value.

    ``Q <- (1 - alpha) Q + alpha * reward`` applied in step order maps a start value ``q0`` to
    ``q0 * P + S`` with ``P = prod(1 - alpha)`` and ``S = sum_j alpha_j r_j prod_{i > j} (1 - alpha_i)``.
    The later-steps products are suffix sums of ``ln|1 - alpha|`` (with counts of zero and negative
    factors), computed bucket by bucket so a long run never lands in one task. Returns ``S``, ``P``,
    the number of updates (alpha > 0) and the first and last step ids.
    """
    learn = steps.where(F.col("mode") != NO_LEARNING)
    factor = 1 - F.col("alpha")
    keyed = learn.select(
        *VALUE_KEY, "step_id", "alpha", "reward",
        F.when(factor != 0, F.log(F.abs(factor))).otherwise(F.lit(0.0)).alias("_lf"),
        (factor == 0).cast("long").alias("_zero"),
        (factor < 0).cast("long").alias("_neg"),
    )
    rev = F.col("step_id") * -1
    bucket = F.floor(rev / F.lit(4096)).cast("long")
    keyed = keyed.withColumn("_rev", rev)
    after = with_running_sum(keyed, ["_rev"], ["_lf", "_zero", "_neg"], ["_s", "_z", "_n"], by=VALUE_KEY,
                             bucket=bucket, small_groups=False)
    weight = F.when(F.col("_z") > 0, F.lit(0.0)).otherwise(
        F.when(F.col("_n") % 2 == 1, F.lit(-1.0)).otherwise(F.lit(1.0)) * F.exp(F.col("_s")))
    agg = after.groupBy(*VALUE_KEY).agg(
        F.sum(F.col("alpha") * F.col("reward") * weight).alias("s"),
        F.sum("_lf").alias("_lp"), F.sum("_zero").alias("_zp"), F.sum("_neg").alias("_np"),
        F.count_if(F.col("alpha") > 0).alias("n_updates"),
        F.min("step_id").alias("first_step"), F.max("step_id").alias("last_step"),
    )
    product = F.when(F.col("_zp") > 0, F.lit(0.0)).otherwise(
        F.when(F.col("_np") % 2 == 1, F.lit(-1.0)).otherwise(F.lit(1.0)) * F.exp(F.col("_lp")))
    return agg.select(*VALUE_KEY, "s", product.alias("p"), "n_updates", "first_step", "last_step")


def dense_values(states: DataFrame, learned: DataFrame) -> DataFrame:
    """One row per (run, state) and each of the four actions; unseen actions keep value 0."""
    grid = states.select("run_id", *STATE).distinct().withColumn(
        "action", F.explode(F.array(*[F.lit(a) for a in rules.ACTIONS])))
    return grid.join(learned, VALUE_KEY, "left").select(
        *VALUE_KEY, F.coalesce(F.col("q"), F.lit(0.0)).alias("q"),
        F.coalesce(F.col("n_updates"), F.lit(0)).cast("long").alias("n_updates"))


def action_values_from(steps: DataFrame) -> DataFrame:
    """Action values of learning runs from clean steps, starting every value at 0."""
    learn = steps.where(F.col("mode") != NO_LEARNING)
    updates = value_updates(steps).select(*VALUE_KEY, (F.lit(0.0) * F.col("p") + F.col("s")).alias("q"), "n_updates")
    return dense_values(learn, updates)


def action_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Action-value table of every learning run: one row per run, seen state and action."""
    return action_values_from(clean_steps(spark, base_dir))


def greedy_from(values: DataFrame) -> DataFrame:
    return values.groupBy("run_id", *STATE).agg(
        F.max("q").alias("best_q"),
        F.collect_list(F.struct("q", "action")).alias("_qa"),
    ).select(
        "run_id", *STATE, "best_q",
        F.array_sort(F.transform(F.filter("_qa", lambda x: x["q"] == F.col("best_q")), lambda x: x["action"])).alias(
            "best_actions"),
    )


def greedy_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best value of each learned state and every action tied for it."""
    return greedy_from(action_values(spark, base_dir))


def epsilon_greedy_assign(spark: SparkSession, base_dir: str, seed: int = 1) -> DataFrame:
    """Epsilon-greedy choice for every logged context of the learning runs, repeatable for a seed."""
    steps = clean_steps(spark, base_dir).cache()
    policy = greedy_from(action_values_from(steps))
    contexts = steps.where(F.col("mode") != NO_LEARNING).select("step_id", "run_id", *STATE, "epsilon")
    joined = contexts.join(policy.select("run_id", *STATE, "best_actions"), ["run_id", *STATE], "left")
    explored = uniform(f"explore-{seed}", "step_id") < F.col("epsilon")
    pick = uniform(f"choose-{seed}", "step_id")
    any_action = F.array(*[F.lit(a) for a in rules.ACTIONS])
    chosen = F.when(explored, F.element_at(any_action, (F.floor(pick * 4) + 1).cast("int"))).otherwise(
        F.element_at("best_actions", (F.floor(pick * F.size("best_actions")) + 1).cast("int")))
    return joined.select("step_id", explored.alias("explored"), chosen.alias("chosen"))


def _quoted_or_none(c: str):
    return F.when(F.col(c) == "none", F.lit("None")).otherwise(F.concat(F.lit("'"), F.col(c), F.lit("'")))


def _two_places(c: str):
    """Value with two decimals; negative values keep their sign even when they round to zero."""
    sign = F.when(F.col(c) < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.format_string("%.2f", F.abs(F.col(c))))


def value_table_rows(values: DataFrame) -> DataFrame:
    state = F.concat(F.lit("('"), F.col("waypoint"), F.lit("', '"), F.col("light"), F.lit("', "),
                     _quoted_or_none("oncoming"), F.lit(", "), _quoted_or_none("left"), F.lit(")"))
    shown = F.when(F.col("action") == "none", F.lit("None")).otherwise(F.col("action"))
    order = F.array_position(F.array(*[F.lit(a) for a in rules.ACTIONS]), F.col("action"))
    lines = values.select("run_id", *STATE, order.alias("_o"),
                          F.format_string(" -- %s : %s", shown, _two_places("q")).alias("_line"))
    return lines.groupBy("run_id", *STATE).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_o", "_line"))), lambda x: x["_line"]), "\n").alias(
            "block")).select("run_id", *STATE, state.alias("state"), "block")


def value_table_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each learning run's action-value table as text: state line and a block of action lines."""
    return value_table_rows(action_values(spark, base_dir)).select("run_id", "state", "block")


def run_value_table_export(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write one text file per run: a header, then each state line, its block and a blank line."""
    rows = value_table_rows(action_values(spark, base_dir))
    body = rows.select("run_id", F.lit(1).alias("_k"), *STATE,
                       F.concat(F.col("state"), F.lit("\n"), F.col("block"), F.lit("\n")).alias("value"))
    header = rows.select("run_id").distinct().select(
        "run_id", F.lit(0).alias("_k"), *[F.lit("").alias(c) for c in STATE],
        F.format_string("Learned action values, run %d\n", F.col("run_id")).alias("value"))
    text = header.unionByName(body).repartition("run_id").sortWithinPartitions("run_id", "_k", *STATE)
    path = f"{out_dir}/value_tables"
    text.select("run_id", "value").write.mode("overwrite").partitionBy("run_id").text(path)
    return path


def grades_from_trials(trials: DataFrame) -> DataFrame:
    """Safety and reliability per run from its testing trials (columns n1..n4 and success)."""
    testing = trials.where(F.col("testing"))
    g = testing.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_trials"), F.avg("success").alias("share"),
        *[F.sum(f"n{k}").alias(f"s{k}") for k in range(1, 5)])
    return g.select(
        "run_id", "n_trials", "share",
        rules.safety_grade(F.col("n_trials"), *[F.col(f"s{k}") for k in range(1, 5)]).alias("safety"),
        rules.reliability_grade(F.col("share")).alias("reliability"))


def step_log_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Safety and reliability grades of every run with a testing trial, from its logged steps."""
    return grades_from_trials(episode_rollup(spark, base_dir))


def rolling_report(trials: DataFrame, steps_col: str, width: int = 10) -> DataFrame:
    """Ten-trial trailing report per run: reward per step, reliability, class rates, bad rate.

    Trials are ordered training first, then testing, each by trial number.
    """
    steps = F.col(steps_col).cast("double")

    def per_step(c: str):
        return F.when(steps != 0, F.col(c) / steps)

    values = {"reward_per_step": per_step("net_reward"), "reliability": F.col("success") * 100.0}
    values.update({f"rate_{k}": per_step(f"n{k}") for k in range(5)})
    bucket = F.col("testing").cast("long") * F.lit(1 << 40) + F.floor(F.col("trial") / TRIAL_BUCKET).cast("long")
    rolled = trailing_means(trials, ["run_id"], ["testing", "trial"], values, width, bucket)
    return rolled.withColumn("bad_rate", 1 - F.col("rate_0"))


def step_rolling_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-trial rolling learning report per run, computed from logged steps."""
    report = rolling_report(episode_rollup(spark, base_dir), "n_steps")
    return report.select(*TRIAL, "reward_per_step", "reliability", *[f"rate_{k}" for k in range(5)], "bad_rate")


_TRIM_LOWER = "lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g'))"
CLEAN_STEPS_SQL = (
    "SELECT step_id, run_id, mode, testing, trial, t, deadline, waypoint, inputs.light AS light, "
    "coalesce(inputs.oncoming, 'none') AS oncoming, coalesce(inputs.\"left\", 'none') AS lc, "
    "coalesce(inputs.\"right\", 'none') AS rc, a AS action, reward, alpha, epsilon, arrived "
    f"FROM (SELECT *, {_TRIM_LOWER} AS a FROM (SELECT DISTINCT ON (step_id) * FROM drive_steps)) "
    "WHERE a IN ('none', 'forward', 'left', 'right') AND reward IS NOT NULL"
)
VIOLATION_SQL = (
    "CASE WHEN action IN ('forward', 'left') AND light = 'red' AND (lc = 'forward' OR rc = 'forward') THEN 4 "
    "WHEN action = 'left' AND light = 'red' AND oncoming = 'right' THEN 4 "
    "WHEN action IN ('forward', 'left') AND light = 'red' THEN 2 "
    "WHEN action = 'left' AND light = 'green' AND oncoming IN ('forward', 'right') THEN 3 "
    "WHEN action = 'right' AND light = 'red' AND lc = 'forward' THEN 3 "
    "WHEN action = 'none' AND light = 'green' AND oncoming <> 'left' THEN 1 ELSE 0 END"
)
_AUDITED = f"s AS ({CLEAN_STEPS_SQL}), a AS (SELECT *, ({VIOLATION_SQL})::INTEGER AS violation FROM s)"

STEP_LOG_INGEST_SQL = f"SELECT step_id, run_id, testing, trial, t, action, reward FROM ({CLEAN_STEPS_SQL})"
STEP_AUDIT_SQL = f"WITH {_AUDITED} SELECT step_id, violation FROM a"
STEP_SCORING_SQL = (
    f"WITH {_AUDITED}, p AS (SELECT *, CASE WHEN deadline IS NULL THEN 0.0 "
    "ELSE (pow(10.0, t::DOUBLE / (t + deadline)) - 1) / 9 END AS penalty FROM a), "
    "r AS (SELECT step_id, violation, reward, CASE WHEN deadline IS NOT NULL AND t + deadline <= 0 THEN NULL "
    "WHEN violation = 0 AND (action = waypoint OR (action = 'none' AND light = 'red')) THEN 2 - penalty "
    "WHEN violation = 0 THEN 1 - penalty WHEN violation = 1 THEN -5.0 WHEN violation = 2 THEN -10.0 "
    "WHEN violation = 3 THEN -20.0 ELSE -40.0 END AS reward_rule FROM p) "
    "SELECT step_id, violation, reward_rule, reward - reward_rule AS noise FROM r"
)
_ROLLUP = (
    "e AS (SELECT run_id, testing, trial, count(*) AS n_steps, sum(reward) AS net_reward, "
    + ", ".join(f"count_if(violation = {k}) AS n{k}" for k in range(5))
    + ", first(deadline ORDER BY t)::INTEGER AS initial_deadline, "
    "(last(deadline ORDER BY t) - 1)::INTEGER AS final_deadline, "
    "max(CASE WHEN arrived AND (deadline IS NULL OR deadline >= 0) THEN 1 ELSE 0 END)::INTEGER AS success "
    "FROM a GROUP BY run_id, testing, trial)"
)
EPISODE_ROLLUP_SQL = f"WITH {_AUDITED}, {_ROLLUP} SELECT * FROM e"

TRIAL_LOG_EXPORT_SQL = (
    f"WITH {_AUDITED}, {_ROLLUP}, pm AS (SELECT run_id, testing, trial, any_value(mode) AS mode, max(epsilon) AS eps, "
    "max(alpha) AS alp FROM a GROUP BY run_id, testing, trial) "
    "SELECT e.run_id, mode, e.trial, CASE WHEN e.testing THEN 'True' ELSE 'False' END AS testing, "
    "'{''e'': ' || eps::VARCHAR || ', ''a'': ' || alp::VARCHAR || '}' AS parameters, initial_deadline, final_deadline, "
    "net_reward, printf('{0: %d, 1: %d, 2: %d, 3: %d, 4: %d}', n0, n1, n2, n3, n4) AS actions, success "
    "FROM e JOIN pm USING (run_id, testing, trial)"
)

_STATE_KEY = "run_id, waypoint, light, oncoming, lc, action"
ACTION_VALUES_SQL = (
    f"WITH RECURSIVE s AS ({CLEAN_STEPS_SQL}), l AS (SELECT * FROM s WHERE mode <> 'no-learning'), "
    f"n AS (SELECT *, row_number() OVER (PARTITION BY {_STATE_KEY} ORDER BY step_id) AS rn FROM l), "
    "r AS (SELECT run_id, waypoint, light, oncoming, lc, action, rn, (1 - alpha) * 0.0 + alpha * reward AS q "
    "FROM n WHERE rn = 1 "
    "UNION ALL SELECT n.run_id, n.waypoint, n.light, n.oncoming, n.lc, n.action, n.rn, "
    "(1 - n.alpha) * r.q + n.alpha * n.reward FROM r JOIN n ON n.run_id = r.run_id AND n.waypoint = r.waypoint "
    "AND n.light = r.light AND n.oncoming = r.oncoming AND n.lc = r.lc AND n.action = r.action AND n.rn = r.rn + 1), "
    f"fin AS (SELECT {_STATE_KEY}, arg_max(q, rn) AS q FROM r GROUP BY ALL), "
    f"cnt AS (SELECT {_STATE_KEY}, count_if(alpha > 0) AS n_updates FROM l GROUP BY ALL), "
    "st AS (SELECT DISTINCT run_id, waypoint, light, oncoming, lc FROM l), "
    "g AS (SELECT st.*, x.action FROM st, (VALUES ('none'), ('forward'), ('left'), ('right')) x(action)) "
    "SELECT g.run_id, g.waypoint, g.light, g.oncoming, g.lc AS \"left\", g.action, coalesce(fin.q, 0.0) AS q, "
    f"coalesce(cnt.n_updates, 0) AS n_updates FROM g LEFT JOIN fin USING ({_STATE_KEY}) LEFT JOIN cnt USING ({_STATE_KEY})"
)
GREEDY_POLICY_SQL = (
    f"WITH v AS ({ACTION_VALUES_SQL}), b AS (SELECT *, max(q) OVER (PARTITION BY run_id, waypoint, light, oncoming, "
    "\"left\") AS best_q FROM v) SELECT run_id, waypoint, light, oncoming, \"left\", best_q, "
    "list(action ORDER BY action) FILTER (WHERE q = best_q) AS best_actions FROM b "
    "GROUP BY run_id, waypoint, light, oncoming, \"left\", best_q"
)
_U_EXPLORE = uniform_sql("explore-1", "step_id")
_U_CHOOSE = uniform_sql("choose-1", "step_id")
EPSILON_GREEDY_ASSIGN_SQL = (
    f"WITH p AS ({GREEDY_POLICY_SQL}), s AS ({CLEAN_STEPS_SQL}), "
    f"c AS (SELECT s.step_id, {_U_EXPLORE} < s.epsilon AS explored, {_U_CHOOSE} AS u, p.best_actions FROM s "
    "LEFT JOIN p ON s.run_id = p.run_id AND s.waypoint = p.waypoint AND s.light = p.light AND s.oncoming = p.oncoming "
    "AND s.lc = p.\"left\" WHERE s.mode <> 'no-learning') "
    "SELECT step_id, explored, CASE WHEN explored THEN ['none', 'forward', 'left', 'right'][floor(u * 4)::INTEGER + 1] "
    "ELSE best_actions[floor(u * len(best_actions))::INTEGER + 1] END AS chosen FROM c"
)
VALUE_TABLE_EXPORT_SQL = (
    f"WITH v AS ({ACTION_VALUES_SQL}) SELECT run_id, '(''' || waypoint || ''', ''' || light || ''', ' || "
    "CASE WHEN oncoming = 'none' THEN 'None' ELSE '''' || oncoming || '''' END || ', ' || "
    "CASE WHEN \"left\" = 'none' THEN 'None' ELSE '''' || \"left\" || '''' END || ')' AS state, "
    "string_agg(printf(' -- %s : %.2f', CASE WHEN action = 'none' THEN 'None' ELSE action END, q), chr(10) "
    "ORDER BY list_position(['none', 'forward', 'left', 'right'], action)) AS block "
    "FROM v GROUP BY run_id, waypoint, light, oncoming, \"left\""
)
_GRADES = (
    "g AS (SELECT run_id, count(*) AS n_trials, avg(success) AS share, sum(n1) AS s1, sum(n2) AS s2, sum(n3) AS s3, "
    "sum(n4) AS s4 FROM e WHERE testing GROUP BY run_id) "
    "SELECT run_id, n_trials, share, CASE WHEN s1 = 0 AND s2 = 0 AND s3 = 0 AND s4 = 0 THEN 'A+' WHEN s4 > 0 THEN 'F' "
    "WHEN s3 > 0 THEN 'D' WHEN s2 > 0 THEN 'C' WHEN s1 >= floor(n_trials / 2) THEN 'B' ELSE 'A' END AS safety, "
    "CASE WHEN share = 1 THEN 'A+' WHEN share >= 0.9 THEN 'A' WHEN share >= 0.8 THEN 'B' WHEN share >= 0.7 THEN 'C' "
    "WHEN share >= 0.6 THEN 'D' ELSE 'F' END AS reliability FROM g"
)
STEP_LOG_GRADES_SQL = f"WITH {_AUDITED}, {_ROLLUP}, {_GRADES}"


def rolling_sql(source: str, steps: str) -> str:
    """DuckDB form of the ten-trial trailing report over a trial table."""
    w = "OVER (PARTITION BY run_id ORDER BY testing, trial ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"
    cols = {"reward_per_step": f"net_reward / nullif({steps}, 0)", "reliability": "success * 100.0"}
    cols.update({f"rate_{k}": f"n{k} / nullif({steps}, 0)" for k in range(5)})
    parts = ", ".join(f"CASE WHEN count(*) {w} = 10 AND count({e}) {w} = 10 THEN avg({e}) {w} END AS {n}"
                      for n, e in cols.items())
    return f"SELECT run_id, testing, trial, {parts}, 1 - rate_0 AS bad_rate FROM {source}"


STEP_ROLLING_REPORT_SQL = (
    f"WITH {_AUDITED}, {_ROLLUP}, r AS ({rolling_sql('e', 'n_steps::DOUBLE')}) SELECT * FROM r"
)
