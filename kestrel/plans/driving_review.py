"""Reviews of driving agents: are learned policies lawful, and which settings learn best.

The audit holds every learned state against the traffic rules. The comparison groups runs by their
learning settings, whether their steps were logged one by one or only summarised per trial.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions import rules
from kestrel.operators.positions import with_positions
from kestrel.plans import driving, trials
from kestrel.session import materialize
from kestrel.sources.tables import write_parquet

SETTINGS = ["mode", "alpha", "decay"]
RUN = ["log", "run_id"]


def judged_states(values: DataFrame) -> DataFrame:
    """One row per learned state: its best actions with their violations, and whether some action was never tried.

    ``values`` has a row per run, state and action. States don't tell where the car on the right is
    heading, so it counts as absent.
    """
    violation = rules.violation(right=F.lit("none"))
    reward = rules.rule_reward("violation", "action", "waypoint", "light", F.lit(0), F.lit(None).cast("int"))
    choices = values.withColumn("violation", violation).withColumn("reward", reward).groupBy("run_id", *driving.STATE).agg(
        F.max("q").alias("_best"), F.max("reward").alias("_most"), (F.min("n_updates") == 0).alias("untried"),
        F.array_sort(F.collect_list(F.struct("action", "violation", "reward", "q"))).alias("_choices"))
    best = F.filter("_choices", lambda c: c["q"] == F.col("_best"))
    return choices.withColumn("_choices", best).select(
        "run_id", *driving.STATE, "untried",
        F.transform("_choices", lambda c: F.struct(c["action"].alias("action"), c["violation"].alias("violation"))).alias("best_actions"),
        F.array_max(F.transform("_choices", lambda c: c["violation"])).alias("worst_violation"),
        F.forall("_choices", lambda c: c["reward"] == F.col("_most")).alias("optimal"))


def driving_policy_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per learning run: its states, those with lawful and with optimal choices only, and those not fully tried."""
    lawful = F.col("worst_violation") == 0
    return judged_states(driving.action_values(spark, base_dir)).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_states"), F.count_if(lawful).alias("n_lawful"), F.count_if("optimal").alias("n_optimal"),
        F.count_if("untried").alias("n_untried"), F.max("worst_violation").cast("int").alias("worst_violation"))


def run_driving_policy_audit(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write every state in which a best action breaks a rule, with the best actions and their violations."""
    states = judged_states(driving.action_values(spark, base_dir)).where("worst_violation > 0")
    return write_parquet(states.select("run_id", *driving.STATE, "best_actions"), f"{out_dir}/unlawful_states")


def all_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trials of the step log and of the trial log in one table; ``log`` tells runs with one id apart."""
    columns = [*RUN, "testing", "trial", "mode", "alpha", "epsilon", *[f"n{k}" for k in range(5)], "success"]
    stepped = driving.rollup_steps(
        driving.audited_steps(driving.clean_steps(spark, base_dir)),
        extra=[F.first("mode").alias("mode"), F.max("epsilon").alias("epsilon"), F.max("alpha").alias("alpha")])
    logged = trials.accepted_trials(spark, base_dir)
    return stepped.withColumn("log", F.lit("steps")).select(columns).unionByName(
        logged.withColumn("log", F.lit("trials")).select(columns))


def run_settings(trial_rows: DataFrame) -> DataFrame:
    """Mode, alpha and decay of every run with a training trial.

    The decay is the exploration rate lost per trial between the first two training trials, to four places.
    """
    first = Window.partitionBy(*RUN).orderBy("trial")
    two = trial_rows.where(~F.col("testing")).withColumn("_place", F.row_number().over(first)).where("_place <= 2")

    def at(place: int, column: str) -> Column:
        return F.max(F.when(F.col("_place") == place, F.col(column)))

    decay = (at(1, "epsilon") - at(2, "epsilon")) / (at(2, "trial") - at(1, "trial"))
    return two.groupBy(*RUN).agg(at(1, "mode").alias("mode"), at(1, "alpha").alias("alpha"), F.round(decay, 4).alias("decay"))


def compared_settings(trial_rows: DataFrame) -> DataFrame:
    """One row per settings with the success and violation rates of its runs' testing trials.

    ``best`` marks the settings that no others beat in one rate while being as good in the other.
    """
    steps = sum((F.sum(f"n{k}") for k in range(1, 5)), F.sum("n0"))
    tested = trial_rows.where("testing").groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("trials"), F.sum("success").alias("successes"), F.count("success").alias("known"),
        steps.alias("steps"), (steps - F.sum("n0")).alias("bad"))
    rates = tested.join(run_settings(trial_rows), RUN).groupBy(*SETTINGS).agg(
        F.count(F.lit(1)).alias("n_runs"), F.sum("trials").alias("n_trials"),
        F.try_divide(F.sum("successes"), F.sum("known")).alias("success_rate"),
        F.coalesce(F.try_divide(F.sum("bad"), F.sum("steps")), F.lit(0.0)).alias("bad_rate"))
    # Down from the highest success rate, the lowest violation rate so far must be the row's own, and not
    # have been reached at a higher success rate. The windows run over settings, of which there are few.
    place = F.rank().over(Window.orderBy(F.desc("success_rate")))
    own = F.struct("bad_rate", "_place")
    least = F.min(own).over(Window.orderBy(F.desc("success_rate"), "bad_rate"))
    return rates.withColumn("_place", place).withColumn("best", least == own).drop("_place")


def driving_configuration_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learning settings of all logged runs, compared by success and violations in testing."""
    return compared_settings(all_trials(spark, base_dir))


def outcomes(steps: DataFrame) -> DataFrame:
    """Per state and action: the logged situations with that state, and what the action does in them.

    Counts of broken rules and accidents, and the sum of rewards without a time penalty. The car on the
    right is part of a situation, but not of a state.
    """
    situations = steps.groupBy(*driving.STATE, "right").agg(F.count(F.lit(1)).alias("n"))
    tried = situations.withColumn("action", F.explode(F.array(*[F.lit(a) for a in rules.ACTIONS])))
    tried = tried.withColumn("violation", rules.violation()).withColumn(
        "reward", rules.rule_reward("violation", "action", "waypoint", "light", F.lit(0), F.lit(None).cast("int")))
    return tried.groupBy(*driving.STATE, "action").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("violation") > 0, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("violation") > 2, F.col("n")).otherwise(0)).alias("accidents"),
        F.sum(F.col("n") * F.col("reward")).alias("reward"))


def replayed(policies: DataFrame, met: DataFrame) -> DataFrame:
    """Expected rates and reward of each run's policy over all situations of ``met`` (see :func:`outcomes`).

    In a state that a policy doesn't know, each action is as likely. That part is the same for all runs, so it
    is summed once, and a run only corrects it for the states it knows.
    """
    sums = ["n", "bad", "accidents", "reward"]
    unaware = met.groupBy(*driving.STATE).agg(*[F.avg(c).alias(f"_{c}") for c in sums])
    overall = unaware.agg(*[F.sum(f"_{c}").alias(f"all_{c}") for c in sums])  # one row
    choices = policies.select("run_id", *driving.STATE, F.explode("best_actions").alias("action"))
    chosen = choices.join(met, [*driving.STATE, "action"]).groupBy("run_id", *driving.STATE).agg(
        *[F.avg(c).alias(c) for c in sums]).join(unaware, driving.STATE)
    known = chosen.groupBy("run_id").agg(F.sum("n").alias("known"), *[F.sum(F.col(c) - F.col(f"_{c}")).alias(c) for c in sums[1:]])
    every = policies.select("run_id").distinct().join(known, "run_id", "left").join(F.broadcast(overall))

    def share(name: str) -> Column:
        return (F.col(f"all_{name}") + F.coalesce(name, F.lit(0.0))) / F.col("all_n")

    return every.select("run_id", (1 - F.coalesce("known", F.lit(0.0)) / F.col("all_n")).alias("unseen_rate"),
                        share("bad").alias("bad_rate"), share("accidents").alias("accident_rate"), share("reward").alias("mean_reward"))


def driving_policy_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every learned policy driven through all logged situations, the best reward per situation first."""
    steps = driving.clean_steps(spark, base_dir)
    scores = replayed(driving.greedy_from(driving.action_values_from(steps)), outcomes(steps))
    listed = materialize(scores.withColumn("_order", -F.round("mean_reward", 6)))
    return with_positions(listed, ["_order", "run_id"]).select(
        *scores.columns, (F.col("pos") + 1).cast("int").alias("rank"))


_REPLAYED = "['none', 'forward', 'left', 'right']"
DRIVING_POLICY_REPLAY_SQL = (
    f"WITH p AS ({driving.GREEDY_POLICY_SQL}), s AS ({driving.CLEAN_STEPS_SQL}), runs AS (SELECT DISTINCT run_id FROM p), "
    f"m AS (SELECT runs.run_id, s.waypoint, s.light, s.oncoming, s.lc, s.rc, p.run_id IS NULL AS unseen, "
    f"1.0::DOUBLE / len(coalesce(best_actions, {_REPLAYED})) AS share, unnest(coalesce(best_actions, {_REPLAYED})) AS action "
    "FROM runs CROSS JOIN s LEFT JOIN p ON p.run_id = runs.run_id AND p.waypoint = s.waypoint AND p.light = s.light "
    "AND p.oncoming = s.oncoming AND p.\"left\" = s.lc), "
    f"v AS (SELECT *, {driving.VIOLATION_SQL} AS violation FROM m), "
    "r AS (SELECT *, CASE violation WHEN 0 THEN CASE WHEN action = waypoint OR (action = 'none' AND light = 'red') THEN 2 ELSE 1 END "
    "WHEN 1 THEN -5 WHEN 2 THEN -10 WHEN 3 THEN -20 ELSE -40 END AS reward FROM v), "
    "t AS (SELECT run_id, sum(CASE WHEN unseen THEN share ELSE 0 END) / sum(share) AS unseen_rate, "
    "sum(CASE WHEN violation > 0 THEN share ELSE 0 END) / sum(share) AS bad_rate, "
    "sum(CASE WHEN violation > 2 THEN share ELSE 0 END) / sum(share) AS accident_rate, "
    "sum(share * reward) / sum(share) AS mean_reward FROM r GROUP BY run_id) "
    "SELECT *, row_number() OVER (ORDER BY round(mean_reward, 6) DESC, run_id)::INTEGER AS rank FROM t"
)
