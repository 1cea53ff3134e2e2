"""Declared schemas of the input tables. Reading with a fixed schema keeps types stable across files."""

from __future__ import annotations

from pyspark.sql import types as T

CLAIM_CATEGORICALS = [f"cat{i}" for i in range(1, 117)]
CLAIM_CONTINUOUS = [f"cont{i}" for i in range(1, 15)]


def claim_schema(with_loss: bool) -> T.StructType:
    fields = [T.StructField("id", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in CLAIM_CATEGORICALS]
    fields += [T.StructField(c, T.DoubleType()) for c in CLAIM_CONTINUOUS]
    if with_loss:
        fields.append(T.StructField("loss", T.DoubleType()))
    return T.StructType(fields)


CAMPAIGN_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("age", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("marital", T.StringType()),
    T.StructField("education", T.StringType()),
    T.StructField("credit_default", T.StringType()),
    T.StructField("housing", T.StringType()),
    T.StructField("loan", T.StringType()),
    T.StructField("contact", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("duration", T.LongType()),
    T.StructField("campaign", T.LongType()),
    T.StructField("pdays", T.LongType()),
    T.StructField("previous", T.LongType()),
    T.StructField("poutcome", T.StringType()),
    T.StructField("emp_var_rate", T.DoubleType()),
    T.StructField("cons_price_idx", T.DoubleType()),
    T.StructField("cons_conf_idx", T.DoubleType()),
    T.StructField("euribor3m", T.DoubleType()),
    T.StructField("nr_employed", T.DoubleType()),
    T.StructField("y", T.StringType()),
])

_STUDENT_TEXT = {"school", "sex", "address", "famsize", "Pstatus", "Mjob", "Fjob", "reason", "guardian",
                 "schoolsup", "famsup", "paid", "activities", "nursery", "higher", "internet", "romantic",
                 "passed"}
# Student attribute columns in file order; the outcome `passed` is last.
STUDENT_COLUMNS = ["school", "sex", "age", "address", "famsize", "Pstatus", "Medu", "Fedu", "Mjob", "Fjob",
                   "reason", "guardian", "traveltime", "studytime", "failures", "schoolsup", "famsup", "paid",
                   "activities", "nursery", "higher", "internet", "romantic", "famrel", "freetime", "goout",
                   "Dalc", "Walc", "health", "absences", "passed"]
STUDENT_SCHEMA = T.StructType(
    [T.StructField("student_id", T.LongType())]
    + [T.StructField(c, T.StringType() if c in _STUDENT_TEXT else T.LongType()) for c in STUDENT_COLUMNS]
)

SPEND_COLUMNS = ["Fresh", "Milk", "Grocery", "Frozen", "Detergents_Paper", "Delicatessen"]
WHOLESALE_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("Channel", T.LongType()),
     T.StructField("Region", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in SPEND_COLUMNS]
)

INPUTS_TYPE = T.StructType([
    T.StructField("light", T.StringType()),
    T.StructField("oncoming", T.StringType()),
    T.StructField("left", T.StringType()),
    T.StructField("right", T.StringType()),
])

DRIVE_STEPS_SCHEMA = T.StructType([
    T.StructField("step_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("mode", T.StringType()),
    T.StructField("testing", T.BooleanType()),
    T.StructField("trial", T.IntegerType()),
    T.StructField("t", T.IntegerType()),
    T.StructField("deadline", T.IntegerType()),
    T.StructField("waypoint", T.StringType()),
    T.StructField("inputs", INPUTS_TYPE),
    T.StructField("action", T.StringType()),
    T.StructField("reward", T.DoubleType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("epsilon", T.DoubleType()),
    T.StructField("arrived", T.BooleanType()),
    T.StructField("logged_at", T.TimestampType()),
])

TRIAL_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("mode", T.StringType()),
    T.StructField("trial", T.LongType()),
    T.StructField("testing", T.StringType()),
    T.StructField("parameters", T.StringType()),
    T.StructField("initial_deadline", T.LongType()),
    T.StructField("final_deadline", T.LongType()),
    T.StructField("net_reward", T.DoubleType()),
    T.StructField("actions", T.StringType()),
    T.StructField("success", T.LongType()),
])

SCHEMAS = {
    "claim_train": claim_schema(True),
    "claim_test": claim_schema(False),
    "campaign_calls": CAMPAIGN_SCHEMA,
    "students": STUDENT_SCHEMA,
    "wholesale_spend": WHOLESALE_SCHEMA,
    "drive_steps": DRIVE_STEPS_SCHEMA,
    "trial_log": TRIAL_LOG_SCHEMA,
}
