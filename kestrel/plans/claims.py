"""Insurance claims study: predict a skewed claim cost from 116 categorical and 14 continuous columns.

Ingest collapses repeated deliveries and quarantines invalid claims. Profiling describes the
numbers, level frequencies and correlations. The level plan drops near-constant columns, folds rare
levels into 'rare' and blanks levels seen in only one table; the design matrix applies it with the
same layout for training and scoring claims. Models are fitted on ``ln(loss + 200)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.stats import bias_adjusted_skew, sample_std
from kestrel.operators import profile, splits
from kestrel.operators.dedupe import drop_repeated
from kestrel.operators.encode import correlated_partners
from kestrel.sources.schemas import CLAIM_CATEGORICALS, CLAIM_CONTINUOUS
from kestrel.session import materialize
from kestrel.sources.tables import read_table, write_parquet

LOSS_SHIFT = 200.0
KEPT_CONTINUOUS = ["cont1", "cont2", "cont3", "cont4", "cont5", "cont6", "cont7", "cont8", "cont12", "cont14"]
NEAR_CONSTANT_SHARE = 0.99
RARE_SHARE = 0.01
FAIR_C = 0.7


def _loaded(spark: SparkSession, base_dir: str):
    train = drop_repeated(read_table(spark, base_dir, "claim_train"), ["id"])
    test = drop_repeated(read_table(spark, base_dir, "claim_test"), ["id"])
    return train, test


def _reasons(train: DataFrame, test: DataFrame):
    """Each table with a ``reason`` column: null for valid claims."""
    test_ids = test.select("id").withColumn("_other", F.lit(True))
    train_ids = train.select("id").withColumn("_other", F.lit(True))
    t = train.join(test_ids, "id", "left").withColumn(
        "reason",
        F.when(F.col("_other"), "id also in scoring claims")
        .when(F.col("loss").isNull(), "loss is null")
        .when(F.col("loss") <= 0, "loss is not above 0"),
    ).drop("_other")
    s = test.join(train_ids, "id", "left").withColumn(
        "reason", F.when(F.col("_other"), "id also in training claims")).drop("_other")
    return t, s


def kept_claims(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid training and scoring claims, one row per id, all input columns."""
    train, test = _reasons(*_loaded(spark, base_dir))
    return (train.where(F.col("reason").isNull()).drop("reason"),
            test.where(F.col("reason").isNull()).drop("reason"))


def kept_train(spark: SparkSession, base_dir: str) -> DataFrame:
    return kept_claims(spark, base_dir)[0]


def _non_null_count(columns):
    return sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0)).cast("int")


def claims_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per kept claim id: source ('train' / 'test'), loss, and non-null counts."""
    train, test = kept_claims(spark, base_dir)

    def tagged(df: DataFrame, source: str) -> DataFrame:
        loss = F.col("loss") if source == "train" else F.lit(None).cast("double")
        return df.select("id", F.lit(source).alias("source"), loss.alias("loss"),
                         _non_null_count(CLAIM_CATEGORICALS).alias("n_cat"),
                         _non_null_count(CLAIM_CONTINUOUS).alias("n_cont"))

    return tagged(train, "train").unionByName(tagged(test, "test"))


def run_claims_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write cleaned training and scoring tables, the quarantine with reasons; return row counts."""
    raw_train = read_table(spark, base_dir, "claim_train")
    raw_test = read_table(spark, base_dir, "claim_test")
    train, test = _reasons(drop_repeated(raw_train, ["id"]), drop_repeated(raw_test, ["id"]))
    train, test = train.cache(), test.cache()
    write_parquet(train.where(F.col("reason").isNull()).drop("reason"), f"{out_dir}/train")
    write_parquet(test.where(F.col("reason").isNull()).drop("reason"), f"{out_dir}/test")
    quarantine = train.where(F.col("reason").isNotNull()).withColumn("source", F.lit("train")).unionByName(
        test.where(F.col("reason").isNotNull()).withColumn("source", F.lit("test")), allowMissingColumns=True)
    write_parquet(quarantine, f"{out_dir}/quarantine")
    report = {}
    for name, raw, clean in (("train", raw_train, train), ("test", raw_test, test)):
        read, unique = raw.count(), clean.count()
        bad = clean.where(F.col("reason").isNotNull()).count()
        report[name] = {"read": read, "repeated": read - unique, "quarantined": bad, "kept": unique - bad}
    train.unpersist()
    test.unpersist()
    return report


def claims_numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, mean, sample deviation, exact quartiles, extremes and skew of each numeric column."""
    summary = profile.numeric_summary(kept_train(spark, base_dir), CLAIM_CONTINUOUS + ["loss"],
                                      probs=[0.25, 0.5, 0.75], with_skew=True)
    return summary.select("column", "n", "n_null", "mean", "std", "min", F.col("q0").alias("p25"),
                          F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max", "skew")


def claims_level_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, percent of all rows, rank and number of levels for every categorical level."""
    freq = profile.level_frequencies(kept_train(spark, base_dir), CLAIM_CATEGORICALS)
    return freq.withColumn("n_levels", F.count(F.lit(1)).over(Window.partitionBy("column")).cast("int")).select(
        "column", "level", "count", "pct", "rank", "n_levels")


def claims_correlated_pairs(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pearson r of every pair of continuous columns, flagging |r| above ``threshold``."""
    pairs = profile.correlation_pairs(kept_train(spark, base_dir), CLAIM_CONTINUOUS)
    return pairs.withColumn("high", F.coalesce(F.abs(F.col("r")) > threshold, F.lit(False)))


def claims_prune_correlated(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Which continuous columns to drop so that no two kept ones correlate above ``threshold``, and why.

    The columns that the design matrix uses are considered first, so the others give way to them.
    """
    pairs = profile.correlation_pairs(kept_train(spark, base_dir), CLAIM_CONTINUOUS)
    order = KEPT_CONTINUOUS + [c for c in CLAIM_CONTINUOUS if c not in KEPT_CONTINUOUS]
    partners = correlated_partners(pairs, order, threshold)
    rows = [(c, c in partners, *partners.get(c, (None, None))) for c in order]
    return spark.createDataFrame(rows, "column string, dropped boolean, partner string, r double")


def run_claims_prune_correlated(spark: SparkSession, base_dir: str, out_dir: str, threshold: float = 0.8) -> list[str]:
    """Write the clean training and scoring claims without the correlated columns; return those columns."""
    dropped = [r["column"] for r in claims_prune_correlated(spark, base_dir, threshold).where("dropped").collect()]
    for name, claims in zip(("train", "test"), kept_claims(spark, base_dir)):
        write_parquet(claims.drop(*dropped), f"{out_dir}/{name}")
    return dropped


def _level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column and non-null raw value: row counts in the kept training and scoring claims."""
    return level_counts_from(*kept_claims(spark, base_dir))


def level_counts_from(train: DataFrame, test: DataFrame, columns=CLAIM_CATEGORICALS) -> DataFrame:
    """Per column and non-null value: row counts in ``train`` and ``test``."""
    long = profile.long_values(train, columns, value_type="string", value="level").withColumn(
        "_train", F.lit(1)).unionByName(
        profile.long_values(test, columns, value_type="string", value="level").withColumn("_train", F.lit(0)))
    return long.where(F.col("level").isNotNull()).groupBy("column", "level").agg(
        F.sum("_train").alias("train_count"), F.sum(1 - F.col("_train")).alias("test_count"))


def claims_level_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw levels present only in training claims or only in scoring claims, with their counts."""
    counts = _level_counts(spark, base_dir)
    return counts.where((F.col("train_count") == 0) | (F.col("test_count") == 0)).select(
        "column", "level",
        F.when(F.col("test_count") == 0, "train_only").otherwise("test_only").alias("side"),
        F.when(F.col("test_count") == 0, F.col("train_count")).otherwise(F.col("test_count")).alias("count"),
    )


def claims_level_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The categorical cleaning plan fitted on training claims, one row per column and raw level.

    A column is dropped when one level holds strictly more than 99% of training rows. Levels holding
    at most 1% become 'rare'; a resulting level seen in only one of the two tables becomes null.
    All work is on the (column, level) count table, which is bounded by the number of levels.
    """
    return level_plan_from(*kept_claims(spark, base_dir))


def level_plan_from(train: DataFrame, test: DataFrame, columns=CLAIM_CATEGORICALS) -> DataFrame:
    """The cleaning plan of ``columns`` from training and scoring rows (see :func:`claims_level_plan`)."""
    train_rows = train.count()
    counts = level_counts_from(train, test, columns)
    share = F.col("train_count") / F.lit(float(train_rows))
    by_column = Window.partitionBy("column")
    planned = counts.withColumn("dropped", F.max(share).over(by_column) > NEAR_CONSTANT_SHARE).withColumn(
        "_mapped", F.when(share > RARE_SHARE, F.col("level")).otherwise(F.lit("rare")))
    by_mapped = Window.partitionBy("column", "_mapped")
    in_both = (F.sum("train_count").over(by_mapped) > 0) & (F.sum("test_count").over(by_mapped) > 0)
    return planned.withColumn(
        "cleaned", F.when(~F.col("dropped") & in_both, F.col("_mapped"))).select(
        "column", "level", "train_count", "test_count", "dropped", "cleaned")


def design_layout(plan_rows) -> tuple[list[tuple[str, str, list[str]]], list[str]]:
    """From collected plan rows: (column, cleaned level, raw levels) per indicator, and feature names.

    Kept columns come in column-number order, cleaned levels in code-point order.
    """
    groups: dict[str, dict[str, list[str]]] = {}
    for r in plan_rows:
        if r["dropped"] or r["cleaned"] is None:
            continue
        groups.setdefault(r["column"], {}).setdefault(r["cleaned"], []).append(r["level"])
    order = sorted(groups, key=lambda c: int(c[3:]))
    indicators = [(c, lvl, sorted(groups[c][lvl])) for c in order for lvl in sorted(groups[c])]
    names = [f"{c}_{lvl}" for c, lvl, _ in indicators] + KEPT_CONTINUOUS
    return indicators, names


def claims_design(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    """Encoded claims (id, source, features, target) and the ordered feature names.

    The plan is a few thousand (column, level) rows, collected once; each indicator is an ``isin``
    over the raw levels that map to it, so encoding is a single projection.
    """
    train, test = (materialize(t) for t in kept_claims(spark, base_dir))
    plan_rows = level_plan_from(train, test).where(~F.col("dropped") & F.col("cleaned").isNotNull()).collect()
    indicators, names = design_layout(plan_rows)
    entries = [F.col(c).isin(raws).cast("double") for c, _, raws in indicators]
    entries = [F.coalesce(e, F.lit(0.0)) for e in entries] + [F.col(c) for c in KEPT_CONTINUOUS]
    feats = F.array(*entries).alias("features")
    target = F.log(F.col("loss") + LOSS_SHIFT).alias("target")
    out = train.select("id", F.lit("train").alias("source"), feats, target).unionByName(
        test.select("id", F.lit("test").alias("source"), feats, F.lit(None).cast("double").alias("target")))
    return out, names


def claims_design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """One encoded feature array per kept claim, same layout for both tables, with the training target."""
    return claims_design(spark, base_dir)[0]


def run_claims_design_matrix(spark: SparkSession, base_dir: str, out_dir: str) -> list[str]:
    """Write the encoded training and scoring tables and the ordered feature names."""
    matrix, names = claims_design(spark, base_dir)
    write_parquet(matrix, f"{out_dir}/encoded", partition_by=["source"])
    write_parquet(spark.createDataFrame(list(enumerate(names)), "position int, name string"), f"{out_dir}/feature_names")
    return names


def claims_kfold_assign(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten contiguous folds of training claims in id order, earlier folds one row larger."""
    return splits.contiguous_folds(kept_train(spark, base_dir).select("id"), "id", k)


def claims_loss_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skewness of the loss before and after ``ln(loss + 200)``, with the mean and sd of the log."""
    t = kept_train(spark, base_dir).select("loss", F.log(F.col("loss") + LOSS_SHIFT).alias("lg"))
    return t.agg(F.count(F.lit(1)).alias("n"), bias_adjusted_skew("loss").alias("skew_loss"),
                 bias_adjusted_skew("lg").alias("skew_log"), F.avg("lg").alias("mean_log"),
                 sample_std("lg").alias("std_log"))


def claims_histograms(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bin counts for each continuous column and the loss."""
    return profile.histograms(kept_train(spark, base_dir), CLAIM_CONTINUOUS + ["loss"], bins)


def claims_box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers for each continuous column and the loss."""
    return profile.box_summary(kept_train(spark, base_dir), CLAIM_CONTINUOUS + ["loss"])


def fair_gradient(residual, c: float = FAIR_C):
    """Gradient and second derivative of the fair loss at residual ``x = prediction - label``."""
    denom = F.abs(residual) + F.lit(c)
    return F.lit(c) * residual / denom, F.lit(c * c) / (denom * denom)


def claims_fair_gradient(spark: SparkSession, base_dir: str, c: float = FAIR_C) -> DataFrame:
    """Fair-loss gradient and Hessian of every training claim against the mean target as prediction."""
    t = kept_train(spark, base_dir).select("id", F.log(F.col("loss") + LOSS_SHIFT).alias("target"))
    mean_target = t.agg(F.avg("target")).first()[0]
    x = F.lit(mean_target) - F.col("target")
    grad, hess = fair_gradient(x, c)
    return t.select("id", x.alias("residual"), grad.alias("grad"), hess.alias("hess"))


def _complete_fit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = kept_train(spark, base_dir)
    cond = F.lit(True)
    for c in KEPT_CONTINUOUS:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond).select(*KEPT_CONTINUOUS, F.log(F.col("loss") + LOSS_SHIFT).alias("target"))


def claims_linear_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least squares with intercept of the log-shifted loss on the ten kept continuous columns."""
    from kestrel.ml.linear import gram_statistics, ols_from_gram

    stats = gram_statistics(_complete_fit_rows(spark, base_dir), KEPT_CONTINUOUS, "target")
    coef = ols_from_gram(stats)
    terms = ["intercept"] + KEPT_CONTINUOUS
    return spark.createDataFrame([(t, float(v)) for t, v in zip(terms, coef)], "term string, coef double")


def claims_penalized_fits(spark: SparkSession, base_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge (RSS + alpha |b|^2) and lasso (RSS / 2n + alpha |b|_1) fits; intercepts unpenalised."""
    from kestrel.ml.linear import gram_statistics, lasso_from_gram, ridge_from_gram

    stats = gram_statistics(_complete_fit_rows(spark, base_dir), KEPT_CONTINUOUS, "target")
    terms = ["intercept"] + KEPT_CONTINUOUS
    rows = [("ridge", t, float(v)) for t, v in zip(terms, ridge_from_gram(stats, alpha))]
    rows += [("lasso", t, float(v)) for t, v in zip(terms, lasso_from_gram(stats, alpha))]
    return spark.createDataFrame(rows, "model string, term string, coef double")


def claims_knn_regressor(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Predicted loss of each scoring claim: mean loss of its k nearest training claims."""
    from kestrel.operators.neighbors import exact_knn

    train, test = kept_claims(spark, base_dir)
    complete = F.lit(True)
    for c in KEPT_CONTINUOUS:
        complete = complete & F.col(c).isNotNull()
    feats = F.array(*[F.col(c) for c in KEPT_CONTINUOUS]).alias("features")
    points = train.where(complete).select(F.col("id").alias("pid"), feats, "loss")
    queries = test.where(complete).select(F.col("id").alias("qid"), feats)
    pairs = exact_knn(queries, points.select("pid", "features"), k)
    scored = pairs.join(points.select("pid", "loss"), "pid")
    return scored.groupBy(F.col("qid").alias("id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "pid"))), lambda s: s["pid"]).alias("neighbour_ids"),
        F.max("distance").alias("max_distance"),
        F.avg("loss").alias("loss_pred"),
    )


def _dedup(table: str) -> str:
    return f"(SELECT DISTINCT ON (id) * FROM {table})"


_TRAIN_SQL = (
    f"SELECT * FROM {_dedup('claim_train')} t WHERE loss IS NOT NULL AND loss > 0 "
    "AND id NOT IN (SELECT id FROM claim_test)"
)
_TEST_SQL = f"SELECT * FROM {_dedup('claim_test')} s WHERE id NOT IN (SELECT id FROM claim_train)"
_NCAT = " + ".join(f"({c} IS NOT NULL)::INTEGER" for c in CLAIM_CATEGORICALS)
_NCONT = " + ".join(f"({c} IS NOT NULL)::INTEGER" for c in CLAIM_CONTINUOUS)

CLAIMS_INGEST_SQL = (
    f"SELECT id, 'train' AS source, loss, ({_NCAT})::INTEGER AS n_cat, ({_NCONT})::INTEGER AS n_cont FROM ({_TRAIN_SQL}) "
    f"UNION ALL SELECT id, 'test', NULL::DOUBLE, ({_NCAT})::INTEGER, ({_NCONT})::INTEGER FROM ({_TEST_SQL})"
)

_NUM_COLS = CLAIM_CONTINUOUS + ["loss"]
CLAIMS_NUMERIC_PROFILE_SQL = f"WITH t AS ({_TRAIN_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, count(*) - count({c}) AS n_null, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, max({c}) AS max, "
    f"CASE WHEN count({c}) >= 3 AND stddev_pop({c}) > 0 THEN skewness({c}) END AS skew FROM t"
    for c in _NUM_COLS
)

_CAT_LONG = " UNION ALL ".join(f"SELECT '{c}' AS col, {c} AS level FROM t" for c in CLAIM_CATEGORICALS)
CLAIMS_LEVEL_FREQUENCIES_SQL = (
    f"WITH t AS ({_TRAIN_SQL}), n AS (SELECT count(*) AS total FROM t), long AS ({_CAT_LONG}), "
    "c AS (SELECT col, level, count(*) AS count FROM long WHERE level IS NOT NULL GROUP BY col, level) "
    "SELECT col AS \"column\", level, count, 100.0 * count / (SELECT total FROM n) AS pct, "
    "row_number() OVER (PARTITION BY col ORDER BY count DESC, level)::INTEGER AS rank, "
    "(count(*) OVER (PARTITION BY col))::INTEGER AS n_levels FROM c"
)

CLAIMS_CORRELATED_PAIRS_SQL = f"WITH t AS ({_TRAIN_SQL}), " + "p AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count_if({a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count_if({a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND stddev_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND stddev_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
    f"THEN corr({a}, {b}) END AS r FROM t"
    for i, a in enumerate(CLAIM_CONTINUOUS) for b in CLAIM_CONTINUOUS[i + 1:]
) + ") SELECT col_a, col_b, n, r, coalesce(abs(r) > 0.8, false) AS high FROM p"

_BOTH_LONG = (
    " UNION ALL ".join(f"SELECT '{c}' AS col, {c} AS level, 1 AS tr FROM t" for c in CLAIM_CATEGORICALS)
    + " UNION ALL "
    + " UNION ALL ".join(f"SELECT '{c}' AS col, {c} AS level, 0 AS tr FROM s" for c in CLAIM_CATEGORICALS)
)
_LEVEL_COUNTS_SQL = (
    f"t AS ({_TRAIN_SQL}), s AS ({_TEST_SQL}), long AS ({_BOTH_LONG}), "
    "lc AS (SELECT col, level, sum(tr) AS train_count, sum(1 - tr) AS test_count FROM long WHERE level IS NOT NULL "
    "GROUP BY col, level)"
)
CLAIMS_LEVEL_DIFFERENCE_SQL = (
    f"WITH {_LEVEL_COUNTS_SQL} SELECT col AS \"column\", level, "
    "CASE WHEN test_count = 0 THEN 'train_only' ELSE 'test_only' END AS side, "
    "CASE WHEN test_count = 0 THEN train_count ELSE test_count END AS count FROM lc "
    "WHERE train_count = 0 OR test_count = 0"
)
CLAIMS_LEVEL_PLAN_SQL = (
    f"WITH {_LEVEL_COUNTS_SQL}, n AS (SELECT count(*) AS total FROM t), "
    "p AS (SELECT *, max(train_count / (SELECT total FROM n)) OVER (PARTITION BY col) > 0.99 AS dropped, "
    "CASE WHEN train_count / (SELECT total FROM n) > 0.01 THEN level ELSE 'rare' END AS mapped FROM lc) "
    "SELECT col AS \"column\", level, train_count, test_count, dropped, "
    "CASE WHEN NOT dropped AND sum(train_count) OVER (PARTITION BY col, mapped) > 0 "
    "AND sum(test_count) OVER (PARTITION BY col, mapped) > 0 THEN mapped END AS cleaned FROM p"
)

CLAIMS_KFOLD_ASSIGN_SQL = (
    f"WITH t AS ({_TRAIN_SQL}), r AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos, count(*) OVER () AS n FROM t), "
    "q AS (SELECT id, pos, n // 10 AS q, n % 10 AS rem FROM r) "
    "SELECT id, (CASE WHEN pos < rem * (q + 1) THEN pos // (q + 1) + 1 "
    "ELSE (pos - rem * (q + 1)) // q + rem + 1 END)::INTEGER AS fold FROM q"
)

CLAIMS_LOSS_SKEW_SQL = (
    f"WITH t AS (SELECT loss, ln(loss + 200) AS lg FROM ({_TRAIN_SQL})) "
    "SELECT count(*) AS n, CASE WHEN count(loss) >= 3 AND stddev_pop(loss) > 0 THEN skewness(loss) END AS skew_loss, "
    "CASE WHEN count(lg) >= 3 AND stddev_pop(lg) > 0 THEN skewness(lg) END AS skew_log, avg(lg) AS mean_log, "
    "stddev_samp(lg) AS std_log FROM t"
)


def _hist_bin_sql() -> str:
    steps = " + ".join(f"CASE WHEN v >= lo + {b} * w THEN 1 ELSE 0 END" for b in range(1, 10))
    return f"CASE WHEN w = 0 THEN 1 ELSE 1 + {steps} END"


_NUM_LONG = " UNION ALL ".join(f"SELECT '{c}' AS col, {c} AS v FROM t WHERE {c} IS NOT NULL" for c in _NUM_COLS)
CLAIMS_HISTOGRAMS_SQL = (
    f"WITH t AS ({_TRAIN_SQL}), long AS ({_NUM_LONG}), "
    "r AS (SELECT col, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 10.0 AS w FROM long GROUP BY col), "
    f"b AS (SELECT long.col, {_hist_bin_sql()} AS bin FROM long JOIN r USING (col)), "
    "c AS (SELECT col, bin, count(*) AS count FROM b GROUP BY col, bin), "
    "g AS (SELECT col, lo, w, x.bin FROM r, (SELECT range::INTEGER AS bin FROM range(1, 11)) x) "
    "SELECT g.col AS \"column\", g.bin::INTEGER AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, "
    "coalesce(c.count, 0) AS count FROM g LEFT JOIN c ON g.col = c.col AND g.bin = c.bin"
)

CLAIMS_BOX_SUMMARY_SQL = (
    f"WITH t AS ({_TRAIN_SQL}), long AS ({_NUM_LONG}), "
    "q AS (SELECT col, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 "
    "FROM long GROUP BY col), f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q) "
    "SELECT f.col AS \"column\", q1, median, q3, iqr, min(v) FILTER (WHERE v >= lo) AS lower_whisker, "
    "max(v) FILTER (WHERE v <= hi) AS upper_whisker, count_if(v < lo) AS n_low, count_if(v > hi) AS n_high "
    "FROM long JOIN f USING (col) GROUP BY f.col, q1, median, q3, iqr"
)

CLAIMS_FAIR_GRADIENT_SQL = (
    f"WITH t AS (SELECT id, ln(loss + 200) AS target FROM ({_TRAIN_SQL})), "
    "x AS (SELECT id, (SELECT avg(target) FROM t) - target AS residual FROM t) "
    "SELECT id, residual, 0.7 * residual / (abs(residual) + 0.7) AS grad, "
    "0.49 / ((abs(residual) + 0.7) * (abs(residual) + 0.7)) AS hess FROM x"
)

_KNN_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in KEPT_CONTINUOUS)
_KNN_DIST = " + ".join(f"(s.{c} - t.{c}) * (s.{c} - t.{c})" for c in KEPT_CONTINUOUS)
CLAIMS_KNN_REGRESSOR_SQL = (
    f"WITH t AS (SELECT * FROM ({_TRAIN_SQL}) WHERE {_KNN_COMPLETE}), s AS (SELECT * FROM ({_TEST_SQL}) WHERE {_KNN_COMPLETE}), "
    f"d AS (SELECT s.id AS qid, t.id AS pid, t.loss, sqrt({_KNN_DIST}) AS dist FROM s, t), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY dist, pid) AS rk FROM d) "
    "SELECT qid AS id, list(pid ORDER BY rk) AS neighbour_ids, max(dist) AS max_distance, avg(loss) AS loss_pred "
    "FROM r WHERE rk <= 5 GROUP BY qid"
)

