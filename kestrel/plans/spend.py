"""Wholesale customer segmentation: log spend, outliers, principal components and mixture segments.

The flow: validate the six spend columns and take natural logs; flag Tukey outliers per category;
fit PCA on the log spend of the non-outliers; cluster the two-component projection with Gaussian
mixtures and pick the segment count by silhouette; map segment centres back to spend units and
compare them with the held-out sales channel.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import profile
from kestrel.operators.quantiles import exact_quantiles
from kestrel.operators.splits import seeded_positions
from kestrel.sources.schemas import SPEND_COLUMNS
from kestrel.session import materialize
from kestrel.sources.tables import read_table, table_path, write_parquet

LOG_COLUMNS = [f"log_{c.lower()}" for c in SPEND_COLUMNS]


def _valid_condition():
    cond = F.lit(True)
    for c in SPEND_COLUMNS:
        cond = cond & F.col(c).isNotNull() & (F.col(c) > 0)
    return cond


def spend_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with all six spend values present and positive, raw columns plus Channel."""
    raw = read_table(spark, base_dir, "wholesale_spend")
    return raw.where(_valid_condition()).select("customer_id", "Channel", *SPEND_COLUMNS)


def spend_log_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per valid customer with ``log_x = ln(x)`` for each spend column."""
    valid = spend_customers(spark, base_dir)
    return valid.select("customer_id", *[F.log(F.col(c).cast("double")).alias(l) for c, l in zip(SPEND_COLUMNS, LOG_COLUMNS)])


def run_spend_log_table(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write the log-spend table, the held-out channel labels and the quarantine; return row counts."""
    raw = read_table(spark, base_dir, "wholesale_spend")
    reason = F.concat_ws("; ", *[
        F.when(F.col(c).isNull(), F.lit(f"{c} is null")).when(F.col(c) <= 0, F.lit(f"{c} is not positive"))
        for c in SPEND_COLUMNS
    ])
    write_parquet(raw.where(~_valid_condition()).withColumn("reason", reason), f"{out_dir}/quarantine")
    write_parquet(spend_log_table(spark, base_dir), f"{out_dir}/log_spend")
    write_parquet(spend_customers(spark, base_dir).select("customer_id", "Channel"), f"{out_dir}/channel_labels")
    counts = raw.agg(F.count(F.lit(1)).alias("read"), F.count_if(_valid_condition()).alias("kept")).first()
    return {"read": counts["read"], "kept": counts["kept"], "quarantined": counts["read"] - counts["kept"]}


def spend_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of raw spend per category."""
    valid = spend_customers(spark, base_dir)
    summary = profile.numeric_summary(valid, SPEND_COLUMNS, probs=[0.25, 0.5, 0.75])
    return summary.select("column", "n", "mean", "std", "min", F.col("q0").alias("p25"), F.col("q1").alias("p50"),
                          F.col("q2").alias("p75"), "max")


def spend_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r for the 15 pairs of log spend columns."""
    pairs = profile.correlation_pairs(spend_log_table(spark, base_dir), LOG_COLUMNS)
    return pairs.select("col_a", "col_b", "r")


def tukey_fences(log_table: DataFrame, step: float = 1.5) -> dict:
    """Per log column ``(low fence, high fence)`` from exact quartiles of all given rows.

    The result is six pairs of numbers: fitted state small enough to keep on the driver.
    """
    long = profile.long_values(log_table, LOG_COLUMNS)
    quarts = exact_quantiles(long, ["column"], "value", [0.25, 0.75]).collect()
    fences = {}
    for row in quarts:
        width = step * (row["q1"] - row["q0"])
        fences[row["column"]] = (row["q0"] - width, row["q1"] + width)
    return fences


def flag_outliers(log_table: DataFrame, fences: dict) -> DataFrame:
    """Add ``n_flags`` and ``flagged`` (log column names outside their fences, in column order)."""
    flags = []
    for c in LOG_COLUMNS:
        lo, hi = fences.get(c, (None, None))
        if lo is None:
            flags.append(F.lit(None).cast("string"))
        else:
            flags.append(F.when((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi)), F.lit(c)))
    flagged = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return log_table.withColumn("flagged", flagged).withColumn("n_flags", F.size("flagged").cast("int"))


def spend_tukey_outliers(spark: SparkSession, base_dir: str, min_flags: int = 1) -> DataFrame:
    """Customers whose log spend is outside the Tukey fences in at least ``min_flags`` categories."""
    logs = spend_log_table(spark, base_dir)
    flagged = flag_outliers(logs, tukey_fences(logs))
    return flagged.where(F.col("n_flags") >= min_flags).select("customer_id", "n_flags", "flagged")


def spend_channel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and mean raw spend per held-out sales channel."""
    valid = spend_customers(spark, base_dir)
    return valid.groupBy("Channel").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in SPEND_COLUMNS])


def spend_kernel_density(spark: SparkSession, base_dir: str, points: int = 1000) -> DataFrame:
    """Gaussian kernel density of every log spend column on a fixed grid of ``points``."""
    return profile.kernel_density(spend_log_table(spark, base_dir), LOG_COLUMNS, points)


def spend_pair_density(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Ten-by-ten equal-width bin counts for each pair of log spend columns."""
    return profile.pair_density(spend_log_table(spark, base_dir), LOG_COLUMNS, bins)


_VALID_SQL = " AND ".join(f"{c} IS NOT NULL AND {c} > 0" for c in SPEND_COLUMNS)
_LOGS_SQL = ", ".join(f"ln({c}::DOUBLE) AS {l}" for c, l in zip(SPEND_COLUMNS, LOG_COLUMNS))

LOG_SPEND_SQL = f"SELECT customer_id, {_LOGS_SQL} FROM wholesale_spend WHERE {_VALID_SQL}"

SPEND_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, "
    f"max({c})::DOUBLE AS max FROM wholesale_spend WHERE {_VALID_SQL}"
    for c in SPEND_COLUMNS
)

SPEND_PAIR_CORRELATION_SQL = f"WITH l AS ({LOG_SPEND_SQL}) " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 "
    f"THEN corr({a}, {b}) END AS r FROM l"
    for i, a in enumerate(LOG_COLUMNS) for b in LOG_COLUMNS[i + 1:]
)

TUKEY_OUTLIERS_SQL = (
    f"WITH l AS ({LOG_SPEND_SQL}), "
    "q AS (SELECT " + ", ".join(
        f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in LOG_COLUMNS) + " FROM l), "
    "f AS (SELECT l.customer_id, list_filter([" + ", ".join(
        f"CASE WHEN {c} < q1_{c} - 1.5 * (q3_{c} - q1_{c}) OR {c} > q3_{c} + 1.5 * (q3_{c} - q1_{c}) THEN '{c}' END"
        for c in LOG_COLUMNS) + "], lambda x: x IS NOT NULL) AS flagged FROM l, q) "
    "SELECT customer_id, len(flagged)::INTEGER AS n_flags, flagged FROM f WHERE len(flagged) >= 1"
)

CHANNEL_PROFILE_SQL = (
    "SELECT Channel, count(*) AS n, " + ", ".join(f"avg({c}) AS {c}" for c in SPEND_COLUMNS)
    + f" FROM wholesale_spend WHERE {_VALID_SQL} GROUP BY Channel"
)

_KDE_STATS = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) AS n, min({c}) AS lo, max({c}) AS hi, stddev_samp({c}) AS s FROM l"
    for c in LOG_COLUMNS
)
_KDE_VALUES = " UNION ALL ".join(f"SELECT '{c}' AS column, {c} AS v FROM l" for c in LOG_COLUMNS)
KERNEL_DENSITY_SQL = (
    f"WITH l AS ({LOG_SPEND_SQL}), st AS ({_KDE_STATS}), "
    "g AS (SELECT \"column\", i::INTEGER AS i, n, s * pow(n::DOUBLE, -0.2) AS h, "
    "lo - (hi - lo) / 2 + i * (2 * (hi - lo)) / 999.0 AS x FROM st, range(1000) r(i)), "
    f"v AS ({_KDE_VALUES}) "
    "SELECT g.\"column\", g.i, g.x, CASE WHEN g.h > 0 THEN sum(exp(-pow(g.x - v.v, 2) / (2 * pow(g.h, 2))) "
    "/ (g.n * g.h * sqrt(2 * pi()))) END AS density FROM g JOIN v ON g.\"column\" = v.\"column\" GROUP BY g.\"column\", g.i, g.x, g.h"
)


def _bin_sql(c: str) -> str:
    w = f"((hi_{c} - lo_{c}) / 10.0)"
    steps = " + ".join(f"CASE WHEN {c} >= lo_{c} + {b} * {w} THEN 1 ELSE 0 END" for b in range(1, 10))
    return f"CASE WHEN hi_{c} = lo_{c} THEN 1 ELSE 1 + {steps} END"


PAIR_DENSITY_SQL = (
    f"WITH l AS ({LOG_SPEND_SQL}), r AS (SELECT "
    + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in LOG_COLUMNS) + " FROM l), "
    "b AS (SELECT " + ", ".join(f"{_bin_sql(c)} AS {c}" for c in LOG_COLUMNS) + " FROM l, r) "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, {a}::INTEGER AS bin_a, {b}::INTEGER AS bin_b, count(*) AS count "
        f"FROM b GROUP BY {a}, {b}"
        for i, a in enumerate(LOG_COLUMNS) for b in LOG_COLUMNS[i + 1:]
    )
)


SEGMENT_COUNTS = list(range(2, 8))
DIMENSIONS = ["Dimension 1", "Dimension 2", "Dimension 3", "Dimension 4", "Dimension 5", "Dimension 6"]


class SpendFit:
    """The fitted segmentation chain of one input folder: fences, PCA and the projection.

    Each step is fitted once and shared by the queries built on it; the fitted state is a handful of
    numbers (fences, means, a 6 x 6 basis), and the projected rows stay a lazy, cached DataFrame.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        from kestrel.ml.pca import covariance, principal_components

        self.spark, self.base_dir = spark, base_dir
        logs = materialize(spend_log_table(spark, base_dir))
        self.fences = tukey_fences(logs)
        self.flagged = flag_outliers(logs, self.fences)
        self.inputs = self.flagged.where(F.col("n_flags") == 0).select("customer_id", *LOG_COLUMNS).cache()
        self.means, cov, _ = covariance(self.inputs, LOG_COLUMNS)
        self.values, self.vectors = principal_components(cov)
        self.projection = materialize(self.inputs.select("customer_id", *self.coordinates()))
        self.segment_models: dict = {}

    def coordinates(self) -> list[Column]:
        """A customer's first two principal coordinates, from the log spend columns."""
        dims = []
        for k in range(2):
            expr = F.lit(0.0)
            for c, m, w in zip(LOG_COLUMNS, self.means, self.vectors[k]):
                expr = expr + (F.col(c) - F.lit(float(m))) * F.lit(float(w))
            dims.append(expr.alias(f"dim{k + 1}"))
        return dims


_FITS: dict[tuple, SpendFit] = {}


def _input_signature(base_dir: str) -> tuple | None:
    """Size and modification time of the spend table when it is a local file, else None."""
    import os

    path = table_path(base_dir, "wholesale_spend")
    if "://" in path and not path.startswith("file:"):
        return None
    local = path[len("file:"):] if path.startswith("file:") else path
    if not os.path.exists(local):
        return None
    stat = os.stat(local)
    return (stat.st_size, stat.st_mtime_ns)


def fit_spend_pca(spark: SparkSession, base_dir: str) -> SpendFit:
    """The fitted chain for ``base_dir``, reused within the session while the input file is unchanged."""
    signature = _input_signature(base_dir)
    if signature is None:
        return SpendFit(spark, base_dir)
    key = (spark.sparkContext.applicationId, base_dir, signature)
    if key not in _FITS:
        _FITS[key] = SpendFit(spark, base_dir)
    return _FITS[key]


def spend_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explained variance ratio (4 places, half to even) and loadings of each principal component."""
    fit = fit_spend_pca(spark, base_dir)
    values, vectors = fit.values, fit.vectors
    total = float(values.sum())
    rows = [(DIMENSIONS[i], float(values[i] / total), *[float(x) for x in vectors[i]]) for i in range(len(values))]
    names = [c[len("log_"):] for c in LOG_COLUMNS]
    schema = "dimension string, _ratio double, " + ", ".join(f"{c} double" for c in names)
    out = spark.createDataFrame(rows, schema)
    return out.select("dimension", F.bround("_ratio", 4).alias("variance_ratio"), *names)


def projection_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_spend_pca(spark, base_dir).projection


def spend_pca_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """First two principal coordinates of each non-outlier customer's centred log spend."""
    return projection_frame(spark, base_dir)


def _silhouette_points(df: DataFrame, label_cols: list[str]) -> DataFrame:
    return df.select(F.col("customer_id").alias("id"), F.array("dim1", "dim2").alias("features"),
                     F.array(*[F.col(c).cast("int") for c in label_cols]).alias("labels"))


def segment_model(spark: SparkSession, base_dir: str, ks=None, fit: SpendFit | None = None):
    """Fit mixtures for every k, score each by silhouette and pick k (smaller k wins ties).

    Returns the labelled projection, the chosen k, the silhouette table rows and the mixtures with
    their components in segment order.
    """
    from kestrel.ml.mixture import assign_components, fit_diagonal_mixtures
    from kestrel.operators.silhouette import mean_silhouette

    ks = list(ks or SEGMENT_COUNTS)
    fit = fit or fit_spend_pca(spark, base_dir)
    cache_key = tuple(ks)
    if cache_key in fit.segment_models:
        return fit.segment_models[cache_key]
    proj = fit.projection
    models = fit_diagonal_mixtures(proj, ["dim1", "dim2"], ks)
    for model in models.values():
        order = np.argsort(model["mu"][:, 0], kind="stable")
        model.update({part: model[part][order] for part in ("w", "mu", "var")})
    labelled = assign_components(proj, ["dim1", "dim2"], models)
    labelled = materialize(labelled)
    scores = mean_silhouette(_silhouette_points(labelled, [f"component_{k}" for k in ks]), len(ks)).collect()
    table = sorted(((ks[r["labeling"]], r["silhouette"]) for r in scores), key=lambda t: t[0])
    best_k = max(table, key=lambda t: (t[1], -t[0]))[0]
    fit.segment_models[cache_key] = (labelled, best_k, table, models)
    return fit.segment_models[cache_key]


def spend_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's segment under the mixture whose segment count has the best silhouette."""
    labelled, best_k, _, _ = segment_model(spark, base_dir)
    return labelled.select("customer_id", F.lit(best_k).alias("k"), F.col(f"component_{best_k}").alias("segment"))


def run_spend_segments(spark: SparkSession, base_dir: str, out_dir: str) -> int:
    """Write the segments, the silhouette per k table and the mixture means per segment."""
    labelled, best_k, table, models = segment_model(spark, base_dir)
    write_parquet(labelled.select("customer_id", F.lit(best_k).alias("k"),
                                  F.col(f"component_{best_k}").alias("segment")), f"{out_dir}/segments")
    write_parquet(spark.createDataFrame(table, "k int, silhouette double"), f"{out_dir}/silhouette_by_k")
    rows = [(k, s, float(m[0]), float(m[1])) for k, model in models.items() for s, m in enumerate(model["mu"])]
    write_parquet(spark.createDataFrame(rows, "k int, segment int, dim1 double, dim2 double"), f"{out_dir}/mixture_means")
    return best_k


def spend_segment_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment centres mapped back to spend units, beside the overall average customer."""
    fit = fit_spend_pca(spark, base_dir)
    means_log, vectors = fit.means, fit.vectors
    _, best_k, _, models = segment_model(spark, base_dir, fit=fit)
    rows = []
    for s, (d1, d2) in enumerate(models[best_k]["mu"]):
        logs = means_log + d1 * vectors[0] + d2 * vectors[1]
        rows.append((f"Segment {s}", *[float(np.exp(v)) for v in logs]))
    centres = spark.createDataFrame(rows, "segment string, " + ", ".join(f"{c} double" for c in SPEND_COLUMNS))
    average = spend_customers(spark, base_dir).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in SPEND_COLUMNS]) \
        .select(F.lit("Average").alias("segment"), *SPEND_COLUMNS)
    return centres.unionByName(average).select("segment", *[F.bround(c, 0).alias(c) for c in SPEND_COLUMNS])


def spend_test_groups(spark: SparkSession, base_dir: str, seed: int = 1) -> DataFrame:
    """Every valid customer's segment, outliers included, with each segment dealt into control and test customers.

    Outliers get the segment that the mixture of the other customers gives them. Within a segment,
    customers alternate between the arms in a seeded order of their ids.
    """
    from kestrel.ml.mixture import assign_components

    fit = fit_spend_pca(spark, base_dir)
    _, best_k, _, models = segment_model(spark, base_dir, fit=fit)
    placed = fit.flagged.select("customer_id", (F.col("n_flags") > 0).alias("outlier"), *fit.coordinates())
    placed = assign_components(placed, ["dim1", "dim2"], {best_k: models[best_k]})
    segments = materialize(placed.select("customer_id", "outlier", F.col(f"component_{best_k}").alias("segment")))
    dealt = seeded_positions(segments, "customer_id", f"arm-{seed}", ["segment"], "_pos")
    arm = F.when(F.col("_pos") % 2 == 0, "control").otherwise("test")
    return dealt.select("customer_id", "outlier", "segment", arm.alias("arm"))


def run_spend_test_groups(spark: SparkSession, base_dir: str, out_dir: str, seed: int = 1) -> str:
    """Write the groups, and the customers and mean spend of each segment and arm to show that arms are comparable."""
    groups = materialize(spend_test_groups(spark, base_dir, seed))
    write_parquet(groups, f"{out_dir}/groups")
    means = spend_customers(spark, base_dir).join(groups, "customer_id").groupBy("segment", "arm").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(c) for c in SPEND_COLUMNS])
    return write_parquet(means, f"{out_dir}/arms")


def spend_channel_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silhouette of the held-out sales channel as a grouping of the projected customers."""
    from kestrel.operators.silhouette import mean_silhouette

    proj = projection_frame(spark, base_dir)
    labels = spend_customers(spark, base_dir).select("customer_id", "Channel")
    points = _silhouette_points(proj.join(labels, "customer_id"), ["Channel"])
    return mean_silhouette(points, 1).select("n", "silhouette")


def spend_segment_channel_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per (segment, channel), the share within the segment and the majority channel."""
    from pyspark.sql import Window

    segments = spend_segments(spark, base_dir)
    labels = spend_customers(spark, base_dir).select("customer_id", "Channel")
    counts = segments.join(labels, "customer_id").groupBy("segment", "Channel").agg(F.count(F.lit(1)).alias("n"))
    seg = Window.partitionBy("segment")
    ranked = Window.partitionBy("segment").orderBy(F.desc("n"), F.asc("Channel"))
    return counts.select("segment", "Channel", "n", (F.col("n") / F.sum("n").over(seg)).alias("share"),
                         (F.row_number().over(ranked) == 1).alias("majority"))


def spend_tracked_customers(spark: SparkSession, base_dir: str, ids: list[int]) -> DataFrame:
    """Follow the listed customers (in list order, repeats allowed) through the segmentation steps."""
    raw = read_table(spark, base_dir, "wholesale_spend")
    wanted = spark.createDataFrame([(i + 1, int(c)) for i, c in enumerate(ids)], "pos int, customer_id long")
    fit = fit_spend_pca(spark, base_dir)
    flagged = fit.flagged.select("customer_id", "n_flags")
    proj = fit.projection
    base = F.broadcast(wanted).join(raw, "customer_id")
    return (
        base.join(flagged, "customer_id", "left")
        .join(proj, "customer_id", "left")
        .select(
            "pos", "customer_id", F.array(*[F.col(c) for c in SPEND_COLUMNS]).alias("raw"),
            _valid_condition().alias("valid"),
            F.when(_valid_condition(), F.coalesce(F.col("n_flags"), F.lit(0))).cast("int").alias("n_flags"),
            "dim1", "dim2",
        )
    )


def spend_feature_relevance(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """R squared of a regression tree predicting each spend column from the other five.

    The six trees are independent and are trained concurrently as separate Spark jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor

    valid = spend_customers(spark, base_dir).select("customer_id", *[F.col(c).cast("double").alias(c) for c in SPEND_COLUMNS])
    n = valid.count()
    n_test = -(-n // 4)
    ranked = seeded_positions(valid, "customer_id", f"relevance-{seed}", [], "_pos")
    data = ranked.withColumn("_test", F.col("_pos") < n_test).cache()

    def one(target: str) -> tuple:
        others = [c for c in SPEND_COLUMNS if c != target]
        assembled = VectorAssembler(inputCols=others, outputCol="_x").transform(data)
        train, test = assembled.where(~F.col("_test")), assembled.where(F.col("_test"))
        model = DecisionTreeRegressor(featuresCol="_x", labelCol=target, maxDepth=30, maxBins=256, seed=seed).fit(train)
        scored = model.transform(test)
        mean = scored.agg(F.avg(target)).first()[0]
        agg = scored.agg(F.sum(F.pow(F.col(target) - F.col("prediction"), 2)).alias("rss"),
                         F.sum(F.pow(F.col(target) - F.lit(mean), 2)).alias("tss")).first()
        r2 = None if not agg["tss"] else 1 - agg["rss"] / agg["tss"]
        return (target, n - n_test, n_test, r2)

    with ThreadPoolExecutor(max_workers=len(SPEND_COLUMNS)) as pool:
        rows = list(pool.map(one, SPEND_COLUMNS))
    data.unpersist()
    return spark.createDataFrame(rows, "target string, n_train long, n_test long, r2 double")


def spend_repeated_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers outside the Tukey fences in more than one spend category (repeated outliers)."""
    return spend_tukey_outliers(spark, base_dir, min_flags=2)


REPEATED_OUTLIERS_SQL = f"SELECT * FROM ({TUKEY_OUTLIERS_SQL}) WHERE n_flags >= 2"
