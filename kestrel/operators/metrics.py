"""Evaluation metrics as aggregate expressions over (label, prediction) columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.positions import with_running_sum


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction", positive=1) -> DataFrame:
    """One row: tp, fp, fn, tn, precision, recall, f1, accuracy and label AUC ((TPR + TNR) / 2)."""
    y, p = F.col(label) == F.lit(positive), F.col(prediction) == F.lit(positive)
    counts = df.agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "tp", "fp", "fn", "tn",
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
        F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ((F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2).alias("label_auc"),
    )


def label_auc(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """AUC of hard 0/1 predictions, ``(TPR + TNR) / 2``; null when a class is missing."""
    row = confusion(df, label, prediction).first()
    return row["label_auc"]


def f1_score(df: DataFrame, label: str = "label", prediction: str = "prediction", positive=1) -> float | None:
    """F1 of the positive class, ``2tp / (2tp + fp + fn)``."""
    return confusion(df, label, prediction, positive).first()["f1"]


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double"))).first()[0]


def score_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: probability that a random positive scores above a random negative, ties counting half.

    Rows are first counted per distinct score (partial aggregation), then the number of negatives
    below each score is a running sum computed bucket by bucket, so no task sees all scores.
    """
    per_score = df.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n"))
    below = with_running_sum(per_score, ["_s"], "_n", "_below")
    return below.agg(
        F.try_divide(F.sum(F.col("_p") * F.col("_below")) + 0.5 * F.sum(F.col("_p") * F.col("_n")),
                     F.sum("_p").cast("double") * F.sum("_n")).alias("score_auc"))
