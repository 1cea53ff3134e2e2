"""Mixes sources to target shares of words by entropy balancing.

Each document gets a rate at which it is taken, between 0 and ``MOST_COPIES``. Among all rates that
meet the sources' word targets, those chosen stay closest to taking every document once. They are an
exponential tilt of the documents' sizes, found by Newton steps on the dual problem, whose sums Spark
computes from the counts per source and size. Rates are then rounded to whole copies.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.words import word_count
from kestrel.operators.positions import with_positions
from kestrel.session import materialize
from kestrel.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
_TOLERANCE = 1e-6
_MOST_STEPS = 60
_ROWS_PER_BUCKET = 100_000
#: Quotas (rows per source and size) up to which every task gets all of them, so that texts stay where they are.
_BROADCAST_QUOTAS = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """source, source_id, source_size and target (words) from rows of source and size.

    Sources in name order (null last) take the weights in turn and divide ``share`` of all words by
    weight. A target stops at ``MOST_COPIES`` times its source's size; what is over goes to the
    others by weight. The windows run over one row per source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "source_id", F.row_number().over(named) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_id") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("_weight", weight).withColumn("_most", MOST_COPIES * F.col("source_size"))
    # In order of most / weight, a source is full if the level that the rest allows reaches it.
    filled = Window.orderBy(F.col("_most") / F.col("_weight"), "source_id")
    every = Window.partitionBy()
    total = F.sum("source_size").over(every) * share
    left = total - F.sum("_most").over(filled) + F.col("_most")
    open_weight = F.sum("_weight").over(every) - F.sum("_weight").over(filled) + F.col("_weight")
    sources = sources.withColumn("_full", F.col("_most") * open_weight <= left * F.col("_weight")).withColumn("_total", total)
    rest = F.col("_total") - F.sum(F.when(F.col("_full"), F.col("_most")).otherwise(0)).over(every)
    shared = F.sum(F.when(F.col("_full"), 0).otherwise(F.col("_weight"))).over(every)
    target = F.when(F.col("_full"), F.col("_most")).otherwise(rest * F.col("_weight") / shared)
    return sources.select("source", "source_id", "source_size", target.cast("double").alias("target"))


def balanced_rates(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """source_id, size, n and rate, from the number ``n`` of documents per source_id and size.

    The rate is ``MOST_COPIES`` / (1 + exp(-tilt * size)), with one tilt per source such that the taken
    words meet its target. Newton steps solve all sources together; a step that leaves the interval
    known to hold the tilt is replaced by its middle. Raises an error if a target isn't met.
    """
    known = counts.groupBy("source_id").agg(F.sum("n").alias("_docs")).join(targets, "source_id").where("source_size > 0")
    part = F.col("target") / F.col("source_size") / MOST_COPIES
    full = F.col("target") >= MOST_COPIES * F.col("source_size") * (1 - _TOLERANCE)
    tilts = materialize(known.select(
        "source_id", "target", (F.col("source_size") / F.col("_docs")).alias("_mean"),
        F.when(full, math.inf).otherwise(F.log(part / (1 - part))).alias("tilt"), F.lit(-math.inf).alias("_low"),
        F.lit(math.inf).alias("_high"), full.alias("_done")))
    for _ in range(_MOST_STEPS):
        if tilts.where("not _done").isEmpty():
            break
        scaled = F.col("size") / F.col("_mean")
        chosen = 1 / (1 + F.exp(-F.col("tilt") * scaled))
        sums = (counts.join(tilts.where("not _done"), "source_id").groupBy("source_id")
                .agg(F.sum(MOST_COPIES * F.col("n") * chosen * F.col("size")).alias("_taken"),
                     F.sum(MOST_COPIES * F.col("n") * chosen * (1 - chosen) * F.col("size") * scaled).alias("_slope")))
        over = F.col("_taken") - F.col("target")
        done = F.col("_done") | (F.abs(over) <= F.greatest(_TOLERANCE * F.col("target"), F.lit(0.01)))
        low = F.when(over < 0, F.col("tilt")).otherwise(F.col("_low"))
        high = F.when(over > 0, F.col("tilt")).otherwise(F.col("_high"))
        newton = F.col("tilt") - over / F.col("_slope")
        inner = F.when(low == -math.inf, high * 2 - 1).when(high == math.inf, low * 2 + 1).otherwise((low + high) / 2)
        inner = F.when((newton > low) & (newton < high), newton).otherwise(inner)
        tilts = materialize(tilts.join(sums, "source_id", "left").select(
            "source_id", "target", "_mean", F.when(done, F.col("tilt")).otherwise(inner).alias("tilt"),
            F.when(done, F.col("_low")).otherwise(low).alias("_low"),
            F.when(done, F.col("_high")).otherwise(high).alias("_high"), done.alias("_done")))
    else:
        raise ArithmeticError("the sources' targets were not met")
    rate = MOST_COPIES / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("_mean")))
    return counts.join(tilts, "source_id", "left").select(
        "source_id", "size", "n", "target", F.when(F.col("size") == 0, 1.0).otherwise(rate).alias("rate"))


def _whole_copies(rows: pd.DataFrame) -> pd.DataFrame:
    """Copies for all documents of each size of one source; what rounding adds or leaves goes on to the next size."""
    rows = rows.sort_values("size", ascending=False)
    due, copies = 0.0, []
    for size, n, rate in zip(rows["size"].tolist(), rows["n"].tolist(), rows["rate"].tolist()):
        due += n * rate * size
        own = min(MOST_COPIES * n, max(0, round(due / size))) if size else n
        due -= own * size
        copies.append(own)
    return rows[["source_id", "size", "n"]].assign(copies=np.array(copies, dtype=np.int64))


def _dealt(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_mix`` that holds size, source_size, target and copies."""
    known = docs.withColumn("_size", word_count(F.col("text"))).withColumn("_drawn", F.xxhash64("doc_id", "text"))
    sizes = materialize(known.select("source", F.col("_size").alias("size"), "_drawn"))
    targets = materialize(source_targets(sizes))
    named = targets.select(F.col("source").alias("_source"), "source_id", "source_size", "target")
    sizes = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).select("source_id", "size", "_drawn")
    counts = materialize(sizes.groupBy("source_id", "size").agg(F.count(F.lit(1)).alias("n")))
    # A source of w words has at most sqrt(2 w) different sizes, so its rows fit one task.
    whole = balanced_rates(counts, targets).groupBy("source_id").applyInPandas(
        _whole_copies, "source_id int, size long, n long, copies long")
    quotas = materialize(whole.selectExpr("source_id", "size", "copies div n as _each", "copies % n as _more"))
    rows, groups = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    near = F.broadcast if groups <= _BROADCAST_QUOTAS else lambda table: table
    ranked = with_positions(
        sizes.join(near(quotas.where("_more > 0")), ["source_id", "size"]), ["_drawn"], by=["source_id", "size"],
        bucket=F.floor((F.col("_drawn") / 2.0 ** 64 + 0.5) * (rows // _ROWS_PER_BUCKET + 1)), small_groups=False)
    # Equal rows share a draw. Of those at the limit, the part that is still due is taken.
    drawn = ranked.groupBy("source_id", "size", "_drawn").agg(F.avg((F.col("pos") < F.col("_more")).cast("double")).alias("_part"))
    last = drawn.where("_part > 0").groupBy("source_id", "size").agg(F.max(F.struct("_drawn", "_part")).alias("_last"))
    quotas = quotas.join(last, ["source_id", "size"], "left").join(named, "source_id").select(
        "_source", F.col("size").alias("_own_size"), "source_size", "target", "_each", "_last")
    further = (F.col("_drawn") < F.col("_last._drawn")) | (
        (F.col("_drawn") == F.col("_last._drawn")) & (F.rand(7) < F.col("_last._part")))
    copies = F.col("_each") + F.coalesce(further.cast("long"), F.lit(0))
    mix = F.struct(F.col("_size").alias("size"), quotas["source_size"], quotas["target"], copies.alias("copies"))
    own = known["source"].eqNullSafe(F.col("_source")) & (F.col("_size") == F.col("_own_size"))
    return known.join(near(quotas), own).select(*[known[c] for c in docs.columns], mix.alias("_mix"))


def with_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with size (words), source_size, target and copies (0 to ``MOST_COPIES``).

    A null text has no words; documents without words are taken once. Which of a source's documents of
    one size get a further copy is decided by a hash of doc_id and text, so reruns agree. Among rows that
    are equal in both, a seeded draw decides. All columns of ``docs`` stay, except that those four names are replaced.
    """
    return _dealt(docs.drop("size", "source_size", "target", "copies")).select("*", "_mix.*").drop("_mix")


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with their columns as they were."""
    taken = _dealt(docs).where("_mix.copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_mix.copies")))).select(*docs.columns)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return with_copies(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"), "copies")
