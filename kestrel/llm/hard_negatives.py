"""Hard negatives for contrastive training, found with R-trees.

For each anchor, its best-scoring rows of the same label are its positives. A positive's hard negatives are
the rows of other labels that score nearly as high as it does, but not higher. Scores are inner products of
integer vectors, so they are exact.

Rows are cut into parts of similar size, and each part is packed into an R-tree by sorting and tiling along
one coordinate after the other. A node's bounding box gives the range in which all scores below it lie.
The node with the highest range is opened first; nodes outside a window of scores, or below the worst of
the best rows found so far, are never opened. Anchors meet the parts in blocks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIVES = NEGATIVES = 5
#: A negative scores at least this share, in percent, of the positive's score.
NEAREST_PERCENT = 80
#: Steps per unit to which components are rounded down.
STEPS = 256
#: Rows below a lowest node, and anchors that search a tree together.
LEAF_ROWS, TOGETHER = 256, 2048
#: Rows of a part at most, and the number below which cutting rows into more parts is of no use.
_MOST_ROWS, _FEW_ROWS = 1 << 18, 1000
_KINDS = {2: np.int16, 4: np.int32, 8: np.float64}


@dataclass
class Node:
    """A box around ``rows``, with smaller boxes inside it unless it is a leaf."""
    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    inner: list[Node]


def packed_tree(vectors: np.ndarray) -> Node:
    """The R-tree of the rows of a matrix; coordinates that differ most are cut first."""
    order = np.argsort(-vectors.std(axis=0, dtype=np.float64), kind="stable").tolist() or [0]

    def pack(rows: np.ndarray, depth: int) -> Node:
        leaves = math.ceil(len(rows) / LEAF_ROWS)
        inner = []
        if leaves > 1:
            slabs = max(2, math.ceil(leaves ** (1 / max(1, len(order) - depth))))
            tiled = rows[np.argsort(vectors[rows, order[depth % len(order)]], kind="stable")]
            inner = [pack(part, depth + 1) for part in np.array_split(tiled, slabs)]
        if inner:
            low, high = np.min([n.low for n in inner], axis=0), np.max([n.high for n in inner], axis=0)
        else:
            low, high = vectors[rows].min(axis=0), vectors[rows].max(axis=0)
        return Node(low, high, rows, inner)

    return pack(np.arange(len(vectors)), 0)


class Best:
    """The ``k`` best rows (score, then smaller id) of every query and window of scores."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int):
        self.lows, self.highs, self.k = lows, highs, k
        self.scores = np.full((*lows.shape, k), -np.inf)
        self.ids = np.zeros((*lows.shape, k), np.int64)

    def open(self, queries: np.ndarray, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Those ``queries`` for which a row with a score from ``lower`` to ``upper`` could be among the best."""
        worst = np.maximum(self.scores[queries, :, -1], self.lows[queries])
        return ((upper[:, None] >= worst) & (lower[:, None] <= self.highs[queries])).any(axis=1)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in rows, given as one query, score and id each."""
        for w in range(self.lows.shape[1]):
            worst = np.maximum(self.scores[queries, w, -1], self.lows[queries, w])
            fit = (scores >= worst) & (scores <= self.highs[queries, w])
            if not fit.any():
                continue
            touched = np.unique(queries[fit])
            owner = np.concatenate([np.repeat(touched, self.k), queries[fit]])
            score = np.concatenate([self.scores[touched, w].ravel(), scores[fit]])
            own = np.concatenate([self.ids[touched, w].ravel(), ids[fit]])
            order = np.lexsort((own, -score, owner))
            first = np.searchsorted(owner[order], touched)
            taken = order[first[:, None] + np.arange(self.k)]
            self.scores[touched, w], self.ids[touched, w] = score[taken], own[taken]


def _exact(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The float type in which all inner products of the rows of two matrices are exact."""
    longest = math.prod(math.sqrt(np.einsum("ij,ij->i", m, m).max()) for m in (queries, vectors))
    if longest >= 1 << 53:
        raise ValueError("vectors are too long for exact scores")
    return np.float32 if longest < 1 << 24 else np.float64


def search(tree: Node, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray,
           query_ids: np.ndarray, query_labels: np.ndarray, best: Best, same: bool) -> int:
    """Fill ``best`` from the rows below ``tree`` whose label is the query's (``same``) or another one.

    Returns the number of pairs of query and row that were scored.
    """
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    waiting, count, scored = [(-np.inf, 0, tree, np.arange(len(queries)))], 0, 0
    while waiting:
        _, _, node, asking = heapq.heappop(waiting)
        upper = up[asking] @ node.high + down[asking] @ node.low
        still = best.open(asking, up[asking] @ node.low + down[asking] @ node.high, upper)
        asking = asking[still]
        if not len(asking):
            continue
        for inner in node.inner:
            count += 1
            highest = (up[asking] @ inner.high + down[asking] @ inner.low).max()
            heapq.heappush(waiting, (-highest, count, inner, asking))
        if not node.inner:
            scores = queries[asking] @ vectors[node.rows].T
            scored += scores.size
            wanted = (query_labels[asking][:, None] == labels[node.rows]) == same
            wanted &= query_ids[asking][:, None] != ids[node.rows]
            wanted &= scores >= np.maximum(best.scores[asking, :, -1], best.lows[asking]).min(axis=1)[:, None]
            row, column = np.nonzero(wanted)
            best.add(asking[row], scores[row, column].astype(np.float64), ids[node.rows][column])
    return scored


def _packed(vectors: np.ndarray) -> list[bytes]:
    """Whole numbers in as few bytes each as all of them need."""
    most = np.abs(vectors).max(initial=0)
    kind = np.int16 if most < 1 << 15 else np.int32 if most < 1 << 31 else np.float64
    return [row.tobytes() for row in vectors.astype(kind)]


def _matrix(packed: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.stack([np.frombuffer(b, _KINDS[len(b) // width]) for b in packed.to_pylist()]).astype(np.float64)


def whole_vectors(rows: DataFrame, width: int, bounds: list[float], steps: int = STEPS) -> DataFrame:
    """vec_id, label, vector (packed whole numbers, filled up with 0 to ``width``) and slab of ``rows``.

    Slabs are cut along the first coordinate at ``bounds``. Where many rows share a value, several bounds
    do too, and those rows are dealt over the slabs between them by their id.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            sizes = np.diff(lists.offsets.to_numpy())
            vectors = np.zeros((len(sizes), width))
            vectors[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
            first, last = (np.searchsorted(bounds, vectors[:, 0], side) for side in ("left", "right"))
            slab = first + batch["vec_id"].to_numpy() % (last - first + 1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(_packed(np.floor(vectors * steps)), pa.binary()), pa.array(slab, pa.int64())],
                names=["vec_id", "label", "vector", "slab"])

    return rows.mapInArrow(convert, "vec_id long, label long, vector binary, slab long")


def best_rows(rows: DataFrame, queries: DataFrame, width: int, blocks: int, k: int, same: bool) -> DataFrame:
    """The ``k`` best of ``rows`` for each of ``queries`` and each of its windows: anchor_id, place (of the window), rank, vec_id, score.

    ``queries`` has anchor_id, label, vector, lows, highs (the windows' bounds) and slabs (all slabs of ``rows``).
    """
    def find(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and held.num_rows:
            held = held.group_by(["vec_id", "label", "vector"]).aggregate([])  # exact copies count once
            ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
            vectors, questions = _matrix(held["vector"], width), _matrix(asked["vector"], width)
            kind = _exact(questions, vectors)
            vectors, questions = vectors.astype(kind), questions.astype(kind)
            tree = packed_tree(vectors)
            for at in range(0, asked.num_rows, TOGETHER):
                few = asked.slice(at, TOGETHER)
                own, windows = few["anchor_id"].to_numpy(), len(few["lows"][0])
                best = Best(*[few[c].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, windows)
                              for c in ("lows", "highs")], k)
                search(tree, vectors, ids, labels, questions[at:at + TOGETHER], own, few["label"].to_numpy(), best, same)
                query, place, rank = np.nonzero(np.isfinite(best.scores))
                out.append(pa.table({"anchor_id": own[query], "place": place, "vec_id": best.ids[query, place, rank],
                                     "score": best.scores[query, place, rank].astype(np.int64)}))
        schema = pa.schema([(c, pa.int64()) for c in ("anchor_id", "place", "vec_id", "score")])
        return pa.concat_tables(out).cast(schema) if out else schema.empty_table()

    asked = queries.withColumn("slab", F.explode("slabs")).drop("slabs").withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)))
    held = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    found = asked.groupBy("slab", "block").cogroup(held.groupBy("slab", "block")).applyInArrow(
        find, "anchor_id long, place long, vec_id long, score long")
    # Each slab gives at most k rows per window.
    ranks = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   percent: int = NEAREST_PERCENT) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for all anchors of ``rows``.

    ``rows`` has vec_id, label and embedding. Rows with a null in them, or a component that isn't finite, take
    no part; a shorter vector counts as if filled up with 0. Exact copies of a row count once. Rows that
    differ but share an id are rows of their own, except that of several such anchors the one with the least
    label, then vector, is used, and none of them serves it. Ties go to the smaller id. An anchor without a
    positive, and a positive without a negative in its window, give no rows. Raises an error if scores leave
    the range of exact floating-point numbers.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~F.coalesce(
        F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)), F.lit(True))
    rows = rows.where(usable).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"),
                                     is_anchor.alias("_anchor"))
    n, anchors, width = rows.agg(F.count(F.lit(1)), F.count_if("_anchor"), F.max(F.size("embedding"))).first()
    width = max(1, width or 0)
    slabs, blocks = (math.ceil(max(math.sqrt(c / _FEW_ROWS), c / _MOST_ROWS, 1)) for c in (n, anchors))
    shares = [i / slabs for i in range(1, slabs)]
    first = F.coalesce(F.get("embedding", F.lit(0)), F.lit(0.0))
    bounds = rows.agg(F.percentile_approx(first, shares, 10 * slabs + 10_000)).first()[0] or [] if shares else []
    held = whole_vectors(rows, width, bounds)
    asked = (whole_vectors(rows.where("_anchor"), width, []).groupBy(F.col("vec_id").alias("anchor_id"))
             .agg(F.min(F.struct("label", "vector")).alias("_own")).select("anchor_id", "_own.*")
             .withColumn("slabs", F.sequence(F.lit(0), F.lit(slabs - 1)).cast("array<long>")))
    every = asked.withColumn("lows", F.array(F.lit(-(1 << 62)))).withColumn("highs", F.array(F.lit(1 << 62)))
    found = best_rows(held, every, width, blocks, positives, same=True).select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    listed = F.array_sort(F.collect_list(F.struct("place", "positive_score", "positive_id")))
    chosen = found.groupBy("anchor_id").agg(listed.alias("chosen"))
    # Anchors with fewer positives get windows that no score fits, so that all have the same number.
    padded = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.get("chosen", i)["positive_score"])
    windows = chosen.join(asked, "anchor_id").withColumn(
        "lows", F.transform(padded, lambda s: F.coalesce(F.ceil(s * percent / 100), F.lit(1)).cast("long"))).withColumn(
        "highs", F.transform(padded, lambda s: F.coalesce(s, F.lit(0)).cast("long")))
    mined = best_rows(held, windows.drop("chosen"), width, blocks, negatives, same=False)
    return mined.join(chosen, "anchor_id").withColumn("_own", F.get("chosen", "place")).select(
        "anchor_id", F.col("_own.positive_id").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), F.col("_own.positive_score").alias("positive_score"), F.col("score").alias("negative_score"))
