import math

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm.hard_negatives import Best, hard_negatives, packed_tree, search

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


def plain(rows):
    """The expected result, from all scores of each anchor."""
    rows = list({r[0]: r for r in rows if r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])}.values())
    width = max(len(r[1]) for r in rows)
    vectors = np.floor(np.array([np.pad(np.float32(r[1]), (0, width - len(r[1]))) for r in rows], float) * 256).astype(int)
    ids, labels, out = np.array([r[0] for r in rows]), np.array([r[2] for r in rows]), []
    for i in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            near = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]][:5]
            out += [(ids[i], ids[p], rank, ids[j], scores[p], scores[j]) for rank, j in enumerate(near, 1)]
    return sorted(tuple(map(int, r)) for r in out)


def test_negatives_equal_all_scores(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + random.normal(size=8) * 0.4).tolist(), int(random.integers(0, 4)), 0.0) for i in range(2500)]
    rows += [(i, [0.5] * 8, i % 3, 0.0) for i in range(3000, 4500)]  # one common vector, all ties
    rows += [(5000, None, 1, 0.0), (5010, [1.0, None], 1, 0.0), (5020, [math.inf] * 8, 1, 0.0), (5030, [math.nan] * 8, 2, 0.0),
             (5040, [1.0] * 8, None, 0.0), (5050, [], 1, 0.0), (5060, [2.0, 1.0], 2, 0.0), rows[7], rows[10], rows[10]]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 10 == 0).collect())) == plain(rows)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_boxes_save_most_scores_where_rows_form_groups():
    random = np.random.default_rng(4)
    vectors = np.repeat(random.integers(-9000, 9000, (40, 6)), 500, axis=0) + random.integers(-90, 90, (20_000, 6)).astype(float)
    ids, labels = np.arange(20_000), np.zeros(20_000, int)
    best = Best(np.full((8, 1), -np.inf), np.full((8, 1), np.inf), 5)
    scored = search(packed_tree(vectors), vectors, ids, labels, vectors[:8], ids[:8], labels[:8], best, True)
    scores = vectors @ vectors[:8].T
    np.fill_diagonal(scores, -np.inf)
    assert (best.scores[:, 0] == -np.sort(-scores, axis=0)[:5].T).all()
    assert scored < 0.2 * scores.size
