"""Fitted models against exact NumPy references and invariants."""

import tempfile

import numpy as np
import pytest
from kestrel.plans import claims, spend


def _data(spark, n=400, p=3, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    y = 1.5 + x @ np.arange(1, p + 1) + rng.normal(scale=0.1, size=n)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               ", ".join(f"x{j} double" for j in range(p)) + ", y double")
    return df, x, y


def test_claims_linear_fit_residuals_are_orthogonal(spark, small_dir):
    coef = {r["term"]: r["coef"] for r in claims.claims_linear_fit(spark, small_dir).collect()}
    rows = claims._complete_fit_rows(spark, small_dir).toPandas()
    x = rows[claims.KEPT_CONTINUOUS].to_numpy()
    resid = rows["target"].to_numpy() - coef["intercept"] - x @ np.array([coef[c] for c in claims.KEPT_CONTINUOUS])
    assert abs(resid.sum()) < 1e-6
    assert np.allclose(x.T @ resid, 0, atol=1e-6)


def test_penalized_fits_have_both_models(spark, small_dir):
    rows = claims.claims_penalized_fits(spark, small_dir).collect()
    assert {r["model"] for r in rows} == {"ridge", "lasso"}
    assert len(rows) == 22


def test_pca_basis_is_orthonormal_and_matches_numpy(spark, sf_dir):
    fit = spend.fit_spend_pca(spark, sf_dir)
    data = fit.inputs.toPandas()[spend.LOG_COLUMNS].to_numpy()
    cov = np.cov(data, rowvar=False)
    values = np.linalg.eigvalsh(cov)[::-1]
    assert np.allclose(fit.values, values, rtol=1e-9)
    assert np.allclose(fit.vectors @ fit.vectors.T, np.eye(6), atol=1e-9)
    for v in fit.vectors:
        assert v[np.argmax(np.abs(v))] > 0
    proj = fit.projection.toPandas()
    assert abs(proj["dim1"].mean()) < 1e-9 and abs(proj["dim2"].mean()) < 1e-9
    table = spend.spend_pca(spark, sf_dir).collect()
    assert sum(r["variance_ratio"] for r in table) == pytest.approx(1.0, abs=1e-3)


def test_segments_are_labelled_within_range(spark, sf_dir):
    seg = spend.spend_segments(spark, sf_dir).toPandas()
    k = seg["k"].iloc[0]
    assert 2 <= k <= 7
    assert seg["segment"].between(0, k - 1).all()
    cross = spend.spend_segment_channel_crosstab(spark, sf_dir).toPandas()
    assert cross.groupby("segment")["share"].sum().round(9).eq(1).all()
    assert cross.groupby("segment")["majority"].sum().eq(1).all()
    assert cross["n"].sum() == len(seg)


def test_feature_relevance_reports_every_column(spark, small_dir):
    out = spend.spend_feature_relevance(spark, small_dir).toPandas()
    assert list(out["target"]) == spend.SPEND_COLUMNS
    assert (out["r2"].dropna() <= 1).all()
    assert (out["n_test"] == -(-(out["n_train"] + out["n_test"]) // 4)).all()


def _plain_tree(x, grad, hess, depth, params):
    """Best splits by trying every value, missing rows on either side; returns a function of rows."""
    def score(g, h):
        return g * g / (h + params.reg_lambda)

    g, h = grad.sum(), hess.sum()
    best = (0.0, None)
    for j in range(x.shape[1] if depth else 0):
        values, missing = np.unique(x[:, j][~np.isnan(x[:, j])]), np.isnan(x[:, j])
        for side in [x[:, j] <= t for t in values[:-1]] + [(x[:, j] <= t) | missing for t in values[:-1]] + [missing]:
            gl, hl = grad[side].sum(), hess[side].sum()
            if min(hl, h - hl) >= params.min_child_weight:
                gain = 0.5 * (score(gl, hl) + score(g - gl, h - hl) - score(g, h)) - params.gamma
                if gain > best[0] + 1e-6:
                    best = (gain, side)
    out = np.full(len(x), -g / (h + params.reg_lambda) * params.learning_rate)
    if best[1] is not None:
        for side in (best[1], ~best[1]):
            out[side] = _plain_tree(x[side], grad[side], hess[side], depth - 1, params)
    return out
