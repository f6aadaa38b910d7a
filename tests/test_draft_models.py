import numpy as np
import pytest

from draftlake.plans import draft as D
from draftlake.plans import models as M
from draftlake.plans.matches import HOLDOUT_CUTOFF_MS
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name,key", [("draft_table", ["match_id"]), ("draft_features", ["match_id"]),
                                      ("encode_drafts", ["match_id"]), ("export_draft_csv", ["match_id"])])
def test_draft_queries_match_reference_sql(spark, sf001, duck001, name, key):
    got = getattr(D, f"{name}_job")(spark, sf001)
    want = duck001.sql(getattr(D, f"{name.upper()}_SQL")).df()
    assert len(want) > 0
    assert_same_rows(got, want, key)


@pytest.mark.parametrize("name", ["evaluate_model", "promote_if_better"])
def test_fixed_scorer_queries_match_reference_sql(spark, sf001, duck001, name):
    got = getattr(M, f"{name}_job")(spark, sf001)
    want = duck001.sql(getattr(M, f"{name.upper()}_SQL")).df()
    assert_same_rows(got, want, [])


def _design(duck001):
    """Pick vectors, labels and creation times of labelled games, from DuckDB."""
    rows = duck001.sql(
        "WITH e AS (" + D.ENCODE_DRAFTS_SQL.strip() + ") SELECT e.features, e.label, m.game_creation FROM e "
        "JOIN (SELECT match_id, game_creation FROM (SELECT *, row_number() OVER (PARTITION BY match_id "
        "ORDER BY row_seq) rn FROM matches) WHERE rn = 1) m USING (match_id) WHERE e.label IS NOT NULL "
        "ORDER BY e.match_id").fetchall()
    x = np.array([r[0] for r in rows], dtype=float)
    y = np.array([r[1] for r in rows], dtype=float)
    t = np.array([np.nan if r[2] is None else r[2] for r in rows], dtype=float)
    return x, y, t


def _newton(x, y, l2, intercept, mean):
    """Exact ridge logistic regression by Newton's method (small problems only)."""
    n, d = x.shape
    a = np.hstack([x, np.ones((n, 1))]) if intercept else x
    w = np.zeros(a.shape[1])
    pen = np.full(a.shape[1], l2)
    if intercept:
        pen[-1] = 0.0
    scale = 1.0 / n if mean else 1.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ w))
        grad = scale * a.T @ (p - y) + 2 * pen * w
        hess = scale * (a.T * (p * (1 - p))) @ a + np.diag(2 * pen)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_train_win_model_reaches_the_optimum(spark, sf001, duck001):
    x, y, t = _design(duck001)
    train, test = t < HOLDOUT_CUTOFF_MS, t >= HOLDOUT_CUTOFF_MS
    w = _newton(x[train], y[train], 0.005, intercept=True, mean=True)
    p = 1 / (1 + np.exp(-(np.hstack([x[test], np.ones((test.sum(), 1))]) @ w)))
    want_loss = float(np.mean(np.where(y[test] == 1, -np.log(p), -np.log(1 - p))))
    share = y[train].mean()
    baseline = float(np.mean(np.where(y[test] == 1, -np.log(share), -np.log(1 - share))))
    got = M.train_win_model_job(spark, sf001).first()
    assert got.train_rows == train.sum() and got.test_rows == test.sum()
    assert got.baseline_log_loss == pytest.approx(baseline, abs=1e-9)
    assert abs(got.test_log_loss - want_loss) < 0.01
    assert abs(got.test_accuracy - float(np.mean((p >= 0.5) == (y[test] == 1)))) < 0.01
    assert got.test_log_loss < got.baseline_log_loss
    scores = sorted(r.probability for r in M.score_drafts_job(spark, sf001).collect())
    assert np.abs(np.array(scores) - np.sort(p)).max() < 0.01


def test_strength_ratings_reach_the_optimum(spark, sf001, duck001):
    x, y, _ = _design(duck001)
    w = _newton(x, y, 0.5, intercept=False, mean=False)
    got = M.champion_strength_ratings_job(spark, sf001).orderBy("champion_id").collect()
    assert len(got) == x.shape[1]
    assert np.abs(np.array([r.rating for r in got]) - w).max() < 0.001


def test_compare_models_ranks_by_log_loss(spark, sf001):
    rows = M.compare_models_job(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in rows] == [1, 2, 3]
    losses = [r.log_loss for r in rows]
    assert losses == sorted(losses)
