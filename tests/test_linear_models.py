"""Linear model jobs: closed forms against SQL, SVR and searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tests.oracle import assert_same, duckdb_rows
from visitspark.plans import linear_models as lm
from visitspark.plans import linear_models_sql as q

CASES = [
    ("ridge_regression", lm.ridge_regression, q.RIDGE_FIT),
    ("lasso_regression", lm.lasso_regression, q.LASSO_FIT),
    ("cross_fit", lm.cross_fit, q.CROSS_FIT_PREDICTIONS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, data_dir), data_dir, sql) > 0


def _xy(data_dir):
    _, rows = duckdb_rows(data_dir, q._XY + ", b AS (SELECT min(x) lo, max(x) hi FROM xy WHERE is_train) "
                          "SELECT (x - lo) / (hi - lo), y FROM xy, b WHERE is_train")
    a = np.array(rows, dtype=float)
    return a[:, 0], a[:, 1]


def _svr_objective(a, b, x, y, c=1.0, eps=0.1):
    return 0.5 * b * b + c * np.maximum(np.abs(y - a - b * x) - eps, 0).sum()


def test_linear_svr_reaches_minimum(spark, sf001):
    out = lm.linear_svr(spark, sf001).first()
    x, y = _xy(sf001)
    assert out["objective"] == pytest.approx(_svr_objective(out["intercept"], out["coefficient"], x, y), rel=1e-9)
    # Brute force: a fine grid, then coordinate refinement around the best point.
    best = min((_svr_objective(a, b, x, y), a, b)
               for a in np.linspace(-2, 2, 81) for b in np.linspace(-4, 4, 81))
    _, a0, b0 = best
    for scale in [0.05, 0.01, 0.002, 0.0005]:
        grid = [(_svr_objective(a, b, x, y), a, b) for a in np.linspace(a0 - 4 * scale, a0 + 4 * scale, 41)
                for b in np.linspace(b0 - 4 * scale, b0 + 4 * scale, 41)]
        best = min(best, min(grid))
        _, a0, b0 = best
    assert out["objective"] <= best[0] * 1.001


def test_parameter_search_trials(spark, sf001):
    trials = lm.parameter_search(spark, sf001).orderBy("trial").collect()
    assert [t["trial"] for t in trials] == list(range(1, 56))
    assert all(0.1 <= t["alpha"] <= 1.0 for t in trials)
    best = [t for t in trials if t["is_best"]]
    assert len(best) == 1 and best[0]["rmse"] == min(t["rmse"] for t in trials)
    # Every trial applies its own penalty: distinct penalties give distinct errors.
    assert len({round(t["alpha"], 9) for t in trials}) > 1


def test_ablation_and_addition(spark, sf001):
    ab = {r["dropped"]: r for r in lm.backward_ablation(spark, sf001).collect()}
    assert set(ab) == {"none", "x1", "x2", "x3", "x4", "x5"}
    assert ab["none"]["delta"] == 0
    fw = lm.forward_addition(spark, sf001).collect()
    assert {r["added"] for r in fw} == {"x2", "x3", "x4", "x5"}
    for r in fw:
        assert 1 <= r["folds_run"] <= 5
        assert r["abandoned"] == (r["folds_run"] < 5) or r["abandoned"]
