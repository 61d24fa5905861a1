"""Reports that jobs save beside their results, against plain recomputations."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from visitspark.plans import features, linear_models
from visitspark.session import scratch_path


@pytest.mark.parametrize("folder, limit", [("odd", 20), ("sf0001", 5)])
def test_collapse_report(spark, request, folder, limit):
    data_dir, out = request.getfixturevalue(folder), scratch_path(spark, "collapse-test")
    features.collapse_rare_rows(spark, data_dir, limit, out)
    report = {r["column"]: r for r in spark.read.parquet(f"{out}/report").collect()}
    assert set(report) == set(features.RARE_COLUMNS)
    rows = features._leaf_rows(spark, data_dir, features.RARE_SPEC, keep=["is_train", "row_id"]).collect()
    for c, found in report.items():
        seen = Counter(r[c] for r in rows if not r.is_train)
        rare = {r[c] for r in rows if r[c] is None or seen[r[c]] <= limit}
        assert found.values_collapsed == len(rare - {None, "other"})
        assert found.train_values_left == len({"other" if r[c] in rare else r[c] for r in rows if r.is_train})


def test_cross_fit_report(spark, odd):
    out = scratch_path(spark, "cross-fit-test")
    fit = linear_models.cross_fit_linear(spark, odd, out=out)
    label = {r.row_id: r.y for r in linear_models.session_xy(
        linear_models.read_sessions(spark, odd, row_id=True)).where("is_train").collect()}
    errors, scored = defaultdict(list), defaultdict(list)
    for r in fit.predictions.collect():
        if r.is_train:
            for fold in (r.fold, None):
                errors[fold].append((r.prediction - label[r.row_id]) ** 2)
        else:
            scored[r.row_id].append(r.prediction)
    saved = {r.fold: r.rmse for r in spark.read.parquet(f"{out}/rmse").collect()}
    assert saved == {f: pytest.approx(np.sqrt(np.mean(e))) for f, e in errors.items()}
    average = {r.row_id: r.prediction for r in spark.read.parquet(f"{out}/fold_average").collect()}
    assert average == {i: pytest.approx(np.mean(p)) for i, p in scored.items()}
