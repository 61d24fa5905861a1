"""Boosted and stacked models: shapes, fold discipline and usefulness on the tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.oracle import duckdb_rows
from visitspark.operators import encoders
from visitspark.plans import models
from visitspark.session import scratch_path
from visitspark.sources import keyed
from visitspark.sources.tables import SCORE, TRAIN, read_sessions


def _score_visitors(data_dir):
    return duckdb_rows(data_dir, "SELECT count(DISTINCT fullVisitorId) FROM score_sessions")[1][0][0]


def test_session_level_cross_fit(spark, sf001):
    run = models.session_level_cross_fit_run(spark, sf001, k=5)
    preds = run.predictions
    n_train = duckdb_rows(sf001, "SELECT count(*) FROM train_sessions")[1][0][0]
    n_score = duckdb_rows(sf001, "SELECT count(*) FROM score_sessions")[1][0][0]
    assert preds.where("is_train").select("row_id").distinct().count() == n_train
    assert preds.where("is_train").count() == n_train
    assert preds.where("NOT is_train").count() == 5 * n_score
    assert preds.where(F.col("prediction") < 0).count() == 0
    # No visitor spans folds.
    assert run.folds.groupBy("fullVisitorId").agg(F.countDistinct("fold").alias("k")).where("k > 1").count() == 0
    *folds, pooled = run.rmse.orderBy(F.col("fold").asc_nulls_last()).collect()
    assert [r.fold for r in folds] == [1, 2, 3, 4, 5] and pooled.fold is None and pooled.n == n_train == sum(r.n for r in folds)
    assert math.isclose(pooled.rmse ** 2 * pooled.n, sum(r.rmse ** 2 * r.n for r in folds), rel_tol=1e-9)
    y = duckdb_rows(sf001, "SELECT ln(1 + coalesce(TRY_CAST(json_extract_string(CASE WHEN json_valid(totals) THEN totals END, "
                           "'$.transactionRevenue') AS DOUBLE), 0)) FROM train_sessions")[1]
    p = {r.row_id: r.prediction for r in preds.where("is_train").collect()}
    assert math.isclose(pooled.rmse, math.sqrt(sum((p[i] - v) ** 2 for i, (v,) in enumerate(y)) / n_train), rel_tol=1e-6)
    # Each fold trains for 200 rounds beyond its best one.
    for m in range(5):
        assert len(run.model.curve(m)) == min(run.model.best_round(m) + 200, 1000)
    assert "trafficSource_adwordsClickInfo_slot" in run.model.features


def test_two_level_model_scores_every_score_visitor(spark, sf001):
    run = models.two_level_model_run(spark, sf001)
    rows = run.scores.collect()
    assert len(rows) == _score_visitors(sf001)
    assert all(math.isfinite(r["PredictedLogRevenue"]) and r["PredictedLogRevenue"] >= 0 for r in rows)
    saved = run.importances.collect()
    assert {(r.feature, r.fold) for r in saved} == {(f, k) for f in run.features for k in range(1, 6)} and len(saved) == 5 * len(run.features)
    visitors = duckdb_rows(sf001, "SELECT count(DISTINCT fullVisitorId) FROM train_sessions")[1][0][0]
    assert [r.n for r in run.rmse.where("fold IS NULL").collect()] == [visitors]


def test_holdout_beats_zero(spark, sf001):
    run = models.holdout_baseline_fit(spark, sf001)
    report = run.report.first()
    late = duckdb_rows(sf001, "SELECT count(*) FROM train_sessions WHERE date > '20240531'")[1][0][0]
    assert report.n == late and report.model_rmse < report.zero_rmse and 1 <= report.best_round <= 1000
    rows = run.scores.collect()
    assert len(rows) == _score_visitors(sf001)
    assert all(r["PredictedLogRevenue"] >= 0 for r in rows)


def test_boosted_regression_beats_mean(spark, sf001):
    fit = models.boosted_regression_fit(spark, sf001)
    assert fit.train_rmse < fit.mean_rmse
    assert fit.predictions.where(F.col("prediction") < 0).count() == 0
    assert len(fit.importances) == 12


def test_applicant_classifier(spark, sf001):
    run = models.applicant_default_cv_run(spark, sf001)
    probs = run.probabilities.collect()
    assert len(probs) == duckdb_rows(sf001, "SELECT count(*) FROM applicant_features")[1][0][0]
    assert all(0.0 <= r["probability"] <= 1.0 for r in probs)
    pooled = [r for r in run.auc.collect() if r["fold"] is None][0]
    assert pooled["auc"] > 0.5


def test_streamed_scores_equal_scoring_at_once(spark, sf001):
    root, landing = scratch_path(spark, "streamed-scores"), scratch_path(spark, "landing")
    frame = models.session_model_frame(read_sessions(spark, sf001, row_id=True, splits=(TRAIN,)), models.BASELINE_CATEGORIES, start_time=True)
    model, _ = models.fit_until(frame, "20240531", f"{root}/model", patience=5)
    frame.dictionary.write.parquet(f"{root}/categories")
    score = read_sessions(spark, sf001, row_id=True, splits=(SCORE,))
    # The files land in two parts, late sessions among the first, and the stream is started anew for the second.
    for part in ("row_id % 3 = 0", "row_id % 3 <> 0"):
        score.where(part).drop("is_train", "row_id").repartition(2).write.mode("append").parquet(landing)
        models.score_stream(spark, landing, root, files_per_batch=1)
    names = models.category_columns(models.BASELINE_CATEGORIES)
    rows = encoders.encode_categories(models.session_columns(score, models.BASELINE_CATEGORIES, start_time=True), names, frame.dictionary)
    want = {}
    for r in model.predict(rows, ["fullVisitorId"]).collect():
        n, total = want.get(r.fullVisitorId, (0, 0.0))
        want[r.fullVisitorId] = n + 1, total + math.expm1(max(r.predictions[0], 0))
    got = {r.fullVisitorId: r for r in keyed.latest(spark, f"{root}/table").collect()}
    assert set(got) == set(want)
    for visitor, (n, total) in want.items():
        assert got[visitor].sessions == n and math.isclose(got[visitor].PredictedLogRevenue, math.log1p(total), abs_tol=1e-9)
