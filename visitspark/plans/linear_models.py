"""Linear revenue models of session rows: cross-fitting, ridge, lasso, linear SVR,
penalty search and feature ablation.

Session rows carry ``x = ln(1 + hits)`` and, for train rows, the label
``y = ln(1 + transactionRevenue)`` (absent or unreadable values count 0).
Visitor folds are ``1 + (last digit of the visitor id mod 5)``, so no visitor
spans folds and assigning them needs no shuffle.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitspark.functions.json_cells import leaf_number, parse_object
from visitspark.operators import linear, metrics
from visitspark.operators.folds import last_digit_fold
from visitspark.operators.rollup import average_folds
from visitspark.session import materialize, scratch_path
from visitspark.sources.tables import TRAIN, read_sessions, read_sessions_table

ABLATION_ALPHA = 0.51932


def session_xy(sessions: DataFrame) -> DataFrame:
    """Adds ``x = ln(1 + hits)`` and ``y = ln(1 + revenue)`` (missing as 0) and the visitor fold."""
    t = parse_object("totals")
    return sessions.select(
        *[c for c in ["is_train", "row_id", "fullVisitorId"] if c in sessions.columns],
        F.log1p(F.coalesce(leaf_number(t, "hits"), F.lit(0.0))).alias("x"),
        F.log1p(F.coalesce(leaf_number(t, "transactionRevenue"), F.lit(0.0))).alias("y"),
        last_digit_fold("fullVisitorId").alias("fold"))


def session_features(sessions: DataFrame) -> DataFrame:
    """x1..x5: log hits, log pageviews, visit number, bounce and new-visit flags; y as above."""
    t = parse_object("totals")
    return sessions.select(
        F.log1p(F.coalesce(leaf_number(t, "hits"), F.lit(0.0))).alias("x1"),
        F.log1p(F.coalesce(leaf_number(t, "pageviews"), F.lit(0.0))).alias("x2"),
        F.col("visitNumber").cast("double").alias("x3"),
        F.when(F.try_variant_get(t, "$.bounces", "string").isNotNull(), 1.0).otherwise(0.0).alias("x4"),
        F.when(F.try_variant_get(t, "$.newVisits", "string").isNotNull(), 1.0).otherwise(0.0).alias("x5"),
        F.log1p(F.coalesce(leaf_number(t, "transactionRevenue"), F.lit(0.0))).alias("y"),
        last_digit_fold("fullVisitorId").alias("fold"))


@dataclass
class CrossFit:
    predictions: DataFrame   # is_train, row_id, fold, prediction
    fold_average: DataFrame  # row_id, prediction for score rows
    rmse: DataFrame          # fold, rmse, n (pooled row has fold null)
    models: dict


def cross_fit_linear(spark: SparkSession, data_dir: str, alpha: float = 0.0, out: str | None = None) -> CrossFit:
    """Out-of-fold ridge (alpha 0: least squares) predictions of log revenue from log hits.

    ``out`` gets the score rows' ``fold_average`` and the ``rmse`` by fold and over all train rows.
    """
    out = out or scratch_path(spark, "cross-fit")
    rows = materialize(session_xy(read_sessions(spark, data_dir, row_id=True)), "session-xy")
    train = rows.where(F.col("is_train"))
    moments = linear.fold_moments(train, ["x"], "y", "fold")
    models = linear.out_of_fold_models(moments, lambda m: linear.ridge(m, alpha))
    folds = sorted(models)
    oof = train.select("is_train", "row_id", "fold", "y",
                       linear.clipped(linear.per_fold_prediction(models, ["x"])).alias("prediction"))
    score = (rows.where(~F.col("is_train"))
             .withColumn("fold", F.explode(F.array(*[F.lit(int(f)) for f in folds])))
             .select("is_train", "row_id", "fold",
                     linear.clipped(linear.per_fold_prediction(models, ["x"])).alias("prediction")))
    predictions = oof.drop("y").unionByName(score)
    average_folds(score.select("row_id", "fold", "prediction")).write.mode("overwrite").parquet(f"{out}/fold_average")
    metrics.rmse_report(oof, "prediction", "y").write.mode("overwrite").parquet(f"{out}/rmse")
    return CrossFit(predictions, spark.read.parquet(f"{out}/fold_average"), spark.read.parquet(f"{out}/rmse"), models)


def cross_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold and per-fold score predictions of a one-feature least-squares fit."""
    return cross_fit_linear(spark, data_dir).predictions


def _train_xy(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_xy(read_sessions_table(spark, data_dir, TRAIN))


def ridge_regression(spark: SparkSession, data_dir: str, alpha: float = 0.5) -> DataFrame:
    """Ridge of log revenue on log hits over all train rows, intercept unpenalised."""
    m = linear.fold_moments(_train_xy(spark, data_dir), ["x"], "y")[None]
    a, b = linear.ridge(m, alpha)
    return spark.createDataFrame([(a, float(b[0]), int(m.n))], "intercept double, coefficient double, n bigint")


def _scaled(df: DataFrame) -> DataFrame:
    lo, hi = df.agg(F.min("x"), F.max("x")).first()
    span = (hi - lo) if hi is not None and hi != lo else None
    x = ((F.col("x") - F.lit(lo)) / F.lit(span)) if span else F.lit(0.0)
    return df.withColumn("x", x)


def lasso_regression(spark: SparkSession, data_dir: str, alpha: float = ABLATION_ALPHA) -> DataFrame:
    """Lasso of log revenue on min-max scaled log hits: (1/2n) squared error + alpha |b|."""
    m = linear.fold_moments(_scaled(_train_xy(spark, data_dir)), ["x"], "y")[None]
    a, b = linear.lasso(m, alpha)
    return spark.createDataFrame([(a, float(b[0]), int(m.n))], "intercept double, coefficient double, n bigint")


def linear_svr(spark: SparkSession, data_dir: str, c: float = 1.0, eps: float = 0.1) -> DataFrame:
    """Epsilon-insensitive linear fit of log revenue on scaled log hits, with its objective."""
    # Rows with equal (x, y) contribute identically: weighting distinct pairs keeps every
    # optimisation pass exact while shrinking the cached table.
    data = _scaled(_train_xy(spark, data_dir)).groupBy("x", "y").agg(F.count(F.lit(1)).cast("double").alias("w"))
    data = data.persist()
    try:
        a, b, obj = linear.linear_svr(data, "x", "y", c, eps, weight="w")
    finally:
        data.unpersist()
    return spark.createDataFrame([(float(a), float(b), float(obj))],
                                 "intercept double, coefficient double, objective double")


def _oof_errors(train: DataFrame, moments: dict, candidates: dict[str, tuple[list[int], float]],
                features: list[str]) -> dict:
    """Pooled-able squared errors per fold for many (feature subset, alpha) ridge models in one pass."""
    preds = {}
    for name, (idx, alpha) in candidates.items():
        models = linear.out_of_fold_models(moments, lambda m: linear.ridge(m, alpha), idx)
        preds[name] = linear.clipped(linear.per_fold_prediction(models, [features[i] for i in idx]))
    return linear.squared_error_sums(train, preds, "y")


def parameter_search(spark: SparkSession, data_dir: str, lower: float = 0.1, upper: float = 1.0,
                     initial: int = 5, further: int = 50, batch: int = 10, seed: int = 11) -> DataFrame:
    """Seeded search of the ridge penalty by pooled out-of-fold RMSE; the best, refitted on all rows, is saved.

    The first trials are uniform in the bounds; later ones are drawn around the
    best value so far with a shrinking spread.  Each batch of trials is scored
    in one pass over the cached rows.
    """
    train = _train_xy(spark, data_dir).select("x", "y", "fold").persist()
    try:
        moments = linear.fold_moments(train, ["x"], "y", "fold")
        rng = random.Random(seed)
        trials: list[tuple[int, float, float]] = []
        pending = [rng.uniform(lower, upper) for _ in range(initial)]
        spread = (upper - lower) / 2
        while pending:
            names = {f"t{len(trials) + i}": ([0], a) for i, a in enumerate(pending)}
            errors = _oof_errors(train, moments, names, ["x"])
            for i, a in enumerate(pending):
                trials.append((len(trials) + 1, a, linear.pooled(errors, f"t{len(trials)}")))
            left = initial + further - len(trials)
            best_alpha = min(trials, key=lambda t: (t[2], t[0]))[1]
            spread *= 0.6
            pending = [_within(rng, best_alpha, spread, lower, upper) for _ in range(min(batch, left))]
    finally:
        train.unpersist()
    best = min(trials, key=lambda t: (t[2], t[0]))[0]
    rows = [(t, a, r, t == best) for t, a, r in trials]
    found = spark.createDataFrame(rows, "trial int, alpha double, rmse double, is_best boolean")
    intercept, slope = refit_best(spark, data_dir, found)
    materialize(spark.createDataFrame([(trials[best - 1][1], intercept, slope)],
                                      "alpha double, intercept double, coefficient double"), "best-ridge")
    return found


def _within(rng: random.Random, centre: float, spread: float, lower: float, upper: float) -> float:
    """A normal draw around ``centre``, drawn again until it lies within the bounds."""
    while not lower <= (value := rng.gauss(centre, spread)) <= upper:
        pass
    return value


def refit_best(spark: SparkSession, data_dir: str, trials: DataFrame) -> tuple[float, float]:
    """The best trial's penalty refitted on all train rows: (intercept, coefficient)."""
    alpha = trials.where("is_best").first()["alpha"]
    m = linear.fold_moments(_train_xy(spark, data_dir), ["x"], "y")[None]
    a, b = linear.ridge(m, alpha)
    return a, float(b[0])


FEATURES = ["x1", "x2", "x3", "x4", "x5"]


def backward_ablation(spark: SparkSession, data_dir: str, alpha: float = ABLATION_ALPHA) -> DataFrame:
    """Pooled OOF RMSE of the full feature set and of each set with one feature removed."""
    train = session_features(read_sessions_table(spark, data_dir, TRAIN))
    moments = linear.fold_moments(train, FEATURES, "y", "fold")
    sets = {"none": (list(range(5)), alpha)}
    for i, f in enumerate(FEATURES):
        sets[f] = ([j for j in range(5) if j != i], alpha)
    errors = _oof_errors(train, moments, sets, FEATURES)
    base = linear.pooled(errors, "none")
    rows = [(name, linear.pooled(errors, name), linear.pooled(errors, name) - base) for name in sets]
    return spark.createDataFrame(rows, "dropped string, rmse double, delta double")


def forward_addition(spark: SparkSession, data_dir: str, alpha: float = ABLATION_ALPHA,
                     lose_folds: int = 3) -> DataFrame:
    """Each candidate added to the base set {x1}, abandoned early once it clearly loses.

    All fold errors come from one pass; folds are then replayed in order 1..5
    to apply the abandonment rule (lost at least ``lose_folds`` folds and more
    summed squared error than the base so far).
    """
    train = session_features(read_sessions_table(spark, data_dir, TRAIN))
    moments = linear.fold_moments(train, FEATURES, "y", "fold")
    sets = {"base": ([0], alpha)}
    for j in range(1, 5):
        sets[FEATURES[j]] = ([0, j], alpha)
    errors = _oof_errors(train, moments, sets, FEATURES)
    folds = sorted({k[0] for k in errors})
    base_pooled = linear.pooled(errors, "base")
    rows = []
    for cand in FEATURES[1:]:
        lost, sse_c, sse_b, run, abandoned = 0, 0.0, 0.0, 0, False
        for f in folds:
            run += 1
            (ec, nc), (eb, nb) = errors[(f, cand)], errors[(f, "base")]
            if math.sqrt(ec / nc) > math.sqrt(eb / nb):
                lost += 1
            sse_c += ec
            sse_b += eb
            if lost >= lose_folds and sse_c > sse_b:
                abandoned = True
                break
        rmse = linear.pooled(errors, cand, set(folds[:run]))
        rows.append((cand, run, abandoned, rmse, (not abandoned) and rmse < base_pooled))
    return spark.createDataFrame(rows, "added string, folds_run int, abandoned boolean, rmse double, better boolean")
