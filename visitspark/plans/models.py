"""Revenue models with boosted trees: session level, visitor level, holdout and stacking,
plus the applicant default classifier.

Level 1 predicts each session's log revenue out of fold, with folds grouped
by visitor.  Level 2 rolls sessions and their level-1 predictions up to
visitors and cross-fits a visitor model on the same folds.  Both levels train
until the error on visitors held aside stops falling.  A job's folder keeps the
fitted model, its predictions, its errors and its importances.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitspark.functions.calendar import calendar_columns
from visitspark.functions.json_cells import ADWORDS_KEYS, flatten_declared, leaf_text, parse_object
from visitspark.functions.measures import with_totals
from visitspark.functions.target import revenue_from_log
from visitspark.operators import boosting, columns, encoders, grown_trees, joins, linear, metrics, rollup, stacking
from visitspark.operators.folds import group_kfold, shuffled_kfold
from visitspark.operators.numbering import seeded_uniform
from visitspark.operators.svr import out_of_fold_svr
from visitspark.session import materialize, scratch_path
from visitspark.sources import keyed, stores
from visitspark.sources.tables import SCORE, TRAIN, read_applicants, read_sessions
from visitspark.streaming import sessions as streams

NUMERIC_TOTALS = ["hits", "pageviews", "bounces", "newVisits"]
# Category leaves of the holdout baseline model.
BASELINE_CATEGORIES = {
    "device": ["browser", "operatingSystem", "deviceCategory", "isMobile"],
    "geoNetwork": ["continent", "subContinent", "country", "region", "metro", "city", "networkDomain"],
    "trafficSource": ["campaign", "source", "medium", "keyword", "referralPath", "adContent", "isTrueDirect",
                      "adwordsClickInfo"],
}
# Category leaves of the compact session model.
COMPACT_CATEGORIES = {"device": ["browser", "deviceCategory", "operatingSystem"], "geoNetwork": ["country"]}


# Rounds without a lower error after which training stops, and the share of visitors held aside to measure it.
PATIENCE = 200
MAX_ROUNDS = 1000
ASIDE = 0.2


@dataclass
class ModelFrame:
    rows: DataFrame          # keys, label y (train rows), feature columns as doubles
    features: list[str]
    written: DataFrame       # the same rows before their categories were coded
    dictionary: DataFrame    # column, value, code


def category_columns(categories: dict[str, list[str]]) -> list[str]:
    """Names of the category columns of ``session_columns``; ``adwordsClickInfo`` stands for its nested leaves."""
    names = ["channelGrouping"]
    for cell, keys in categories.items():
        for key in keys:
            names += [f"{cell}_{key}_{inner}" for inner in ADWORDS_KEYS] if key == "adwordsClickInfo" else [f"{cell}_{key}"]
    return names


def numeric_features(calendar: bool = False, start_time: bool = False) -> list[str]:
    return ([f"totals_{k}" for k in NUMERIC_TOTALS] + ["visit_number"] + ["weekday", "hour"] * calendar
            + ["start_time"] * start_time)


def session_columns(sessions: DataFrame, categories: dict[str, list[str]], calendar: bool = False,
                    start_time: bool = False) -> DataFrame:
    """Keys, label, numeric features and category texts of sessions, row by row, so that streams can use it too.

    Totals hits, pageviews, bounces and newVisits (missing 0), visit number,
    optional UTC weekday and hour, optional start time, and the channel
    and the given category leaves.  Label ``y = ln(1 + revenue)`` with absent revenue 0;
    ``revenue`` keeps the number itself (null when absent).
    """
    keep = ["is_train", "row_id", "fullVisitorId", "visitStartTime", "visitNumber", "date", "channelGrouping"]
    names = category_columns(categories)
    clicks = [c for c in names if c.startswith("trafficSource_adwordsClickInfo_")]
    traffic = parse_object("trafficSource")
    sessions = sessions.select("*", *[leaf_text(traffic, "adwordsClickInfo", c.rsplit("_", 1)[1]).alias(c) for c in clicks])
    spec = {cell: [k for k in keys if k != "adwordsClickInfo"] for cell, keys in categories.items()}
    spec["totals"] = spec.get("totals", []) + NUMERIC_TOTALS + ["transactionRevenue"]
    flat = flatten_declared(sessions, spec, keep=keep + clicks,
                            numeric={"totals": set(NUMERIC_TOTALS + ["transactionRevenue"])})
    cols = [F.col(c) for c in keep] + [F.col(c) for c in names if c not in keep]
    cols += [F.coalesce(F.col(f"totals_{k}"), F.lit(0.0)).alias(f"totals_{k}") for k in NUMERIC_TOTALS]
    cols.append(F.log1p(F.coalesce(F.col("totals_transactionRevenue"), F.lit(0.0))).alias("y"))
    cols.append(F.col("totals_transactionRevenue").alias("revenue"))
    cols.append(F.col("visitNumber").cast("double").alias("visit_number"))
    if calendar:
        parts = calendar_columns("visitStartTime")
        cols += [parts[1].cast("double").alias("weekday"), parts[2].cast("double").alias("hour")]
    if start_time:
        cols.append(F.col("visitStartTime").cast("double").alias("start_time"))
    return flat.select(*cols)


def session_model_frame(sessions: DataFrame, categories: dict[str, list[str]], calendar: bool = False,
                        start_time: bool = False) -> ModelFrame:
    """Sessions as numeric model input: ``session_columns`` with each category text replaced by its
    code (sorted codes over all given sessions; null as 'nan')."""
    # The JSON cells are parsed once here; dictionary jobs and fits read the written columns.
    framed = materialize(session_columns(sessions, categories, calendar, start_time), "model-frame")
    names = category_columns(categories)
    dictionary = materialize(encoders.category_dictionary(framed, names), "categories")
    coded = encoders.encode_categories(framed, names, dictionary)
    return ModelFrame(coded, numeric_features(calendar, start_time) + names, framed, dictionary)


def _compact_frame(spark: SparkSession, data_dir: str) -> ModelFrame:
    return session_model_frame(read_sessions(spark, data_dir, row_id=True), COMPACT_CATEGORIES, calendar=True)


@dataclass
class BoostedFit:
    predictions: DataFrame
    importances: list[tuple[str, float]]
    train_rmse: float
    mean_rmse: float


def boosted_regression_fit(spark: SparkSession, data_dir: str, rounds: int = 30, seed: int = 7) -> BoostedFit:
    frame = _compact_frame(spark, data_dir)
    data = boosting.assemble(frame.rows, frame.features).persist()
    try:
        train = data.where(F.col("is_train"))
        model = boosting.regressor(rounds, "y", seed, maxDepth=5).fit(train)
        train_rmse = boosting.validation_curve(model, train)[-1]
        y_sd = train.agg(F.stddev_pop("y")).first()[0]
    finally:
        data.unpersist()
    scored = boosting.clipped_prediction(data.where(~F.col("is_train")), model)
    return BoostedFit(scored.select("row_id", "prediction"), boosting.importances(model, frame.features),
                      train_rmse, float(y_sd))


def boosted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree log revenue predictions for score sessions."""
    return boosted_regression_fit(spark, data_dir).predictions


def best_iteration(spark: SparkSession, data_dir: str, max_rounds: int = MAX_ROUNDS, patience: int = PATIENCE,
                   stop_fraction: float = ASIDE, seed: int = 7) -> DataFrame:
    """Rounds chosen as the best prefix on a stop set drawn from the train rows."""
    frame = session_model_frame(read_sessions(spark, data_dir, row_id=True, splits=(TRAIN,)),
                                COMPACT_CATEGORIES, calendar=True)
    rows = materialize(frame.rows.select("row_id", "y", *frame.features, F.lit(1).alias("fold"),
                                         (seeded_uniform(F.col("row_id"), seed=seed) < stop_fraction).alias("stop")), "stop-rows")
    model = grown_trees.grow(rows, frame.features, "y", [0], ["row_id"], max_rounds=max_rounds, patience=patience, seed=seed)
    curve = model.curve(0)
    return spark.createDataFrame([(model.best_round(0), min(curve) if curve else None, len(model.rounds))],
                                 "best_round int, val_rmse double, rounds_fitted int")


@dataclass
class Holdout:
    scores: DataFrame
    report: DataFrame        # n, model_rmse, zero_rmse, best_round
    model: grown_trees.Ensemble
    frame: ModelFrame


def fit_until(frame: ModelFrame, cutoff: str, folder: str, patience: int = 100, max_rounds: int = MAX_ROUNDS,
              seed: int = 7) -> tuple[grown_trees.Ensemble, DataFrame]:
    """A session model fitted on labelled sessions up to the cutoff date and stopped on later ones.

    Returns the model, saved in ``folder``, and the later sessions.  Rows without a valid date count as early.
    """
    late = F.coalesce(F.try_to_date(F.col("date"), "yyyyMMdd") > F.to_date(F.lit(cutoff), "yyyyMMdd"), F.lit(False))
    train = materialize(frame.rows.where("is_train").select("row_id", "y", *frame.features, F.lit(1).alias("fold"),
                                                            late.alias("stop")), "holdout-rows")
    model = grown_trees.grow(train, frame.features, "y", [0], ["row_id"], folder, max_rounds=max_rounds, patience=patience, seed=seed)
    return model, train.where("stop")


def holdout_baseline_fit(spark: SparkSession, data_dir: str, cutoff: str = "20240531", patience: int = 100,
                         max_rounds: int = MAX_ROUNDS, out_path: str | None = None) -> Holdout:
    """Session model fitted on train rows up to the cutoff date, stopped on later train rows.

    ``out_path`` gets the ``model``, one score per visitor (``scores``) and the ``report`` of its error on the later rows.
    """
    out = out_path or scratch_path(spark, "holdout")
    frame = session_model_frame(read_sessions(spark, data_dir, row_id=True), BASELINE_CATEGORIES, start_time=True)
    model, late = fit_until(frame, cutoff, f"{out}/model", patience, max_rounds)
    p = F.greatest(F.col("predictions")[0], F.lit(0.0))
    error = model.predict(late, ["y"]).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg((p - F.col("y")) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg(F.col("y") ** 2)).alias("zero_rmse"))
    error.withColumn("best_round", F.when(F.col("n") > 0, F.lit(model.best_round(0)))).write.parquet(f"{out}/report")
    scored = model.predict(frame.rows.where("NOT is_train"), ["fullVisitorId"]).withColumn("q", F.expm1(p))
    stores.write_scores(rollup.visitor_log_revenue(scored, "q", ["fullVisitorId"], "PredictedLogRevenue"), f"{out}/scores")
    return Holdout(stores.read_scores(spark, f"{out}/scores"), spark.read.parquet(f"{out}/report"), model, frame)


def holdout_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the time-validated session model on later sessions, beside that of predicting zero."""
    return holdout_baseline_fit(spark, data_dir).report


def holdout_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-split visitors scored by summed predicted revenue of a time-validated session model."""
    return holdout_baseline_fit(spark, data_dir).scores


def streaming_visitor_scores(spark: SparkSession, data_dir: str, cutoff: str = "20240531") -> DataFrame:
    """Each visitor's predicted log revenue, kept up to date while their sessions arrive.

    A session model is fitted on the labelled sessions and saved with its category codes; the stream is scored with what
    was saved.  Categories that the model has not seen get a code of their own.
    """
    root = scratch_path(spark, "visitor-score-stream")
    frame = session_model_frame(read_sessions(spark, data_dir, row_id=True, splits=(TRAIN,)), BASELINE_CATEGORIES, start_time=True)
    fit_until(frame, cutoff, f"{root}/model")
    frame.dictionary.write.parquet(f"{root}/categories")
    score_stream(spark, f"{data_dir}/{SCORE}.parque[t]", root)  # as a pattern, the path may be a single file
    return keyed.latest(spark, f"{root}/table").select("fullVisitorId", "sessions", "PredictedLogRevenue")


def score_stream(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None) -> None:
    """Score the session files in ``folder`` that ``root`` hasn't seen yet with the session model saved there."""
    names, dictionary = category_columns(BASELINE_CATEGORIES), spark.read.parquet(f"{root}/categories")

    def prepare(stream: DataFrame) -> DataFrame:
        rows = stream.select(F.lit(False).alias("is_train"), F.lit(0).cast("long").alias("row_id"), "*")
        return encoders.encode_categories(session_columns(rows, BASELINE_CATEGORIES, start_time=True), names, dictionary)

    streams.running_visitor_scores(spark, folder, grown_trees.load(spark, f"{root}/model"), prepare, f"{root}/table",
                                   f"{root}/checkpoint", files_per_batch=files_per_batch)


# ------------------------------------------------------------------ cross-fitting

def cross_fit_trees(data: DataFrame, features: list[str], label: str, k: int, key: list[str], out: str, name: str,
                    settings: grown_trees.Settings, patience: int = PATIENCE, seed: int = 42) -> tuple[DataFrame, grown_trees.Ensemble]:
    """Out-of-fold predictions for train rows and per-fold predictions for score rows.

    ``data`` is a written table with ``is_train``, ``fullVisitorId``, ``fold`` (train rows), the key columns, the label
    and the features.  A fifth of the visitors outside a fold tell when its model stops.  ``out`` gets the
    ``model``, the ``predictions`` under ``name`` (is_train, key..., fold, prediction clipped at 0), and the
    ``rmse`` and ``importances`` by fold.  Training that was broken off is resumed.
    """
    spark = data.sparkSession
    train = data.where("is_train").withColumn("stop", seeded_uniform(F.col("fullVisitorId"), seed=seed) < ASIDE)
    model = grown_trees.grow(train, features, label, list(range(1, k + 1)), key, f"{out}/model", settings, MAX_ROUNDS, patience, seed)
    scored = model.predict(data.select("is_train", *key, "fold", label, *features), ["is_train", *key, "fold", label])
    own = F.struct("fold", F.get("predictions", F.col("fold") - 1).alias("p"))
    every = F.transform("predictions", lambda p, i: F.struct((i + 1).cast("int").alias("fold"), p.alias("p")))
    long = scored.select("is_train", *key, label, F.explode(F.when(F.col("is_train"), F.array(own)).otherwise(every)).alias("_p"))
    long = materialize(long.select("is_train", *key, label, "_p.fold", F.greatest("_p.p", F.lit(0.0)).alias("prediction")), "fold-predictions")
    stores.save_predictions(long.drop(label), f"{out}/predictions", name)
    metrics.rmse_report(long.where("is_train"), "prediction", label).write.mode("overwrite").parquet(f"{out}/rmse")
    spark.createDataFrame(model.importances(), "fold int, feature string, importance double") \
        .write.mode("overwrite").parquet(f"{out}/importances")
    return stores.load_predictions(spark, f"{out}/predictions", [name]).drop("model"), model


@dataclass
class SessionLevel:
    predictions: DataFrame   # is_train, row_id, fold, prediction
    rmse: DataFrame
    folds: DataFrame         # fullVisitorId, fold
    model: grown_trees.Ensemble
    rows: DataFrame          # the written session frame (keys, totals, visit number, revenue)


def session_level_cross_fit_run(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42, patience: int = PATIENCE,
                                out: str | None = None) -> SessionLevel:
    """Level 1 on the holdout model's session features (channel, device, geography, traffic
    source, totals, visit number and start time), folds grouped by visitor."""
    frame = session_model_frame(read_sessions(spark, data_dir, row_id=True), BASELINE_CATEGORIES, start_time=True)
    folds = materialize(group_kfold(frame.written.where("is_train"), "fullVisitorId", k, seed), "visitor-folds")
    data = frame.rows.select("is_train", "row_id", "fullVisitorId", "y", *frame.features).join(folds, "fullVisitorId", "left")
    data = materialize(data.withColumn("fold", F.when(F.col("is_train"), F.col("fold"))), "session-rows")
    out = out or scratch_path(spark, "session-level")
    predictions, model = cross_fit_trees(data, frame.features, "y", k, ["row_id"], out, "session_trees",
                                         grown_trees.Settings(), patience, seed)
    return SessionLevel(predictions, spark.read.parquet(f"{out}/rmse"), folds, model, frame.written)


def session_level_cross_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level 1: out-of-fold session predictions and per-fold score predictions."""
    return session_level_cross_fit_run(spark, data_dir).predictions


def level1_rmse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the session model by fold and over all sessions (fold null), as saved beside its predictions."""
    return session_level_cross_fit_run(spark, data_dir).rmse


def cross_fit_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session model's error on held-aside visitors after every round, with the round chosen for each fold."""
    model = session_level_cross_fit_run(spark, data_dir).model
    # A fold has as many rows as it trained rounds, 1000 at most.
    rows = [(fold, i, error, i == model.best_round(m)) for m, fold in enumerate(model.folds) for i, error in enumerate(model.curve(m), 1)]
    return spark.createDataFrame(rows, "fold int, round int, stop_rmse double, is_chosen boolean")


@dataclass
class VisitorLevel:
    scores: DataFrame
    importances: DataFrame
    rmse: DataFrame
    table: DataFrame
    features: list[str]
    folds: DataFrame
    store: str


def visitor_features(level1: SessionLevel, cap: int = 12) -> tuple[DataFrame, list[str]]:
    """Visitor table from session measures and level-1 predictions (fold-averaged for score rows), written once."""
    base = level1.rows.select("is_train", "row_id", "fullVisitorId", "visitStartTime",
                              F.col("totals_hits").alias("hits"), F.col("totals_pageviews").alias("pageviews"),
                              F.col("visit_number").alias("visitNumber"), F.col("revenue").alias("label"))
    per_row = rollup.average_folds(level1.predictions, ["is_train", "row_id"], "prediction")
    with_pred = materialize(base.join(per_row, ["is_train", "row_id"], "left").withColumn(
        "q", revenue_from_log(F.coalesce(F.col("prediction"), F.lit(0.0)))), "predicted-sessions")
    width = rollup.slot_width(with_pred, cap)
    table = rollup.visitor_table(with_pred, with_pred, ["hits", "pageviews", "visitNumber"], width, cap, written=True)
    feats = [c for c in table.columns if c not in ("is_train", "fullVisitorId", "target")]
    return materialize(columns.make_finite(table, feats), "visitor-features"), feats


def two_level_model_run(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42, patience: int = PATIENCE,
                        out_dir: str | None = None) -> VisitorLevel:
    out = out_dir or scratch_path(spark, "two-level")
    level1 = session_level_cross_fit_run(spark, data_dir, k=k, seed=seed, patience=patience, out=f"{out}/sessions")
    table, feats = visitor_features(level1)
    data = materialize(table.join(level1.folds, "fullVisitorId", "left").withColumn(
        "fold", F.when(F.col("is_train"), F.col("fold"))), "visitor-rows")
    predictions, _ = cross_fit_trees(data, feats, "target", k, ["fullVisitorId"], out, "visitor_trees",
                                     grown_trees.Settings(learning_rate=0.05), patience, seed)
    scores = rollup.average_folds(predictions.where("NOT is_train"), "fullVisitorId", "prediction") \
        .withColumnRenamed("prediction", "PredictedLogRevenue")
    stores.write_scores(scores, f"{out}/scores")
    return VisitorLevel(stores.read_scores(spark, f"{out}/scores"), spark.read.parquet(f"{out}/importances"),
                        spark.read.parquet(f"{out}/rmse"), table, feats, level1.folds, f"{out}/predictions")


def visitor_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every visitor feature in each fold's model, and its mean over the folds."""
    saved = two_level_model_run(spark, data_dir).importances
    mean = saved.groupBy("feature").agg(F.avg("importance").alias("mean_importance"))
    return saved.join(mean, "feature").select("feature", "fold", "importance", "mean_importance")


def two_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level 2: visitor model on rolled-up sessions and level-1 predictions; score visitors' log revenue."""
    return two_level_model_run(spark, data_dir).scores


# ------------------------------------------------------------------ classifier

APPLICANT_CATEGORIES = ["name_contract_type", "code_gender", "flag_own_car", "occupation_type"]
MISSING_NUMBER = -1.0e9


@dataclass
class ClassifierCV:
    probabilities: DataFrame
    auc: DataFrame


def applicant_default_cv_run(spark: SparkSession, data_dir: str, k: int = 5, rounds: int = 30,
                             seed: int = 13, out: str | None = None) -> ClassifierCV:
    """Cross-validated classifier; ``out`` gets the ``probabilities`` of all applicants and the ``auc`` by fold."""
    app = columns.split_labeled(read_applicants(spark, data_dir))
    numeric = [c for c, t in app.dtypes if c not in ("sk_id_curr", "target", "is_train") and t != "string"]
    dictionary = encoders.category_dictionary(app, APPLICANT_CATEGORIES)
    coded = encoders.encode_categories(app, APPLICANT_CATEGORIES, dictionary)
    # Missing numbers get a value below every real one, so trees can isolate them.
    coded = coded.select(*[F.coalesce(F.col(c).cast("double"), F.lit(MISSING_NUMBER)).alias(c) if c in numeric
                           else F.col(c) for c in coded.columns])
    feats = numeric + APPLICANT_CATEGORIES
    folds = shuffled_kfold(coded.where(F.col("is_train")), "sk_id_curr", k, seed)
    data = boosting.assemble(coded.join(folds, "sk_id_curr", "left"), feats).select(
        "sk_id_curr", "is_train", "fold", F.col("target").cast("double").alias("label"), "features").persist()
    data.count()  # fill the cache once before the concurrent fits read it
    train = data.where(F.col("is_train"))

    def fit(f):
        return f, boosting.classifier(rounds, "label", seed, maxDepth=4).fit(train.where(F.col("fold") != f))

    with ThreadPoolExecutor(k) as pool:
        models = dict(pool.map(fit, range(1, k + 1)))
    parts = []
    for f, model in sorted(models.items()):
        held = model.transform(train.where(F.col("fold") == f))
        sc = model.transform(data.where(~F.col("is_train")).withColumn("fold", F.lit(f)))
        for part in (held, sc):
            parts.append(part.select("sk_id_curr", "is_train", "fold", "label",
                                     _positive_probability("probability_vec").alias("probability")))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    per = long.groupBy("sk_id_curr", "is_train").agg(F.avg("probability").alias("probability"))
    oof = long.where(F.col("is_train")).select("fold", "label", F.col("probability").alias("score"))
    out = out or scratch_path(spark, "applicants")
    per.write.mode("overwrite").parquet(f"{out}/probabilities")
    metrics.auc_report(oof).write.mode("overwrite").parquet(f"{out}/auc")
    data.unpersist()
    return ClassifierCV(spark.read.parquet(f"{out}/probabilities"), spark.read.parquet(f"{out}/auc"))


def _positive_probability(vector_col: str):
    from pyspark.ml.functions import vector_to_array
    return F.get(vector_to_array(F.col(vector_col)), 1)


def applicant_default_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold default probabilities for labelled applicants and fold-averaged ones for the rest."""
    return applicant_default_cv_run(spark, data_dir).probabilities



# ------------------------------------------------------------------ stacking

def linear_fold_predictions(data: DataFrame, features: list[str], models: dict) -> DataFrame:
    """Predictions of fold models (intercept, coefficients): out-of-fold rows for train visitors, a row per fold for others."""
    prediction = linear.clipped(linear.per_fold_prediction(models, features)).alias("prediction")
    keys = ["is_train", "fullVisitorId", "fold"]
    every = F.explode(F.array(*[F.lit(int(f)) for f in sorted(models)]))
    return (data.where("is_train").select(*keys, prediction)
            .unionByName(data.where("NOT is_train").withColumn("fold", every).select(*keys, prediction)))


def visitor_ridge_predictions(table: DataFrame, features: list[str], folds: DataFrame,
                              alpha: float = 1.0) -> DataFrame:
    """Cross-fitted ridge on visitor features: OOF rows for train visitors, per-fold rows for score visitors."""
    data = table.join(folds, "fullVisitorId", "left")
    moments = linear.fold_moments(data.where("is_train"), features, "target", "fold")
    return linear_fold_predictions(data, features, linear.out_of_fold_models(moments, lambda m: linear.ridge(m, alpha)))


def standardised(rows: DataFrame, features: list[str], fit: Column) -> DataFrame:
    """Features with mean 0 and deviation 1 over the rows where ``fit`` holds; constant ones become 0."""
    row = rows.where(fit).agg(*[x for c in features for x in (F.avg(c), F.stddev_pop(c))]).first()
    scaled = {c: (F.col(c) - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0)
              for c, mean, deviation in zip(features, row[::2], row[1::2])}
    return rows.withColumns(scaled)


CANDIDATES = ["boosted", "ridge", "lasso", "svr"]


def stacked_candidates_run(spark: SparkSession, data_dir: str, alpha: float = 0.51932, patience: int = PATIENCE,
                           out: str | None = None) -> DataFrame:
    """Cross-fit four visitor models on the same features and folds, and lay their predictions side by side.

    Each model's predictions are stored under its name in ``predictions`` of ``out``; storing one again replaces only its own.
    """
    out = out or scratch_path(spark, "candidates")
    level2 = two_level_model_run(spark, data_dir, patience=patience, out_dir=out)
    store = f"{out}/predictions"
    stores.save_predictions(stores.load_predictions(spark, store, ["visitor_trees"]).drop("model"), store, "boosted")
    data = materialize(standardised(level2.table.join(level2.folds, "fullVisitorId", "left"), level2.features, F.col("is_train")),
                       "standardised-visitors")
    train = data.where("is_train")
    moments = linear.fold_moments(train, level2.features, "target", "fold")
    fitted = {"ridge": linear.out_of_fold_models(moments, lambda m: linear.ridge(m, alpha)),
              "lasso": linear.out_of_fold_models(moments, lambda m: linear.lasso(m, alpha)),
              "svr": out_of_fold_svr(train, level2.features, "target")}
    for name, models in fitted.items():
        stores.save_predictions(linear_fold_predictions(data, level2.features, models), store, name)
    return candidate_matrix(spark, store, level2.table.select("is_train", "fullVisitorId", F.col("target").alias("label")), CANDIDATES)


def candidate_matrix(spark: SparkSession, store: str, labels: DataFrame, models: list[str]) -> DataFrame:
    """One row per visitor with the label and a column per stored model; several folds' predictions are averaged."""
    per_visitor = stores.load_predictions(spark, store, models).groupBy("model", "is_train", "fullVisitorId").agg(
        F.avg("prediction").alias("prediction"))
    return joins.stack_matrix(per_visitor, models, labels)


def stacked_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold predictions of every candidate visitor model beside the label, one row per labelled visitor."""
    return stacked_candidates_run(spark, data_dir).where("is_train").select("fullVisitorId", "label", *CANDIDATES)


def stack_models_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Visitor boosted trees and visitor ridge, blended by least squares on their OOF columns."""
    level2 = two_level_model_run(spark, data_dir)
    stores.save_predictions(visitor_ridge_predictions(level2.table, level2.features, level2.folds),
                            level2.store, "visitor_ridge")
    models = ["visitor_trees", "visitor_ridge"]
    labels = level2.table.select("is_train", "fullVisitorId", F.col("target").alias("label"))
    matrix = candidate_matrix(spark, level2.store, labels, models)
    scores = stacking.stack_linear(matrix, models)
    out_dir = out_dir or scratch_path(spark, "stacked-scores")
    stores.write_scores(scores, out_dir)
    return stores.read_scores(spark, out_dir)


def stack_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final visitor scores from a meta-model over several visitor models' out-of-fold predictions."""
    return stack_models_run(spark, data_dir)
