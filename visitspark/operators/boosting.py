"""Boosted trees from Spark MLlib with a fixed number of rounds, and their validation curves.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# MLlib gives the first tree full weight, so leaves need enough rows not to chase rare
# large labels (revenue is present in about 1% of sessions).  Trees are shallow, so
# executors route rows through the broadcast tree instead of caching a node id per row
# (``cacheNodeIds``), which halves the work per round and keeps no extra per-row state.
DEFAULT_TREE = {"maxDepth": 5, "maxBins": 32, "stepSize": 0.1, "subsamplingRate": 1.0,
                "featureSubsetStrategy": "all", "minInstancesPerNode": 20}


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Feature vector column; nulls must be filled before (MLlib rejects NaN and null)."""
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(df)


def _checkpointing() -> None:
    """Tree learners checkpoint node ids every few rounds; make sure the folder is set."""
    from pyspark.sql import SparkSession
    from visitspark.session import checkpoint_dir
    spark = SparkSession.getActiveSession()
    if spark is not None:
        checkpoint_dir(spark)


def regressor(rounds: int, label: str = "label", seed: int = 7, **params) -> GBTRegressor:
    _checkpointing()
    settings = dict(DEFAULT_TREE)
    settings.update(params)
    return GBTRegressor(featuresCol="features", labelCol=label, predictionCol="raw", maxIter=rounds,
                        seed=seed, lossType="squared", cacheNodeIds=False, checkpointInterval=10, **settings)


def classifier(rounds: int, label: str = "label", seed: int = 7, **params) -> GBTClassifier:
    _checkpointing()
    settings = dict(DEFAULT_TREE)
    settings.update(params)
    model = GBTClassifier(featuresCol="features", labelCol=label, predictionCol="raw_class", maxIter=rounds,
                          seed=seed, cacheNodeIds=False, checkpointInterval=10, **settings)
    return model.setProbabilityCol("probability_vec").setRawPredictionCol("raw_margin")


def validation_curve(model: GBTRegressionModel, valid: DataFrame) -> list[float]:
    """RMSE after each round on ``valid`` (one pass per evaluation)."""
    return [math.sqrt(max(v, 0.0)) for v in model.evaluateEachIteration(valid, "squared")]


def importances(model, features: list[str]) -> list[tuple[str, float]]:
    vec = model.featureImportances
    return [(f, float(vec[i])) for i, f in enumerate(features)]


def clipped_prediction(df: DataFrame, model, name: str = "prediction") -> DataFrame:
    """Apply a regressor and clip its output at zero."""
    out = model.transform(df)
    return out.withColumn(name, F.when(F.col("raw") < 0, F.lit(0.0)).otherwise(F.col("raw"))).drop("raw")
