"""Which blocks of features matter: a linear model with all of them, and with one block left out at a time.

One pass over the table gives the sums that every fit needs.  Each case, the full set or a block left out, then takes one
more pass for its errors, and its result is saved at once; a run that finds saved cases goes on with the others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitspark.operators import linear

CASE = "dropped string, fold int, squares double, n long"


def feature_blocks(features: list[str], size: int) -> dict[str, list[str]]:
    """The features left in each case, by the first feature of the block left out; ``none`` has them all.

    Blocks are consecutive runs of ``size`` features; a shorter rest is not tested.
    """
    starts = range(0, len(features) - size + 1, size)
    return {"none": features} | {features[i]: features[:i] + features[i + size:] for i in starts}


def block_ablation(table: DataFrame, features: list[str], label: str, folder: str, fold: str = "fold", block: int = 3,
                   alpha: float = 1.0) -> DataFrame:
    """``dropped``, ``fold``, ``rmse`` and ``n`` for each case and fold, and with ``fold`` null over all rows.

    A ridge model is fitted on the other folds, its intercept unpenalised, and predictions are clipped at zero.  Null
    features count as 0.  ``folder`` keeps the finished cases; it belongs to one table, label and block size.
    """
    spark = table.sparkSession
    rows = table.select(F.col(fold).alias("fold"), F.col(label).cast("double").alias("_y"),
                        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features]).persist()
    try:
        done = {r["dropped"] for r in spark.read.schema(CASE).parquet(folder).select("dropped").distinct().collect()}
    except AnalysisException:  # nothing saved yet
        done = set()
    try:
        moments = None
        for dropped, left in feature_blocks(features, block).items():
            if dropped in done:
                continue
            moments = moments or linear.fold_moments(rows, features, "_y", "fold")
            places = [features.index(c) for c in left]
            models = linear.out_of_fold_models({f: m.subset(places) for f, m in moments.items()}, lambda m: linear.ridge(m, alpha))
            error = linear.clipped(linear.per_fold_prediction(models, left)) - F.col("_y")
            (rows.groupBy("fold").agg(F.sum(error * error).alias("squares"), F.count(F.lit(1)).alias("n"))
             .select(F.lit(dropped).alias("dropped"), F.col("fold").cast("int"), "squares", "n")
             .coalesce(1).write.mode("append").parquet(folder))
    finally:
        rows.unpersist()
    by_fold = spark.read.schema(CASE).parquet(folder)
    pooled = by_fold.groupBy("dropped").agg(F.sum("squares").alias("squares"), F.sum("n").alias("n"))
    every = by_fold.unionByName(pooled.withColumn("fold", F.lit(None).cast("int")))
    return every.select("dropped", "fold", F.sqrt(F.col("squares") / F.col("n")).alias("rmse"), "n")
