"""Validation splits: visitor folds, seeded row folds and labelled/unlabelled parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitspark.operators import columns, folds
from visitspark.sources.tables import TRAIN, read_applicants, read_sessions_table


def group_kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Each distinct train visitor's fold; folds differ by at most one visitor."""
    return folds.group_kfold(read_sessions_table(spark, data_dir, TRAIN), "fullVisitorId", k, seed)


def shuffled_kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 13) -> DataFrame:
    """Seeded unstratified folds of the labelled applicants."""
    labelled = read_applicants(spark, data_dir).where("target IS NOT NULL")
    return folds.shuffled_kfold(labelled, "sk_id_curr", k, seed)


def split_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every applicant once, flagged as labelled training row or row to score."""
    return columns.split_labeled(read_applicants(spark, data_dir)).select("sk_id_curr", "is_train", "target")


SPLIT_LABELED_SQL = "SELECT sk_id_curr, target IS NOT NULL AS is_train, target FROM applicant_features"
