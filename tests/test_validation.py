"""Fold assignment properties and the labelled split."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.oracle import assert_same, duckdb_rows
from visitspark.plans import validation


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_group_folds_balanced_and_deterministic(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = validation.group_kfold(spark, data_dir).collect()
    visitors = [r["fullVisitorId"] for r in rows]
    want = sorted(r[0] for r in duckdb_rows(data_dir, "SELECT DISTINCT fullVisitorId FROM train_sessions")[1])
    assert sorted(visitors) == want
    sizes = Counter(r["fold"] for r in rows)
    assert set(sizes) <= set(range(1, 6)) and max(sizes.values()) - min(sizes.values()) <= 1
    again = {r["fullVisitorId"]: r["fold"] for r in validation.group_kfold(spark, data_dir).collect()}
    assert again == {r["fullVisitorId"]: r["fold"] for r in rows}


def test_group_folds_eleven_visitors(spark):
    # Made-up visitor ids, including the same digits with and without leading zeros.
    ids = ["7", "0000000000000000007"] + [str(i) for i in range(100, 109)]
    from visitspark.operators.folds import group_kfold
    df = spark.createDataFrame([(v,) for v in ids for _ in range(3)], "fullVisitorId string")
    sizes = sorted(Counter(r["fold"] for r in group_kfold(df, "fullVisitorId").collect()).values())
    assert sizes == [2, 2, 2, 2, 3]


def test_row_folds_balanced(spark, sf001):
    rows = validation.shuffled_kfold(spark, sf001).collect()
    sizes = Counter(r["fold"] for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    n = duckdb_rows(sf001, "SELECT count(*) FROM applicant_features WHERE target IS NOT NULL")[1][0][0]
    assert len({r["sk_id_curr"] for r in rows}) == n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_split_labeled(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(validation.split_labeled(spark, data_dir), data_dir, validation.SPLIT_LABELED_SQL) > 0
