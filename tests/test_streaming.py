"""Streaming jobs resume from their checkpoints without loss or repeats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.oracle import assert_same
from visitspark.plans import pipelines_sql
from visitspark.session import scratch_path
from visitspark.sources import keyed
from visitspark.sources.tables import read_sessions_table
from visitspark.streaming import sessions as streams


def test_visitor_revenue_state_survives_restart(spark, odd):
    root = scratch_path(spark, "stream-restart")
    landing = f"{root}/landing"
    train = read_sessions_table(spark, odd, "train_sessions", row_id=True)
    n = train.count()
    halves = [train.where(F.col("row_id") < n // 2), train.where(F.col("row_id") >= n // 2)]
    for i, half in enumerate(halves):
        half.drop("row_id").coalesce(1).write.mode("overwrite").parquet(f"{root}/staged-{i}")
        os.makedirs(landing, exist_ok=True)
        for name in os.listdir(f"{root}/staged-{i}"):
            if name.endswith(".parquet"):
                os.link(f"{root}/staged-{i}/{name}", f"{landing}/part-{i}.parquet")
        # Each run stops after the files present; the next one restarts from the checkpoint.
        streams.running_visitor_revenue(spark, landing, f"{root}/table", f"{root}/checkpoint")
    result = keyed.latest(spark, f"{root}/table").select("fullVisitorId", "sessions", "revenue")
    assert assert_same(result, odd, pipelines_sql.RUNNING_VISITOR_REVENUE) > 0
