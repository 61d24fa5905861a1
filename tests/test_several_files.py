"""Tables stored as several files give the same results as tables of one file."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from visitspark.plans import features, pipelines
from visitspark.session import scratch_path
from visitspark.sources import keyed
from visitspark.streaming import sessions as streams

JOBS = [features.gap_previous, features.duplicate_counts, features.factorize, features.label_encode, features.ordered_preview,
        features.sample_rows, features.minmax_scale, pipelines.report_upsert, pipelines.streaming_visitor_revenue,
        pipelines.streaming_daily_profile]


@pytest.fixture(scope="module")
def split(odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("split")
    for name in ("train_sessions", "score_sessions", "visit_report"):
        table = pq.read_table(f"{odd}/{name}.parquet")
        os.makedirs(folder / f"{name}.parquet")
        size = -(-table.num_rows // 4)
        for i in range(4):
            pq.write_table(table.slice(i * size, size), folder / f"{name}.parquet" / f"part-{i}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result(spark, odd, split, job):
    rows = sorted(map(repr, job(spark, odd).collect()))
    assert rows and sorted(map(repr, job(spark, split).collect())) == rows


def test_days_that_arrive_late_are_counted(spark, odd):
    """Score sessions are read first and the earlier train sessions after a restart."""
    root = scratch_path(spark, "late-days")
    landing = {}
    for is_train, name in ((True, "train_sessions"), (False, "score_sessions")):
        landing[is_train] = (f"{root}/{name}", "*.parquet")
        os.makedirs(f"{root}/{name}")
    for name in ("score_sessions", "train_sessions"):
        os.symlink(f"{odd}/{name}.parquet", f"{root}/{name}/part-0.parquet")
        streams.running_daily_profile(spark, landing, f"{root}/table", f"{root}/checkpoint")
    counted = {r["is_train"]: r["n"] for r in keyed.latest(spark, f"{root}/table").groupBy("is_train")
               .agg({"sessions": "sum"}).withColumnRenamed("sum(sessions)", "n").collect()}
    assert counted == {t: pq.read_metadata(f"{odd}/{n}.parquet").num_rows for t, n in ((True, "train_sessions"), (False, "score_sessions"))}
