"""Store, upsert and streaming jobs against SQL; feature-table jobs by their properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duckdb_rows
from visitspark.plans import pipelines as pl
from visitspark.plans import pipelines_sql as q

CASES = [
    ("write_flat_text", pl.write_flat_text, q.FLAT_TEXT_ROUND_TRIP),
    ("feature_store", pl.feature_store, q.SCORE_SPLIT_HITS),
    ("report_upsert", pl.report_upsert, q.LAST_REPORT_PER_VISIT),
    ("streaming_visitor_revenue", pl.streaming_visitor_revenue, q.RUNNING_VISITOR_REVENUE),
    ("streaming_daily_profile", pl.streaming_daily_profile, q.RUNNING_DAILY_PROFILE),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, data_dir), data_dir, sql) > 0


def _rows(data_dir, sql):
    return duckdb_rows(data_dir, sql)[1][0][0]


def test_feature_tables_keep_every_session(spark, odd):
    sessions = _rows(odd, "SELECT (SELECT count(*) FROM train_sessions) + (SELECT count(*) FROM score_sessions)")
    bucketed = pl.bucketed_features(spark, odd)
    assert bucketed.count() == sessions
    assert {"browser_family", "source_class", "adContent_class", "next_session_1", "next_session_2",
            "sess_date_dow", "medium_source"} <= set(bucketed.columns)
    ingested = pl.ingest_sessions(spark, odd)
    assert ingested.count() == sessions
    assert "trafficSource_adwordsClickInfo" not in ingested.columns
    assert "socialEngagementType" not in ingested.columns


def test_enriched_rows_follow_report_matches(spark, odd):
    sessions = _rows(odd, "SELECT (SELECT count(*) FROM train_sessions) + (SELECT count(*) FROM score_sessions)")
    enriched = pl.enriched_features(spark, odd)
    assert enriched.count() >= sessions
    assert enriched.select("row_id", "is_train").distinct().count() == sessions


def test_embeddings_replace_categories(spark, sf001):
    vectors = pl.fit_category_vectors(spark, sf001)
    assert vectors.count() > 0
    assert all(len(r["vector"]) == 7 for r in vectors.collect())
    table = pl.embedded_features(spark, sf001)
    assert {f"e_{i}" for i in range(7)} <= set(table.columns)
    assert "channelGrouping" not in table.columns
    assert table.where(F.col("e_0").isNull()).count() == 0


def test_enriched_features_shuffles_whole_rows_once(spark, sf0001, capsys):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.debug.maxToStringFields": "1000"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        pl.enriched_features(spark, sf0001).explain("formatted")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    steps = capsys.readouterr().out.split("\n\n")
    assert sum(") Exchange" in step and "device_language" in step for step in steps) == 1
