"""Jobs whose results are approximate or seeded, checked against exact DuckDB answers and bounds."""

from __future__ import annotations

import math

import pytest

from tests.oracle import duckdb_rows
from visitspark.plans import features, reports, session_sql

EXACT_VISITORS = session_sql.SESSION_PRELUDE + """
SELECT is_train, date, count(*) AS sessions, count(DISTINCT fullVisitorId) AS visitors
FROM leaves GROUP BY is_train, date"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_visitor_counts_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duckdb_rows(data_dir, EXACT_VISITORS)[1]}
    got = {(r["is_train"], r["date"]): (r["sessions"], r["visitors"])
           for r in reports.approx_visitor_counts(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, (sessions, visitors) in exact.items():
        assert got[key][0] == sessions
        allowed = 2 if visitors < 40 else 0.05 * visitors
        assert abs(got[key][1] - visitors) <= allowed


PAYING = session_sql.SESSION_PRELUDE + """
SELECT channelGrouping, rev FROM leaves WHERE is_train AND rev_text IS NOT NULL"""


def test_approx_revenue_quantiles_rank_error(spark, sf001):
    values: dict[str, list[float]] = {}
    for channel, rev in duckdb_rows(sf001, PAYING)[1]:
        values.setdefault(channel, []).append(rev)
    got = {r["channelGrouping"]: r for r in reports.approx_revenue_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for channel, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[channel]["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in [(0.5, "q50"), (0.9, "q90")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[channel][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_sample_rows_size_and_multiset(spark, sf001):
    n = duckdb_rows(sf001, "SELECT count(*) FROM train_sessions")[1][0][0]
    for fraction in (0.3, 0.6):
        sample = features.sample_rows(spark, sf001, fraction=fraction, seed=3)
        rows = sample.collect()
        assert abs(len(rows) - fraction * n) <= 4 * math.sqrt(n * fraction * (1 - fraction)) + 1
        again = features.sample_rows(spark, sf001, fraction=fraction, seed=3).collect()
        assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    full = {}
    for r in duckdb_rows(sf001, "SELECT sessionId, visitStartTime, totals FROM train_sessions")[1]:
        full[r] = full.get(r, 0) + 1
    seen = {}
    for r in features.sample_rows(spark, sf001, fraction=0.6, seed=3).select(
            "sessionId", "visitStartTime", "totals").collect():
        seen[tuple(r)] = seen.get(tuple(r), 0) + 1
    assert all(full.get(k, 0) >= c for k, c in seen.items())


def test_select_features_roles(spark, sf001):
    roles = dict((r["column"], r["kind"]) for r in features.select_features(spark, sf001).collect())
    for excluded in ["date", "sessionId", "visitId", "visitStartTime", "fullVisitorId", "is_train",
                     "totals_transactionRevenue"]:
        assert excluded not in roles
    assert roles["visitNumber"] == "numeric"
    assert roles["totals_hits"] == "numeric"
    assert roles["channelGrouping"] == "category"
    assert roles["trafficSource_keyword"] == "category"
    assert roles["device_browser"] == "category"


def test_bucket_source_rules(spark):
    from visitspark.functions.buckets import bucket_source
    # Made-up source hosts covering rule order and fallbacks.
    cases = [("google.com", "google"), ("m.youtube.com", "youtube"), (None, "nan"), ("(not set)", "(not set)"),
             ("Yahoo", "yahoo"), ("t.co", "t.co"), ("mail.example", "mail"), ("zzz", "others"),
             ("googleads.yahoo", "google")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(bucket_source("s")).collect()]
    assert got == [want for _, want in cases]
