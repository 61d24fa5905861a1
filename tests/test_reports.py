"""Reporting jobs against their SQL definitions, on regular and odd data."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from visitspark.plans import reports, reports_sql, session_sql

CASES = [
    ("visitor_revenue", reports.visitor_revenue, reports_sql.REVENUE_PER_VISITOR),
    ("dimension_profile", reports.dimension_profile, reports_sql.DIMENSION_PROFILE),
    ("daily_profile", reports.daily_profile, reports_sql.DAILY_PROFILE),
    ("visitor_rollup", reports.visitor_rollup, reports_sql.VISITOR_ROLLUP),
    ("channel_report", reports.channel_report, reports_sql.CHANNEL_REPORT),
    ("returning_visitors", reports.returning_visitors, reports_sql.RETURNING_VISITORS),
    ("read_report", reports.read_report_job, session_sql.PARSED_REPORT),
    ("report_coverage", reports.report_coverage, reports_sql.REPORT_COVERAGE),
    ("read_sessions", reports.read_sessions_job, reports_sql.TAGGED_SESSIONS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    n = assert_same(job(spark, data_dir), data_dir, sql)
    assert n > 0


def test_revenue_checksum(spark, sf001):
    df = reports.visitor_revenue(spark, sf001)
    total = sum(r["revenue"] for r in df.collect())
    observed = reports.REVENUE_CHECKSUM["observation"].get
    assert observed["grand_total"] == pytest.approx(total)
