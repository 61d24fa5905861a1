"""DuckDB statements of what the store, upsert and streaming jobs in ``pipelines`` return."""

from visitspark.plans.reports_sql import DAILY_PROFILE, TAGGED_SESSIONS
from visitspark.plans.session_sql import PARSED_REPORT, SESSION_PRELUDE

FLAT_TEXT_ROUND_TRIP = TAGGED_SESSIONS

SCORE_SPLIT_HITS = SESSION_PRELUDE + """
SELECT fullVisitorId, visitId, visitStartTime, TRY_CAST(totals_hits AS BIGINT) AS hits FROM leaves WHERE NOT is_train"""

LAST_REPORT_PER_VISIT = """WITH r AS (
  SELECT row_number() OVER () AS seq, * FROM (""" + PARSED_REPORT + """)
)
SELECT is_train, visit_id, sessions, avg_session_duration, bounce_rate, revenue, transactions, goal_conversion_rate
FROM r WHERE visit_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY is_train, visit_id ORDER BY seq DESC) = 1"""

RUNNING_VISITOR_REVENUE = SESSION_PRELUDE + """
SELECT fullVisitorId, count(*) AS sessions, coalesce(sum(rev), 0.0) AS revenue FROM leaves WHERE is_train
GROUP BY fullVisitorId"""

RUNNING_DAILY_PROFILE = DAILY_PROFILE
