"""DuckDB statements of what the reporting jobs in ``reports`` return."""

from visitspark.plans.session_sql import PARSED_REPORT, SESSION_PRELUDE

TAGGED_SESSIONS = """SELECT true AS is_train, * FROM train_sessions
UNION ALL
SELECT false AS is_train, * FROM score_sessions"""

REVENUE_PER_VISITOR = SESSION_PRELUDE + """
SELECT fullVisitorId, coalesce(sum(rev), 0.0) AS revenue, ln(1 + coalesce(sum(rev), 0.0)) AS log_revenue
FROM leaves WHERE is_train GROUP BY fullVisitorId"""

DIMENSION_PROFILE = SESSION_PRELUDE + """, v AS (
  SELECT rev_text, device_browser AS browser, device_deviceCategory AS deviceCategory,
         device_operatingSystem AS operatingSystem, geoNetwork_continent AS continent,
         geoNetwork_subContinent AS subContinent, geoNetwork_networkDomain AS networkDomain,
         trafficSource_source AS source, trafficSource_medium AS medium,
         totals_pageviews AS pageviews, totals_hits AS hits
  FROM leaves WHERE is_train
), l AS (
  UNPIVOT v ON browser, deviceCategory, operatingSystem, continent, subContinent, networkDomain,
               source, medium, pageviews, hits
  INTO NAME dimension VALUE value
)
SELECT dimension, value, count(*) AS sessions, count(rev_text) AS revenue_sessions,
       avg(TRY_CAST(rev_text AS DOUBLE)) AS mean_revenue
FROM l WHERE value IS NOT NULL GROUP BY dimension, value"""

DAILY_PROFILE = SESSION_PRELUDE + """
SELECT is_train, date, count(*) AS sessions, CASE WHEN is_train THEN count(rev_text) END AS revenue_sessions
FROM leaves GROUP BY is_train, date"""

VISITOR_ROLLUP = SESSION_PRELUDE + """
SELECT is_train, fullVisitorId,
       avg(hits) AS hits, sum(hits) AS hits_sum, stddev_samp(hits) AS hits_std,
       avg(pageviews) AS pageviews, sum(pageviews) AS pageviews_sum, stddev_samp(pageviews) AS pageviews_std,
       avg(visitNumber::DOUBLE) AS visitNumber, sum(visitNumber::DOUBLE) AS visitNumber_sum,
       stddev_samp(visitNumber::DOUBLE) AS visitNumber_std
FROM leaves GROUP BY is_train, fullVisitorId"""

CHANNEL_REPORT = SESSION_PRELUDE + """
SELECT is_train, channelGrouping, count(*) AS sessions, count(DISTINCT fullVisitorId) AS visitors,
       count(rev_text) AS paying_sessions, coalesce(sum(rev), 0.0) AS revenue
FROM leaves GROUP BY is_train, channelGrouping"""

RETURNING_VISITORS = """WITH t AS (SELECT fullVisitorId, count(*) AS n FROM train_sessions GROUP BY fullVisitorId),
     s AS (SELECT fullVisitorId, count(*) AS n, min(visitStartTime) AS first_start
           FROM score_sessions GROUP BY fullVisitorId)
SELECT t.fullVisitorId, t.n AS train_sessions, s.n AS score_sessions, s.first_start AS first_score_start
FROM t JOIN s ON t.fullVisitorId = s.fullVisitorId"""

REPORT_COVERAGE = """WITH r AS (""" + PARSED_REPORT + """
), s AS (
  SELECT true AS is_train, visitId FROM train_sessions UNION ALL SELECT false, visitId FROM score_sessions
), ids AS (
  SELECT is_train, visit_id, count(*) AS n FROM r WHERE visit_id IS NOT NULL GROUP BY is_train, visit_id
), sess AS (
  SELECT s.is_train, count(*) AS session_rows, count(ids.visit_id) AS matched_rows
  FROM s LEFT JOIN ids ON ids.is_train = s.is_train AND ids.visit_id = s.visitId
  GROUP BY s.is_train
), rep AS (
  SELECT is_train, count(*) AS report_rows, count(*) FILTER (WHERE visit_id IS NULL) AS bad_ids
  FROM r GROUP BY is_train
), rp AS (
  SELECT is_train, count(*) FILTER (WHERE n > 1) AS repeated_ids FROM ids GROUP BY is_train
)
SELECT sess.is_train, session_rows, matched_rows, coalesce(report_rows, 0) AS report_rows,
       coalesce(bad_ids, 0) AS bad_ids, coalesce(repeated_ids, 0) AS repeated_ids
FROM sess LEFT JOIN rep USING (is_train) LEFT JOIN rp USING (is_train)"""
