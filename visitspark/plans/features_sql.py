"""DuckDB statements of what the session feature jobs in ``features`` return."""

from visitspark.functions.buckets import (AD_CONTENT_RULES, BROWSER_EXACT, BROWSER_MOBILE, KEEP)
from visitspark.functions.crosses import cross_definitions
from visitspark.functions.json_cells import DEVICE_KEYS, GEO_KEYS, TOTALS_KEYS, TRAFFIC_KEYS
from visitspark.plans.session_sql import PARSED_REPORT, SESSION_PRELUDE

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PAIR = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
_SURROGATE = r"\\u[dD][89a-fA-F][0-9a-fA-F]{2}"


def _names(cell, keys):
    return [f"{cell}_{k}" for k in keys]


def _quote(values):
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_DEVICE = _names("device", DEVICE_KEYS)
_GEO = _names("geoNetwork", GEO_KEYS)
_EXTRACTED = _names("totals", TOTALS_KEYS) + _names("trafficSource", TRAFFIC_KEYS)
_PROMOTABLE = [c for c in _EXTRACTED if c != "trafficSource_adwordsClickInfo"]

FLATTENED_LEAVES = SESSION_PRELUDE + f"""
SELECT is_train, fullVisitorId, {', '.join(_DEVICE + _GEO)} FROM leaves"""

EXTRACTED_LEAVES = SESSION_PRELUDE + f"""
SELECT is_train, fullVisitorId, {', '.join(_EXTRACTED)} FROM leaves"""

_PROMOTE_CTE = f""", p AS (
  SELECT * FROM (SELECT {', '.join(_PROMOTABLE)} FROM leaves)
  UNPIVOT INCLUDE NULLS (value FOR cname IN ({', '.join(_PROMOTABLE)}))
), types AS (
  SELECT cname, CASE WHEN count(*) FILTER (WHERE value IS NOT NULL AND value NOT IN ('true', 'false')
                                              AND NOT regexp_matches(value, '{_NUMBER}')) = 0
                      THEN 'double' ELSE 'string' END AS type
  FROM p GROUP BY cname
)"""

PROMOTED_TYPES = SESSION_PRELUDE + _PROMOTE_CTE + """
SELECT cname AS "column", type FROM types"""

_CONST_CANDIDATES = ["channelGrouping", "socialEngagementType", "visitNumber"] + _DEVICE + _GEO + _EXTRACTED

CONSTANT_COLUMNS = SESSION_PRELUDE + f""", c AS (
  SELECT * FROM (SELECT channelGrouping, socialEngagementType, visitNumber::VARCHAR AS visitNumber,
                        {', '.join(_DEVICE + _GEO + _EXTRACTED)} FROM leaves)
  UNPIVOT INCLUDE NULLS (value FOR cname IN ({', '.join(_CONST_CANDIDATES)}))
)
SELECT cname AS "column" FROM c GROUP BY cname
HAVING count(value) = 0 OR (count(value) = count(*) AND min(value) = max(value))"""

_UNINF = [c for c in _CONST_CANDIDATES if c not in ("totals_transactionRevenue", "trafficSource_adwordsClickInfo")]

UNINFORMATIVE_COLUMNS = SESSION_PRELUDE + _PROMOTE_CTE + f""", c AS (
  SELECT * FROM (SELECT is_train, channelGrouping, socialEngagementType,
                        visitNumber::VARCHAR AS visitNumber, {', '.join(c for c in _UNINF if c not in ('channelGrouping', 'socialEngagementType', 'visitNumber'))}
                 FROM leaves)
  UNPIVOT INCLUDE NULLS (value FOR cname IN ({', '.join(_UNINF)}))
), typed AS (
  SELECT c.*, (c.cname = 'visitNumber' OR coalesce(t.type = 'double', false)) AS numeric,
         coalesce(CASE WHEN value = 'true' THEN 1.0 WHEN value = 'false' THEN 0.0
                       ELSE TRY_CAST(value AS DOUBLE) END, 0.0) AS number
  FROM c LEFT JOIN types t USING (cname)
), per AS (
  SELECT cname, is_train,
         bool_or(numeric) AS numeric,
         min(number) = max(number) AS flat_number,
         count(value) = 0 OR (count(value) = count(*) AND min(value) = max(value)) AS flat_text
  FROM typed GROUP BY cname, is_train
)
SELECT cname AS "column" FROM per GROUP BY cname
HAVING bool_or(CASE WHEN numeric THEN flat_number ELSE flat_text END)
UNION ALL SELECT 'trafficSource_adwordsClickInfo'"""

_KW_RAW = r"""regexp_extract(trafficSource_raw, '(?:^|[{,])\s*"keyword"\s*:\s*"((?:[^"\\]|\\.)*)"', 1)"""

SANITIZED_KEYWORDS = SESSION_PRELUDE + f"""
SELECT is_train, fullVisitorId, visitId,
       CASE WHEN json_type(trafficSource__o, '$.keyword') = 'VARCHAR'
                 AND NOT regexp_matches(regexp_replace({_KW_RAW}, '{_PAIR}', '', 'g'), '{_SURROGATE}')
            THEN trafficSource_keyword END AS keyword
FROM leaves"""

IMPUTED_TARGET = SESSION_PRELUDE + """
SELECT is_train, fullVisitorId, visitId, CASE WHEN is_train THEN coalesce(rev, 0.0) END AS target FROM leaves"""

TIME_SPLIT = """SELECT fullVisitorId, visitId, date,
       CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE END
         > DATE '2024-05-31' AS is_validation
FROM train_sessions"""

ID_MISMATCH = """SELECT true AS is_train, fullVisitorId, visitId, visitStartTime,
       coalesce(visitId <> visitStartTime, true) AS id_incoherence FROM train_sessions
UNION ALL
SELECT false, fullVisitorId, visitId, visitStartTime, coalesce(visitId <> visitStartTime, true) FROM score_sessions"""

_REPORT_SELECT = "SELECT * FROM (" + PARSED_REPORT.replace("SELECT split = 'train' AS is_train,", "SELECT client_id, revenue AS revenue_text, avg_session_duration AS duration_text, split = 'train' AS is_train,") + ")"

CLIENT_IDS = "SELECT client_id, visit_id FROM (" + _REPORT_SELECT + ")"
CURRENCY_VALUES = "SELECT client_id, revenue_text AS revenue, revenue AS revenue_value FROM (" + _REPORT_SELECT + ")"
DURATION_MINUTES = ("SELECT client_id, duration_text AS avg_session_duration, avg_session_duration AS minutes FROM ("
                    + _REPORT_SELECT + ")")
PERCENT_VALUES = ("SELECT client_id, bounce_rate AS bounce_value, goal_conversion_rate AS goal_value FROM ("
                  + _REPORT_SELECT + ")")

COMPACT_DATES = SESSION_PRELUDE + """
SELECT is_train, fullVisitorId, visitId, date,
       CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE END AS day
FROM leaves"""

CALENDAR_FIELDS = SESSION_PRELUDE + """
SELECT is_train, fullVisitorId, visitStartTime, epoch_ms(visitStartTime * 1000) AS start_ts,
       (isodow(epoch_ms(visitStartTime * 1000)) - 1)::INTEGER AS sess_date_dow,
       hour(epoch_ms(visitStartTime * 1000))::INTEGER AS sess_date_hours,
       dayofmonth(epoch_ms(visitStartTime * 1000))::INTEGER AS sess_date_dom,
       ((visitStartTime % 86400 + 86400) % 86400)::BIGINT AS sess_date_time,
       epoch_ms(visitStartTime * 1000)::DATE AS start_date
FROM leaves"""


def _contains_any(value, needles):
    return " OR ".join(f"contains({value}, '{n}')" for n in needles)


BROWSER_FAMILIES = SESSION_PRELUDE + f""", b AS (SELECT *, coalesce(lower(device_browser), 'nan') AS b FROM leaves)
SELECT is_train, fullVisitorId, device_browser AS browser,
       CASE WHEN b IN ({_quote(BROWSER_EXACT)}) THEN b
            WHEN {_contains_any('b', BROWSER_MOBILE)} THEN 'mobile browser'
            WHEN contains(b, '(not set)') THEN b
            ELSE 'others' END AS browser_family
FROM b"""


def _rule_case(value, rules):
    parts = []
    for needles, result in rules:
        out = value if result is KEEP else f"'{result}'"
        parts.append(f"WHEN {_contains_any(value, needles)} THEN {out}")
    return "CASE " + " ".join(parts) + " ELSE 'others' END"


AD_CONTENT_CLASSES = SESSION_PRELUDE + f""", a AS (SELECT *, coalesce(lower(trafficSource_adContent), 'nan') AS a FROM leaves)
SELECT is_train, fullVisitorId, trafficSource_adContent AS adContent, {_rule_case('a', AD_CONTENT_RULES)} AS adContent_class
FROM a"""


def _cross_sql():
    built = {}
    cols = []
    for name, left, right in cross_definitions():
        lhs = built[left[0]] if isinstance(left, tuple) else left
        rhs = built[right[0]] if isinstance(right, tuple) else right
        expr = f"({lhs} || '_' || {rhs})"
        built[name] = expr
        cols.append(f"{expr} AS {name}")
    return ",\n       ".join(cols)


CROSSES = SESSION_PRELUDE + f"""
SELECT is_train, fullVisitorId, visitId,
       {_cross_sql()}
FROM leaves"""

PREVIOUS_GAPS = SESSION_PRELUDE + """
SELECT is_train, row_id, fullVisitorId,
       floor((visitStartTime - lag(visitStartTime) OVER w) / 3600)::BIGINT AS next_session_1
FROM leaves WINDOW w AS (PARTITION BY fullVisitorId ORDER BY visitStartTime, is_train DESC, row_id)"""

NEXT_GAPS = SESSION_PRELUDE + """
SELECT is_train, row_id, fullVisitorId,
       floor((visitStartTime - lead(visitStartTime) OVER w) / 3600)::BIGINT AS next_session_2
FROM leaves WINDOW w AS (PARTITION BY fullVisitorId ORDER BY visitStartTime, is_train DESC, row_id)"""

DUPLICATE_COUNTS = SESSION_PRELUDE + """
SELECT is_train, row_id,
       CASE WHEN visitId IS NOT NULL THEN count(*) OVER (PARTITION BY visitId) END AS visitId_count,
       CASE WHEN sessionId IS NOT NULL THEN count(*) OVER (PARTITION BY sessionId) END AS sessionId_count
FROM leaves"""

VISITOR_WINDOW_STATS = SESSION_PRELUDE + """
SELECT is_train, row_id,
       avg(hits) OVER v AS mean_hits_per_visitor, avg(pageviews) OVER v AS mean_pageviews_per_visitor,
       max(visitNumber) OVER v AS max_visits_per_visitor
FROM leaves WINDOW v AS (PARTITION BY fullVisitorId)"""

ORDERED_PREVIEW = SESSION_PRELUDE + """, top AS (
  SELECT row_id, fullVisitorId, visitStartTime, visitId FROM leaves WHERE is_train
  ORDER BY fullVisitorId, visitStartTime, row_id LIMIT 100
)
SELECT (row_number() OVER (ORDER BY fullVisitorId, visitStartTime, row_id))::INTEGER AS position,
       row_id, fullVisitorId, visitStartTime, visitId FROM top"""

TOP_FEATURES = """WITH m AS (
  SELECT model, feature, avg(importance) AS mean_importance FROM fold_importances GROUP BY model, feature
), r AS (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY mean_importance DESC, feature) AS rank FROM m
)
SELECT f.model, f.feature, f.fold, f.importance, r.mean_importance, r.rank::INTEGER AS rank
FROM fold_importances f JOIN r ON f.model = r.model AND f.feature = r.feature WHERE r.rank <= 20"""

_RARE = ["device_browser", "device_operatingSystem", "geoNetwork_country", "geoNetwork_city",
         "geoNetwork_metro", "geoNetwork_networkDomain", "geoNetwork_region", "geoNetwork_subContinent",
         "trafficSource_adContent", "trafficSource_campaign", "trafficSource_keyword", "trafficSource_medium",
         "trafficSource_referralPath", "trafficSource_source"]

RARE_COLLAPSED = SESSION_PRELUDE + f""", kept AS (
  SELECT cname, value FROM (SELECT {', '.join(_RARE)} FROM leaves WHERE NOT is_train)
                           UNPIVOT (value FOR cname IN ({', '.join(_RARE)}))
  GROUP BY cname, value HAVING count(*) > 1000
)
SELECT is_train, row_id,
       """ + ",\n       ".join(
    f"CASE WHEN {c} IN (SELECT value FROM kept WHERE cname = '{c}') THEN {c} ELSE 'other' END AS {c}"
    for c in _RARE) + "\nFROM leaves"

FIRST_APPEARANCE_CODES = SESSION_PRELUDE + """, f AS (
  SELECT device_browser AS browser, min((visitStartTime, NOT is_train, row_id)) AS first_key
  FROM leaves WHERE device_browser IS NOT NULL GROUP BY device_browser
), c AS (
  SELECT browser, row_number() OVER (ORDER BY first_key, browser) - 1 AS code FROM f
)
SELECT is_train, row_id, device_browser AS browser, coalesce(c.code, -1)::BIGINT AS code
FROM leaves LEFT JOIN c ON c.browser = leaves.device_browser"""

SORTED_CODES = SESSION_PRELUDE + """, v AS (
  SELECT is_train, row_id, coalesce(channelGrouping, 'nan') AS ch, coalesce(device_browser, 'nan') AS br FROM leaves
), ch AS (SELECT ch, row_number() OVER (ORDER BY ch) - 1 AS code FROM (SELECT DISTINCT ch FROM v)),
   br AS (SELECT br, row_number() OVER (ORDER BY br) - 1 AS code FROM (SELECT DISTINCT br FROM v))
SELECT is_train, row_id, ch.code::BIGINT AS channelGrouping_code, br.code::BIGINT AS browser_code
FROM v JOIN ch USING (ch) JOIN br USING (br)"""

_SENT = ["channelGrouping", "device_browser", "device_deviceCategory", "device_operatingSystem",
         "geoNetwork_country", "trafficSource_source", "trafficSource_medium"]

TOKEN_SENTENCES = SESSION_PRELUDE + """
SELECT is_train, row_id, [""" + ", ".join(f"'{c} ' || coalesce({c}, 'unknow')" for c in _SENT) + """] AS tokens
FROM leaves"""

SPLITS_BY_NAME = SESSION_PRELUDE + """
SELECT is_train, fullVisitorId, visitId, totals_hits, totals_transactionRevenue, trafficSource_campaignCode
FROM leaves"""

_CELLS = ["device", "geoNetwork", "totals", "trafficSource"]

TRAIN_ONLY_COLUMNS = SESSION_PRELUDE + """, objs AS (
  """ + "\n  UNION ALL ".join(f"SELECT is_train, '{c}' AS cell, {c}__o AS j FROM leaves" for c in _CELLS) + """
), top AS (
  SELECT is_train, cell, key, json_extract(j, '$."' || key || '"') AS v
  FROM objs, unnest(json_keys(j)) AS u(key) WHERE j IS NOT NULL
), names AS (
  SELECT DISTINCT is_train, cell || '_' || key AS cname FROM top
  UNION
  SELECT DISTINCT is_train, cell || '_' || key || '_' || nk FROM top, unnest(json_keys(v)) AS n(nk)
  WHERE json_type(v) = 'OBJECT'
)
SELECT cname AS "column", cname NOT IN (SELECT cname FROM names WHERE NOT is_train) AS train_only
FROM names WHERE is_train"""

KEYED_TRAIN_SESSIONS = """SELECT fullVisitorId, visitId, visitStartTime, totals FROM train_sessions
WHERE fullVisitorId IN (SELECT fullVisitorId FROM score_sessions)"""

ENRICHED_SESSIONS = """WITH r AS (""" + PARSED_REPORT + """
), s AS (
  SELECT true AS is_train, fullVisitorId, visitId, visitStartTime FROM train_sessions
  UNION ALL SELECT false, fullVisitorId, visitId, visitStartTime FROM score_sessions
)
SELECT s.is_train, s.fullVisitorId, s.visitId, s.visitStartTime, r.revenue AS report_revenue,
       r.avg_session_duration AS report_avg_session_duration, r.bounce_rate AS report_bounce_rate,
       r.goal_conversion_rate AS report_goal_conversion_rate
FROM s LEFT JOIN r ON r.is_train = s.is_train AND r.visit_id = s.visitId"""

MINMAX_SCALED = SESSION_PRELUDE + """, b AS (
  SELECT min(hits) AS h0, max(hits) AS h1, min(pageviews) AS p0, max(pageviews) AS p1,
         min(visitNumber)::DOUBLE AS v0, max(visitNumber)::DOUBLE AS v1 FROM leaves WHERE is_train
)
SELECT is_train, row_id,
       CASE WHEN h1 = h0 THEN CASE WHEN hits IS NOT NULL THEN 0.0 END ELSE (hits - h0) / (h1 - h0) END AS hits,
       CASE WHEN p1 = p0 THEN CASE WHEN pageviews IS NOT NULL THEN 0.0 END ELSE (pageviews - p0) / (p1 - p0) END AS pageviews,
       CASE WHEN v1 = v0 THEN CASE WHEN visitNumber IS NOT NULL THEN 0.0 END
            ELSE (visitNumber - v0) / (v1 - v0) END AS visitNumber
FROM leaves, b"""

RULE_FAILURES = SESSION_PRELUDE + """, f AS (
  SELECT is_train, device__o IS NULL AS device_invalid,
         geoNetwork__o IS NULL OR totals__o IS NULL OR trafficSource__o IS NULL AS json_invalid,
         coalesce(visitId <> visitStartTime, true) AS id_mismatch,
         (CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d') END) IS NULL AS bad_date
  FROM leaves
), rep AS (
  SELECT is_train, sum(n - 1) AS repeated FROM (
    SELECT true AS is_train, count(*) AS n FROM train_sessions
    GROUP BY fullVisitorId, sessionId, visitId, visitStartTime, visitNumber, date, channelGrouping, socialEngagementType, device, geoNetwork, totals, trafficSource
    UNION ALL SELECT false, count(*) FROM score_sessions
    GROUP BY fullVisitorId, sessionId, visitId, visitStartTime, visitNumber, date, channelGrouping, socialEngagementType, device, geoNetwork, totals, trafficSource) GROUP BY is_train
), c AS (
  SELECT is_train, count(*) AS rows,
         count(*) FILTER (WHERE device_invalid) AS device_invalid,
         count(*) FILTER (WHERE json_invalid) AS json_invalid,
         count(*) FILTER (WHERE id_mismatch) AS id_mismatch,
         count(*) FILTER (WHERE bad_date) AS bad_date
  FROM f GROUP BY is_train
)
SELECT is_train, rule, failing::BIGINT AS failing, rows FROM (
  UNPIVOT (SELECT c.*, rep.repeated::BIGINT AS repeated FROM c JOIN rep USING (is_train))
  ON device_invalid, json_invalid, repeated, id_mismatch, bad_date INTO NAME rule VALUE failing)"""
