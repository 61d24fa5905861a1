"""DuckDB SQL that states what the session jobs compute, for use as test oracles.

``SESSION_PRELUDE`` is a WITH clause over the ``train_sessions`` and
``score_sessions`` views ending in ``leaves``: one row per session row with
``is_train``, ``row_id`` (file position), the raw columns, every declared JSON
leaf as text (``device_browser``, ``totals_hits``...), and the numbers
``hits``, ``pageviews``, ``visits_rev`` (transaction revenue) and ``rev_text``.

DuckDB's JSON parser rejects a lone UTF-16 surrogate escape that the JSON
grammar allows, so such cells are validated after replacing those escapes by
``?`` (the text Spark's parser gives for them).
"""

from __future__ import annotations

from visitspark.functions.json_cells import DECLARED_KEYS

_SURROGATE = r"\\u[dD][89a-fA-F][0-9a-fA-F]{2}"


def _fixed(cell: str) -> str:
    return (f"CASE WHEN json_valid({cell}) THEN {cell} "
            f"ELSE regexp_replace({cell}, '{_SURROGATE}', '?', 'g') END")


def _object(cell: str) -> str:
    return f"CASE WHEN json_valid({cell}) AND json_type({cell}) = 'OBJECT' THEN {cell} END"


def _leaves() -> str:
    cols = []
    for cell, keys in DECLARED_KEYS.items():
        for key in keys:
            cols.append(f"json_extract_string({cell}__o, '$.{key}') AS {cell}_{key}")
    return ",\n         ".join(cols)


SESSION_PRELUDE = f"""WITH raw AS (
  SELECT true AS is_train, row_number() OVER () - 1 AS row_id, * FROM train_sessions
  UNION ALL
  SELECT false AS is_train, row_number() OVER () - 1 AS row_id, * FROM score_sessions
), cells AS (
  SELECT *, trafficSource AS trafficSource_raw,
         {_fixed('device')} AS device_f, {_fixed('geoNetwork')} AS geoNetwork_f,
         {_fixed('totals')} AS totals_f, {_fixed('trafficSource')} AS trafficSource_f
  FROM raw
), objects AS (
  SELECT *, {_object('device_f')} AS device__o, {_object('geoNetwork_f')} AS geoNetwork__o,
         {_object('totals_f')} AS totals__o, {_object('trafficSource_f')} AS trafficSource__o
  FROM cells
), leaves AS (
  SELECT *,
         {_leaves()},
         TRY_CAST(json_extract_string(totals__o, '$.hits') AS DOUBLE) AS hits,
         TRY_CAST(json_extract_string(totals__o, '$.pageviews') AS DOUBLE) AS pageviews,
         json_extract_string(totals__o, '$.transactionRevenue') AS rev_text,
         TRY_CAST(json_extract_string(totals__o, '$.transactionRevenue') AS DOUBLE) AS rev
  FROM objects
)
"""

PARSED_REPORT = """SELECT split = 'train' AS is_train,
       CASE WHEN len(string_split(client_id, '.')) = 2
                 AND regexp_full_match(split_part(client_id, '.', 2), '[0-9]+')
            THEN TRY_CAST(split_part(client_id, '.', 2) AS BIGINT) END AS visit_id,
       TRY_CAST(sessions AS BIGINT) AS sessions,
       CASE WHEN avg_session_duration = '0' THEN 0::BIGINT
            WHEN regexp_full_match(avg_session_duration, '[0-9]+:[0-9]+:[0-9]+')
            THEN TRY_CAST(split_part(avg_session_duration, ':', 1) AS BIGINT) * 60
                 + TRY_CAST(split_part(avg_session_duration, ':', 2) AS BIGINT) END AS avg_session_duration,
       TRY_CAST(replace(bounce_rate, '%', '') AS DOUBLE) AS bounce_rate,
       coalesce(TRY_CAST(replace(replace(revenue, '$', ''), ',', '') AS DOUBLE), 0.0) AS revenue,
       TRY_CAST(transactions AS BIGINT) AS transactions,
       TRY_CAST(replace(goal_conversion_rate, '%', '') AS DOUBLE) AS goal_conversion_rate
FROM visit_report"""
