"""DuckDB statements of the closed-form linear jobs in ``linear_models``."""

from visitspark.plans.session_sql import SESSION_PRELUDE

_XY = SESSION_PRELUDE + """, xy AS (
  SELECT is_train, row_id, ln(1 + coalesce(hits, 0)) AS x, ln(1 + coalesce(rev, 0)) AS y,
         (TRY_CAST(right(fullVisitorId, 1) AS INTEGER) % 5) + 1 AS fold
  FROM leaves
)"""

RIDGE_FIT = _XY + """, m AS (
  SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my,
         sum(x * x) - count(*) * avg(x) * avg(x) AS cxx, sum(x * y) - count(*) * avg(x) * avg(y) AS cxy
  FROM xy WHERE is_train
)
SELECT my - mx * cxy / (cxx + 0.5) AS intercept, cxy / (cxx + 0.5) AS coefficient, n FROM m"""

LASSO_FIT = _XY + """, b AS (SELECT min(x) AS lo, max(x) AS hi FROM xy WHERE is_train),
s AS (SELECT CASE WHEN hi = lo THEN 0.0 ELSE (x - lo) / (hi - lo) END AS x, y FROM xy, b WHERE is_train),
m AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my,
             (sum(x * y) - count(*) * avg(x) * avg(y)) / count(*) AS d,
             (sum(x * x) - count(*) * avg(x) * avg(x)) / count(*) AS c FROM s),
k AS (SELECT *, CASE WHEN c > 0 THEN sign(d) * greatest(abs(d) - 0.51932, 0) / c ELSE 0 END AS coef FROM m)
SELECT my - coef * mx AS intercept, coef AS coefficient, n FROM k"""

CROSS_FIT_PREDICTIONS = _XY + """, per AS (
  SELECT fold, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy
  FROM xy WHERE is_train GROUP BY fold
), tot AS (SELECT sum(n) n, sum(sx) sx, sum(sy) sy, sum(sxx) sxx, sum(sxy) sxy FROM per),
models AS (
  SELECT p.fold, (t.n - p.n) AS n, (t.sx - p.sx) AS sx, (t.sy - p.sy) AS sy,
         (t.sxx - p.sxx) AS sxx, (t.sxy - p.sxy) AS sxy FROM per p, tot t
), coef AS (
  SELECT fold, (sxy - sx * sy / n) / (sxx - sx * sx / n) AS b, sy / n - (sxy - sx * sy / n) / (sxx - sx * sx / n) * sx / n AS a
  FROM models
)
SELECT true AS is_train, xy.row_id, xy.fold, greatest(c.a + c.b * xy.x, 0.0) AS prediction
FROM xy JOIN coef c ON c.fold = xy.fold WHERE xy.is_train
UNION ALL
SELECT false, xy.row_id, c.fold, greatest(c.a + c.b * xy.x, 0.0)
FROM xy, coef c WHERE NOT xy.is_train"""
