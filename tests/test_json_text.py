"""Exact texts of JSON cells, ad click details and rejoined visits; all cells are made up for the tests."""

from __future__ import annotations

import json
from collections import defaultdict

from visitspark.functions.json_cells import exact_text, parse_object, valid_text_leaf
from visitspark.plans import features, linear_models, reports
from visitspark.sources.tables import read_sessions


def test_numbers_stay_as_written(spark):
    cells = ['{"a": 12.50}', '{"a": 1e3}', '{"a": 1.0}', '{"a": "1.0"}', '{"a": 7}', '{"a": true}', '{"a": null}', '{"a": 1.5', None]
    rows = spark.createDataFrame(list(enumerate(cells)), "i int, c string")
    got = [r[0] for r in rows.orderBy("i").select(exact_text("c", parse_object("c"), "a")).collect()]
    assert got == ["12.50", "1e3", "1.0", "1.0", "7", "true", None, None, None]


def test_keywords(spark):
    cells = {r'{"keyword": "a \\ud800 b"}': r"a \ud800 b",
             r'{"ad": {"keyword": "\ud800"}, "keyword": "fine"}': "fine",
             r'{"ad": {"x": {"y": "}"}, "keyword": "\ud800"}, "keyword": "fine"}': "fine",
             r'{"ad": {"keyword": "fine"}, "keyword": "bad \udc80"}': None,
             r'{"keyword": "\\\ud800"}': None,
             r'{"keyword": "😀: {x}"}': "\U0001f600: {x}",
             r'{"keyword": 12}': None}
    rows = spark.createDataFrame([(c,) for c in cells], "c string")
    got = rows.select("c", valid_text_leaf("c", parse_object("c"), "keyword")).collect()
    assert {r[0]: r[1] for r in got} == cells


def test_wide_cells(spark):
    members = {f"k{i}": i for i in range(20_000)}
    cells = [json.dumps({**members, "a": 1.50}), json.dumps({"o": members, **members, "a": "x"}), json.dumps(members)]
    rows = spark.createDataFrame(list(enumerate(cells)), "i int, c string")
    got = rows.orderBy("i").select(exact_text("c", parse_object("c"), "a")).collect()
    assert [r[0] for r in got] == ["1.5", "x", None]


def _object(cell):
    try:
        value = json.loads(cell, parse_int=str, parse_float=str)
    except (TypeError, ValueError):
        return {}
    return value if isinstance(value, dict) else {}


def test_ad_clicks(spark, odd):
    got = features.ad_click_columns(spark, odd)
    keys = [c.rsplit("_", 1)[1] for c in got.columns[3:]]
    want = []
    for r in read_sessions(spark, odd).collect():
        inner = _object(r["trafficSource"]).get("adwordsClickInfo")
        inner = inner if isinstance(inner, dict) else {}
        texts = [{True: "true", False: "false"}[v] if isinstance(v, bool) else v for v in map(inner.get, keys)]
        want.append((r["is_train"], r["fullVisitorId"], r["visitId"], *[json.dumps(v) if isinstance(v, dict) else v for v in texts]))
    assert sorted(map(repr, map(tuple, got.drop("trafficSource_adwordsClickInfo_criteriaParameters").collect()))) == sorted(
        repr(w[:-1]) for w in want)
    assert any(w[3] for w in want)


def test_rejoined_visits(spark, odd):
    parts = defaultdict(set)
    for r in read_sessions(spark, odd).collect():
        parts[r["is_train"], r["fullVisitorId"], r["visitId"]].add(r)
    want = {}
    for key, rows in parts.items():
        totals = [_object(r["totals"]) for r in rows]
        sums = [sum(float(t.get(k) or 0) for t in totals) for k in ("hits", "pageviews", "transactionRevenue")]
        want[key] = (len(rows), min(r["visitStartTime"] for r in rows), min(r["date"] for r in rows), *sums)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.rejoined_visits(spark, odd).collect()}
    assert got == want


def test_search_tries_distinct_penalties(spark, odd):
    trials = linear_models.parameter_search(spark, odd).collect()
    assert len({r["alpha"] for r in trials}) == len(trials) == 55
    assert all(0.1 <= r["alpha"] <= 1 for r in trials)
