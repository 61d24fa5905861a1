"""Columns without variation, and keys of JSON cells; all rows are made up for the tests."""

from __future__ import annotations

from visitspark.functions.json_cells import discover_keys
from visitspark.operators import columns


def test_keys_of_broken_cells_are_left_out(spark):
    cells = ['{"a": 1, "b": {"x": 1, "y": null}}', '{"c": null, "a": "2"}', "{}", "", None, '[{"d": 1}]', '{"e": 1',
             '{"f": 1, "f": 2}', '{"g": tru}', ' \n{"": 1}']
    rows = spark.createDataFrame([(c,) for c in cells], "c string")
    assert discover_keys(rows, ["c"]) == {"c": ["", "c", "a", "b"]}
    assert discover_keys(rows, ["c"], nested=True) == {"c": ["", "c", "a", "b", "b_x", "b_y"]}


def test_constant_columns(spark):
    rows = spark.createDataFrame(
        [("x", "x", None, None, 1, 0.0, "")] * 3 + [("x", "X", None, "x", 1, -0.0, None)],
        "same string, cased string, empty string, late string, number int, zero double, blank string")
    assert columns.constant_columns(rows, rows.columns) == ["same", "empty", "number"]
    assert columns.constant_columns(rows.limit(0), rows.columns) == rows.columns
    assert columns.constant_columns(rows, []) == []


def test_bytes_that_are_no_text(spark):
    rows = spark.range(3).selectExpr("cast(x'41ff' as string) a", "cast(if(id = 1, x'41ff', x'41fe') as string) b")
    assert columns.constant_columns(rows, ["a", "b"]) == ["a"]


def test_texts_are_compared_in_a_hash_aggregate(spark):
    rows = spark.createDataFrame([(True, "x"), (False, None)], "is_train boolean, a string")
    compared = rows.groupBy("is_train").agg(*columns.differences(rows, ["a"]))
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_columns_without_variation_in_a_split(spark):
    rows = spark.createDataFrame(
        [(True, 0.0, None, 1.0, "a", "x", None), (True, None, 2.0, 2.0, "a", "y", None), (False, 1.0, 3.0, 1.0, "a", "x", "z"),
         (False, 2.0, 4.0, 2.0, None, "y", None), (None, 1.0, 5.0, 3.0, "a", "x", "z"), (None, 2.0, 6.0, 4.0, "b", "x", None)],
        "is_train boolean, zero double, gap double, number double, same string, late string, empty string")
    numeric, text = ["zero", "gap", "number"], ["same", "late", "empty"]
    assert columns.uninformative_columns(rows, numeric, text, ["nested"]) == ["zero", "same", "late", "empty", "nested"]
    assert columns.uninformative_columns(rows.where("is_train IS NOT NULL"), numeric, text) == ["zero", "same", "empty"]
    assert columns.uninformative_columns(rows.limit(0), numeric, text, ["nested"]) == ["nested"]
    assert columns.uninformative_columns(rows, numeric, []) == ["zero"]
