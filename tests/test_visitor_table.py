"""The visitor table over a few made-up sessions, some without a visitor."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from visitspark.operators import rollup


def test_visitors_of_a_table_that_is_read_once(spark):
    rows = spark.range(12).select(
        (F.col("id") < 8).alias("is_train"), F.when(F.col("id") % 4 > 0, F.concat(F.lit("v"), F.col("id") % 4)).alias("fullVisitorId"),
        F.col("id").alias("row_id"), (-F.col("id")).alias("visitStartTime"), F.when(F.col("id") != 5, F.col("id")).alias("hits"),
        F.when(F.col("id") == 6, 9.0).alias("label"), F.col("id").cast("double").alias("q"))
    table = rollup.visitor_table(rows, rows, ["hits"], 2, 3)
    assert table._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    got = {(r["is_train"], r["fullVisitorId"]): r for r in table.collect()}
    assert sorted(got) == [(False, "v1"), (False, "v2"), (False, "v3"), (True, "v1"), (True, "v2"), (True, "v3")]
    one, two, score = got[True, "v1"], got[True, "v2"], got[False, "v2"]
    assert (one["hits"], one["hits_sum"], one["hits_std"], one["target"]) == (1.0, 1.0, None, 0.0)
    assert (two["pred_0"], two["pred_1"], two["pred_2"], two["n_sessions"], two["t_nb_sess"]) == (6.0, 2.0, None, 2, 1)
    assert math.isclose(two["target"], math.log(10)) and math.isclose(two["t_median"], math.log(5)) and score["target"] is None
    written = rollup.visitor_table(rows, rows, ["hits"], 2, 3, written=True)
    assert sorted(map(repr, written.collect())) == sorted(map(repr, got.values()))
    keyless = rollup.visitor_table(rows, rows, ["hits"], 2, 3, label=None)
    assert keyless.where("fullVisitorId IS NULL").count() == 2
