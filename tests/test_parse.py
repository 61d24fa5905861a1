"""Report parsers on texts that a plain cast would accept or a line end would slip past."""

from __future__ import annotations

from visitspark.functions import parse


def values(spark, parser, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(parser("t")).collect()]


def test_numbers(spark):
    texts = ["$1,234.50", "$0.00", "NaN", "inf", "12d", "n/a", "", None, "-3"]
    assert values(spark, parse.parse_currency, texts) == [1234.5, 0, 0, 0, 0, 0, 0, 0, -3]
    assert values(spark, parse.parse_percent, ["12.50%", "NaN%", "1f", "7%", None]) == [12.5, None, None, 7, None]


def test_line_ends(spark):
    assert values(spark, parse.parse_client_id, ["123.456", "123.456\n", "123", "1.2.3"]) == [456, None, None, None]
    assert values(spark, parse.parse_duration_minutes, ["01:02:59", "01:02:59\n", "0"]) == [62, None, 0]
    assert values(spark, parse.parse_compact_date, ["20240131\n", "20240231"]) == [None, None]
