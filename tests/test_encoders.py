"""Size-checked lookups: the size estimate and both join paths of category encoding."""

from __future__ import annotations

from pyspark.sql import functions as F

from visitspark.operators import encoders, numbering


def test_estimated_size_counts_text_bytes_and_arrays(spark):
    df = spark.createDataFrame([("ab", 1, [1.0, 2.0]), ("é", 2, None), (None, 3, [])],
                               "t string, n long, v array<double>")
    rows, size = numbering.estimated_size(df)
    # 16 per row, text by bytes ('é' is two), 8 per long, 8 per array element.
    assert rows == 3
    assert size == 3 * 16 + (2 + 2 + 0) + 3 * 8 + (2 * 8)
    assert numbering.fits_broadcast(df)
    assert not numbering.fits_broadcast(df, max_bytes=size - 1)
    assert not numbering.fits_broadcast(df, max_rows=2)


def test_encode_categories_same_codes_with_and_without_broadcast(spark, monkeypatch):
    rows = spark.createDataFrame(
        [(1, "b", "x"), (2, "a", None), (3, "b", "y"), (4, None, "x"), (5, "c", "y")],
        "id long, c1 string, c2 string")
    dictionary = encoders.category_dictionary(rows, ["c1", "c2"])
    # A value the dictionary never saw gets -1.
    scored = rows.union(spark.createDataFrame([(6, "zz", "x")], rows.schema))
    broadcast = sorted(encoders.encode_categories(scored, ["c1", "c2"], dictionary).collect())
    monkeypatch.setattr(encoders, "BROADCAST_BYTES", 0)
    shuffled = sorted(encoders.encode_categories(scored, ["c1", "c2"], dictionary).collect())
    assert broadcast == shuffled
    codes = {r["id"]: (r["c1"], r["c2"]) for r in broadcast}
    # Sorted codes per column, null coded as the text 'nan': a, b, c, nan / nan, x, y.
    assert codes == {1: (1.0, 1.0), 2: (0.0, 0.0), 3: (1.0, 2.0), 4: (3.0, 1.0), 5: (2.0, 2.0), 6: (-1.0, 1.0)}


def test_mean_known_vectors_edge_rows_with_and_without_broadcast(spark, monkeypatch):
    rows = spark.createDataFrame(
        [(1, ["a", "b"]), (2, ["a", "a", "zz"]), (3, ["zz"]), (4, []), (5, None)],
        "id long, tokens array<string>")
    vectors = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [3.0, 2.0])], "token string, vector array<double>")
    broadcast = sorted(encoders.mean_known_vectors(rows, "tokens", vectors, 2, ["id"]).collect())
    monkeypatch.setattr(encoders, "DICTIONARY_BROADCAST_ROWS", 0)
    shuffled = sorted(encoders.mean_known_vectors(rows, "tokens", vectors, 2, ["id"]).collect())
    assert broadcast == shuffled
    # Repeated tokens count each time; unknown tokens are skipped; no known token gives zeros.
    assert [tuple(r) for r in broadcast] == [(1, 2.0, 1.0), (2, 1.0, 0.0), (3, 0.0, 0.0), (4, 0.0, 0.0),
                                             (5, 0.0, 0.0)]


def test_codes_of_values_with_one_prefix(spark):
    """Values that start alike are numbered by several tasks and still coded in sorted order."""
    values = [f"https://shop.example/{i:05d}" for i in range(3000)] + ["Z", "a", "é", "\U0001f600"]
    rows = spark.createDataFrame([(v,) for v in values * 2], "value string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert rows.repartitionByRange("value").select(F.spark_partition_id()).distinct().count() > 4
        codes = {r.value: r.code for r in encoders.sorted_codes(rows, "value").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert codes == {v: i for i, v in enumerate(sorted(values))}
