"""Row validation against the export's rules, with a quarantine for broken rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitspark.functions.json_cells import is_json_object
from visitspark.functions.parse import parse_compact_date

RULES = ["device_invalid", "json_invalid", "repeated", "id_mismatch", "bad_date"]
ROW_RULES = ["device_invalid", "json_invalid", "id_mismatch", "bad_date"]
QUARANTINE_RULES = ["device_invalid", "json_invalid"]


def rule_flags(sessions: DataFrame) -> DataFrame:
    """Per row, one boolean per row-level rule and ``quarantine`` (a broken JSON cell)."""
    flags = sessions.select(
        "*",
        (~is_json_object("device")).alias("device_invalid"),
        (~(is_json_object("geoNetwork") & is_json_object("totals") & is_json_object("trafficSource")))
        .alias("json_invalid"),
        F.coalesce(F.col("visitId") != F.col("visitStartTime"), F.lit(True)).alias("id_mismatch"),
        parse_compact_date("date").isNull().alias("bad_date"))
    return flags.withColumn("quarantine", F.col("device_invalid") | F.col("json_invalid"))


def repeated_counts(sessions: DataFrame, columns: list[str], split: str = "is_train") -> DataFrame:
    """Per split, copies beyond the first of fully equal rows.

    A group of copies is counted with partial aggregation, so even a very large
    group of identical rows never gathers in one place.
    """
    groups = sessions.groupBy(split, *columns).count()
    return groups.groupBy(split).agg(F.sum(F.col("count") - 1).alias("failing"))


def rule_counts(flagged: DataFrame, repeated: DataFrame, split: str = "is_train") -> DataFrame:
    """Long table (split, rule, failing, rows) from flagged rows and repeat counts."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count(F.when(F.col(r), F.lit(1))).alias(r) for r in ROW_RULES]
    per_split = flagged.groupBy(split).agg(*aggs)
    with_repeats = per_split.join(repeated.withColumnRenamed("failing", "repeated"), split, "left") \
        .withColumn("repeated", F.coalesce(F.col("repeated"), F.lit(0)).cast("long"))
    long = with_repeats.unpivot([split, "rows"], RULES, "rule", "failing")
    return long.select(split, "rule", F.col("failing").cast("long").alias("failing"), "rows")
