"""The external per-visit report: text exports parsed into typed values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitspark.functions.parse import (parse_client_id, parse_currency, parse_duration_minutes,
                                        parse_long, parse_percent)
from visitspark.operators.numbering import attach
from visitspark.session import materialize

REPORT_VALUES = ["sessions", "avg_session_duration", "bounce_rate", "revenue", "transactions",
                 "goal_conversion_rate"]


# Header names of the report export and the column names used here.
EXPORT_COLUMNS = {
    "Client Id": "client_id", "Sessions": "sessions", "Avg. Session Duration": "avg_session_duration",
    "Bounce Rate": "bounce_rate", "Revenue": "revenue", "Transactions": "transactions",
    "Goal Conversion Rate": "goal_conversion_rate",
}


def read_report_exports(spark: SparkSession, folder: str, preamble: int = 6) -> DataFrame:
    """The rows of report exports as text, one column for each of ``EXPORT_COLUMNS``, and their ``split``.

    ``folder`` has the CSV files below ``split=train`` and ``split=test``.  A file starts with ``preamble`` lines of any content; the
    next non-empty line is its header, which says where each column lies in this file.  Other columns are ignored, empty
    lines are skipped, and an empty or missing cell is null.  Large files are parsed in blocks by many tasks.
    """
    text = spark.read.option("lineSep", "\n").text(folder)
    # Row ids follow the order of lines in a block.  Written once, so that they are the same in every step below.
    lines = materialize(text.select("split", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"),
                                    F.col("_metadata.file_block_start").alias("block"),
                                    F.regexp_replace("value", "\r$", "").alias("line")), "export-lines")
    blocks = lines.groupBy("file", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = materialize(blocks.select("file", "block", (before - F.col("first")).alias("shift")), "export-blocks")
    numbered = attach(lines, starts, ["file", "block"]).withColumn("number", F.col("at") + F.col("shift")).where("line <> ''")
    heads = materialize(numbered.where(F.col("number") >= preamble).groupBy("file").agg(
        F.min("number").alias("head_number"), F.min_by("line", "number").alias("head")), "export-headers")

    width = (heads.agg(F.max(F.regexp_count("head", F.lit(",")))).first()[0] or 0) + 1
    schema = ", ".join(f"c{i} string" for i in range(width))

    def cells(line: str) -> Column:
        parsed = F.from_csv(line, schema, {"quote": '"', "escape": '"', "maxColumns": str(width + 20480)})
        return F.array(*[parsed[f"c{i}"] for i in range(width)])

    heads = materialize(heads.select("file", "head_number", cells("head").alias("names")), "export-columns")
    rows = attach(numbered, heads, ["file"]).where("number > head_number").withColumn("cells", cells("line"))
    return rows.select("split", *[F.nullif(F.get("cells", F.array_position("names", name).cast("int") - 1), F.lit("")).alias(column)
                                  for name, column in EXPORT_COLUMNS.items()])


def parse_report(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed report rows: split flag, visit id and parsed values; repeats kept.

    ``split = 'train'`` pairs a row with the labelled sessions, anything else
    with the score sessions.
    """
    keep = keep or []
    return raw.select(
        *keep,
        (F.col("split") == F.lit("train")).alias("is_train"),
        parse_client_id("client_id").alias("visit_id"),
        parse_long("sessions").alias("sessions"),
        parse_duration_minutes("avg_session_duration").alias("avg_session_duration"),
        parse_percent("bounce_rate").alias("bounce_rate"),
        parse_currency("revenue").alias("revenue"),
        parse_long("transactions").alias("transactions"),
        parse_percent("goal_conversion_rate").alias("goal_conversion_rate"),
    )
