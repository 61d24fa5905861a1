"""Typed readers for the session exports and their companion tables.

Tables are read with declared schemas, never inferred: the visitor id is text
with leading zeros (``0...07`` and ``7`` are different visitors) and numeric
inference would silently merge them.

``row_id`` is the 0-based position of a row in its table's file order.  It is
taken from the Parquet reader's ``_metadata.row_index`` plus the number of rows
in earlier files (files ordered by path), so it costs no shuffle and no global
window, and it is the same on every run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from visitspark.operators.numbering import BROADCAST_BYTES, BROADCAST_ROWS

SESSION_SCHEMA = StructType([
    StructField("fullVisitorId", StringType()),
    StructField("sessionId", StringType()),
    StructField("visitId", LongType()),
    StructField("visitStartTime", LongType()),
    StructField("visitNumber", LongType()),
    StructField("date", StringType()),
    StructField("channelGrouping", StringType()),
    StructField("socialEngagementType", StringType()),
    StructField("device", StringType()),
    StructField("geoNetwork", StringType()),
    StructField("totals", StringType()),
    StructField("trafficSource", StringType()),
])

SESSION_COLUMNS = [f.name for f in SESSION_SCHEMA.fields]
JSON_CELLS = ["device", "geoNetwork", "totals", "trafficSource"]

REPORT_SCHEMA = StructType([StructField(c, StringType()) for c in [
    "client_id", "sessions", "avg_session_duration", "bounce_rate", "revenue",
    "transactions", "goal_conversion_rate", "split"]])

TEMPLATE_SCHEMA = StructType([
    StructField("fullVisitorId", StringType()),
    StructField("PredictedLogRevenue", DoubleType()),
])

APPLICANT_SCHEMA = StructType([
    StructField("sk_id_curr", LongType()),
    StructField("target", IntegerType()),
    StructField("name_contract_type", StringType()),
    StructField("code_gender", StringType()),
    StructField("flag_own_car", StringType()),
    StructField("amt_income_total", DoubleType()),
    StructField("amt_credit", DoubleType()),
    StructField("amt_annuity", DoubleType()),
    StructField("days_birth", LongType()),
    StructField("days_employed", LongType()),
    StructField("ext_source_1", DoubleType()),
    StructField("ext_source_2", DoubleType()),
    StructField("ext_source_3", DoubleType()),
    StructField("occupation_type", StringType()),
    StructField("region_rating_client", IntegerType()),
])

IMPORTANCE_SCHEMA = StructType([
    StructField("model", StringType()),
    StructField("feature", StringType()),
    StructField("importance", DoubleType()),
    StructField("fold", IntegerType()),
])

TRAIN = "train_sessions"
SCORE = "score_sessions"


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               row_id: str | None = None) -> DataFrame:
    """Read a Parquet table with a declared schema, optionally adding ``row_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if row_id is None:
        return df
    return with_file_position(df, row_id)


def with_file_position(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add the 0-based position of each row in file order.

    Must be applied directly to a Parquet scan.  With one input file the
    position is the reader's row index.  With several, a per-file row count
    (one row per file, so it is broadcast safely) supplies each file's offset.
    """
    index = F.col("_metadata.row_index")
    paths = df.inputFiles()
    n_files = len(paths)
    if n_files <= 1:
        return df.withColumn(name, index)
    files = df.select(F.col("_metadata.file_path").alias("_file")).groupBy("_file").count()
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    # The offset table has exactly one row per input file, a size known from the listing.
    size = sum(len(p.encode()) + 24 for p in paths)
    side = F.broadcast(offsets) if n_files <= BROADCAST_ROWS and size <= BROADCAST_BYTES else offsets
    # Hidden metadata columns don't outlive a join, so they are selected before it.
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), index.alias("_index"))
    return (placed.join(side, "_file")
            .withColumn(name, F.col("_offset") + F.col("_index"))
            .drop("_file", "_offset", "_index"))


def read_sessions_table(spark: SparkSession, data_dir: str, name: str,
                        row_id: bool = False) -> DataFrame:
    """One session export (``train_sessions`` or ``score_sessions``)."""
    return read_table(spark, table_path(data_dir, name), SESSION_SCHEMA,
                      "row_id" if row_id else None)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when its files give fewer splits than cores.

    Session rows carry kilobytes of JSON text, so per-row parsing dominates; an
    export stored as a few unsplittable row groups would otherwise run on a few
    tasks.  Large inputs already have many splits and are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_sessions(spark: SparkSession, data_dir: str, row_id: bool = False,
                  splits: tuple[str, ...] = (TRAIN, SCORE), spread_rows: bool = False) -> DataFrame:
    """Both session exports as one table tagged by ``is_train``.

    Rows are kept exactly as exported (repeats included).  With ``row_id`` each
    row also carries its position in its own table, so ``(is_train, row_id)``
    identifies a session row.
    """
    parts = []
    for name in splits:
        df = read_sessions_table(spark, data_dir, name, row_id)
        parts.append(df.select(F.lit(name == TRAIN).alias("is_train"), *df.columns))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return spread(out) if spread_rows else out


def read_report_raw(spark: SparkSession, data_dir: str, row_id: bool = False) -> DataFrame:
    """The external per-visit report, all columns text as exported."""
    return read_table(spark, table_path(data_dir, "visit_report"), REPORT_SCHEMA,
                      "row_id" if row_id else None)


def read_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "score_template"), TEMPLATE_SCHEMA)


def read_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "applicant_features"), APPLICANT_SCHEMA)


def read_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "fold_importances"), IMPORTANCE_SCHEMA)
