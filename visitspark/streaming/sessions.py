"""Structured Streaming over session export files.

* ``ingest_files``: parse session files as they land in a folder and append
  them to a Parquet table.  The file sink and the checkpoint together record
  which files were committed, so a restart resumes without loss or repeats.
* ``running_visitor_revenue``: per-visitor session count and revenue kept in
  streaming state; each micro-batch merges the updated visitors into a keyed
  table.
* ``running_visitor_scores``: per-visitor session count and predicted log revenue,
  by a saved session model.
* ``running_daily_profile``: per split and day, session and revenue-bearing
  session counts; rows count however late they arrive.

Every query runs with ``trigger(availableNow=True)``: it processes what has
landed and stops; running it again continues from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitspark.functions.json_cells import leaf_number, leaf_text, parse_object
from visitspark.operators.grown_trees import Ensemble
from visitspark.sources import keyed
from visitspark.sources.tables import SESSION_SCHEMA


def session_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SESSION_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def parsed_rows(stream: DataFrame) -> DataFrame:
    """Visitor, visit id, start, date and hits (a long; null if absent or the cell is broken)."""
    t = parse_object("totals")
    return stream.select("fullVisitorId", "visitId", "visitStartTime", "date",
                         leaf_text(t, "hits").try_cast("long").alias("hits"))


def ingest_files(spark: SparkSession, landing: str, table: str, checkpoint: str,
                 files_per_batch: int | None = None) -> None:
    """Append parsed rows of every not-yet-ingested file in ``landing`` to ``table``."""
    query = (parsed_rows(session_stream(spark, landing, files_per_batch=files_per_batch))
             .writeStream.format("parquet").option("path", table)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def running_visitor_revenue(spark: SparkSession, folder: str, table: str, checkpoint: str,
                            pattern: str = "*.parquet") -> None:
    t = parse_object("totals")
    rows = session_stream(spark, folder, pattern).select(
        "fullVisitorId", F.coalesce(leaf_number(t, "transactionRevenue"), F.lit(0.0)).alias("revenue"))
    per_visitor = rows.groupBy("fullVisitorId").agg(F.count(F.lit(1)).alias("sessions"),
                                                    F.sum("revenue").alias("revenue"))

    def upsert(batch: DataFrame, _epoch: int) -> None:
        keyed.merge(batch.sparkSession, table, batch, ["fullVisitorId"])

    query = (per_visitor.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def running_visitor_scores(spark: SparkSession, folder: str, model: Ensemble, prepare: Callable[[DataFrame], DataFrame], table: str,
                           checkpoint: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> None:
    """Session count and log of one plus the summed revenue predictions per visitor, kept in a keyed table.

    ``prepare`` turns sessions into the model's features.  The sums live in the stream's state, so a restart goes on from them,
    and late sessions count like others.
    """
    scored = model.predict(prepare(session_stream(spark, folder, pattern, files_per_batch)), ["fullVisitorId"])
    revenue = F.expm1(F.greatest(F.col("predictions")[0], F.lit(0.0)))
    per_visitor = scored.groupBy("fullVisitorId").agg(F.count(F.lit(1)).alias("sessions"),
                                                      F.log1p(F.sum(revenue)).alias("PredictedLogRevenue"))

    def upsert(batch: DataFrame, _epoch: int) -> None:
        keyed.merge(batch.sparkSession, table, batch, ["fullVisitorId"])

    query = (per_visitor.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def running_daily_profile(spark: SparkSession, folders: dict[bool, tuple[str, str]], table: str,
                          checkpoint: str) -> None:
    """``folders`` maps is_train to (folder, file pattern); both splits form one stream.

    The state has one row per split and day, so it needs no watermark, and no row is dropped however late.
    """
    parts = []
    for is_train, (folder, pattern) in folders.items():
        t = parse_object("totals")
        parts.append(session_stream(spark, folder, pattern).select(
            F.lit(is_train).alias("is_train"), "date",
            leaf_text(t, "transactionRevenue").isNotNull().alias("paying")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = (rows.groupBy("is_train", "date")
              .agg(F.count(F.lit(1)).alias("sessions"),
                   F.count(F.when(F.col("paying"), F.lit(1))).alias("paying_sessions")))

    def upsert(batch: DataFrame, _epoch: int) -> None:
        out = batch.select("is_train", "date", "sessions",
                           F.when(F.col("is_train"), F.col("paying_sessions")).alias("revenue_sessions"))
        keyed.merge(batch.sparkSession, table, out, ["is_train", "date"])

    query = (counts.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
