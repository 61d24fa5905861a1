"""Descriptive reports over session tables: dimensions, days, channels, coverage.

Each report is one scan and one aggregation; several dimensions are handled
by unpivoting into (dimension, value) pairs that map-side aggregation collapses
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VISITOR = "fullVisitorId"


def dimension_profile(sessions: DataFrame, dimensions: list[str], revenue: str = "revenue",
                      present: str = "revenue_present") -> DataFrame:
    """Per dimension and non-null value: sessions, sessions with revenue, mean revenue."""
    long = sessions.select(F.col(present), F.col(revenue), *[F.col(d).cast("string") for d in dimensions]) \
        .unpivot([present, revenue], dimensions, "dimension", "value")
    return (long.where(F.col("value").isNotNull())
            .groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col(present), F.lit(1))).alias("revenue_sessions"),
                 F.avg(F.when(F.col(present), F.col(revenue))).alias("mean_revenue")))


def daily_profile(sessions: DataFrame, date: str = "date", present: str = "revenue_present") -> DataFrame:
    """Sessions and revenue-bearing sessions per split and date (null for score rows)."""
    return sessions.groupBy("is_train", date).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.when(F.col("is_train"), F.count(F.when(F.col(present), F.lit(1)))).alias("revenue_sessions"))


def channel_report(sessions: DataFrame, channel: str = "channelGrouping", revenue: str = "revenue",
                   present: str = "revenue_present") -> DataFrame:
    """Per split and channel: sessions, distinct visitors, paying sessions, total revenue."""
    return sessions.groupBy("is_train", channel).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct(VISITOR).alias("visitors"),
        F.count(F.when(F.col(present), F.lit(1))).alias("paying_sessions"),
        F.coalesce(F.sum(revenue), F.lit(0.0)).alias("revenue"))


def approx_visitor_counts(sessions: DataFrame, date: str = "date", rsd: float = 0.01) -> DataFrame:
    """Exact sessions and HyperLogLog++ distinct visitors per split and date."""
    return sessions.groupBy("is_train", date).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct(VISITOR, rsd).alias("visitors"))


def approx_revenue_quantiles(paying: DataFrame, group: str = "channelGrouping", revenue: str = "revenue",
                             accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of revenue per group."""
    q = F.percentile_approx(revenue, [0.5, 0.9], accuracy)
    return (paying.groupBy(group)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(group, "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90")))


def returning_visitors(sessions: DataFrame, time_col: str = "visitStartTime") -> DataFrame:
    """Visitors with rows in both splits, their row counts and first score-split start."""
    per = sessions.groupBy(VISITOR).agg(
        F.count(F.when(F.col("is_train"), F.lit(1))).alias("train_sessions"),
        F.count(F.when(~F.col("is_train"), F.lit(1))).alias("score_sessions"),
        F.min(F.when(~F.col("is_train"), F.col(time_col))).alias("first_score_start"))
    return per.where((F.col("train_sessions") > 0) & (F.col("score_sessions") > 0))


def report_coverage(sessions: DataFrame, report: DataFrame, visit: str = "visitId") -> DataFrame:
    """How much of each split the report covers, and how its visit ids repeat or fail.

    The report's distinct ids per split are semi-joined to the sessions, so a
    repeated report id never multiplies session rows.
    """
    ids = report.where(F.col("visit_id").isNotNull()).groupBy("is_train", "visit_id").count()
    matched = sessions.join(ids.select("is_train", F.col("visit_id").alias(visit)),
                            ["is_train", visit], "left_semi")
    session_side = sessions.groupBy("is_train").agg(F.count(F.lit(1)).alias("session_rows"))
    matched_side = matched.groupBy("is_train").agg(F.count(F.lit(1)).alias("matched_rows"))
    report_side = report.groupBy("is_train").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count(F.when(F.col("visit_id").isNull(), F.lit(1))).alias("bad_ids"))
    repeated = ids.groupBy("is_train").agg(F.count(F.when(F.col("count") > 1, F.lit(1))).alias("repeated_ids"))
    out = (session_side.join(matched_side, "is_train", "left")
           .join(report_side, "is_train", "left")
           .join(repeated, "is_train", "left"))
    zero = F.lit(0).cast("long")
    return out.select("is_train", "session_rows",
                      F.coalesce("matched_rows", zero).alias("matched_rows"),
                      F.coalesce("report_rows", zero).alias("report_rows"),
                      F.coalesce("bad_ids", zero).alias("bad_ids"),
                      F.coalesce("repeated_ids", zero).alias("repeated_ids"))
