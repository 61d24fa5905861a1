"""Reporting jobs over the session exports and the external report.

Each job takes a Spark session and the folder holding the tables
(``<name>.parquet``) and returns a lazy DataFrame; nothing runs until the
caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitspark.functions.json_cells import leaf_number, leaf_text, parse_object
from visitspark.functions.measures import with_totals
from visitspark.operators import profile, rollup
from visitspark.sources.report import parse_report
from visitspark.sources.tables import (SCORE, TRAIN, read_report_raw, read_sessions,
                                       read_sessions_table)

# Leaves profiled by dimension_profile: (dimension name, JSON cell, key).
PROFILE_DIMENSIONS = [
    ("browser", "device", "browser"),
    ("deviceCategory", "device", "deviceCategory"),
    ("operatingSystem", "device", "operatingSystem"),
    ("continent", "geoNetwork", "continent"),
    ("subContinent", "geoNetwork", "subContinent"),
    ("networkDomain", "geoNetwork", "networkDomain"),
    ("source", "trafficSource", "source"),
    ("medium", "trafficSource", "medium"),
    ("pageviews", "totals", "pageviews"),
    ("hits", "totals", "hits"),
]

# The most recent checksum of visitor_revenue, filled when its result is computed.
REVENUE_CHECKSUM = {}


def rejoined_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit: the export cuts a session at local midnight, and its parts are summed here.

    Rows repeated in full count once.  A digest of the row tells them apart, so the JSON cells are not shuffled.
    """
    sessions = read_sessions(spark, data_dir)
    totals = parse_object("totals")
    kinds = {"hits": "long", "pageviews": "long", "revenue": "double"}
    values = [F.coalesce(leaf_number(totals, "transactionRevenue" if name == "revenue" else name), F.lit(0.0))
              .cast(kind).alias(name) for name, kind in kinds.items()]
    parts = sessions.select("is_train", "fullVisitorId", "visitId", "visitStartTime", "date", *values,
                            F.sha2(F.to_json(F.struct(*sessions.columns)), 256).alias("row")).distinct()
    return parts.groupBy("is_train", "fullVisitorId", "visitId").agg(
        F.count(F.lit(1)).alias("parts"), F.min("visitStartTime").alias("visitStartTime"), F.min("date").alias("date"),
        *[F.sum(name).alias(name) for name in kinds])


def read_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exports as one table tagged by split, columns unchanged."""
    return read_sessions(spark, data_dir)


def read_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The external report with its text numbers parsed."""
    return parse_report(read_report_raw(spark, data_dir))


def visitor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per labelled visitor, the visitor-level label.

    The grand total over visitors is observed while the result is computed
    (no extra job) and can be read from ``REVENUE_CHECKSUM['observation']``.
    """
    sessions = with_totals(read_sessions_table(spark, data_dir, TRAIN), ("transactionRevenue",))
    visitors = rollup.visitor_revenue(sessions)
    from pyspark.sql import Observation
    observation = Observation("visitor_revenue_total")
    REVENUE_CHECKSUM["observation"] = observation
    return visitors.observe(observation, F.sum("revenue").alias("grand_total"),
                            F.count(F.lit(1)).alias("visitors"))


def _profile_input(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_sessions_table(spark, data_dir, TRAIN)
    cells = sorted({cell for _, cell, _ in PROFILE_DIMENSIONS})
    parsed = train.select(*[parse_object(c).alias(c) for c in cells])
    totals = F.col("totals")
    return parsed.select(
        *[leaf_text(cell, key).alias(name) for name, cell, key in PROFILE_DIMENSIONS],
        leaf_text(totals, "transactionRevenue").isNotNull().alias("revenue_present"),
        leaf_text(totals, "transactionRevenue").try_cast("double").alias("revenue"))


def dimension_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, paying sessions and mean revenue per value of ten dimensions."""
    return profile.dimension_profile(_profile_input(spark, data_dir), [d[0] for d in PROFILE_DIMENSIONS])


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = with_totals(read_sessions(spark, data_dir), ("transactionRevenue",))
    return profile.daily_profile(sessions)


def visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sum and sample deviation of hits, pageviews and visit number per visitor."""
    sessions = with_totals(read_sessions(spark, data_dir), ("hits", "pageviews"))
    return rollup.visitor_rollup(sessions, ["hits", "pageviews", "visitNumber"])


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = with_totals(read_sessions(spark, data_dir), ("transactionRevenue",))
    return profile.channel_report(sessions)


def approx_visitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_visitor_counts(read_sessions(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    train = with_totals(read_sessions_table(spark, data_dir, TRAIN), ("transactionRevenue",))
    paying = train.where(F.col("revenue_present"))
    return profile.approx_revenue_quantiles(paying)


def returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.returning_visitors(read_sessions(spark, data_dir))


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = read_sessions(spark, data_dir).select("is_train", "visitId")
    report = parse_report(read_report_raw(spark, data_dir))
    return profile.report_coverage(sessions, report)


__all__ = ["read_sessions_job", "read_report_job", "visitor_revenue", "dimension_profile",
           "daily_profile", "visitor_rollup", "channel_report", "approx_visitor_counts",
           "approx_revenue_quantiles", "returning_visitors", "report_coverage", "SCORE"]
