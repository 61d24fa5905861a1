"""Session feature jobs: flattening, typing, cleaning, calendar, buckets, crosses,
visit gaps, per-key statistics and category encodings, over both splits.

Every job reads the session exports of a data folder and returns a lazy
DataFrame with one row per session row unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitspark.functions import buckets, calendar, crosses, parse
from visitspark.functions.json_cells import (ADWORDS_KEYS, DECLARED_KEYS, DEVICE_KEYS, GEO_KEYS, TOTALS_KEYS, TRAFFIC_KEYS,
                                             discover_keys, exact_text, flatten_declared, leaf_columns, leaf_text,
                                             parse_object, valid_text_leaf, with_parsed)
from visitspark.functions.measures import with_totals
from visitspark.operators import columns as colops
from visitspark.operators import encoders, joins, order, validate, windows
from visitspark.session import materialize, scratch_path
from visitspark.sources.report import parse_report
from visitspark.sources.tables import (TRAIN, read_importances, read_report_raw, read_sessions,
                                       read_sessions_table)

EXTRACTED = {"totals": TOTALS_KEYS, "trafficSource": TRAFFIC_KEYS}
FLATTENED = ["device", "geoNetwork"]
# Columns whose rare values collapse to 'other'.
RARE_COLUMNS = ["device_browser", "device_operatingSystem", "geoNetwork_country", "geoNetwork_city",
                "geoNetwork_metro", "geoNetwork_networkDomain", "geoNetwork_region",
                "geoNetwork_subContinent", "trafficSource_adContent", "trafficSource_campaign",
                "trafficSource_keyword", "trafficSource_medium", "trafficSource_referralPath",
                "trafficSource_source"]
# Category columns that make up a session's token sentence, in order.
SENTENCE_COLUMNS = ["channelGrouping", "device_browser", "device_deviceCategory", "device_operatingSystem",
                    "geoNetwork_country", "trafficSource_source", "trafficSource_medium"]


def _gap_order():
    """Ties on start time: train rows before score rows, then file position."""
    return [F.col("is_train").desc(), F.col("row_id")]


def _extracted_names() -> list[str]:
    return [f"{cell}_{k}" for cell, keys in EXTRACTED.items() for k in keys]


def flatten_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text column per key found in the device and geoNetwork cells."""
    sessions = read_sessions(spark, data_dir)
    found = discover_keys(sessions, FLATTENED)
    return flatten_declared(sessions, {c: found[c] for c in FLATTENED}, keep=["is_train", "fullVisitorId"],
                            as_written=True)


def extract_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared totals and trafficSource keys as text; nested objects as JSON text."""
    return flatten_declared(read_sessions(spark, data_dir), EXTRACTED, keep=["is_train", "fullVisitorId"],
                            as_written=True)


def _flat_all(spark: SparkSession, data_dir: str, keep: list[str]) -> tuple[DataFrame, list[str]]:
    sessions = read_sessions(spark, data_dir)
    found = discover_keys(sessions, FLATTENED)
    spec = {c: found[c] for c in FLATTENED}
    spec.update(EXTRACTED)
    flat = flatten_declared(sessions, spec, keep=keep)
    leaf_names = [f"{c}_{k}" for c, ks in spec.items() for k in ks]
    return flat, leaf_names


def promote_numeric_types(spark: SparkSession, data_dir: str) -> dict[str, str]:
    flat = flatten_declared(read_sessions(spark, data_dir), EXTRACTED, keep=[])
    candidates = [c for c in _extracted_names() if c != "trafficSource_adwordsClickInfo"]
    return colops.promote_numeric(flat, candidates)


def promote_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which extracted leaves become numbers (``double``) and which stay text."""
    types = promote_numeric_types(spark, data_dir)
    return spark.createDataFrame(list(types.items()), "column string, type string")


def drop_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf and scalar columns with a single value (null counting) over both splits."""
    flat, leaves = _flat_all(spark, data_dir, ["channelGrouping", "socialEngagementType", "visitNumber"])
    candidates = ["channelGrouping", "socialEngagementType", "visitNumber"] + leaves
    listed = colops.constant_columns(flat, candidates)
    return spark.createDataFrame([(c,) for c in listed], "column string")


NEVER_DROPPED = ["date", "fullVisitorId", "sessionId", "totals_transactionRevenue"]


def drop_uninformative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns without variation inside the train rows or inside the score rows."""
    flat, leaves = _flat_all(spark, data_dir, ["is_train", "channelGrouping", "socialEngagementType",
                                               "visitNumber"])
    types = promote_numeric_types(spark, data_dir)
    candidates = [c for c in ["channelGrouping", "socialEngagementType", "visitNumber"] + leaves
                  if c not in NEVER_DROPPED]
    nested = ["trafficSource_adwordsClickInfo"]
    numeric = [c for c in candidates if c == "visitNumber" or types.get(c) == "double"]
    text = [c for c in candidates if c not in numeric and c not in nested]
    typed = flat.select("is_train", *[colops.numeric_value(c).alias(c) if c in types and types[c] == "double"
                                      else F.col(c) for c in numeric], *text)
    listed = colops.uninformative_columns(typed, numeric, text, always=nested)
    return spark.createDataFrame([(c,) for c in listed], "column string")


def ingest_typed(spark: SparkSession, data_dir: str, row_id: bool = False) -> DataFrame:
    """Both splits flattened, leaves typed over both splits together, keywords sanitised."""
    keep = ["is_train", "fullVisitorId", "sessionId", "visitId", "visitStartTime", "visitNumber", "date",
            "channelGrouping", "socialEngagementType"] + (["row_id"] if row_id else [])
    sessions = read_sessions(spark, data_dir, row_id=row_id)
    found = discover_keys(sessions, FLATTENED)
    spec = {c: found[c] for c in FLATTENED}
    spec.update(EXTRACTED)
    types = promote_numeric_types(spark, data_dir)
    parsed = with_parsed(sessions, list(spec))
    cols = []
    for cell, keys in spec.items():
        for key, col in zip(keys, leaf_columns(cell, keys)):
            name = f"{cell}_{key}"
            if cell == "trafficSource" and key == "keyword":
                col = valid_text_leaf("trafficSource", "trafficSource__v", "keyword").alias(name)
            elif types.get(name) == "double":
                col = colops.numeric_value(leaf_text(f"{cell}__v", key)).alias(name)
            cols.append(col)
    return parsed.select(*keep, *cols)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model feature columns and their kind (numeric or category)."""
    typed = ingest_typed(spark, data_dir)
    roles = colops.feature_roles(typed.drop("socialEngagementType"))
    return spark.createDataFrame(roles, "column string, kind string")


def sanitize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search keyword kept only when it is a string of valid Unicode."""
    sessions = read_sessions(spark, data_dir)
    return sessions.select("is_train", "fullVisitorId", "visitId",
                           valid_text_leaf("trafficSource", parse_object("trafficSource"), "keyword")
                           .alias("keyword"))


def impute_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train revenue with absent values as 0; no target for score rows."""
    sessions = with_totals(read_sessions(spark, data_dir), ("transactionRevenue",))
    return sessions.select("is_train", "fullVisitorId", "visitId",
                           F.when(F.col("is_train"), F.coalesce(F.col("revenue"), F.lit(0.0))).alias("target"))


def split_by_time(spark: SparkSession, data_dir: str, cutoff: str = "20240531") -> DataFrame:
    """Development rows up to the cutoff date (by the date column), validation rows after."""
    train = read_sessions_table(spark, data_dir, TRAIN)
    day = parse.parse_compact_date("date")
    return train.select("fullVisitorId", "visitId", "date",
                        (day > F.to_date(F.lit(cutoff), "yyyyMMdd")).alias("is_validation"))


def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int = 7) -> DataFrame:
    """Seeded Bernoulli sample of train rows, about ``fraction`` of them."""
    train = read_sessions_table(spark, data_dir, TRAIN, row_id=True)
    return colops.sample_rows(train, fraction, seed).drop("row_id")


def flag_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = read_sessions(spark, data_dir)
    return sessions.select("is_train", "fullVisitorId", "visitId", "visitStartTime",
                           F.coalesce(F.col("visitId") != F.col("visitStartTime"), F.lit(True))
                           .alias("id_incoherence"))


def parse_client_id(spark: SparkSession, data_dir: str) -> DataFrame:
    report = read_report_raw(spark, data_dir)
    return report.select("client_id", parse.parse_client_id("client_id").alias("visit_id"))


def parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    report = read_report_raw(spark, data_dir)
    return report.select("client_id", "revenue", parse.parse_currency("revenue").alias("revenue_value"))


def parse_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    report = read_report_raw(spark, data_dir)
    return report.select("client_id", "avg_session_duration",
                         parse.parse_duration_minutes("avg_session_duration").alias("minutes"))


def parse_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    report = read_report_raw(spark, data_dir)
    return report.select("client_id", parse.parse_percent("bounce_rate").alias("bounce_value"),
                         parse.parse_percent("goal_conversion_rate").alias("goal_value"))


def parse_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = read_sessions(spark, data_dir)
    return sessions.select("is_train", "fullVisitorId", "visitId", "date",
                           parse.parse_compact_date("date").alias("day"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = read_sessions(spark, data_dir)
    return sessions.select("is_train", "fullVisitorId", "visitStartTime",
                           *calendar.calendar_columns("visitStartTime"))


def bucket_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = flatten_declared(read_sessions(spark, data_dir), {"device": ["browser"]},
                            keep=["is_train", "fullVisitorId"])
    return flat.select("is_train", "fullVisitorId", F.col("device_browser").alias("browser"),
                       buckets.bucket_browser("device_browser").alias("browser_family"))


def bucket_ad_content(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = flatten_declared(read_sessions(spark, data_dir), {"trafficSource": ["adContent"]},
                            keep=["is_train", "fullVisitorId"])
    return flat.select("is_train", "fullVisitorId", F.col("trafficSource_adContent").alias("adContent"),
                       buckets.bucket_ad_content("trafficSource_adContent").alias("adContent_class"))


def bucket_source(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = flatten_declared(read_sessions(spark, data_dir), {"trafficSource": ["source"]},
                            keep=["is_train", "fullVisitorId"])
    return flat.select("is_train", "fullVisitorId", F.col("trafficSource_source").alias("source"),
                       buckets.bucket_source("trafficSource_source").alias("source_class"))


CROSS_LEAVES = {
    "device": ["browser", "deviceCategory", "operatingSystem"],
    "geoNetwork": ["city", "continent", "country", "metro", "networkDomain", "region", "subContinent"],
    "trafficSource": ["source", "campaign", "medium", "adContent"],
}


def cross_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 37 text crosses of raw leaves and channel."""
    flat = flatten_declared(read_sessions(spark, data_dir), CROSS_LEAVES,
                            keep=["is_train", "fullVisitorId", "visitId", "channelGrouping"])
    return flat.select("is_train", "fullVisitorId", "visitId", *crosses.cross_columns())


def _gap_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sessions(spark, data_dir, row_id=True).select(
        "is_train", "row_id", "fullVisitorId", "visitStartTime")


def gap_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored hours since the visitor's previous session over both splits."""
    rows = windows.neighbour_starts(_gap_input(spark, data_dir), ["fullVisitorId"], "visitStartTime", _gap_order())
    return rows.select("is_train", "row_id", "fullVisitorId",
                       F.floor((F.col("visitStartTime") - F.col("prev_start")) / 3600).alias("next_session_1"))


def gap_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored (never positive) hours from each session to the visitor's next one."""
    rows = windows.neighbour_starts(_gap_input(spark, data_dir), ["fullVisitorId"], "visitStartTime", _gap_order())
    return rows.select("is_train", "row_id", "fullVisitorId",
                       F.floor((F.col("visitStartTime") - F.col("next_start")) / 3600).alias("next_session_2"))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows sharing each session's visit id and session id, over both splits."""
    rows = read_sessions(spark, data_dir, row_id=True).select("is_train", "row_id", "visitId", "sessionId")
    rows = windows.per_key_stats(rows, ["visitId"], [F.count(F.lit(1)).alias("visitId_count")])
    rows = windows.per_key_stats(rows, ["sessionId"], [F.count(F.lit(1)).alias("sessionId_count")])
    return rows.select("is_train", "row_id", "visitId_count", "sessionId_count")


def visitor_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor's mean hits, mean pageviews and highest visit number on every session."""
    rows = with_totals(read_sessions(spark, data_dir, row_id=True).select(
        "is_train", "row_id", "fullVisitorId", "visitNumber", "totals"), ("hits", "pageviews"))
    rows = windows.per_key_stats(rows, ["fullVisitorId"], [
        F.avg("hits").alias("mean_hits_per_visitor"),
        F.avg("pageviews").alias("mean_pageviews_per_visitor"),
        F.max("visitNumber").alias("max_visits_per_visitor")])
    return rows.select("is_train", "row_id", "mean_hits_per_visitor", "mean_pageviews_per_visitor",
                       "max_visits_per_visitor")


def ordered_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    train = read_sessions_table(spark, data_dir, TRAIN, row_id=True)
    top = order.ordered_preview(train, [F.col("fullVisitorId"), F.col("visitStartTime"), F.col("row_id")], n)
    return top.select(F.col("position").cast("int"), "row_id", "fullVisitorId", "visitStartTime", "visitId")


def top_features(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    top = order.top_features(read_importances(spark, data_dir), n)
    return top.select("model", "feature", "fold", "importance", "mean_importance",
                      F.col("rank").cast("int"))


def _leaf_rows(spark: SparkSession, data_dir: str, spec: dict[str, list[str]],
               keep: list[str] = ("is_train", "row_id", "visitStartTime")) -> DataFrame:
    return flatten_declared(read_sessions(spark, data_dir, row_id=True), spec, keep=list(keep))


RARE_SPEC = {
    "device": ["browser", "operatingSystem"],
    "geoNetwork": ["country", "city", "metro", "networkDomain", "region", "subContinent"],
    "trafficSource": ["adContent", "campaign", "keyword", "medium", "referralPath", "source"],
}


def collapse_rare_rows(spark: SparkSession, data_dir: str, limit: int = 1000,
                       out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(collapsed rows, per-column report); rare values are judged on score rows only.

    One count of all values gives both the kept values and the report, which is saved as ``report`` in ``out``.
    """
    out = out or scratch_path(spark, "collapsed-values")
    rows = _leaf_rows(spark, data_dir, RARE_SPEC, keep=["is_train", "row_id"])
    counts = materialize(encoders.value_counts(rows, RARE_COLUMNS), "value-counts")
    kept = counts.where(F.col("value").isNotNull() & (F.col("score_rows") > limit)).select("column", "value")
    encoders.collapse_report(counts, limit).write.mode("overwrite").parquet(f"{out}/report")
    collapsed = encoders.collapse_rare(rows, RARE_COLUMNS, kept).select("is_train", "row_id", *RARE_COLUMNS)
    return collapsed, spark.read.parquet(f"{out}/report")


def collapse_rare(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """Category values with at most ``limit`` score rows replaced by 'other'; a report of them is saved."""
    return collapse_rare_rows(spark, data_dir, limit)[0]


def factorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser codes in order of first appearance over time; null is -1."""
    rows = _leaf_rows(spark, data_dir, {"device": ["browser"]}).withColumnRenamed("device_browser", "browser")
    first_order = [F.col("visitStartTime"), (~F.col("is_train")).alias("score_after"), F.col("row_id")]
    codes = encoders.first_appearance_codes(rows, "browser", first_order, "visitStartTime")
    coded = encoders.apply_codes(rows, "browser", codes, "code", missing=-1)
    return coded.select("is_train", "row_id", "browser", "code")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes for channel and browser in sorted text order; null encoded as the text 'nan'."""
    rows = _leaf_rows(spark, data_dir, {"device": ["browser"]},
                      keep=["is_train", "row_id", "channelGrouping"])
    rows = rows.select("is_train", "row_id",
                       F.coalesce("channelGrouping", F.lit("nan")).alias("channel"),
                       F.coalesce("device_browser", F.lit("nan")).alias("browser"))
    for column, name in [("channel", "channelGrouping_code"), ("browser", "browser_code")]:
        rows = encoders.apply_codes(rows, column, encoders.sorted_codes(rows, column), name)
    return rows.select("is_train", "row_id", "channelGrouping_code", "browser_code")


SENTENCE_SPEC = {"device": ["browser", "deviceCategory", "operatingSystem"], "geoNetwork": ["country"],
                 "trafficSource": ["source", "medium"]}


def sentence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _leaf_rows(spark, data_dir, SENTENCE_SPEC, keep=["is_train", "row_id", "channelGrouping"])
    return rows.select("is_train", "row_id", encoders.token_sentence(SENTENCE_COLUMNS).alias("tokens"))


def category_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One seven-token sentence per session: column name and value (``unknow`` for null)."""
    return sentence_rows(spark, data_dir)


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split flattened with only the keys it contains, appended by column name."""
    parts = []
    for name in ["train_sessions", "score_sessions"]:
        side = read_sessions_table(spark, data_dir, name)
        found = discover_keys(side, list(EXTRACTED))
        spec = {cell: [k for k in keys if k in found[cell]] for cell, keys in EXTRACTED.items()}
        flat = flatten_declared(side, spec, keep=["fullVisitorId", "visitId"])
        parts.append(flat.withColumn("is_train", F.lit(name == TRAIN)))
    out = joins.union_by_name(parts)
    wanted = ["is_train", "fullVisitorId", "visitId", "totals_hits", "totals_transactionRevenue",
              "trafficSource_campaignCode"]
    return out.select(*[F.col(c) if c in out.columns else F.lit(None).cast("string").alias(c) for c in wanted])


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened train columns (nested keys included) and whether score rows lack them."""
    names = {}
    for name in ["train_sessions", "score_sessions"]:
        side = read_sessions_table(spark, data_dir, name)
        found = discover_keys(side, list(DECLARED_KEYS), nested=True)
        names[name] = [f"{cell}_{k}" for cell in DECLARED_KEYS for k in found[cell]]
    rows = joins.missing_columns(names["train_sessions"], names["score_sessions"])
    return spark.createDataFrame(rows, "column string, train_only boolean")


def restrict_to_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train sessions of visitors who also appear among score sessions."""
    train = read_sessions_table(spark, data_dir, TRAIN)
    score = read_sessions_table(spark, data_dir, "score_sessions")
    kept = joins.restrict_to_keys(train, score, "fullVisitorId")
    return kept.select("fullVisitorId", "visitId", "visitStartTime", "totals")


def enrich_sessions(spark: SparkSession, data_dir: str, require_unique: bool = False) -> DataFrame:
    """Sessions left-joined with parsed report values by split and visit id."""
    sessions = read_sessions(spark, data_dir).select("is_train", "fullVisitorId", "visitId", "visitStartTime")
    report = parse_report(read_report_raw(spark, data_dir))
    enriched = joins.enrich_sessions(sessions, report, require_unique=require_unique)
    return enriched.select("is_train", "fullVisitorId", "visitId", "visitStartTime", *joins.REPORT_VALUES.values())


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """hits, pageviews and visitNumber scaled by train minima and maxima."""
    rows = with_totals(read_sessions(spark, data_dir, row_id=True).select(
        "is_train", "row_id", "visitNumber", "totals"), ("hits", "pageviews"))
    rows = rows.select("is_train", "row_id", "hits", "pageviews", F.col("visitNumber").cast("double"))
    features = ["hits", "pageviews", "visitNumber"]
    bounds = encoders.minmax_bounds(rows.where(F.col("is_train")), features)
    return encoders.minmax_scale(rows, bounds)


def ad_click_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad click details nested in the traffic source, one text column each."""
    rows = with_parsed(read_sessions(spark, data_dir), ["trafficSource"])
    return rows.select("is_train", "fullVisitorId", "visitId", *[
        exact_text("trafficSource", "trafficSource__v", "adwordsClickInfo", key).alias(f"trafficSource_adwordsClickInfo_{key}")
        for key in ADWORDS_KEYS])


def validate_sessions_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write rows split into ``quarantine=true/false`` under ``out_dir`` and count rule failures."""
    sessions = read_sessions(spark, data_dir)
    flagged = validate.rule_flags(sessions)
    flagged.select(*sessions.columns, "quarantine").write.mode("overwrite").partitionBy("quarantine").parquet(out_dir)
    repeated = validate.repeated_counts(sessions, [c for c in sessions.columns if c != "is_train"])
    return validate.rule_counts(flagged, repeated)


def validate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_sessions_tables(spark, data_dir, scratch_path(spark, "validated_sessions"))


__all__ = [n for n in dir() if not n.startswith("_")]
