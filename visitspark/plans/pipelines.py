"""End-to-end table jobs: ingest, feature tables, stores, upserts and streams.

Each job reads the tables of a data folder, writes what it produces under the
session's shared checkpoint folder (``spark.checkpoint.dir``), and returns the
written rows read back, so the returned DataFrame has a short lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitspark.functions import buckets, calendar, crosses
from visitspark.functions.json_cells import leaf_text, parse_object
from visitspark.operators import encoders, joins, windows
from visitspark.operators.numbering import seeded_uniform
from visitspark.operators.token_vectors import learn_vectors
from visitspark.plans import features as ft
from visitspark.session import materialize, scratch_path
from visitspark.sources import flat_text, keyed, stores
from visitspark.sources.report import REPORT_VALUES, parse_report
from visitspark.sources.tables import SCORE, SESSION_SCHEMA, TRAIN, read_report_raw, read_sessions
from visitspark.streaming import sessions as streams


def write_flat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both splits as gzip CSV (one folder per split) and read them back with a declared schema."""
    root = scratch_path(spark, "flat-text")
    paths = flat_text.write_by_split(read_sessions(spark, data_dir), root)
    parts = [flat_text.read_flat_csv(spark, path, SESSION_SCHEMA).select(F.lit(is_train).alias("is_train"), "*")
             for is_train, path in paths.items()]
    return parts[0].unionByName(parts[1])


def feature_store(spark: SparkSession, data_dir: str, name: str = "session_hits") -> DataFrame:
    """Save a small session feature table by split (twice: the second save replaces it) and load the score split."""
    sessions = read_sessions(spark, data_dir)
    t = parse_object("totals")
    table = sessions.select("is_train", "fullVisitorId", "visitId", "visitStartTime",
                            leaf_text(t, "hits").try_cast("long").alias("hits"))
    root = scratch_path(spark, "feature-store")
    stores.save_feature_table(table, root, name)
    stores.save_feature_table(table, root, name)
    return stores.load_feature_split(spark, root, name, False)


def report_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge the parsed report into a per-visit table in file-order batches; last row per key wins.

    Rows without a readable visit id go to a quarantine table.  Rerunning the
    load writes the same final table.
    """
    report = parse_report(read_report_raw(spark, data_dir, row_id=True), keep=["row_id"])
    root = scratch_path(spark, "report-upsert")
    report.where(F.col("visit_id").isNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    good = report.where(F.col("visit_id").isNotNull())
    n = report.agg(F.max("row_id")).first()[0]
    n = -1 if n is None else n
    bounds = [round((n + 1) * i / batches) for i in range(batches + 1)]
    table = f"{root}/visits"
    result = None
    for lo, hi in zip(bounds, bounds[1:]):
        batch = good.where((F.col("row_id") >= lo) & (F.col("row_id") < hi))
        latest = keyed.last_per_key(batch, ["is_train", "visit_id"], "row_id", REPORT_VALUES)
        result = keyed.merge(spark, table, latest, ["is_train", "visit_id"])
    return result.select("is_train", "visit_id", *REPORT_VALUES)


def _streamed(data_dir: str, name: str) -> str:
    """A table's path as a pattern: a stream reads a single file only by a pattern, a folder by either."""
    return f"{data_dir}/{name}.parque[t]"


def streaming_visitor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running session count and revenue per visitor while train sessions stream in."""
    root = scratch_path(spark, "visitor-revenue-stream")
    streams.running_visitor_revenue(spark, _streamed(data_dir, TRAIN), f"{root}/table", f"{root}/checkpoint")
    return keyed.latest(spark, f"{root}/table").select("fullVisitorId", "sessions", "revenue")


def streaming_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and day session counts as both exports stream in, late rows accepted."""
    root = scratch_path(spark, "daily-profile-stream")
    streams.running_daily_profile(spark, {True: (_streamed(data_dir, TRAIN), "*.parquet"),
                                          False: (_streamed(data_dir, SCORE), "*.parquet")},
                                  f"{root}/table", f"{root}/checkpoint")
    return keyed.latest(spark, f"{root}/table").select("is_train", "date", "sessions", "revenue_sessions")


def ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flat typed sessions with columns lacking variation dropped, written by split."""
    typed = ft.ingest_typed(spark, data_dir)
    dropped = set(r["column"] for r in ft.drop_uninformative(spark, data_dir).collect())
    clean = typed.select(*[c for c in typed.columns if c not in dropped])
    root = scratch_path(spark, "ingested")
    path = stores.save_feature_table(clean, root, "sessions")
    return stores.load_feature_table(spark, path)


def _typed_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flat sessions with file positions, parsed once and read back from the checkpoint folder."""
    return materialize(ft.ingest_typed(spark, data_dir, row_id=True), "typed-sessions")


def _with_gaps(df: DataFrame) -> DataFrame:
    gaps = windows.neighbour_starts(df, ["fullVisitorId"], "visitStartTime",
                                    [F.col("is_train").desc(), F.col("row_id")])
    return (gaps.withColumn("next_session_1", F.floor((F.col("visitStartTime") - F.col("prev_start")) / 3600))
            .withColumn("next_session_2", F.floor((F.col("visitStartTime") - F.col("next_start")) / 3600))
            .drop("prev_start", "next_start"))


def bucketed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based session features: typed leaves, calendar, gaps, buckets and 37 crosses."""
    base = _with_gaps(_typed_with_position(spark, data_dir))
    source = buckets.bucket_source("trafficSource_source")
    content = buckets.bucket_ad_content("trafficSource_adContent")
    cal = calendar.calendar_columns("visitStartTime")
    out = base.select(
        "*", cal[1], cal[2], cal[3],
        buckets.bucket_browser("device_browser").alias("browser_family"),
        source.alias("source_class"), content.alias("adContent_class"),
        *crosses.cross_columns({"trafficSource_source": source, "trafficSource_adContent": content}))
    return out


def enriched_features(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """Report-enriched session features: leaves, report values, calendar, gaps, collapsed rare
    values, id checks, duplicate counts, crosses and visitor statistics.

    Repeated report keys multiply session rows, so the report comes last: gaps, counts and
    means are those of the sessions themselves.
    """
    base = _typed_with_position(spark, data_dir)
    cal = calendar.calendar_columns("visitStartTime")
    present = [c for c in ft.RARE_COLUMNS if c in base.columns]
    kept = encoders.rare_value_dictionary(base.where(~F.col("is_train")), present, limit)
    collapsed = encoders.collapse_rare(base.select("*", cal[1], cal[4], cal[3]), present, kept)
    # What comes from other rows is found on a few columns, so that the whole rows are shuffled only once.
    keys = ["is_train", "visitId", "fullVisitorId", "sessionId"]
    narrow = base.select(*keys, "row_id", "visitStartTime", "visitNumber", "totals_hits", "totals_pageviews")
    found = _with_gaps(narrow).withColumn(
        "id_incoherence", F.coalesce(F.col("visitId") != F.col("visitStartTime"), F.lit(True)))
    found = windows.per_key_stats(found, ["visitId"], [F.count(F.lit(1)).alias("visitId_count")], narrow)
    found = windows.per_key_stats(found, ["sessionId"], [F.count(F.lit(1)).alias("sessionId_count")], narrow)
    found = windows.per_key_stats(found, ["fullVisitorId"], [
        F.avg("totals_hits").alias("mean_hits_per_visitor"),
        F.avg("totals_pageviews").alias("mean_pageviews_per_visitor"),
        F.max("visitNumber").alias("max_visits_per_visitor")], narrow)
    found = joins.enrich_sessions(found, parse_report(read_report_raw(spark, data_dir)))
    added = [c for c in found.columns if c not in narrow.columns]
    enriched = collapsed.join(found.select("is_train", "row_id", *added), ["is_train", "row_id"])
    return enriched.select(*keys, *[c for c in collapsed.columns if c not in keys], *added, *crosses.cross_columns())


def category_sentences_sample(spark: SparkSession, data_dir: str, fraction: float = 0.6,
                              seed: int = 5) -> DataFrame:
    """Token sentences of a seeded sample of sessions, tokens in a seeded shuffled order."""
    sentences = ft.sentence_rows(spark, data_dir)
    sample = sentences.where(seeded_uniform(F.col("is_train"), F.col("row_id"), seed=seed) < fraction)
    keyed_tokens = F.transform("tokens", lambda t: F.struct(F.xxhash64(F.lit(seed), F.col("row_id"), t).alias("h"),
                                                            t.alias("t")))
    return sample.select(F.transform(F.array_sort(keyed_tokens), lambda s: s["t"]).alias("tokens"))


def fit_category_vectors(spark: SparkSession, data_dir: str, seed: int = 5, min_count: int = 5) -> DataFrame:
    """A vector per category token, learned on a 60% sample of session sentences.

    The vector size is the number of category columns.
    """
    sentences = category_sentences_sample(spark, data_dir, seed=seed)
    return learn_vectors(sentences, len(ft.SENTENCE_COLUMNS), min_count=min_count, seed=seed)


def embedded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session features with the category columns replaced by mean token vectors, saved by split."""
    dims = len(ft.SENTENCE_COLUMNS)
    vectors = materialize(fit_category_vectors(spark, data_dir), "category-vectors")
    sentences = ft.sentence_rows(spark, data_dir)
    embedded = encoders.mean_known_vectors(sentences, "tokens", vectors, dims, ["is_train", "row_id"])
    typed = _typed_with_position(spark, data_dir)
    numeric = [c for c, t in typed.dtypes if t in ("double", "bigint") and c not in ("row_id",)]
    table = typed.select("is_train", "row_id", "fullVisitorId", *numeric).join(embedded, ["is_train", "row_id"])
    out = scratch_path(spark, "embedded")
    path = stores.save_feature_table(table, out, "sessions")
    return stores.load_feature_table(spark, path)
