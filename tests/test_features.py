"""Session feature jobs against their SQL definitions, on regular and odd data."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from visitspark.plans import features as ft
from visitspark.plans import features_sql as q

CASES = [
    ("flatten_json", ft.flatten_json, q.FLATTENED_LEAVES),
    ("extract_json_keys", ft.extract_json_keys, q.EXTRACTED_LEAVES),
    ("promote_numeric", ft.promote_numeric, q.PROMOTED_TYPES),
    ("drop_constant", ft.drop_constant, q.CONSTANT_COLUMNS),
    ("drop_uninformative", ft.drop_uninformative, q.UNINFORMATIVE_COLUMNS),
    ("sanitize_text", ft.sanitize_text, q.SANITIZED_KEYWORDS),
    ("impute_target", ft.impute_target, q.IMPUTED_TARGET),
    ("split_by_time", ft.split_by_time, q.TIME_SPLIT),
    ("flag_id_mismatch", ft.flag_id_mismatch, q.ID_MISMATCH),
    ("parse_client_id", ft.parse_client_id, q.CLIENT_IDS),
    ("parse_currency", ft.parse_currency, q.CURRENCY_VALUES),
    ("parse_duration", ft.parse_duration, q.DURATION_MINUTES),
    ("parse_percent", ft.parse_percent, q.PERCENT_VALUES),
    ("parse_compact_date", ft.parse_compact_date, q.COMPACT_DATES),
    ("calendar_features", ft.calendar_features, q.CALENDAR_FIELDS),
    ("bucket_browser", ft.bucket_browser, q.BROWSER_FAMILIES),
    ("bucket_ad_content", ft.bucket_ad_content, q.AD_CONTENT_CLASSES),
    ("cross_features", ft.cross_features, q.CROSSES),
    ("gap_previous", ft.gap_previous, q.PREVIOUS_GAPS),
    ("gap_next", ft.gap_next, q.NEXT_GAPS),
    ("duplicate_counts", ft.duplicate_counts, q.DUPLICATE_COUNTS),
    ("visitor_window_stats", ft.visitor_window_stats, q.VISITOR_WINDOW_STATS),
    ("ordered_preview", ft.ordered_preview, q.ORDERED_PREVIEW),
    ("top_features", ft.top_features, q.TOP_FEATURES),
    ("collapse_rare", ft.collapse_rare, q.RARE_COLLAPSED),
    ("factorize", ft.factorize, q.FIRST_APPEARANCE_CODES),
    ("label_encode", ft.label_encode, q.SORTED_CODES),
    ("category_sentences", ft.category_sentences, q.TOKEN_SENTENCES),
    ("union_splits", ft.union_splits, q.SPLITS_BY_NAME),
    ("align_columns", ft.align_columns, q.TRAIN_ONLY_COLUMNS),
    ("restrict_to_keys", ft.restrict_to_keys, q.KEYED_TRAIN_SESSIONS),
    ("enrich_sessions", ft.enrich_sessions, q.ENRICHED_SESSIONS),
    ("minmax_scale", ft.minmax_scale, q.MINMAX_SCALED),
    ("validate_sessions", ft.validate_sessions, q.RULE_FAILURES),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    n = assert_same(job(spark, data_dir), data_dir, sql)
    assert n > 0
