"""Check that every plan with a reference SQL query returns the same result as that query."""

import pytest

from anchorline.plans import (
    customers,
    effects,
    features,
    formats,
    gaps,
    statistics,
    stored_tables,
)
from tests.support import assert_matches_sql, get_sample_dir

PLAN_SQL_PAIRS = [
    (features.stored_features, features.STANDARD_FEATURES_SQL),
    (features.features_by_grouping, features.STANDARD_FEATURES_SQL),
    (features.features_by_fold, features.STANDARD_FEATURES_SQL),
    (features.features_by_arrow, features.STANDARD_FEATURES_SQL),
    (features.known_customer_features, features.KNOWN_CUSTOMER_FEATURES_SQL),
    (features.nested_features, features.NESTED_FEATURES_SQL),
    (features.feature_map, features.FEATURE_MAP_SQL),
    (features.chosen_features, features.SELECTED_FEATURES_SQL),
    (features.habit_features, features.HABIT_FEATURES_SQL),
    (features.lookback_features, features.LOOKBACK_FEATURES_SQL),
    (features.outcome_features, features.OUTCOME_FEATURES_SQL),
    (features.band_features, features.BAND_FEATURES_SQL),
    (features.features_without_repeats, features.DEDUPLICATED_FEATURES_SQL),
    (features.active_day_features, features.ACTIVE_DAY_FEATURES_SQL),
    (features.specified_features, features.SPECIFIED_FEATURES_SQL),
    (features.features_as_known, features.POINT_IN_TIME_FEATURES_SQL),
    (features.cleaning_effect, features.CLEANING_EFFECT_SQL),
    (gaps.gap_pairs, gaps.GAP_PAIRS_SQL),
    (gaps.gap_summary, gaps.GAP_SUMMARY_SQL),
    (gaps.gap_buckets, gaps.GAP_BUCKETS_SQL),
    (gaps.gap_profile, gaps.GAP_PROFILE_SQL),
    (gaps.anchor_recency, gaps.ANCHOR_RECENCY_SQL),
    (gaps.leakage_audit, gaps.LEAKAGE_AUDIT_SQL),
    (effects.session_attribution, effects.SESSION_ATTRIBUTION_SQL),
    (effects.effect_against_controls, effects.EFFECT_AGAINST_CONTROLS_SQL),
    (customers.customer_totals, customers.CUSTOMER_TOTALS_SQL),
    (customers.session_id_spans, customers.SESSION_ID_SPANS_SQL),
    (customers.session_history, customers.SESSION_HISTORY_SQL),
    (customers.anchor_coverage, customers.ANCHOR_COVERAGE_SQL),
    (customers.heaviest_customers, customers.HEAVIEST_CUSTOMERS_SQL),
    (customers.input_quality, customers.INPUT_QUALITY_SQL),
    (customers.linked_customers, customers.LINKED_CUSTOMERS_SQL),
    (customers.linked_features, customers.LINKED_FEATURES_SQL),
    (statistics.feature_profile, statistics.FEATURE_PROFILE_SQL),
    (statistics.feature_correlation, statistics.FEATURE_CORRELATION_SQL),
    (statistics.feature_drift, statistics.FEATURE_DRIFT_SQL),
    (statistics.feature_auc, statistics.FEATURE_AUC_SQL),
    (stored_tables.features_from_history, stored_tables.FEATURES_FROM_HISTORY_SQL),
    (stored_tables.snapshots, stored_tables.SNAPSHOTS_SQL),
    (stored_tables.backfilled_features, stored_tables.BACKFILLED_FEATURES_SQL),
    (stored_tables.extended_features, stored_tables.EXTENDED_FEATURES_SQL),
    (stored_tables.updated_features, stored_tables.UPDATED_FEATURES_SQL),
    (stored_tables.merged_rollup, stored_tables.MERGED_ROLLUP_SQL),
    (formats.exported_sessions, formats.EXPORTED_SESSIONS_SQL),
    (formats.appended_records, formats.APPENDED_RECORDS_SQL),
    (formats.records_with_binary_ids, formats.RECORDS_WITH_BINARY_IDS_SQL),
    (formats.records_with_text_ids, formats.RECORDS_WITH_TEXT_IDS_SQL),
]

parametrize_plans = pytest.mark.parametrize(
    "plan, sql", PLAN_SQL_PAIRS, ids=[plan.__name__ for plan, _ in PLAN_SQL_PAIRS]
)


@parametrize_plans
def test_plan_matches_sql_on_sample_data(spark, plan, sql):
    data_dir = get_sample_dir("sf0.001")
    assert_matches_sql(plan(spark, data_dir), sql, data_dir)


@parametrize_plans
def test_plan_matches_sql_on_skewed_edge_case_data(spark, odd_dir, skewed, plan, sql):
    assert_matches_sql(plan(spark, odd_dir), sql, odd_dir)
