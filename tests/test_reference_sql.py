"""Each query against the DuckDB statement of its result, on the small and odd tables."""

import pytest

from ledgerwatch import jobs
from ledgerwatch import reference_sql as R
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    ("transactions", R.TRANSACTIONS_SQL),
    ("large_transactions", R.LARGE_TRANSACTIONS_SQL),
    ("structuring", R.STRUCTURING_SQL),
    ("rapid_fire", R.RAPID_FIRE_SQL),
    ("high_velocity", R.HIGH_VELOCITY_SQL),
    ("shared_addresses", R.SHARED_ADDRESSES_SQL),
    ("pass_through", R.PASS_THROUGH_SQL),
    ("all_flags", R.ALL_FLAGS_SQL),
    ("risk_scores", R.RISK_SCORES_SQL),
    ("monitoring_kpis", R.MONITORING_KPIS_SQL),
    ("alerts_by_rule", R.ALERTS_BY_RULE_SQL),
    ("rule_severity", R.RULE_SEVERITY_SQL),
    ("top_risk_users", R.TOP_RISK_USERS_SQL),
    ("daily_withdrawal_counts", R.DAILY_WITHDRAWAL_COUNTS_SQL),
    ("trailing_24h_outflow", R.TRAILING_24H_OUTFLOW_SQL),
    ("peak_24h_outflow", R.PEAK_24H_OUTFLOW_SQL),
    ("address_user_counts", R.ADDRESS_USER_COUNTS_SQL),
    ("fund_flow_edges", R.FUND_FLOW_EDGES_SQL),
    ("pass_through_candidates", R.PASS_THROUGH_CANDIDATES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_query_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, duck_rows(data_dir, sql))


MORE_CASES = [
    ("duplicate_report", R.DUPLICATE_REPORT_SQL),
    ("ledger_validation", R.LEDGER_VALIDATION_SQL),
    ("ledger_quality_summary", R.LEDGER_QUALITY_SUMMARY_SQL),
    ("orphan_transfers", R.ORPHAN_TRANSFERS_SQL),
    ("late_arrivals", R.LATE_ARRIVALS_SQL),
    ("user_activity_summary", R.USER_ACTIVITY_SUMMARY_SQL),
    ("flagged_user_profiles", R.FLAGGED_USER_PROFILES_SQL),
    ("alerts_by_country", R.ALERTS_BY_COUNTRY_SQL),
    ("user_rule_matrix", R.USER_RULE_MATRIX_SQL),
    ("rule_precision", R.RULE_PRECISION_SQL),
    ("approx_top_addresses", R.APPROX_TOP_ADDRESSES_SQL),
    ("address_first_seen", R.ADDRESS_FIRST_SEEN_SQL),
    ("threshold_calibration", R.THRESHOLD_CALIBRATION_SQL),
]


@pytest.mark.parametrize("name,sql", MORE_CASES, ids=[c[0] for c in MORE_CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_more_queries_match_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, duck_rows(data_dir, sql))


HISTORY_CASES = [
    ("flags_as_of", R.FLAGS_AS_OF_SQL),
    ("alert_delta", R.ALERT_DELTA_SQL),
    ("late_arrival_impact", R.LATE_ARRIVAL_IMPACT_SQL),
    ("csv_export", R.ALL_FLAGS_SQL),
    ("monitoring_run", R.RISK_SCORES_SQL),
]


@pytest.mark.parametrize("name,sql", HISTORY_CASES, ids=[c[0] for c in HISTORY_CASES])
def test_history_and_outputs_match_sql(spark, odd_dir, name, sql):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, duck_rows(odd_dir, sql))


FEED_CASES = [
    ("feed_quarantine", R.FEED_QUARANTINE_SQL),
    ("ledger_ingest", R.LEDGER_INGEST_SQL),
    ("ledger_upsert", R.LEDGER_UPSERT_SQL),
]


@pytest.mark.parametrize("name,sql", FEED_CASES, ids=[c[0] for c in FEED_CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_feed_queries_match_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, duck_rows(data_dir, sql))


def test_alert_evidence_matches_sql(spark, odd_dir):
    df = jobs.alert_evidence_transfers(spark, odd_dir)
    assert_same_rows(df, duck_rows(odd_dir, R.ALERT_EVIDENCE_TRANSFERS_SQL))
