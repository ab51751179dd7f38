"""Every job that SQL can state, compared with DuckDB over the same tables.

Runs on the smallest scale and on the odd copy (nulls, repeated rows, repeated keys).
"""

import os

import pytest

from ledgerspark.plans import claim_repair, claim_versions, claim_versions_sql, claims, claims_sql, erasure, exports, history, history_sql, landing, landing_sql
from ledgerspark.plans import quality, quality_sql, reports, reports_sql
from oracle import assert_same, duck

CASES = [
    (claims.normalize_claims, claims_sql.NORMALIZED_CLAIMS_SQL, False),
    (claims.dedup_keep_latest, claims_sql.LATEST_CLAIMS_SQL, False),
    (claims.claims_silver_build, claims_sql.CLEAN_CLAIMS_SQL, False),
    (claims.filter_critical_nulls, claims_sql.CRITICAL_NULLS_SQL, False),
    (claims.conform_schema, claims_sql.CONFORMED_CLAIMS_SQL, False),
    (claims.policyholder_dimension_build, claims_sql.POLICYHOLDER_DIMENSION_SQL, False),
    (claims.dedup_keep_first, claims_sql.FIRST_LOADED_POLICYHOLDERS_SQL, False),
    (claims.join_left_enrich, claims_sql.JOINED_CLAIMS_SQL, False),
    (claims.join_left_anti, claims_sql.MISSING_POLICYHOLDER_CLAIMS_SQL, False),
    (claims.currency_format, claims_sql.CURRENCY_DISPLAY_SQL, False),
    (claims.hash_id_md5, claims_sql.MD5_HASH_ID_SQL, False),
    (claims.claims_raw_rejects, claims_sql.RAW_REJECTS_SQL, False),
    (quality.dq_report, quality_sql.QUALITY_REPORT_SQL, True),
    (quality.dq_report_normalized, quality_sql.NORMALIZED_QUALITY_REPORT_SQL, True),
    (quality.dq_summary, quality_sql.QUALITY_SUMMARY_SQL, False),
    (quality.dq_gate, quality_sql.GATE_DECISION_SQL, False),
    (quality.dq_violations, quality_sql.QUALITY_VIOLATIONS_SQL, False),
    (quality.dq_uniqueness, quality_sql.REPEATED_CLAIM_IDS_SQL, False),
    (quality.dq_not_null, quality_sql.NULL_CRITICAL_FIELDS_SQL, False),
    (quality.dq_domain, quality_sql.OUT_OF_DOMAIN_ROWS_SQL, False),
    (quality.dq_range, quality_sql.NEGATIVE_AMOUNT_ROWS_SQL, False),
    (quality.dq_referential_integrity, quality_sql.MISSING_POLICYHOLDER_IDS_SQL, False),
    (quality.dq_consistency, quality_sql.REGION_MISMATCH_CLAIMS_SQL, False),
    (quality.dq_rules_by_month, quality_sql.RULE_FAILURES_BY_MONTH_SQL, False),
    (quality.dq_report_trend, quality_sql.QUALITY_TREND_BY_ARRIVAL_MONTH_SQL, True),
    (quality.dq_report_by_file, quality_sql.QUALITY_BY_SOURCE_FILE_SQL, True),
    (quality.agg_rule_counts, quality_sql.STAGE_ROW_COUNTS_SQL, False),
    (quality.agg_distinct_keys, quality_sql.CLAIM_POLICYHOLDER_KEYS_SQL, False),
    (reports.policyholder_monthly_aggregates, reports_sql.MONTHLY_POLICYHOLDER_TOTALS_SQL, False),
    (reports.sort_monthly, reports_sql.SORTED_MONTHLY_POLICYHOLDER_TOTALS_SQL, True),
    (reports.claim_type_classify, reports_sql.CLAIMS_BY_TYPE_SQL, False),
    (reports.urgency_flag, reports_sql.URGENCY_PAIRS_SQL, False),
    (reports.source_system_extract, reports_sql.CLAIMS_BY_SOURCE_SYSTEM_SQL, False),
    (reports.region_monthly_totals, reports_sql.REGION_MONTHLY_TOTALS_SQL, False),
    (reports.region_month_over_month, reports_sql.REGION_MONTH_OVER_MONTH_SQL, False),
    (reports.policyholder_cumulative_amount, reports_sql.POLICYHOLDER_CUMULATIVE_SQL, False),
    (reports.policyholder_claim_profile, reports_sql.POLICYHOLDER_PROFILE_SQL, False),
    (reports.top_policyholders_by_amount, reports_sql.TOP_POLICYHOLDERS_SQL, True),
    (reports.policyholder_mismatch_summary, reports_sql.POLICYHOLDER_MISMATCH_SQL, False),
    (reports.claim_date_range, reports_sql.CLAIM_DATE_RANGE_SQL, False),
    (reports.orphan_claims_monthly, reports_sql.ORPHAN_CLAIMS_MONTHLY_SQL, False),
    (reports.region_normalize, reports_sql.REGION_FORMS_SQL, False),
    (reports.amount_parse, reports_sql.AMOUNT_FORMS_SQL, False),
    (reports.date_parse, reports_sql.DATE_FORMS_SQL, False),
    (reports.late_arrival_summary, reports_sql.ARRIVAL_LAG_SQL, False),
    (reports.duplicate_load_report, reports_sql.REPEATED_FILE_LINES_SQL, False),
    (reports.claim_version_history, reports_sql.CLAIM_VERSIONS_SQL, False),
    (reports.profile_table, reports_sql.CLAIM_RECORDS_PROFILE_SQL, False),
    (landing.landing_header_audit, landing_sql.LANDING_HEADER_AUDIT_SQL, False),
    (history.claims_as_of_snapshot, history_sql.CLAIMS_AS_OF_2024_SQL, False),
    (history.policyholder_dimension_as_of, history_sql.POLICYHOLDER_DIMENSION_AS_OF_2024_SQL, False),
    (history.late_affected_months, history_sql.LATE_AFFECTED_MONTHS_SQL, False),
    (history.policyholder_region_history, history_sql.POLICYHOLDER_HISTORY_SQL, False),
    (history.policyholder_upsert_merge, history_sql.POLICYHOLDER_UPSERT_SQL, False),
    (quality.dq_rule_tolerance, quality_sql.TOLERATED_RULES_SQL, False),
    (quality.unknown_policyholder_suggestions, quality_sql.UNKNOWN_POLICYHOLDER_SUGGESTIONS_SQL, False),
    (exports.batch_run_control_totals, claims_sql.CONTROL_TOTALS_SQL, False),
    (claim_versions.claim_row_outcome, claim_versions_sql.CLAIM_LINE_OUTCOMES_SQL, False),
    (claim_versions.region_match_at_loss, claim_versions_sql.REGION_AT_LOSS_SQL, False),
    (claim_versions.loss_development_triangle, claim_versions_sql.LOSS_DEVELOPMENT_SQL, False),
    (claim_versions.loss_reserve_projection, claim_versions_sql.LOSS_RESERVE_SQL, False),
    (claim_repair.claims_repair_replay, claim_versions_sql.REPAIRED_CLAIMS_SQL, False),
    (reports.suspected_double_claims, reports_sql.DOUBLE_CLAIMS_SQL, False),
    (erasure.policyholder_erasure, history_sql.ERASURE_REPORT_SQL, False),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, folder, con, job, sql, ordered):
    assert_same(job(spark, folder), con, sql, ordered)
