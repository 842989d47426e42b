"""Every job of dimloom.plans.jobs against its reference SQL, row for row."""

import pytest

from dimloom.plans import jobs, visit_sql
from tests.compare import assert_same, duck

# job name -> reference SQL constant
CASES = {
    "list_new_files": visit_sql.LIST_NEW_FILES_SQL,
    "rejected_files": visit_sql.REJECTED_FILES_SQL,
    "malformed_lines": visit_sql.MALFORMED_LINES_SQL,
    "parse_visit_lines": visit_sql.PARSE_VISIT_LINES_SQL,
    "batch_lineage": visit_sql.BATCH_LINEAGE_SQL,
    "per_file_load_summary": visit_sql.PER_FILE_LOAD_SUMMARY_SQL,
    "valid_rows": visit_sql.VALID_ROWS_SQL,
    "quarantine_invalid_rows": visit_sql.QUARANTINE_INVALID_ROWS_SQL,
    "invalid_rows_distinct": visit_sql.INVALID_ROWS_DISTINCT_SQL,
    "dq_unique_keys": visit_sql.DQ_UNIQUE_KEYS_SQL,
    "dq_null_names": visit_sql.DQ_NULL_NAMES_SQL,
    "dq_status_values": visit_sql.DQ_STATUS_VALUES_SQL,
    "dq_negative_cost": visit_sql.DQ_NEGATIVE_COST_SQL,
    "dq_validate_batch": visit_sql.DQ_VALIDATE_BATCH_SQL,
    "dq_suite_count_nulls": visit_sql.DQ_SUITE_COUNT_NULLS_SQL,
    "latest_per_key": visit_sql.LATEST_PER_KEY_SQL,
    "remove_duplicates": visit_sql.REMOVE_DUPLICATES_SQL,
    "trim_columns": visit_sql.TRIM_COLUMNS_SQL,
    "lower_columns": visit_sql.LOWER_COLUMNS_SQL,
    "fill_nulls": visit_sql.FILL_NULLS_SQL,
    "threshold_filter": visit_sql.THRESHOLD_FILTER_SQL,
    "revenue_labels": visit_sql.REVENUE_LABELS_SQL,
    "cleanse_batch": visit_sql.CLEANSE_BATCH_SQL,
    "current_rows": visit_sql.CURRENT_ROWS_SQL,
    "dimension_as_of": visit_sql.DIMENSION_AS_OF_SQL,
    "dimension_integrity_check": visit_sql.DIMENSION_INTEGRITY_CHECK_SQL,
    "change_flag": visit_sql.CHANGE_FLAG_SQL,
    "changed_rows": visit_sql.CHANGED_ROWS_SQL,
    "changed_keys": visit_sql.CHANGED_KEYS_SQL,
    "new_rows": visit_sql.NEW_ROWS_SQL,
    "retained_rows": visit_sql.RETAINED_ROWS_SQL,
    "expire_versions": visit_sql.EXPIRE_VERSIONS_SQL,
    "open_versions": visit_sql.OPEN_VERSIONS_SQL,
    "merge_counts": visit_sql.MERGE_COUNTS_SQL,
    "union_evolving": visit_sql.UNION_EVOLVING_SQL,
    "scd_hybrid_merge": visit_sql.SCD_HYBRID_MERGE_SQL,
    "scd1_upsert": visit_sql.SCD1_UPSERT_SQL,
    "scd2_versioning": visit_sql.SCD2_VERSIONING_SQL,
    "scd2_lossy": visit_sql.SCD2_LOSSY_SQL,
    "initial_load": visit_sql.INITIAL_LOAD_SQL,
    "doctor_revenue": visit_sql.DOCTOR_REVENUE_SQL,
    "disease_revenue": visit_sql.DISEASE_REVENUE_SQL,
    "monthly_revenue": visit_sql.MONTHLY_REVENUE_SQL,
    "doctor_visits": visit_sql.DOCTOR_VISITS_SQL,
    "running_revenue": visit_sql.RUNNING_REVENUE_SQL,
    "report_order": visit_sql.REPORT_ORDER_SQL,
    "reports_all_versions": visit_sql.REPORTS_ALL_VERSIONS_SQL,
    "audit_record": visit_sql.AUDIT_RECORD_SQL,
    "append_audit_row": visit_sql.APPEND_AUDIT_ROW_SQL,
    "quarantine_by_rule": visit_sql.QUARANTINE_BY_RULE_SQL,
    "late_visit_rows": visit_sql.LATE_VISIT_ROWS_SQL,
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables_root, folder, name):
    tables_dir = f"{tables_root}/{folder}"
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), CASES[name], f"{name}@{folder}")
