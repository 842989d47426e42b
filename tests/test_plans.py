"""Plan shape: no Python in any plan, pushdown into scans, shuffle counts."""

import re

import pytest

from dimloom.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
LAZY_JOBS = [
    "parse_visit_lines", "valid_rows", "quarantine_invalid_rows", "dq_validate_batch", "latest_per_key",
    "cleanse_batch", "scd_hybrid_merge", "scd1_upsert", "scd2_lossy", "running_revenue",
    "report_order", "dimension_integrity_check", "audit_record", "per_file_load_summary",
]


def plan(spark, tables_root, name):
    df = getattr(jobs, name)(spark, f"{tables_root}/sf0.001")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plans(spark, tables_root, name):
    text = plan(spark, tables_root, name)
    assert not any(node in text for node in PYTHON_NODES)


def test_lines_are_split_once(spark, tables_root):
    for name in ("parse_visit_lines", "valid_rows", "quarantine_invalid_rows"):
        assert plan(spark, tables_root, name).count("regexp_extract_all") == 1, name


def test_filters_and_columns_reach_the_scan(spark, tables_root):
    text = plan(spark, tables_root, "doctor_revenue")
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line)
    assert "EqualTo(is_current,Y)" in scan
    read_schema = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    assert sorted(re.findall(r"(\w+):", read_schema)) == ["doctor_name", "is_current", "treatment_cost"]


def test_merge_shuffles_target_and_source_once(spark, tables_root):
    text = plan(spark, tables_root, "scd_hybrid_merge")
    hashed = re.findall(r"Exchange hashpartitioning\(([^,]+),", text)
    assert len(hashed) == 2 and all(h.startswith("patient_id") for h in hashed)
    assert "SinglePartition" not in text


def test_running_total_window_runs_over_daily_totals(spark, tables_root):
    text = plan(spark, tables_root, "running_revenue")
    lines = text.splitlines()
    window_at = next(i for i, line in enumerate(lines) if "Window [sum(_total" in line)
    below = "\n".join(lines[window_at + 1:window_at + 6])
    assert "Aggregate" in below


def test_counts_read_a_saved_copy_of_the_lines(spark, tables_root):
    for name in ("audit_record", "merge_counts", "per_file_load_summary"):
        assert "regexp_extract_all" not in plan(spark, tables_root, name), name


def test_single_checks_are_not_grouped_by_patient(spark, tables_root):
    for name in ("dq_null_names", "dq_status_values", "dq_negative_cost"):
        assert "hashpartitioning(patient_id" not in plan(spark, tables_root, name), name
