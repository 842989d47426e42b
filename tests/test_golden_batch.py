"""Golden case: a small landing file through parsing, quality, cleansing and reports."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimloom.operators import cleanse, quality, reports
from dimloom.plans.batch import VisitLoad, arrival_order
from dimloom.schema import EXPECTED_HEADER, VISIT_COLUMNS
from tests.helpers import landing_tables

# Made-up visits for the test, with a missing name, negative and missing costs,
# a wrongly cased and a missing status, a short line and a long line.
LINES = [
    EXPECTED_HEADER,
    "1,Asha,Dr Rao,Flu,North,Pune,2024-01-05,100.00,admitted",
    "2,Ben,Dr Rao,Asthma,North,Pune,2024-01-05,50000.00,discharged",
    "3,Chen,Dr Lee,Flu,South,Goa,2024-02-10,100000.00,under treatment",
    "3,Chen,Dr Lee,Flu,South,Goa,2024-02-11,0.00,admitted",
    "4,,Dr Lee,Flu,South,Goa,2024-02-12,10.00,admitted",
    "4,,Dr Lee,Flu,South,Goa,2024-02-12,10.00,admitted",
    "5,Eli,Dr Rao,Flu,North,Pune,2024-02-13,-0.50,admitted",
    "6,Fay,Dr Rao,Flu,North,Pune,2024-02-14,,admitted",
    "7,Gus,Dr Rao,Flu,North,Pune,2024-02-15,20.00,Admitted",
    "8,Hal,Dr Rao,Flu,North,Pune,2024-02-16,20.00,",
    "9,Ivy,,Flu,North,Pune,,5.25,discharged",
    "10,short,row",
    "11,Kai,Dr Rao,Flu,North,Pune,2024-02-17,1.00,admitted,extra",
]


@pytest.fixture(scope="module")
def load(spark):
    lf, vl, pf = landing_tables(spark, {"a.csv": LINES})
    return VisitLoad(lf, vl, pf)


def test_parse_and_malformed(load):
    assert load.parsed.count() == 11
    assert sorted(r.line_no for r in load.malformed_lines.collect()) == [13, 14]
    assert sorted(r.field_count for r in load.malformed_lines.collect()) == [3, 10]


def test_checks(load):
    got = {r.TEST_NAME: (r.FAILED_COUNT, r.STATUS) for r in load.dq_results().collect()}
    assert got == {
        "PATIENT_ID_UNIQUE_TEST": (2, "FAIL"),
        "PATIENT_NAME_NULL_TEST": (2, "FAIL"),
        "ORDER_STATUS_VALIDATION": (1, "FAIL"),
        "TREATMENT_COST_POSITIVE_TEST": (1, "FAIL"),
    }
    nulls = {r.TEST_NAME: r.FAILED_COUNT for r in load.dq_results(count_nulls=True).collect()}
    assert nulls["ORDER_STATUS_VALIDATION"] == 2 and nulls["TREATMENT_COST_POSITIVE_TEST"] == 2


def test_split(load):
    assert sorted(r.patient_id for r in load.valid.collect()) == [1, 2, 3, 3, 9]
    q = {r.patient_id: r.failed_rules for r in load.quarantine.collect()}
    assert sorted(r.patient_id for r in load.quarantine.collect()) == [4, 4, 5, 6, 7, 8]
    assert q[5] == ["TREATMENT_COST_POSITIVE_TEST"]
    assert q[7] == ["ORDER_STATUS_VALIDATION"]
    assert q[4] == ["PATIENT_NAME_NULL_TEST"]
    assert load.invalid_distinct.count() == 5
    # valid + invalid = read
    assert load.valid.count() + load.quarantine.count() == load.parsed.count()


def _pairs(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_reports(load):
    valid = load.valid
    assert _pairs(reports.total_by(valid, "doctor_name", "treatment_cost", "r"), "doctor_name", "r") == {
        "Dr Lee": Decimal("100000.00"), "Dr Rao": Decimal("50100.00"), None: Decimal("5.25")}
    assert _pairs(reports.total_by(valid, "disease", "treatment_cost", "r"), "disease", "r") == {
        "Flu": Decimal("100105.25"), "Asthma": Decimal("50000.00")}
    assert _pairs(reports.total_by_month(valid, "visit_date", "treatment_cost", "r"), "month", "r") == {
        None: Decimal("5.25"), "2024-01": Decimal("50100.00"), "2024-02": Decimal("100000.00")}
    assert _pairs(reports.count_by(valid, "doctor_name", "n"), "doctor_name", "n") == {"Dr Lee": 2, "Dr Rao": 2, None: 1}
    run = reports.running_total(valid, "visit_date", "treatment_cost", "run").collect()
    by_key = {}
    for r in run:
        by_key.setdefault(r.patient_id, set()).add(r.run)
    assert by_key == {9: {Decimal("5.25")}, 1: {Decimal("50105.25")}, 2: {Decimal("50105.25")}, 3: {Decimal("150105.25")}}


def test_report_order(load):
    ordered = reports.total_by(load.valid, "doctor_name", "treatment_cost", "r").collect()
    assert [r.doctor_name for r in ordered] == ["Dr Lee", "Dr Rao", None]
    months = reports.total_by_month(load.valid, "visit_date", "treatment_cost", "r").collect()
    assert [r.month for r in months] == [None, "2024-01", "2024-02"]


def test_cleansing_steps(load):
    valid = load.valid
    assert cleanse.threshold_filter(valid, "treatment_cost", 0).count() == 4
    labels = _pairs(cleanse.revenue_labels(valid, "treatment_cost", 100000, 50000), "treatment_cost", "revenue_label")
    assert labels[Decimal("100000.00")] == "HIGH" and labels[Decimal("50000.00")] == "MEDIUM"
    assert {v for k, v in labels.items() if k < 50000} == {"LOW"}
    latest = load.latest(load.valid_with_files).collect()
    assert len(latest) == 4
    assert [str(r.visit_date) for r in latest if r.patient_id == 3] == ["2024-02-11"]


def test_trim_lower_fill(spark):
    # Made-up names with outer spaces, a tab and an empty value.
    df = spark.createDataFrame([("  a b ", "FLU ", None), ("\tx ", "Ünïcode", "   ")], "n string, d string, p string")
    out = cleanse.trim_columns(df, ["n", "p"]).collect()
    assert [r.n for r in out] == ["a b", "\tx"] and [r.p for r in out] == [None, ""]
    assert [r.d for r in cleanse.lower_columns(df, ["d"]).collect()] == ["flu ", "ünïcode"]
    assert [r.p for r in cleanse.fill_nulls(df, {"p": "UNKNOWN"}).collect()] == ["UNKNOWN", "   "]
    twice = cleanse.trim_columns(cleanse.trim_columns(df, ["n"]), ["n"]).collect()
    assert [r.n for r in twice] == [r.n for r in cleanse.trim_columns(df, ["n"]).collect()]


def test_remove_duplicates_keeps_first_arrival(spark):
    line = "1,Asha,Dr Rao,Flu,North,Pune,2024-01-05,100.00,admitted"
    lf, vl, pf = landing_tables(spark, {"a.csv": [EXPECTED_HEADER, line, line], "b.csv": [EXPECTED_HEADER, line]})
    load = VisitLoad(lf, vl, pf)
    out = cleanse.remove_duplicates(load.valid_with_files, VISIT_COLUMNS, arrival_order()).collect()
    assert [(r.file_name, r.line_no) for r in out] == [("a.csv", 2)]


def test_header_rules(spark):
    reordered = "patient_id,patient_name,doctor_name,disease,city,hospital_name,visit_date,treatment_cost,order_status"
    lf, vl, pf = landing_tables(
        spark,
        {"ok.csv": [EXPECTED_HEADER, "1,A,D,F,H,C,2024-01-01,1.00,admitted"],
         "swap.csv": [reordered, "2,B,D,F,C,H,2024-01-01,1.00,admitted"],
         "UP.CSV": [EXPECTED_HEADER], "notes.txt": ["hello"], "old.csv": [EXPECTED_HEADER]},
        processed=["old.csv"],
    )
    load = VisitLoad(lf, vl, pf)
    assert sorted(r.file_name for r in load.new_files.collect()) == ["ok.csv", "swap.csv"]
    assert [r.file_name for r in load.rejected_files.collect()] == ["swap.csv"]
    assert [r.patient_id for r in load.parsed.collect()] == [1]


def test_strict_conversions(spark):
    # Made-up field values covering every conversion rule.
    rows = [
        " 00042 ,x,x,x,x,x,2024-02-29,  -0.5,admitted",
        "N/A,x,x,x,x,x,2023-02-29,1e3,admitted",
        "12345678901234567890,x,x,x,x,x,31/12/2023,\"1,172.73\",admitted",
        '"",x,x,x,x,x,,12.345,admitted',
    ]
    lf, vl, pf = landing_tables(spark, {"a.csv": [EXPECTED_HEADER, *rows]})
    out = {r.line_no: r for r in VisitLoad(lf, vl, pf).parsed.collect()}
    assert out[2].patient_id == 42 and str(out[2].visit_date) == "2024-02-29" and out[2].treatment_cost == Decimal("-0.50")
    assert out[2].bad_fields == []
    assert out[3].bad_fields == ["patient_id", "visit_date", "treatment_cost"]
    assert out[4].bad_fields == ["patient_id", "visit_date", "treatment_cost"]
    assert out[5].patient_id is None and out[5].visit_date is None and out[5].bad_fields == ["treatment_cost"]
