"""Column names, schemas and fixed values of the hospital-visit example.

The operators take column names as arguments; these constants are the defaults
that the visit load uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine visit columns, in file order.
VISIT_COLUMNS: tuple[str, ...] = (
    "patient_id",
    "patient_name",
    "doctor_name",
    "disease",
    "hospital_name",
    "city",
    "visit_date",
    "treatment_cost",
    "order_status",
)

# The exact header line a landing file must start with.
EXPECTED_HEADER = ",".join(VISIT_COLUMNS)

COST_TYPE = T.DecimalType(18, 2)
TOTAL_TYPE = T.DecimalType(28, 2)

VISIT_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("patient_name", T.StringType()),
        T.StructField("doctor_name", T.StringType()),
        T.StructField("disease", T.StringType()),
        T.StructField("hospital_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("visit_date", T.DateType()),
        T.StructField("treatment_cost", COST_TYPE),
        T.StructField("order_status", T.StringType()),
    ]
)

LINEAGE_COLUMNS: tuple[str, ...] = ("load_timestamp", "source_file")
VALIDITY_COLUMNS: tuple[str, ...] = ("effective_start_date", "effective_end_date", "is_current")
LINE_ID_COLUMNS: tuple[str, ...] = ("file_name", "line_no")

DIMENSION_SCHEMA = T.StructType(
    list(VISIT_SCHEMA.fields)
    + [
        T.StructField("load_timestamp", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("effective_start_date", T.DateType()),
        T.StructField("effective_end_date", T.DateType()),
        T.StructField("is_current", T.StringType()),
    ]
)
DIMENSION_COLUMNS: tuple[str, ...] = tuple(DIMENSION_SCHEMA.fieldNames())

# A parsed batch row: line identity, the typed visit columns, failed conversions.
BATCH_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + list(VISIT_SCHEMA.fields)
    + [T.StructField("bad_fields", T.ArrayType(T.StringType()))]
)
BATCH_COLUMNS: tuple[str, ...] = tuple(BATCH_SCHEMA.fieldNames())

LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

VISIT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

PROCESSED_FILES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("processed_at", T.TimestampType())]
)

AUDIT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_valid", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_updated", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

# The audit row this library writes: the stored log's columns plus run details.
AUDIT_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_valid", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_updated", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("dq_status", T.StringType()),
        T.StructField("rows_malformed", T.LongType()),
        T.StructField("rows_superseded", T.LongType()),
        T.StructField("rows_overwritten", T.LongType()),
    ]
)

DQ_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("TEST_NAME", T.StringType()),
        T.StructField("FIELD_NAME", T.StringType()),
        T.StructField("STATUS", T.StringType()),
        T.StructField("FAILED_COUNT", T.LongType()),
    ]
)

# Order statuses a visit may carry; compared exactly (case and spaces matter).
ACCEPTED_STATUSES: tuple[str, ...] = ("admitted", "discharged", "under treatment")

# Business key and tracked columns of the visit dimension.
BUSINESS_KEYS: tuple[str, ...] = ("patient_id",)
TYPE1_COLUMNS: tuple[str, ...] = ("doctor_name", "disease", "treatment_cost")
TYPE2_COLUMNS: tuple[str, ...] = ("treatment_cost",)

# Names of the table files a tables folder holds.
TABLE_SCHEMAS = {
    "landing_files": LANDING_FILES_SCHEMA,
    "visit_lines": VISIT_LINES_SCHEMA,
    "processed_files": PROCESSED_FILES_SCHEMA,
    "dim_visits": DIMENSION_SCHEMA,
    "audit_log": AUDIT_LOG_SCHEMA,
}
