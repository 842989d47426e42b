"""Reference SQL for the visit jobs, written for DuckDB over views named like
the input tables (``landing_files``, ``visit_lines``, ``processed_files``,
``dim_visits``, ``audit_log``).

Each constant states what one job returns, independently of the Spark plans in
:mod:`dimloom.plans.jobs`; the tests run both and compare.  The statements
share one chain of common table expressions (new files, header check, CSV
tokens, typed rows, row rules, deduplication, merge source).
"""

from __future__ import annotations

from dimloom.schema import ACCEPTED_STATUSES, EXPECTED_HEADER

_STATUSES = ", ".join(f"'{s}'" for s in ACCEPTED_STATUSES)
_RUN_TS = "TIMESTAMP '2024-07-01 00:00:00'"
_AS_OF = "DATE '2024-07-01'"
_VISIT = "patient_id, patient_name, doctor_name, disease, hospital_name, city, visit_date, treatment_cost, order_status"
_BATCH = f"file_name, line_no, {_VISIT}, bad_fields"
_DIM = f"{_VISIT}, load_timestamp, source_file, effective_start_date, effective_end_date, is_current"


def _unquote(raw: str) -> str:
    return (
        f"CASE WHEN {raw} IS NULL OR {raw} IN ('', '\"\"') THEN NULL "
        f"WHEN regexp_full_match({raw}, '\"(?:[^\"]|\"\")*\"') "
        f"THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END"
    )


_FIELDS = ",\n    ".join(f"{_unquote(f'raw[{i}]')} AS f{i}" for i in range(1, 10))

# The shared chain.  ``parsed_f``/``valid_f`` keep the file's path and arrival
# time next to the batch columns.
BATCH_CTES = f"""
WITH new_files AS (
  SELECT file_name, file_path, arrived_at FROM landing_files l
  WHERE ends_with(file_name, '.csv')
    AND NOT EXISTS (SELECT 1 FROM processed_files p WHERE p.file_name = l.file_name)
),
file_status AS (
  SELECT n.file_name, n.file_path, n.arrived_at, h.line AS header,
         CASE WHEN h.line = '{EXPECTED_HEADER}' THEN 'accepted' ELSE 'rejected' END AS status
  FROM new_files n LEFT JOIN visit_lines h ON h.file_name = n.file_name AND h.line_no = 1
),
accepted AS (SELECT * FROM file_status WHERE status = 'accepted'),
tokens AS (
  SELECT v.file_name, v.line_no, v.line, a.file_path, a.arrived_at,
         regexp_extract_all(',' || v.line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM visit_lines v JOIN accepted a ON a.file_name = v.file_name
  WHERE v.line_no > 1 AND length(v.line) > 0
),
malformed AS (
  SELECT file_name, line_no, line, CAST(len(raw) AS INTEGER) AS field_count FROM tokens WHERE len(raw) <> 9
),
fields AS (
  SELECT file_name, line_no, file_path, arrived_at,
    {_FIELDS}
  FROM tokens WHERE len(raw) = 9
),
typed AS (
  SELECT file_name, line_no, file_path, arrived_at, f1, f7, f8,
    CASE WHEN regexp_full_match(trim(f1, ' '), '[0-9]{{1,19}}') THEN TRY_CAST(trim(f1, ' ') AS BIGINT) END AS patient_id,
    f2 AS patient_name, f3 AS doctor_name, f4 AS disease, f5 AS hospital_name, f6 AS city,
    CASE WHEN regexp_full_match(f7, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND NOT starts_with(f7, '0000')
         THEN TRY_CAST(f7 AS DATE) END AS visit_date,
    CASE WHEN regexp_full_match(trim(f8, ' '), '-?[0-9]+(\\.[0-9]{{1,2}})?')
         THEN TRY_CAST(trim(f8, ' ') AS DECIMAL(18,2)) END AS treatment_cost,
    f9 AS order_status
  FROM fields
),
parsed_f AS (
  SELECT file_name, line_no, {_VISIT},
    list_filter([CASE WHEN f1 IS NOT NULL AND patient_id IS NULL THEN 'patient_id' END,
                 CASE WHEN f7 IS NOT NULL AND visit_date IS NULL THEN 'visit_date' END,
                 CASE WHEN f8 IS NOT NULL AND treatment_cost IS NULL THEN 'treatment_cost' END],
                lambda x: x IS NOT NULL) AS bad_fields,
    file_path, arrived_at
  FROM typed
),
parsed AS (SELECT {_BATCH} FROM parsed_f),
valid_f AS (
  SELECT * FROM parsed_f
  WHERE patient_id IS NOT NULL AND patient_name IS NOT NULL AND treatment_cost >= 0
    AND order_status IN ({_STATUSES}) AND len(bad_fields) = 0
),
valid AS (SELECT {_BATCH} FROM valid_f),
latest_f AS (
  SELECT * FROM valid_f
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1
),
source AS (
  SELECT {_BATCH}, {_RUN_TS} AS load_timestamp, file_path AS source_file FROM latest_f
),
dedup_f AS (
  SELECT * FROM valid_f
  QUALIFY row_number() OVER (PARTITION BY {_VISIT} ORDER BY arrived_at, file_name, line_no) = 1
),
cleansed_f AS (
  SELECT file_name, line_no, patient_id,
    coalesce(trim(patient_name, ' '), 'UNKNOWN') AS patient_name,
    trim(doctor_name, ' ') AS doctor_name, lower(trim(disease, ' ')) AS disease,
    trim(hospital_name, ' ') AS hospital_name, trim(city, ' ') AS city,
    visit_date, treatment_cost, order_status, bad_fields, file_path, arrived_at,
    CASE WHEN treatment_cost IS NULL THEN NULL WHEN treatment_cost >= 100000 THEN 'HIGH'
         WHEN treatment_cost >= 50000 THEN 'MEDIUM' ELSE 'LOW' END AS revenue_label
  FROM dedup_f WHERE treatment_cost > 0
),
cleansed_source AS (
  SELECT {_BATCH}, {_RUN_TS} AS load_timestamp, file_path AS source_file FROM cleansed_f
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1
),
cur AS (SELECT * FROM dim_visits WHERE is_current = 'Y')
"""

_DISTINCT_T2 = "t.treatment_cost IS DISTINCT FROM s.treatment_cost"
_DISTINCT_T1 = "(t.doctor_name IS DISTINCT FROM s.doctor_name OR t.disease IS DISTINCT FROM s.disease OR t.treatment_cost IS DISTINCT FROM s.treatment_cost)"


def _merge(source: str, type1: str | None, type2: str | None) -> str:
    """Hybrid/type 2 merge of ``source`` into ``dim_visits`` (NULL-safe, all history kept)."""
    v2 = type2 or "FALSE"
    v1 = type1 or "FALSE"
    keep_cols = ", ".join(
        f"CASE WHEN ow THEN s_{c} ELSE {c} END AS {c}"
        for c in [*_VISIT.split(", "), "load_timestamp", "source_file"]
    )
    s_cols = ", ".join(f"s.{c} AS s_{c}" for c in [*_VISIT.split(", "), "load_timestamp", "source_file"])
    return f"""
, pairs AS (
  SELECT t.*, {s_cols},
    coalesce(s.patient_id IS NOT NULL AND ({v2}), FALSE) AS ver,
    coalesce(s.patient_id IS NOT NULL AND NOT ({v2}) AND ({v1}), FALSE) AS ow
  FROM cur t LEFT JOIN {source} s ON s.patient_id = t.patient_id
)
SELECT {_DIM} FROM dim_visits WHERE NOT coalesce(is_current = 'Y', FALSE)
UNION ALL
SELECT {keep_cols}, effective_start_date,
  CASE WHEN ver THEN {_AS_OF} ELSE effective_end_date END AS effective_end_date,
  CASE WHEN ver THEN 'N' ELSE is_current END AS is_current
FROM pairs
UNION ALL
SELECT {_VISIT}, load_timestamp, source_file, {_AS_OF}, CAST(NULL AS DATE), 'Y'
FROM {source} s
WHERE NOT EXISTS (SELECT 1 FROM cur t WHERE t.patient_id = s.patient_id)
   OR EXISTS (SELECT 1 FROM cur t WHERE t.patient_id = s.patient_id AND ({v2}))
"""


LIST_NEW_FILES_SQL = BATCH_CTES + "SELECT file_name, file_path, arrived_at FROM new_files"
REJECTED_FILES_SQL = BATCH_CTES + "SELECT file_name, header FROM file_status WHERE status = 'rejected'"
MALFORMED_LINES_SQL = BATCH_CTES + "SELECT * FROM malformed"
PARSE_VISIT_LINES_SQL = BATCH_CTES + "SELECT * FROM parsed"
BATCH_LINEAGE_SQL = BATCH_CTES + f"SELECT {_BATCH}, {_RUN_TS} AS load_timestamp, file_path AS source_file FROM parsed_f"
VALID_ROWS_SQL = BATCH_CTES + "SELECT * FROM valid"
QUARANTINE_INVALID_ROWS_SQL = BATCH_CTES + f"""
SELECT {_BATCH}, list_filter([
    CASE WHEN patient_id IS NULL THEN 'PATIENT_ID_NULL_TEST' END,
    CASE WHEN patient_name IS NULL THEN 'PATIENT_NAME_NULL_TEST' END,
    CASE WHEN treatment_cost IS NULL OR treatment_cost < 0 THEN 'TREATMENT_COST_POSITIVE_TEST' END,
    CASE WHEN order_status IS NULL OR order_status NOT IN ({_STATUSES}) THEN 'ORDER_STATUS_VALIDATION' END,
    CASE WHEN len(bad_fields) > 0 THEN 'FIELD_TYPE_TEST' END], lambda x: x IS NOT NULL) AS failed_rules
FROM parsed
WHERE NOT (patient_id IS NOT NULL AND patient_name IS NOT NULL AND coalesce(treatment_cost >= 0, FALSE)
           AND coalesce(order_status IN ({_STATUSES}), FALSE) AND len(bad_fields) = 0)
"""
INVALID_ROWS_DISTINCT_SQL = BATCH_CTES + f"""
SELECT {_VISIT}, {_RUN_TS} AS load_timestamp, file_path AS source_file FROM parsed_f
EXCEPT
SELECT {_VISIT}, {_RUN_TS} AS load_timestamp, file_path AS source_file FROM valid_f
"""
PER_FILE_LOAD_SUMMARY_SQL = BATCH_CTES + """
, totals AS (SELECT file_name, count(*) AS n FROM visit_lines GROUP BY file_name),
p AS (SELECT file_name, count(*) AS n FROM parsed GROUP BY file_name),
v AS (SELECT file_name, count(*) AS n FROM valid GROUP BY file_name),
m AS (SELECT file_name, count(*) AS n FROM malformed GROUP BY file_name)
SELECT f.file_name, f.status, CAST(coalesce(totals.n, 0) AS BIGINT) AS lines_total,
  CAST(CASE WHEN f.status = 'accepted' THEN coalesce(p.n, 0) ELSE 0 END AS BIGINT) AS rows_parsed,
  CAST(CASE WHEN f.status = 'accepted' THEN coalesce(m.n, 0) ELSE 0 END AS BIGINT) AS rows_malformed,
  CAST(CASE WHEN f.status = 'accepted' THEN coalesce(v.n, 0) ELSE 0 END AS BIGINT) AS rows_valid,
  CAST(CASE WHEN f.status = 'accepted' THEN coalesce(p.n, 0) - coalesce(v.n, 0) ELSE 0 END AS BIGINT) AS rows_invalid
FROM file_status f LEFT JOIN totals USING (file_name) LEFT JOIN p USING (file_name)
  LEFT JOIN v USING (file_name) LEFT JOIN m USING (file_name)
"""


def _dq(count_nulls: bool) -> str:
    status = f"order_status IS NULL OR order_status NOT IN ({_STATUSES})" if count_nulls else f"order_status NOT IN ({_STATUSES})"
    cost = "treatment_cost IS NULL OR treatment_cost < 0" if count_nulls else "treatment_cost < 0"
    return BATCH_CTES + f"""
, counts AS (
  SELECT 'PATIENT_ID_UNIQUE_TEST' AS TEST_NAME, 'patient_id' AS FIELD_NAME,
         (SELECT count(*) FROM (SELECT patient_id FROM parsed GROUP BY patient_id HAVING count(*) > 1)) AS n
  UNION ALL SELECT 'PATIENT_NAME_NULL_TEST', 'patient_name', (SELECT count(*) FROM parsed WHERE patient_name IS NULL)
  UNION ALL SELECT 'ORDER_STATUS_VALIDATION', 'order_status', (SELECT count(*) FROM parsed WHERE {status})
  UNION ALL SELECT 'TREATMENT_COST_POSITIVE_TEST', 'treatment_cost', (SELECT count(*) FROM parsed WHERE {cost})
)
SELECT TEST_NAME, FIELD_NAME, CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS STATUS, CAST(n AS BIGINT) AS FAILED_COUNT
FROM counts
"""


DQ_VALIDATE_BATCH_SQL = _dq(False)
DQ_SUITE_COUNT_NULLS_SQL = _dq(True)
DQ_UNIQUE_KEYS_SQL = DQ_VALIDATE_BATCH_SQL + "WHERE TEST_NAME = 'PATIENT_ID_UNIQUE_TEST'"
DQ_NULL_NAMES_SQL = DQ_VALIDATE_BATCH_SQL + "WHERE TEST_NAME = 'PATIENT_NAME_NULL_TEST'"
DQ_STATUS_VALUES_SQL = DQ_VALIDATE_BATCH_SQL + "WHERE TEST_NAME = 'ORDER_STATUS_VALIDATION'"
DQ_NEGATIVE_COST_SQL = DQ_VALIDATE_BATCH_SQL + "WHERE TEST_NAME = 'TREATMENT_COST_POSITIVE_TEST'"

LATEST_PER_KEY_SQL = BATCH_CTES + f"SELECT {_BATCH} FROM latest_f"
REMOVE_DUPLICATES_SQL = BATCH_CTES + f"SELECT {_BATCH} FROM dedup_f"
TRIM_COLUMNS_SQL = BATCH_CTES + """
SELECT file_name, line_no, patient_id, trim(patient_name, ' ') AS patient_name, trim(doctor_name, ' ') AS doctor_name,
  trim(disease, ' ') AS disease, trim(hospital_name, ' ') AS hospital_name, trim(city, ' ') AS city,
  visit_date, treatment_cost, order_status, bad_fields FROM valid
"""
LOWER_COLUMNS_SQL = BATCH_CTES + f"SELECT {_BATCH.replace('disease,', 'lower(disease) AS disease,')} FROM valid"
FILL_NULLS_SQL = BATCH_CTES + f"SELECT {_BATCH.replace('patient_name,', 'coalesce(patient_name, ' + chr(39) + 'UNKNOWN' + chr(39) + ') AS patient_name,')} FROM valid"
THRESHOLD_FILTER_SQL = BATCH_CTES + "SELECT * FROM valid WHERE treatment_cost > 0"
REVENUE_LABELS_SQL = BATCH_CTES + """
SELECT *, CASE WHEN treatment_cost IS NULL THEN NULL WHEN treatment_cost >= 100000 THEN 'HIGH'
  WHEN treatment_cost >= 50000 THEN 'MEDIUM' ELSE 'LOW' END AS revenue_label FROM valid
"""
CLEANSE_BATCH_SQL = BATCH_CTES + f"SELECT {_BATCH}, revenue_label FROM cleansed_f"

CURRENT_ROWS_SQL = BATCH_CTES + "SELECT * FROM cur"
DIMENSION_AS_OF_SQL = """
SELECT * FROM dim_visits
WHERE effective_start_date <= DATE '2023-06-01'
  AND (effective_end_date IS NULL OR effective_end_date > DATE '2023-06-01')
"""

_MATCHED = """
, matched AS (
  SELECT s.*, t.effective_start_date AS target_start_date, t.treatment_cost AS target_cost,
    (t.doctor_name IS DISTINCT FROM s.doctor_name OR t.disease IS DISTINCT FROM s.disease
     OR t.treatment_cost IS DISTINCT FROM s.treatment_cost) AS type1_changed,
    (t.treatment_cost IS DISTINCT FROM s.treatment_cost) AS type2_changed
  FROM latest_f s JOIN cur t ON t.patient_id = s.patient_id
)
"""
CHANGE_FLAG_SQL = BATCH_CTES + _MATCHED + """
SELECT patient_id, file_name, line_no, target_start_date, target_cost, type1_changed, type2_changed FROM matched
"""
CHANGED_ROWS_SQL = BATCH_CTES + _MATCHED + f"""
SELECT {_BATCH}, CASE WHEN type2_changed THEN 'version' ELSE 'overwrite' END AS action
FROM matched WHERE type1_changed
"""
CHANGED_KEYS_SQL = BATCH_CTES + _MATCHED + "SELECT DISTINCT patient_id FROM matched WHERE type1_changed"
NEW_ROWS_SQL = BATCH_CTES + f"""
SELECT {_BATCH} FROM latest_f s WHERE NOT EXISTS (SELECT 1 FROM cur t WHERE t.patient_id = s.patient_id)
"""
RETAINED_ROWS_SQL = BATCH_CTES + f"""
SELECT {_DIM} FROM dim_visits WHERE NOT coalesce(is_current = 'Y', FALSE)
UNION ALL
SELECT {_DIM} FROM cur t
WHERE NOT EXISTS (SELECT 1 FROM latest_f s WHERE s.patient_id = t.patient_id AND {_DISTINCT_T1})
"""
EXPIRE_VERSIONS_SQL = BATCH_CTES + f"""
SELECT {_DIM.replace('effective_end_date, is_current', _AS_OF + ' AS effective_end_date, ' + chr(39) + 'N' + chr(39) + ' AS is_current')}
FROM cur t WHERE EXISTS (SELECT 1 FROM latest_f s WHERE s.patient_id = t.patient_id AND {_DISTINCT_T2})
"""
OPEN_VERSIONS_SQL = BATCH_CTES + f"""
SELECT {_VISIT}, load_timestamp, source_file, {_AS_OF} AS effective_start_date,
  CAST(NULL AS DATE) AS effective_end_date, 'Y' AS is_current
FROM source s
WHERE NOT EXISTS (SELECT 1 FROM cur t WHERE t.patient_id = s.patient_id)
   OR EXISTS (SELECT 1 FROM cur t WHERE t.patient_id = s.patient_id AND {_DISTINCT_T2})
"""
MERGE_COUNTS_SQL = BATCH_CTES + _MATCHED + """
SELECT
  CAST((SELECT count(*) FROM latest_f s WHERE NOT EXISTS (SELECT 1 FROM cur t WHERE t.patient_id = s.patient_id)) AS BIGINT) AS rows_inserted,
  CAST((SELECT count(*) FROM matched WHERE type2_changed) AS BIGINT) AS rows_updated,
  CAST((SELECT count(*) FROM matched WHERE type1_changed AND NOT type2_changed) AS BIGINT) AS rows_overwritten,
  CAST((SELECT count(*) FROM valid) - (SELECT count(*) FROM latest_f) AS BIGINT) AS rows_superseded
"""
UNION_EVOLVING_SQL = BATCH_CTES + f"""
SELECT {_DIM}, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS INTEGER) AS line_no,
  CAST(NULL AS VARCHAR[]) AS bad_fields FROM dim_visits
UNION ALL
SELECT {_VISIT}, {_RUN_TS}, file_path, CAST(NULL AS DATE), CAST(NULL AS DATE), CAST(NULL AS VARCHAR),
  file_name, line_no, bad_fields FROM parsed_f
"""

SCD_HYBRID_MERGE_SQL = BATCH_CTES + _merge("source", _DISTINCT_T1, _DISTINCT_T2)
SCD2_VERSIONING_SQL = BATCH_CTES + _merge("source", None, _DISTINCT_T2)
VISITS_ETL_RUN_SQL = BATCH_CTES + _merge("cleansed_source", _DISTINCT_T1, _DISTINCT_T2)
SCD2_LOSSY_SQL = BATCH_CTES + f"""
, ver_keys AS (
  SELECT DISTINCT t.patient_id FROM cur t JOIN source s ON s.patient_id = t.patient_id
  WHERE coalesce(t.treatment_cost <> s.treatment_cost, FALSE)
)
SELECT {_DIM} FROM dim_visits d
WHERE d.patient_id IS NULL OR d.patient_id NOT IN (SELECT patient_id FROM ver_keys)
UNION ALL
SELECT {_DIM.replace('effective_end_date, is_current', _AS_OF + ', ' + chr(39) + 'N' + chr(39))}
FROM cur t WHERE EXISTS (SELECT 1 FROM source s WHERE s.patient_id = t.patient_id
                         AND coalesce(t.treatment_cost <> s.treatment_cost, FALSE))
UNION ALL
SELECT {_VISIT}, load_timestamp, source_file, {_AS_OF}, CAST(NULL AS DATE), 'Y' FROM source s
WHERE NOT EXISTS (SELECT 1 FROM cur t WHERE t.patient_id = s.patient_id)
   OR s.patient_id IN (SELECT patient_id FROM ver_keys)
"""
SCD1_UPSERT_SQL = BATCH_CTES + f"""
SELECT CASE WHEN ch THEN s_patient_id ELSE patient_id END AS patient_id,
  {", ".join(f"CASE WHEN ch THEN s_{c} ELSE {c} END AS {c}" for c in [*_VISIT.split(", ")[1:], "load_timestamp", "source_file"])}
FROM (
  SELECT t.*, {", ".join(f"s.{c} AS s_{c}" for c in [*_VISIT.split(", "), "load_timestamp", "source_file"])},
    coalesce(s.patient_id IS NOT NULL AND {_DISTINCT_T1}, FALSE) AS ch
  FROM cur t LEFT JOIN source s ON s.patient_id = t.patient_id
)
UNION ALL
SELECT {_VISIT}, load_timestamp, source_file FROM source s
WHERE NOT EXISTS (SELECT 1 FROM cur t WHERE t.patient_id = s.patient_id)
"""
INITIAL_LOAD_SQL = BATCH_CTES + f"""
SELECT {_VISIT}, load_timestamp, source_file, {_AS_OF} AS effective_start_date,
  CAST(NULL AS DATE) AS effective_end_date, 'Y' AS is_current FROM source
"""


def _reports(rows: str) -> str:
    return f"""
, r AS (SELECT * FROM {rows}),
g AS (
  SELECT 'doctor_revenue' AS report, doctor_name AS group_value, CAST(sum(treatment_cost) AS DECIMAL(28,2)) AS value FROM r GROUP BY doctor_name
  UNION ALL
  SELECT 'disease_revenue', disease, CAST(sum(treatment_cost) AS DECIMAL(28,2)) FROM r GROUP BY disease
  UNION ALL
  SELECT 'doctor_visits', doctor_name, CAST(count(*) AS DECIMAL(28,2)) FROM r GROUP BY doctor_name
),
m AS (SELECT strftime(visit_date, '%Y-%m') AS group_value, CAST(sum(treatment_cost) AS DECIMAL(28,2)) AS value FROM r GROUP BY 1)
SELECT report, group_value, value,
  CAST(row_number() OVER (PARTITION BY report ORDER BY value DESC NULLS LAST, group_value ASC NULLS LAST) AS INTEGER) AS position
FROM g
UNION ALL
SELECT 'monthly_revenue', group_value, value,
  CAST(row_number() OVER (ORDER BY group_value ASC NULLS FIRST) AS INTEGER) FROM m
"""


REPORT_ORDER_SQL = BATCH_CTES + _reports("cur")
REPORTS_ALL_VERSIONS_SQL = BATCH_CTES + _reports("dim_visits")
DOCTOR_REVENUE_SQL = BATCH_CTES + """
SELECT doctor_name, CAST(sum(treatment_cost) AS DECIMAL(28,2)) AS doctor_revenue FROM cur GROUP BY doctor_name
"""
DISEASE_REVENUE_SQL = BATCH_CTES + """
SELECT disease, CAST(sum(treatment_cost) AS DECIMAL(28,2)) AS disease_revenue FROM cur GROUP BY disease
"""
MONTHLY_REVENUE_SQL = BATCH_CTES + """
SELECT strftime(visit_date, '%Y-%m') AS month, CAST(sum(treatment_cost) AS DECIMAL(28,2)) AS monthly_revenue
FROM cur GROUP BY 1
"""
DOCTOR_VISITS_SQL = BATCH_CTES + """
SELECT doctor_name, CAST(count(*) AS BIGINT) AS total_visits FROM cur GROUP BY doctor_name
"""
RUNNING_REVENUE_SQL = BATCH_CTES + """
SELECT *, CAST(sum(treatment_cost) OVER (ORDER BY visit_date ASC NULLS FIRST
  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_revenue FROM cur
"""

DIMENSION_INTEGRITY_CHECK_SQL = """
WITH d AS (SELECT row_number() OVER () AS rid, * FROM dim_visits),
k AS (
  SELECT patient_id, count(*) FILTER (WHERE is_current = 'Y') AS ncur,
    bool_or((is_current = 'Y' AND effective_end_date IS NOT NULL) OR (is_current = 'N' AND effective_end_date IS NULL)) AS oc
  FROM d WHERE patient_id IS NOT NULL GROUP BY patient_id
),
ov AS (
  SELECT DISTINCT a.patient_id FROM d a JOIN d b ON a.patient_id = b.patient_id AND a.rid < b.rid
  WHERE greatest(a.effective_start_date, b.effective_start_date)
      < least(coalesce(a.effective_end_date, DATE '9999-12-31'), coalesce(b.effective_end_date, DATE '9999-12-31'))
),
seq AS (
  SELECT patient_id, effective_start_date AS s,
    lag(effective_end_date) OVER w AS pe, row_number() OVER w AS rn
  FROM d WHERE patient_id IS NOT NULL
  WINDOW w AS (PARTITION BY patient_id ORDER BY effective_start_date, effective_end_date NULLS LAST)
),
gap AS (SELECT DISTINCT patient_id FROM seq WHERE rn > 1 AND (pe IS NULL OR pe <> s))
SELECT CAST(NULL AS BIGINT) AS patient_id, 'null_key' AS problem WHERE EXISTS (SELECT 1 FROM d WHERE patient_id IS NULL)
UNION ALL SELECT patient_id, 'several_current' FROM k WHERE ncur > 1
UNION ALL SELECT patient_id, 'no_current' FROM k WHERE ncur = 0
UNION ALL SELECT patient_id, 'open_closed' FROM k WHERE oc
UNION ALL SELECT patient_id, 'overlap' FROM ov
UNION ALL SELECT patient_id, 'gap' FROM gap
"""

_AUDIT_COUNTS = BATCH_CTES + """
, cmatched AS (
  SELECT t.treatment_cost IS DISTINCT FROM s.treatment_cost AS v2,
    (t.doctor_name IS DISTINCT FROM s.doctor_name OR t.disease IS DISTINCT FROM s.disease) AS v1
  FROM cleansed_source s JOIN cur t ON t.patient_id = s.patient_id
),
dq AS (SELECT patient_id FROM parsed GROUP BY patient_id HAVING count(*) > 1),
rec AS (
  SELECT 'run-20240701' AS run_id, TIMESTAMP '2024-07-01 00:00:00' AS run_ts, 'visits_daily_load' AS pipeline_name,
    CAST((SELECT count(*) FROM parsed) AS BIGINT) AS rows_read,
    CAST((SELECT count(*) FROM valid) AS BIGINT) AS rows_valid,
    CAST((SELECT count(*) FROM cleansed_source s WHERE NOT EXISTS (SELECT 1 FROM cur t WHERE t.patient_id = s.patient_id)) AS BIGINT) AS rows_inserted,
    CAST((SELECT count(*) FROM cmatched WHERE v2) AS BIGINT) AS rows_updated,
    'SUCCESS' AS status,
    CASE WHEN (SELECT count(*) FROM dq) > 0
           OR (SELECT count(*) FROM parsed WHERE patient_name IS NULL
                 OR order_status NOT IN ('admitted', 'discharged', 'under treatment') OR treatment_cost < 0) > 0
         THEN 'FAIL' ELSE 'PASS' END AS dq_status,
    CAST((SELECT count(*) FROM malformed) AS BIGINT) AS rows_malformed,
    CAST((SELECT count(*) FROM cleansed_f) - (SELECT count(*) FROM cleansed_source) AS BIGINT) AS rows_superseded,
    CAST((SELECT count(*) FROM cmatched WHERE v1 AND NOT v2) AS BIGINT) AS rows_overwritten
)
"""
AUDIT_RECORD_SQL = _AUDIT_COUNTS + "SELECT * FROM rec"
APPEND_AUDIT_ROW_SQL = _AUDIT_COUNTS + """
SELECT run_id, run_ts, pipeline_name, rows_read, rows_valid, rows_inserted, rows_updated, status,
  CAST(NULL AS VARCHAR) AS dq_status, CAST(NULL AS BIGINT) AS rows_malformed,
  CAST(NULL AS BIGINT) AS rows_superseded, CAST(NULL AS BIGINT) AS rows_overwritten
FROM audit_log
UNION ALL
SELECT * FROM rec WHERE run_id NOT IN (SELECT run_id FROM audit_log)
"""
MARK_FILES_PROCESSED_SQL = BATCH_CTES + """
SELECT file_name, processed_at FROM processed_files
UNION ALL
SELECT file_name, TIMESTAMP '2024-07-01 00:00:00' FROM accepted
"""
LOAD_TARGET_DIMENSION_SQL = f"SELECT {_DIM} FROM dim_visits"
QUARANTINE_BY_RULE_SQL = f"""
WITH q AS ({QUARANTINE_INVALID_ROWS_SQL})
SELECT file_name, rule, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT file_name, unnest(failed_rules) AS rule FROM q)
GROUP BY file_name, rule
"""
LATE_VISIT_ROWS_SQL = BATCH_CTES + """
SELECT file_name, arrived_at, CAST(count(*) AS BIGINT) AS late_rows, min(visit_date) AS oldest_visit
FROM valid_f
WHERE date_diff('day', visit_date, CAST(arrived_at AS DATE)) >= 180
GROUP BY file_name, arrived_at
"""


def _one_per_visit(batch: str, by: str, where: str) -> str:
    """All visits, one row per ``by``: a row of ``batch`` first, then the latest dimension row."""
    order = ["fresh", "arrived_at", "file_name", "line_no", "effective_start_date", "load_timestamp", *_VISIT.split(", ")]
    return BATCH_CTES + f"""
, rows_of_visits AS (
  SELECT {_VISIT}, 1 AS fresh, arrived_at, file_name, line_no,
    CAST(NULL AS DATE) AS effective_start_date, CAST(NULL AS TIMESTAMP) AS load_timestamp FROM {batch}
  UNION ALL
  SELECT {_VISIT}, 0, NULL, NULL, NULL, effective_start_date, load_timestamp FROM dim_visits
),
visits AS (
  SELECT {_VISIT} FROM rows_of_visits WHERE {where}
  QUALIFY row_number() OVER (PARTITION BY {by} ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in order)}) = 1
)
"""


_DATED_VISITS = _one_per_visit("valid_f", "patient_id, visit_date", "patient_id IS NOT NULL AND visit_date IS NOT NULL")

HISTORY_BY_VISIT_DATE_SQL = _DATED_VISITS + f"""
, marked AS (
  SELECT *, row_number() OVER w = 1 OR treatment_cost IS DISTINCT FROM lag(treatment_cost) OVER w AS opens
  FROM visits WINDOW w AS (PARTITION BY patient_id ORDER BY visit_date)
),
versions AS (
  SELECT *, lead(visit_date) OVER (PARTITION BY patient_id ORDER BY visit_date) AS next_start FROM marked WHERE opens
)
SELECT {_VISIT}, visit_date AS effective_start_date, next_start AS effective_end_date,
  CASE WHEN next_start IS NULL THEN 'Y' ELSE 'N' END AS is_current FROM versions
"""

READMISSIONS_SQL = _DATED_VISITS + """
, registered AS (SELECT * FROM visits WHERE patient_id <> 9999999999),
discharged AS (
  SELECT trim(hospital_name, ' ') AS hospital_name, EXISTS (
    SELECT 1 FROM registered a WHERE a.patient_id = d.patient_id AND a.order_status = 'admitted'
      AND a.visit_date - d.visit_date BETWEEN 1 AND 30) AS again
  FROM registered d WHERE order_status = 'discharged'
)
SELECT hospital_name, count(*) AS discharges, count(*) FILTER (again) AS readmitted,
  CAST(count(*) FILTER (again) AS DOUBLE) / count(*) AS readmission_rate
FROM discharged GROUP BY hospital_name
"""

LOAD_EVERY_VISIT_SQL = _one_per_visit(
    "cleansed_f",
    "patient_id, visit_date, CASE WHEN patient_id = 9999999999 THEN lower(trim(patient_name, ' ')) END",
    "patient_id IS NOT NULL",
) + f"SELECT {_VISIT} FROM visits"

UNUSUAL_BILLS_SQL = BATCH_CTES + """
, costs AS (
  SELECT lower(trim(disease, ' ')) AS d, treatment_cost AS c,
    row_number() OVER (PARTITION BY lower(trim(disease, ' ')) ORDER BY treatment_cost) AS i,
    count(*) OVER (PARTITION BY lower(trim(disease, ' '))) AS n
  FROM cur WHERE treatment_cost > 0
),
usual AS (
  SELECT d, CAST(sum(c) AS DECIMAL(30,3)) * CASE count(*) WHEN 1 THEN 1.0 ELSE 0.5 END AS usual_cost
  FROM costs WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY d
)
SELECT file_name, line_no, patient_id, disease, treatment_cost, CAST(usual_cost AS DECIMAL(19,3)) AS usual_cost
FROM cleansed_f JOIN usual ON d IS NOT DISTINCT FROM lower(trim(disease, ' '))
WHERE treatment_cost > 50 * usual_cost OR treatment_cost * 50 < usual_cost
"""

REVENUE_AS_REPORTED_SQL = """
WITH dates AS (
  SELECT i, last_day(make_date(2023, i, 1)) AS as_of FROM (SELECT CAST(range AS INTEGER) AS i FROM range(1, 13))
),
stated AS (
  SELECT i, as_of, strftime(visit_date, '%Y-%m') AS month, sum(treatment_cost) AS revenue
  FROM dim_visits JOIN dates ON effective_start_date <= as_of AND (effective_end_date IS NULL OR effective_end_date > as_of)
  GROUP BY ALL
),
shown AS (SELECT i, month FROM stated UNION SELECT i + 1, month FROM stated WHERE i < 12)
SELECT d.as_of, s.month, CAST(n.revenue AS DECIMAL(28,2)) AS monthly_revenue,
  CAST(coalesce(n.revenue, 0) - coalesce(b.revenue, 0) AS DECIMAL(28,2)) AS change
FROM shown s JOIN dates d ON d.i = s.i
LEFT JOIN stated n ON n.i = s.i AND n.month IS NOT DISTINCT FROM s.month
LEFT JOIN stated b ON b.i = s.i - 1 AND b.month IS NOT DISTINCT FROM s.month
"""

REPAIR_DIMENSION_SQL = f"""
WITH versions AS (
  SELECT DISTINCT {_VISIT}, load_timestamp, source_file, effective_start_date FROM dim_visits WHERE patient_id IS NOT NULL
),
placed AS (
  SELECT *, lead(effective_start_date) OVER (PARTITION BY patient_id ORDER BY effective_start_date, load_timestamp,
    {", ".join(f"{c} NULLS FIRST" for c in [*_VISIT.split(", "), "source_file"])}) AS next_start
  FROM versions
)
SELECT {_VISIT}, load_timestamp, source_file, effective_start_date, next_start AS effective_end_date,
  CASE WHEN next_start IS NULL THEN 'Y' ELSE 'N' END AS is_current FROM placed
"""

RECOVER_QUARANTINED_ROWS_SQL = BATCH_CTES + f"""
, repaired AS (
  SELECT t.file_name, t.line_no, t.patient_id, coalesce(t.patient_name, 'UNKNOWN') AS patient_name, t.doctor_name, t.disease,
    t.hospital_name, t.city,
    coalesce(t.visit_date, CASE WHEN regexp_full_match(f7, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND NOT ends_with(f7, '/0000')
      THEN CAST(try_strptime(f7, '%d/%m/%Y') AS DATE) END) AS visit_date,
    coalesce(t.treatment_cost, CASE WHEN regexp_full_match(trim(f8, ' '), '-?[0-9]{{1,3}}(,[0-9]{{3}})+(\\.[0-9]{{1,2}})?')
      THEN TRY_CAST(replace(trim(f8, ' '), ',', '') AS DECIMAL(18,2)) END) AS treatment_cost,
    CASE WHEN lower(trim(t.order_status, ' ')) IN ({_STATUSES}) THEN lower(trim(t.order_status, ' ')) ELSE t.order_status END AS order_status,
    f1, f7, f8
  FROM typed t WHERE NOT EXISTS (SELECT 1 FROM valid_f v WHERE v.file_name = t.file_name AND v.line_no = t.line_no)
),
judged AS (
  SELECT *, list_filter([
    CASE WHEN patient_id IS NULL THEN 'PATIENT_ID_NULL_TEST' END,
    CASE WHEN treatment_cost IS NULL OR treatment_cost < 0 THEN 'TREATMENT_COST_POSITIVE_TEST' END,
    CASE WHEN order_status IS NULL OR order_status NOT IN ({_STATUSES}) THEN 'ORDER_STATUS_VALIDATION' END,
    CASE WHEN (f1 IS NOT NULL AND patient_id IS NULL) OR (f7 IS NOT NULL AND visit_date IS NULL)
      OR (f8 IS NOT NULL AND treatment_cost IS NULL) THEN 'FIELD_TYPE_TEST' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM repaired
)
SELECT file_name, line_no, {_VISIT}, failed_rules, len(failed_rules) = 0 AS recovered FROM judged
"""

_NAMES = f"list_transform(regexp_extract_all(',' || {{line}}, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), lambda x: {_unquote('x')})"
_IN_ORDER = ", ".join(f"'{c}'" for c in _VISIT.split(", "))


def _swapped(sql: str, *changes: tuple[str, str]) -> str:
    for old, new in changes:
        if old not in sql:
            raise ValueError(f"not in the statement: {old}")
        sql = sql.replace(old, new)
    return sql


# The shared chain with files of any column order and suffix case, and files that arrived again.
LOAD_OVERLOOKED_FILES_SQL = _swapped(
    BATCH_CTES,
    ("ends_with(file_name, '.csv')", "ends_with(lower(file_name), '.csv')"),
    ("p.file_name = l.file_name)", "p.file_name = l.file_name AND p.processed_at >= l.arrived_at)"),
    (f"h.line = '{EXPECTED_HEADER}'", f"list_sort({_NAMES.format(line='h.line')}) = list_sort([{_IN_ORDER}])"),
    ("v.line, a.file_path, a.arrived_at,", f"v.line, a.file_path, a.arrived_at, {_NAMES.format(line='a.header')} AS names,"),
    ("    {0}\n  FROM tokens WHERE len(raw) = 9".format(_FIELDS), "    {0}\n  FROM (SELECT * REPLACE (list_transform([{1}], lambda c: raw[list_position(names, c)]) AS raw) FROM tokens WHERE len(raw) = 9)".format(_FIELDS, _IN_ORDER)),
) + _merge("cleansed_source", _DISTINCT_T1, _DISTINCT_T2)

TRACE_LINES_SQL = BATCH_CTES + f"""
, merged AS (
  SELECT s.file_name, s.line_no, max(CASE WHEN t.patient_id IS NULL THEN 0 WHEN {_DISTINCT_T2} THEN 3 WHEN {_DISTINCT_T1} THEN 2 ELSE 1 END) AS done
  FROM cleansed_source s LEFT JOIN cur t ON t.patient_id = s.patient_id GROUP BY ALL
)
SELECT file_name, line_no, CASE
  WHEN n.file_name IS NULL THEN 'skipped_file'
  WHEN n.status = 'rejected' THEN 'held_back'
  WHEN line_no = 1 THEN 'header'
  WHEN length(l.line) = 0 THEN 'empty'
  WHEN (file_name, line_no) IN (SELECT (file_name, line_no) FROM malformed) THEN 'malformed'
  WHEN (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM valid_f) THEN 'invalid'
  WHEN (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM dedup_f) THEN 'repeated'
  WHEN (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM cleansed_f) THEN 'no_cost'
  WHEN m.done IS NULL THEN 'superseded'
  ELSE ['inserted', 'unchanged', 'overwritten', 'versioned'][m.done + 1] END AS outcome
FROM visit_lines l LEFT JOIN file_status n USING (file_name) LEFT JOIN merged m USING (file_name, line_no)
"""

EXPORT_RUN_OUTPUTS_SQL = f"""
WITH dim AS ({VISITS_ETL_RUN_SQL}),
open_rows AS (SELECT * FROM dim WHERE is_current = 'Y'),
audit AS ({AUDIT_RECORD_SQL}),
outputs AS (
  SELECT 'doctor_revenue' AS output, doctor_name AS item, sum(treatment_cost) AS value FROM open_rows GROUP BY doctor_name
  UNION ALL SELECT 'disease_revenue', disease, sum(treatment_cost) FROM open_rows GROUP BY disease
  UNION ALL SELECT 'monthly_revenue', strftime(visit_date, '%Y-%m'), sum(treatment_cost) FROM open_rows GROUP BY ALL
  UNION ALL SELECT 'doctor_visits', doctor_name, count(*) FROM open_rows GROUP BY doctor_name
  UNION ALL SELECT 'dq_results', TEST_NAME, FAILED_COUNT FROM ({DQ_VALIDATE_BATCH_SQL})
  UNION ALL SELECT 'audit', 'rows_read', rows_read FROM audit
  UNION ALL SELECT 'audit', 'rows_valid', rows_valid FROM audit
  UNION ALL SELECT 'audit', 'rows_inserted', rows_inserted FROM audit
  UNION ALL SELECT 'audit', 'rows_updated', rows_updated FROM audit
  UNION ALL SELECT 'dimension', 'rows', count(*) FROM dim
  UNION ALL SELECT 'running_revenue', 'rows', count(*) FROM open_rows
)
SELECT output, item, CAST(value AS DECIMAL(28,2)) AS value FROM outputs
"""
