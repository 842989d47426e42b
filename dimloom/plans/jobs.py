"""Jobs over a folder of input tables, one function per result.

Each function takes a SparkSession and the folder holding the input tables
(``landing_files``, ``visit_lines``, ``processed_files``, ``dim_visits``,
``audit_log`` as Parquet) and returns a lazy DataFrame, using the example
settings of :class:`~dimloom.plans.settings.LoadSettings` unless given others.
Jobs that must write (snapshots, exports, the full load) live in
:mod:`dimloom.plans.load` and :mod:`dimloom.plans.store`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.dates import utc_day
from dimloom.operators import audit, cleanse, dimension, integrity, quality, reports
from dimloom.operators.dimension import MergeSpec
from dimloom.plans.batch import VisitLoad, arrival_order
from dimloom.plans.settings import TABLES_LOAD, LoadSettings
from dimloom.session import scratch_path, tune
from dimloom.schema import BATCH_COLUMNS, DIMENSION_COLUMNS, LINEAGE_COLUMNS, VISIT_COLUMNS
from dimloom.sources.tables import read_table


def visit_load(
    spark: SparkSession, tables_dir: str, settings: LoadSettings = TABLES_LOAD, with_target: bool = True
) -> VisitLoad:
    """A :class:`VisitLoad` over the tables of ``tables_dir``."""
    tune(spark)
    return VisitLoad(
        read_table(spark, tables_dir, "landing_files"),
        read_table(spark, tables_dir, "visit_lines"),
        read_table(spark, tables_dir, "processed_files"),
        read_table(spark, tables_dir, "dim_visits") if with_target else None,
        settings,
    )


def saved_load(spark: SparkSession, tables_dir: str, with_target: bool = True) -> VisitLoad:
    """:func:`visit_load` over a saved copy of the new files' lines.

    For jobs that count the batch in several ways: each line is read, split and
    typed once, when the copy is written under the session's shared folder.
    """
    load = visit_load(spark, tables_dir, with_target=with_target)
    return load.saved(scratch_path(spark, "staged-lines"), scratch_path(spark, "file-status"))


def _dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dim_visits")


# -- pickup and parsing -----------------------------------------------------
def list_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files the next load must read: '.csv' names not in the ledger."""
    return visit_load(spark, tables_dir, with_target=False).new_files


def rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New files held back whole because line 1 is not the expected header."""
    return visit_load(spark, tables_dir, with_target=False).rejected_files


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of accepted new files that do not split into nine fields."""
    return visit_load(spark, tables_dir, with_target=False).malformed_lines


def parse_visit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed batch: one row per well-formed data line, failed conversions listed."""
    return visit_load(spark, tables_dir, with_target=False).parsed


def batch_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed batch with load time and source file on every row."""
    return visit_load(spark, tables_dir, with_target=False).lineage


def per_file_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per new file: status and line counts that reconcile to the batch."""
    return saved_load(spark, tables_dir, with_target=False).file_summary


# -- quality ------------------------------------------------------------------
def valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch rows passing every row rule; only these are merged."""
    return visit_load(spark, tables_dir, with_target=False).valid


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch rows failing a row rule, each with the rules it failed."""
    return visit_load(spark, tables_dir, with_target=False).quarantine


def invalid_rows_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch minus valid rows as sets: identical bad rows collapse to one."""
    return visit_load(spark, tables_dir, with_target=False).invalid_distinct


def _check(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    load = visit_load(spark, tables_dir, with_target=False)
    wanted = [c for c in quality.visit_checks(load.settings.statuses) if c.test_name == name]
    return quality.check_results(load.parsed, wanted)


def dq_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of patient ids on two or more batch rows."""
    return _check(spark, tables_dir, "PATIENT_ID_UNIQUE_TEST")


def dq_null_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of batch rows without a patient name."""
    return _check(spark, tables_dir, "PATIENT_NAME_NULL_TEST")


def dq_status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of batch rows with a status outside the accepted values."""
    return _check(spark, tables_dir, "ORDER_STATUS_VALIDATION")


def dq_negative_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of batch rows with a negative cost."""
    return _check(spark, tables_dir, "TREATMENT_COST_POSITIVE_TEST")


def dq_validate_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four check results of the batch."""
    return visit_load(spark, tables_dir, with_target=False).dq_results()


def dq_suite_count_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four checks with NULL status and cost counted as failures."""
    return visit_load(spark, tables_dir, with_target=False).dq_results(count_nulls=True)


# -- deduplication and cleansing ------------------------------------------------
def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid row per patient: latest file arrival, file name, then line."""
    return visit_load(spark, tables_dir, with_target=False).latest_valid_with_files.select(*BATCH_COLUMNS)


def remove_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with repeated visits dropped, first arrival kept."""
    load = visit_load(spark, tables_dir, with_target=False)
    return cleanse.remove_duplicates(load.valid_with_files, VISIT_COLUMNS, arrival_order()).select(*BATCH_COLUMNS)


def trim_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with outer spaces stripped from names and places."""
    load = visit_load(spark, tables_dir, with_target=False)
    return cleanse.trim_columns(load.valid, load.settings.cleanse.trim)


def lower_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with the disease lower-cased."""
    load = visit_load(spark, tables_dir, with_target=False)
    return cleanse.lower_columns(load.valid, load.settings.cleanse.lower)


def fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with a missing patient name set to UNKNOWN."""
    load = visit_load(spark, tables_dir, with_target=False)
    return cleanse.fill_nulls(load.valid, load.settings.cleanse.fill)


def threshold_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with a strictly positive cost."""
    load = visit_load(spark, tables_dir, with_target=False)
    column, value = load.settings.cleanse.threshold
    return cleanse.threshold_filter(load.valid, column, value, load.settings.cleanse.threshold_strict)


def revenue_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with a HIGH, MEDIUM or LOW cost label."""
    load = visit_load(spark, tables_dir, with_target=False)
    return cleanse.revenue_labels(load.valid, *load.settings.cleanse.labels)


def cleanse_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows after every configured cleansing step, in order."""
    return visit_load(spark, tables_dir, with_target=False).cleansed


# -- dimension views -------------------------------------------------------------
def current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open versions of the dimension."""
    return dimension.current_rows(_dim(spark, tables_dir))


def dimension_as_of(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2023, 6, 1)) -> DataFrame:
    """The versions valid on ``day``."""
    return dimension.as_of_view(_dim(spark, tables_dir), day)


def dimension_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose version history breaks the dimension's rules."""
    return integrity.integrity_problems(_dim(spark, tables_dir))


# -- change detection ----------------------------------------------------------
def _matched(load: VisitLoad) -> DataFrame:
    pairs = load.pairs()
    return pairs.where(F.col("_s").isNotNull() & F.col("_t").isNotNull() & F.col("_tc"))


def change_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source row and current row of its key: did a type 1 / type 2 column change."""
    m = _matched(visit_load(spark, tables_dir))
    return m.select(
        "patient_id",
        F.col("_s.file_name").alias("file_name"),
        F.col("_s.line_no").alias("line_no"),
        F.col("_t.effective_start_date").alias("target_start_date"),
        F.col("_t.treatment_cost").alias("target_cost"),
        F.col("_v1").alias("type1_changed"),
        F.col("_v2").alias("type2_changed"),
    )


def changed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows that change a current row, with the action each causes."""
    m = _matched(visit_load(spark, tables_dir)).where(F.col("_v1"))
    action = F.when(F.col("_v2"), F.lit("version")).otherwise(F.lit("overwrite"))
    return m.select(*[F.col(f"_s.{c}").alias(c) for c in BATCH_COLUMNS], action.alias("action"))


def changed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patient ids whose current row the batch changes."""
    return changed_rows(spark, tables_dir).select("patient_id").distinct()


def new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows of patients without a current version."""
    pairs = visit_load(spark, tables_dir).pairs()
    return pairs.where(F.col("_t").isNull()).select(*[F.col(f"_s.{c}").alias(c) for c in BATCH_COLUMNS])


def _tagged(spark: SparkSession, tables_dir: str, *tags: str) -> DataFrame:
    tagged = visit_load(spark, tables_dir).merged_tagged()
    return tagged.where(F.col("_tag").isin(list(tags))).select(*DIMENSION_COLUMNS)


def retained_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension rows the merge outputs unchanged."""
    return _tagged(spark, tables_dir, dimension.TAG_BYPASS, dimension.TAG_KEEP)


def expire_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows closed because their type 2 column changed."""
    return _tagged(spark, tables_dir, dimension.TAG_CLOSED)


def open_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New current versions: inserted keys and new versions of changed keys."""
    return _tagged(spark, tables_dir, dimension.TAG_INSERTED, dimension.TAG_OPENED)


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, updated, overwritten and superseded counts of the merge."""
    load = saved_load(spark, tables_dir)
    return merge_counts_of(load.merged_tagged(), load.valid, load.latest_valid_with_files)


def _metric(df: DataFrame, name: str, value: F.Column | None = None) -> DataFrame:
    v = F.lit(None).cast("string") if value is None else value.cast("string")
    return df.select(F.lit(name).alias("_m"), v.alias("_v"))


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_counts_of(tagged: DataFrame, rows: DataFrame, source: DataFrame) -> DataFrame:
    """One row of merge counts from a tagged merge, the rows before
    deduplication and the merge source (for ``rows_superseded``).

    The inputs are stacked as (metric, value) rows and read by one aggregate.
    """
    tag = F.col("_tag")
    stacked = _stack(
        [
            _metric(tagged.where(tag.isin(dimension.TAG_INSERTED, dimension.TAG_CLOSED, dimension.TAG_OVERWRITTEN)), "merge", tag),
            _metric(rows, "rows"),
            _metric(source, "source"),
        ]
    )
    m, v = F.col("_m"), F.col("_v")
    return stacked.agg(
        F.count_if((m == "merge") & (v == dimension.TAG_INSERTED)).cast("bigint").alias("rows_inserted"),
        F.count_if((m == "merge") & (v == dimension.TAG_CLOSED)).cast("bigint").alias("rows_updated"),
        F.count_if((m == "merge") & (v == dimension.TAG_OVERWRITTEN)).cast("bigint").alias("rows_overwritten"),
        (F.count_if(m == "rows") - F.count_if(m == "source")).cast("bigint").alias("rows_superseded"),
    )


def union_evolving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension and the lineage batch stacked by column name."""
    load = visit_load(spark, tables_dir)
    out = dimension.union_evolving(load._target(), load.lineage)
    return out.select(*DIMENSION_COLUMNS, "file_name", "line_no", "bad_fields")


# -- merges ------------------------------------------------------------------------
def scd_hybrid_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 1 overwrite and type 2 versioning in one merge, all history kept."""
    return visit_load(spark, tables_dir).merged_tagged().drop("_tag")


def scd1_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 1 upsert of the batch into the current rows (no validity columns)."""
    load = visit_load(spark, tables_dir)
    target = dimension.current_rows(load._target()).drop(*load.settings.merge.validity)
    spec = load.settings.merge
    return dimension.upsert(load.merge_source(False), target, spec.keys, spec.type1, spec.null_safe).select(
        *VISIT_COLUMNS, *LINEAGE_COLUMNS
    )


def scd2_versioning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 versioning on the cost, all history kept."""
    load = visit_load(spark, tables_dir)
    spec = replace(load.settings.merge, type1=())
    return load.merged_tagged(spec=spec).drop("_tag")


def scd2_lossy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 versioning with NULL changes ignored and older history of changed keys dropped."""
    load = visit_load(spark, tables_dir)
    spec = replace(load.settings.merge, type1=(), null_safe=False, keep_history=False)
    return load.merged_tagged(spec=spec).drop("_tag")


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load: every deduplicated valid row opened in an empty dimension."""
    from dimloom.sources.dimension import empty_dimension

    load = visit_load(spark, tables_dir, with_target=False)
    load.target = empty_dimension(spark)
    return load.merged_tagged().drop("_tag")


# -- reports -----------------------------------------------------------------------
def _report_input(spark: SparkSession, tables_dir: str, scope: str = "current") -> DataFrame:
    dim = _dim(spark, tables_dir)
    return dimension.current_rows(dim) if scope == "current" else dim


def doctor_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per doctor over open versions, largest first."""
    return reports.total_by(_report_input(spark, tables_dir), "doctor_name", "treatment_cost", "doctor_revenue")


def disease_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per disease over open versions, largest first."""
    return reports.total_by(_report_input(spark, tables_dir), "disease", "treatment_cost", "disease_revenue")


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per visit month over open versions, oldest first."""
    return reports.total_by_month(_report_input(spark, tables_dir), "visit_date", "treatment_cost", "monthly_revenue")


def doctor_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open versions per doctor, most first."""
    return reports.count_by(_report_input(spark, tables_dir), "doctor_name", "total_visits")


def running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open versions with the cumulative revenue up to their visit date."""
    return reports.running_total(_report_input(spark, tables_dir), "visit_date", "treatment_cost", "running_revenue")


def report_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four grouped reports over open versions, with published positions."""
    return reports.grouped_report_positions(_report_input(spark, tables_dir))


def reports_all_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four grouped reports over every version, with published positions."""
    return reports.grouped_report_positions(_report_input(spark, tables_dir, "all"))


# -- audit ---------------------------------------------------------------------------
def audit_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's audit row from batch, DQ and merge counts."""
    return audit_row_of(saved_load(spark, tables_dir))


def audit_row_of(load: VisitLoad, status: str = "SUCCESS") -> DataFrame:
    """One-row audit record of ``load``; merge counts are those of the
    cleansed source, as the daily load merges it.

    The batch is cleansed once, into a saved copy with what the merge compares."""
    s = load.settings
    spark = load.visit_lines.sparkSession
    path = scratch_path(spark, "cleansed")
    load.cleansed_with_files.select(*VISIT_COLUMNS, "arrived_at", "file_name", "line_no").write.parquet(path)
    cleansed = spark.read.parquet(path)
    source = load.latest(cleansed).select(*VISIT_COLUMNS)
    compared = dict.fromkeys((*s.merge.keys, *s.merge.type1, *s.merge.type2, *s.merge.validity))
    tagged = dimension.merge_tagged(source, load.target.select(*compared), s.as_of, s.merge)
    tag = F.col("_tag")
    stacked = _stack(
        [
            _metric(load.parsed, "read"),
            _metric(load.valid, "valid"),
            _metric(load.malformed_lines, "malformed"),
            _metric(cleansed, "cleansed"),
            _metric(cleansed.select(*s.merge.keys).distinct(), "source"),
            _metric(tagged.where(tag.isin(dimension.TAG_INSERTED, dimension.TAG_CLOSED, dimension.TAG_OVERWRITTEN)), "merge", tag),
            _metric(load.dq_results(), "dq", F.col("STATUS")),
        ]
    )
    m, v = F.col("_m"), F.col("_v")
    counts = stacked.agg(
        F.count_if(m == "read").alias("rows_read"),
        F.count_if(m == "valid").alias("rows_valid"),
        F.count_if((m == "merge") & (v == dimension.TAG_INSERTED)).alias("rows_inserted"),
        F.count_if((m == "merge") & (v == dimension.TAG_CLOSED)).alias("rows_updated"),
        F.when(F.count_if((m == "dq") & (v == "FAIL")) > 0, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("dq_status"),
        F.count_if(m == "malformed").alias("rows_malformed"),
        (F.count_if(m == "cleansed") - F.count_if(m == "source")).alias("rows_superseded"),
        F.count_if((m == "merge") & (v == dimension.TAG_OVERWRITTEN)).alias("rows_overwritten"),
    )
    return audit.audit_from_counts(counts, s.run_id, s.run_ts, s.pipeline_name, status)


def append_audit_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit log after appending this run's row once."""
    log = read_table(spark, tables_dir, "audit_log")
    return audit.append_once(log, audit_record(spark, tables_dir))


def audit_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit log with one row per run id (the latest)."""
    return audit.latest_per_run(read_table(spark, tables_dir, "audit_log"))


# -- follow-up reports on a batch --------------------------------------------------
def quarantine_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per file and failed rule, for the data owners' follow-up.

    One row per (file_name, rule) with the number of quarantined rows of that
    file failing that rule; a row failing two rules counts under both.
    """
    q = visit_load(spark, tables_dir, with_target=False).quarantine
    return (
        q.select("file_name", F.explode("failed_rules").alias("rule"))
        .groupBy("file_name", "rule")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def late_visit_rows(spark: SparkSession, tables_dir: str, days: int = 180) -> DataFrame:
    """Valid rows whose visit happened at least ``days`` days before their file
    arrived (late-arriving visits), counted per file with the oldest visit.

    One row per accepted new file with at least one late row: file_name,
    arrived_at, late_rows, oldest_visit.
    """
    load = visit_load(spark, tables_dir, with_target=False)
    rows = load.valid_with_files
    arrival_day = utc_day(F.col("arrived_at"))
    late = rows.where(F.datediff(arrival_day, F.col("visit_date")) >= days)
    return late.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"), F.min("visit_date").alias("oldest_visit")
    )
