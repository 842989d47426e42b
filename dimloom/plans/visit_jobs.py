"""Jobs that answer questions the daily load leaves open, over a folder of input tables.

They look at all visits instead of each patient's latest, at lines and files
that the load passes over, and at a dimension that needs repair.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.operators import cleanse, dimension, timeline
from dimloom.plans.batch import VisitLoad, arrival_order
from dimloom.plans.jobs import saved_load, visit_load
from dimloom.plans.load import recover_quarantine, repair_history, report_frames, run_load, store_of
from dimloom.plans.load_jobs import tables_config
from dimloom.schema import VISIT_COLUMNS
from dimloom.sources import landing
from dimloom.sources.tables import read_table

WALK_IN = 9_999_999_999  # the id of all patients who did not register
MONTH_ENDS = [dt.date(2023 + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in range(1, 13)]


def _dated_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per patient and visit date, from the valid batch rows and the dimension."""
    load = visit_load(spark, tables_dir)
    visits = timeline.one_row_per_visit(load.valid_with_files, load.target)
    return visits.where("patient_id is not null and visit_date is not null")


def history_by_visit_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost history of each patient by visit date, late visits in their place in the past."""
    return timeline.history_by_event(_dated_visits(spark, tables_dir))


def readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discharges per hospital, and how many were followed by an admission within 30 days."""
    return timeline.readmission_rates(_dated_visits(spark, tables_dir).where(F.col("patient_id") != WALK_IN))


def unusual_bills(spark: SparkSession, tables_dir: str, factor: int = 50) -> DataFrame:
    """New bills more than ``factor`` times above or below the median of their disease."""
    load = visit_load(spark, tables_dir)
    disease = F.lower(F.trim("disease"))
    known = dimension.current_rows(load.target).where("treatment_cost > 0").withColumn("_disease", disease)
    rows = load.cleansed.withColumn("_disease", disease)
    found = timeline.unusual_values(rows, timeline.exact_medians(known, "_disease", "treatment_cost"), "_disease", "treatment_cost", factor)
    return found.select("file_name", "line_no", "patient_id", "disease", "treatment_cost", "usual_cost")


def revenue_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue as each month-end report of 2023 stated it, with its changes."""
    return timeline.revenue_at_dates(read_table(spark, tables_dir, "dim_visits"), MONTH_ENDS)


def every_visit(batch: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per visit; visits of unregistered patients differ by name as well."""
    who = F.when(F.col("patient_id") == WALK_IN, F.lower(F.trim("patient_name")))
    return timeline.one_row_per_visit(batch, dim, ("patient_id", "visit_date", "_who"), _who=who).where("patient_id is not null")


def load_every_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily load, then all visits it and earlier loads brought, with reports over all of them.

    Visits and reports are published in folders of their own."""
    cfg = tables_config(spark, tables_dir)
    store = store_of(spark, cfg)
    before = store.current_dimension()
    run = run_load(spark, cfg)
    every_visit(spark.read.parquet(store.part(run.run_id, "cleansed")), before).write.mode("overwrite").parquet(store.output_dir("visits"))
    visits = spark.read.parquet(store.output_dir("visits"))
    for name, report in report_frames(visits, "all").items():
        report.write.mode("overwrite").parquet(store.output_dir(f"visit_reports/{name}"))
    return visits


def load_overlooked_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily load with the files it passes over though they hold visits."""
    cfg = tables_config(spark, tables_dir)
    cfg = replace(cfg, settings=replace(cfg.settings, any_column_order=True))
    run_load(spark, cfg)
    return store_of(spark, cfg).current_dimension()


def repair_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension with one current version per patient and ranges without gaps or overlaps."""
    cfg = tables_config(spark, tables_dir)
    repair_history(spark, cfg, "repair-1")
    return store_of(spark, cfg).current_dimension()


def recover_quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a load quarantined, with values put right that were only written differently."""
    cfg = tables_config(spark, tables_dir)
    run = run_load(spark, cfg)
    return recover_quarantine(spark, cfg, run.run_id).select("file_name", "line_no", *VISIT_COLUMNS, "failed_rules", "recovered")


# What a merge did with a source row, the strongest first where a patient has several current rows.
_MERGED = {"insert": "inserted", "version": "versioned", "overwrite": "overwritten", "keep": "unchanged"}


def trace_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing line with its outcome: where the load dropped it, or what the merge did with it."""
    return line_outcomes(saved_load(spark, tables_dir))


def line_outcomes(load: VisitLoad) -> DataFrame:
    """``file_name``, ``line_no`` and ``outcome`` of every line.

    Each step of the load adds the lines that reached it; a line's outcome is
    that of the last step it reached.
    """
    columns = list(load.valid_with_files.columns)
    kept = cleanse.remove_duplicates(load.valid_by_key, VISIT_COLUMNS, arrival_order()).select(*columns)
    pairs, _ = dimension.merge_pairs(load.merge_source(True), load.target, load.settings.merge)
    action = F.col("_action")
    rank = F.coalesce(*[F.when(action == a, F.lit(10 - i)) for i, a in enumerate(_MERGED)])
    merged = pairs.where(F.col("_s").isNotNull()).select(
        "_s.file_name", "_s.line_no", rank.alias("step"), F.coalesce(*[F.when(action == a, F.lit(o)) for a, o in _MERGED.items()]).alias("outcome")
    )
    reached = merged
    for step, (rows, outcome) in enumerate(
        ((load.malformed_lines, "malformed"), (load.valid_with_files, "repeated"), (kept, "no_cost"), (load.cleansed_with_files, "superseded"))
    ):
        reached = reached.unionByName(rows.select("file_name", "line_no", F.lit(step).alias("step"), F.lit(outcome).alias("outcome")))
    last = reached.groupBy("file_name", "line_no").agg(F.max_by("outcome", "step").alias("outcome"))
    lines = load.visit_lines.select("file_name", "line_no", (F.length("line") == 0).alias("empty"))
    lines = lines.join(load.files_status.select("file_name", "status"), "file_name", "left").join(last, ["file_name", "line_no"], "left")
    outcome = (
        F.when(F.col("status").isNull(), "skipped_file")
        .when(F.col("status") == landing.REJECTED, "held_back")
        .when(F.col("line_no") == 1, "header")
        .when(F.col("empty"), "empty")
        .otherwise(F.coalesce("outcome", F.lit("invalid")))
    )
    return lines.select("file_name", "line_no", outcome.alias("outcome"))
