"""Jobs that run the load and return what it wrote, read back.

Each takes a SparkSession and the folder of input tables; the load's state
folder is a new folder under the session's shared ``spark.checkpoint.dir``
(see :func:`dimloom.session.scratch_path`), so every call is a fresh run that
never writes next to its inputs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.plans.batch import VisitLoad
from dimloom.plans.config import PipelineConfig, example, load_config
from dimloom.plans.jobs import scd_hybrid_merge
from dimloom.plans.load import export_csv, read_csv_export, read_outputs, replay_history, run_load, store_of
from dimloom.schema import BATCH_COLUMNS, DIMENSION_SCHEMA, LINEAGE_COLUMNS, TOTAL_TYPE
from dimloom.session import scratch_path, tune
from dimloom.sources import landing
from dimloom.sources.directory import file_name
from dimloom.sources.dimension import read_dimension_or_empty
from dimloom.sources.tables import read_table, table_path

LOAD_DAY = dt.date(2024, 7, 1)


def tables_config(spark: SparkSession, tables_dir: str, state_dir: str | None = None, more: Sequence[str] = (), **overrides) -> PipelineConfig:
    """The example configuration over the tables of ``tables_dir``, for the load of 1 July 2024.

    ``more`` names further configuration files of the library, read after it."""
    sections = {"sources": {"tables_dir": tables_dir, "suffix": ".csv"}, "state_dir": state_dir or scratch_path(spark, "visits-load")}
    cfg = load_config(*map(example, ("visits.yaml", *more)), sections=sections)
    return replace(cfg, **{"settings": cfg.settings.for_day(LOAD_DAY), **overrides})


def load_target_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The existing dimension as the merge target (empty with the full schema if absent)."""
    return read_dimension_or_empty(spark, table_path(tables_dir, "dim_visits"))


def visits_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily load end to end; returns the committed dimension snapshot."""
    cfg = tables_config(spark, tables_dir)
    run_load(spark, cfg)
    return store_of(spark, cfg).current_dimension()


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily load stopped after writing its snapshot, then run again with
    the same run id; returns the committed snapshot."""
    cfg = tables_config(spark, tables_dir)
    run_load(spark, cfg, until="snapshot")
    run_load(spark, cfg)
    return store_of(spark, cfg).current_dimension()


def write_dimension_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hybrid merge written as a new snapshot folder and read back."""
    path = scratch_path(spark, "dimension-snapshot")
    scd_hybrid_merge(spark, tables_dir).write.mode("errorifexists").parquet(path)
    return spark.read.schema(DIMENSION_SCHEMA).parquet(path)


def export_dimension_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hybrid merge exported as CSV with a header and read back with its types."""
    path = scratch_path(spark, "dimension-csv")
    export_csv(scd_hybrid_merge(spark, tables_dir), path)
    return read_csv_export(spark, path)


def write_dq_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published DQ results after a load."""
    cfg = tables_config(spark, tables_dir)
    run_load(spark, cfg)
    return spark.read.parquet(store_of(spark, cfg).dq_results_dir)


def mark_files_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed-file ledger after a committed load."""
    cfg = tables_config(spark, tables_dir)
    run_load(spark, cfg)
    return store_of(spark, cfg).ledger()


def ingest_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged batch of a load (typed rows with lineage), read back."""
    cfg = tables_config(spark, tables_dir)
    run_load(spark, cfg, until="stage")
    store = store_of(spark, cfg)
    tune(spark)
    staged = spark.read.parquet(store.part(cfg.settings.run_id, "staged"))
    load = VisitLoad(
        read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "visit_lines"),
        read_table(spark, tables_dir, "processed_files"), None, cfg.settings, staged_all=staged,
    )
    return load.lineage.select(*BATCH_COLUMNS, *LINEAGE_COLUMNS)


def history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after replaying the new files as one load per arrival day
    (computed in one set-based pass)."""
    cfg = tables_config(spark, tables_dir)
    replay_history(spark, cfg)
    return store_of(spark, cfg).current_dimension()


# Column that names the rows of each grouped report, and its measure.
REPORT_COLUMNS = {
    "doctor_revenue": ("doctor_name", "doctor_revenue"),
    "disease_revenue": ("disease", "disease_revenue"),
    "monthly_revenue": ("month", "monthly_revenue"),
    "doctor_visits": ("doctor_name", "total_visits"),
}


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five reports as published by a load, read back from their folders.

    One row per report row: report, group_value and value.  In the running total,
    which has a row per visit, group_value is the visit date.
    """
    cfg = tables_config(spark, tables_dir)
    run_load(spark, cfg)
    store = store_of(spark, cfg)
    columns = {**REPORT_COLUMNS, "running_revenue": ("visit_date", "running_revenue")}
    parts = [
        spark.read.parquet(store.report_dir(name)).select(
            F.lit(name).alias("report"), F.col(group).cast("string").alias("group_value"), F.col(value).cast(TOTAL_TYPE).alias("value")
        )
        for name, (group, value) in columns.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def export_run_outputs(spark: SparkSession, tables_dir: str, *formats: str) -> DataFrame:
    """All eight outputs of a load, published in the configured format (CSV by default) and read back.

    One row per row of a grouped report or DQ result and per count of the audit
    row, and one with the number of rows of the dimension and of the running total:
    output, item, value.
    """
    cfg = tables_config(spark, tables_dir, more=formats or ("csv_outputs.yaml",))
    run = run_load(spark, cfg)
    outputs = read_outputs(store_of(spark, cfg), cfg.sink)

    def items(name: str, df: DataFrame, item: Column, value: Column) -> DataFrame:
        return df.select(F.lit(name).alias("output"), item.cast("string").alias("item"), value.cast(TOTAL_TYPE).alias("value"))

    parts = [items(name, outputs[name], F.col(group), F.col(value)) for name, (group, value) in REPORT_COLUMNS.items()]
    parts.append(items("dq_results", outputs["dq_results"], F.col("TEST_NAME"), F.col("FAILED_COUNT")))
    counts = [F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in ("rows_read", "rows_valid", "rows_inserted", "rows_updated")]
    audit = outputs["audit"].where(F.col("run_id") == run.run_id).select(F.inline(F.array(*counts)))
    parts.append(items("audit", audit, F.col("item"), F.col("value")))
    for name in ("dimension", "running_revenue"):
        parts.append(items(name, outputs[name].agg(F.count(F.lit(1)).alias("n")), F.lit("rows"), F.col("n")))
    return reduce(DataFrame.unionByName, parts)


def load_directory(spark: SparkSession, config: PipelineConfig) -> DataFrame:
    """Load a landing directory, archive the consumed files, and return their rows.

    ``config`` names the landing and archive directories.  One row per parsed line of the files that the newest load
    consumed, with ``archived_bytes``, the size of its file in the archive.
    """
    run_load(spark, config)
    store = store_of(spark, config)
    run_id = [m.run_id for m in store.markers() if m.files][-1]
    consumed = spark.read.parquet(store.part(run_id, "consumed")).select("file_name")
    rows = landing.parsed_rows(spark.read.parquet(store.part(run_id, "staged"))).join(consumed, "file_name", "left_semi")
    archived = spark.read.format("binaryFile").load(config.archive_dir)
    archived = archived.select(file_name().alias("file_name"), F.col("length").alias("archived_bytes"))
    return rows.join(archived, "file_name", "left").select(*BATCH_COLUMNS, "archived_bytes")
