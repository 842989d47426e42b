"""The daily visit load, end to end, safe to stop and retry.

Order of a run (each step writes only into the run's own folder unless noted):

1. ``stage``: every data line of the accepted new files, classified and typed,
   is saved once; line counts come from that copy.
2. ``quarantine``: rows failing a row rule, with the rules they fail, malformed
   lines, and one reconciliation row per new file (lines, parsed, malformed, valid,
   invalid, accepted or rejected).
3. ``dq``: the four check results.
4. ``snapshot``: the cleansed, deduplicated batch merged into the current
   dimension, written as a new snapshot.  The snapshot the merge read is never
   touched.  All counts are taken from written rows, so a task that runs twice
   counts once.
5. ``audit``: the run's audit row, unless the audit log already holds its run id.
6. ``ledger``: the consumed files with ``processed_at = run_ts``.
7. ``commit``: the marker that makes 4, 5 and 6 visible to later runs.

Only then are outputs published (DQ results, reports and, where a format is
configured, the dimension and the audit rows) and consumed files archived.  A run that stops in
between is completed by its retry or by the next run.

A run whose id is already committed adds nothing.  A retry after a stop goes on
from the stopped run's snapshot if that was complete and would come out the
same: equal settings, landing files and committed runs.  Otherwise it rewrites
the run folder from step 1.  Either way nothing is added twice, and no file is
recorded as processed before its rows are in a committed snapshot.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.dates import utc_day, utc_midnight
from dimloom.operators import dimension, quality, reports
from dimloom.operators import cleanse as cleanse_ops
from dimloom.operators import replay as replay_ops
from dimloom.operators.dedup import latest_per_group
from dimloom.operators.audit import audit_row
from dimloom.operators.integrity import repaired_versions
from dimloom.plans.batch import VisitLoad, arrival_order
from dimloom.plans.config import PipelineConfig
from dimloom.plans.outputs import OutputFormat
from dimloom.plans.settings import LoadSettings
from dimloom.plans.store import SnapshotStore
from dimloom.schema import (
    AUDIT_RECORD_SCHEMA,
    BATCH_COLUMNS,
    DIMENSION_COLUMNS,
    DIMENSION_SCHEMA,
    DQ_RESULT_SCHEMA,
    LANDING_FILES_SCHEMA,
    LINEAGE_COLUMNS,
    PROCESSED_FILES_SCHEMA,
    VISIT_COLUMNS,
    VISIT_LINES_SCHEMA,
)
from dimloom.session import tune
from dimloom.sources import landing
from dimloom.sources.dimension import empty_dimension
from dimloom.sources.directory import archive_files, read_landing_dir

STEPS = ("stage", "quarantine", "dq", "snapshot", "audit", "ledger", "commit")

@dataclass
class RunResult:
    """What a run did.  ``snapshot`` is the new current part; ``history`` the
    snapshot's history parts."""

    run_id: str
    snapshot: str | None
    audit: dict = field(default_factory=dict)
    committed: bool = False
    already_committed: bool = False
    history: list = field(default_factory=list)


def write_snapshot(
    spark: SparkSession, tagged: DataFrame, folder: str, spec: dimension.MergeSpec, extra: tuple[str, ...] = ()
) -> tuple[str, str | None]:
    """Write a tagged merge result as a current part and a history part.

    Rows closed by this merge, and keyed rows passed through that are not open
    versions, go to the history part; everything else to the current part.
    It is one write, partitioned by part, with the part sizes observed on the
    way.  Returns ``(current, history)`` paths; ``history`` is None when the
    merge closed nothing.  The current part always exists, possibly empty.
    """
    tag = F.col("_tag")
    closed_now = tag == dimension.TAG_CLOSED
    passed_closed = (tag == dimension.TAG_BYPASS) & ~dimension.is_current(spec) & F.col(spec.keys[0]).isNotNull()
    part = F.when(closed_now | passed_closed, F.lit("history")).otherwise(F.lit("current"))
    sizes = Observation("parts")
    rows = tagged.select(*DIMENSION_COLUMNS, *extra, part.alias("_part")).observe(
        sizes,
        F.count_if(F.col("_part") == "current").alias("current"),
        F.count_if(F.col("_part") == "history").alias("history"),
    )
    rows.write.mode("overwrite").partitionBy("_part").parquet(folder)
    current, history = f"{folder}/_part=current", f"{folder}/_part=history"
    if sizes.get["current"] == 0:
        spark.createDataFrame([], DIMENSION_SCHEMA).write.mode("overwrite").parquet(current)
    return current, history if sizes.get["history"] > 0 else None


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a dimension CSV export back with its declared types."""
    return OutputFormat("csv").read(spark, path, DIMENSION_SCHEMA)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header so that :func:`read_csv_export` gives it back."""
    OutputFormat("csv").write(df, path)


def report_frames(snapshot: DataFrame, scope: str = "current") -> dict[str, DataFrame]:
    """The five reports of a snapshot, by name."""
    rows = dimension.current_rows(snapshot) if scope == "current" else snapshot
    return {
        "doctor_revenue": reports.total_by(rows, "doctor_name", "treatment_cost", "doctor_revenue"),
        "disease_revenue": reports.total_by(rows, "disease", "treatment_cost", "disease_revenue"),
        "monthly_revenue": reports.total_by_month(rows, "visit_date", "treatment_cost", "monthly_revenue"),
        "doctor_visits": reports.count_by(rows, "doctor_name", "total_visits"),
        "running_revenue": reports.running_total(rows, "visit_date", "treatment_cost", "running_revenue"),
    }


def publish_reports(store: SnapshotStore, scope: str = "current", form: OutputFormat = OutputFormat()) -> None:
    """Replace each report's published folder by the report of the newest committed snapshot."""
    rows = store.current_part() if scope == "current" else store.current_dimension()  # open versions lie in the current part
    for name, df in report_frames(rows, scope).items():
        form.write(df, store.report_dir(name))


def publish_run(store: SnapshotStore, run_id: str, settings: LoadSettings, sink: OutputFormat | None = None) -> None:
    """Replace the published DQ results and reports by those of a committed run.

    With ``sink``, everything is written in that format, the dimension and the
    audit rows of runs not yet published included.  Repeating it changes nothing.
    """
    spark, form = store.spark, sink or OutputFormat()
    form.write(spark.read.parquet(store.part(run_id, "dq_results")), store.dq_results_dir)
    publish_reports(store, settings.report_scope, form)
    if sink:
        form.write(store.current_dimension(), store.output_dir("dimension"))
        published = store.published()
        for run in store.markers():
            if run.run_id not in published:
                audit = spark.read.schema(AUDIT_RECORD_SCHEMA).parquet(store.part(run.run_id, "audit"))
                form.write(audit, f"{store.output_dir('audit')}/run={run.run_id}")
    store.mark_published(run_id)


def read_outputs(store: SnapshotStore, sink: OutputFormat) -> dict[str, DataFrame]:
    """The eight outputs as published in ``sink``'s format, by name."""
    spark = store.spark
    outputs = {name: sink.read(spark, store.report_dir(name), df.schema) for name, df in report_frames(empty_dimension(spark)).items()}
    outputs["dq_results"] = sink.read(spark, store.dq_results_dir, DQ_RESULT_SCHEMA)
    outputs["dimension"] = sink.read(spark, store.output_dir("dimension"), DIMENSION_SCHEMA)
    outputs["audit"] = sink.read(spark, store.output_dir("audit"), AUDIT_RECORD_SCHEMA)
    return outputs


def _inputs_of(store: SnapshotStore, landing_files: DataFrame, settings: LoadSettings) -> str:
    """What decides a run's snapshot: its settings, the landing files, and the runs committed before it."""
    files = landing_files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*landing_files.columns))).first()
    return repr((settings, tuple(files), [(m.run_id, m.sequence) for m in store.markers()], store.recovered_runs()))


def run_frames(
    spark: SparkSession,
    store: SnapshotStore,
    landing_files: DataFrame,
    visit_lines: DataFrame,
    settings: LoadSettings,
    until: str | None = None,
    publish: bool = True,
    export: bool = False,
    sink: OutputFormat | None = None,
) -> RunResult:
    """Run one load over the given landing tables into ``store``.

    ``until`` names a step of :data:`STEPS` after which the run stops without
    committing (a staged or partial run); ``publish`` turns publishing on or
    off, and ``sink`` is the format to publish in.
    """
    tune(spark)
    settings = settings.started()
    run_id = settings.run_id
    if until is not None and until not in STEPS:
        raise ValueError(f"unknown step {until!r}")
    if store.committed(run_id):
        if publish and store.markers()[-1].run_id == run_id and run_id not in store.published():
            publish_run(store, run_id, settings, sink)
        current, history = store.current_parts()
        return RunResult(run_id, current, committed=True, already_committed=True, history=history)

    def stop(step: str) -> bool:
        return until == step

    # The merge reads only the current part; history parts are never rewritten.
    previous, history = store.current_parts()
    load = VisitLoad(landing_files, visit_lines, store.ledger(), store.current_part(), settings)

    recovered = store.recovered_runs()
    saved_paths = store.part(run_id, "staged"), store.part(run_id, "files")
    inputs = _inputs_of(store, landing_files, settings)
    done = store.progress(run_id)
    if done.get("inputs") == inputs and until not in STEPS[: STEPS.index("snapshot")]:
        # A stopped attempt has merged the same files into the same snapshot.
        load = load.over_saved(*saved_paths)
        counts, dq_status, snapshot_path, history = (done[k] for k in ("counts", "dq_status", "snapshot", "history"))
    else:
        if done:
            store.save_progress(run_id, {})

        # 1. stage every line of the new files once (one scan of the lines)
        load = load.saved(*saved_paths, recovered=spark.read.parquet(*[store.part(r, "recovered") for r in recovered]) if recovered else None)
        kind = F.col("line_kind")
        counts = load.staged.agg(
            F.count_if(kind == landing.PARSED).alias("rows_read"),
            F.count_if(kind == landing.MALFORMED).alias("rows_malformed"),
            F.count_if((kind == landing.PARSED) & quality.is_valid(load.rules)).alias("rows_valid"),
        ).collect()[0].asDict()
        if stop("stage"):
            return RunResult(run_id, None, counts)

        # 2. quarantine, and the per-file reconciliation of the batch
        load.quarantine_with_text.write.mode("overwrite").parquet(store.part(run_id, "quarantine"))
        load.malformed_lines.write.mode("overwrite").parquet(store.part(run_id, "malformed"))
        load.file_summary.write.mode("overwrite").parquet(store.part(run_id, "file_summary"))
        if stop("quarantine"):
            return RunResult(run_id, None, counts)

        # 3. DQ results
        dq_path = store.part(run_id, "dq_results")
        load.dq_results().write.mode("overwrite").parquet(dq_path)
        dq_status = "FAIL" if any(r.STATUS == "FAIL" for r in spark.read.parquet(dq_path).select("STATUS").collect()) else "PASS"
        if stop("dq"):
            return RunResult(run_id, None, counts)

        # 4. merge into a new snapshot
        snapshot_path = store.part(run_id, "dimension")
        if counts["rows_valid"] == 0 and not recovered and store.markers():
            # Nothing can change: the new snapshot is the one the run read.
            snapshot_path = previous
            merged_counts = {"rows_inserted": 0, "rows_updated": 0, "rows_overwritten": 0, "rows_superseded": 0}
        else:
            cleansed_path = store.part(run_id, "cleansed")
            load.cleansed_with_files.write.mode("overwrite").parquet(cleansed_path)
            cleansed = spark.read.parquet(cleansed_path)
            latest = load.latest(cleansed.select(*VISIT_COLUMNS, "arrived_at", "file_name", "line_no", "file_path"))
            source = landing.with_lineage(latest, settings.run_ts).select(*VISIT_COLUMNS, *LINEAGE_COLUMNS)
            tagged = dimension.merge_tagged(source, load.target, settings.as_of, settings.merge).withColumn("_was", F.col("_tag"))
            snapshot_path, closed_part = write_snapshot(spark, tagged, snapshot_path, settings.merge, extra=("_was",))
            parts = [snapshot_path, *([closed_part] if closed_part else [])]
            history = history + parts[1:]
            merged = spark.read.schema("_was string").parquet(*parts).withColumnRenamed("_was", "_tag")
            merged_counts = dimension.merge_counts(merged).collect()[0].asDict()
            merged_counts["rows_superseded"] = cleansed.count() - cleansed.select(*settings.merge.keys).distinct().count()
        counts.update(merged_counts)
        store.save_progress(run_id, {"inputs": inputs, "counts": counts, "dq_status": dq_status, "snapshot": snapshot_path, "history": history})
    if stop("snapshot"):
        return RunResult(run_id, snapshot_path, counts, history=history)

    # 5. audit row, once per run id
    record = {
        "run_id": run_id,
        "run_ts": settings.run_ts,
        "pipeline_name": settings.pipeline_name,
        "status": "SUCCESS",
        "dq_status": dq_status,
        **{k: int(v) for k, v in counts.items()},
    }
    row = audit_row(spark, record)
    known = store.audit_log().where(F.col("run_id") == run_id).limit(1).count() > 0
    (row.limit(0) if known else row).write.mode("overwrite").parquet(store.part(run_id, "audit"))
    if stop("audit"):
        return RunResult(run_id, snapshot_path, record, history=history)

    # 6. files consumed by this run
    ledger_rows = load.accepted_files.select(
        "file_name", F.lit(settings.run_ts).cast("timestamp").alias("processed_at")
    )
    ledger_rows.write.mode("overwrite").parquet(store.part(run_id, "ledger"))
    n_files = spark.read.parquet(store.part(run_id, "ledger")).count()
    if stop("ledger"):
        return RunResult(run_id, snapshot_path, record, history=history)

    # 7. commit
    load.accepted_files.write.mode("overwrite").parquet(store.part(run_id, "consumed"))
    store.commit(run_id, settings.run_ts, snapshot_path, n_files, history, recovered)
    if publish:
        publish_run(store, run_id, settings, sink)
    if export:
        export_csv(store.current_dimension(), store.export_dir(run_id))
    return RunResult(run_id, snapshot_path, record, committed=True, history=history)


def archive_consumed(spark: SparkSession, store: SnapshotStore, archive_dir: str) -> None:
    """Move the landing files of the newest committed load that consumed any to ``archive_dir``."""
    loads = [m.run_id for m in store.markers() if m.files]
    if loads:
        archive_files(spark.read.parquet(store.part(loads[-1], "consumed")), archive_dir)


def run_load(
    spark: SparkSession,
    config: PipelineConfig,
    run_id: str | None = None,
    run_ts: dt.datetime | None = None,
    as_of: dt.date | None = None,
    until: str | None = None,
) -> RunResult:
    """Run the configured load once (see the module documentation)."""
    settings = config.settings
    changes = {k: v for k, v in {"run_id": run_id, "run_ts": run_ts, "as_of": as_of}.items() if v is not None}
    if changes:
        settings = replace(settings, **changes)
    store = store_of(spark, config)
    if config.archive_dir:
        archive_consumed(spark, store, config.archive_dir)  # of a run that stopped after its commit
    landing_files, visit_lines = landing_tables(spark, config)
    result = run_frames(spark, store, landing_files, visit_lines, settings, until=until, export=config.export_csv, sink=config.sink)
    if config.archive_dir and result.committed:
        archive_consumed(spark, store, config.archive_dir)
    return result


def landing_tables(spark: SparkSession, config: PipelineConfig) -> tuple[DataFrame, DataFrame]:
    """The landing file list and lines: from the configured landing directory
    (files ending in the configured suffix), else from the two tables."""
    if config.landing_dir:
        return read_landing_dir(spark, config.landing_dir, f"*{config.settings.suffix}")
    return (
        spark.read.schema(LANDING_FILES_SCHEMA).parquet(config.landing_files),
        spark.read.schema(VISIT_LINES_SCHEMA).parquet(config.visit_lines),
    )


def store_of(spark: SparkSession, config: PipelineConfig) -> SnapshotStore:
    return SnapshotStore(spark, config.state_dir, config.dimension, config.processed_files, config.audit_log)


def replay_by_daily_loads(spark: SparkSession, config: PipelineConfig) -> list[RunResult]:
    """Replay the accepted new files as one committed load per UTC arrival day,
    oldest first (each day merges into the previous day's snapshot).

    Simple and exact, but every day rewrites the dimension; see
    :func:`replay_history` for the one-pass form.
    """
    store = store_of(spark, config)
    landing_files, visit_lines = landing_tables(spark, config)
    probe = VisitLoad(landing_files, visit_lines, store.ledger(), None, config.settings)
    day = utc_day(F.col("arrived_at"))
    # One row per arrival day: bounded by the calendar, not by the data.
    days = [r.d for r in probe.accepted_files.select(day.alias("d")).distinct().orderBy("d").collect()]
    results = []
    for d in days:
        settings = config.settings.for_day(d)
        todays = landing_files.where(day == F.lit(d))
        results.append(run_frames(spark, store, todays, visit_lines, settings, publish=False))
    publish_reports(store, config.settings.report_scope, config.sink or OutputFormat())
    return results


def replay_history(spark: SparkSession, config: PipelineConfig, run_id: str | None = None) -> RunResult:
    """Replay the accepted new files as if one load ran per UTC arrival day, in
    one set-based pass (see :mod:`dimloom.operators.replay`).

    Each day's rows are cleansed and reduced to one row per key and day, with
    lineage ``load_timestamp`` = that day's midnight UTC.  The result is
    committed once: a new snapshot, one audit row per day (run id
    ``run-YYYYMMDD``), and every replayed file in the ledger with
    ``processed_at`` its day's midnight.  A stop before the commit leaves
    nothing recorded; a retry redoes the replay.
    """
    tune(spark)
    store = store_of(spark, config)
    settings = config.settings
    landing_files, visit_lines = landing_tables(spark, config)
    previous, history = store.current_parts()
    load = VisitLoad(landing_files, visit_lines, store.ledger(), store.current_part(), settings)
    run_id = run_id or f"replay-{settings.run_id}"
    if store.committed(run_id):
        return RunResult(run_id, previous, committed=True, already_committed=True, history=history)

    load = load.saved(store.part(run_id, "staged"), store.part(run_id, "files"))

    day = utc_day(F.col("arrived_at"))
    keys = list(settings.merge.keys)
    # Cleansing runs per day, as each day's load would: duplicates are only
    # looked for among the same day's rows.  Dealt by key and day, rows are
    # shuffled once for both steps, and a frequent key is spread over its days.
    per_day = replace(settings.cleanse, duplicate_columns=(*settings.cleanse.duplicate_columns, "_day"))
    valid = load.valid_with_files.withColumn("_day", day).repartition(*keys, "_day")
    cleansed = cleanse_ops.cleanse(valid, per_day, arrival_order())
    days_path = store.part(run_id, "days")
    latest_per_group(cleansed, [*keys, "_day"], arrival_order(), rows="_rows").write.mode("overwrite").parquet(days_path)
    latest = spark.read.parquet(days_path)
    source_days = latest.select(
        *[c for c in BATCH_COLUMNS if c not in ("file_name", "line_no", "bad_fields")],
        utc_midnight(F.col("_day")).alias("load_timestamp"),
        F.col("file_path").alias("source_file"),
        "_day",
    )
    tagged = replay_ops.replay_tagged(source_days, load.target, "_day", settings.merge)
    folder = store.part(run_id, "dimension")
    # The snapshot parts keep the replay's change tags next to the dimension
    # columns; readers use the declared schema and never see them.  Rows the
    # replay closed go to its history part.
    replayed = tagged.withColumn("_was", F.col("_tag")).withColumn(
        "_tag", F.when(F.col("_closed").isNotNull(), F.lit(dimension.TAG_CLOSED)).otherwise(F.col("_tag"))
    )
    snapshot_path, closed_part = write_snapshot(
        spark, replayed, folder, settings.merge, extra=("_was", "_day", "_closed", "_live")
    )
    history = history + ([closed_part] if closed_part else [])

    audit = _replay_audit(spark, load, latest, source_days, folder, settings)
    known = store.audit_log().select("run_id")
    audit.join(known, "run_id", "left_anti").write.mode("overwrite").parquet(store.part(run_id, "audit"))
    load.accepted_files.select("file_name", utc_midnight(day).alias("processed_at")).write.mode(
        "overwrite"
    ).parquet(store.part(run_id, "ledger"))
    n_files = spark.read.parquet(store.part(run_id, "ledger")).count()
    store.commit(run_id, settings.run_ts, snapshot_path, n_files, history)
    publish_reports(store, settings.report_scope, config.sink or OutputFormat())
    return RunResult(run_id, snapshot_path, committed=True, history=history)


def _replay_audit(spark, load, latest, source_days, snapshot_path, settings) -> DataFrame:
    """One audit row per replayed day from the staged batch and the snapshot's tags."""
    day = utc_day(F.col("arrived_at"))
    kind = F.col("line_kind")
    parsed = landing.PARSED
    lines = load.staged.select(
        day.alias("d"),
        (kind == parsed).alias("_p"),
        (kind == landing.MALFORMED).alias("_m"),
        ((kind == parsed) & quality.is_valid(load.rules)).alias("_v"),
    )
    per_line = lines.groupBy("d").agg(
        F.count_if("_p").alias("rows_read"), F.count_if("_v").alias("rows_valid"), F.count_if("_m").alias("rows_malformed")
    )
    checks = quality.visit_checks(settings.statuses)
    parsed_rows = load.parsed_with_files.withColumn("d", day)
    failing = F.lit(False)
    for c in checks:
        if c.kind == "count":
            failing = failing | F.coalesce(c.failing, F.lit(False))
    dq_rows = parsed_rows.groupBy("d").agg(F.count_if(failing).alias("_row_fail"))
    dup = parsed_rows.groupBy("d", *[c.field for c in checks if c.kind == "unique"]).count().groupBy("d").agg(
        F.count_if(F.col("count") > 1).alias("_dup")
    )
    keys = list(settings.merge.keys)
    tags = spark.read.parquet(snapshot_path).select(*keys, F.col("_was").alias("_tag"), "_day", "_closed", "_live")
    opened = tags.where(F.col("_tag") == dimension.TAG_INSERTED).groupBy(F.col("_day").alias("d")).agg(
        F.count(F.lit(1)).alias("rows_inserted")
    )
    closed = tags.where(F.col("_closed").isNotNull()).groupBy(F.col("_closed").alias("d")).agg(
        F.count(F.lit(1)).alias("rows_updated")
    )
    first_ow = tags.where((F.col("_tag") == dimension.TAG_OVERWRITTEN) & F.col("_day").isNotNull()).groupBy(
        F.col("_day").alias("d")
    ).agg(F.count(F.lit(1)).alias("_ow1"))
    # A later overwrite touches every row open at the time: in a key's first
    # segment those marked live, afterwards the one open version.
    live = tags.where(F.col("_live")).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n1"))
    tracked = dict.fromkeys([*keys, *settings.merge.type1, *settings.merge.type2, "_day"])
    later_ow = (
        replay_ops.day_actions(source_days.select(*tracked), "_day", settings.merge)
        .where(F.col("_a") == "overwrite")
        .join(live, keys, "left")
        .groupBy(F.col("_d").alias("d"))
        .agg(F.sum(F.when(F.col("_seg") == 1, F.coalesce(F.col("_n1"), F.lit(1))).otherwise(F.lit(1))).alias("_ow2"))
    )
    kept = latest.groupBy(F.col("_day").alias("d")).agg(F.sum("_rows").alias("_c"), F.count(F.lit(1)).alias("_l"))
    days = load.accepted_files.select(day.alias("d")).distinct()
    out = days
    for part in (per_line, dq_rows, dup, opened, closed, first_ow, later_ow, kept):
        out = out.join(part, "d", "left")
    z = F.lit(0).cast("bigint")

    def n(c: str) -> Column:
        return F.coalesce(F.col(c).cast("bigint"), z)

    return out.select(
        F.concat(F.lit("run-"), F.date_format("d", "yyyyMMdd")).alias("run_id"),
        utc_midnight(F.col("d")).alias("run_ts"),
        F.lit(settings.pipeline_name).alias("pipeline_name"),
        n("rows_read").alias("rows_read"),
        n("rows_valid").alias("rows_valid"),
        n("rows_inserted").alias("rows_inserted"),
        n("rows_updated").alias("rows_updated"),
        F.lit("SUCCESS").alias("status"),
        F.when((n("_row_fail") > 0) | (n("_dup") > 0), F.lit("FAIL")).otherwise(F.lit("PASS")).alias("dq_status"),
        n("rows_malformed").alias("rows_malformed"),
        (n("_c") - n("_l")).alias("rows_superseded"),
        (n("_ow1") + n("_ow2")).alias("rows_overwritten"),
    )


def compact_history(spark: SparkSession, config: PipelineConfig, run_id: str, files: int | None = None) -> RunResult:
    """Rewrite the history parts of the newest snapshot as one part.

    Each load appends one small history part; compaction, run now and then,
    rewrites them into ``files`` files (default: Spark's shuffle partition
    count) ordered by key and start date, and commits a maintenance run that
    keeps the current part as it is.  Rows are unchanged.  Safe to retry: the
    run id is committed once.
    """
    store = store_of(spark, config)
    if store.committed(run_id):
        current, history = store.current_parts()
        return RunResult(run_id, current, committed=True, already_committed=True, history=history)
    current, history = store.current_parts()
    if len(history) < 2:
        return RunResult(run_id, current, history=history)
    spec = config.settings.merge
    rows = spark.read.schema(DIMENSION_SCHEMA).parquet(*history)
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    target = store.part(run_id, "history")
    rows.repartitionByRange(n, *spec.keys, spec.start).sortWithinPartitions(*spec.keys, spec.start).write.mode(
        "overwrite"
    ).parquet(target)
    _commit_maintenance(store, run_id, current, [target])
    return RunResult(run_id, current, committed=True, history=[target])


def _commit_maintenance(store: SnapshotStore, run_id: str, current: str, history: list[str]) -> None:
    """Commit a run that consumes no files and adds no audit row."""
    for name, schema in (("ledger", PROCESSED_FILES_SCHEMA), ("audit", AUDIT_RECORD_SCHEMA)):
        store.spark.createDataFrame([], schema).write.mode("overwrite").parquet(store.part(run_id, name))
    marks = store.markers()
    store.commit(run_id, marks[-1].run_ts if marks else dt.datetime.now(dt.timezone.utc), current, 0, history)


def repair_history(spark: SparkSession, config: PipelineConfig, run_id: str) -> RunResult:
    """Put the validity ranges of the newest snapshot right (see
    :func:`~dimloom.operators.integrity.repaired_versions`) and commit the result as
    a new snapshot that later loads go on from.

    Rows without a key go to the run's quarantine.  Safe to retry.
    """
    store, spec = store_of(spark, config), config.settings.merge
    if not store.committed(run_id):
        rows = store.current_dimension()
        keyed = reduce(and_, [F.col(k).isNotNull() for k in spec.keys])
        rows.where(~keyed).write.mode("overwrite").parquet(store.part(run_id, "quarantine"))
        repaired = repaired_versions(rows, spec).withColumn("_tag", F.lit(dimension.TAG_BYPASS))
        current, closed = write_snapshot(spark, repaired, store.part(run_id, "dimension"), spec)
        _commit_maintenance(store, run_id, current, [closed] if closed else [])
    current, history = store.current_parts()
    return RunResult(run_id, current, committed=True, history=history)


def recover_quarantine(spark: SparkSession, config: PipelineConfig, run_id: str) -> DataFrame:
    """Put right what a committed run quarantined only for how it was written.

    Recovered rows are saved where the next load merges them, the others with
    the rules they still fail.  Returns all of them, with ``failed_rules`` and ``recovered``.
    """
    store, settings = store_of(spark, config), config.settings
    rules = quality.visit_row_rules(settings.statuses, settings.merge.keys)
    rows = quality.recovered_rows(spark.read.parquet(store.part(run_id, "quarantine")), settings.statuses)
    checked = rows.withColumn("failed_rules", quality.failed_rules(rules)).withColumn("recovered", F.size("failed_rules") == 0)
    checked.write.mode("overwrite").parquet(store.part(run_id, "reviewed"))
    checked = spark.read.parquet(store.part(run_id, "reviewed"))
    checked.where(~F.col("recovered")).drop("recovered").write.mode("overwrite").parquet(store.part(run_id, "unrecovered"))
    checked.where("recovered").drop("recovered", "failed_rules").write.mode("overwrite").parquet(store.part(run_id, "recovered"))
    return checked
