"""The lazy DataFrames of one visit load.

:class:`VisitLoad` wires the sources and operators together over the input
tables: new files, header check, tokenized lines, typed batch, DQ split,
deduplicated merge source and the merged dimension.  Every attribute is a lazy
DataFrame; nothing runs until a caller acts on one.  The daily load
(:mod:`dimloom.plans.load`) materializes the parsed batch once and builds the
rest from that copy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.operators import cleanse as cl
from dimloom.operators import dedup, dimension, quality
from dimloom.plans.settings import LoadSettings
from dimloom.schema import BATCH_COLUMNS, LINEAGE_COLUMNS, VISIT_COLUMNS, VISIT_SCHEMA
from dimloom.session import fit_partitions
from dimloom.sources import landing

# Per-line columns the batch carries beyond the batch columns: the file's
# URI (for lineage) and its arrival time (to order copies and versions).
FILE_COLUMNS = ("file_path", "arrived_at")


def arrival_order() -> list:
    """Ordering of batch rows by arrival: file time, file name, line number."""
    return [F.col("arrived_at"), F.col("file_name"), F.col("line_no")]


class VisitLoad:
    """One load over the landing tables, the target dimension and the ledger.

    ``staged_all`` may be given (a saved copy of :attr:`staged_all`, every line
    of the new files) so that headers and data lines are read from it instead
    of the lines table; ``staged`` (a saved copy of :attr:`staged`) and
    ``files_status`` likewise (see :meth:`saved`).
    ``recovered`` rows, put right after an earlier load, join the valid ones.
    """

    def __init__(
        self,
        landing_files: DataFrame,
        visit_lines: DataFrame,
        processed_files: DataFrame,
        target: DataFrame | None = None,
        settings: LoadSettings = LoadSettings(),
        staged: DataFrame | None = None,
        staged_all: DataFrame | None = None,
        recovered: DataFrame | None = None,
        files_status: DataFrame | None = None,
    ) -> None:
        self.landing_files = landing_files
        self.visit_lines = visit_lines
        self.processed_files = processed_files
        self.target = target
        self.settings = settings.started()
        self._staged = staged
        self._staged_all = staged_all
        self._recovered = recovered
        self._files_status = files_status

    def saved(self, lines_path: str, files_path: str, recovered: DataFrame | None = None) -> "VisitLoad":
        """The same load over saved copies of the new files' lines and of the files with their status.

        Each line is read, split and typed once, when its copy is written."""
        spark = self.visit_lines.sparkSession
        self.staged_all.write.mode("overwrite").parquet(lines_path)
        parts = {"staged_all": spark.read.parquet(lines_path), "recovered": recovered}
        fit_partitions(spark, parts["staged_all"].count())
        given = (self.landing_files, self.visit_lines, self.processed_files, self.target, self.settings)
        VisitLoad(*given, **parts).files_status.write.mode("overwrite").parquet(files_path)
        return self.over_saved(lines_path, files_path, recovered)

    def over_saved(self, lines_path: str, files_path: str, recovered: DataFrame | None = None) -> "VisitLoad":
        """The same load over the copies that :meth:`saved` has written."""
        read = self.visit_lines.sparkSession.read
        return VisitLoad(
            self.landing_files, self.visit_lines, self.processed_files, self.target, self.settings,
            staged_all=read.parquet(lines_path), recovered=recovered, files_status=read.parquet(files_path),
        )

    # -- files -----------------------------------------------------------
    @cached_property
    def new_files(self) -> DataFrame:
        if self.settings.any_column_order:
            return landing.overlooked_files(self.landing_files, self.processed_files, self.settings.suffix)
        return landing.new_files(self.landing_files, self.processed_files, self.settings.suffix)

    @cached_property
    def files_status(self) -> DataFrame:
        if self._files_status is not None:
            return self._files_status
        if self._staged_all is not None:
            return landing.files_with_staged_status(self.new_files, self._staged_all, self.settings.header, self.settings.any_column_order)
        return landing.files_with_status(self.new_files, self.visit_lines, self.settings.header, self.settings.any_column_order)

    @cached_property
    def staged_all(self) -> DataFrame:
        """Every line of the new files in one scan of the lines table:
        headers, and data lines classified and typed (see
        :func:`dimloom.sources.landing.stage_lines`)."""
        if self._staged_all is not None:
            return self._staged_all
        lines = self.visit_lines.join(F.broadcast(self.new_files.select("file_name", *FILE_COLUMNS)), "file_name")
        tokens = landing.tokenize(lines)
        if self.settings.any_column_order:
            tokens = landing.in_column_order(tokens, self.files_status, VISIT_COLUMNS)
        return landing.stage_lines(tokens, VISIT_SCHEMA, keep=FILE_COLUMNS, with_header=True, with_text=True)

    @cached_property
    def rejected_files(self) -> DataFrame:
        return landing.rejected_files(self.files_status)

    @cached_property
    def accepted_files(self) -> DataFrame:
        return landing.accepted_files(self.files_status)

    # -- lines -----------------------------------------------------------
    @cached_property
    def staged(self) -> DataFrame:
        """Every data line of the accepted files, classified, with typed
        columns for parsed lines and the file's path and arrival time."""
        if self._staged is not None:
            return self._staged
        if self._staged_all is not None:
            data = self._staged_all.where(F.col("line_kind") != landing.HEADER)
            return data.join(F.broadcast(self.accepted_files.select("file_name")), "file_name", "left_semi")
        tokens = landing.tokenize(landing.data_lines(self.accepted_files, self.visit_lines))
        return landing.stage_lines(tokens, VISIT_SCHEMA, keep=FILE_COLUMNS)

    @cached_property
    def malformed_lines(self) -> DataFrame:
        return landing.malformed_rows(self.staged)

    @cached_property
    def parsed_with_files(self) -> DataFrame:
        """Typed rows plus ``file_path`` and ``arrived_at``."""
        return landing.parsed_rows(self.staged)

    @cached_property
    def parsed(self) -> DataFrame:
        return self.parsed_with_files.select(*BATCH_COLUMNS)

    @cached_property
    def lineage(self) -> DataFrame:
        return landing.with_lineage(self.parsed_with_files, self.settings.run_ts).select(
            *BATCH_COLUMNS, *LINEAGE_COLUMNS
        )

    # -- quality ---------------------------------------------------------
    @cached_property
    def rules(self) -> list[quality.RowRule]:
        return quality.visit_row_rules(self.settings.statuses, self.settings.merge.keys)

    @cached_property
    def valid_with_files(self) -> DataFrame:
        rows = quality.valid_rows(self.parsed_with_files, self.rules)
        return rows if self._recovered is None else rows.unionByName(self._recovered, allowMissingColumns=True)

    @cached_property
    def valid_by_key(self) -> DataFrame:
        """The valid rows, dealt so that copies of a row meet in one task, and most rows of its key with them.

        Of the rows of a key, few then have to travel again to find the latest.
        One more column than the key spreads a key that many rows share, like
        that of all unregistered patients.
        """
        keys, compared = self.settings.merge.keys, self.settings.cleanse.duplicate_columns
        if not self.settings.cleanse.remove_duplicates or not set(keys) <= set(compared):
            return self.valid_with_files
        return self.valid_with_files.repartition(*keys, *[c for c in compared if c not in keys][:1])

    @cached_property
    def valid(self) -> DataFrame:
        return self.valid_with_files.select(*BATCH_COLUMNS)

    @cached_property
    def quarantine(self) -> DataFrame:
        return quality.quarantine_rows(self.parsed, self.rules)

    @cached_property
    def quarantine_with_text(self) -> DataFrame:
        """The quarantined rows with their file and the original text of what
        could not be converted (``bad_texts``); needs a saved copy of all lines."""
        return quality.quarantine_rows(self.parsed_with_files, self.rules)

    def dq_results(self, count_nulls: bool = False) -> DataFrame:
        return quality.check_results(self.parsed, quality.visit_checks(self.settings.statuses, count_nulls))

    @cached_property
    def invalid_distinct(self) -> DataFrame:
        cols = [*VISIT_COLUMNS, *LINEAGE_COLUMNS]
        lineage = landing.with_lineage(self.parsed_with_files, self.settings.run_ts)
        return quality.invalid_distinct(lineage, self.rules, cols)

    # -- cleansing and merge source ----------------------------------------
    @cached_property
    def cleansed_with_files(self) -> DataFrame:
        return cl.cleanse(self.valid_by_key, self.settings.cleanse, arrival_order())

    @cached_property
    def cleansed(self) -> DataFrame:
        cols = list(BATCH_COLUMNS)
        if self.settings.cleanse.labels is not None:
            cols.append("revenue_label")
        return self.cleansed_with_files.select(*cols)

    def latest(self, rows_with_files: DataFrame) -> DataFrame:
        """One row per key: latest file arrival, then file name, then line."""
        return dedup.latest_per_group(rows_with_files, self.settings.merge.keys, arrival_order())

    @cached_property
    def latest_valid_with_files(self) -> DataFrame:
        return self.latest(self.valid_with_files)

    def merge_source(self, cleansed: bool) -> DataFrame:
        """Deduplicated source rows with lineage, from valid or cleansed rows."""
        rows = self.latest(self.cleansed_with_files if cleansed else self.valid_with_files)
        return landing.with_lineage(rows, self.settings.run_ts).select(
            *BATCH_COLUMNS, *LINEAGE_COLUMNS
        )

    # -- merge -------------------------------------------------------------
    def _target(self) -> DataFrame:
        if self.target is None:
            raise ValueError("this load has no target dimension")
        return self.target

    def merged_tagged(self, cleansed: bool = False, spec: dimension.MergeSpec | None = None) -> DataFrame:
        return dimension.merge_tagged(
            self.merge_source(cleansed), self._target(), self.settings.as_of, spec or self.settings.merge
        )

    def pairs(self, spec: dimension.MergeSpec | None = None) -> DataFrame:
        pairs, _ = dimension.merge_pairs(self.merge_source(False), self._target(), spec or self.settings.merge)
        return pairs

    # -- reconciliation ----------------------------------------------------
    @cached_property
    def file_summary(self) -> DataFrame:
        """One row per new file: status, lines_total, rows_parsed,
        rows_malformed, rows_valid, rows_invalid (zeros for rejected files)."""
        fs = self.files_status.select("file_name", "status")
        # A saved copy of every line of the new files already holds the totals.
        lines = (
            self._staged_all.select("file_name")
            if self._staged_all is not None
            else self.visit_lines.select("file_name").join(fs.select("file_name"), "file_name", "left_semi")
        )
        totals = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_total"))
        kind = F.col("line_kind")
        parsed = kind == landing.PARSED
        per_file = self.staged.groupBy("file_name").agg(
            F.count_if(parsed).alias("rows_parsed"),
            F.count_if(kind == landing.MALFORMED).alias("rows_malformed"),
            F.count_if(parsed & quality.is_valid(self.rules)).alias("rows_valid"),
        )
        out = fs.join(totals, "file_name", "left").join(per_file, "file_name", "left")
        zero = F.lit(0).cast("bigint")
        accepted = F.col("status") == landing.ACCEPTED

        def count(c: str) -> Column:
            return F.when(accepted, F.coalesce(F.col(c).cast("bigint"), zero)).otherwise(zero)

        return out.select(
            "file_name",
            "status",
            F.coalesce(F.col("lines_total").cast("bigint"), zero).alias("lines_total"),
            count("rows_parsed").alias("rows_parsed"),
            count("rows_malformed").alias("rows_malformed"),
            count("rows_valid").alias("rows_valid"),
            (count("rows_parsed") - count("rows_valid")).alias("rows_invalid"),
        )
