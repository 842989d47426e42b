"""Incremental pickup of landing files.

The landing directory is described by two tables: one row per file
(``file_name``, ``file_path``, ``arrived_at``) and one row per text line of each
file (``file_name``, ``line_no``, ``line``).  These functions find the files a
load must read, hold back files with a wrong header, split data lines into CSV
fields, quarantine malformed lines and convert well-formed lines into typed
rows.  All are lazy; the lines table is the large input and is only filtered,
joined to the (much smaller) file list, and tokenized row by row.  The file list
is broadcast in these joins, whatever Spark estimates, so lines are never shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.functions.csv import csv_field, csv_field_count, csv_fields, csv_raw_fields
from dimloom.functions.parse import strict_bigint, strict_date, strict_decimal
from dimloom.schema import EXPECTED_HEADER, VISIT_SCHEMA

ACCEPTED = "accepted"
REJECTED = "rejected"


def new_files(landing_files: DataFrame, processed_files: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Landing files not yet in the ledger whose name ends with ``suffix``.

    Names compare exactly (case and spaces matter) and only the base name
    counts.  Columns: ``file_name``, ``file_path``, ``arrived_at``.
    """
    return (
        landing_files.where(F.col("file_name").endswith(suffix))
        .select("file_name", "file_path", "arrived_at")
        .join(processed_files.select("file_name"), "file_name", "left_anti")
    )


def overlooked_files(landing_files: DataFrame, processed_files: DataFrame, suffix: str = ".csv") -> DataFrame:
    """As :func:`new_files`, with ``suffix`` in any case, and with processed files that arrived again later."""
    files = landing_files.where(F.lower("file_name").endswith(suffix.lower())).select("file_name", "file_path", "arrived_at")
    done = processed_files.groupBy(F.col("file_name").alias("_name")).agg(F.max("processed_at").alias("_at"))
    return files.join(done, (F.col("file_name") == F.col("_name")) & (F.col("_at") >= F.col("arrived_at")), "left_anti")


def _status(expected_header: str, any_order: bool) -> Column:
    """Accepted when the header is exactly ``expected_header``, or names its fields in any order."""
    fits = F.col("header") == F.lit(expected_header)
    if any_order:
        names = F.array(*[F.lit(c) for c in sorted(expected_header.split(","))])
        fits = F.array_sort(csv_fields(csv_raw_fields("header"))) == names
    return F.when(fits, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))


def files_with_status(files: DataFrame, visit_lines: DataFrame, expected_header: str = EXPECTED_HEADER, any_order: bool = False) -> DataFrame:
    """``files`` plus ``header`` (the text of line 1, NULL without lines) and
    ``status`` (see :func:`_status`)."""
    headers = visit_lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    return files.join(headers, "file_name", "left").withColumn("status", _status(expected_header, any_order))


def in_column_order(tokens: DataFrame, files_status: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``tokens`` with the fields of complete lines in the order of ``columns``, whatever the order in their file's header."""
    names = files_status.where(F.col("status") == ACCEPTED).select("file_name", csv_fields(csv_raw_fields("header")).alias("_names"))
    ordered = F.array(*[F.try_element_at("_raw", F.array_position("_names", c).cast("int")) for c in columns])
    complete = F.col("_names").isNotNull() & (F.col("field_count") == len(columns))
    joined = tokens.join(F.broadcast(names), "file_name", "left")
    return joined.withColumn("_raw", F.when(complete, ordered).otherwise(F.col("_raw"))).drop("_names")


def rejected_files(files_status: DataFrame) -> DataFrame:
    """Files held back because their header is wrong: ``file_name``, ``header``."""
    return files_status.where(F.col("status") == REJECTED).select("file_name", "header")


def accepted_files(files_status: DataFrame) -> DataFrame:
    """Files whose lines enter the batch: ``file_name``, ``file_path``, ``arrived_at``."""
    return files_status.where(F.col("status") == ACCEPTED).select("file_name", "file_path", "arrived_at")


def tokenize(lines: DataFrame) -> DataFrame:
    """Add ``_raw`` (raw CSV field texts) and ``field_count`` to a lines table.

    The split runs once per line: its result leaves a one-row generator, so
    later expressions read the array instead of re-running the pattern for
    every field they touch.
    """
    tokens = F.struct(
        *[F.col(c).alias(c) for c in lines.columns],
        csv_raw_fields(F.col("line")).alias("_raw"),
    )
    return lines.select(F.inline(F.array(tokens))).withColumn("field_count", csv_field_count(F.col("_raw")))


def data_lines(files: DataFrame, visit_lines: DataFrame) -> DataFrame:
    """Lines after the header of ``files``, with the file's path and arrival time."""
    return visit_lines.where(F.col("line_no") > 1).join(
        F.broadcast(files.select("file_name", "file_path", "arrived_at")), "file_name"
    )


PARSED = "parsed"
MALFORMED = "malformed"
EMPTY = "empty"
HEADER = "header"


def _convert(raw: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return raw
    if isinstance(data_type, T.LongType):
        return strict_bigint(raw)
    if isinstance(data_type, T.DateType):
        return strict_date(raw)
    if isinstance(data_type, T.DecimalType):
        return strict_decimal(raw, data_type.precision, data_type.scale)
    raise ValueError(f"no strict conversion for {data_type.simpleString()}")


def stage_lines(
    tokens: DataFrame,
    schema: T.StructType = VISIT_SCHEMA,
    keep: tuple[str, ...] = (),
    with_header: bool = False,
    with_text: bool = False,
) -> DataFrame:
    """Classify every tokenized line and convert the well-formed ones, in one pass.

    ``line_kind`` is ``empty`` (length 0, ignored), ``malformed`` (not exactly
    ``len(schema)`` fields) or ``parsed``.  Parsed lines bind fields to
    ``schema`` by position: an empty field is NULL; a non-empty field that
    fails its conversion becomes NULL and its name enters ``bad_fields``
    (schema order).  ``line`` and ``field_count`` are kept for malformed lines
    only.  Columns: ``file_name``, ``line_no``, ``line_kind``, ``line``,
    ``field_count``, the schema's columns, ``bad_fields``, then ``keep``, and
    ``bad_texts`` (what stood in the ``bad_fields``) if ``with_text``.
    """
    n = len(schema)
    kind = (
        F.when(F.lit(with_header) & (F.col("line_no") == 1), F.lit(HEADER))
        .when(F.length(F.col("line")) == 0, F.lit(EMPTY))
        .when(F.col("field_count") != n, F.lit(MALFORMED))
        .otherwise(F.lit(PARSED))
    )
    with_kind = tokens.withColumn("line_kind", kind)
    parsed = F.col("line_kind") == PARSED
    fields = with_kind.select(
        "file_name",
        "line_no",
        "line_kind",
        F.when(F.col("line_kind").isin(MALFORMED, HEADER), F.col("line")).alias("line"),
        F.when(F.col("line_kind") == MALFORMED, F.col("field_count")).alias("field_count"),
        *keep,
        F.when(parsed, F.col("_raw")).alias("_raw"),
    )
    typed = []
    failures, texts = [], []
    for i, field in enumerate(schema.fields):
        text = csv_field(F.col("_raw"), i)
        typed.append(_convert(text, field.dataType).alias(field.name))
        if not isinstance(field.dataType, T.StringType):
            failed = text.isNotNull() & _convert(text, field.dataType).isNull()
            failures.append(F.when(failed, F.lit(field.name)))
            texts.append(F.when(failed, text))
    bad = F.array_compact(F.array(*failures)) if failures else F.array().cast("array<string>")
    row = F.struct(
        F.col("file_name").alias("file_name"),
        F.col("line_no").alias("line_no"),
        F.col("line_kind").alias("line_kind"),
        F.col("line").alias("line"),
        F.col("field_count").alias("field_count"),
        *typed,
        F.when(parsed, bad).alias("bad_fields"),
        *[F.col(k).alias(k) for k in keep],
        *([F.when(parsed, F.array_compact(F.array(*texts))).alias("bad_texts")] if with_text else []),
    )
    # The row comes out of a one-element generator: filters on its columns
    # (line kind, row rules) then stay above it and cannot be pushed into the
    # scan, where they would repeat the CSV split once per referenced field.
    return fields.select(F.inline(F.array(row)))


def header_rows(staged: DataFrame) -> DataFrame:
    """Header lines of a staged table: ``file_name``, ``header``."""
    return staged.where(F.col("line_kind") == HEADER).select("file_name", F.col("line").alias("header"))


def files_with_staged_status(files: DataFrame, staged: DataFrame, expected_header: str = EXPECTED_HEADER, any_order: bool = False) -> DataFrame:
    """As :func:`files_with_status`, with headers read from a staged table."""
    return files.join(header_rows(staged), "file_name", "left").withColumn("status", _status(expected_header, any_order))


def malformed_rows(staged: DataFrame) -> DataFrame:
    """Malformed lines of a staged table: ``file_name``, ``line_no``, ``line``, ``field_count``."""
    return staged.where(F.col("line_kind") == MALFORMED).select("file_name", "line_no", "line", "field_count")


def parsed_rows(staged: DataFrame) -> DataFrame:
    """Parsed lines of a staged table, without the line-kind columns."""
    return staged.where(F.col("line_kind") == PARSED).drop("line_kind", "line", "field_count")


def with_lineage(batch: DataFrame, run_ts: dt.datetime, path_column: str = "file_path") -> DataFrame:
    """Add ``load_timestamp`` (one value for the run) and ``source_file`` (the
    file's full URI, taken from ``path_column``)."""
    return batch.withColumns(
        {
            "load_timestamp": F.lit(run_ts).cast(T.TimestampType()),
            "source_file": F.col(path_column),
        }
    )
