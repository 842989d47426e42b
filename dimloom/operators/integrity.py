"""Checks that a dimension's version history follows its rules, and repairs it.

Problems reported per key: ``null_key``, ``several_current``, ``no_current``,
``open_closed``, ``overlap`` and ``gap``.  The per-key counts are one grouped
aggregate.  The sequence checks (overlap and gap) compare each version with
its neighbours in start order; they use a window partitioned by key, whose
frames stream through the sorted versions without buffering a whole key.  A
key gains at most one version per load (the merge source has one row per
key), so the rows of one window partition are bounded by the number of loads,
not by the data volume, even for a key that is on a large share of the lines.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.operators.dimension import MergeSpec


def integrity_problems(dim: DataFrame, spec: MergeSpec = MergeSpec()) -> DataFrame:
    """One row per ``(key, problem)``; a single key column is expected."""
    if len(spec.keys) != 1:
        raise ValueError("integrity_problems expects a single key column")
    key = spec.keys[0]
    start, end, flag = F.col(spec.start), F.col(spec.end), F.col(spec.flag)
    cur = flag == F.lit(spec.current_value)
    closed = flag == F.lit(spec.closed_value)

    null_key = (
        dim.where(F.col(key).isNull())
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
        .select(F.lit(None).cast(dim.schema[key].dataType).alias(key), F.lit("null_key").alias("problem"))
    )

    keyed = dim.where(F.col(key).isNotNull()).select(
        key, start.alias("_s"), end.alias("_e"), cur.alias("_c"), closed.alias("_x")
    )
    # Versions in start order; on equal starts the earlier end comes first, open last.
    ordered = Window.partitionBy(key).orderBy(F.col("_s").asc_nulls_first(), F.col("_e").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    # An empty version [d, d) covers no day and so overlaps nothing.
    non_empty = F.col("_e").isNull() | (F.col("_e") > F.col("_s"))
    earlier_open = F.max(F.when(non_empty & F.col("_e").isNull(), F.lit(1))).over(before) == 1
    earlier_end = F.max(F.when(non_empty, F.col("_e"))).over(before)
    previous_end = F.lag("_e").over(ordered)
    seq = keyed.select(
        key,
        F.coalesce(F.col("_c"), F.lit(False)).alias("_c"),
        (
            (F.coalesce(F.col("_c"), F.lit(False)) & F.col("_e").isNotNull())
            | (F.coalesce(F.col("_x"), F.lit(False)) & F.col("_e").isNull())
        ).alias("_oc"),
        (non_empty & (F.coalesce(earlier_open, F.lit(False)) | F.coalesce(earlier_end > F.col("_s"), F.lit(False)))).alias("_ov"),
        (
            (F.row_number().over(ordered) > 1)
            & (previous_end.isNull() | F.coalesce(previous_end != F.col("_s"), F.lit(True)))
        ).alias("_gap"),
    )
    per_key = seq.groupBy(key).agg(
        F.count_if(F.col("_c")).alias("_ncur"),
        F.max(F.col("_oc").cast("int")).alias("_oc"),
        F.max(F.coalesce(F.col("_ov"), F.lit(False)).cast("int")).alias("_ov"),
        F.max(F.coalesce(F.col("_gap"), F.lit(False)).cast("int")).alias("_gap"),
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("_ncur") > 1, F.lit("several_current")),
            F.when(F.col("_ncur") == 0, F.lit("no_current")),
            F.when(F.col("_oc") == 1, F.lit("open_closed")),
            F.when(F.col("_ov") == 1, F.lit("overlap")),
            F.when(F.col("_gap") == 1, F.lit("gap")),
        )
    )
    keyed_problems = per_key.select(key, F.explode(problems).alias("problem"))
    return null_key.unionByName(keyed_problems)


def repaired_versions(dim: DataFrame, spec: MergeSpec = MergeSpec()) -> DataFrame:
    """``dim`` with each key's validity ranges made to follow one another.

    Rows that differ at most in their end or flag count once.  A version ends
    where the next one starts, and the last one is open and current.  Versions
    that share a start leave empty ranges.  Rows without a key are left out.
    Repairing twice changes nothing more.
    """
    data = [c for c in dim.columns if c not in spec.validity]
    present = reduce(and_, [F.col(k).isNotNull() for k in spec.keys])
    rows = dim.where(present).select(*data, spec.start).distinct()
    late = [c for c in ("load_timestamp",) if c in data]
    in_order = Window.partitionBy(*spec.keys).orderBy(spec.start, *late, *[c for c in data if c not in late])
    rows = rows.withColumn(spec.end, F.lead(spec.start).over(in_order))
    flag = F.when(F.col(spec.end).isNull(), F.lit(spec.current_value)).otherwise(F.lit(spec.closed_value))
    return rows.withColumn(spec.flag, flag).select(*dim.columns)
