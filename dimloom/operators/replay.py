"""Replay many days of loads into a dimension in one set-based pass.

Equivalent to merging each day's rows (one row per key and day) into the
dimension day after day, but computed with windows over one row per key and
day instead of one full merge per day.

Why one pass suffices: after any day's merge, every open row of a key carries
that day's source values in all tracked columns (a new version copies them,
an overwrite copies them, and a kept row already equals them).  So from the
second day of a key on, the action depends only on the previous day's source
row and this day's row; only the first day meets the target, which is an
ordinary merge (:func:`dimloom.operators.dimension.merge_pairs`).

Per key and day the action is ``version`` (a type 2 column differs from the
previous day), ``overwrite`` (a type 1 column differs) or ``keep``.  Versions
cut the days of a key into segments; a segment's row ends up with the values
of its last opening or overwriting day and is closed at the next segment's
start.  Target rows kept or overwritten on the first day take the values of
later overwrites until the key's first later version closes them.

All windows are partitioned by key over one row per key and day, so their size
is bounded by the number of days replayed, whatever a key's share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.compare import any_differs
from dimloom.operators.dimension import (
    TAG_BYPASS,
    TAG_CLOSED,
    TAG_INSERTED,
    TAG_KEEP,
    TAG_OPENED,
    TAG_OVERWRITTEN,
    MergeSpec,
    merge_pairs,
)

OPENING = ("first", "version")


def day_actions(source_days: DataFrame, day: str, spec: MergeSpec) -> DataFrame:
    """One row per key and day: ``_d``, ``_r`` (the row), ``_a`` (``first``,
    ``version``, ``overwrite`` or ``keep`` against the previous day) and
    ``_seg`` (segment number)."""
    keys = list(spec.keys)
    cols = [c for c in source_days.columns if c != day]
    by_day = Window.partitionBy(*keys).orderBy("_d")
    rows = source_days.select(*keys, F.col(day).alias("_d"), F.struct(*[F.col(c) for c in cols]).alias("_r"))
    rows = rows.withColumn("_p", F.lag("_r").over(by_day))
    action = (
        F.when(F.col("_p").isNull(), F.lit("first"))
        .when(any_differs(spec.type2, "_p", "_r", spec.null_safe), F.lit("version"))
        .when(any_differs(spec.type1, "_p", "_r", spec.null_safe), F.lit("overwrite"))
        .otherwise(F.lit("keep"))
    )
    rows = rows.withColumn("_a", action)
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_seg", F.sum(F.col("_a").isin(*OPENING).cast("int")).over(upto)).drop("_p")


def day_segments(source_days: DataFrame, day: str, spec: MergeSpec) -> DataFrame:
    """One row per key and segment: ``_seg`` (1-based), ``_start``, ``_end``
    (next segment's start or NULL), ``_open`` (the opening day's row),
    ``_content`` (row of the last opening or overwriting day), ``_ow`` (row of
    the last overwriting day, NULL if none), ``_events`` (overwrite days)."""
    keys = list(spec.keys)
    rows = day_actions(source_days, day, spec)
    a = F.col("_a")
    segs = rows.groupBy(*keys, "_seg").agg(
        F.min("_d").alias("_start"),
        F.min_by("_r", "_d").alias("_open"),
        F.max_by("_r", F.when(a != "keep", F.col("_d"))).alias("_content"),
        F.max_by("_r", F.when(a == "overwrite", F.col("_d"))).alias("_ow"),
        F.count_if(a == "overwrite").alias("_events"),
    )
    by_seg = Window.partitionBy(*keys).orderBy("_seg")
    return segs.withColumn("_end", F.lead("_start").over(by_seg))


def replay_tagged(source_days: DataFrame, target: DataFrame, day: str, spec: MergeSpec = MergeSpec()) -> DataFrame:
    """The dimension after merging ``source_days`` day by day, with ``_tag``,
    ``_day`` (the day a row was opened or first overwritten) and ``_closed``
    (the day the replay closed it) for per-day counts, both NULL for untouched
    rows, and ``_live`` (open during the key's first replayed segment, so
    touched by that segment's later overwrites).

    ``source_days`` has one row per key and ``day``, with the columns the
    opened rows take (visit and lineage columns).  History is always kept.
    """
    if not spec.keep_history:
        raise ValueError("replay keeps all history")
    segs = day_segments(source_days, day, spec)
    # The keys come from the grouping, which keeps the rows dealt by them for the merge.
    opening = [F.col(f"_open.{c}") for c in source_days.columns if c != day and c not in spec.keys]
    first = segs.where(F.col("_seg") == 1).select(*spec.keys, *opening, "_start", "_end", "_content", "_ow")
    pairs, bypass = merge_pairs(first, target, spec)
    cols = target.columns
    types = {f.name: f.dataType for f in target.schema.fields}
    validity = set(spec.validity)
    src_cols = [c for c in source_days.columns if c != day]
    data_cols = [c for c in cols if c not in validity and c in src_cols]

    def values_from(struct: str) -> dict[str, Column]:
        return {c: F.col(f"{struct}.{c}") for c in data_cols}

    t = {c: F.col(f"_t.{c}") for c in cols}
    d1, end = F.col("_s._start"), F.col("_s._end")
    action = F.col("_action")

    closed = dict(t)
    closed[spec.end] = d1
    closed[spec.flag] = F.lit(spec.closed_value)

    # A row that survives the first day: later overwrites replace its values,
    # the key's next version closes it.
    overwrite_first = action == "overwrite"
    later_ow = F.col("_s._ow").isNotNull()
    survivor = dict(t)
    for c in data_cols:
        survivor[c] = (
            F.when(later_ow, F.col(f"_s._ow.{c}"))
            .when(overwrite_first, F.col(f"_s.{c}"))
            .otherwise(F.col(f"_t.{c}"))
        )
    survivor[spec.end] = F.coalesce(end, F.col(f"_t.{spec.end}"))
    survivor[spec.flag] = F.when(end.isNotNull(), F.lit(spec.closed_value)).otherwise(F.col(f"_t.{spec.flag}"))
    survivor_tag = F.when(overwrite_first | later_ow, F.lit(TAG_OVERWRITTEN)).otherwise(F.lit(TAG_KEEP))

    opened = values_from("_s._content")
    opened[spec.start] = d1
    opened[spec.end] = end
    opened[spec.flag] = F.when(end.isNull(), F.lit(spec.current_value)).otherwise(F.lit(spec.closed_value))

    def out(values: dict[str, Column], tag: Column, when_day: Column, closed_day: Column, live: bool = False) -> Column:
        return F.struct(
            *[values.get(c, F.lit(None)).cast(types[c]).alias(c) for c in cols],
            tag.alias("_tag"),
            when_day.cast("date").alias("_day"),
            closed_day.cast("date").alias("_closed"),
            F.lit(live).alias("_live"),
        )

    target_out = (
        F.when(action == "insert", F.lit(None))
        .when(action == "absent", out(t, F.lit(TAG_KEEP), F.lit(None), F.lit(None)))
        .when(action == "version", out(closed, F.lit(TAG_CLOSED), d1, d1))
        .otherwise(out(survivor, survivor_tag, F.when(overwrite_first, d1), end, live=True))
    )
    has_t = F.col("_t").isNotNull()
    has_s = F.col("_s").isNotNull()
    no_current = ~has_t | (F.col("_ncur") == 0)
    opens = ~has_t | (has_s & (F.col("_rn") == 1) & ((F.col("_ncur") == 0) | F.col("_versioned")))
    opened_tag = F.when(no_current, F.lit(TAG_INSERTED)).otherwise(F.lit(TAG_OPENED))
    opened_out = F.when(opens, out(opened, opened_tag, d1, end, live=True))
    first_rows = pairs.select(F.inline(F.array_compact(F.array(target_out, opened_out))))

    later = segs.where(F.col("_seg") > 1)
    later_values = {c: F.col(f"_content.{c}") for c in data_cols}
    later_values[spec.start] = F.col("_start")
    later_values[spec.end] = F.col("_end")
    later_values[spec.flag] = F.when(F.col("_end").isNull(), F.lit(spec.current_value)).otherwise(
        F.lit(spec.closed_value)
    )
    later_rows = later.select(
        *[later_values.get(c, F.lit(None)).cast(types[c]).alias(c) for c in cols],
        F.lit(TAG_OPENED).alias("_tag"),
        F.col("_start").alias("_day"),
        F.col("_end").alias("_closed"),
        F.lit(False).alias("_live"),
    )
    untouched = bypass.withColumns(
        {
            "_tag": F.lit(TAG_BYPASS),
            "_day": F.lit(None).cast("date"),
            "_closed": F.lit(None).cast("date"),
            "_live": F.lit(False),
        }
    )
    return untouched.unionByName(first_rows).unionByName(later_rows)


def replay(source_days: DataFrame, target: DataFrame, day: str, spec: MergeSpec = MergeSpec()) -> DataFrame:
    """The dimension after merging ``source_days`` day by day (see :func:`replay_tagged`)."""
    return replay_tagged(source_days, target, day, spec).drop("_tag", "_day", "_closed", "_live")
