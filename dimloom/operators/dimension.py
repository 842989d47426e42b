"""Slowly changing dimension merges.

A dimension holds one row per version of a business key, with validity columns
``[effective_start_date, effective_end_date)`` and an ``is_current`` flag.  A
merge takes a source with at most one row per key (see
:mod:`dimloom.operators.dedup`) and decides, for each pair of a source row and a
current target row of the same key, in this order (first match wins):

* no current target row (new key, or only closed versions): **insert**, the
  source row is opened;
* a type 2 column differs: **version**, the current row is closed at ``as_of``
  and the source row is opened (once per key, however many current rows);
* a type 1 column differs: **overwrite**, the source values replace the row but
  the target's validity columns stay;
* otherwise **keep** the target row.

Plan shape, chosen for very large dimensions and skewed keys:

* Closed history and NULL-key rows never enter the join; they are read with a
  pushed-down filter and unioned back unchanged.
* Current rows are hash-partitioned by key once.  A window over that same
  partitioning computes per-key facts (how many current rows, and the min, max
  and non-NULL count of each type 2 column) that tell, on any single pair,
  whether some current row of the key differs, so every joined row can be
  expanded on its own with ``inline`` and nothing is regrouped after the join.
* The source is joined with one full outer join; after deduplication it has one
  row per key, so the join itself is free of hot keys.

Every output row carries a ``_tag`` (``bypass``, ``keep``, ``closed``,
``opened``, ``inserted``, ``overwritten``) from which the merge counts and the
change views are read without another join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.compare import any_differs
from dimloom.schema import BUSINESS_KEYS, TYPE1_COLUMNS, TYPE2_COLUMNS

TAG_BYPASS = "bypass"
TAG_KEEP = "keep"
TAG_CLOSED = "closed"
TAG_OPENED = "opened"
TAG_INSERTED = "inserted"
TAG_OVERWRITTEN = "overwritten"


@dataclass(frozen=True)
class MergeSpec:
    """Keys, tracked columns and options of a merge.

    ``null_safe=False`` makes a NULL on either side never count as a change.
    ``keep_history=False`` drops, for a key that gets a new version, every
    target row except the current row being closed.
    """

    keys: tuple[str, ...] = BUSINESS_KEYS
    type1: tuple[str, ...] = TYPE1_COLUMNS
    type2: tuple[str, ...] = TYPE2_COLUMNS
    null_safe: bool = True
    keep_history: bool = True
    start: str = "effective_start_date"
    end: str = "effective_end_date"
    flag: str = "is_current"
    current_value: str = "Y"
    closed_value: str = "N"

    @property
    def validity(self) -> tuple[str, str, str]:
        return (self.start, self.end, self.flag)


def is_current(spec: MergeSpec = MergeSpec()) -> Column:
    """True for an open version; never NULL."""
    return F.coalesce(F.col(spec.flag) == F.lit(spec.current_value), F.lit(False))


def current_rows(target: DataFrame, spec: MergeSpec = MergeSpec()) -> DataFrame:
    """Rows whose flag is exactly the current value, NULL keys included."""
    return target.where(F.col(spec.flag) == F.lit(spec.current_value))


def as_of_view(target: DataFrame, day: dt.date, spec: MergeSpec = MergeSpec()) -> DataFrame:
    """Rows valid on ``day``: ``start <= day < end`` with a NULL end open."""
    d = F.lit(day)
    end = F.col(spec.end)
    return target.where((F.col(spec.start) <= d) & (end.isNull() | (end > d)))


def _keys_present(keys: Sequence[str]) -> Column:
    test = F.lit(True)
    for k in keys:
        test = test & F.col(k).isNotNull()
    return test


def _one_row_per_key(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``source``, failing when a key occurs twice: it would open two current versions.

    The join with the target needs the same partitioning and order.
    """
    repeated = _keys_present(keys) & (F.col("_copies") > 1)
    message = F.concat(F.lit("the merge source has several rows for the key "), F.to_json(F.struct(*keys)))
    counted = source.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return counted.where(F.when(repeated, F.raise_error(message).cast("boolean")).otherwise(True)).drop("_copies")


def _exists_differing(spec: MergeSpec) -> Column:
    """Whether some current target row of the pair's key differs from the
    source in a type 2 column, from the per-key window facts."""
    any_col = F.lit(False)
    for i, c in enumerate(spec.type2):
        v = F.col(f"_s.{c}")
        n, lo, hi = F.col(f"_n{i}"), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        ne_lo = F.coalesce(lo != v, F.lit(False))
        ne_hi = F.coalesce(hi != v, F.lit(False))
        if spec.null_safe:
            col_test = F.when(v.isNull(), n > 0).otherwise((n < F.col("_ncur")) | ne_lo | ne_hi)
        else:
            col_test = v.isNotNull() & (n > 0) & (ne_lo | ne_hi)
        any_col = any_col | col_test
    return (F.col("_ncur") > 0) & any_col


def merge_pairs(source: DataFrame, target: DataFrame, spec: MergeSpec = MergeSpec()) -> tuple[DataFrame, DataFrame]:
    """Join the source with the target rows it can change.

    Returns ``(pairs, bypass)``.  ``pairs`` has the key columns, ``_t`` (target
    row struct, NULL for a source-only row), ``_s`` (source row struct, NULL for
    a target-only row), ``_tc`` (target row is current), ``_rn`` (position of
    the target row in its key, current rows first), the per-key facts, and
    ``_v1``/``_v2`` (a type 1/type 2 column differs on this pair),
    ``_versioned`` (the key gets a new version) and ``_action``.  ``bypass``
    holds the target rows that cannot change.
    """
    keys = list(spec.keys)
    cur = is_current(spec)
    present = _keys_present(keys)
    if spec.keep_history:
        joinable = target.where(cur & present)
        bypass = target.where(~(cur & present))
    else:
        joinable = target.where(present)
        bypass = target.where(~present)

    per_key = Window.partitionBy(*keys).orderBy(F.col("_tc").desc())
    whole_key = per_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    facts = {"_ncur": F.sum(F.col("_tc").cast("int")).over(whole_key)}
    for i, c in enumerate(spec.type2):
        when_cur = F.when(F.col("_tc"), F.col(f"_t.{c}"))
        facts[f"_n{i}"] = F.count(when_cur).over(whole_key)
        facts[f"_lo{i}"] = F.min(when_cur).over(whole_key)
        facts[f"_hi{i}"] = F.max(when_cur).over(whole_key)
    facts["_rn"] = F.row_number().over(per_key)
    t = joinable.select(*keys, F.struct(*[F.col(c) for c in target.columns]).alias("_t"), cur.alias("_tc"))
    t = t.withColumns(facts)

    s = _one_row_per_key(source, keys).select(*keys, F.struct(*[F.col(c) for c in source.columns]).alias("_s"))
    pairs = t.join(s, keys, "full_outer")

    has_t = F.col("_t").isNotNull()
    has_s = F.col("_s").isNotNull()
    v1 = any_differs(spec.type1, "_t", "_s", spec.null_safe)
    v2 = any_differs(spec.type2, "_t", "_s", spec.null_safe)
    action = (
        F.when(~has_t, F.lit("insert"))
        .when(~has_s, F.lit("absent"))
        .when(~F.col("_tc"), F.lit("history"))
        .when(v2, F.lit("version"))
        .when(v1, F.lit("overwrite"))
        .otherwise(F.lit("keep"))
    )
    pairs = pairs.withColumns(
        {"_v1": has_t & has_s & v1, "_v2": has_t & has_s & v2, "_versioned": has_t & has_s & _exists_differing(spec)}
    ).withColumn("_action", action)
    return pairs, bypass


def _row(columns: Sequence[str], types: dict, values: dict[str, Column], tag: str) -> Column:
    return F.struct(
        *[values.get(c, F.lit(None)).cast(types[c]).alias(c) for c in columns],
        F.lit(tag).alias("_tag"),
    )


def expand_pairs(
    pairs: DataFrame,
    target_columns: Sequence[str],
    target_types: dict,
    source_columns: Sequence[str],
    as_of: dt.date,
    spec: MergeSpec = MergeSpec(),
) -> DataFrame:
    """Output rows of each joined pair, tagged, via one ``inline``."""
    validity = set(spec.validity)
    from_t = {c: F.col(f"_t.{c}") for c in target_columns}
    from_s = {c: F.col(f"_s.{c}") for c in target_columns if c in source_columns and c not in validity}

    opened = dict(from_s)
    opened[spec.start] = F.lit(as_of)
    opened[spec.end] = F.lit(None)
    opened[spec.flag] = F.lit(spec.current_value)

    closed = dict(from_t)
    early = F.raise_error(F.concat(F.lit(f"a version that starts after {as_of} cannot end then; it starts on "), F.col(f"_t.{spec.start}").cast("string")))
    closed[spec.end] = F.when(F.col(f"_t.{spec.start}") > F.lit(as_of), early.cast("date")).otherwise(F.lit(as_of))
    closed[spec.flag] = F.lit(spec.closed_value)

    overwritten = dict(from_s)
    for c in spec.validity:
        overwritten[c] = F.col(f"_t.{c}")

    action = F.col("_action")
    versioned = F.col("_versioned")
    drop_rest = versioned if not spec.keep_history else F.lit(False)

    def row(values: dict[str, Column], tag: str) -> Column:
        return _row(target_columns, target_types, values, tag)

    target_out = (
        F.when(action == "insert", F.lit(None))
        .when(action == "version", row(closed, TAG_CLOSED))
        .when(drop_rest, F.lit(None))
        .when(action == "overwrite", row(overwritten, TAG_OVERWRITTEN))
        .otherwise(row(from_t, TAG_KEEP))
    )
    has_t = F.col("_t").isNotNull()
    has_s = F.col("_s").isNotNull()
    no_current = ~has_t | (F.col("_ncur") == 0)
    opens = ~has_t | (has_s & (F.col("_rn") == 1) & ((F.col("_ncur") == 0) | versioned))
    opened_out = F.when(opens, F.when(no_current, row(opened, TAG_INSERTED)).otherwise(row(opened, TAG_OPENED)))
    return pairs.select(F.inline(F.array_compact(F.array(target_out, opened_out))))


def merge_tagged(
    source: DataFrame,
    target: DataFrame,
    as_of: dt.date,
    spec: MergeSpec = MergeSpec(),
) -> DataFrame:
    """The merged dimension with a ``_tag`` column telling what happened to each row."""
    pairs, bypass = merge_pairs(source, target, spec)
    types = {f.name: f.dataType for f in target.schema.fields}
    rows = expand_pairs(pairs, target.columns, types, source.columns, as_of, spec)
    return bypass.withColumn("_tag", F.lit(TAG_BYPASS)).unionByName(rows)


def merge(source: DataFrame, target: DataFrame, as_of: dt.date, spec: MergeSpec = MergeSpec()) -> DataFrame:
    """The merged dimension: the target's columns, one row per version."""
    return merge_tagged(source, target, as_of, spec).drop("_tag")


def merge_counts(tagged: DataFrame) -> DataFrame:
    """One row of counts from a tagged merge: ``rows_inserted`` (new keys),
    ``rows_updated`` (current rows closed), ``rows_overwritten``."""
    tag = F.col("_tag")
    return tagged.agg(
        F.count_if(tag == TAG_INSERTED).cast("bigint").alias("rows_inserted"),
        F.count_if(tag == TAG_CLOSED).cast("bigint").alias("rows_updated"),
        F.count_if(tag == TAG_OVERWRITTEN).cast("bigint").alias("rows_overwritten"),
    )


def upsert_tagged(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str] = BUSINESS_KEYS,
    tracked: Sequence[str] = TYPE1_COLUMNS,
    null_safe: bool = True,
) -> DataFrame:
    """Type 1 upsert with a ``_tag`` column (``bypass``, ``keep``, ``updated``, ``inserted``).

    A target row whose key has a source row differing in a tracked column is
    replaced whole by the source row; other target rows stay; source rows with
    no target row are added.  NULL keys never match.  Output columns are the
    target's.
    """
    keys = list(keys)
    present = _keys_present(keys)
    bypass = target.where(~present)
    t = target.where(present).select(*keys, F.struct(*[F.col(c) for c in target.columns]).alias("_t"))
    s = _one_row_per_key(source, keys).select(*keys, F.struct(*[F.col(c) for c in source.columns]).alias("_s"))
    pairs = t.join(s, keys, "full_outer")
    types = {f.name: f.dataType for f in target.schema.fields}
    from_t = {c: F.col(f"_t.{c}") for c in target.columns}
    from_s = {c: F.col(f"_s.{c}") for c in target.columns if c in source.columns}
    changed = any_differs(tracked, "_t", "_s", null_safe)
    row = (
        F.when(F.col("_t").isNull(), _row(target.columns, types, from_s, TAG_INSERTED))
        .when(F.col("_s").isNull(), _row(target.columns, types, from_t, TAG_KEEP))
        .when(changed, _row(target.columns, types, from_s, "updated"))
        .otherwise(_row(target.columns, types, from_t, TAG_KEEP))
    )
    out = pairs.select(row.alias("_r")).select("_r.*")
    return bypass.withColumn("_tag", F.lit(TAG_BYPASS)).unionByName(out)


def upsert(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str] = BUSINESS_KEYS,
    tracked: Sequence[str] = TYPE1_COLUMNS,
    null_safe: bool = True,
) -> DataFrame:
    """Type 1 upsert; see :func:`upsert_tagged`."""
    return upsert_tagged(source, target, keys, tracked, null_safe).drop("_tag")


def union_evolving(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column missing on one side is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
