"""Cleansing steps applied to the valid batch before a merge.

Each step is a plain DataFrame function; :func:`cleanse` runs the configured
ones in a fixed order: duplicates, trimming, lower-casing, NULL filling, the
threshold filter and value labels.  Duplicates are judged before trimming, so
rows that differ only in outer spaces both survive.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.functions.bands import label_bands
from dimloom.operators.dedup import first_per_group


def remove_duplicates(df: DataFrame, columns: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``columns`` tuple (NULLs equal): the one first by ``order``."""
    return first_per_group(df, columns, order)


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces (U+0020 only) from ``columns``.

    Tabs and inner spaces stay; NULL stays NULL; spaces only become ``""``.
    """
    return df.withColumns({c: F.trim(F.col(c)) for c in columns})


def lower_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lower-case ``columns`` by the Unicode case mapping; NULL stays NULL."""
    return df.withColumns({c: F.lower(F.col(c)) for c in columns})


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each column with its value; empty strings are not NULL."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def threshold_filter(df: DataFrame, column: str, threshold: float | int, strict: bool = True) -> DataFrame:
    """Keep rows whose ``column`` is above ``threshold`` (``>=`` when not strict)."""
    c = F.col(column)
    return df.where(c > F.lit(threshold) if strict else c >= F.lit(threshold))


def revenue_labels(
    df: DataFrame,
    column: str,
    high: float | int,
    medium: float | int,
    output: str = "revenue_label",
) -> DataFrame:
    """``HIGH`` from ``high``, ``MEDIUM`` from ``medium``, else ``LOW``; NULL stays NULL."""
    return df.withColumn(output, label_bands(F.col(column), [("HIGH", high), ("MEDIUM", medium)], "LOW"))


@dataclass(frozen=True)
class CleanseSpec:
    """Which cleansing steps run, with their parameters.  Empty means off."""

    remove_duplicates: bool = False
    duplicate_columns: tuple[str, ...] = ()
    trim: tuple[str, ...] = ()
    lower: tuple[str, ...] = ()
    fill: Mapping[str, object] = field(default_factory=dict)
    threshold: tuple[str, float] | None = None
    threshold_strict: bool = True
    labels: tuple[str, float, float] | None = None


def cleanse(df: DataFrame, spec: CleanseSpec, first_order: Sequence[Column] = ()) -> DataFrame:
    """Apply the steps of ``spec`` in order.  ``first_order`` decides which copy
    of a duplicate survives (the smallest)."""
    out = df
    if spec.remove_duplicates:
        out = remove_duplicates(out, spec.duplicate_columns, first_order)
    if spec.trim:
        out = trim_columns(out, spec.trim)
    if spec.lower:
        out = lower_columns(out, spec.lower)
    if spec.fill:
        out = fill_nulls(out, spec.fill)
    if spec.threshold is not None:
        out = threshold_filter(out, spec.threshold[0], spec.threshold[1], spec.threshold_strict)
    if spec.labels is not None:
        out = revenue_labels(out, *spec.labels)
    return out
