"""Pick one row per group by an ordering.

Both functions are one grouped aggregate with ``max``/``min`` over a struct of
the row that starts with the ordering.  Spark combines it map-side before the
shuffle, so a group holding a large share of the rows is reduced in every task
before it meets the others.  No value travels twice: the struct leaves out the
group columns, and columns that order the rows stand in it once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, group: Sequence[str], order: Sequence[Column], latest: bool, rows: str | None = None) -> DataFrame:
    ordering = df.select(*order).columns
    row = F.struct(*order, *[F.col(c) for c in df.columns if c not in group and c not in ordering])
    agg = F.max(row) if latest else F.min(row)
    # Group columns come from the grouping itself, not from the struct, so the
    # result keeps its hash partitioning on them and a following join or
    # aggregate on the same columns needs no new shuffle.
    picked = df.groupBy(*group).agg(agg.alias("_row"), *([F.count(F.lit(1)).alias(rows)] if rows else []))
    return picked.select(*[F.col(c) if c in group else F.col(f"_row.{c}").alias(c) for c in df.columns], *([rows] if rows else []))


def latest_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], rows: str | None = None) -> DataFrame:
    """The row with the greatest ``order`` tuple in each group; columns unchanged.

    An entry of ``order`` that is named like a column of ``df`` must be that
    column.  Between rows with equal tuples the other columns decide, so they
    must be of types that Spark can order (no maps).  ``rows`` names a further
    column for the number of rows of the group.
    """
    return _pick(df, group, order, latest=True, rows=rows)


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the smallest ``order`` tuple in each group (see :func:`latest_per_group`).

    Grouping treats NULLs as equal, so rows equal in ``group`` with NULLs in the
    same places fall together.
    """
    return _pick(df, group, order, latest=False)
