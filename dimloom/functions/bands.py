"""Value bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_bands(value: Column, bands: Sequence[tuple[str, float | int]], default: str) -> Column:
    """Label of the first band whose lower bound ``value`` reaches, else ``default``.

    ``bands`` lists ``(label, lower_bound)`` from the highest bound down.  A NULL
    value gives a NULL label.
    """
    expr = None
    for label, bound in bands:
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return F.when(value.isNotNull(), expr)
