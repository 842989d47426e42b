"""Change tests between two versions of a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(left: Column, right: Column, null_safe: bool = True) -> Column:
    """True when the two values differ.

    Null-safe: NULL against a value differs and NULL against NULL does not.
    Otherwise (``null_safe=False``) a NULL on either side never counts as a
    change, which is how a plain ``!=`` behaves inside a filter.
    """
    if null_safe:
        return ~left.eqNullSafe(right)
    return F.coalesce(left != right, F.lit(False))


def any_differs(
    columns: Sequence[str],
    left: str,
    right: str,
    null_safe: bool = True,
) -> Column:
    """OR of :func:`differs` over ``columns`` of two struct columns.

    An empty column list means no change.
    """
    test = F.lit(False)
    for c in columns:
        test = test | differs(F.col(f"{left}.{c}"), F.col(f"{right}.{c}"), null_safe)
    return test
