"""Strict text-to-type conversions.

Each returns NULL when the text does not follow its rule; callers compare the
result with the input to record which non-empty fields failed.  All use
``try_`` built-ins, so they never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def strict_bigint(text: Column) -> Column:
    """Outer spaces removed, then 1 to 19 digits (leading zeros allowed) within bigint range."""
    t = F.trim(text)
    return F.when(t.rlike("^[0-9]{1,19}$"), t.try_cast(T.LongType()))


def strict_date(text: Column) -> Column:
    """Exactly ``yyyy-MM-dd`` and a real calendar date (years 0001 to 9999)."""
    ok = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & ~text.startswith("0000")
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def strict_decimal(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Outer spaces removed, optional minus, digits, optionally a point and up to ``scale`` digits.

    A value too large for ``decimal(precision, scale)`` also fails.
    """
    t = F.trim(text)
    pattern = "^-?[0-9]+$" if scale == 0 else f"^-?[0-9]+(\\.[0-9]{{1,{scale}}})?$"
    return F.when(t.rlike(pattern), t.try_cast(T.DecimalType(precision, scale)))
