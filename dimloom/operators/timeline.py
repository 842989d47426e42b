"""Questions about all visits over time, not just each key's current version.

Visits come from new batch rows and from a dimension, closed versions included,
so the same visit is often there more than once; one row counts for each.  The
windows here run over one row per key and day, so a key's share is bounded by
the calendar, however many rows it has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.compare import differs
from dimloom.operators.dedup import latest_per_group
from dimloom.schema import TOTAL_TYPE, VISIT_COLUMNS

# What decides between rows of one visit, strongest first: a new row before any
# dimension row, then the latest arrival, then the latest version.
_ORDER = ("_new", "arrived_at", "file_name", "line_no", "effective_start_date", "load_timestamp")


def one_row_per_visit(batch: DataFrame, dimension: DataFrame, visit: Sequence[str] = ("patient_id", "visit_date"), **extra: Column) -> DataFrame:
    """One row of VISIT_COLUMNS per distinct ``visit`` tuple (NULLs equal) of both inputs.

    ``batch`` has the file's arrival time (``arrived_at``) beside its line.
    ``extra`` adds columns that ``visit`` may name.
    """
    new = batch.select(*VISIT_COLUMNS, "arrived_at", "file_name", "line_no", F.lit(1).alias("_new"))
    old = dimension.select(*VISIT_COLUMNS, "effective_start_date", "load_timestamp", F.lit(0).alias("_new"))
    rows = new.unionByName(old, allowMissingColumns=True).withColumns(extra)
    order = [F.col(c) for c in _ORDER] + [F.col(c) for c in VISIT_COLUMNS if c not in visit]
    return latest_per_group(rows, visit, order).select(*VISIT_COLUMNS)


def history_by_event(visits: DataFrame, key: str = "patient_id", day: str = "visit_date", tracked: str = "treatment_cost") -> DataFrame:
    """Versions of each key by the day of its visits instead of the day they were loaded.

    A key's first visit opens a version, and so does each later one whose
    ``tracked`` value differs from that of the visit before.  ``visits`` has one row per key and day.
    """
    in_order = Window.partitionBy(key).orderBy(day)
    opens = (F.row_number().over(in_order) == 1) | differs(F.col(tracked), F.lag(tracked).over(in_order))
    versions = visits.withColumn("_opens", opens).where("_opens").drop("_opens")
    end = F.lead(day).over(in_order)
    return versions.withColumn("effective_end_date", end).select(
        *visits.columns,
        F.col(day).alias("effective_start_date"),
        "effective_end_date",
        F.when(F.col("effective_end_date").isNull(), F.lit("Y")).otherwise(F.lit("N")).alias("is_current"),
    )


def readmission_rates(visits: DataFrame, days: int = 30) -> DataFrame:
    """Per hospital: discharges, how many of their patients were admitted again, at any
    hospital, 1 to ``days`` days later, and the share.  ``visits`` has one row per patient and day."""
    later = Window.partitionBy("patient_id").orderBy(F.unix_date("visit_date")).rangeBetween(1, days)
    again = F.coalesce(F.max(F.col("order_status") == "admitted").over(later), F.lit(False))
    discharges = visits.withColumn("_again", again).where("order_status = 'discharged'")
    found = discharges.groupBy(F.trim("hospital_name").alias("hospital_name")).agg(
        F.count(F.lit(1)).alias("discharges"), F.count_if("_again").alias("readmitted")
    )
    return found.withColumn("readmission_rate", F.col("readmitted").cast("double") / F.col("discharges"))


def exact_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """The exact median of ``value`` per ``group`` (NULL is a group): the mean of the two
    middle values where their number is even.

    Equal values are counted first, so a window passes over distinct values only.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(group).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A value is a middle one if at least half of all values are at most, and at least, this value.
    placed = counts.withColumns({"_low": F.sum("_n").over(upto), "_high": F.sum("_n").over(down)})
    total = F.col("_low") + F.col("_high") - F.col("_n")
    middle = placed.where((2 * F.col("_low") >= total) & (2 * F.col("_high") >= total))
    return middle.groupBy(group).agg(((F.min(value) + F.max(value)) / 2).cast("decimal(19,3)").alias("median"))


def unusual_values(rows: DataFrame, usual: DataFrame, group: str, value: str, factor: int) -> DataFrame:
    """``rows`` whose ``value`` is over ``factor`` times their group's ``usual`` median or under its ``factor``-th part."""
    usual = usual.select(F.col(group).alias("_group"), F.col("median").alias("usual_cost"))
    v, u = F.col(value), F.col("usual_cost")
    return rows.join(usual, F.col(group).eqNullSafe(F.col("_group"))).where((v > u * factor) | (v * factor < u)).drop("_group")


def revenue_at_dates(dimension: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """What a monthly revenue report stated at each of ``dates`` (ascending), and the change since the date before.

    Columns: ``as_of``, ``month`` of the visit, ``monthly_revenue``, ``change``.
    Rows that are valid on the same dates are added up first; each sum then
    counts on its dates, and once more as what the date after it starts from.
    """
    def first_from(day: Column) -> Column:  # position of the first date that is not before ``day``
        return F.coalesce(*[F.when(day <= F.lit(d), F.lit(i)) for i, d in enumerate(dates)], F.lit(len(dates)))

    end = F.col("effective_end_date")
    spans = dimension.groupBy(
        F.date_format("visit_date", "yyyy-MM").alias("month"),
        first_from(F.col("effective_start_date")).alias("_from"),
        F.when(end.isNull(), F.lit(len(dates))).otherwise(first_from(end)).alias("_to"),
    ).agg(F.sum("treatment_cost").alias("_sum")).where("_from < _to")
    last = F.least(F.col("_to"), F.lit(len(dates) - 1))
    at = spans.withColumn("_at", F.explode(F.sequence("_from", last)))
    now, before = F.sum(F.when(F.col("_at") < F.col("_to"), F.col("_sum"))), F.sum(F.when(F.col("_at") > F.col("_from"), F.col("_sum")))
    zero = F.lit(0)
    return at.groupBy(F.element_at(F.array(*map(F.lit, dates)), F.col("_at") + 1).alias("as_of"), "month").agg(
        now.cast(TOTAL_TYPE).alias("monthly_revenue"), (F.coalesce(now, zero) - F.coalesce(before, zero)).cast(TOTAL_TYPE).alias("change")
    )
