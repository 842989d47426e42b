"""Grouped and running-total reports.

Grouped reports are one hash aggregate each (combined map-side).  The running
total never sends detail rows to a single task: it sums the measure per order
value first (one row per distinct date), runs the cumulative window over those
few rows, and joins the totals back on the order value with NULL-safe
equality.  Rows sharing an order value share one total, exactly as a RANGE
window frame would give.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.schema import TOTAL_TYPE
from dimloom.session import scratch_path


def total_by(df: DataFrame, group: str | Column, measure: str, output: str) -> DataFrame:
    """Sum of ``measure`` per ``group`` value, largest first (NULL last).

    Group values are used as stored; NULL is one group.  The sum skips NULLs
    and is NULL when every value of a group is NULL.
    """
    g = F.col(group) if isinstance(group, str) else group
    name = group if isinstance(group, str) else None
    out = df.groupBy(g.alias(name) if name else g).agg(F.sum(measure).cast(TOTAL_TYPE).alias(output))
    return out.orderBy(F.col(output).desc_nulls_last(), out.columns[0])


def count_by(df: DataFrame, group: str, output: str) -> DataFrame:
    """Rows per ``group`` value, most first."""
    out = df.groupBy(group).agg(F.count(F.lit(1)).cast("bigint").alias(output))
    return out.orderBy(F.col(output).desc(), F.col(group).asc_nulls_last())


def total_by_month(df: DataFrame, date_column: str, measure: str, output: str, month: str = "month") -> DataFrame:
    """Sum of ``measure`` per ``yyyy-MM`` of ``date_column``, oldest first, NULL first.

    Months without rows are absent.
    """
    out = df.groupBy(F.date_format(F.col(date_column), "yyyy-MM").alias(month)).agg(
        F.sum(measure).cast(TOTAL_TYPE).alias(output)
    )
    return out.orderBy(F.col(month).asc_nulls_first())


def running_total(df: DataFrame, order_column: str, measure: str, output: str) -> DataFrame:
    """Every row of ``df`` plus the sum of ``measure`` over all rows whose
    ``order_column`` is at most this row's (NULL sorts first; equal values share
    one total).

    The cumulative window runs over one row per distinct order value, which is
    bounded by the number of distinct values (days, for a date), not by the row
    count.  Those few rows are broadcast to be joined back, so the detail rows are not shuffled.
    """
    per_value = df.groupBy(F.col(order_column).alias("_ov")).agg(F.sum(measure).alias("_total"))
    upto = Window.orderBy(F.col("_ov").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = per_value.select("_ov", F.sum("_total").over(upto).cast(TOTAL_TYPE).alias(output))
    joined = df.join(F.broadcast(cumulative), F.col(order_column).eqNullSafe(F.col("_ov")), "left")
    return joined.drop("_ov")


def numbered(rows: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """``rows`` with their 1-based ``position`` within ``group`` by ``order``.

    The rows are sorted across all tasks and saved with ids that grow in that
    order.  A position then follows from the rows of its group in earlier tasks,
    of which only the counts are summed, so no task ranks a whole group.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "sorted-rows")
    rows.orderBy(group, *order).withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    ordered = spark.read.parquet(path).withColumn("_task", F.shiftright("_id", 33))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = ordered.groupBy(group, "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    tasks = tasks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    position = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return ordered.join(tasks, [group, "_task"]).select(*rows.columns, position.cast("int").alias("position"))


def grouped_report_positions(df: DataFrame) -> DataFrame:
    """The four grouped visit reports of ``df`` in one table with positions.

    Descending reports order by value (NULL last) then group value (NULL
    last); the monthly report orders by month, NULL first.
    """

    def row(report: str, value: str) -> Column:
        return F.struct(F.lit(report).alias("report"), F.col("group_value").cast("string").alias("group_value"), F.col(value).cast(TOTAL_TYPE).alias("value"))

    def totals(group: Column, *reports: tuple[str, str]) -> DataFrame:
        groups = df.groupBy(group.alias("group_value")).agg(F.sum("treatment_cost").alias("revenue"), F.count(F.lit(1)).alias("visits"))
        return groups.select(F.inline(F.array(*[row(*report) for report in reports])))

    out = totals(F.col("doctor_name"), ("doctor_revenue", "revenue"), ("doctor_visits", "visits"))
    out = out.unionByName(totals(F.col("disease"), ("disease_revenue", "revenue")))
    out = out.unionByName(totals(F.date_format("visit_date", "yyyy-MM"), ("monthly_revenue", "revenue")))
    by_month, group = F.col("report") == "monthly_revenue", F.col("group_value")
    return numbered(out, "report", [(by_month & group.isNull()).desc(), F.when(~by_month, F.col("value")).desc_nulls_last(), group.asc_nulls_last()])
