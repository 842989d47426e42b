"""Data-quality rules and checks.

Two kinds of rule work together:

* Row rules decide which rows may enter the dimension.  A row is valid when it
  passes every row rule; a rule whose test is NULL counts as failed.  Invalid
  rows go to quarantine with the names of the rules they fail.
* Checks summarise a batch into one result row each
  (``TEST_NAME, FIELD_NAME, STATUS, FAILED_COUNT``).  A check fails when its
  count is above zero; a failed check never stops a load.

All count checks are computed in one aggregate pass; each uniqueness check adds
one grouped aggregate, which Spark combines map-side before shuffling, so a key
that holds a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.schema import ACCEPTED_STATUSES, BUSINESS_KEYS, COST_TYPE, DQ_RESULT_SCHEMA


@dataclass(frozen=True)
class RowRule:
    """A rule a row must pass; ``passes`` NULL counts as a failure."""

    name: str
    passes: Column


@dataclass(frozen=True)
class Check:
    """A batch-level check.

    ``kind`` is ``"count"`` (rows for which ``failing`` is true; NULL is not
    counted) or ``"unique"`` (distinct values of ``field`` on two or more rows;
    NULL values form one group).
    """

    test_name: str
    field: str
    kind: str
    failing: Column | None = None


def visit_row_rules(
    statuses: Sequence[str] = ACCEPTED_STATUSES, keys: Sequence[str] = BUSINESS_KEYS
) -> list[RowRule]:
    """Row rules of the visit batch, in the order their names are reported.

    Every key column must have a value: a row without one matches no version,
    so each load that brings it would insert it again.
    """
    return [
        *[RowRule(f"{key.upper()}_NULL_TEST", F.col(key).isNotNull()) for key in keys if key != "patient_name"],
        RowRule("PATIENT_NAME_NULL_TEST", F.col("patient_name").isNotNull()),
        RowRule("TREATMENT_COST_POSITIVE_TEST", F.col("treatment_cost") >= 0),
        RowRule("ORDER_STATUS_VALIDATION", F.col("order_status").isin(list(statuses))),
        RowRule("FIELD_TYPE_TEST", F.size(F.col("bad_fields")) == 0),
    ]


def visit_checks(statuses: Sequence[str] = ACCEPTED_STATUSES, count_nulls: bool = False) -> list[Check]:
    """The four visit checks.

    With ``count_nulls`` a NULL status or cost counts as a failure, so the
    checks agree with the rows the row rules reject.
    """
    status = F.col("order_status")
    cost = F.col("treatment_cost")
    bad_status = ~status.isin(list(statuses))
    bad_cost = cost < 0
    if count_nulls:
        bad_status = status.isNull() | bad_status
        bad_cost = cost.isNull() | bad_cost
    return [
        Check("PATIENT_ID_UNIQUE_TEST", "patient_id", "unique"),
        Check("PATIENT_NAME_NULL_TEST", "patient_name", "count", F.col("patient_name").isNull()),
        Check("ORDER_STATUS_VALIDATION", "order_status", "count", bad_status),
        Check("TREATMENT_COST_POSITIVE_TEST", "treatment_cost", "count", bad_cost),
    ]


def _all_pass(rules: Sequence[RowRule]) -> Column:
    test = F.lit(True)
    for rule in rules:
        test = test & F.coalesce(rule.passes, F.lit(False))
    return test


def is_valid(rules: Sequence[RowRule]) -> Column:
    """True when a row passes every rule."""
    return _all_pass(rules)


def failed_rules(rules: Sequence[RowRule]) -> Column:
    """Names of the rules a row fails, in rule order (empty when valid)."""
    names = [F.when(~F.coalesce(rule.passes, F.lit(False)), F.lit(rule.name)) for rule in rules]
    return F.array_compact(F.array(*names))


def valid_rows(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Rows passing every rule, columns unchanged."""
    return df.where(is_valid(rules))


def quarantine_rows(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Rows failing at least one rule, plus ``failed_rules``."""
    return df.where(~is_valid(rules)).withColumn("failed_rules", failed_rules(rules))


def invalid_distinct(df: DataFrame, rules: Sequence[RowRule], columns: Sequence[str]) -> DataFrame:
    """Distinct ``columns`` tuples of ``df`` that no valid row carries.

    This is the batch minus the valid rows as sets, with NULLs equal.  It is
    one grouped aggregate (combined map-side) instead of a join of the batch
    with itself.
    """
    grouped = df.groupBy(*columns).agg(F.max(is_valid(rules).cast("int")).alias("_any_valid"))
    return grouped.where(F.col("_any_valid") == 0).drop("_any_valid")


def _status(count: Column) -> Column:
    return F.when(count > 0, F.lit("FAIL")).otherwise(F.lit("PASS"))


def _result_rows(values: Sequence[tuple[int, Check, Column]]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("_pos"),
                F.lit(c.test_name).alias("TEST_NAME"),
                F.lit(c.field).alias("FIELD_NAME"),
                v.cast("bigint").alias("FAILED_COUNT"),
            )
            for i, c, v in values
        ]
    )


def check_results(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One result row per check, in the order given.

    Columns: ``TEST_NAME``, ``FIELD_NAME``, ``STATUS``, ``FAILED_COUNT``.  An
    empty input gives zero counts and ``PASS``.

    With at most one uniqueness check, everything comes from one pass: rows
    are grouped by the unique field with per-group counts of each failing
    condition (combined map-side), and one global aggregate reads those
    groups.  Otherwise each uniqueness check is its own grouped aggregate.
    """
    counts = [(i, c) for i, c in enumerate(checks) if c.kind == "count"]
    uniques = [(i, c) for i, c in enumerate(checks) if c.kind == "unique"]
    for c in checks:
        if c.kind not in ("count", "unique"):
            raise ValueError(f"unknown check kind {c.kind!r}")
    if len(uniques) == 1:
        u_pos, u = uniques[0]
        groups = df.groupBy(u.field).agg(
            F.count(F.lit(1)).alias("_n"), *[F.count_if(c.failing).alias(f"_c{i}") for i, c in counts]
        )
        totals = groups.agg(
            F.count_if(F.col("_n") > 1).alias("_u"),
            *[F.coalesce(F.sum(f"_c{i}"), F.lit(0)).alias(f"_c{i}") for i, _ in counts],
        )
        values = [(u_pos, u, F.col("_u"))] + [(i, c, F.col(f"_c{i}")) for i, c in counts]
        out = totals.select(F.inline(_result_rows(values)))
    else:
        parts: list[DataFrame] = []
        if counts:
            agg = df.agg(*[F.count_if(c.failing).alias(f"_c{i}") for i, c in counts])
            parts.append(agg.select(F.inline(_result_rows([(i, c, F.col(f"_c{i}")) for i, c in counts]))))
        for i, c in uniques:
            dup = df.groupBy(c.field).count().agg(F.count_if(F.col("count") > 1).alias("_u"))
            parts.append(dup.select(F.inline(_result_rows([(i, c, F.col("_u"))]))))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
    return (
        out.withColumn("STATUS", _status(F.col("FAILED_COUNT")))
        .orderBy("_pos")
        .select(*DQ_RESULT_SCHEMA.fieldNames())
    )


def overall_status(results: DataFrame) -> Column:
    """Aggregate expression: ``FAIL`` if any check failed, else ``PASS``."""
    return F.when(F.max(F.col("STATUS") == "FAIL"), F.lit("FAIL")).otherwise(F.lit("PASS"))


def recovered_rows(rows: DataFrame, statuses: Sequence[str] = ACCEPTED_STATUSES, name: str = "UNKNOWN") -> DataFrame:
    """Parsed visits with values that were only written differently put right.

    ``rows`` hold ``bad_fields`` and ``bad_texts``, what stood in them.  A missing patient name
    becomes ``name``; a status that differs from an accepted one by case or outer
    spaces becomes that one; a date written dd/MM/yyyy and a cost with thousands
    separators are read.  Fields read this way leave ``bad_fields``.
    """
    def text(column: str) -> Column:
        return F.try_element_at("bad_texts", F.nullif(F.array_position("bad_fields", column), F.lit(0)).cast("int"))

    day, cost = text("visit_date"), F.trim(text("treatment_cost"))
    day = F.when(day.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$") & ~day.endswith("/0000"), F.try_to_date(day, "dd/MM/yyyy"))
    cost = F.when(cost.rlike("^-?[0-9]{1,3}(,[0-9]{3})+(\\.[0-9]{1,2})?$"), F.replace(cost, F.lit(","), F.lit("")).try_cast(COST_TYPE))
    status = F.lower(F.trim("order_status"))
    repaired = rows.withColumns(
        {
            "patient_name": F.coalesce("patient_name", F.lit(name)),
            "order_status": F.when(status.isin(list(statuses)), status).otherwise(F.col("order_status")),
            "visit_date": F.coalesce("visit_date", day),
            "treatment_cost": F.coalesce("treatment_cost", cost),
        }
    )
    read = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in ("visit_date", "treatment_cost")]))
    return repaired.withColumn("bad_fields", F.array_except("bad_fields", read)).drop("bad_texts")
