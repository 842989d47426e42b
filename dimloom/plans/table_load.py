"""Load any table into a slowly changing dimension, as its settings file says.

Columns, key, tracked columns, rules and the period of one load come from a YAML
file such as ``dimloom/examples/order_lines.yaml``.  The table's rows are
merged as if one load ran per period, oldest first, by the same rules as the daily
visit load, in one pass over all periods (:mod:`dimloom.operators.replay`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.dates import utc_day
from dimloom.operators.dedup import latest_per_group
from dimloom.operators.dimension import MergeSpec
from dimloom.operators.quality import RowRule, quarantine_rows, valid_rows
from dimloom.operators.replay import replay
from dimloom.plans.config import example
from dimloom.session import scratch_path
from dimloom.sources.tables import table_path

# Last day of the period that a day lies in.
PERIODS = {
    "day": lambda day: day,
    "month": F.last_day,
    "year": lambda day: F.make_date(F.year(day), F.lit(12), F.lit(31)),
}


@dataclass(frozen=True)
class TableSettings:
    """What a settings file says about a table."""

    table: str
    columns: dict[str, str]
    merge: MergeSpec
    time_column: str
    period: str = "day"
    required: tuple[str, ...] = field(default=())

    @classmethod
    def read(cls, path: str) -> "TableSettings":
        with open(path, encoding="utf-8") as fh:
            doc = yaml.safe_load(fh)
        merge = MergeSpec(
            keys=tuple(doc["business_keys"]),
            type1=tuple(doc.get("scdtype1_columns") or ()),
            type2=tuple(doc.get("scdtype2_columns") or ()),
        )
        settings = cls(doc["table"], doc["columns"], merge, doc["loads"]["column"], doc["loads"]["period"], tuple(doc.get("required") or ()))
        named = {*merge.keys, *merge.type1, *merge.type2, settings.time_column, *settings.required}
        if unknown := named - set(settings.columns):
            raise ValueError(f"{path}: no column {', '.join(sorted(unknown))}")
        if settings.period not in PERIODS:
            raise ValueError(f"{path}: period must be one of {', '.join(PERIODS)}")
        return settings

    @property
    def rules(self) -> list[RowRule]:
        needed = dict.fromkeys([*self.merge.keys, self.time_column, *self.required])
        return [RowRule(f"{c.upper()}_NULL_TEST", F.col(c).isNotNull()) for c in needed]

    def last_day(self) -> Column:
        """Last day of the period of a row's time column, in UTC."""
        time = F.col(self.time_column)
        return PERIODS[self.period](time if self.columns[self.time_column] == "date" else utc_day(time))


def quarantined(rows: DataFrame, settings: TableSettings) -> DataFrame:
    """Rows that fail a rule, with the names of the rules."""
    return quarantine_rows(rows.select(*settings.columns), settings.rules)


def merged_by_period(rows: DataFrame, settings: TableSettings, target: DataFrame | None = None) -> DataFrame:
    """``target`` (empty by default) after one load of ``rows`` per period.

    Within a load one row per key counts: the latest by the time column, then the
    one with the greatest other columns in their order (NULL lowest, NaN highest).
    """
    spec = settings.merge
    if target is None:
        schema = ", ".join(f"{c} {t}" for c, t in settings.columns.items())
        target = rows.sparkSession.createDataFrame([], f"{schema}, {spec.start} date, {spec.end} date, {spec.flag} string")
    good = valid_rows(rows.select(*(F.col(c).cast(t).alias(c) for c, t in settings.columns.items())), settings.rules)
    order = [F.col(settings.time_column)] + [F.col(c) for c in settings.columns if c != settings.time_column]
    latest = latest_per_group(good.withColumn("_period", settings.last_day()), [*spec.keys, "_period"], order)
    return replay(latest, target, "_period", spec)


def load_table(spark: SparkSession, tables_dir: str, settings_file: str) -> DataFrame:
    """Load the table that ``settings_file`` describes from ``tables_dir``; returns the written dimension.

    Quarantined rows are written beside it."""
    settings = TableSettings.read(settings_file)
    rows = spark.read.parquet(table_path(tables_dir, settings.table))
    folder = scratch_path(spark, f"{settings.table}-load")
    quarantined(rows, settings).write.parquet(f"{folder}/quarantine")
    merged_by_period(rows, settings).write.parquet(f"{folder}/dimension")
    return spark.read.parquet(f"{folder}/dimension")


def load_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines, loaded year by year."""
    return load_table(spark, tables_dir, example("order_lines.yaml"))
