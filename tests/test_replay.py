"""History replay: one set-based pass equals one load per arrival day."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import types as T

from dimloom.operators import replay
from dimloom.operators.dimension import MergeSpec, merge
from dimloom.plans.load import replay_by_daily_loads, replay_history, store_of
from dimloom.plans.load_jobs import tables_config

D = dt.date.fromisoformat
TARGET = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("doctor", T.StringType()),
    T.StructField("cost", T.DecimalType(18, 2)),
    T.StructField("effective_start_date", T.DateType()), T.StructField("effective_end_date", T.DateType()),
    T.StructField("is_current", T.StringType()),
])
SOURCE = T.StructType(TARGET.fields[:3] + [T.StructField("day", T.DateType())])
SPEC = MergeSpec(keys=("id",), type1=("doctor", "cost"), type2=("cost",))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_replay_equals_successive_merges(spark):
    # Made-up keys covering: new key, overwrite then version, two open rows,
    # a key changed back and forth, a key only in the target.
    target = spark.createDataFrame([
        (1, "A", Decimal(1), D("2024-01-01"), None, "Y"),
        (2, "A", Decimal(5), D("2024-01-01"), None, "Y"),
        (2, "B", Decimal(5), D("2024-01-01"), None, "Y"),
        (3, "A", Decimal(7), D("2023-01-01"), D("2024-01-01"), "N"),
        (4, "A", Decimal(9), D("2024-01-01"), None, "Y"),
    ], TARGET)
    source = [
        (1, "B", Decimal(1), D("2024-02-01")), (1, "B", Decimal(2), D("2024-02-02")),
        (1, "C", Decimal(2), D("2024-02-03")), (1, "C", Decimal(1), D("2024-02-05")),
        (2, "C", Decimal(5), D("2024-02-01")), (2, "D", Decimal(5), D("2024-02-02")),
        (2, "D", Decimal(6), D("2024-02-04")),
        (3, "A", Decimal(7), D("2024-02-02")), (3, "A", None, D("2024-02-03")),
        (5, "Z", Decimal(1), D("2024-02-05")),
    ]
    src = spark.createDataFrame(source, SOURCE)
    expected = target
    for day in sorted({r[3] for r in source}):
        todays = src.where(src.day == day).drop("day")
        expected = spark.createDataFrame(merge(todays, expected, day, SPEC).collect(), TARGET)
    got = replay.replay(src, target, "day", SPEC)
    assert rows(got) == rows(expected)


def test_replay_history_matches_daily_loads(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    one = tables_config(spark, tables, tempfile.mkdtemp(prefix="replay-one-"))
    daily = tables_config(spark, tables, tempfile.mkdtemp(prefix="replay-daily-"))
    replay_history(spark, one)
    replay_by_daily_loads(spark, daily)
    a, b = store_of(spark, one), store_of(spark, daily)
    assert rows(a.current_dimension()) == rows(b.current_dimension())
    assert rows(a.audit_log()) == rows(b.audit_log())
    assert rows(a.ledger()) == rows(b.ledger())
