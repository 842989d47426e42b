"""Golden case: the eight merge situations, for type 1, type 2 and both."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from dimloom.operators import dimension, quality
from dimloom.operators.dimension import MergeSpec

AS_OF = dt.date(2024, 3, 1)
D = dt.date.fromisoformat
TARGET_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("doctor", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("cost", T.DecimalType(18, 2)),
    T.StructField("effective_start_date", T.DateType()), T.StructField("effective_end_date", T.DateType()),
    T.StructField("is_current", T.StringType()),
])
SOURCE_SCHEMA = T.StructType(TARGET_SCHEMA.fields[:4])


def dec(x):
    return None if x is None else Decimal(x)


@pytest.fixture(scope="module")
def frames(spark):
    # Made-up target versions and source rows covering the eight merge cases.
    target = [
        (1, "A", "X", dec(100), D("2024-02-01"), None, "Y"),
        (2, "A", "X", dec(100), D("2024-02-01"), None, "Y"),
        (3, "A", "X", dec(90), D("2024-01-01"), D("2024-02-01"), "N"),
        (3, "A", "X", dec(100), D("2024-02-01"), None, "Y"),
        (4, "A", "X", None, D("2024-02-01"), None, "Y"),
        (5, "A", "X", dec(100), D("2024-02-01"), None, "Y"),
        (6, "A", "X", dec(80), D("2024-01-01"), D("2024-02-01"), "N"),
        (6, "A", "X", dec(100), D("2024-02-01"), None, "Y"),
        (8, "A", "X", dec(100), D("2024-01-01"), D("2024-02-01"), "N"),
    ]
    source = [
        (1, "A", "X", dec(100)), (2, "B", "Z", dec(100)), (3, "A", "X", dec(200)), (4, "A", "X", dec(50)),
        (5, "A", "Z", dec(100)), (7, "A", "X", dec(100)), (8, "A", "X", dec(100)),
    ]
    return spark.createDataFrame(source, SOURCE_SCHEMA), spark.createDataFrame(target, TARGET_SCHEMA)


def counts(tagged):
    r = dimension.merge_counts(tagged).collect()[0]
    return r.rows_inserted, r.rows_updated, r.rows_overwritten


def test_type1_upsert(frames):
    source, target = frames
    cur = dimension.current_rows(target).drop("effective_start_date", "effective_end_date", "is_current")
    out = dimension.upsert_tagged(source, cur, ["id"], ["doctor", "cost"])
    rows = out.collect()
    assert len(rows) == 8
    tags = {}
    for r in rows:
        tags.setdefault(r._tag, []).append(r.id)
    assert sorted(tags["updated"]) == [2, 3, 4] and sorted(tags["inserted"]) == [7, 8]
    assert [r.city for r in rows if r.id == 2] == ["Z"]


def test_type2(frames):
    source, target = frames
    tagged = dimension.merge_tagged(source, target, AS_OF, MergeSpec(keys=("id",), type1=(), type2=("cost",)))
    rows = tagged.collect()
    assert len(rows) == 13
    assert counts(tagged) == (2, 2, 0)
    key3 = sorted((r.effective_start_date, r.effective_end_date, r.cost) for r in rows if r.id == 3)
    assert key3 == [(D("2024-01-01"), D("2024-02-01"), dec(90)), (D("2024-02-01"), AS_OF, dec(100)), (AS_OF, None, dec(200))]
    assert sorted(r.cost for r in rows if r.id == 6 and r.is_current == "Y") == [dec(100)]
    assert [r.doctor for r in rows if r.id == 2] == ["A"]


def test_hybrid(frames):
    source, target = frames
    tagged = dimension.merge_tagged(source, target, AS_OF, MergeSpec(keys=("id",), type1=("doctor", "cost"), type2=("cost",)))
    rows = tagged.collect()
    assert len(rows) == 13
    assert counts(tagged) == (2, 2, 1)
    key2 = [r for r in rows if r.id == 2]
    assert [(r.doctor, r.city, r.effective_start_date, r.is_current) for r in key2] == [("B", "Z", D("2024-02-01"), "Y")]
    assert [(r.city, r.is_current) for r in rows if r.id == 5] == [("X", "Y")]
    # One current row per key, no overlapping versions.
    current = {}
    for r in rows:
        if r.is_current == "Y":
            current[r.id] = current.get(r.id, 0) + 1
    assert set(current.values()) == {1}


def test_lossy_type2_mode(frames):
    source, target = frames
    spec = MergeSpec(keys=("id",), type1=(), type2=("cost",), null_safe=False, keep_history=False)
    tagged = dimension.merge_tagged(source, target, AS_OF, spec)
    rows = tagged.collect()
    assert len(rows) == 11
    assert counts(tagged) == (2, 1, 0)
    assert sorted(r.cost for r in rows if r.id == 3) == [dec(100), dec(200)]
    assert [r.cost for r in rows if r.id == 4] == [None]


def test_merge_twice_changes_nothing(frames, spark):
    source, target = frames
    spec = MergeSpec(keys=("id",), type1=("doctor", "cost"), type2=("cost",))
    once = dimension.merge(source, target, AS_OF, spec)
    twice = dimension.merge(source, spark.createDataFrame(once.collect(), TARGET_SCHEMA), AS_OF, spec)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_several_current_rows_open_once(spark):
    target = spark.createDataFrame(
        [(1, "A", "X", dec(1), D("2024-01-01"), None, "Y"), (1, "A", "X", dec(2), D("2024-01-01"), None, "Y")],
        TARGET_SCHEMA,
    )
    source = spark.createDataFrame([(1, "A", "X", dec(3))], SOURCE_SCHEMA)
    rows = dimension.merge(source, target, AS_OF, MergeSpec(keys=("id",), type1=(), type2=("cost",))).collect()
    assert sorted((r.cost, r.is_current) for r in rows) == [(dec(1), "N"), (dec(2), "N"), (dec(3), "Y")]
    source2 = spark.createDataFrame([(1, "A", "X", dec(2))], SOURCE_SCHEMA)
    rows = dimension.merge(source2, target, AS_OF, MergeSpec(keys=("id",), type1=(), type2=("cost",))).collect()
    assert sorted((r.cost, r.is_current) for r in rows) == [(dec(1), "N"), (dec(2), "Y"), (dec(2), "Y")]


def test_empty_tracked_list_means_no_change(frames):
    source, target = frames
    tagged = dimension.merge_tagged(source, target, AS_OF, MergeSpec(keys=("id",), type1=(), type2=()))
    assert counts(tagged) == (2, 0, 0)


def test_repeated_source_keys_are_refused(frames):
    source, target = frames
    twice = source.unionByName(source.where("id = 7"))
    with pytest.raises(Exception, match="several rows for the key"):
        dimension.merge(twice, target, AS_OF, MergeSpec(keys=("id",), type1=(), type2=("cost",))).collect()


def test_every_key_column_needs_a_value(spark):
    # Made-up visits under a key of two columns, one of them without a date.
    rows = [(1, D("2024-01-01"), "A", dec(1), "admitted", []), (1, None, "A", dec(1), "admitted", [])]
    visits = spark.createDataFrame(rows, "patient_id long, visit_date date, patient_name string, treatment_cost decimal(18,2), order_status string, bad_fields array<string>")
    rejected = quality.quarantine_rows(visits, quality.visit_row_rules(keys=("patient_id", "visit_date"))).collect()
    assert [r.failed_rules for r in rejected] == [["VISIT_DATE_NULL_TEST"]]
