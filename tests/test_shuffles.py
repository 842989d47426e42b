"""Large inputs are shuffled only where rows must meet, whatever sizes Spark estimates."""

from __future__ import annotations

import datetime as dt

import pytest

from dimloom import session
from dimloom.operators import reports, replay
from dimloom.operators.cleanse import CleanseSpec
from dimloom.operators.dimension import MergeSpec
from dimloom.plans import jobs
from dimloom.plans.batch import VisitLoad
from dimloom.plans.settings import LoadSettings
from dimloom.schema import EXPECTED_HEADER, VISIT_COLUMNS
from dimloom.sources.dimension import empty_dimension
from tests.helpers import landing_tables


@pytest.fixture
def no_estimates(spark):
    """Spark broadcasts nothing of its own accord, as with large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_not_shuffled_to_find_accepted_files(spark, tmp_path, no_estimates):
    line = "1,Ann,Dr A,Flu,General,Oslo,2024-01-01,10.00,admitted"
    tables = landing_tables(spark, {"a.csv": [EXPECTED_HEADER, line], "b.csv": ["wrong", line]})
    load = VisitLoad(*tables).saved(str(tmp_path / "lines"), str(tmp_path / "files"))
    assert "Exchange hashpartitioning" not in plan(load.parsed_with_files)
    assert [(r.file_name, r.patient_id) for r in load.parsed.collect()] == [("a.csv", 1)]


def test_lines_are_not_shuffled_to_reorder_their_columns(spark, no_estimates):
    header = ",".join(reversed(EXPECTED_HEADER.split(",")))
    line = "admitted,10.00,2024-01-01,Oslo,General,Flu,Dr A,Ann,1"
    tables = landing_tables(spark, {"a.csv": [header, line]})
    staged = VisitLoad(*tables, settings=LoadSettings(any_column_order=True)).staged_all
    lines_join = plan(staged).split("Scan")[0]
    assert "SortMergeJoin" not in lines_join and "Exchange hashpartitioning" not in lines_join
    assert [r.patient_id for r in staged.where("line_kind = 'parsed'").collect()] == [1]


def test_rows_of_a_patient_are_together_before_the_latest_is_sought(spark, no_estimates):
    """Copies are looked for where the rows of a patient meet."""
    line = "1,Ann,Dr A,Flu,General,Oslo,2024-01-01,{}.00,admitted"
    tables = landing_tables(spark, {"a.csv": [EXPECTED_HEADER, line.format(10), line.format(10), line.format(20)]})
    cleanse = CleanseSpec(remove_duplicates=True, duplicate_columns=tuple(VISIT_COLUMNS))
    cleansed = VisitLoad(*tables, settings=LoadSettings(cleanse=cleanse)).cleansed
    dealt = [row for row in plan(cleansed).splitlines() if "Exchange hashpartitioning(patient_id#" in row]
    assert len(dealt) == 1 and "REPARTITION_BY_COL" in dealt[0]
    assert sorted(r.line_no for r in cleansed.collect()) == [2, 4]


def test_saved_rows_are_compressed_well_unless_the_session_says_otherwise(spark):
    codec = "spark.sql.parquet.compression.codec"
    before = spark.conf.get(codec)
    try:
        for given, kept in (("snappy", "zstd"), ("gzip", "gzip")):
            spark.conf.set(codec, given)
            session.tune(spark)
            assert spark.conf.get(codec) == kept
    finally:
        spark.conf.set(codec, before)


def test_partitions_grow_with_the_rows_of_a_load(spark):
    few, first = int(spark.conf.get("spark.sql.shuffle.partitions")), session.FIRST_PARTITIONS
    try:
        session.fit_partitions(spark, few * session.PARTITION_ROWS)
        assert spark.conf.get(first, None) is None
        session.fit_partitions(spark, 5 * few * session.PARTITION_ROWS)
        session.fit_partitions(spark, 10)
        assert spark.conf.get(first) == str(5 * few)
    finally:
        spark.conf.unset(first)


def test_running_total_does_not_shuffle_its_rows(spark, no_estimates):
    rows = spark.createDataFrame([(1, 5), (2, 6), (None, 1), (2, 2)], "day int, cost int")
    total = reports.running_total(rows, "day", "cost", "total")
    assert "SortMergeJoin" not in plan(total)
    assert sorted((r.day or 0, r.cost, int(r.total)) for r in total.collect()) == [(0, 1, 1), (1, 5, 6), (2, 2, 14), (2, 6, 14)]


def test_replay_merges_rows_where_they_are(spark, no_estimates):
    """The rows per key and day are dealt by key once for each of their two uses, and the target once."""
    day = dt.date(2024, 1, 1)
    source = spark.createDataFrame([(1, 5, day)], "id long, cost int, _day date")
    target = spark.createDataFrame([(2, 7, day, None, "Y")], "id long, cost int, s date, e date, f string")
    spec = MergeSpec(keys=("id",), type1=("cost",), type2=("cost",), start="s", end="e", flag="f")
    merged = replay.replay_tagged(source, target, "_day", spec)
    assert plan(merged).count("Exchange hashpartitioning(id") == 3
    assert sorted((r.id, r.cost, r.f) for r in merged.collect()) == [(1, 5, "Y"), (2, 7, "Y")]


def test_audit_row_cleanses_the_batch_once(spark, no_estimates):
    """Counts of cleansed, latest and merged rows come from one saved copy, in which no copies are sought again."""
    line = "{},Ann,Dr A,Flu,General,Oslo,2024-01-01,{}.00,admitted"
    tables = landing_tables(spark, {"a.csv": [EXPECTED_HEADER, line.format(1, 10), line.format(1, 10), line.format(1, 20), line.format(2, 5)]})
    cleanse = CleanseSpec(remove_duplicates=True, duplicate_columns=tuple(VISIT_COLUMNS))
    row = jobs.audit_row_of(VisitLoad(*tables, target=empty_dimension(spark), settings=LoadSettings(cleanse=cleanse)))
    assert "REPARTITION_BY_COL" not in plan(row)
    found = row.first()
    assert (found.rows_read, found.rows_valid, found.rows_superseded, found.rows_inserted) == (4, 4, 1, 2)


def test_audit_row_reads_of_the_dimension_only_what_the_merge_compares(spark, tmp_path, no_estimates):
    empty_dimension(spark).write.parquet(str(tmp_path / "dimension"))
    tables = landing_tables(spark, {"a.csv": [EXPECTED_HEADER, "1,Ann,Dr A,Flu,General,Oslo,2024-01-01,10.00,admitted"]})
    row = jobs.audit_row_of(VisitLoad(*tables, target=spark.read.parquet(str(tmp_path / "dimension"))))
    scans = [x for x in plan(row).splitlines() if "FileScan" in x and "is_current#" in x]
    assert scans and not any("hospital_name#" in x for x in scans)
    assert row.first().rows_inserted == 1
