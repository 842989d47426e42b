"""Jobs over all visits against their reference SQL, and the laws they keep."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dimloom.operators.dimension import merge
from dimloom.operators.integrity import integrity_problems, repaired_versions
from dimloom.operators.timeline import exact_medians
from dimloom.plans import visit_jobs, visit_sql
from dimloom.plans.config import PipelineConfig, example
from dimloom.plans.load import recover_quarantine, repair_history, run_load, store_of
from dimloom.plans.load_jobs import export_run_outputs
from dimloom.plans.table_load import TableSettings, load_order_lines, merged_by_period, quarantined
from dimloom.schema import EXPECTED_HEADER
from dimloom.sources.tables import read_table
from tests.compare import assert_same, duck, spark_rows
from tests.helpers import landing_tables

DAY = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

CASES = {
    visit_jobs.history_by_visit_date: visit_sql.HISTORY_BY_VISIT_DATE_SQL,
    visit_jobs.readmissions: visit_sql.READMISSIONS_SQL,
    visit_jobs.unusual_bills: visit_sql.UNUSUAL_BILLS_SQL,
    visit_jobs.revenue_as_reported: visit_sql.REVENUE_AS_REPORTED_SQL,
    visit_jobs.repair_dimension: visit_sql.REPAIR_DIMENSION_SQL,
    visit_jobs.recover_quarantined_rows: visit_sql.RECOVER_QUARANTINED_ROWS_SQL,
    visit_jobs.load_every_visit: visit_sql.LOAD_EVERY_VISIT_SQL,
    visit_jobs.load_overlooked_files: visit_sql.LOAD_OVERLOOKED_FILES_SQL,
    visit_jobs.trace_lines: visit_sql.TRACE_LINES_SQL,
    export_run_outputs: visit_sql.EXPORT_RUN_OUTPUTS_SQL,
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, tables_root, job):
    tables_dir = f"{tables_root}/odd"
    assert_same(job(spark, tables_dir), duck(tables_dir), CASES[job], job.__name__)


def test_order_lines_equal_one_merge_per_year(spark, tables_root):
    tables_dir = f"{tables_root}/odd"
    settings = TableSettings.read(example("order_lines.yaml"))
    rows = spark.read.parquet(f"{tables_dir}/lineitem.parquet")
    good = rows.where("l_orderkey is not null and l_linenumber is not null and l_shipdate is not null").toPandas()
    # Plain version: sort, keep the last row of each key and year, merge year after year.
    order = ["l_shipdate", *[c for c in rows.columns if c != "l_shipdate"]]
    picked = {}
    for row in good[rows.columns].itertuples(index=False):
        record = row._asdict()
        rank = tuple((record[c] is not None and not (record[c] != record[c] and isinstance(record[c], str)), record[c]) for c in order)
        key = (record["l_shipdate"].year, record["l_orderkey"], record["l_linenumber"])
        if key not in picked or rank > picked[key][0]:
            picked[key] = rank, record
    current, closed = {}, 0
    for year, *key in sorted(picked):
        new, key = picked[(year, *key)][1], tuple(key)
        old = current.get(key)
        if old is None or old[0]["l_returnflag"] != new["l_returnflag"]:
            closed += old is not None
            current[key] = new, year
        elif any(old[0][c] != new[c] for c in ("l_quantity", "l_linestatus")):
            current[key] = new, old[1]
    found = load_order_lines(spark, tables_dir)
    now = {(r.l_orderkey, r.l_linenumber): (r.l_returnflag, r.l_quantity, r.l_linestatus, r.effective_start_date) for r in found.where("is_current = 'Y'").collect()}
    wanted = {k: (r["l_returnflag"], r["l_quantity"], r["l_linestatus"], dt.date(y, 12, 31)) for k, (r, y) in current.items()}
    same = lambda a, b: all(x == y or (x != x and y != y) or (x is None and y != y) for x, y in zip(a, b, strict=True))
    assert now.keys() == wanted.keys() and not [k for k in now if not same(now[k], wanted[k])]
    assert found.where("is_current = 'N'").count() == closed
    bad = quarantined(rows, settings)
    assert bad.count() == rows.count() - len(good)


def test_any_table_and_an_existing_target(spark, tmp_path):
    """Made-up prices of two shops, loaded month by month in two runs, equal merges by hand."""
    path = tmp_path / "prices.yaml"
    path.write_text("table: prices\ncolumns: {shop: string, price: double, day: date}\nbusiness_keys: [shop]\n"
                    "scdtype2_columns: [price]\nloads: {column: day, period: month}\n")
    settings = TableSettings.read(str(path))
    rows = [("a", 1.0, dt.date(2024, 1, 3)), ("a", 2.0, dt.date(2024, 1, 9)), ("b", 5.0, dt.date(2024, 1, 1)), (None, 1.0, dt.date(2024, 1, 1))]
    first = merged_by_period(spark.createDataFrame(rows, "shop string, price double, day date"), settings)
    more = spark.createDataFrame([("a", 3.0, dt.date(2024, 2, 1))], "shop string, price double, day date")
    assert spark_rows(merged_by_period(more, settings, first)) == spark_rows(merge(more, first, dt.date(2024, 2, 29), settings.merge))
    path.write_text(path.read_text().replace("[price]", "[cost]"))
    with pytest.raises(ValueError, match="cost"):
        TableSettings.read(str(path))


def test_repair_is_complete_and_loads_go_on(spark, tables_root):
    dim = read_table(spark, f"{tables_root}/odd", "dim_visits")
    once = repaired_versions(dim)
    assert integrity_problems(once).where("problem not in ('overlap')").count() == 0
    assert spark_rows(repaired_versions(once)) == spark_rows(once)


@pytest.fixture()
def small_load(spark):
    """Made-up visits: one fine, two only written differently, one beyond repair."""
    folder = tempfile.mkdtemp(prefix="visits-")
    lines = [EXPECTED_HEADER, "1,Asha,Dr Rao,Flu,North,Pune,2024-01-05,10.00,admitted", '2,,Dr Rao,Flu,North,Pune,05/01/2024,"1,250.50", Admitted ',
             "3,Bela,Dr Rao,Flu,North,Pune,31/02/2024,5.00,admitted", "4,Chen,Dr Rao,Flu,North,Pune,2024-01-05,-5,DISCHARGED"]
    for name, df in zip(("landing_files", "visit_lines", "processed_files"), landing_tables(spark, {"a.csv": lines}), strict=True):
        df.write.parquet(f"{folder}/{name}.parquet")
    return PipelineConfig(*(f"{folder}/{n}.parquet" for n in ("landing_files", "visit_lines", "processed_files")), f"{folder}/state")


def test_recovered_rows_enter_the_next_load_once(spark, small_load):
    run_load(spark, small_load, run_id="r1", run_ts=DAY, as_of=DAY.date())
    found = {r.patient_id: r for r in recover_quarantine(spark, small_load, "r1").collect()}
    assert {k: r.failed_rules for k, r in found.items()} == {2: [], 3: ["FIELD_TYPE_TEST"], 4: ["TREATMENT_COST_POSITIVE_TEST"]}
    assert (found[2].patient_name, found[2].visit_date, found[2].treatment_cost) == ("UNKNOWN", dt.date(2024, 1, 5), Decimal("1250.50"))
    store = store_of(spark, small_load)
    for run in ("r2", "r3"):
        run_load(spark, small_load, run_id=run, run_ts=DAY, as_of=DAY.date())
        assert sorted(r.patient_id for r in store.current_dimension().collect()) == [1, 2]
        assert store.recovered_runs() == []
    repaired = repair_history(spark, small_load, "repair-1")
    assert repaired.committed and store.current_dimension().count() == 2


def test_median_of_even_and_odd_numbers(spark):
    rows = [("a", "1.00"), ("a", "1.01"), ("b", "3.00"), ("b", "9.00"), ("b", "3.00"), (None, "7.00"), ("c", None)]
    table = spark.createDataFrame(rows, "g string, v string").withColumn("v", F.col("v").cast("decimal(18,2)"))
    assert {r.g: str(r.median) for r in exact_medians(table, "g", "v").collect()} == {"a": "1.005", "b": "3.000", None: "7.000"}
