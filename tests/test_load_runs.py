"""Multi-run scenarios of the daily load: first load, repeats, empty runs,
stop and retry, successive versions, unreadable targets."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from dimloom.operators.integrity import integrity_problems
from dimloom.plans import load as load_plan
from dimloom.plans.config import PipelineConfig
from dimloom.plans.load import STEPS, run_load, store_of
from dimloom.plans.settings import LoadSettings
from dimloom.schema import EXPECTED_HEADER
from tests.helpers import landing_tables

UTC = dt.timezone.utc


def visit(pid, cost, name="Asha", doctor="Dr Rao"):
    # A made-up visit line.
    return f"{pid},{name},{doctor},Flu,North,Pune,2024-01-05,{cost},admitted"


def write_tables(spark, folder, files, processed=()):
    lf, vl, pf = landing_tables(spark, files, processed)
    lf.write.mode("overwrite").parquet(f"{folder}/landing_files.parquet")
    vl.write.mode("overwrite").parquet(f"{folder}/visit_lines.parquet")
    pf.write.mode("overwrite").parquet(f"{folder}/processed_files.parquet")


def config(folder, state, dimension=None, export=False):
    return PipelineConfig(
        landing_files=f"{folder}/landing_files.parquet",
        visit_lines=f"{folder}/visit_lines.parquet",
        processed_files=f"{folder}/processed_files.parquet",
        state_dir=state,
        dimension=dimension,
        export_csv=export,
    )


def day(n):
    return dt.datetime(2024, 7, n, tzinfo=UTC)


def rows_of(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="dimloom-load-")


def test_first_load_then_repeat_then_empty_run(spark, folder):
    write_tables(spark, folder, {"a.csv": [EXPECTED_HEADER, visit(1, "10.00"), visit(2, "20.00")],
                                 "b.csv": [EXPECTED_HEADER, visit(3, "30.00")]})
    cfg = config(folder, f"{folder}/state", dimension=f"{folder}/no_such_dimension")
    first = run_load(spark, cfg, run_id="r1", run_ts=day(1), as_of=day(1).date())
    dim = store_of(spark, cfg).current_dimension()
    assert dim.count() == 3 and dim.where("is_current = 'Y'").count() == 3
    assert first.audit["rows_inserted"] == 3 and first.audit["rows_read"] == 3

    again = run_load(spark, cfg, run_id="r1", run_ts=day(1), as_of=day(1).date())
    assert again.already_committed

    empty = run_load(spark, cfg, run_id="r2", run_ts=day(2), as_of=day(2).date())
    assert empty.snapshot == first.snapshot
    store = store_of(spark, cfg)
    audit = {r.run_id: r for r in store.audit_log().collect()}
    assert set(audit) == {"r1", "r2"}
    assert (audit["r2"].rows_read, audit["r2"].rows_inserted, audit["r2"].dq_status) == (0, 0, "PASS")
    assert sorted(r.file_name for r in store.ledger().collect()) == ["a.csv", "b.csv"]


@pytest.mark.parametrize("step", [s for s in STEPS if s != "commit"])
def test_stop_then_retry_equals_clean_run(spark, folder, step):
    files = {"a.csv": [EXPECTED_HEADER, visit(1, "10.00"), visit(1, "11.00"), visit(2, "-1"), "bad,line"]}
    write_tables(spark, folder, files)
    clean = run_load(spark, config(folder, f"{folder}/clean"), run_id="r1", run_ts=day(1), as_of=day(1).date())
    cfg = config(folder, f"{folder}/retry")
    stopped = run_load(spark, cfg, run_id="r1", run_ts=day(1), as_of=day(1).date(), until=step)
    assert not stopped.committed
    store = store_of(spark, cfg)
    assert store.ledger().count() == 0 and store.audit_log().count() == 0
    retried = run_load(spark, cfg, run_id="r1", run_ts=day(1), as_of=day(1).date())
    clean_store = store_of(spark, config(folder, f"{folder}/clean"))
    assert sorted(map(tuple, store.current_dimension().collect())) == sorted(map(tuple, clean_store.current_dimension().collect()))
    assert store.audit_log().where("run_id = 'r1'").count() == 1
    assert [r.file_name for r in store.ledger().collect()] == ["a.csv"]
    assert rows_of(spark, store.part("r1", "quarantine")) == rows_of(spark, store_of(spark, config(folder, f"{folder}/clean")).part("r1", "quarantine"))
    summary = spark.read.parquet(store.part("r1", "file_summary")).collect()
    assert [(r.file_name, r.status, r.lines_total, r.rows_parsed, r.rows_malformed, r.rows_valid, r.rows_invalid)
            for r in summary] == [("a.csv", "accepted", 5, 3, 1, 2, 1)]


def test_retry_goes_on_from_a_finished_snapshot(spark, folder):
    """The lines are not read again, unless other files have landed since."""
    write_tables(spark, folder, {"a.csv": [EXPECTED_HEADER, visit(1, "10.00")]})
    cfg = config(folder, f"{folder}/state")
    run = {"run_id": "r1", "run_ts": day(1), "as_of": day(1).date()}
    stopped = run_load(spark, cfg, **run, until="snapshot")
    store = store_of(spark, cfg)
    staged = sorted(spark.read.parquet(store.part("r1", "staged")).inputFiles())
    again = run_load(spark, cfg, **run, until="audit")
    assert sorted(spark.read.parquet(store.part("r1", "staged")).inputFiles()) == staged
    assert {k: again.audit[k] for k in stopped.audit} == stopped.audit and again.audit["rows_inserted"] == 1

    write_tables(spark, folder, {"a.csv": [EXPECTED_HEADER, visit(1, "10.00")], "b.csv": [EXPECTED_HEADER, visit(2, "20.00")]})
    assert run_load(spark, cfg, **run).audit["rows_inserted"] == 2
    assert sorted(r.file_name for r in store.ledger().collect()) == ["a.csv", "b.csv"]


def test_failure_before_commit_records_nothing(spark, folder, monkeypatch):
    write_tables(spark, folder, {"a.csv": [EXPECTED_HEADER, visit(1, "10.00")]})
    cfg = config(folder, f"{folder}/state")

    def broken(*args, **kwargs):
        raise RuntimeError("storage went away")

    monkeypatch.setattr(load_plan.SnapshotStore, "commit", broken)
    with pytest.raises(RuntimeError):
        run_load(spark, cfg, run_id="r1", run_ts=day(1), as_of=day(1).date())
    monkeypatch.undo()
    store = store_of(spark, cfg)
    assert store.ledger().count() == 0 and store.current_dimension().count() == 0
    run_load(spark, cfg, run_id="r1", run_ts=day(1), as_of=day(1).date())
    assert store.ledger().count() == 1 and store.audit_log().count() == 1


def test_successive_changes_make_contiguous_versions(spark, folder):
    state = f"{folder}/state"
    for n, cost in enumerate(["10.00", "11.00", "12.00", "13.00"], start=1):
        sub = f"{folder}/in{n}"
        write_tables(spark, sub, {f"d{n}.csv": [EXPECTED_HEADER, visit(1, cost)]})
        cfg = config(sub, state)
        cfg = PipelineConfig(**{**cfg.__dict__, "processed_files": f"{folder}/in1/processed_files.parquet"})
        run_load(spark, cfg, run_id=f"r{n}", run_ts=day(n), as_of=day(n).date())
    dim = store_of(spark, cfg).current_dimension()
    versions = sorted((r.effective_start_date, r.effective_end_date, r.treatment_cost, r.is_current) for r in dim.collect())
    assert len(versions) == 4
    assert [v[3] for v in versions] == ["N", "N", "N", "Y"]
    assert versions[-1][2] == Decimal("13.00")
    assert integrity_problems(dim).count() == 0
    # Only the open version is in the current part; each run added one closed version.
    current, history = store_of(spark, cfg).current_parts()
    assert spark.read.parquet(current).count() == 1 and len(history) == 3


def test_unreadable_target_is_an_error(spark, folder):
    write_tables(spark, folder, {"a.csv": [EXPECTED_HEADER, visit(1, "10.00")]})
    broken = f"{folder}/broken_dimension"
    os.makedirs(broken)
    with open(f"{broken}/part-00000.parquet", "w") as fh:
        fh.write("not a parquet file")
    with pytest.raises(Exception):
        run_load(spark, config(folder, f"{folder}/state", dimension=broken), run_id="r1", run_ts=day(1), as_of=day(1).date())


def test_load_from_a_landing_directory(spark, folder):
    # Made-up files written as real files; the same content as tables.
    files = {"a.csv": [EXPECTED_HEADER, visit(1, "10.00"), "", visit(2, "x")], "b.CSV": [EXPECTED_HEADER, visit(3, "1")],
             "c.csv": [EXPECTED_HEADER, visit(3, "3.00")]}
    landing = f"{folder}/landing"
    os.makedirs(landing)
    for i, (name, body) in enumerate(files.items()):
        with open(f"{landing}/{name}", "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in body))
        os.utime(f"{landing}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
    write_tables(spark, folder, files)
    from_tables = config(folder, f"{folder}/t")
    from_dir = PipelineConfig(**{**from_tables.__dict__, "state_dir": f"{folder}/d", "landing_dir": landing})
    a = run_load(spark, from_tables, run_id="r1", run_ts=day(1), as_of=day(1).date())
    b = run_load(spark, from_dir, run_id="r1", run_ts=day(1), as_of=day(1).date())
    cols = ["patient_id", "treatment_cost", "is_current"]
    assert sorted(map(tuple, store_of(spark, from_dir).current_dimension().select(cols).collect())) == sorted(
        map(tuple, store_of(spark, from_tables).current_dimension().select(cols).collect())
    )
    assert {k: v for k, v in b.audit.items() if k.startswith("rows")} == {k: v for k, v in a.audit.items() if k.startswith("rows")}


def test_compact_history_keeps_rows(spark, folder):
    from dimloom.plans.load import compact_history

    state = f"{folder}/state"
    for n, cost in enumerate(["10.00", "11.00", "12.00"], start=1):
        sub = f"{folder}/in{n}"
        write_tables(spark, sub, {f"d{n}.csv": [EXPECTED_HEADER, visit(1, cost), visit(2, cost)]})
        cfg = PipelineConfig(**{**config(sub, state).__dict__, "processed_files": f"{folder}/in1/processed_files.parquet"})
        run_load(spark, cfg, run_id=f"r{n}", run_ts=day(n), as_of=day(n).date())
    store = store_of(spark, cfg)
    before = sorted(map(tuple, store.current_dimension().collect()))
    ledger, audit = store.ledger().count(), store.audit_log().count()
    assert len(store.current_parts()[1]) == 2
    result = compact_history(spark, cfg, "compact-1", files=1)
    assert result.committed and len(store.current_parts()[1]) == 1
    assert sorted(map(tuple, store.current_dimension().collect())) == before
    assert store.ledger().count() == ledger and store.audit_log().count() == audit
    assert compact_history(spark, cfg, "compact-1").already_committed
    # Loads go on after compaction.
    sub = f"{folder}/in4"
    write_tables(spark, sub, {"d4.csv": [EXPECTED_HEADER, visit(1, "13.00")]})
    cfg = PipelineConfig(**{**config(sub, state).__dict__, "processed_files": f"{folder}/in1/processed_files.parquet"})
    run_load(spark, cfg, run_id="r4", run_ts=day(4), as_of=day(4).date())
    dim = store.current_dimension()
    assert dim.count() == len(before) + 1
    assert integrity_problems(dim).count() == 0


def patients(spark, cfg):
    return sorted(r.patient_id for r in store_of(spark, cfg).current_dimension().select("patient_id").collect())


def test_load_with_an_earlier_date_keeps_both_loads(spark, folder):
    cfg = config(folder, f"{folder}/state")
    write_tables(spark, folder, {"a.csv": [EXPECTED_HEADER, visit(1, "10.00")]})
    run_load(spark, cfg, run_id="second-of-july", run_ts=day(2), as_of=day(2).date())
    write_tables(spark, folder, {"b.csv": [EXPECTED_HEADER, visit(2, "20.00")]})
    run_load(spark, cfg, run_id="first-of-july", run_ts=day(1), as_of=day(1).date())
    assert patients(spark, cfg) == [1, 2]


def test_loads_without_a_run_id_are_runs_of_their_own(spark, folder):
    cfg = config(folder, f"{folder}/state")
    for name, patient in (("a.csv", 1), ("b.csv", 2)):
        write_tables(spark, folder, {name: [EXPECTED_HEADER, visit(patient, "10.00")]})
        assert not run_load(spark, cfg).already_committed
    assert patients(spark, cfg) == [1, 2]


def test_first_load_without_valid_rows_commits_an_empty_dimension(spark, folder):
    write_tables(spark, folder, {"a.csv": [EXPECTED_HEADER, "broken"]})
    cfg = config(folder, f"{folder}/state", dimension=f"{folder}/not-there.parquet")
    assert run_load(spark, cfg).committed
    assert patients(spark, cfg) == []


def test_version_cannot_end_before_it_starts(spark, folder):
    cfg = config(folder, f"{folder}/state")
    write_tables(spark, folder, {"a.csv": [EXPECTED_HEADER, visit(1, "10.00")]})
    run_load(spark, cfg, run_id="r1", run_ts=day(2), as_of=day(2).date())
    write_tables(spark, folder, {"b.csv": [EXPECTED_HEADER, visit(1, "30.00")]})
    with pytest.raises(Exception, match="cannot end then"):
        run_load(spark, cfg, run_id="r2", run_ts=day(1), as_of=day(1).date())
