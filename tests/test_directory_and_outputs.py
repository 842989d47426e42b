"""Landing directories of real files, their archive, and published outputs."""

import datetime as dt
import hashlib
import os
import tempfile
from dataclasses import replace

import pytest

from dimloom.plans.config import PipelineConfig
from dimloom.plans.load import run_load, store_of
from dimloom.plans.load_jobs import export_run_outputs, load_directory
from dimloom.schema import EXPECTED_HEADER
from tests.helpers import landing_tables

DAY = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def visit(pid, cost, name="Asha"):
    # A made-up visit line.
    return f"{pid},{name},Dr Rao,Flu,North,Pune,2024-01-05,{cost},admitted"


def write_file(path, lines, end="\n"):
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("".join(line + end for line in lines))
    return hashlib.sha256(open(path, "rb").read()).hexdigest()


@pytest.fixture()
def folder(spark):
    base = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{base}/landing")
    landing_tables(spark, {}, ["old.csv"])[2].write.parquet(f"{base}/processed.parquet")
    return base


def config(folder, **more):
    return PipelineConfig(
        landing_files="", visit_lines="", processed_files=f"{folder}/processed.parquet",
        state_dir=f"{folder}/state", landing_dir=f"{folder}/landing", **more,
    )


def test_consumed_files_are_archived_and_others_stay(spark, folder):
    landing, archive = f"{folder}/landing", f"{folder}/archive"
    good = {"a b.csv": write_file(f"{landing}/a b.csv", [EXPECTED_HEADER, visit(1, "10.00"), "bad"], "\r\n"),
            "c.csv": write_file(f"{landing}/c.csv", [EXPECTED_HEADER, visit(2, "20.00")])}
    others = {"wrong.csv": ["name,id", "x"], "old.csv": [EXPECTED_HEADER, visit(3, "1")], "notes.txt": ["hello"], "d.CSV": [EXPECTED_HEADER]}
    for name, lines in others.items():
        write_file(f"{landing}/{name}", lines)

    # The first run stops after its commit, before anything is archived.
    run_load(spark, config(folder), run_id="r1", run_ts=DAY, as_of=DAY.date())
    assert len(os.listdir(landing)) == 6 and not os.path.exists(archive)
    rows = load_directory(spark, replace(config(folder), archive_dir=archive)).collect()
    visible = lambda path: {f for f in os.listdir(path) if not f.startswith(".")}
    assert visible(archive) == set(good) and visible(landing) == set(others)
    assert {f: hashlib.sha256(open(f"{archive}/{f}", "rb").read()).hexdigest() for f in good} == good
    assert sorted((r.file_name, r.line_no, r.patient_id, r.order_status) for r in rows) == [("a b.csv", 2, 1, "admitted"), ("c.csv", 2, 2, "admitted")]
    assert {r.file_name: r.archived_bytes for r in rows} == {f: os.path.getsize(f"{archive}/{f}") for f in good}
    assert store_of(spark, config(folder)).current_dimension().count() == 2

    # A file that arrives again under an archived name is not taken for the old one.
    write_file(f"{landing}/c.csv", [EXPECTED_HEADER, visit(4, "4")])
    run_load(spark, config(folder, archive_dir=archive))
    assert "c.csv" in visible(landing)
    assert hashlib.sha256(open(f"{archive}/c.csv", "rb").read()).hexdigest() == good["c.csv"]


def test_formats_give_the_same_rows(spark, tables_root):
    by_format = [
        sorted(map(tuple, export_run_outputs(spark, f"{tables_root}/odd", *files).collect()), key=str)
        for files in (["csv_outputs.yaml"], ["parquet_outputs.yaml"])
    ]
    assert by_format[0] == by_format[1]
    items = {(r[0], r[1]) for r in by_format[0]}
    assert len(items) == len(by_format[0]) and {r[0] for r in by_format[0]} >= {"audit", "dimension", "dq_results"}
