"""CLI tests. Folder loading and SQL commands are covered by the star schema tests."""

import pytest
from pyspark.errors import AnalysisException

from sectorscope.jobs import JOBS
from sectorscope.star.history import COMPANY_HISTORY
from tests.support.files import text_cell, workbook


def test_jobs_lists_every_job_with_summary(command):
    entries = [line.split(maxsplit=1) for line in command("jobs").splitlines()]
    assert [name for name, _ in entries] == list(JOBS)


def test_run_passes_parameters_to_job(spark, command, awkward_dir, tmp_path):
    command(
        "run",
        "top_turnover_rows",
        awkward_dir,
        "--parameters",
        '{"year": 2021, "k": 3}',
        "--output",
        tmp_path / "top",
    )
    assert [
        row.report_year for row in spark.read.parquet(str(tmp_path / "top")).collect()
    ] == [2021] * 3


def test_unknown_parameter_error_lists_valid_parameters(command, awkward_dir):
    with pytest.raises(SystemExit, match="doesn't take yaer; it takes year, k"):
        command(
            "run", "top_turnover_rows", awkward_dir, "--parameters", '{"yaer": 2021}'
        )


def test_run_writes_tables_to_given_warehouse(command, awkward_dir, warehouse):
    assert "is_current" in command(
        "run", "company_history", awkward_dir, "--warehouse", warehouse.root
    )
    assert warehouse.has(COMPANY_HISTORY)


def test_run_fails_if_output_dir_exists(command, awkward_dir, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        command("run", "sector_trend", awkward_dir, "--output", tmp_path)


def test_load_sheet_keeps_existing_table(command, tmp_path, warehouse):
    for name in ("Alfa", "Beeta"):
        rows_xml = f'<row r="1">{text_cell("A1", "Nimi")}</row><row r="2">{text_cell("A2", name)}</row>'
        (tmp_path / f"{name}.xlsx").write_bytes(workbook({"Leht1": rows_xml}))
        assert "Alfa" in command(
            "load-sheet",
            tmp_path / f"{name}.xlsx",
            warehouse.root,
            "names",
            "--sheet",
            "Leht1",
        )
