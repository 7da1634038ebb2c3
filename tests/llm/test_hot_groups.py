"""Data skew tests: when duplicates of one text or row make up a third of a corpus, no single task may read them all."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from tests.llm.hot_groups import CASES, ROW_COUNT


@pytest.fixture(scope="module")
def report(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("hot_groups")
    subprocess.run(
        [sys.executable, "-m", "tests.llm.hot_groups", str(work_dir)],
        cwd=Path(__file__).parents[2],
        check=True,
    )
    return json.loads((work_dir / "report.json").read_text())


@pytest.mark.parametrize(("operator", "group"), CASES)
def test_no_task_reads_entire_skewed_group(report, operator, group):
    case_name = f"{operator}-{group}"
    assert report["rows"][case_name] == (
        ROW_COUNT if operator == "sharding" else ROW_COUNT * 2 // 3 + 1
    )
    assert 0 < max(map(max, report["reads"][case_name].values())) < ROW_COUNT / 5
