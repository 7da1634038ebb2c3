"""Test every job against empty input tables."""

from pathlib import Path

import pytest

from sectorscope.jobs import JOBS
from tests.support.ahead import run_ahead

# These jobs report table or column metadata, so they return rows even for empty inputs.
EMPTY_INPUT_ROW_COUNTS = {
    "staging_profile": 14,
    "staging_preview": 14,
    "load_previews": 19,
    "strict_loads": 5,
}


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    with run_ahead(
        request, lambda name: JOBS[name](spark, empty_dir).toArrow()
    ) as results:
        yield results


@pytest.mark.parametrize("name", JOBS)
def test_job_succeeds(empty_results, name):
    assert len(empty_results[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_documented_columns(empty_results, name):
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    (entry,) = (
        line for line in job_docs.splitlines() if line.startswith(f"| `{name}` |")
    )
    assert entry.endswith(f"| {', '.join(empty_results[name].result().column_names)} |")
