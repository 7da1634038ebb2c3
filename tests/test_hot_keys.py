"""Test data skew handling: when a hot key holds a third of a table, no single task may read all of its rows."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from tests.support.inputs import read_rows

# One job per join, ranking or merge strategy, mapped to the smallest of the large tables it shuffles.
JOB_TABLES = {
    "build_star_schema": "revenue_lines",
    "upsert_facts": "revenue_lines",
    "upsert_tax_declarations": "tax_quarters",
    "company_history": "tax_quarters",
    "company_name_groups": "tax_quarters",
    "trailing_four_quarters": "tax_quarters",
    "tax_group_units": "tax_quarters",
    "key_violations": "revenue_lines",
    "revenue_reconciliation": "revenue_lines",
    "revenue_restatements": "revenue_lines",
    "refresh_double_counts": "revenue_lines",
    "report_audit_sample": "revenue_lines",
    "main_activity_bias": "revenue_lines",
    "top_turnover_rows": "revenue_lines",
    "top_companies_in_sector": "revenue_lines",
    "market_shares": "revenue_lines",
    "sector_size_benchmarks": "revenue_lines",
    "size_peers": "revenue_lines",
    "conversion_coefficient": "revenue_lines",
    "fiscal_year_coefficient": "revenue_lines",
    "flag_unusual_declarations": "revenue_lines",
    "stream_current_companies": "tax_quarters",
    "stream_fact_join": "revenue_lines",
    "stream_sector_leaders": "revenue_lines",
}


@pytest.fixture(scope="module")
def task_reads(sample_dir, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("hot_keys")
    cmd = [
        sys.executable,
        "-m",
        "tests.support.hot_keys",
        sample_dir,
        str(work_dir),
        *JOB_TABLES,
    ]
    subprocess.run(cmd, cwd=Path(__file__).parents[1], check=True)
    return json.loads((work_dir / "reads.json").read_text())


@pytest.mark.parametrize(("name", "table"), JOB_TABLES.items())
def test_no_task_reads_all_hot_key_rows(task_reads, sample_dir, name, table):
    max_records_read = max(
        max(read_counts) for read_counts in task_reads[name].values()
    )
    assert 0 < max_records_read < len(read_rows(sample_dir, table)) / 5
