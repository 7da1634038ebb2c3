"""Test the analyses on a few synthetic companies against hand-calculated results."""

from math import log

import pytest

from sectorscope.plans import competition, quality, turnover
from tests.support.compare import assert_frame_equal, to_tuples
from tests.support.files import day
from tests.support.inputs import write_inputs

# (registry code, year, revenue), all for the same activity code.
REVENUES = [
    ("a", 2021, 100),
    ("a", 2022, 100),
    ("a", 2023, 300),
    ("b", 2022, 50),
    ("b", 2023, 100),
    ("c", 2022, 50),
]
# (registry code, company name, year, Q1 turnover).
TURNOVERS = [
    ("a", "A", 2021, 200),
    ("a", "A", 2022, 200),
    ("a", "A", 2023, 900),
    ("a", "A", 2024, 1100),
]
TURNOVERS += [("g", "North", 2023, 30), ("g", "South", 2023, 10)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("by_hand"),
        revenue_lines=[
            (f"{code}{year}", "62011", amount, "jah", day(0))
            for code, year, amount in REVENUES
        ],
        annual_reports=[
            (f"{code}{year}", code, year, None, day(0)) for code, year, _ in REVENUES
        ],
        tax_quarters=[
            (code, name, amount, None, year, "i", day(0))
            for code, name, year, amount in TURNOVERS
        ],
    )


def test_coefficient_table(spark, data_dir):
    assert_frame_equal(
        turnover.coefficient_table(spark, data_dir), [("a", 2, 400.0, 1100.0, 2.75)]
    )


def test_sector_nowcast(spark, data_dir):
    assert_frame_equal(
        turnover.sector_nowcast(spark, data_dir),
        [("62011", 400.0, 1, 1100 / 2.75 + 100)],
    )


def test_coefficient_backtest(spark, data_dir):
    expected = [
        (2022, 1, 1, log(2), 0.0, 0.0, 1.0),
        (2023, 2, 1, log(3), log(450 / 300), 0.0, 0.0),
    ]
    assert_frame_equal(turnover.coefficient_backtest(spark, data_dir), expected)


def test_sector_turnover_growth(spark, data_dir):
    yearly_turnover = [
        (2022, 200.0, 200.0),
        (2023, 900.0, 200.0),
        (2024, 1100.0, 900.0),
    ]
    expected = [
        ("6201", year, 1, 1, current, previous, current / previous)
        for year, current, previous in yearly_turnover
    ]
    assert_frame_equal(turnover.sector_turnover_growth(spark, data_dir), expected)


def test_tax_group_units(spark, data_dir):
    expected = [
        ("g", 2023, "North", 30.0, 2, 0.75),
        ("g", 2023, "South", 10.0, 2, 0.25),
    ]
    assert_frame_equal(turnover.tax_group_units(spark, data_dir), expected)


def test_sector_concentration(spark, data_dir):
    yearly_metrics = [
        (2021, 1, 10_000.0, 0.0),
        (2022, 3, 3750.0, 1 / 6),
        (2023, 2, 6250.0, 0.25),
    ]
    expected = [
        ("62011", year, company_count, hhi, 1.0, 1.0, gini)
        for year, company_count, hhi, gini in yearly_metrics
    ]
    assert_frame_equal(competition.sector_concentration(spark, data_dir), expected)


def test_entrant_survival(spark, data_dir):
    expected = [
        ("62011", 2022, 2022, 2, 2, 1.0, 100.0),
        ("62011", 2022, 2023, 2, 1, 0.5, 100.0),
    ]
    assert_frame_equal(competition.entrant_survival(spark, data_dir), expected)


def test_staging_preview(spark, data_dir, warehouse):
    quality.staging_profile(spark, data_dir, warehouse_dir=warehouse.root)
    cells_df = warehouse.read(quality.STAGING_PREVIEW).where(
        "table_name = 'revenue_lines'"
    )
    sorted_cells = to_tuples(
        cells_df.orderBy("preview_no", "column_no").drop("table_name")
    )
    columns = [("report_id", 1, "string"), ("activity_code", 2, "string")]
    columns += [("revenue", 3, "decimal(18,2)"), ("main_activity", 4, "string")]
    assert [cell[:-1] for cell in sorted_cells] == [
        (preview_no, *column, 6) for preview_no in range(1, 6) for column in columns
    ]
    preview_rows = {
        tuple(cell[-1] for cell in sorted_cells[start : start + 4])
        for start in range(0, 20, 4)
    }
    assert len(preview_rows) == 5
    assert preview_rows <= {
        (f"{code}{year}", "62011", f"{amount}.00", "jah")
        for code, year, amount in REVENUES
    }
