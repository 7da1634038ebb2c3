"""Test SQL queries over loaded sheets. The small workbooks are synthetic."""

import collections
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sectorscope.functions.amounts import to_decimal_string
from sectorscope.ingest import sheets
from sectorscope.plans import ingestion
from sectorscope.sql import query_warehouse
from tests.support.compare import assert_frame_equal, to_tuples
from tests.support.files import day, text_cell, workbook
from tests.support.inputs import write_inputs

SQL_INJECTION_NAME = "x`; DROP TABLE t.u --"


def sheet(*rows):
    def render_cell(address, value):
        return (
            text_cell(address, value)
            if isinstance(value, str)
            else f'<c r="{address}"><v>{value}</v></c>'
        )

    def render_row(row_no, values):
        return f'<row r="{row_no}">{"".join(map(render_cell, (f"{letter}{row_no}" for letter in "ABCD"), values))}</row>'

    return workbook(
        {
            "Sheet1": "".join(
                render_row(row_no, values)
                for row_no, values in enumerate(rows, start=1)
            )
        }
    )


def as_text(value):
    if isinstance(value, float):
        return f"{Decimal(repr(value)).normalize():f}"
    return value if isinstance(value, str | None) else str(value).lower()


def test_to_decimal_string_avoids_scientific_notation(spark):
    numbers = [
        0.0,
        12.0,
        100.0,
        0.5,
        -1200.25,
        2e7,
        123456789.125,
        5e-5,
        -1.5e-20,
        1e40,
        None,
    ]
    result_df = spark.createDataFrame(
        [(number,) for number in numbers], "n double"
    ).select(to_decimal_string(F.col("n")))
    assert to_tuples(result_df) == [(as_text(number),) for number in numbers]


def test_sheet_tables_can_be_queried_together_and_by_name(spark, tmp_path, warehouse):
    mixed_type_rows = [
        ("Kaive", "EMTAK", "EMTAK"),
        (0.1, 62011),
        ("0.2", "62011"),
        (" 5", "62011"),
        (7, ""),
        ("", "", "dropped"),
    ]
    rows_by_table = {
        "t": mixed_type_rows,
        "T": [("EMTAK", "Kaive"), ("a", 1), ("a", 1)],
        SQL_INJECTION_NAME: [("a b", "emtak"), (3, "x")],
    }
    load_requests = [
        (i, name, None, day(0), sheet(*rows))
        for i, (name, rows) in enumerate(rows_by_table.items())
    ]
    data_dir = write_inputs(tmp_path, workbooks=load_requests)
    assert_frame_equal(
        ingestion.query_loaded_sheets(spark, data_dir, warehouse_dir=warehouse.root),
        [
            ("t", "62011", 3, 0.3, "string"),
            ("t", None, 1, 7.0, "string"),
            ("T", "a", 2, 2.0, "double"),
        ],
    )
    lowercase_table_df = query_warehouse(warehouse, "SELECT * FROM t")
    assert (
        lowercase_table_df.dtypes == [("Kaive", "string"), ("EMTAK", "string")]
        and lowercase_table_df.count() == 4
    )
    assert_frame_equal(
        query_warehouse(
            warehouse, "SELECT count(*) FROM t UNION ALL SELECT count(*) FROM T"
        ),
        [(4,), (2,)],
    )
    query = (
        f"SELECT `a b` FROM `{SQL_INJECTION_NAME.replace('`', '``')}` WHERE EMTAK = ?"
    )
    assert_frame_equal(query_warehouse(warehouse, query, ["x"]), [(3.0,)])
    assert not spark.catalog.tableExists("t")


def test_sample_sheet_turnover_matches_cell_totals(spark, sample_dir, warehouse):
    result = to_tuples(
        ingestion.query_loaded_sheets(spark, sample_dir, warehouse_dir=warehouse.root)
    )
    cells_by_row = collections.defaultdict(dict)
    columns_by_table = collections.defaultdict(set)
    for table, _, row_no, _, column, *values in to_tuples(
        warehouse.read(sheets.SHEET_CELLS).dropna(subset="row_no")
    ):
        columns_by_table[table].add(column)
        if row_no > 1:
            cells_by_row[table, row_no][column] = next(
                value for value in values if value is not None
            )
    amounts = collections.defaultdict(list)
    for (table, _), cells in cells_by_row.items():
        if {"EMTAK", "Kaive"} <= columns_by_table[table]:
            amounts[table, as_text(cells.get("EMTAK"))].append(
                as_text(cells.get("Kaive")) or ""
            )
    assert len(result) == len(amounts) > 0
    for table, activity, row_count, turnover, _ in result:
        parsed_amounts = [
            Decimal(text)
            for text in amounts[table, activity]
            if re.fullmatch(r"-?\d+(\.\d+)?", text)
        ]
        assert row_count == len(amounts[table, activity])
        assert turnover == (
            pytest.approx(float(sum(parsed_amounts))) if parsed_amounts else None
        )
