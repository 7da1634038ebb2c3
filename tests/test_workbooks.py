"""Tests for Excel ingestion. The hand-written workbooks are synthetic, and some are deliberately corrupt."""

import collections
import html
import io
import re
import zipfile
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from sectorscope.ingest import sheets
from sectorscope.plans import ingestion
from sectorscope.sources.inputs import read_input
from sectorscope.sources.xlsx import read_cells
from tests.support.compare import assert_frame_equal, to_tuples
from tests.support.files import make_zip_archive, day, text_cell, workbook
from tests.support.inputs import add_rows, read_rows, write_inputs

HEADER_CELLS_XML = "".join(
    text_cell(f"{column}1", name)
    for column, name in zip(
        ["A", "B", "C", "D", "AA"], ["n", "a.b ", "day", "ok", "mixed"]
    )
)
ROWS_XML = (
    f'<row r="1">{HEADER_CELLS_XML}<c r="AB1"><v>7</v></c></row>'
    '<row r="2"><c r="A2" s="2"><f>1+1</f><v>2</v></c><c r="B2" t="s"><v>0</v></c><c r="C2" s="1"><v>45291.75</v></c>'
    '<c r="D2" t="b"><v>0</v></c><c r="AA2"><v>20000000</v></c><c r="AB2"><v>1</v></c></row>'
    '<row r="5"><c r="A5" s="1"/><c r="B5" t="s"><v>1</v></c><c r="AA5" t="str"><f>A1</f><v>007</v></c></row>'
    "<row><c><v>0</v></c></row>"
)
SHARED_STRINGS = ["<r><t> Õun</t></r><r><t> OÜ</t></r><rPh><t>hint</t></rPh>", "<t/>"]
FULL_WORKBOOK = workbook({"Cover": "", "Sheet1": ROWS_XML}, SHARED_STRINGS)
TRUNCATED_WORKBOOK = workbook({"Sheet1": ROWS_XML + "<row"}, SHARED_STRINGS)


def make_single_cell_workbook(text):
    return workbook(
        {
            "Sheet1": f'<row r="1">{text_cell("A1", "name")}</row><row r="2">{text_cell("A2", text)}</row>'
        }
    )


def reference_sheets(content):
    """Parse a workbook into {sheet: {(row_no, column_no): value}}, or {} if not a ZIP file. Assumes regular markup."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )

    def parse_cell(attributes, body):
        body = re.sub("<f>.*</f>|</?v>", "", body)
        if 't="b"' in attributes:
            return body == "1"
        if " t=" in attributes:
            return html.unescape(
                re.sub(
                    "<[^>]*>",
                    "",
                    shared_strings[int(body)] if 't="s"' in attributes else body,
                )
            )
        return (
            date(1899, 12, 30) + timedelta(int(float(body)))
            if 's="1"' in attributes
            else float(body)
        )

    cells_by_sheet = {}
    for name, rel_id in re.findall(
        '<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"]
    ):
        path = re.search(
            f'Id="{rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
        cells = re.findall(
            r'(?s)<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{path}"]
        )
        values = {
            (int(row), ord(column) - 64): parse_cell(attributes, body)
            for column, row, attributes, body in cells
        }
        cells_by_sheet[name] = {
            position: cell
            for position, cell in values.items()
            if cell != "" and isinstance(values.get((1, position[1])), str)
        }
    return cells_by_sheet


def test_ingested_sample_workbooks_match_reference(spark, sample_dir):
    tables = {}
    for file_id, table, sheet, _, content in sorted(
        read_rows(sample_dir, "workbooks"), key=lambda row: (row[3], row[0])
    ):
        if (cells := reference_sheets(content).get(sheet or "Sheet1")) is not None:
            tables.setdefault(table, (file_id, cells))
    expected = [
        (
            table,
            row,
            column,
            file_id,
            cells[1, column],
            *(
                value if type(value) is value_type else None
                for value_type in (str, float, date, bool)
            ),
        )
        for table, (file_id, cells) in tables.items()
        for (row, column), value in cells.items()
        if row > 1
    ]
    assert_frame_equal(ingestion.ingest_workbooks(spark, sample_dir), expected)


def test_infers_column_types_for_sample_workbooks(spark, sample_dir):
    spark_types = {(float,): "double", (date,): "date", (bool,): "boolean"}
    types_by_column = collections.defaultdict(list)
    for file_id, *_, content in read_rows(sample_dir, "workbooks"):
        for sheet, cells in reference_sheets(content).items():
            for (row, column), value in cells.items():
                types_by_column[file_id, sheet, column, cells[1, column]] += [
                    type(value)
                ] * (row > 1)
    expected = [
        (*column, len(types), spark_types.get(tuple(set(types)), "string"))
        for column, types in types_by_column.items()
    ]
    assert_frame_equal(ingestion.workbook_column_types(spark, sample_dir), expected)


def test_preserves_cell_positions_and_types(spark, tmp_path, warehouse):
    data_dir = write_inputs(tmp_path, workbooks=[(1, "t", None, day(0), FULL_WORKBOOK)])
    cells_df = ingestion.ingest_workbooks(
        spark, data_dir, warehouse_dir=warehouse.root
    ).drop("table_name", "file_id")
    assert_frame_equal(
        cells_df,
        [
            (2, 1, "n", None, 2.0, None, None),
            (2, 2, "a.b ", " Õun OÜ", None, None, None),
            (2, 3, "day", None, None, date(2023, 12, 31), None),
            (2, 4, "ok", None, None, None, False),
            (2, 27, "mixed", None, 20000000.0, None, None),
            (5, 27, "mixed", "007", None, None, None),
            (6, 1, "n", None, 0.0, None, None),
        ],
    )
    table_df = sheets.read_sheet_table(warehouse, "t")
    assert table_df.dtypes == [
        ("n", "double"),
        ("a.b ", "string"),
        ("day", "date"),
        ("ok", "boolean"),
        ("mixed", "string"),
    ]
    assert to_tuples(table_df) == [
        (2.0, " Õun OÜ", date(2023, 12, 31), False, "20000000"),
        (None, None, None, None, "007"),
        (0.0, None, None, None, None),
    ]


def test_table_from_first_successful_request_is_never_overwritten(
    spark, tmp_path, warehouse
):
    requests = [
        (1, "t", None, day(0), TRUNCATED_WORKBOOK),
        (2, "t", "sheet1", day(1), FULL_WORKBOOK),
        (4, "t", None, day(2), make_single_cell_workbook("first")),
        (5, "t", None, day(2), make_single_cell_workbook("tied")),
        (3, "t", None, day(3), make_single_cell_workbook("later")),
        (6, "T", "Cover", day(0), FULL_WORKBOOK),
        (7, "T", None, day(1), make_single_cell_workbook("after an empty sheet")),
        (8, "never", None, day(0), make_zip_archive(("note.txt", b""))),
    ]
    data_dir = write_inputs(tmp_path, workbooks=requests)
    for _ in range(2):
        cells_df = ingestion.ingest_workbooks(
            spark, data_dir, warehouse_dir=warehouse.root
        )
        assert_frame_equal(
            cells_df.select("table_name", "file_id", "text_value"), [("t", 4, "first")]
        )
        failures_df = warehouse.read(sheets.FAILED_REQUESTS).select("file_id", "status")
        assert_frame_equal(
            failures_df, [(1, "unreadable"), (2, "no_sheet"), (8, "unreadable")]
        )
        add_rows(
            data_dir,
            "workbooks",
            [
                (
                    9,
                    "t",
                    None,
                    day(-1),
                    make_single_cell_workbook("earlier, but too late"),
                )
            ],
        )
    assert sheets.read_sheet_table(warehouse, "T").isEmpty()
    with pytest.raises(LookupError):
        sheets.read_sheet_table(warehouse, "never")


def test_truncated_workbook_has_no_columns(spark, tmp_path):
    header_only = workbook({"Other": f'<row r="1">{text_cell("C1", "unused")}</row>'})
    data_dir = write_inputs(
        tmp_path,
        workbooks=[
            (1, "a", None, day(0), TRUNCATED_WORKBOOK),
            (2, "b", None, day(0), header_only),
        ],
    )
    assert_frame_equal(
        ingestion.workbook_column_types(spark, data_dir),
        [(2, "Other", 3, "unused", 0, "string")],
    )


@pytest.mark.parametrize("held_chars", [0, 1000])
def test_shared_strings_over_in_memory_limit_are_resolved_by_join(
    spark, sample_dir, tmp_path, held_chars
):
    dangling_ref_workbook = workbook({"Sheet1": ROWS_XML}, SHARED_STRINGS[:1])
    synthetic_rows = [
        (-number, "t", None, day(0), content)
        for number, content in enumerate(
            [FULL_WORKBOOK, TRUNCATED_WORKBOOK, dangling_ref_workbook], 1
        )
    ]
    requests_df = read_input(
        spark, write_inputs(tmp_path, workbooks=synthetic_rows), "workbooks"
    )
    workbooks_df = requests_df.union(read_input(spark, sample_dir, "workbooks"))
    cells_df = read_cells(workbooks_df, F.lit(None), held_chars)
    assert_frame_equal(cells_df, to_tuples(read_cells(workbooks_df, F.lit(None))))
    statuses_df = cells_df.where("file_id < 0 AND status IS NOT NULL").select(
        "file_id", "status"
    )
    assert_frame_equal(
        statuses_df, [(-1, "read"), (-2, "unreadable"), (-3, "unreadable")]
    )


def test_supports_1904_date_system(spark, tmp_path):
    rows_xml = f'<row r="1">{text_cell("A1", "day")}</row><row r="2"><c r="A2" s="1"><v>1</v></c></row>'
    content = workbook({"Sheet1": rows_xml}, settings='<workbookPr date1904="1"/>')
    cells_df = ingestion.ingest_workbooks(
        spark, write_inputs(tmp_path, workbooks=[(1, "t", None, day(0), content)])
    )
    assert cells_df.first().date_value == date(1904, 1, 2)
