"""Builders for synthetic archives, workbooks and downloads."""

import io
import zipfile
from datetime import datetime, timedelta

from sectorscope.schemas import DOWNLOAD, to_ddl

TAX_HEADER = "Registrikood;Nimi;Maakond;Kaive"
REVENUE_HEADER = "report_id;emtak;Jaotatud müügitulu;põhitegevusala"
REPORT_HEADER = "report_id;registrikood;aruandeaast;period_end"

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def day(offset):
    return datetime(2024, 9, 28) + timedelta(days=offset)


def lines(*texts):
    return "".join(f"{text}\n" for text in texts).encode()


def make_zip_archive(*members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from (name, content) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def workbook(sheets, shared_strings=(), settings=""):
    """Build an XLSX workbook from each sheet's row XML. Style 1 is a date format and style 2 a number format."""
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="s{index}"/>' for index, name in enumerate(sheets)
    )
    targets = [
        (f"s{index}", "worksheet", f"worksheets/{index}.xml")
        for index in range(len(sheets))
    ]
    targets += [
        ("styles", "styles", "/xl/styles.xml"),
        ("strings", "sharedStrings", "strings.xml"),
    ]
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for rel_id, rel_type, path in targets
    )
    formats_xml = '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="4"/>'
    strings_xml = "".join(f"<si>{text}</si>" for text in shared_strings)
    return make_zip_archive(
        (
            "xl/workbook.xml",
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{settings}<sheets>{sheets_xml}</sheets></workbook>',
        ),
        ("xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"),
        (
            "xl/styles.xml",
            f'<styleSheet xmlns="{_SPREADSHEET_NS}"><cellXfs>{formats_xml}</cellXfs></styleSheet>',
        ),
        ("xl/strings.xml", f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>'),
        *(
            (
                f"xl/worksheets/{index}.xml",
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
            )
            for index, rows_xml in enumerate(sheets.values())
        ),
    )


def text_cell(address, text):
    return f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>'


def make_download_rows(files):
    """Build download rows from a mapping of file names to contents, with timestamps one day apart."""
    return [
        (file_id, name, day(file_id), content)
        for file_id, (name, content) in enumerate(files.items(), start=1)
    ]


def make_downloads_df(spark, files):
    return spark.createDataFrame(make_download_rows(files), to_ddl(DOWNLOAD))
