"""Read Excel workbooks into a DataFrame of cells, since Spark has no built-in Excel reader."""

import datetime
import functools
import math
import posixpath
from collections.abc import Iterator
from xml.etree import ElementTree
from zipfile import ZipFile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.operators.joins import join_skewed
from sectorscope.scratch import materialize
from sectorscope.sources.archives import open_archive
from sectorscope.sources.decoding import BadFile, decode_files

# Each cell populates exactly one of these columns.
VALUE_COLUMNS = {
    "text_value": "string",
    "number_value": "double",
    "date_value": "date",
    "bool_value": "boolean",
}
CELL_COLUMNS = {
    "row_no": "int",
    "column_no": "int",
    "column_name": "string",
} | VALUE_COLUMNS

# Maximum number of columns per sheet in the XLSX format.
MAX_COLUMNS = 16_384

# Size limit of a task's shared string cache for one workbook, and the per-string overhead counted against it.
MAX_BUFFERED_CHARS = 2**26
_STRING_OVERHEAD = 128

# An int value is the index of a shared string that the task has not cached.
_VALUE_TYPES = (str, float, datetime.date, bool, int)
_NULL_CELL_LOCATION = (None,) * 4

# Built-in date format IDs, and the epochs of Excel's two date systems.
_DATE_FORMATS = {"14", "15", "16", "17", "22"}
_EXCEL_EPOCH_1900 = datetime.date(1899, 12, 30)
_EXCEL_EPOCH_1904 = datetime.date(1904, 1, 1)


def read_cells(
    workbooks: DataFrame, sheet_name: Column, held_chars: int = MAX_BUFFERED_CHARS
) -> DataFrame:
    """Return the non-empty cells of the sheet `sheet_name`, or of all sheets where it is null.

    Text cells in row 1 provide the column names and are also returned. Columns without a header are
    skipped. Each workbook ends with one row that has no cell data, only a `status`: 'read', 'no_sheet'
    or 'unreadable'. Sheets are streamed, so an 'unreadable' workbook may still produce some cells.

    Workbooks are decoded once, eagerly. Shared strings beyond the first `held_chars` characters of a
    workbook are emitted as rows and joined back to their cells, so the limit never affects the result.
    """
    columns = {
        "file_id": "bigint",
        "status": "string",
        "sheet": "string",
    } | CELL_COLUMNS
    # Parsing a workbook costs far more than shuffling it, so rebalance the partitions first.
    rebalanced = workbooks.select("file_id", sheet_name.cast("string"), "content").hint(
        "rebalance", "file_id"
    )
    decoder = functools.partial(_decode_workbook, held_chars)
    decoded = materialize(
        decode_files(
            rebalanced, decoder, columns | {"string_no": "bigint"}, batch_rows=8192
        )
    )
    cells = decoded.where(F.isnull("string_no"))
    indexed = decoded.where(F.isnotnull("string_no"))
    if not indexed.isEmpty():
        shared_strings = indexed.where(F.isnull("row_no")).select(
            "file_id", "string_no", "text_value"
        )
        unresolved_cells = indexed.where(F.isnotnull("row_no")).drop("text_value")
        cells = cells.unionByName(
            join_skewed(unresolved_cells, shared_strings, ["file_id", "string_no"])
        )
    return cells.drop("string_no")


def _decode_workbook(
    held_chars: int, file_id: int, wanted: str | None, content: bytes
) -> Iterator[tuple]:
    status = "no_sheet"
    try:
        with open_archive(content) as archive:
            workbook = _Workbook(archive)
            for string_no, text in workbook.hold_strings(held_chars):
                yield file_id, None, *_NULL_CELL_LOCATION, text, None, None, None, string_no
            for sheet_name in workbook.sheets:
                if wanted in (None, sheet_name):
                    status = "read"
                    for *location, value in workbook.cells(sheet_name):
                        yield file_id, None, sheet_name, *location, *_to_value_columns(
                            value
                        )
    except (BadFile, LookupError, ElementTree.ParseError):
        status = "unreadable"
    yield file_id, status, *_NULL_CELL_LOCATION, *_to_value_columns(None)


def _to_value_columns(value: object) -> list:
    return [value if type(value) is value_type else None for value_type in _VALUE_TYPES]


class _Workbook:
    def __init__(self, archive: ZipFile):
        self._archive = archive
        rels = [
            dict(rel.attrib)
            for rel in self._elements("xl/_rels/workbook.xml.rels", "Relationship")
        ]
        paths = [
            posixpath.normpath(posixpath.join("/xl", rel["Target"]))[1:] for rel in rels
        ]
        paths_by_id = {rel["Id"]: path for rel, path in zip(rels, paths)}
        paths_by_type = {
            posixpath.basename(rel["Type"]): path for rel, path in zip(rels, paths)
        }

        root = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        self.sheets = {
            sheet.attrib["name"]: paths_by_id[value]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }
        uses_1904 = any(
            settings.get("date1904") in ("1", "true")
            for settings in root.iterfind("{*}workbookPr")
        )
        self._day_zero = _EXCEL_EPOCH_1904 if uses_1904 else _EXCEL_EPOCH_1900
        self._strings_part = paths_by_type.get("sharedStrings")
        self._string_count = 0
        self._held: dict[int, str] = {}
        self._date_styles = {
            str(index)
            for styles in self._elements(paths_by_type.get("styles"), "cellXfs")
            for index, style in enumerate(styles)
            if style.get("numFmtId") in _DATE_FORMATS
        }

    def hold_strings(self, char_budget: int) -> Iterator[tuple[int, str]]:
        """Cache shared strings up to `char_budget`, and yield (index, text) for the remaining non-empty ones.

        Must be fully consumed before calling `cells`.
        """
        for string_no, text in enumerate(self._shared_strings()):
            self._string_count += 1
            char_budget -= len(text) + _STRING_OVERHEAD
            if char_budget >= 0:
                self._held[string_no] = text
            elif text:
                yield string_no, text

    def cells(self, sheet_name: str) -> Iterator[tuple]:
        """Yield (row_no, column_no, column_name, value). Rows and cells without an address follow the previous one."""
        column_names, row_no = {}, 0
        for row in self._elements(self.sheets[sheet_name], "row"):
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            if row_no == 1:
                self._hold_names(row)
            namespace = row.tag.removesuffix("row")
            for cell in row.findall(f"{namespace}c"):
                column_no = _column_number(cell.get("r", "")) or column_no + 1
                if not (0 < row_no < 2**31 and 0 < column_no <= MAX_COLUMNS):
                    raise BadFile("unreadable")
                value = self._value(cell, cell.findtext(f"{namespace}v", ""))
                if value == "":
                    continue
                if row_no == 1 and isinstance(value, str):
                    column_names[column_no] = value
                if column_no in column_names:
                    yield row_no, column_no, column_names[column_no], value

    def _hold_names(self, header: ElementTree.Element) -> None:
        values = (
            self._value(cell, cell.findtext("{*}v", ""))
            for cell in header.iterfind("{*}c")
        )
        if uncached := {value for value in values if type(value) is int}:
            self._held.update(
                entry
                for entry in enumerate(self._shared_strings())
                if entry[0] in uncached
            )

    def _shared_strings(self) -> Iterator[str]:
        if self._strings_part is None:
            return
        with self._archive.open(self._strings_part) as stream:
            events = ElementTree.iterparse(stream, ("start", "end"))
            _, root = next(events)
            for event, element in events:
                if event == "end" and element.tag.rpartition("}")[2] == "si":
                    yield _extract_text(element)
                    root.clear()

    def _value(
        self, cell: ElementTree.Element, raw_value: str
    ) -> str | float | datetime.date | bool | int:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return _extract_text(cell)
        if not raw_value or cell_type in ("str", "e"):
            return raw_value
        if cell_type == "s":
            string_no = int(raw_value)
            if not 0 <= string_no < self._string_count:
                raise BadFile("unreadable")
            return self._held.get(string_no, string_no)
        if cell_type == "b":
            return raw_value in ("1", "true")
        if cell_type == "d":
            return datetime.datetime.fromisoformat(raw_value).date()
        if cell.get("s", "0") in self._date_styles:
            return self._day_zero + datetime.timedelta(
                days=math.floor(float(raw_value))
            )
        return float(raw_value)

    def _elements(
        self, part: str | None, tag_name: str
    ) -> Iterator[ElementTree.Element]:
        """Stream the `tag_name` elements from an optional XML part, clearing each after use."""
        if part is None:
            return
        with self._archive.open(part) as stream:
            tag_suffix = f"}}{tag_name}"
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith(tag_suffix) or element.tag == tag_name:
                    yield element
                    element.clear()


def _extract_text(element: ElementTree.Element) -> str:
    """Extract plain or rich text, ignoring phonetic hints."""
    tag_name = element.tag.rpartition("}")[2]
    if tag_name == "t":
        return element.text or ""
    return "" if tag_name == "rPh" else "".join(map(_extract_text, element))


def _column_number(address: str) -> int:
    column_no = 0
    for letter in address.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no
