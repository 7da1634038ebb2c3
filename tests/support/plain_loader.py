"""Sequential, pure-Python reference implementation of the loading rules. It shares no code with the library."""

import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

REQUIRED_COLUMNS = {
    "tax": ["Registrikood", "Nimi", "Kaive", "Maakond"],
    "revenue": ["report_id", "emtak", "Jaotatud müügitulu", "põhitegevusala"],
    "reports": ["report_id", "registrikood", "aruandeaast", "period_end"],
}


@dataclass
class LoadedFile:
    file_id: int
    name: str
    dataset: str | None
    status: str = "loaded"
    records: list = field(default_factory=list)
    rows: list = field(default_factory=list)
    faults: list = field(default_factory=list)


def parse_csv(content):
    """Return the complete records as lists of fields, and whether all quotes were closed."""
    text = content.decode("utf-8", "replace").removeprefix("\N{BYTE ORDER MARK}")
    records = []
    fields = []
    value = ""
    state = "start"
    is_blank = True
    for index, char in enumerate(text):
        if state == "quoted":
            if char == '"':
                state = "quote_seen"
            else:
                value += char
        elif char == '"' and state in ("start", "quote_seen"):
            value += '"' * (state == "quote_seen")
            state, is_blank = "quoted", False
        elif char == ";":
            fields = [*fields, value]
            value = ""
            state = "start"
            is_blank = False
        elif char == "\n":
            records += [] if is_blank else [[*fields, value]]
            fields = []
            value = ""
            state = "start"
            is_blank = True
        elif text[index : index + 2] != "\r\n":
            value = value + char
            state = "plain"
            is_blank = False
    if state != "quoted" and not is_blank:
        records.append([*fields, value])
    return records, state != "quoted"


def get_latest_file_ids(downloads):
    return set(
        {
            name: file_id
            for file_id, name, _, _ in sorted(
                downloads, key=lambda row: (row[2], row[0])
            )
        }.values()
    )


def dataset_of(file_name, source):
    if source == "tax":
        return (
            "tax"
            if file_name.endswith(".csv") and "tasutud_maksud" in file_name
            else None
        )
    if file_name.endswith(".zip"):
        return (
            "revenue"
            if "EMTAK" in file_name
            else "reports" if "yldandmed" in file_name else None
        )
    return None


def load_files(downloads, source):
    """Return the load result for each download. `source` is 'tax' or 'register'."""
    latest_ids = get_latest_file_ids(downloads)
    files = []
    for file_id, name, _, content in downloads:
        file = LoadedFile(file_id, name, dataset_of(name, source))
        file.status = (
            "superseded"
            if file_id not in latest_ids
            else _load_file(file, content) if file.dataset else "ignored"
        )
        files.append(file)
    return files


def _load_file(file, content):
    period = []
    if file.dataset == "tax":
        tokens = file.name[:-4].split("_")
        if len(tokens) < 4 or not re.fullmatch("[0-9]{4}", tokens[2]):
            return "bad_name"
        period = [int(tokens[2]), tokens[3]]
    else:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            if not archive.infolist():
                return "no_members"
            content = archive.read(archive.infolist()[0])
        except zipfile.BadZipFile:
            return "unreadable"

    records, quotes_closed = parse_csv(content)
    if not records or not set(REQUIRED_COLUMNS[file.dataset]) <= set(records[0]):
        return "missing_column"
    header = records.pop(0)
    if not quotes_closed or any(len(record) > len(header) for record in records):
        return "malformed"

    file.records = records
    for record_no, record in enumerate(records, start=1):
        values = []
        for column in REQUIRED_COLUMNS[file.dataset]:
            text = (record + [""] * len(header))[header.index(column)]
            try:
                values.append(_parse_value(column, text))
            except ValueError:
                file.faults.append((record_no, column, text))
        if len(values) == len(REQUIRED_COLUMNS[file.dataset]):
            file.rows.append((*values, *period))
    return "loaded"


def _parse_value(column, text):
    if column not in ("Kaive", "Jaotatud müügitulu", "aruandeaast", "period_end"):
        return text or None
    if column == "Kaive":
        text = "".join(
            "." if char == "," else char for char in text if char not in " \xa0"
        )
    if text in ("", "NA", "NULL"):
        return None
    digit_mask = re.sub("[0-9]", "9", text)
    if column == "aruandeaast" and digit_mask[:4] == "9999" and text[4:] in ("", ".0"):
        return int(text[:4])
    if column == "period_end" and digit_mask in ("99.99.9999", "9999-99-99"):
        return date.fromisoformat("-".join(reversed(text.split("."))))
    if column in ("Kaive", "Jaotatud müügitulu") and re.fullmatch(
        r"-?9{1,15}(\.9+)?", digit_mask
    ):
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    raise ValueError(text)
