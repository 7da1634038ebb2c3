"""Parse semicolon-delimited files stored in a binary column, each with its own header.

Finding record boundaries is sequential, because a quoted field may contain line breaks. The Python
step does only that: it streams a file and splits it into blocks of complete records. Spark rebalances
the blocks across the cluster, so one huge file doesn't cause a straggler task, and splits the fields.
"""

import functools
import io
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import IO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.schemas import SOURCE_FILE
from sectorscope.sources.decoding import BadFile, decode_files

Opener = Callable[[bytes], AbstractContextManager[IO[bytes]]]

# UTF-8, with or without a byte-order mark.
DEFAULT_ENCODING = "utf-8-sig"
BLOCK_CHARS = 2**19

# These regexes behave the same in Python and Java. A quote is special only at the start of a field.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^;]*+'
_CLOSED_RECORD = re.compile(rf"{_FIELD}(?:;{_FIELD})*")

_BLOCK_COLUMNS = SOURCE_FILE | {
    "header": "string",
    "first_record_no": "bigint",
    "records": "array<string>",
    "problem": "string",
}


def read_record_blocks(
    files: DataFrame,
    opener: Opener = io.BytesIO,
    encoding: str = DEFAULT_ENCODING,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Split each file into blocks of `records`, each with the file's column names in `header`.

    `opener` turns a download's bytes into the CSV stream. Undecodable bytes are replaced with
    U+FFFD. Every file produces at least one block, and its last block reports any error in `problem`.
    """
    split_file = functools.partial(_split_into_blocks, opener, encoding, block_chars)
    blocks = decode_files(
        files.select(*SOURCE_FILE, "content"), split_file, _BLOCK_COLUMNS, batch_rows=64
    )
    return blocks.hint("rebalance", "file_id", "first_record_no").withColumn(
        "header", header_names(F.col("header"))
    )


def split_records(blocks: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Explode blocks into one row per record: `record_no`, the `record` text and a `raw` struct of the named fields.

    Empty and missing fields are null. `too_wide` flags records with more fields than their header.
    Other block columns are preserved, and a block without records produces one row of nulls.
    """
    field_indices = F.transform(
        F.lit(list(field_names)),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    indexed_blocks = blocks.withColumns(
        {"_width": F.size("header"), "_places": field_indices}
    )
    records = indexed_blocks.select(
        "*", F.posexplode_outer("records").alias("_offset", "record")
    )
    values = (
        F.nullif(F.get("_fields", F.col("_places")[index]), F.lit(""))
        for index in range(len(field_names))
    )
    return records.withColumn("_fields", _split_fields(F.col("record"))).select(
        *(
            name
            for name in blocks.columns
            if name not in ("header", "first_record_no", "records")
        ),
        (F.col("first_record_no") + F.col("_offset")).alias("record_no"),
        "record",
        (F.array_size("_fields") > F.col("_width")).alias("too_wide"),
        F.struct(
            *(value.alias(name) for value, name in zip(values, field_names))
        ).alias("raw"),
    )


def read_headers(files: DataFrame, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Read each file's column names into `header`, which is empty if the first record is missing or unterminated."""

    def read_first_record(file_id: int, content: bytes) -> Iterator[tuple]:
        try:
            yield file_id, next(
                _iter_records(lambda: _iter_lines(io.BytesIO, content, encoding)), None
            )
        except BadFile:
            yield file_id, None

    columns = {"file_id": "bigint", "header": "string"}
    headers = decode_files(
        files.select("file_id", "content"), read_first_record, columns, batch_rows=1024
    )
    return headers.withColumn("header", header_names(F.col("header")))


def header_names(record: Column) -> Column:
    """Parse a header record into unquoted column names. A null record gives an empty array."""
    return F.coalesce(_split_fields(record), F.array())


def ends_in_quotes(starts_in_quotes: bool, line: str) -> bool:
    """Return whether a line ends inside a quoted field. A continuation line is parsed as if it opened the quote."""
    if '"' not in line:
        return starts_in_quotes
    return not _CLOSED_RECORD.fullmatch('"' + line if starts_in_quotes else line)


def strip_line_ending(text: str) -> str:
    return text[:-2] if text.endswith("\r\n") else text.removesuffix("\n")


def _split_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(";")), F.lit(f"({_FIELD});")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ";")
    )


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT})"(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)


def _split_into_blocks(
    opener: Opener,
    encoding: str,
    block_chars: int,
    file_id: int,
    file_name: str,
    content: bytes,
) -> Iterator[tuple]:
    header = None
    first_record_no = 1
    block = []
    char_count = 0
    error_status = None
    try:
        records = _iter_records(
            lambda: _iter_lines(opener, content, encoding), block_chars
        )
        header = next(records, None)
        for record in records:
            block.append(record)
            char_count += len(record)
            if char_count >= block_chars:
                yield file_id, file_name, header, first_record_no, block, None
                first_record_no, block, char_count = first_record_no + len(block), [], 0
    except BadFile as error:
        error_status = str(error)
    yield file_id, file_name, header, first_record_no, block, error_status


def _iter_lines(opener: Opener, content: bytes, encoding: str) -> Iterator[str]:
    with opener(content) as stream:
        yield from io.TextIOWrapper(stream, encoding, errors="replace", newline="\n")


def _iter_records(
    read_lines: Callable[[], Iterator[str]], quote_check_threshold: int = BLOCK_CHARS
) -> Iterator[str]:
    """Yield the non-empty records of a file, without their line endings.

    Once a record with an open quote exceeds `quote_check_threshold` characters, a second pass checks that
    the file's quotes all close. This stops an unterminated quote from buffering the rest of the file in memory.
    """
    buffered_lines: list[str] = []
    buffered_chars, quotes_validated = 0, False
    for line in read_lines():
        if ends_in_quotes(bool(buffered_lines), line):
            buffered_lines.append(line)
            buffered_chars += len(line)
            if buffered_chars > quote_check_threshold and not quotes_validated:
                if functools.reduce(ends_in_quotes, read_lines(), False):
                    break
                quotes_validated = True
            continue
        if buffered_lines:
            line = "".join([*buffered_lines, line])
            buffered_lines = []
            buffered_chars = 0
        if record := strip_line_ending(line):
            yield record
    if buffered_lines:
        raise BadFile("malformed")
