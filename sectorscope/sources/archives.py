"""Readers for ZIP archives, which Spark doesn't support natively."""

import contextlib
import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO

from pyspark.sql import DataFrame

from sectorscope.sources.decoding import BadFile, decode_files

PART_BYTES = 2**21

# Exceptions the standard library raises for truncated, corrupt, encrypted and unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    OverflowError,
)

_PART_COLUMNS = {
    "file_id": "bigint",
    "member_no": "int",
    "member_name": "string",
    "part_no": "int",
    "content": "binary",
    "sha256": "string",
    "problem": "string",
}


@contextlib.contextmanager
def open_archive(content: bytes) -> Iterator[zipfile.ZipFile]:
    """Open an archive, raising `BadFile` if corruption is detected on open or while reading its members."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            yield archive
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise BadFile("unreadable") from error


@contextlib.contextmanager
def open_first_member(content: bytes) -> Iterator[IO[bytes]]:
    """Open the first entry in an archive's central directory as a stream."""
    with open_archive(content) as archive, archive.open(
        _list_entries(archive)[0]
    ) as member:
        yield member


def extract_member_parts(
    archives: DataFrame, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Extract every member of every archive into numbered parts to limit row size.

    A member's last part contains the `sha256` of the whole member. For a corrupt or empty archive,
    the last row reports the error in `problem`, and the extracted parts are incomplete.
    """

    def extract_archive(file_id: int, content: bytes) -> Iterator[tuple]:
        try:
            with open_archive(content) as archive:
                for member_no, entry in enumerate(_list_entries(archive), start=1):
                    if not entry.filename.endswith("/"):
                        with archive.open(entry) as member:
                            for part in _iter_parts(member, part_bytes):
                                yield file_id, member_no, entry.filename, *part, None
        except BadFile as error:
            yield file_id, None, None, None, None, None, str(error)

    return decode_files(
        archives.select("file_id", "content"),
        extract_archive,
        _PART_COLUMNS,
        batch_rows=32,
    )


def _list_entries(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    if not archive.infolist():
        raise BadFile("no_members")
    return archive.infolist()


def _iter_parts(
    member: IO[bytes], part_bytes: int
) -> Iterator[tuple[int, bytes, str | None]]:
    digest, part_no = hashlib.sha256(), 1
    while len(part := member.read(part_bytes)) == part_bytes:
        digest.update(part)
        yield part_no, part, None
        part_no += 1
    digest.update(part)
    yield part_no, part, digest.hexdigest()
