"""Apply a decoder to a DataFrame of files on the executors, with bounded memory."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sectorscope.schemas import Columns, to_ddl


class BadFile(Exception):
    """Raised when a file can't be processed. The message is recorded as the file's status."""


def decode_files(
    files: DataFrame,
    decoder: Callable[..., Iterable[tuple]],
    columns: Columns,
    batch_rows: int,
) -> DataFrame:
    """Call `decoder` with each row's values and return the yielded tuples as a DataFrame with schema `columns`.

    Output is streamed in Arrow batches of `batch_rows` while the decoder is still reading, so a
    file's decoded size may far exceed the available memory.
    """
    return decode_rows(
        files,
        lambda rows: itertools.chain.from_iterable(itertools.starmap(decoder, rows)),
        columns,
        batch_rows,
    )


def decode_rows(
    source: DataFrame,
    decoder: Callable[[Iterator[list]], Iterator[tuple]],
    columns: Columns,
    batch_rows: int,
) -> DataFrame:
    """Like `decode_files`, but pass `decoder` an iterator over all of a partition's rows, in order."""
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded_rows = decoder(
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        while rows := list(itertools.islice(decoded_rows, batch_rows)):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return source.mapInArrow(decode_partition, schema)
