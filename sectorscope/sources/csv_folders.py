"""Read directories of plain CSV files of any size, using the `delimited` dialect and multiple tasks per file.

A task that starts mid-file can't know whether it is inside a quoted field, so it groups its lines into
chunks and parses each under both quote states. A prefix scan over the small chunk summaries resolves
each chunk's actual quote state and first record number. The chunks are then split into records
independently, and the few records that span chunk boundaries are reassembled from their fragments.
"""

import codecs
import functools
import io
import itertools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorscope.operators.joins import join_skewed
from sectorscope.schemas import SOURCE_FILE
from sectorscope.scratch import materialize
from sectorscope.sources.decoding import decode_files, decode_rows
from sectorscope.sources.delimited import (
    DEFAULT_ENCODING,
    ends_in_quotes,
    header_names,
    strip_line_ending,
)
from sectorscope.sources.downloads import (
    discover_files,
    coalesce_scan,
    source_file_columns,
)

# Small enough that a Parquet reader's batch of a few thousand chunks fits in memory.
CHUNK_BYTES = 2**15

# `place` orders chunks within a file. The arrays are indexed by initial quote state (0 = outside, 1 = inside).
_CHUNK_KEY = {"file_id": "bigint", "place": "bigint"}
_CHUNK_COLUMNS = _CHUNK_KEY | {
    "text": "string",
    "bytes": "bigint",
    "ends_open": "array<int>",
    "begun": "array<int>",
}
_FRAGMENT_COLUMNS = (
    _CHUNK_KEY
    | SOURCE_FILE
    | {"header": "string", "first_record_no": "bigint", "records": "array<string>"}
)


def read_folder_blocks(
    spark: SparkSession,
    folder: str,
    pattern: str,
    file_filter: Column,
    encoding: str = DEFAULT_ENCODING,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read files whose `file_name` matches `pattern` and `file_filter`, like `delimited.read_record_blocks`.

    The encoding must represent a line feed as the same single byte as ASCII.
    """
    files = materialize(
        discover_files(spark, folder, pattern)
        .where(file_filter)
        .select(*SOURCE_FILE, "size_bytes")
    )
    lines = spark.read.text(folder, lineSep="\n", pathGlobFilter=pattern).select(
        *source_file_columns(),
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    # The text reader has already skipped any byte-order mark.
    summarise = functools.partial(
        _summarise_chunks, encoding.removesuffix("-sig"), block_bytes
    )
    filtered_lines = coalesce_scan(lines.where(file_filter).drop("file_name"))
    chunks = materialize(
        decode_rows(filtered_lines, summarise, _CHUNK_COLUMNS, batch_rows=16)
    )
    states = materialize(
        _resolve_quote_states(chunks.drop("text").join(files, "file_id"))
    )

    chunk_texts = chunks.select(*_CHUNK_KEY, "text")
    first_chunks = states.where("records_before <= 1").withColumn("header", F.lit(""))
    header_blocks = _assemble_blocks(chunk_texts, first_chunks).where(
        "first_record_no = 0"
    )
    headers = header_blocks.select("file_id", F.get("records", 0).alias("header"))
    malformed_files = (
        states.dropna(subset="unclosed_no")
        .select("file_id", F.lit("malformed").alias("problem"))
        .distinct()
    )
    file_metadata = materialize(
        files.join(headers, "file_id", "left").join(malformed_files, "file_id", "left")
    )

    states_with_headers = join_skewed(
        states, file_metadata.select("file_id", "header"), ["file_id"]
    )
    data_blocks = _assemble_blocks(chunk_texts, states_with_headers).where(
        "first_record_no > 0"
    )
    all_blocks = data_blocks.unionByName(
        file_metadata.drop("size_bytes"), allowMissingColumns=True
    )
    return all_blocks.withColumn("header", header_names(F.col("header")))


def _summarise_chunks(
    encoding: str, block_bytes: int, rows: Iterator[list]
) -> Iterator[tuple]:
    for (file_id, position), split_rows in itertools.groupby(
        rows, key=lambda row: row[:2]
    ):
        chunk = bytearray()
        for row in itertools.chain(split_rows, [None]):
            chunk += row[2] + b"\n" if row else b""
            if len(chunk) >= (block_bytes if row else 1):
                text = chunk.decode(encoding, errors="replace")
                parses = [
                    _parse_chunk(text, starts_in_quotes)
                    for starts_in_quotes in (False, True)
                ]
                records_started = [
                    len(records) - is_continuation
                    for is_continuation, (records, _) in enumerate(parses)
                ]
                yield file_id, position, text, len(chunk), [
                    int(in_quotes) for _, in_quotes in parses
                ], records_started
                position, chunk = position + 1, bytearray()


def _resolve_quote_states(chunks: DataFrame) -> DataFrame:
    """Resolve each chunk's initial quote state and the record number of any unterminated record in its file.

    A chunk either resets the state to a known value, preserves it or toggles it. The state after
    a chunk is therefore the last reset value, flipped once for every toggling chunk since then.
    """
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("place")
    end_if_outside = F.col("ends_open")[0]
    end_if_inside = F.col("ends_open")[1]
    with_toggles = chunks.withColumn(
        "swaps", F.count_if(end_if_outside > end_if_inside).over(running_window)
    )
    last_reset = F.last(
        F.when(end_if_outside == end_if_inside, end_if_outside + F.col("swaps")),
        ignorenulls=True,
    ).over(running_window)
    with_end_state = with_toggles.withColumn(
        "state", ((F.zeroifnull(last_reset) + F.col("swaps")) % 2).cast("int")
    )
    with_start_state = with_end_state.withColumn(
        "starts_open", F.lag("state", default=0).over(running_window)
    )

    records_started = F.get("begun", F.col("starts_open"))
    # A line feed was appended to every line. The byte count shows whether the file's last line originally had none.
    lacks_line_end = (F.sum("bytes").over(file_window) - F.col("size_bytes")).isin(
        1, 1 - len(codecs.BOM_UTF8)
    )
    return with_start_state.select(
        *_CHUNK_KEY,
        "file_name",
        "starts_open",
        (F.sum(records_started).over(running_window) - records_started).alias(
            "records_before"
        ),
        F.when(
            F.max_by("state", "place").over(file_window) == 1,
            F.sum(records_started).over(file_window) - 1,
        ).alias("unclosed_no"),
        (lacks_line_end & (F.col("place") == F.max("place").over(file_window))).alias(
            "lacks_line_end"
        ),
    )


def _assemble_blocks(chunk_texts: DataFrame, states: DataFrame) -> DataFrame:
    """Assemble chunks into blocks of complete `records`. The header is a separate block with record number 0."""
    chunks = chunk_texts.join(states, list(_CHUNK_KEY)).select(
        "text", F.struct(states.columns).alias("state")
    )
    fragments = decode_files(chunks, _split_chunk, _FRAGMENT_COLUMNS, batch_rows=64)
    sorted_fragments = F.sort_array(F.collect_list(F.struct("place", "records")))[
        "records"
    ]
    grouped = fragments.groupBy(*SOURCE_FILE, "header", "first_record_no").agg(
        sorted_fragments.alias("records")
    )
    merged_record = F.array(F.array_join(F.flatten("records"), ""))
    return grouped.withColumn(
        "records",
        F.when(F.size("records") > 1, merged_record).otherwise(F.get("records", 0)),
    )


def _split_chunk(text: str, state: dict) -> Iterator[tuple]:
    """Split a chunk into its first, middle and last records, dropping any fragment of an unterminated record."""
    records, _ = _parse_chunk(
        text[:-1] if state["lacks_line_end"] else text, bool(state["starts_open"])
    )
    chunk_metadata = [
        state[name] for name in ("file_id", "place", "file_name", "header")
    ]
    first_record_no = state["records_before"] - state["starts_open"]
    for start, end in itertools.pairwise(
        sorted({0, 1, len(records) - 1, len(records)}) if records else ()
    ):
        if first_record_no + start != state["unclosed_no"]:
            yield *chunk_metadata, first_record_no + start, records[start:end]


def _parse_chunk(text: str, in_quotes: bool) -> tuple[list[str], bool]:
    """Return a chunk's records and whether it ends inside quotes. The first and last records may be partial."""
    records, buffered_lines = [], []
    for line in io.StringIO(text, newline="\n"):
        buffered_lines.append(line)
        in_quotes = ends_in_quotes(in_quotes, line)
        if not in_quotes:
            records.append(strip_line_ending("".join(buffered_lines)))
            buffered_lines = []
    return list(filter(None, [*records, "".join(buffered_lines)])), in_quotes
