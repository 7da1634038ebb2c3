"""Test that CSV files load identically from a folder and as downloads. Some are synthetic and deliberately malformed."""

import io
import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from sectorscope.ingest.feeds import TAX_FEED
from sectorscope.ingest.records import read_csv_folder, read_files
from sectorscope.ingest.staging import feed_tables
from sectorscope.sources import delimited
from sectorscope.sources.csv_folders import read_folder_blocks
from sectorscope.sources.decoding import decode_rows
from sectorscope.sources.downloads import discover_files
from tests.support.compare import assert_frame_equal, to_tuples
from tests.support.hostile_files import make_malformed_tax_files
from tests.support.inputs import read_rows


@pytest.mark.parametrize("source", ["sample", "hostile"])
def test_folder_rows_skips_and_quarantine_match_downloads(
    spark, settings, sample_dir, tmp_path, source
):
    for _, name, _, content in (
        read_rows(sample_dir, "tax_files")
        if source == "sample"
        else make_malformed_tax_files()
    ):
        (tmp_path / name).write_bytes(content)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    parsed_downloads = read_files(
        discover_files(spark, str(tmp_path), "*.csv"), TAX_FEED
    )
    with feed_tables(
        read_csv_folder(spark, str(tmp_path), TAX_FEED)
    ) as actual, feed_tables(parsed_downloads) as expected:
        for (spec, actual_df), (_, expected_df) in zip(actual, expected, strict=True):
            assert_frame_equal(
                actual_df.select(*spec.columns),
                to_tuples(expected_df.select(*spec.columns)),
            )


def test_records_are_independent_of_split_boundaries(spark, settings, tmp_path):
    rng = random.Random(2)
    fragments = [
        b"a",
        b"bc",
        b";",
        b";",
        b'"',
        b'""',
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        "õ".encode(),
        b"\xc3",
    ]
    for index in range(60):
        prefix = rng.choice([b"", b"\xef\xbb\xbf", b"\n\n"])
        (tmp_path / f"{index}.csv").write_bytes(
            prefix + b"".join(rng.choices(fragments, k=rng.choice([0, 5, 40, 250])))
        )

    def collect_by_file(blocks_df):
        files = {}
        for block in sorted(
            blocks_df.collect(), key=lambda block: block.first_record_no or 0
        ):
            header, problem, records = files.get(
                block.file_name, (block.header, None, [])
            )
            numbered_records = list(
                enumerate(block.records or [], block.first_record_no or 0)
            )
            files[block.file_name] = (
                header,
                problem or block.problem,
                records + numbered_records,
            )
        return files

    expected = collect_by_file(
        delimited.read_record_blocks(discover_files(spark, str(tmp_path)))
    )
    assert {problem for _, problem, _ in expected.values()} == {None, "malformed"}
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "150",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    blocks_df = read_folder_blocks(
        spark, str(tmp_path), "*.csv", F.lit(True), block_bytes=8
    )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    assert collect_by_file(blocks_df) == expected


def test_small_files_are_packed_into_shared_partitions(
    spark, settings, tmp_path, monkeypatch
):
    def decode_rows_spy(source, *args, **kwargs):
        partition_counts.append(source.rdd.getNumPartitions())
        return decode_rows(source, *args, **kwargs)

    partition_counts = []
    parallelism = spark.sparkContext.defaultParallelism
    for index in range(20 * parallelism):
        (tmp_path / f"{index}.csv").write_text(f"h{index}\n{index}\n")
    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    monkeypatch.setattr("sectorscope.sources.csv_folders.decode_rows", decode_rows_spy)
    blocks_df = read_folder_blocks(spark, str(tmp_path), "*.csv", F.lit(True))
    assert parallelism <= max(partition_counts) <= 4 * parallelism
    expected = [(f"h{index}", str(index)) for index in range(20 * parallelism)]
    assert_frame_equal(
        blocks_df.select(F.get("header", 0), F.explode("records")), expected
    )


def test_unclosed_quote_uses_bounded_memory():
    content = b'a;b\n1;"never closed\n' + b"2;an ordinary record\n" * 200_000
    tracemalloc.start()
    (block,) = delimited._split_into_blocks(
        io.BytesIO, "utf-8", 1000, 1, "a.csv", content
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert block[-1] == "malformed" and peak_bytes < len(content) / 20
