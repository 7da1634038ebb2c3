"""Test the CSV, archive and folder readers. File contents are synthetic, and some are intentionally malformed."""

import dataclasses
import hashlib
import os
from datetime import datetime
from decimal import Decimal

from sectorscope.ingest.feeds import TAX, TAX_FEED
from sectorscope.ingest.records import (
    audit_files,
    read_csv_folder,
    read_downloads,
    validate_records,
)
from sectorscope.sources.archives import extract_member_parts
from sectorscope.sources.delimited import read_record_blocks, split_records
from sectorscope.sources.downloads import discover_files
from tests.support.compare import assert_frame_equal, to_tuples
from tests.support.files import TAX_HEADER, make_zip_archive, make_downloads_df, lines


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def test_large_file_is_partitioned_and_preserves_record_numbers(spark, like_a_cluster):
    content = lines(
        "a;b", *(f'{record_no};"two\nlines"\n' for record_no in range(1, 501))
    )
    blocks_df = read_record_blocks(
        make_downloads_df(spark, {"large.csv": content}), block_chars=100
    )
    assert blocks_df.selectExpr("spark_partition_id()").distinct().count() > 1
    records_df = split_records(blocks_df, ["b", "a"]).dropna(subset=["record"])
    assert_frame_equal(
        records_df.select("record_no", "raw.*"),
        [(record_no, "two\nlines", str(record_no)) for record_no in range(1, 501)],
    )


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a";\n' * 200_000
    escaped = text.replace('"', '""')
    blocks_df = read_record_blocks(
        make_downloads_df(spark, {"long.csv": lines("a;b", f'"{escaped}";end')})
    )
    assert to_tuples(
        split_records(blocks_df, ["a", "b"]).dropna(subset=["record"]).select("raw.*")
    ) == [(text, "end")]


def test_feed_supports_custom_encoding(spark):
    downloads_df = make_downloads_df(
        spark,
        {
            "tasutud_maksud_2023_i.csv": f"{TAX_HEADER}\n1;Šokolaad OÜ;Ranna;5".encode(
                "cp1257"
            )
        },
    )
    records = validate_records(
        read_downloads(downloads_df, dataclasses.replace(TAX_FEED, encoding="cp1257"))
    )
    assert records.sound(TAX).first().company_name == "Šokolaad OÜ"


def test_large_archive_members_are_split_into_parts(spark):
    contents = [bytes(range(250)), bytes(200)]
    downloads_df = make_downloads_df(
        spark,
        {"a.zip": make_zip_archive(("uneven", contents[0]), ("even", contents[1]))},
    )
    parts = (
        extract_member_parts(downloads_df, part_bytes=100).orderBy("part_no").collect()
    )
    for member_no, content in enumerate(contents, start=1):
        member_parts = [part for part in parts if part.member_no == member_no]
        assert b"".join(part.content for part in member_parts) == content
        assert [part.sha256 for part in member_parts] == [
            None,
            None,
            hashlib.sha256(content).hexdigest(),
        ]


def test_file_discovery_is_case_sensitive_and_non_recursive(spark, tmp_path):
    file_name = "a+b (täiendus) 100%_EMTAK.zip"
    (tmp_path / "older").mkdir()
    folder = write_files(
        tmp_path,
        {
            file_name: b"12",
            "a_emtak.zip": b"1",
            "b_EMTAK.ZIP": b"1",
            "older/c_EMTAK.zip": b"1",
        },
    )
    os.utime(tmp_path / file_name, (0, 86_400))
    discovered_df = discover_files(spark, folder, "*EMTAK*.zip").drop("file_id")
    assert_frame_equal(discovered_df, [(file_name, datetime(1970, 1, 2), 2, b"12")])


def test_file_discovery_bounds_partition_count_for_many_small_files(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    parallelism = spark.sparkContext.defaultParallelism
    files = {f"{i}.csv": b"%d" % i for i in range(20 * parallelism)}
    discovered_df = discover_files(spark, write_files(tmp_path, files))
    assert parallelism <= discovered_df.rdd.getNumPartitions() <= 4 * parallelism
    assert_frame_equal(
        discovered_df.select("file_name", "content"), list(files.items())
    )


def test_read_csv_folder_uses_per_file_headers(spark, tmp_path):
    files = {
        "tasutud_maksud_2023_i_a b.csv": lines(
            TAX_HEADER, '007;"a ""b""; c";Ranna;1 234,56', "2;Short", "3;Bad;Ranna;abc"
        ),
        "tasutud_maksud_2023_ii.csv": b"\xef\xbb\xbfKaive;x;Maakond;Nimi;Registrikood\r\n\r\n5;y;; O\xdc ;4\r\n",
        "tasutud_maksud_2023_iii.csv": lines(
            TAX_HEADER, "5;Fine;Ranna;1", "6;Wide;Ranna;1;extra"
        ),
        "tasutud_maksud_2023_iv.csv": lines(
            "Registrikood;Nimi;Maakond", "7;Lacking;Ranna"
        ),
        "tasutud_maksud_2022_i.csv": lines(TAX_HEADER),
        "tasutud_maksud_2022_ii.csv": lines("<html>503</html>"),
        "tasutud_maksud_x_i.csv": lines(TAX_HEADER, "8;Unnamed;Ranna;1"),
        "other.csv": lines("a;b", "1;2"),
    }
    folder_result = read_csv_folder(spark, write_files(tmp_path, files), TAX_FEED)
    records = validate_records(folder_result)
    assert_frame_equal(
        records.sound(TAX).drop("file_id", "file_name"),
        [
            ("007", 'a "b"; c', Decimal("1234.56"), "Ranna", 2023, "i"),
            ("2", "Short", None, None, 2023, "i"),
            ("4", " O\N{REPLACEMENT CHARACTER} ", Decimal("5.00"), None, 2023, "ii"),
        ],
    )
    assert_frame_equal(
        records.quarantined().select("raw_value", "faulty_record"),
        [("abc", "3;Bad;Ranna;abc")],
    )
    downloads_result = read_downloads(discover_files(spark, str(tmp_path)), TAX_FEED)
    assert_frame_equal(
        audit_files(folder_result), to_tuples(audit_files(downloads_result))
    )


def test_read_csv_folder_splits_large_file_across_partitions(
    spark, settings, like_a_cluster, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    content = lines(TAX_HEADER, *(f"{i};Alfa;Ranna;1" for i in range(1000)))
    folder_result = read_csv_folder(
        spark, write_files(tmp_path, {"tasutud_maksud_2023_i.csv": content}), TAX_FEED
    )
    assert (
        folder_result.records.selectExpr("spark_partition_id()").distinct().count() > 5
    )
    assert_frame_equal(
        validate_records(folder_result).sound(TAX).select("registry_code"),
        [(str(i),) for i in range(1000)],
    )


def test_read_csv_folder_supports_multiline_quoted_fields(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"tasutud_maksud_2023_i.csv": lines(TAX_HEADER, '1;"two\nlines";Ranna;1')},
    )
    records = validate_records(read_csv_folder(spark, folder, TAX_FEED))
    assert_frame_equal(records.sound(TAX).select("company_name"), [("two\nlines",)])


def test_folder_without_matching_files_returns_empty_df_with_schema(spark, tmp_path):
    valid_df = validate_records(read_csv_folder(spark, str(tmp_path), TAX_FEED)).sound(
        TAX
    )
    assert valid_df.isEmpty()
    assert dict(valid_df.dtypes) == TAX.staging.columns
