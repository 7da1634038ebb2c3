"""Fuzz tests with random text and corrupted synthetic files: no input may crash a job or be parsed incorrectly."""

import io
import random
import zipfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sectorscope.sources.archives import extract_member_parts, open_first_member
from sectorscope.sources.delimited import read_record_blocks, split_records
from sectorscope.sources.links import LinkScope, extract_scoped_links
from sectorscope.sources.xlsx import read_cells
from tests.support.compare import assert_frame_equal
from tests.support.files import (
    REVENUE_HEADER,
    make_zip_archive,
    make_downloads_df,
    lines,
    text_cell,
    workbook,
)
from tests.support.plain_loader import parse_csv

CSV_FRAGMENTS = [
    b";",
    b'"',
    b'""',
    b"\n",
    b"\r\n",
    b"\r",
    b"x",
    b" ",
    "õ".encode(),
    b"\xff",
    "\N{LINE SEPARATOR}".encode(),
]
CSV_BODIES = st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=12).map(b"".join)


def generate_mutations(content, count, fragments=None):
    """Yield `count` copies of the content, each with one random insertion or replacement."""
    rng = random.Random(8)
    for _ in range(count):
        offset = rng.randrange(len(content))
        fragment = (
            rng.choice(fragments) if fragments else rng.randbytes(rng.randrange(1, 4))
        )
        yield content[:offset] + fragment + content[
            offset + rng.choice([0, 1, len(fragment)]) :
        ]


def make_numbered_downloads(spark, contents):
    return make_downloads_df(
        spark, {str(index): content for index, content in enumerate(contents)}
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(CSV_BODIES, min_size=100, max_size=100))
def test_split_records_matches_reference_parser(spark, bodies):
    contents = [b"a;b;c\n" + body for body in bodies]
    expected = [
        (
            file_id,
            record_no,
            len(fields) > 3,
            *(field or None for field in [*fields, "", ""][:3]),
        )
        for file_id, content in enumerate(contents, start=1)
        for record_no, fields in enumerate(parse_csv(content)[0][1:], start=1)
    ]
    records_df = split_records(
        read_record_blocks(make_numbered_downloads(spark, contents), block_chars=4),
        ["a", "b", "c"],
    )
    assert_frame_equal(
        records_df.dropna(subset=["record"]).select(
            "file_id", "record_no", "too_wide", "raw.*"
        ),
        expected,
    )


def test_every_corrupted_archive_is_read_or_flagged(spark):
    member = ("müük.csv", lines(REVENUE_HEADER, "1;62011;5;jah"))
    compression_methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    downloads_df = make_numbered_downloads(
        spark,
        [
            mutation
            for method in compression_methods
            for mutation in generate_mutations(
                make_zip_archive(member, compression=method), 1000
            )
        ],
    )
    for result_df in (
        extract_member_parts(downloads_df),
        read_record_blocks(downloads_df, open_first_member),
    ):
        assert result_df.select("file_id").distinct().count() == 4000
        assert 0 < result_df.where("problem = 'unreadable'").count() < 4000


def test_every_corrupted_workbook_has_status(spark):
    cells_xml = '<c r="A2" t="s"><v>0</v></c><c r="B2" s="1"><v>45000</v></c>'
    rows_xml = f'<row r="1">{text_cell("A1", "a")}{text_cell("B1", "b")}</row><row r="2">{cells_xml}</row>'
    valid_workbook = zipfile.ZipFile(
        io.BytesIO(workbook({"Sheet1": rows_xml}, ["<t>text</t>"]))
    )
    parts = {name: valid_workbook.read(name) for name in valid_workbook.namelist()}
    fragments = [
        b"99999999999",
        b"ZZZZZZZZ",
        b"-",
        b"e999",
        b"",
        b"<x/>",
        b'"',
        b"\xff",
    ]
    corrupted_workbooks = [
        make_zip_archive(*(parts | {name: mutation}).items())
        for name in parts
        for mutation in generate_mutations(parts[name], 900, fragments)
    ]
    status_counts_df = (
        read_cells(make_numbered_downloads(spark, corrupted_workbooks), F.lit("Sheet1"))
        .dropna(subset=["status"])
        .groupBy("status")
        .count()
    )
    status_counts = dict(status_counts_df.collect())
    assert status_counts.keys() == {"read", "no_sheet", "unreadable"}
    assert sum(status_counts.values()) == len(corrupted_workbooks)


def test_link_extraction_tolerates_malformed_html(spark):
    valid_html = '<h2>Files</h2><div id="x"><a href="a.zip">a</a><!-- note --></div>'
    fragments = [
        "<![",
        "<![x ",
        "<!",
        "<?",
        "</",
        "&#",
        "&#xD800;",
        f"&#{'9' * 5000};",
        "<script>",
        "\0",
        '"',
    ]
    page_rows = [
        (page_id, "https://a.example", html)
        for page_id, html in enumerate(generate_mutations(valid_html, 2000, fragments))
    ]
    pages_df = spark.createDataFrame(
        page_rows, "page_id bigint, url string, html string"
    )
    assert (
        0
        < extract_scoped_links(pages_df, {"files": LinkScope(heading="Files")}).count()
        < 2000
    )
