"""Test building download manifests from listing pages. The inline HTML pages are synthetic."""

import collections
import html
import re
from urllib.parse import urljoin

import pytest

from sectorscope.plans import ingestion
from tests.support.compare import assert_frame_equal
from tests.support.files import day
from tests.support.inputs import read_rows, write_inputs

URL = "https://example.org/x/y/page?lang=et#top"
REGISTER_HEADING = "<h2>Majandusaasta aruande andmed</h2>"
TAX_FILES_DIV = '<div id="tasutud-maksud-failid">'


def reference_links(page, start_pattern):
    """Return the hrefs in the div whose opening tag ends the `start_pattern` match. Assumes well-formed markup."""
    page = re.sub(r"(?is)<!--.*?-->|<script.*?</script>", "", page or "")
    start_match = re.search(start_pattern, page)
    hrefs, depth = [], 1
    for tag in re.findall(
        r"""<(?:[^>"']|"[^"]*"|'[^']*')*>""",
        page[start_match.end() :] if start_match else "",
    ):
        depth += tag.lower().startswith("<div") - tag.lower().startswith("</div")
        if depth == 0:
            break
        if link_match := re.match(r"""(?i)<a\b.*?\bhref=(["'])(.*?)\1""", tag):
            hrefs.append(html.unescape(link_match[2]))
    return hrefs


def register_links(page):
    return reference_links(
        page, r"(?s)<[hH]2[^>]*>Majandusaasta aruande andmed</[hH]2>.*?(?i:<div)[^>]*>"
    )


def tax_links(page):
    return reference_links(page, r'(?i:<div[^>]* id)="tasutud-maksud-failid"[^>]*>')


LINK_EXTRACTORS = {
    "register": lambda page: [
        href for href in register_links(page) if href.endswith(".zip")
    ],
    "tax": lambda page: [href for href in tax_links(page) if ".csv" in href],
}


@pytest.mark.parametrize(
    ("job", "links"),
    [
        (ingestion.register_download_manifest, LINK_EXTRACTORS["register"]),
        (ingestion.tax_download_manifest, LINK_EXTRACTORS["tax"]),
        (ingestion.links_after_heading, register_links),
        (ingestion.links_in_container, tax_links),
    ],
)
def test_extracted_links_match_reference(spark, sample_dir, job, links):
    expected = [
        (page_id, link_no, urljoin(url, href), href.split("/")[-1])
        for page_id, url, _, page in read_rows(sample_dir, "listing_pages")
        for link_no, href in enumerate(links(page), start=1)
    ]
    assert expected
    assert_frame_equal(job(spark, sample_dir), expected)


def test_pending_downloads_match_reference(spark, sample_dir):
    fetches = sorted(
        read_rows(sample_dir, "listing_pages"), key=lambda row: (row[2], row[0])
    )
    latest_pages = {url: page for _, url, _, page in fetches if page is not None}
    expected = []
    for source, table in {"register": "register_archives", "tax": "tax_files"}.items():
        links_by_file_name = collections.defaultdict(list)
        for url, page in latest_pages.items():
            for href in LINK_EXTRACTORS[source](page):
                links_by_file_name[href.split("/")[-1]].append(
                    (url, urljoin(url, href))
                )
        for name in links_by_file_name.keys() - {
            row[1] for row in read_rows(sample_dir, table)
        }:
            page_urls, download_urls = zip(*links_by_file_name[name])
            expected.append((source, name, len(set(page_urls)), min(download_urls)))
    assert_frame_equal(ingestion.pending_downloads(spark, sample_dir), expected)


def collect_file_names_by_page(spark, tmp_dir, job, pages):
    data_dir = write_inputs(
        tmp_dir,
        listing_pages=[
            (page_id, URL, day(0), page) for page_id, page in enumerate(pages)
        ],
    )
    links = job(spark, data_dir).orderBy("link_no").collect()
    return {
        page: [link.file_name for link in links if link.page_id == page_id]
        for page_id, page in enumerate(pages)
    }


def test_register_manifest_is_scoped_to_first_div_after_heading(spark, tmp_path):
    expected = {
        None: [],
        '<div><a href="a.zip"></a></div>': [],
        f'<div>{REGISTER_HEADING}<a href="before.zip"></a></div>': [],
        f'{REGISTER_HEADING}<div><div><a href="a.zip"></div><a name="x"><a href><a href="a.zip"></div><a href="out.zip">': [
            "a.zip"
        ]
        * 2,
        f'{REGISTER_HEADING}<div></div>{REGISTER_HEADING}<div><a href="second.zip"></div>': [],
        f'{REGISTER_HEADING}<div><a href="A.ZIP"><a href="a.zip?v=1"><a href="x/b.zip" href="c.zip"><a href="cut.zip': [
            "b.zip"
        ],
        '<h2>Majandusaasta aruande andmed </h2><div><a href="padded.zip"></div>': [],
        "<H2><b>Majandusaasta</b> aruande &#97;ndmed</H2><DIV><A HREF=a&amp;b.zip>": [
            "a&b.zip"
        ],
        f'{REGISTER_HEADING}<!-- <div></div> --><div><script>"</div><a href=x.zip>"</script><![odd]><a href="a.zip">': [
            "a.zip"
        ],
    }
    assert (
        collect_file_names_by_page(
            spark, tmp_path, ingestion.register_download_manifest, list(expected)
        )
        == expected
    )


def test_tax_manifest_is_scoped_to_first_matching_div(spark, tmp_path):
    expected = {
        '<div id="TASUTUD-maksud-failid"><a href="a.csv"></div>': [],
        '<span id="tasutud-maksud-failid"><a href="a.csv"></span>': [],
        f'{TAX_FILES_DIV}<a href="f/a.csv?v=1#x"><a href="B.CSV"></div>{TAX_FILES_DIV}<a href="second.csv"></div>': [
            "a.csv?v=1#x"
        ],
        f'{TAX_FILES_DIV}<a href="a.csv/">': [""],
    }
    assert (
        collect_file_names_by_page(
            spark, tmp_path, ingestion.tax_download_manifest, list(expected)
        )
        == expected
    )


def test_pending_downloads_use_only_latest_non_null_page(spark, tmp_path):
    pages = [
        (
            1,
            "https://example.org/a",
            day(1),
            f'{TAX_FILES_DIV}<a href="kept.csv"><a href="fetched.csv"><a href="kept.csv">',
        ),
        (2, "https://example.org/a", day(2), None),
        (
            4,
            "https://example.org/b",
            day(1),
            f'{TAX_FILES_DIV}<a href="withdrawn.csv">',
        ),
        (3, "https://example.org/b", day(2), "<h1>503</h1>"),
    ]
    tables = {
        "tax_files": [(1, "fetched.csv", day(0), b"")],
        "register_archives": [(1, "kept.csv", day(0), b"")],
    }
    pending_df = ingestion.pending_downloads(
        spark, write_inputs(tmp_path, listing_pages=pages, **tables)
    )
    assert_frame_equal(
        pending_df, [("tax", "kept.csv", 1, "https://example.org/kept.csv")]
    )
