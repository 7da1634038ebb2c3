"""Extract file links from the publishers' listing pages and find the files not yet downloaded."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.urls import resolve_url, url_basename
from sectorscope.operators.ranking import max_row_per_key
from sectorscope.scratch import materialize
from sectorscope.sources.links import LinkScope, extract_scoped_links


class Listing(NamedTuple):
    """The page section that lists a publisher's files, and a predicate matching its data file links."""

    source_name: str
    scope: LinkScope
    is_file: Callable[[Column], Column]


# The heading and element id must match the publishers' pages.
REGISTER_LISTING = Listing(
    "register",
    LinkScope(heading="Majandusaasta aruande andmed"),
    lambda href: href.endswith(".zip"),
)
TAX_LISTING = Listing(
    "tax",
    LinkScope(element_id="tasutud-maksud-failid"),
    lambda href: href.contains(".csv"),
)
LISTINGS = (REGISTER_LISTING, TAX_LISTING)


def extract_file_links(pages: DataFrame, listings: Sequence[Listing]) -> DataFrame:
    """Return one row per file link, with its absolute `file_url` and target `file_name`.

    `link_no` numbers each page's file links in document order. Duplicate links are kept.
    """
    links = extract_scoped_links(
        pages, {listing.source_name: listing.scope for listing in listings}
    )
    file_hrefs = F.coalesce(
        *(
            F.when(
                F.col("scope") == listing.source_name,
                F.filter("hrefs", listing.is_file),
            )
            for listing in listings
        )
    )
    file_links = links.select(
        "scope", "page_id", "url", F.posexplode(file_hrefs).alias("position", "href")
    )
    # Rebalance before resolving URLs to avoid skew: one page may hold a large share of all links.
    return file_links.hint("rebalance", "page_id", "position").select(
        F.col("scope").alias("source_name"),
        "page_id",
        (F.col("position") + 1).alias("link_no"),
        resolve_url(F.col("url"), F.col("href")).alias("file_url"),
        url_basename(F.col("href")).alias("file_name"),
    )


def extract_all_links(pages: DataFrame, scope: LinkScope) -> DataFrame:
    """Like `extract_file_links`, but return every link within `scope`."""
    return extract_file_links(
        pages, [Listing("any", scope, lambda href: href.isNotNull())]
    ).drop("source_name")


def find_pending_files(
    pages: DataFrame, downloads: DataFrame, listings: Sequence[Listing]
) -> DataFrame:
    """Return currently listed files that have no download with the same `source_name` and `file_name`.

    Only the latest fetch with non-null HTML is used for each URL.
    """
    fetches = pages.where(F.isnotnull("html")).select("url", "fetched_at", "page_id")
    latest_page_ids = materialize(
        max_row_per_key(fetches, ["url"], ["fetched_at", "page_id"]).select("page_id")
    )
    latest_pages = pages.join(latest_page_ids, "page_id", "left_semi")
    join_keys = ["source_name", "file_name"]
    listed_files = (
        extract_file_links(latest_pages, listings)
        .groupBy(join_keys)
        .agg(
            F.count_distinct("page_id").alias("page_count"),
            F.min("file_url").alias("file_url"),
        )
    )
    return listed_files.join(
        downloads.select(join_keys).distinct(), join_keys, "left_anti"
    )
