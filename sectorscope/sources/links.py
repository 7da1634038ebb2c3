"""Extract links from selected sections of HTML pages."""

import re
from collections.abc import Iterator, Mapping
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame

from sectorscope.sources.decoding import decode_files

# Truncate references to eight digits, already beyond the Unicode range. Thousands would make the parser raise.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class LinkScope(NamedTuple):
    """Selector for a page's first `container` element that follows `heading` and has `element_id`, where given."""

    heading: str | None = None
    element_id: str | None = None
    container: str = "div"
    heading_tag: str = "h2"


def extract_scoped_links(
    pages: DataFrame, scopes: Mapping[str, LinkScope]
) -> DataFrame:
    """Return `page_id`, `url` and the `hrefs` in document order for each page and named `scope` that has links."""

    def extract_page_links(page_id: int, url: str, html: str) -> Iterator[tuple]:
        html = _NUMERIC_CHAR_REF.sub(r"&#\1", html)
        for name, scope in scopes.items():
            finder = _LinkFinder(scope)
            finder.feed(html)
            if finder.hrefs:
                yield page_id, url, name, finder.hrefs

    columns = {
        "page_id": "bigint",
        "url": "string",
        "scope": "string",
        "hrefs": "array<string>",
    }
    return decode_files(
        pages.select("page_id", "url", "html").dropna(subset=["html"]),
        extract_page_links,
        columns,
        batch_rows=256,
    )


class _LinkFinder(HTMLParser):
    def __init__(self, scope: LinkScope):
        super().__init__()
        self.hrefs: list[str] = []
        self._scope = scope
        self._state = "seek_container" if scope.heading is None else "seek_heading"
        self._heading: list[str] | None = None
        self._depth = 0

    def handle_starttag(self, tag, attrs):
        attributes = dict(
            reversed(attrs)
        )  # Browsers use the first value of a duplicate attribute.
        if self._state == "seek_heading" and tag == self._scope.heading_tag:
            self._heading = []
        elif self._state == "seek_container" and tag == self._scope.container:
            if self._scope.element_id in (None, attributes.get("id")):
                self._state, self._depth = "inside", 1
        elif self._state == "inside" and tag == self._scope.container:
            self._depth += 1
        elif self._state == "inside" and tag == "a" and "href" in attributes:
            self.hrefs.append(attributes["href"] or "")

    def handle_data(self, data):
        if self._heading is not None:
            self._heading.append(data)

    def handle_endtag(self, tag):
        if self._heading is not None and tag == self._scope.heading_tag:
            if "".join(self._heading) == self._scope.heading:
                self._state = "seek_container"
            self._heading = None
        elif self._state == "inside" and tag == self._scope.container:
            self._depth -= 1
            if self._depth == 0:
                self._state = "done"

    def parse_marked_section(self, i, report=1):
        # The base class raises on an unrecognized `<![` section; browsers parse it as a comment.
        return self.parse_bogus_comment(i, report)
