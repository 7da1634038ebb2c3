"""URL resolution per RFC 3986, section 5.2. No percent-encoding or decoding is applied."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?\z"


def resolve_url(page_url: Column, href: Column) -> Column:
    """Resolve `href` against `page_url` to an absolute URL."""
    # Passing the components to a lambda makes Spark parse each URL once, not once per field reference.
    return F.zip_with(
        F.array(_split_url(page_url)), F.array(_split_url(href)), _resolve
    )[0]


def url_basename(href: Column) -> Column:
    """Return the download's file name: the text after the last slash, including any query string."""
    return F.substring_index(href, "/", -1)


def _split_url(url: Column) -> Column:
    """Split a URL into components. Each keeps its delimiter, so an empty string means it is absent."""
    components = enumerate(("scheme", "host", "path", "query", "fragment"), start=1)
    return F.struct(
        *(F.regexp_extract(url, _URL, group).alias(name) for group, name in components)
    )


def _resolve(page: Column, link: Column) -> Column:
    has_scheme_or_host = (link.scheme != "") | (link.host != "")
    is_same_page = ~has_scheme_or_host & (link.path == "")
    base_dir = F.when((page.host != "") & (page.path == ""), "/").otherwise(
        F.regexp_extract(page.path, r"(?s).*/", 0)
    )
    path = F.when(has_scheme_or_host | link.path.startswith("/"), link.path).otherwise(
        F.concat(base_dir, link.path)
    )
    return F.concat(
        F.when(link.scheme != "", link.scheme).otherwise(page.scheme),
        F.when(has_scheme_or_host, link.host).otherwise(page.host),
        F.when(is_same_page, page.path).otherwise(_remove_dot_segments(path)),
        F.when(is_same_page & (link.query == ""), page.query).otherwise(link.query),
        link.fragment,
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    # A trailing dot segment refers to a directory, so the result must end in a slash.
    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
