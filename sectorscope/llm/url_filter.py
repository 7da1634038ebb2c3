"""URL filtering by host and path rules, with no joins and no Python on executors.

Each URL produces one candidate key per rule shape: a host label count, a path length and a verdict.
The candidate keys of all URLs form the universe of a Bloom filter cascade, which gives an exact
membership test against the rules. Classification is a projection, so skewed hosts add no cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.batches import lower_ascii, text_of
from sectorscope.llm.bloom import build_cascade
from sectorscope.llm.rows import collection_literal, with_struct_fields
from sectorscope.operators.frames import collect_distinct_values

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url"
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` and `verdict`.

    `rules` has the columns `host`, `path` and `verdict`. A rule matches its host and all subdomains if
    its path is a prefix of the URL's. The longest rule takes precedence, then the longer host, then
    `block` over `allow`. If no rule matches, `rule` is null and the verdict is `default`.

    The host runs from the first `://` to `/`, `?` or `#`, with ASCII letters lowercased. A URL that is null
    or lacks `://` has an empty host and path. A rule without a host or verdict is ignored, and one
    without a path matches every path. Duplicate pages are each classified, and duplicate rules count once.
    Existing columns with any of the four output names are overwritten.
    """
    valid_rules = rules.select(
        lower_ascii(text_of("host")).alias("host"),
        text_of("path").alias("path"),
        "verdict",
    ).where((F.col("host") != "") & F.col("verdict").isNotNull())
    host, path = (
        F.regexp_extract(text_of(url_column), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": lower_ascii(host), "path": path})
    candidates = F.transform(_rule_shapes(valid_rules), _candidate_rule)
    cascade = build_cascade(
        valid_rules.select(_rule_key(F.struct("*"))),
        parsed.select(F.explode(F.transform(candidates, _rule_key))),
    )
    matches = F.filter(candidates, lambda rule: cascade.contains(_rule_key(rule)))
    classified = with_struct_fields(
        parsed, F.array_max(F.transform(matches, _precedence)), ["rule", "verdict"]
    )
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _rule_shapes(rules: DataFrame) -> Column:
    shape = F.struct(
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("characters"),
        "verdict",
    )
    shapes = [
        row.asDict()
        for row in sorted(
            collect_distinct_values(rules.select(shape.alias("shape")), "shape")
        )
    ]
    return collection_literal(
        shapes, "array<struct<labels:int,characters:int,verdict:string>>"
    )


def _candidate_rule(shape: Column) -> Column:
    """Build the only rule of this shape that could match the row's host and path."""
    return F.struct(
        F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        ).alias("host"),
        F.left("path", shape["characters"]).alias("path"),
        shape["verdict"].alias("verdict"),
    )


def _rule_key(rule: Column) -> Column:
    """Build a rule's lookup key, using a delimiter that cannot occur in a URL's host or path."""
    return F.concat_ws("#", rule["host"], rule["path"], rule["verdict"])


def _precedence(rule: Column) -> Column:
    rule_text = F.concat(rule["host"], rule["path"])
    return F.struct(
        F.length(rule_text),
        F.length(rule["host"]),
        rule["verdict"].alias("verdict"),
        rule_text.alias("rule"),
    )
