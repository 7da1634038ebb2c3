import pytest
from pyspark.sql import functions as F

from sectorscope.llm import bloom, queries
from sectorscope.llm.url_filter import classify_urls
from tests.llm.support import collect_and_check, physical_plan, with_colliding_columns
from tests.support.compare import assert_frame_equal


def collect_url_verdicts(spark, urls, rules, **options):
    pages_df = with_colliding_columns(
        spark.createDataFrame(
            list(enumerate(urls)), "page_id long, url string"
        ).coalesce(1)
    )
    rules_df = spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    ).coalesce(1)
    result_df = classify_urls(
        pages_df.withColumns({"host": F.lit(1), "verdict": F.lit(2)}),
        rules_df,
        **options,
    )
    return [
        (row.host, row.path, row.rule, row.verdict)
        for row in collect_and_check(result_df)
    ]


def test_bloom_cascade_is_exact_over_its_universe(spark):
    universe_df = spark.range(60_000).select(F.col("id").cast("string"))
    members_df = spark.range(0, 90_000, 7).select(F.col("id").cast("string"))
    cascade = bloom.build_cascade(members_df, universe_df)
    assert len(cascade.levels) >= 3
    assert universe_df.where(
        cascade.contains(F.col("id")) != (F.col("id").cast("long") % 7 == 0)
    ).isEmpty()


def test_bloom_cascade_rejects_oversized_input(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_LEVEL_BITS", 100)
    with pytest.raises(ValueError, match="bits"):
        bloom.build_cascade(spark.range(1000), spark.range(1000))


def test_verdicts_match_hand_computed_examples(spark):
    cases = {
        "https://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "review"),
        "http://internet/": ("internet", "/", None, "review"),
        "x://Ö.org/fr/\n://net/": ("Ö.org", "/fr/\n://net/", "org/fr/", "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "review"),
        "http://"
        + "a." * 50_000
        + "net/": ("a." * 50_000 + "net", "/", "net/", "block"),
        "example.net/": ("", "", None, "review"),
        "": ("", "", None, "review"),
        None: ("", "", None, "review"),
    }
    assert (
        collect_url_verdicts(spark, [*cases] * 2, queries.URL_RULES, default="review")
        == [*cases.values()] * 2
    )


def test_handles_ties_and_edge_case_rules(spark):
    rules = [
        ("block", "io", "/ab"),
        ("allow", "x.io", "/"),
        ("allow", "A.de", None),
        ("block", "a.de", ""),
    ]
    rules += [("block", "io", "/ab"), ("block", None, ""), (None, "fr", "/")]
    verdicts = collect_url_verdicts(
        spark, ["http://x.io/abc", "http://a.de", "http://a.fr/", None], rules
    )
    assert [row[2:] for row in verdicts] == [
        ("x.io/", "allow"),
        ("a.de", "block"),
        (None, "allow"),
        (None, "allow"),
    ]


def test_handles_empty_inputs(spark):
    assert collect_url_verdicts(spark, [], queries.URL_RULES) == []
    assert collect_url_verdicts(spark, ["http://a.net/"], []) == [
        ("a.net", "/", None, "allow")
    ]


def test_report_matches_reference_sql_without_join(spark, sample_dir, corpus_sql):
    report_df = queries.url_verdicts(spark, sample_dir)
    assert not any(
        keyword in physical_plan(report_df)
        for keyword in ("Join", "Exchange", "Python", "html")
    )
    assert_frame_equal(report_df, corpus_sql(queries.URL_VERDICTS_SQL))
