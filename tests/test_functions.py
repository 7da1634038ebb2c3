"""Unit tests for column expressions."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from sectorscope.functions.amounts import parse_amount, ratio, to_decimal_point
from sectorscope.functions.codes import nace_code
from sectorscope.functions.file_names import register_dataset, tax_period
from sectorscope.functions.periods import parse_date, parse_year, quarter_number
from sectorscope.functions.urls import resolve_url
from sectorscope.operators.frames import create_literal_df


def assert_expression_results(spark, expression, expected):
    input_df = create_literal_df(
        spark, [(text,) for text in expected], {"text": "string"}
    )
    assert (
        dict(input_df.select("text", expression(F.col("text"))).collect()) == expected
    )


def test_parses_locale_formatted_amounts(spark):
    valid_amounts = {
        "1 234,56": "1234.56",
        "1\xa0200": "1200",
        "-5,00": "-5",
        "0,125": "0.13",
        "-0,125": "-0.13",
    }
    expected = {
        text: Decimal(value) for text, value in valid_amounts.items()
    } | dict.fromkeys(["1.234,56", "abc", "", "1\n", None])
    assert_expression_results(
        spark, lambda text: parse_amount(to_decimal_point(text)), expected
    )


def test_parses_years(spark):
    assert_expression_results(
        spark,
        parse_year,
        {"2023": 2023, "2023.0": 2023, "2023.5": None, "23": None, " 2023": None},
    )


def test_parses_only_valid_day_first_and_iso_dates(spark):
    expected = {
        "01.06.2023": date(2023, 6, 1),
        "2024-02-29": date(2024, 2, 29),
        "31.12.2000": date(2000, 12, 31),
    }
    assert_expression_results(
        spark,
        parse_date,
        expected
        | dict.fromkeys(
            ["31.02.2023", "1.6.2023", "2023-12-31T00", "12/31/2023", None]
        ),
    )


def test_parses_custom_date_patterns(spark):
    assert_expression_results(
        spark,
        lambda text: parse_date(text, ["yyyyMMdd"]),
        {"20000101": date(2000, 1, 1), "01.01.2000": None},
    )


def test_parses_quarter_tokens(spark):
    assert_expression_results(
        spark,
        quarter_number,
        {"i": 1, "II": 2, "3": 3, "iV": 4}
        | dict.fromkeys(["kokku", " i", "04", "5", "İ", None]),
    )


def test_derives_nace_codes(spark):
    assert_expression_results(
        spark, nace_code, {"01111": "0111", "011": "011", None: None}
    )


def test_division_by_zero_is_null(spark):
    assert_expression_results(
        spark, lambda text: ratio(F.lit(1), text), {"4": 0.25, "0": None, None: None}
    )


def test_extracts_tax_period_from_file_name(spark):
    expected = {
        "tasutud_maksud_2023_iv_kvartal.csv": (2023, "iv"),
        "tasutud_maksud_2023_iv.csv": (2023, "iv"),
        "tasutud_maksud_2023.csv": (2023, None),
        "tasutud_maksud_x_i.csv": (None, "i"),
    }
    assert_expression_results(
        spark, lambda name: F.struct(*tax_period(name).values()), expected
    )


def test_infers_register_dataset_from_file_name(spark):
    expected = {"yldandmed_EMTAK.zip": "revenue", "yldandmed.zip": "reports"}
    assert_expression_results(
        spark,
        register_dataset,
        expected | dict.fromkeys(["EMTAK.ZIP", "EMTAK.zip?v=1", "emtak.zip"]),
    )


def test_resolve_url_matches_rfc_3986_examples(spark):
    expected = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "g;x?y#s": "http://a/b/c/g;x?y#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/../g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/../x": "http://a/b/c/g#s/../x",
        "http:g": "http:g",
    }
    assert_expression_results(
        spark, lambda href: resolve_url(F.lit("http://a/b/c/d;p?q"), href), expected
    )


def test_resolve_url_applies_no_extra_normalization(spark):
    expected = {
        "ä b%20.csv": "http://a/ä b%20.csv",
        "x//y?": "http://a/x//y?",
        "ftp://b/x/../y": "ftp://b/y",
    }
    assert_expression_results(
        spark, lambda href: resolve_url(F.lit("http://a#top"), href), expected
    )
