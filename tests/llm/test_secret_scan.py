"""All credentials in these tests are either synthetic or published test vectors."""

import hashlib
import random
import re
import zlib

from pyspark.sql import functions as F

from sectorscope.llm import checksums, queries
from sectorscope.llm.secret_scan import BASE_KINDS, scan_secrets
from tests.llm.support import collect_and_check, make_documents, physical_plan

# The master key of the first test vector of BIP 32.
WALLET_PRIVATE_KEY = "xprv9s21ZrQH143K3QTDL4LXw2F7HEK3wJUD2nW2nRk4stbPy6cq3jPPqjiChkVvvNKmPGJxWUtg6LnF5kejMRNNU3TGtRBeJgk33yuGBxrMPHi"
# The example identity of the age format: 32 bytes of 0x42.
AGE_SECRET_KEY = (
    "AGE-SECRET-KEY-1GFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPQ4EGAEX"
)


def searched(text):
    """Return the expected spans for the base secret kinds by running each regex over the full text."""
    assign_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [
        ("assign", assign_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (name, *match.span())
        for name, pattern, group, min_length in kinds
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def with_crc(prefix, body):
    crc = zlib.crc32(body.encode())
    return (
        prefix
        + body
        + "".join(
            checksums.BASE62[crc // 62**exponent % 62] for exponent in range(5, -1, -1)
        )
    )


def collect_secret_spans(spark, texts, **options):
    rows = collect_and_check(
        scan_secrets(
            make_documents(spark, enumerate(texts)).withColumn("secrets", F.lit(1)),
            **options,
        )
    )
    return [list(map(tuple, row.secrets)) for row in sorted(rows)]


def test_prefiltered_scan_matches_full_regex_search(spark):
    fragments = [
        "password",
        "PassWd",
        "secre",
        "token",
        "TOKEN",
        "to\u212aen",
        "\u017fecret",
        "api_key",
        "apiKey",
    ]
    fragments += [
        " ",
        '"',
        "'",
        "AKIA",
        "akia",
        "ABCDEFGH1234",
        "0123456789abcdef",
        "abc",
        "F",
        "é",
        "😀",
    ]
    fragments += ["\n", "\0", "=", "=", ":"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    expected = list(map(searched, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert collect_secret_spans(spark, texts, kinds=BASE_KINDS) == expected


def test_checksums_distinguish_secrets_from_false_positives(spark):
    valid_secrets = {
        "github": with_crc("ghp_", "MadeUpForThisTest0123456789xyZ"),
        "npm": with_crc("npm_", "MadeUpForThisTest9876543210xyZ"),
        "age": AGE_SECRET_KEY,
        "wallet": WALLET_PRIVATE_KEY,
        "card": "4111 1111 1111 1111",
    }
    assert collect_secret_spans(
        spark, [f"😀 {secret}." for secret in valid_secrets.values()]
    ) == [[(kind, 2, 2 + len(secret))] for kind, secret in valid_secrets.items()]
    assert not any(
        collect_secret_spans(
            spark,
            [secret[:-9] + "7" + secret[-8:] for secret in valid_secrets.values()],
        )
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000 + "token=abcdefgh"
    trailing_spans = [("assign", 2_000_000, 2_000_014)]
    assert collect_secret_spans(
        spark, [None, "", long_text, long_text, "a" * 100_000]
    ) == [[], [], trailing_spans, trailing_spans, [("hex", 0, 100_000)]]
    assert collect_secret_spans(spark, []) == []


def test_report_matches_full_regex_search_without_shuffle(
    spark, sample_dir, sample_texts
):
    report_df = queries.secret_findings(spark, sample_dir)
    assert (
        "Exchange" not in physical_plan(report_df)
        and physical_plan(report_df).count("ArrowEvalPython") == 1
    )
    rows = report_df.collect()
    assert len(rows) == len(sample_texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in searched(sample_texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and set(
            spans
        ) <= set(row.spans.split(","))
