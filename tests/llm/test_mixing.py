import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sectorscope.llm import corpus, queries
from sectorscope.llm.domains import fit_domain_classifier
from sectorscope.llm.mixing import fit_rates, mix_documents, with_mixing_rates
from tests.llm.support import collect_and_check, make_documents, physical_plan


def generate_random_text(rng, alphabet, n_words):
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(n_words))


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(10)
    domain_alphabets = [("letters", "abcdef"), ("digits", "012345"), (None, "?!")] * 40
    rows = [
        (doc_id, generate_random_text(rng, alphabet, 30), domain)
        for doc_id, (domain, alphabet) in enumerate(domain_alphabets)
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    return fit_domain_classifier(df, df, max_rows=50)


def fit_rates_and_token_shares(spark, token_counts, posteriors, target_shares):
    rows = list(zip(token_counts.tolist(), posteriors.tolist()))
    fit = fit_rates(
        spark.createDataFrame(rows, "tokens long, posterior array<double>")
        .coalesce(2)
        .cache(),
        target_shares,
    )
    rates = fit.iterates(posteriors)[0]
    assert rates.min() >= 0 and (rates * token_counts) @ posteriors == pytest.approx(
        fit.expected_tokens
    )
    return rates, fit.expected_tokens / token_counts.sum()


def test_soft_memberships_reach_targets_requiring_nonnegative_projection(spark):
    rng = np.random.default_rng(11)
    token_counts = rng.integers(1, 500, 3000)
    posteriors = rng.dirichlet([0.8, 0.3, 0.2], 3000)
    target_shares = np.array([0.2, 0.4, 0.4])
    unconstrained_rates = posteriors @ np.linalg.solve(
        (posteriors.T * token_counts) @ posteriors, target_shares * token_counts.sum()
    )
    assert (unconstrained_rates < 0).mean() > 0.2
    assert fit_rates_and_token_shares(spark, token_counts, posteriors, target_shares)[
        1
    ] == pytest.approx(target_shares, abs=1e-4)


def test_infeasible_targets_yield_nearest_mixture(spark):
    rates, _ = fit_rates_and_token_shares(
        spark, np.array([10, 10]), np.array([[0.8, 0.2], [0.4, 0.6]]), [0.0, 1.0]
    )
    assert rates[0] == 0 < rates[1]


def test_mixture_matches_target_shares_with_edge_case_rows(spark, classifier):
    rng = random.Random(12)
    rows = [
        (
            doc_id,
            generate_random_text(rng, "012345" if doc_id % 10 == 0 else "abcdef", 20),
        )
        for doc_id in range(3000)
    ]
    rows += [(3000, None), (3001, ""), (None, "abc def"), rows[0], rows[0]]
    df = make_documents(spark, rows).withColumn("rate", F.lit("old"))
    weights = {"letters": 1, "digits": 3, "unseen": 5}
    rows_with_rates = collect_and_check(
        with_mixing_rates(df, classifier, weights, budget=0.5)
    )
    assert [row.n_tokens for row in rows_with_rates] == [
        len((text or "").split()) for _, text in rows
    ]
    total_tokens = sum(row.n_tokens for row in rows_with_rates)
    for domain, share in (("letters", 0.125), ("digits", 0.375)):
        expected_tokens = sum(
            row.rate * row.n_tokens * row.posterior[domain] for row in rows_with_rates
        )
        assert expected_tokens == pytest.approx(share * total_tokens, rel=1e-3)

    mixed_df = mix_documents(df, classifier, weights, budget=0.5)
    assert mixed_df.dtypes == df.dtypes and "Exchange" not in physical_plan(mixed_df)
    mixed_rows = collect_and_check(mixed_df)
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        row.doc_id for row in rows_with_rates for _ in range(row.copies)
    )
    assert np.mean(
        [row.text[0].isdigit() for row in mixed_rows if row.text]
    ) == pytest.approx(0.75, abs=0.03)


def test_classifies_long_text_without_truncation(spark, classifier):
    df = make_documents(spark, [(1, "abcd " * 10_000 + "0123 4501 " * 300_000)])
    (row,) = collect_and_check(with_mixing_rates(df, classifier, {"digits": 1}))
    assert row.n_tokens == 610_000 and row.posterior["digits"] > 0.9


def test_handles_empty_corpus_or_labels(spark, classifier):
    assert (
        collect_and_check(
            with_mixing_rates(make_documents(spark, []), classifier, {"digits": 1})
        )
        == []
    )
    untrained_classifier = fit_domain_classifier(
        make_documents(spark, []),
        make_documents(spark, []).withColumn("domain", F.lit("any")),
    )
    (row,) = collect_and_check(
        with_mixing_rates(
            make_documents(spark, [(1, "a b")]), untrained_classifier, {"digits": 1}
        )
    )
    assert (row.posterior, row.rate, row.copies) == ({"unknown": 1.0}, 1.0, 1)


def test_report_matches_weights_and_predicts_language_of_unlabelled_documents(
    spark, sample_dir
):
    report_pdf = queries.mixing_rates(spark, sample_dir).toPandas().set_index("doc_id")
    for domain, weight in corpus.DOMAIN_WEIGHTS.items():
        expected_tokens = (
            report_pdf.rate * report_pdf.n_tokens * report_pdf[f"p_{domain}"]
        ).sum()
        assert expected_tokens / report_pdf.n_tokens.sum() == pytest.approx(
            weight, abs=2e-4
        )
    tables = [
        corpus.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    ]
    unlabelled_pdf = (
        tables[0]
        .join(tables[1], "doc_id", "left_anti")
        .select("doc_id", "lang")
        .toPandas()
    )
    predicted_langs = (
        report_pdf.loc[unlabelled_pdf.doc_id, ["p_en", "p_de", "p_fr", "p_es"]]
        .idxmax(axis=1)
        .str[2:]
    )
    assert np.mean(predicted_langs.to_numpy() == unlabelled_pdf.lang.to_numpy()) > 0.9
