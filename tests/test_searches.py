"""Test iterative, pruned and approximate jobs against brute-force results. The generated market data is synthetic."""

import collections
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from sectorscope.analytics import similarity
from sectorscope.plans import competition, quality, turnover
from tests.support.compare import (
    assert_frame_equal,
    assert_matches_reference_sql,
    query_with_shared_ctes,
    to_tuples,
)
from tests.support.files import day
from tests.support.inputs import generate_edge_case_tables, read_rows, write_inputs


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write inputs skewed to two activities, with many revenue ties, a long tail and one company in every activity."""
    rng = random.Random(5)
    rare_codes = [f"{i:05d}" for i in range(60)]
    activity_mixes = [
        rng.sample(["62011", "63111"], rng.randrange(3))
        + rng.sample(rare_codes[:12], rng.randrange(5))
        for _ in range(500)
    ]
    activity_mixes += [[code, "62011"] for code in rare_codes[12:]] + [
        [*rare_codes, "62011", "63111"]
    ]
    amounts = [1, 100, 100, 100, 150, 4000]
    revenue_rows = [
        (
            str(company),
            activity,
            Decimal(rng.choice([*amounts, rng.randrange(1, 9000)])),
            None,
            day(0),
        )
        for company, activities in enumerate(activity_mixes)
        for activity in activities
    ]
    report_rows = [
        (str(company), str(company), 2023, None, day(0))
        for company in range(len(activity_mixes))
    ]
    tax_rows = [
        (str(company), None, Decimal(rng.randrange(9000)), None, 2023, "i", day(0))
        for company in range(len(activity_mixes))
    ]
    return write_inputs(
        tmp_path_factory.mktemp("crowded"),
        revenue_lines=revenue_rows,
        annual_reports=report_rows,
        tax_quarters=tax_rows,
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_dense_matrix(entries):
    """Convert (row, column, amount) triples to row labels, column labels and a dense matrix."""
    row_labels, column_labels = (
        sorted({entry[axis] for entry in entries}) for axis in (0, 1)
    )
    row_index, column_index = (
        {label: index for index, label in enumerate(labels)}
        for labels in (row_labels, column_labels)
    )
    matrix = np.zeros((len(row_labels), len(column_labels)))
    for row, column, amount in entries:
        matrix[row_index[row], column_index[column]] = amount
    return row_labels, column_labels, matrix


def load_stakes_matrix_2023(data_dir):
    return to_dense_matrix(
        query_with_shared_ctes(
            data_dir,
            "SELECT registry_code, activity_code, revenue FROM stakes WHERE report_year = 2023",
        )
    )


def test_pruned_leader_rivals_match_reference_sql_on_skewed_activities(
    spark, like_a_cluster, crowded_dir
):
    assert_matches_reference_sql(
        competition.leader_rivals(spark, crowded_dir), "leader_rivals", crowded_dir
    )


def generate_diversified_stakes(company_count):
    """Generate `(company, activity, revenue)` rows, giving each company 6 of the same 20 activities."""
    rng = random.Random(company_count)
    return [
        (str(company), f"{activity:05d}", rng.randrange(10, 100))
        for company in range(company_count)
        for activity in rng.sample(range(20), 6)
    ]


@pytest.fixture(scope="module")
def broad_dir(tmp_path_factory):
    revenue_rows = [
        (*stake, None, day(0)) for stake in generate_diversified_stakes(3000)
    ]
    report_rows = [
        (str(company), str(company), 2023, None, day(0)) for company in range(3000)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("broad"),
        revenue_lines=revenue_rows,
        annual_reports=report_rows,
    )


def test_candidate_pairs_scale_linearly_with_company_count(spark):
    def count_candidate_pairs(company_count):
        weights_df = spark.createDataFrame(
            generate_diversified_stakes(company_count),
            ["registry_code", "activity_code", "weight"],
        )
        return (
            similarity.generate_neighbour_candidates(
                weights_df.selectExpr("*", "false AS is_served")
            )
            .distinct()
            .count()
        )

    assert count_candidate_pairs(6000) <= 5 * count_candidate_pairs(1500)


@pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "crowded_dir", "broad_dir"]
)
def test_similar_companies_reaches_90_percent_recall_without_false_positives(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    companies, _, stakes = load_stakes_matrix_2023(data_dir)
    unit_vectors = stakes / np.linalg.norm(stakes, axis=1, keepdims=True)
    cosine_matrix = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosine_matrix, 0)
    matches = collections.defaultdict(list)
    for company, *match in sorted(
        to_tuples(competition.similar_companies(spark, data_dir))
    ):
        matches[company].append(match)

    exact_match_count = np.minimum(
        5, np.sum(cosine_matrix >= 0.9 + 1e-12, axis=1)
    ).sum()
    assert sum(map(len, matches.values())) >= 0.9 * exact_match_count > 0
    for company, row in zip(companies, cosine_matrix):
        ranks, codes, similarities = (
            zip(*matches[company]) if matches[company] else ((), (), ())
        )
        assert len(set(codes)) == len(codes) <= 5
        assert ranks == tuple(range(1, len(codes) + 1))
        assert list(similarities) == sorted(similarities, reverse=True)
        assert similarities == pytest.approx(
            [row[companies.index(code)] for code in codes]
        )
        assert all(score >= 0.9 for score in similarities)


def test_candidate_generation_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr("sectorscope.session.MAX_TASK_ROWS", 500)
    weights_df = spark.range(1000).selectExpr(
        "string(id) AS registry_code",
        "'62011' AS activity_code",
        "1D AS weight",
        "false AS is_served",
    )
    partition_sizes_df = (
        similarity.generate_neighbour_candidates(weights_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert (
        max(pair_count for _, pair_count in to_tuples(partition_sizes_df))
        <= 2 * 500 * 2 * similarity.NEIGHBOURS_PER_SIDE
    )


def test_near_identical_companies_are_matched_without_all_pairs_comparison(spark):
    # Comparing these 20,000 companies pairwise would take hours.
    stakes_df = spark.range(20_000 * 9).selectExpr(
        "string(id div 9) AS registry_code",
        "string(id % 9) AS activity_code",
        "100 + pmod(hash(id), 5) AS revenue",
    )
    matches_df = similarity.find_similar_companies(stakes_df, k=5, min_similarity=0.9)
    assert (
        matches_df.select("registry_code", "match_code").distinct().count()
        == 20_000 * 5
    )


@pytest.mark.parametrize("steps", [1, 3, 10])
def test_related_market_scores_match_power_iteration(spark, data_dir, steps):
    companies, activities, stakes = load_stakes_matrix_2023(data_dir)
    restart_vector = np.array([code == "62011" for code in activities], dtype=float)
    company_scores, activity_scores = np.zeros(len(companies)), restart_vector
    for _ in range(steps):
        company_scores, activity_scores = (
            0.85 * stakes @ (activity_scores / stakes.sum(axis=0)),
            0.85 * stakes.T @ (company_scores / stakes.sum(axis=1))
            + 0.15 * restart_vector,
        )
    expected = [("company", *pair) for pair in zip(companies, company_scores.tolist())]
    expected += [
        ("activity", *pair) for pair in zip(activities, activity_scores.tolist())
    ]
    assert_frame_equal(
        competition.related_market_scores(spark, data_dir, steps=steps), expected
    )


def test_related_market_scores_are_empty_for_unknown_activity(spark, awkward_dir):
    assert competition.related_market_scores(
        spark, awkward_dir, activity_code="00000"
    ).isEmpty()


def test_activity_coefficients_match_matrix_iteration(spark, data_dir):
    rows = query_with_shared_ctes(
        data_dir,
        """SELECT registry_code || '/' || report_year, activity_code, revenue, tax_turnover::DOUBLE
           FROM stakes JOIN yearly_tax USING (registry_code, report_year)
           WHERE report_year IN (2022, 2023) AND tax_turnover > 0""",
    )
    company_years, activities, stakes = to_dense_matrix([row[:3] for row in rows])
    declared_turnover = {row[0]: row[3] for row in rows}
    turnover_totals = np.array(
        [declared_turnover[company_year] for company_year in company_years]
    )
    revenue = stakes.sum(axis=0)
    coefficients = np.ones(len(activities))
    for _ in range(10):
        coefficients = (
            coefficients
            * (stakes.T @ (turnover_totals / (stakes @ coefficients)))
            / revenue
        )
    assert_frame_equal(
        turnover.activity_coefficients(spark, data_dir),
        zip(activities, revenue.tolist(), coefficients.tolist()),
    )


def test_approx_company_counts_are_within_tolerance(spark, data_dir):
    exact_counts = query_with_shared_ctes(
        data_dir,
        """SELECT left(activity_code, 4) AS nace, report_year, count(DISTINCT registry_code) FROM facts
           WHERE activity_code || registry_code || report_year IS NOT NULL
           GROUP BY GROUPING SETS ((nace, report_year), (nace))""",
    )
    approx_counts = {
        row[:2]: row[2]
        for row in to_tuples(competition.approx_sector_company_counts(spark, data_dir))
    }
    assert approx_counts == {
        row[:2]: pytest.approx(row[2], rel=0.05, abs=1) for row in exact_counts
    }


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = collections.defaultdict(list)
    for _, _, amount, county, year, _, _ in read_rows(data_dir, "tax_quarters"):
        if amount is not None:
            groups[county, year].append(float(amount))
    result = to_tuples(turnover.approx_turnover_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        group: len(amounts) for group, amounts in groups.items()
    }
    for county, year, count, *quantiles in result:
        amounts = np.array(groups[county, year])
        assert quantiles == sorted(quantiles)
        for fraction, quantile in zip((0.25, 0.5, 0.75, 0.9, 0.99), quantiles):
            assert quantile in amounts
            assert np.sum(amounts < quantile) <= (fraction + 0.005) * count
            assert np.sum(amounts <= quantile) >= (fraction - 0.005) * count


def test_audit_sample_has_exact_size_per_stratum(spark, data_dir):
    strata = collections.defaultdict(set)
    population_query = """SELECT report_year, report_id, coalesce(sum(revenue), 0)
               FROM facts WHERE report_year IS NOT NULL GROUP BY ALL"""
    for year, report_id, revenue in query_with_shared_ctes(data_dir, population_query):
        strata[
            year,
            "large" if revenue >= 10**6 else "medium" if revenue >= 10**5 else "small",
        ].add(report_id)
    sample = sorted(to_tuples(quality.report_audit_sample(spark, data_dir)))
    assert {row[:2] for row in sample} == set(strata)
    for stratum, report_ids in strata.items():
        sample_numbers, stratum_sizes, sampled_ids = zip(
            *(row[2:] for row in sample if row[:2] == stratum)
        )
        expected_size = math.ceil(
            len(report_ids) / {"large": 10, "medium": 50, "small": 100}[stratum[1]]
        )
        assert sample_numbers == tuple(range(1, expected_size + 1))
        assert set(stratum_sizes) == {len(report_ids)}
        assert len(report_ids.intersection(sampled_ids)) == expected_size


def test_audit_sample_depends_on_seed_but_not_row_order(spark, awkward_dir, tmp_path):
    reversed_dir = write_inputs(
        tmp_path,
        **{table: rows[::-1] for table, rows in generate_edge_case_tables().items()},
    )
    sample = to_tuples(quality.report_audit_sample(spark, awkward_dir))
    assert_frame_equal(quality.report_audit_sample(spark, reversed_dir), sample)
    assert set(
        to_tuples(quality.report_audit_sample(spark, awkward_dir, seed=1))
    ) != set(sample)
