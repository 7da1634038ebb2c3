"""Test the models for holdout accuracy and target leakage."""

import collections
import hashlib
import math
import random

import numpy as np
import pytest

from sectorscope.learning.companions import fit_cooccurrence_model
from sectorscope.plans import predictions
from tests.support.compare import (
    assert_frame_equal,
    assert_rows_equal,
    query_with_shared_ctes,
    to_tuples,
)
from tests.support.files import day
from tests.support.inputs import read_rows, write_inputs

TYPED_TABLES = ("tax_quarters", "revenue_lines", "annual_reports")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def altered(sample_dir, tmp_path):
    """Return a function that writes a copy of the sample tables with the given tables overridden."""
    return lambda **overrides: write_inputs(
        tmp_path,
        **({name: read_rows(sample_dir, name) for name in TYPED_TABLES} | overrides),
    )


def mean_absolute_log_error(predicted, actual):
    return np.mean(np.abs(np.log(np.array(predicted) / np.array(actual))))


def test_revenue_is_predicted_for_every_comparable_company(spark, data_dir):
    result_df = predictions.learn_revenue_from_tax(spark, data_dir)
    expected_sql = """SELECT registry_code, any_value(tax_turnover)::DOUBLE AS declared, sum(revenue)::DOUBLE AS earned
                  FROM taxed_facts WHERE report_year = 2023 GROUP BY ALL HAVING declared > 0 AND earned > 0"""
    assert_frame_equal(
        result_df.drop("predicted_revenue"),
        query_with_shared_ctes(data_dir, expected_sql),
    )
    assert all(0 < row.predicted_revenue < math.inf for row in result_df.collect())


def test_predicted_revenue_beats_tax_turnover_baseline_without_leakage(
    spark, sample_dir, altered
):
    codes, tax_turnover, actual, predicted = zip(
        *to_tuples(predictions.learn_revenue_from_tax(spark, sample_dir))
    )
    assert mean_absolute_log_error(predicted, actual) < 0.7 * mean_absolute_log_error(
        tax_turnover, actual
    )

    holdout_report_ids = {
        row[0] for row in read_rows(sample_dir, "annual_reports") if row[2] == 2023
    }
    perturbed_lines = [
        (
            report_id,
            code,
            amount and amount * (3 if report_id in holdout_report_ids else 1),
            *rest,
        )
        for report_id, code, amount, *rest in read_rows(sample_dir, "revenue_lines")
    ]
    rerun_df = predictions.learn_revenue_from_tax(
        spark, altered(revenue_lines=perturbed_lines)
    )
    assert dict(
        to_tuples(rerun_df.select("registry_code", "predicted_revenue"))
    ) == pytest.approx(dict(zip(codes, predicted)))


def test_every_active_company_gets_four_forecasts(spark, data_dir):
    result_df = predictions.forecast_quarterly_turnover(spark, data_dir)
    expected_sql = """SELECT registry_code, quarter_no, turnover::DOUBLE
                  FROM (SELECT registry_code, 2024 AS tax_year, unnest([1, 2, 3, 4]) AS quarter_no FROM quarters
                        WHERE tax_year = 2023 AND turnover > 0 GROUP BY registry_code HAVING count(*) = 4)
                  LEFT JOIN quarters USING (registry_code, tax_year, quarter_no)"""
    assert_frame_equal(
        result_df.drop("forecast_turnover"),
        query_with_shared_ctes(data_dir, expected_sql),
    )
    assert all(0 < row.forecast_turnover < math.inf for row in result_df.collect())


def test_forecasts_beat_seasonal_naive_baseline_without_leakage(
    spark, sample_dir, altered
):
    rows = to_tuples(predictions.forecast_quarterly_turnover(spark, sample_dir))
    prior_year_rows = query_with_shared_ctes(
        sample_dir,
        "SELECT registry_code, quarter_no, turnover::DOUBLE FROM quarters WHERE tax_year = 2023",
    )
    prior_year_turnover = {row[:2]: row[2] for row in prior_year_rows}
    baseline, actual, forecast = zip(
        *((prior_year_turnover[row[:2]], *row[2:]) for row in rows if (row[2] or 0) > 0)
    )
    assert mean_absolute_log_error(forecast, actual) < 0.95 * mean_absolute_log_error(
        baseline, actual
    )

    history_dir = altered(
        tax_quarters=[
            row for row in read_rows(sample_dir, "tax_quarters") if row[4] < 2024
        ]
    )
    rerun_rows = to_tuples(predictions.forecast_quarterly_turnover(spark, history_dir))
    assert {row[:2]: row[3] for row in rerun_rows} == pytest.approx(
        {row[:2]: row[3] for row in rows}
    )


def test_every_reporting_company_gets_a_stop_probability(spark, data_dir):
    filed_company_years = {
        row[1:3] for row in read_rows(data_dir, "annual_reports") if row[1] is not None
    }
    rows = to_tuples(predictions.predict_missing_reports(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in rows],
        [
            (code, (code, 2023) not in filed_company_years)
            for code, year in filed_company_years
            if year == 2022
        ],
    )
    assert all(0 <= row[2] <= 1 for row in rows)


def test_stop_probabilities_exceed_auc_threshold_without_leakage(
    spark, sample_dir, altered
):
    rows = to_tuples(predictions.predict_missing_reports(spark, sample_dir))
    positive_scores, negative_scores = (
        np.array([row[2] for row in rows if row[1] == label]) for label in (True, False)
    )
    roc_auc = (
        np.mean(np.sign(np.subtract.outer(positive_scores, negative_scores))) / 2 + 0.5
    )
    assert roc_auc > 0.8

    history_dir = altered(
        annual_reports=[
            row for row in read_rows(sample_dir, "annual_reports") if row[2] != 2023
        ]
    )
    rerun_rows = to_tuples(predictions.predict_missing_reports(spark, history_dir))
    assert {row[0]: row[2] for row in rerun_rows} == pytest.approx(
        {row[0]: row[2] for row in rows}, abs=1e-6
    )


def test_every_company_is_assigned_a_segment(spark, data_dir):
    result_df = predictions.segment_companies(spark, data_dir)
    expected_sql = """SELECT registry_code, sum(revenue)::DOUBLE, count(*), max(revenue)::DOUBLE / sum(revenue)
                   FROM stakes WHERE report_year = 2023 GROUP BY ALL"""
    assert_frame_equal(
        result_df.drop("segment"), query_with_shared_ctes(data_dir, expected_sql)
    )
    assert {row.segment for row in result_df.collect()} <= set(range(6))


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    _, revenue, activity_counts, top_share, segments = map(
        np.array, zip(*to_tuples(predictions.segment_companies(spark, sample_dir)))
    )
    features = np.column_stack([np.log(revenue), np.log(activity_counts), top_share])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(6))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (features**2).sum()


def test_identical_companies_share_one_segment(spark, tmp_path):
    reports = [(code, code, 2023, None, day(0)) for code in "abc"]
    lines = [(code, "62011", 10, None, day(0)) for code in "abc"]
    result_df = predictions.segment_companies(
        spark, write_inputs(tmp_path, annual_reports=reports, revenue_lines=lines)
    )
    assert len({row.segment for row in result_df.collect()}) == 1


def split_holdout_activities(data_dir):
    """Return each company's training activities and, if it has more than one activity, its holdout activity."""
    train, holdout = collections.defaultdict(set), {}
    for company, activity in query_with_shared_ctes(
        data_dir, "SELECT registry_code, activity_code FROM facts WHERE revenue > 0"
    ):
        if company is not None and activity is not None:
            train[company].add(activity)
    for company, activities in train.items():
        if len(activities) > 1:
            holdout[company] = min(
                (hashlib.md5(f"{company}:{code}".encode()).hexdigest(), code)
                for code in activities
            )[1]
            activities.remove(holdout[company])
    return train, holdout


def test_recommends_up_to_five_new_activities_per_company(spark, data_dir):
    train, holdout = split_holdout_activities(data_dir)
    candidates = set().union(*train.values())
    recommendations = collections.defaultdict(list)
    for company, rank_no, activity, holdout_code in sorted(
        to_tuples(predictions.recommend_activities(spark, data_dir))
    ):
        recommendations[company].append(activity)
        assert (rank_no, holdout_code) == (
            len(recommendations[company]),
            holdout.get(company),
        )
    for company, activities in train.items():
        assert (
            len(recommendations[company])
            == len((candidates - activities).intersection(recommendations[company]))
            == min(5, len(candidates - activities))
        )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    train, holdout = split_holdout_activities(sample_dir)
    company_counts = collections.Counter(
        activity for activities in train.values() for activity in activities
    )
    popularity_ranking = sorted(
        company_counts, key=lambda activity: (-company_counts[activity], activity)
    )
    baseline_hits = sum(
        code
        in [
            activity
            for activity in popularity_ranking
            if activity not in train[company]
        ][:5]
        for company, code in holdout.items()
    )
    hits = (
        predictions.recommend_activities(spark, sample_dir)
        .where("activity_code = hidden_code")
        .count()
    )
    assert hits >= 1.5 * baseline_hits


def test_cooccurrence_model_downweights_large_baskets(spark):
    codes = [f"{i:05d}" for i in range(300)]
    baskets_df = spark.createDataFrame(
        [(codes, 1), (codes[:2], 4), (codes[2:3], 9)],
        "items array<string>, owners bigint",
    )
    expected = [-1, (4 + 1 / 299) / 10, *[1 / 299 / 10] * 298]
    assert fit_cooccurrence_model(baskets_df).affinities(["00000"]) == pytest.approx(
        expected
    )


def test_imputes_rare_code_for_company_with_many_codes(spark, tmp_path):
    # Synthetic large company: one report with 900 codes, plus 3,000 reports with one valid and one truncated code each.
    lines = [("all", f"{i:04d}1", 7, None, day(0)) for i in range(900)]
    lines += [
        (str(i), code, 7, None, day(0))
        for i in range(3000)
        for code in ("00001", "0555")
    ]
    lines += [(f"other{i}", "05552", 7, None, day(0)) for i in range(50)]
    reports = [
        (report_id, "giant", 2023, None, day(0))
        for report_id in ("all", *map(str, range(3000)))
    ]
    data_dir = write_inputs(tmp_path, revenue_lines=lines, annual_reports=reports)
    imputed_df = predictions.fill_missing_activity_codes(spark, data_dir).select(
        "inferred_code", "evidence"
    )
    assert_rows_equal(to_tuples(imputed_df), [("05551", "company_history")] * 3000)


def test_short_histories_and_zeros_are_scored(spark, tmp_path):
    histories = {
        "three": [1000, 1100, 10**9],
        "two": [1000, 1050],
        "one": [-500],
        "pause": [900, 0, 900, 900],
    }
    rows = [
        (code, code, amount, None, 2023, str(quarter), day(0))
        for code, amounts in histories.items()
        for quarter, amount in enumerate(amounts, start=1)
    ]
    scored_df = predictions.flag_unusual_declarations(
        spark, write_inputs(tmp_path, tax_quarters=rows), min_score=0
    )
    ranked = [
        (row.registry_code, row.reason, row.score >= 4)
        for row in scored_df.orderBy("rank_no").collect()
    ]
    assert len(ranked) == len(rows)
    assert ranked[:3] == [
        ("three", "too_high", True),
        ("one", "negative", True),
        ("pause", "zero", False),
    ]


def test_injected_anomalies_are_flagged(spark, sample_dir, altered):
    # Inject synthetic errors (misplaced decimal points and flipped signs) into otherwise normal declarations.
    rng = random.Random(4)
    rows = read_rows(sample_dir, "tax_quarters")
    injected = set()
    for index in rng.sample(
        [index for index, row in enumerate(rows) if row[0] and (row[2] or 0) > 1000],
        200,
    ):
        code, name, amount, *rest = rows[index]
        corrupted_amount = round(rng.choice([amount * 100, amount / 100, -amount]), 2)
        rows[index] = (code, name, corrupted_amount, *rest)
        injected.add((code, float(corrupted_amount)))
    flagged = predictions.flag_unusual_declarations(
        spark, altered(tax_quarters=rows)
    ).collect()
    assert len(
        injected.intersection((row.registry_code, row.turnover) for row in flagged)
    ) >= 0.9 * len(injected)
    assert len(flagged) < 0.02 * len(rows)


def test_flagged_declarations_are_ranked_by_descending_score(spark, data_dir):
    flagged = (
        predictions.flag_unusual_declarations(spark, data_dir)
        .orderBy("rank_no")
        .collect()
    )
    assert [row.rank_no for row in flagged] == list(range(1, len(flagged) + 1))
    scores = [row.score for row in flagged]
    assert scores == sorted(scores, reverse=True)
    assert 4 <= scores[-1] <= scores[0] < math.inf


@pytest.mark.parametrize(
    ("kept_digits", "least_accuracy"), [(0, 0.7), (3, 0.85), (4, 0.9)]
)
def test_masked_activity_codes_are_recovered(
    spark, sample_dir, altered, kept_digits, least_accuracy
):
    # Null out or truncate valid codes so that the ground truth is known.
    rng = random.Random(6)
    rows = read_rows(sample_dir, "revenue_lines")
    ground_truth = {}
    for index in rng.sample(
        [index for index, row in enumerate(rows) if row[0] and len(row[1] or "") == 5],
        500,
    ):
        report_id, code, amount, *rest = rows[index]
        rows[index] = (report_id, code[:kept_digits] or None, amount, *rest)
        ground_truth[(*rows[index][:2], amount and float(amount))] = code
    imputed_by_key = {
        row[:3]: row
        for row in predictions.fill_missing_activity_codes(
            spark, altered(revenue_lines=rows)
        ).collect()
    }
    is_correct = np.array(
        [
            imputed_by_key[key].inferred_code == code
            for key, code in ground_truth.items()
        ]
    )
    confidence = np.array([imputed_by_key[key].confidence or 0 for key in ground_truth])
    assert is_correct.mean() >= least_accuracy
    assert confidence[is_correct].mean() > confidence[~is_correct].mean() + 0.2


def test_each_invalid_line_gets_one_imputed_code_matching_its_prefix(
    spark, awkward_dir
):
    invalid_lines = {
        row[:3]
        for row in read_rows(awkward_dir, "revenue_lines")
        if len(row[1] or "") != 5
    }
    imputed_rows = predictions.fill_missing_activity_codes(spark, awkward_dir).collect()
    assert len(imputed_rows) == len(invalid_lines)
    assert all(
        row.inferred_code.startswith((row.activity_code or "").strip())
        and 0 < row.confidence < 1
        for row in imputed_rows
    )
    assert {row.evidence for row in imputed_rows if row.activity_code == "62011 "} == {
        "spelling"
    }
