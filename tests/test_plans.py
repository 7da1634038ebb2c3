"""Check the physical plans of the business queries for properties that keep them efficient on large tables."""

import re

import pytest

from sectorscope.jobs import JOBS
from sectorscope.plans import competition, modelling, turnover
from tests.support.compare import assert_matches_reference_sql

QUERY_JOBS = [
    "sector_trend",
    "chosen_sector_trend",
    "top_turnover_rows",
    "top_companies_in_sector",
]
QUERY_JOBS += ["conversion_coefficient", "company_lookup_sql", "market_shares"]


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def star_dir(spark, awkward_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("star"))
    modelling.build_star_schema(spark, awkward_dir, warehouse_dir=warehouse_dir)
    return warehouse_dir


def extract_plan_field(plan, field_name):
    return " ".join(re.findall(rf"^{field_name}: (.*)", plan, re.MULTILINE))


@pytest.mark.parametrize("name", QUERY_JOBS)
def test_query_plan_has_no_python_udf_cartesian_or_nested_loop_join(
    spark, awkward_dir, plan_of, name
):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop",
        plan_of(JOBS[name](spark, awkward_dir)),
    )


@pytest.mark.parametrize("name", QUERY_JOBS)
def test_query_on_stored_star_schema_matches_reference_sql(
    spark, star_dir, awkward_dir, name
):
    assert_matches_reference_sql(JOBS[name](spark, star_dir), name, awkward_dir)


def test_sector_trend_prunes_tax_data_and_unused_columns(spark, awkward_dir, plan_of):
    read_schema = extract_plan_field(
        plan_of(competition.sector_trend(spark, awkward_dir)), "ReadSchema"
    )
    assert "revenue" in read_schema
    assert not re.search("turnover|main_activity|loaded_at", read_schema)


def test_sector_and_year_filters_are_pushed_down(spark, awkward_dir, plan_of):
    pushed_filters = extract_plan_field(
        plan_of(competition.chosen_sector_trend(spark, awkward_dir)), "PushedFilters"
    )
    assert "In(activity_code, [62011,63111])" in pushed_filters
    assert "GreaterThanOrEqual(report_year,2019)" in pushed_filters


def test_registry_code_filter_is_pushed_down_to_every_applicable_scan(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        turnover.conversion_coefficient(spark, awkward_dir, registry_code="007")
    )
    scan_count = extract_plan_field(plan, "ReadSchema").count("registry_code")
    assert (
        extract_plan_field(plan, "PushedFilters").count("EqualTo(registry_code,007)")
        == scan_count
        == 3
    )


def test_stored_star_schema_query_prunes_year_partitions_and_avoids_joins(
    spark, star_dir, plan_of
):
    plan = plan_of(competition.chosen_sector_trend(spark, star_dir, first_year=2022))
    assert ">= 2022" in extract_plan_field(plan, "PartitionFilters")
    assert "Join" not in plan
