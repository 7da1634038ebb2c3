"""Test every job with a deterministic result against its reference SQL statement."""

import pytest

from sectorscope.jobs import JOBS
from sectorscope.plans.sql import statement, statement_names
from tests.support.ahead import run_ahead
from tests.support.compare import assert_matches_reference_sql, run_duckdb_query
from tests.support.sessions import CLUSTER_LIKE_CONF, create_isolated_session


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    with run_ahead(
        request, lambda name: JOBS[name](spark, sample_dir).toArrow()
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    session = create_isolated_session(spark, CLUSTER_LIKE_CONF)
    with run_ahead(
        request, lambda name: JOBS[name](session, awkward_dir).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", statement_names())
def test_job_matches_reference_sql_on_sample_data(sample_results, sample_dir, name):
    assert_matches_reference_sql(sample_results[name].result(), name, sample_dir)


@pytest.mark.parametrize("name", statement_names())
def test_job_matches_reference_sql_on_edge_cases(awkward_results, awkward_dir, name):
    assert run_duckdb_query(awkward_dir, statement(name)).num_rows > 0
    assert_matches_reference_sql(awkward_results[name].result(), name, awkward_dir)
