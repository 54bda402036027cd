"""Check that every job with a SQL definition returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tests.support import (
    CLUSTER_LIKE_CONF,
    get_sql_equivalent_job,
    assert_same_rows,
    run_sql_definition,
    write_tables,
)
from tillbook import jobs
from tillbook.session import override_settings
from tillbook.sql_definitions import has_sql_definition

JOBS_WITH_SQL = [name for name in jobs.__all__ if has_sql_definition(name)]


@contextmanager
def running_jobs(request, spark, source: str):
    """Yield futures, keyed by name, for the jobs selected in a test class. The jobs are small, so run concurrently."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            name: pool.submit(
                lambda job: job(spark, source).toArrow(), get_sql_equivalent_job(name)
            )
            for name in job_names
        }
    finally:
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_sample(request, spark, data_dir):
    with running_jobs(request, spark, str(data_dir / "sf0.01")) as futures:
        yield futures


@pytest.fixture(scope="class")
def on_messy(request, spark, messy_source):
    with override_settings(spark, CLUSTER_LIKE_CONF), running_jobs(
        request, spark, messy_source
    ) as futures:
        yield futures


@pytest.fixture(scope="class")
def empty_source(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {"branches": [{"name": "Idle"}]}
    )


@pytest.fixture(scope="class")
def on_empty(request, spark, empty_source):
    with running_jobs(request, spark, empty_source) as futures:
        yield futures


class TestSampleTables:
    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_sql(self, on_sample, data_dir, name):
        assert_same_rows(
            on_sample[name].result(), run_sql_definition(name, data_dir / "sf0.01")
        )


class TestMessyBooks:
    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_sql(self, on_messy, messy_source, name):
        expected = run_sql_definition(name, messy_source)
        assert (
            expected.num_rows
        ), "the messy books must give every job something to find"
        assert_same_rows(on_messy[name].result(), expected)
