import os
from pathlib import Path

import pytest

from tests.messy import generate_messy_tables
from tests.support import CLUSTER_LIKE_CONF, collect_tuples, write_tables
from tillbook import build_session, jobs
from tillbook.session import override_settings

# The tests run thousands of tiny Spark jobs, so favour fast JIT compilation over peak performance.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared Spark session. One test invoice timestamp falls in its time zone's DST gap, which must not affect results."""
    session = build_session(
        f"local[{os.environ.get('TEST_CORES', '*')}]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy() -> dict[str, list[dict]]:
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy_source(messy, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), messy)


@pytest.fixture
def as_on_a_cluster(spark):
    with override_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a job on a `Shop` and collects its sorted rows, optionally selecting columns."""

    def run_job(job: str, shop, *columns: str) -> list[tuple]:
        result_df = getattr(jobs, job)(
            spark, shop.write(tmp_path_factory.mktemp("shop"))
        )
        return sorted(collect_tuples(result_df.select(*columns or "*")))

    return run_job
