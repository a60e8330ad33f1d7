import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ebbline.operators.joins import BROADCAST_SETTING
from ebbline.runtime import build_session
from tests import made_up

# Disable broadcast joins and partition coalescing so small tables exercise large-table code paths.
LARGE_SCALE_CONF = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone where DST starts within the test data's date range."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    tables = {
        name: table.slice(0, 0)
        for name, table in made_up.make_edge_case_tables().items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="module")
def started_cases(
    request: pytest.FixtureRequest, run_case
) -> Iterator[dict[object, Future]]:
    """Run the module's ``run_case`` in a thread pool for each selected ``case`` parameter.

    Spark is mostly idle on small tables, so concurrency makes slow modules several times faster.
    """
    cases = dict.fromkeys(
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module and "outcome" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_case, case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(started_cases: dict[object, Future], case: object) -> object:
    return started_cases[case].result()
