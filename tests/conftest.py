"""Shared fixtures for the Spark session and the input extracts."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import made_up
from tunehouse.session import build_session, configured

# Force large-input query plans on tiny inputs: disable broadcast joins and split hot keys.
CLUSTER_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.tunehouse.largeInputBytes": 0,
    "spark.tunehouse.hotKeyRows": 5,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def cluster_plans(spark):
    with configured(spark, CLUSTER_PLAN_CONF):
        yield


@pytest.fixture(params=[{}, CLUSTER_PLAN_CONF], ids=["small-plans", "cluster-plans"])
def any_plans(spark, request):
    with configured(spark, request.param):
        yield


@pytest.fixture
def new_run(monkeypatch):
    """Return a function that simulates a new run, so existing output is treated as written by a previous run."""
    return lambda: monkeypatch.setattr("tunehouse.warehouse._made_here", set())


@pytest.fixture(scope="session")
def background(spark):
    """Provide a thread pool for queries and a dict that maps each submitted test case to its future."""
    pool = ThreadPoolExecutor(5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_on(request, spark, background):
    """Return a function that runs the test's `query` on an extract and returns the executed DataFrame.

    A single query on tiny data leaves most cores idle, so a test's first case submits all of its parametrized cases.
    Each runs in a separate session with its own `any_plans` config, and each case waits only for its own result.
    """
    pool, futures = background

    def run_query(data_dir, query, any_plans=None):
        session = spark.newSession()
        for key, value in (any_plans or {}).items():
            session.conf.set(key, value)
        result = query(session, data_dir)
        result.collect()
        return result

    def get_result(data_dir):
        if request.node not in futures:
            cases = [
                case
                for case in request.session.items
                if case.function is request.function
            ]
            futures.update(
                {
                    case: pool.submit(run_query, data_dir, **case.callspec.params)
                    for case in cases
                }
            )
        return futures.pop(request.node).result()

    return get_result


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory):
    """Write a small extract of edge cases: nulls, ties, duplicates, extreme values and one oversized session."""
    return made_up.write_extract(
        tmp_path_factory.mktemp("odd"),
        made_up.make_edge_case_events(),
        made_up.make_edge_case_songs(),
    )


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return made_up.write_extract(
        tmp_path_factory.mktemp("empty"), [], [], lines=[], song_files=[]
    )


@pytest.fixture(scope="session")
def sample_extract():
    """Return the path to a realistic extract that is large enough to evaluate model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
