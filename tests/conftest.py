"""Shared fixtures, including the Spark session and hand-built test tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom.session import build_session
from tests import odd_tables
from tests.support import as_arrow, data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "6g",
        # Disable the optimising JIT compiler, which is not worth its overhead on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("riskloom-tests", "local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_data_dir(
        tmp_path_factory.mktemp("odd"), odd_tables.all_tables()
    )


def _resolve_data_dir(tables, odd_dir):
    return odd_dir if tables == "odd" else data_dir(tables)


@pytest.fixture
def folder(tables, odd_dir):
    """Return the data directory for a test's ``tables`` parameter: ``odd`` or a scale factor."""
    return _resolve_data_dir(tables, odd_dir)


@pytest.fixture(scope="module")
def running_queries(request, spark, odd_dir):
    """Run the queries of a module's selected tests concurrently, since each spends most of its time waiting."""

    def run_query(query, tables, **unused_params):
        return as_arrow(query(spark, _resolve_data_dir(tables, odd_dir)))

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        test.nodeid: pool.submit(run_query, **test.callspec.params) for test in tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries, query, tables):
    """Return the result of running a test's ``query`` parameter on its ``tables``."""
    return running_queries[request.node.nodeid].result()


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides session settings until the end of the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
