"""Shared pytest fixtures for the Spark session and test data directories."""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from roadtoll.session import build_session
from tests import made_up

_OUTCOME = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run all of a module's `concurrent` tests in a thread pool when the first one is reached.

    A single small Spark job would leave most cores idle.
    """
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    request = pyfuncitem.funcargs["own_request"]

    def resolve_argument(test: pytest.Function, name: str) -> object:
        if hasattr(test, "callspec") and name in test.callspec.params:
            return test.callspec.params[name]
        if name == "tmp_path":
            return request.getfixturevalue("tmp_path_factory").mktemp(test.originalname)
        return request.getfixturevalue(name)

    if _OUTCOME not in pyfuncitem.stash:
        # Resolve all fixtures first: Spark startup forks, which can hang while another thread multiplies matrices.
        kwargs_by_test = {
            test: {
                name: resolve_argument(test, name)
                for name in inspect.signature(test.function).parameters
            }
            for test in request.session.items
            if test.parent is pyfuncitem.parent
            and test.get_closest_marker("concurrent")
        }
        with ThreadPoolExecutor(max_workers=8) as pool:
            for test, kwargs in kwargs_by_test.items():
                test.stash[_OUTCOME] = pool.submit(test.function, **kwargs)
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(autouse=True)
def own_request(request: pytest.FixtureRequest) -> pytest.FixtureRequest:
    """Expose `request` so `pytest_pyfunc_call` can resolve fixtures, even from a test that declares none."""
    return request


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "Europe/Paris",
        # One test loses shuffle output far more often than a real cluster would.
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.driver.memory": "6g",
        # On small test data, JIT optimisation and Python call site capture would dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
