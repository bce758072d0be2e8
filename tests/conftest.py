import os
from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest

from emberline.jobs.prepare import prepare_table
from emberline.jobs.run_folder import RunFolder
from emberline.jobs.train import train
from emberline.runtime.session import build_session
from emberline.sources.tables import read_table
from tests import awkward_tables

pytest.register_assert_rewrite("tests.support")

OUTCOME_KEY = pytest.StashKey()


@pytest.fixture(autouse=True)
def run_concurrent_tests(request, tmp_path_factory):
    """Run all of a module's ``concurrent`` tests in a thread pool when the first one is reached.

    Small Spark jobs are mostly idle, so this saves most of the suite's runtime. These tests may use their
    parameters, ``tmp_path`` and module- or session-scoped fixtures, and must not patch anything.
    """

    def resolve_argument(test, name):
        if hasattr(test, "callspec") and name in test.callspec.params:
            return test.callspec.params[name]
        return (
            tmp_path_factory.mktemp("case")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    if (
        request.node.get_closest_marker("concurrent")
        and OUTCOME_KEY not in request.node.stash
    ):
        tests = [
            t
            for t in request.session.items
            if t.module is request.module and t.get_closest_marker("concurrent")
        ]
        kwargs_by_test = {
            test: {
                name: resolve_argument(test, name)
                for name in signature(test.obj).parameters
            }
            for test in tests
        }
        with ThreadPoolExecutor(6) as pool:
            for test, kwargs in kwargs_by_test.items():
                test.stash[OUTCOME_KEY] = pool.submit(test.obj, **kwargs)


def pytest_pyfunc_call(pyfuncitem):
    """Report the stored outcome of a concurrent test instead of running it again."""
    if OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Limit JIT compilation, which dominates the runtime of thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone. This one has a DST gap in October, when feed volume is high.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_tables.write_data_dir(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build()
    )


@pytest.fixture(scope="session")
def hollow_dir(spark, tmp_path_factory):
    """The edge-case tables with every nullable column set to null."""
    required_columns = {
        "detection_id",
        "delivery_id",
        "received_at",
        "call_id",
        "called_at",
        "area_id",
    }
    tables = awkward_tables.build()
    for name in tables.keys() - {"export_lines", "zone_centres"}:
        tables[name] = [
            {key: record[key] for key in record.keys() & required_columns}
            for record in tables[name]
        ]
    return awkward_tables.write_data_dir(tmp_path_factory.mktemp("hollow"), tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """A data directory in which all tables are empty except the manually maintained lookup tables."""
    lookup_tables = ("zone_centres", "watch_areas")
    tables = {
        name: records if name in lookup_tables else []
        for name, records in awkward_tables.build().items()
    }
    return awkward_tables.write_data_dir(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def folders(small_dir, medium_dir, awkward_dir, hollow_dir, empty_dir):
    return {
        "small": small_dir,
        "medium": medium_dir,
        "awkward": awkward_dir,
        "hollow": hollow_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="session")
def trained_run(spark, small_dir, tmp_path_factory):
    """A run folder containing the prepared small archive and both trained models."""
    run = RunFolder(spark, str(tmp_path_factory.mktemp("trained")))
    prepare_table(run, read_table(spark, small_dir, "detections"))
    train(run)
    return run
