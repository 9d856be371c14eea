import os

import pytest
from pyspark.sql import DataFrameWriter

from tarmac.session import build_session
from tests.messy import generate_messy_tables
from tests.support import EntryPointRunner, get_static_broadcast_plans, write_tables

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The suite runs thousands of tiny stages, so compilation and bookkeeping overhead dominates the runtime.
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
            # Let sessions share compiled code and Python workers.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This zone has a mid-season DST transition, which exposes results that depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def spread_spark(spark):
    """Return a session with partition coalescing and auto-broadcast disabled, to mimic plans for large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture
def planned_broadcasts(monkeypatch):
    """Return a function that starts recording the static (pre-AQE) broadcast plans of a session's Parquet writes."""

    def start_recording(session) -> list[str]:
        broadcast_plans = []
        original_parquet = DataFrameWriter.parquet

        def parquet_spy(writer, *args, **kwargs):
            if writer._df.sparkSession is session:
                broadcast_plans.extend(get_static_broadcast_plans(writer._df))
            return original_parquet(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
        return broadcast_plans

    return start_recording


class DatasetFolders(dict):
    """Input folders by dataset name. ``TEST_DATA_DIR`` is required only for the realistic ``sample`` dataset."""

    def __missing__(self, name):
        return {"sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")}[name]


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the dataset folders: ``sample`` (realistic), ``messy`` (small, with ties and bad data) and ``empty``."""
    return DatasetFolders(
        messy=write_tables(
            tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(scope="session", autouse=True)
def runner(spark, folders, request):
    """Start every entry point named in the selected tests' ``runs`` markers, so that they run concurrently."""
    with EntryPointRunner(spark, folders) as entry_point_runner:
        for item in request.session.items:
            if (result_key := _get_result_key(item)) is not None:
                entry_point_runner.start(*result_key)
        yield entry_point_runner


@pytest.fixture(params=["messy", "sample", "empty"])
def dataset(request):
    return request.param


@pytest.fixture
def folder(folders, dataset):
    return folders[dataset]


@pytest.fixture
def result(runner, dataset, request):
    """Return the output rows of the entry point in the test's ``runs`` marker for the current dataset."""
    return runner.start(*_get_result_key(request.node)).result()


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "runs(name): the entry point whose rows the `result` fixture holds"
    )
    config.addinivalue_line(
        "markers",
        "alone: disturbs every job in the session, so it waits for all other tests",
    )


def pytest_collection_modifyitems(items):
    """Defer tests that block on the runner so that others run in the meantime. Tests marked ``alone`` run last."""
    items.sort(
        key=lambda item: (
            item.get_closest_marker("alone") is not None,
            _get_result_key(item) is not None,
        )
    )


def _get_result_key(item):
    marker = item.get_closest_marker("runs")
    return marker and (marker.args[0], item.callspec.params["dataset"])
