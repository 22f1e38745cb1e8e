import os
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from types import ModuleType

import pyarrow as pa
import pytest
from pyspark.cloudpickle import cloudpickle
from pyspark.sql import SparkSession

from gleanery.schemas import TABLES
from gleanery.sources.store import Store
from gleanery.sources.tables import copy_tables
from tests.builders import arrow_table, write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The time zone is deliberately not UTC: no result may depend on it.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC -Xmn400m")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def tasks_without_the_package():
    """Fails any test that sends a task code which only an executor with the package installed could load."""
    is_by_reference = cloudpickle._should_pickle_by_reference

    def checked(thing, name=None) -> bool:
        home = (
            thing.__name__ if isinstance(thing, ModuleType) else str(thing.__module__)
        )
        assert not (
            home.startswith("gleanery") and is_by_reference(thing, name)
        ), f"a task would import {home}"
        return is_by_reference(thing, name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cloudpickle, "_should_pickle_by_reference", checked)
        yield


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def frame(spark):
    """Makes a DataFrame of a landing table from rows."""
    return lambda name, rows: spark.createDataFrame(
        arrow_table(name, rows), TABLES[name]
    )


@pytest.fixture
def table(spark):
    """Makes a DataFrame from rows and space-separated column names."""
    return lambda rows, names: spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names.split())
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """An empty store whose path needs escaping in a URI."""
    return Store(spark, str(tmp_path / "the store"))


@pytest.fixture
def store_with(store, tmp_path):
    """Fills the store with landing tables given as rows, and returns it."""

    def fill(**tables) -> Store:
        copy_tables(write_tables(tmp_path / "given", **tables), store, *tables)
        return store

    return fill


@pytest.fixture
def stop_in(monkeypatch):
    """A block in which a job is stopped as it calls a module's function."""

    @contextmanager
    def stop_in(module, name: str, when=lambda *arguments: True):
        original = getattr(module, name)

        def stopping(*arguments):
            if when(*arguments):
                raise InterruptedError("stopped for the test")
            return original(*arguments)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(module, name, stopping)
            yield

    return stop_in


@pytest.fixture
def configure(spark, request):
    """Changes a setting of the session until the test ends."""

    def configure(name: str, value) -> None:
        before = spark.conf.get(name, None)
        request.addfinalizer(
            partial(spark.conf.set, name, before)
            if before
            else partial(spark.conf.unset, name)
        )
        spark.conf.set(name, value)

    return configure


@pytest.fixture
def no_broadcast(configure):
    """Makes every join take the path that it takes when neither side is small."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def no_coalescing(configure):
    """Keeps small shuffles split over many tasks, as large ones are."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
