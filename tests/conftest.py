import itertools
import os

import pytest

from closebook.session import build_session
from closebook.sources.folders import Folder
from closebook.sources.warehouse import Warehouse
from tests.support.awkward import land_edge_case_tables
from tests.support.rows import Inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a non-UTC time zone, to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def market_dir():
    """Path to the sample market dataset of about 70 symbols."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to a small market dataset with invalid records and edge cases."""
    inputs = Inputs(tmp_path_factory.mktemp("awkward"))
    land_edge_case_tables(inputs)
    return inputs.dir


@pytest.fixture
def inputs(tmp_path):
    """Empty input tables for the test to populate."""
    return Inputs(tmp_path / "inputs")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(spark, inputs, warehouse):
    """Return a function that runs a job against the test's inputs and warehouse."""
    return lambda job, **kwargs: job(spark, inputs.dir, root=warehouse.root, **kwargs)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def interrupt(monkeypatch):
    """Simulate a crash by failing selected table writes after their data files are written.

    `interrupt("mart", 2, 3)` fails the second and third subsequent writes to the mart.
    """
    original_publish = Folder.publish_text

    def inject_failures(table, *attempts):
        counter = itertools.count(1)

        def fail_or_publish(folder, name, text):
            if folder.path.endswith(f"/{table}/versions") and next(counter) in attempts:
                raise OSError(f"write to {table} was interrupted")
            original_publish(folder, name, text)

        monkeypatch.setattr(Folder, "publish_text", fail_or_publish)

    return inject_failures
