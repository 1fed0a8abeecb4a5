import os
from pathlib import Path

import pytest

from kerbside import limits
from kerbside.session import start_session
from kerbside.sources.store import Store
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            # On tables this small, the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_sample() -> str:
    """Return the directory of a sample dataset large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write synthetic edge-case tables with dirty, duplicated and skewed but schema-valid rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write a dataset in which every table is empty except the stored models."""
    models = {"given_centers": made_up.CENTERS, "forest_nodes": made_up.FOREST_NODES}
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), models)


@pytest.fixture
def data_dir(request) -> str:
    """Return the directory of the dataset fixture selected by indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def configure(spark):
    """Set Spark session config values for the duration of one test."""
    overridden_keys = set()

    def set_conf(key: str, value) -> None:
        overridden_keys.add(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tight_limits(configure):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    configure(limits.BROADCAST_BYTES.setting, 600)
    configure(limits.ROWS_PER_TASK.setting, 25)
    configure(limits.GROUPS_PER_FIT.setting, 2)


@pytest.fixture
def plain_shuffles(configure):
    """Disable adaptive query execution and automatic broadcast joins."""
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
