import os
from pathlib import Path

import pytest

from tests.made_up import write_dirty_data_folder
from tests.sessions import plans_of_large_tables
from tillhouse.session import build_session
from tillhouse.sources.store import TableStore

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Thousands of tiny queries run faster without the optimising JIT compiler and per-session class loaders.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the root directory of the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> Path:
    return write_dirty_data_folder(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_large(spark):
    with plans_of_large_tables(spark):
        yield


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    """Return an empty table store."""
    return TableStore(spark, str(tmp_path / "a store"))
