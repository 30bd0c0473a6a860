import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dockpulse.ml.features import Examples, build_same_hour_examples
from dockpulse.ml.forest import ForestSettings, UtilisationModel, train_forest
from dockpulse.session import build_session
from dockpulse.sources.tables import SCHEMAS, table_path
from dockpulse.streaming.sinks import MOUNTED_DISK_SETTINGS
from tests.builders import history, make_training_rows, write_rows
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a UTC+05:45 time zone to expose results that depend on the session time zone.
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("dockpulse tests", settings | MOUNTED_DISK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("odd-tables"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty-tables"))
    for table_name in SCHEMAS:
        write_rows(table_path(data_dir, table_name), table_name, [])
    return data_dir


@pytest.fixture(scope="session")
def examples(spark) -> Examples:
    return build_same_hour_examples(history(spark, make_training_rows()))


@pytest.fixture(scope="session")
def model(examples) -> UtilisationModel:
    return train_forest(examples, ForestSettings(num_trees=20, max_depth=8))
