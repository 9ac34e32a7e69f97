from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from jobscope import build_session
from tests.awkward import write_edge_case_tables
from tests.support import MULTI_PARTITION_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so run the tests in an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    with settings(spark, MULTI_PARTITION_SETTINGS):
        yield


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=1)
    return str(folder)
