import os
from pathlib import Path

import pytest

from tests import awkward_data
from tillhouse import Store, build_session
from tillhouse.plans.bronze import Landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone far from UTC with daylight saving, so every test also checks for time zone independence.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # On tiny tables, large memory pages and the optimizing JIT compiler cost more time than they save.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Return the input directories for the smallest provided dataset, an edge-case dataset and an empty dataset."""
    return {
        "given": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"),
        "awkward": awkward_data.write(tmp_path_factory.mktemp("awkward")),
        "empty": awkward_data.write(tmp_path_factory.mktemp("empty"), with_rows=False),
    }


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def landing(tmp_path) -> Landing:
    return Landing(str(tmp_path))
