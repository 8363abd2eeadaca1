from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import EdgeCaseTables
from tests.rows import append_input_tables, make_energy_stump, create_df
from trackloom.models.forest import Forest
from trackloom.schemas import TABLE_SCHEMAS
from trackloom.session import build_session
from trackloom.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "trackloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def stump(spark) -> Forest:
    return Forest(create_df(spark, "forest_nodes", make_energy_stump()))


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    tables = EdgeCaseTables(seed=1)
    return append_input_tables(
        tmp_path_factory.mktemp("odd"),
        **{name: getattr(tables, name)() for name in TABLE_SCHEMAS}
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return append_input_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(TABLE_SCHEMAS, []) | {"forest_nodes": make_energy_stump()}
    )
