"""Shared test fixtures."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallydock.session import build_session, configured
from tallydock.sources.tables import create_scratch_namespace
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_TABLE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=3)
    return str(folder)


@pytest.fixture
def namespace(spark: SparkSession) -> str:
    return create_scratch_namespace(spark, "test")


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with the query plans for small tables, then with those for large, skewed tables."""
    with configured(spark, LARGE_TABLE_CONF if request.param == "large" else {}):
        yield
