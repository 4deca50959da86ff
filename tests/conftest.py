import os
from pathlib import Path

import pytest

from cindergrid.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.codegen.fallback": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, awkward) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture
def with_settings(spark):
    """Override Spark settings for one test. Use only for settings the session otherwise leaves at their defaults."""
    overridden_keys = []

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)
