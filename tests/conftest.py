from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import create_slicing_session, write_tables
from wattloom.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
    java_options = f"-XX:TieredStopAtLevel=1 -Dderby.system.home={tmp_path_factory.mktemp('derby')}"
    os.environ["JAVA_TOOL_OPTIONS"] = f"{java_options} -XX:ReservedCodeCacheSize=512m"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.default.parallelism": "3",
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def slicing(spark: SparkSession) -> SparkSession:
    return create_slicing_session(spark)


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def tables(tmp_path: Path) -> Callable[..., str]:
    """Provide a factory that writes rows as input tables to a new directory and returns it."""
    counter = count()
    return lambda **rows: write_tables(tmp_path / f"input-{next(counter)}", **rows)
