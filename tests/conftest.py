"""Shared fixtures for the Spark session, the supplied dataset and generated snapshots."""

import os
import uuid
from pathlib import Path

import pytest

from shelflake.session import build_session
from shelflake.sources.catalog import create_namespace
from tests import odd_data
from tests.builders import write_snapshot

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    # Without its native library, Hadoop spawns a process for each file written; vfork makes this much cheaper.
    java_options = f"-Dderby.stream.error.file={base_dir}/derby.log -Djdk.lang.Process.launchMechanism=VFORK"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": f"{java_options} -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given() -> Path:
    """Return the path to the supplied sf0.01 snapshot."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Path:
    """Build a small edge-case snapshot with nulls, duplicates, ties and unusual names."""
    return write_snapshot(tmp_path_factory.mktemp("odd"), **odd_data.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    """Build a snapshot whose tables are empty, except for the standard header aliases."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["given", "odd"])
def snapshot(request) -> Path:
    return request.getfixturevalue(request.param)


@pytest.fixture
def namespace(spark, tmp_path) -> str:
    """Create a unique namespace. Its location contains a space to exercise path encoding."""
    name = f"test_{uuid.uuid4().hex}"
    create_namespace(spark, name, str(tmp_path / "the lake"))
    return name


@pytest.fixture
def table(namespace) -> str:
    return f"{namespace}.sales"
