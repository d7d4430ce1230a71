"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from macroloom.session import build_session
from macroloom.storage import Folder, Versions

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Results must not depend on the time zone, so tests use one with daylight saving.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample dataset path. Set the TEST_DATA_SET environment variable to use another dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_DATA_SET", "sf0.01")
    )


@pytest.fixture
def output(spark, tmp_path) -> Versions:
    """Return a versioned output with no commits."""
    return Versions(Folder(spark, str(tmp_path / "output")))
