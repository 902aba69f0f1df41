"""Shared fixtures: one local Spark session and the sample data folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from stagegate.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="stagegate-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.sql.execution.arrow.pyspark.enabled": "true"})
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="stagegate-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    folder = data_root / "odd"
    if not folder.exists():
        pytest.skip("no odd-rows sample next to the scale-factor folders")
    return str(folder)


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="stagegate-test-")
