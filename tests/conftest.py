from __future__ import annotations

import os
from pathlib import Path

import pytest

from offblock.session import build_session
from offblock.settings import BROADCAST_BYTES, ROWS_PER_TASK
from offblock.sources.lake import Lake
from tests.awkward_data import write_edge_case_data
from tests.support import SAMPLE_CSV_FILES, write_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny queries that finish before the optimizing JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": tmp_path_factory.mktemp("warehouse"),
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("offblock-tests", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), Lake.fresh(spark).prefix)


@pytest.fixture(scope="session")
def tight_spark(spark):
    """Return a session that forces large-data code paths on small inputs: broadcasts off and skewed groups split."""
    session = spark.newSession()
    limits = {
        BROADCAST_BYTES.key: 0,
        ROWS_PER_TASK.key: 25,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for key, limit in limits.items():
        session.conf.set(key, limit)
    return session


@pytest.fixture
def delivery(tmp_path) -> str:
    return write_files(tmp_path / "delivery", SAMPLE_CSV_FILES)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["a year of flights", "awkward rows"])
def any_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward rows" else str(data_root / "sf0.01")
