from __future__ import annotations

import os
from pathlib import Path

import pytest

from riskweave.runtime import build_session
from tests.awkward_tables import write_edge_case_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Keep AQE from coalescing small shuffles, so tests exercise merging results from multiple tasks.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    target_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_copy(Path(small_dir), target_dir)
    return str(target_dir)
