"""Shared fixtures: one Spark session for the run and DuckDB views over the test tables."""

from __future__ import annotations

import os

import pytest

from kiln.session import get_session

TABLES = [
    "flow_log", "join_files", "order_lines", "text_files", "cell_changes", "doc_changes", "topic_records",
    "consumer_commits", "app_usage", "fund_transfers", "bundle_nodes", "person_lines",
]


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "kiln-tests", master="local[4]", conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
