"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    build_local_session,
    settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(data_dir) / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[tuple]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward, files=3)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_on_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield
