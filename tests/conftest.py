"""Shared fixtures for the Spark session and test data directories."""

import pytest

from aislewise.execution import BROADCAST_LIMIT_CONF
from aislewise.operators import (
    catalogue,
    cooccurrence,
    leading_items,
    neighbors,
    similarity,
)
from aislewise.streaming import merged_table
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import get_data_dir, create_test_session, settings


@pytest.fixture(scope="session")
def spark():
    return create_test_session()


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tight_limits(spark, monkeypatch):
    """Lower every size threshold so that small tables exercise the code paths for very large ones."""
    monkeypatch.setattr(catalogue, "MAX_MASK_BITS", 2)
    monkeypatch.setattr(cooccurrence, "STRIPE_ITEMS", 2)
    monkeypatch.setattr(leading_items, "MAX_LEADING_ITEMS", 2)
    monkeypatch.setattr(similarity, "TILE_ITEMS", 4)
    monkeypatch.setattr(neighbors, "COMMON_TERM_HOLDERS", 2)
    monkeypatch.setattr(neighbors, "MAX_COMMON_TERMS", 3)
    monkeypatch.setattr(merged_table, "ALWAYS_REWRITE_BYTES", 0)
    with settings(
        spark, {BROADCAST_LIMIT_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
