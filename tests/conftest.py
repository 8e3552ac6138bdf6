"""Fixtures shared by all tests."""

import uuid

import pytest
from fleetwatt.warehouse import Warehouse
from tests.inputs import SourceFolder
from tests.support import start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture
def source(spark, tmp_path):
    """Return an empty source directory."""
    return SourceFolder(spark, tmp_path / "source")


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
