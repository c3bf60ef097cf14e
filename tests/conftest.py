"""Fixtures shared by all tests."""

import pytest

from tests.awkward import write_edge_case_inputs
from tests.support import get_local_session, get_sample_dir, write_inputs


@pytest.fixture(scope="session")
def spark():
    return get_local_session()


@pytest.fixture(scope="session")
def sample_inputs():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_inputs(tmp_path_factory):
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_inputs(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))
