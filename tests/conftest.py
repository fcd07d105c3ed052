"""Shared fixture: one local Spark session."""

from __future__ import annotations

import pytest

from cashlake.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(app="cashlake-tests", cores="4", shuffle_partitions=8)
