"""Shared Spark session for the library tests."""

from __future__ import annotations

import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def spark():
    from ridelens.session import build_session

    session = build_session("local[8]", "ridelens-tests", shuffle_partitions=8, driver_memory="8g")
    yield session
    session.stop()
