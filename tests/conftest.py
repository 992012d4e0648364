"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from specsift import DISPLAY, Cleaner, starter_display_rules
from specsift.operators import skew
from specsift.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A non-UTC zone with a DST transition during the feed: results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )


@pytest.fixture(scope="session")
def samples():
    """Root directory of the sample tables at all three scale factors."""
    return Path(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    )


@pytest.fixture(scope="session")
def sample_dir(samples):
    """Directory of realistic sample tables."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples):
    """Directory of realistic sample tables with enough held-out examples to evaluate a model."""
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd_tables():
    """Small synthetic tables of dirty data and edge cases."""
    return made_up.make_dirty_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables):
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Data directory with rules but no messages."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def cleaner():
    return Cleaner(DISPLAY, starter_display_rules())


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the hot key threshold so that small inputs exercise skew handling."""
    monkeypatch.setattr(skew, "SLICE_ROWS", 12)
