"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB view set."""

from __future__ import annotations

import os
import tempfile

import pytest

from reckon.session import build_session

TABLES = ["viewers", "movies", "ratings", "click_log", "exam_scores", "reviews", "task_samples", "genre_vocab",
          "panel_viewers", "panel_movies", "panel_ratings", "viewer_vectors", "movie_vectors", "click_scores"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reckon-test-")
    session = build_session("local[4]", "reckon-tests", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "8g",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return scale_dir("odd")
