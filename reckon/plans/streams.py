"""Streaming job: the latest-ratings table kept from the rating stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reckon.plans.common import COUNTED_RATINGS_CTE
from reckon.session import new_run_dir
from reckon.sources.tables import table_path
from reckon.streaming.latest import read_latest_ratings, start_latest_ratings


def ratings_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Run the latest-ratings stream over the rating log under ``root`` to completion; return the table."""
    run_dir = new_run_dir(spark, "ratings_stream_latest")
    table_dir = os.path.join(run_dir, "latest_ratings")
    query = start_latest_ratings(spark, table_path(root, "ratings"), table_dir, os.path.join(run_dir, "_checkpoint"))
    query.awaitTermination()
    return read_latest_ratings(spark, table_dir)


RATINGS_STREAM_LATEST_SQL = f"WITH {COUNTED_RATINGS_CTE} SELECT user_id, movie_id, rating, rated_at FROM counted"
