"""Shared inputs of the named jobs and the SQL fragment they reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reckon.operators.ratings import counted_ratings
from reckon.sources.tables import read_table

# Counted ratings in SQL: valid rows, then the latest per (user, movie), ties to
# the higher star. Written with a window so that it states the rule independently
# of the packed-max aggregate the jobs use.
COUNTED_RATINGS_CTE = """counted AS (
  SELECT user_id, movie_id, rating, rated_at FROM (
    SELECT user_id, movie_id, rating, rated_at,
           row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn
    FROM ratings
    WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL) AS v
  WHERE rn = 1)"""

# Each user's counted ratings split at their latest time.
LATEST_SPLIT_CTE = COUNTED_RATINGS_CTE + """,
latest AS (SELECT user_id, max(rated_at) AS latest_at FROM counted GROUP BY user_id),
marked AS (
  SELECT c.*, c.rated_at = l.latest_at AS is_target
  FROM counted c JOIN latest l USING (user_id))"""

# Counted ratings numbered in each user's (time, movie) order.
NUMBERED_CTE = COUNTED_RATINGS_CTE + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id) AS seq,
         count(*) OVER (PARTITION BY user_id) AS n_events
  FROM counted)"""


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def load_counted(spark: SparkSession, root: str, table: str = "ratings") -> DataFrame:
    """Counted ratings of a rating log under ``root``."""
    return counted_ratings(load(spark, root, table))


def sql_hash(text_sql: str) -> str:
    """H(text) in DuckDB's dialect."""
    return f"CAST('0x' || substr(md5({text_sql}), 1, 15) AS BIGINT)"
