"""Ingest jobs: validate raw tables, quarantine bad rows, publish clean tables.

Each job checks the declared schema, writes what it rejects with a reason, and
publishes its clean table into a fresh run folder (nothing earlier is
overwritten). The published DataFrame is read back from storage, so downstream
work starts from the written table rather than recomputing the lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.operators.ratings import counted_ratings
from reckon.session import new_run_dir
from reckon.sources.tables import DENSE_COLS, SCHEMAS, SPARSE_COLS, check_schema

AGE_BANDS = [1, 18, 25, 35, 45, 50, 56]  # lower bounds of the age bands
NO_GENRES = "(no genres listed)"  # catalogue marker for a movie without genres
MISSING_CATEGORY = "-1"  # fill value for a missing categorical feature


def publish(df: DataFrame, run_dir: str, table: str) -> DataFrame:
    """Write ``df`` as Parquet under ``run_dir/table`` and return the stored table."""
    path = os.path.join(run_dir, table)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_splits(df: DataFrame, run_dir: str) -> DataFrame:
    """Write the rows of each ``split`` as a Parquet table of its own and return all rows.

    One pass writes both: the train table is ``run_dir/samples/split=train``, the test table
    ``run_dir/samples/split=test``. The returned rows come from the stored tables.
    """
    path = os.path.join(run_dir, "samples")
    df.write.partitionBy("split").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


# ---------------------------------------------------------------- ratings

def rating_rejections(ratings: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """All rating rows with ``reason``: null when the row is good, else the first rule it breaks."""
    known_users = viewers.select("user_id").distinct().withColumn("_user_known", F.lit(True))
    known_movies = movies.select("movie_id").distinct().withColumn("_movie_known", F.lit(True))
    tagged = (ratings.join(known_users, "user_id", "left")
              .join(known_movies, "movie_id", "left"))
    reason = (F.when(F.col("rating").isNull(), "rating_null")
              .when(~F.col("rating").between(1, 5), "rating_out_of_range")
              .when(F.col("rated_at").isNull(), "rated_at_null")
              .when(F.col("_user_known").isNull(), "unknown_user")
              .when(F.col("_movie_known").isNull(), "unknown_movie"))
    return tagged.select("user_id", "movie_id", "rating", "rated_at", reason.alias("reason"))


def current_ratings(good: DataFrame) -> DataFrame:
    """One row per (user, movie): the latest good row, ties to the higher star, with its version count."""
    counted = counted_ratings(good, with_versions=True)
    return counted.select("user_id", "movie_id", "rating",
                          F.timestamp_seconds("rated_at").alias("rated_at"), "versions")


def ingest_ratings(spark: SparkSession, ratings: DataFrame, viewers: DataFrame, movies: DataFrame,
                   run_dir: str | None = None) -> DataFrame:
    """Validate the rating log and publish the current rating of each (user, movie).

    Rejected rows go to the ``quarantine`` table with their reason. The result does
    not depend on row order: late rows compete on time only.
    """
    ratings = check_schema(ratings, SCHEMAS["ratings"])
    viewers = check_schema(viewers, SCHEMAS["viewers"])
    movies = check_schema(movies, SCHEMAS["movies"])
    tagged = rating_rejections(ratings, viewers, movies)
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    current = current_ratings(good)
    if run_dir is None:
        return current
    publish(tagged.filter(F.col("reason").isNotNull()), run_dir, "quarantine")
    return publish(current, run_dir, "current_ratings")


# ---------------------------------------------------------------- viewers

def clean_viewers(viewers: DataFrame) -> DataFrame:
    """Typed, normalised viewer attributes."""
    gender = F.upper(F.trim(F.col("gender")))
    return viewers.select(
        "user_id",
        F.when(gender.isin("M", "F"), gender).alias("gender"),
        F.when(F.col("age").isin(*AGE_BANDS), F.col("age")).alias("age"),
        F.when(F.col("occupation").between(0, 20), F.col("occupation")).alias("occupation"),
        F.substring_index(F.trim(F.col("zip_code")), "-", 1).alias("zip5"),
        "signup_at",
    )


def ingest_viewers(spark: SparkSession, viewers: DataFrame, run_dir: str | None = None) -> DataFrame:
    cleaned = clean_viewers(check_schema(viewers, SCHEMAS["viewers"]))
    return cleaned if run_dir is None else publish(cleaned, run_dir, "viewers")


# ---------------------------------------------------------------- movies

def genre_entries(genres) -> "F.Column":
    """Genres split on '|', entries trimmed, empty entries and the no-genre marker dropped."""
    parts = F.transform(F.split(F.coalesce(genres, F.lit("")), r"\|"), lambda g: F.trim(g))
    return F.filter(parts, lambda g: (g != "") & (g != NO_GENRES))


def primary_genre_raw(genres) -> "F.Column":
    """The first '|' entry of the raw genres text, trimmed (null when genres is null)."""
    return F.trim(F.substring_index(genres, "|", 1))


def clean_movies(movies: DataFrame) -> DataFrame:
    title = F.btrim(F.col("title"), F.lit(" \t\n\v\f\r"))
    year = F.regexp_extract(title, r"\((\d{4})\)$", 1)
    genre_list = genre_entries(F.col("genres"))
    return movies.select(
        "movie_id",
        title.alias("title"),
        F.when(year != "", year.cast("int")).alias("year"),
        genre_list.alias("genre_list"),
        F.get(genre_list, 0).alias("primary_genre"),
    )


def ingest_movies(spark: SparkSession, movies: DataFrame, run_dir: str | None = None) -> DataFrame:
    cleaned = clean_movies(check_schema(movies, SCHEMAS["movies"]))
    return cleaned if run_dir is None else publish(cleaned, run_dir, "movies")


# ---------------------------------------------------------------- click log

def fill_click_features(df: DataFrame, dense: list[str] = DENSE_COLS,
                        sparse: list[str] = SPARSE_COLS) -> DataFrame:
    """Numeric nulls become 0 and categorical nulls the marker '-1'; other values unchanged."""
    return df.fillna(0, subset=dense).fillna(MISSING_CATEGORY, subset=sparse)


def ingest_click_log(spark: SparkSession, click_log: DataFrame, run_dir: str | None = None) -> DataFrame:
    """Check the declared schema, quarantine rows with a label other than 0/1, fill the rest."""
    checked = check_schema(click_log, SCHEMAS["click_log"])
    good_label = F.coalesce(F.col("label").isin(0, 1), F.lit(False))
    filled = fill_click_features(checked.filter(good_label))
    if run_dir is None:
        return filled
    publish(checked.filter(~good_label).withColumn("reason", F.lit("bad_label")), run_dir, "quarantine")
    return publish(filled, run_dir, "click_log")


def run_dir_for(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)
