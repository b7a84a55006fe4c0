"""The counted rating table and the latest-time split.

A rating row is valid when its rating is a whole star 1–5 and its time is known.
For each (user, movie) only one valid row counts: the one with the greatest time,
ties to the higher rating. The log holds re-ratings, exact repeats and late rows,
so "counted" never depends on file position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Time and rating packed into one bigint, time in the high bits and the star in
# the low three, so "latest, then highest" is a plain max that aggregates map-side.
_STAR_BITS = 3


def is_valid_rating(rating: str = "rating", rated_at: str = "rated_at"):
    return F.col(rating).between(1, 5) & F.col(rated_at).isNotNull()


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a rating of 1–5 and a known time."""
    return ratings.filter(is_valid_rating())


def _pack() -> "F.Column":
    return F.shiftleft(F.col("rated_at"), _STAR_BITS).bitwiseOR(F.col("rating").cast("bigint"))


def _unpack(packed: str):
    return (F.col(packed).bitwiseAND((1 << _STAR_BITS) - 1).cast("int").alias("rating"),
            F.shiftright(F.col(packed), _STAR_BITS).alias("rated_at"))


def counted_ratings(ratings: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per (user_id, movie_id): the latest valid rating, ties to the higher star.

    Columns: user_id, movie_id, rating, rated_at (epoch seconds) and, with
    ``with_versions``, versions = the number of distinct valid rows of the pair.
    The max is a partial (map-side) aggregate, so a hot user or movie is combined
    before the shuffle.
    """
    packed = valid_ratings(ratings).select("user_id", "movie_id", _pack().alias("_packed"))
    aggs = [F.max("_packed").alias("_latest")]
    if with_versions:
        aggs.append(F.count_distinct("_packed").cast("int").alias("versions"))
    out = packed.groupBy("user_id", "movie_id").agg(*aggs)
    cols = [F.col("user_id"), F.col("movie_id"), *_unpack("_latest")]
    if with_versions:
        cols.append(F.col("versions"))
    return out.select(*cols)


def user_latest_times(counted: DataFrame) -> DataFrame:
    """(user_id, latest_at): each user's greatest counted time."""
    return counted.groupBy("user_id").agg(F.max("rated_at").alias("latest_at"))


def mark_latest(counted: DataFrame) -> DataFrame:
    """Add ``is_target``: the row lies at its user's greatest time (all ties are targets).

    Written as an aggregate joined back rather than a window over the user, so a
    user holding a large share of the log is reduced map-side and the join is
    split by adaptive skew handling instead of landing in one task.
    """
    latest = user_latest_times(counted)
    return (counted.join(latest, "user_id")
            .withColumn("is_target", F.col("rated_at") == F.col("latest_at"))
            .drop("latest_at"))


def history_and_targets(counted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split counted ratings into (history, targets) at each user's latest time."""
    marked = mark_latest(counted)
    return (marked.filter(~F.col("is_target")).drop("is_target"),
            marked.filter(F.col("is_target")).drop("is_target"))
