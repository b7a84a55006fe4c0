"""Training tables built from each viewer's rating history.

Latest-time splits, liked-history lists, next-movie samples with trailing
histories, leave-last-out splits, reproducible holdouts and attention-model
samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.hashing import hash_fraction_below, padded_hash_bucket, seeded_hash
from reckon.operators.keys import dense_index
from reckon.operators.ratings import history_and_targets, mark_latest
from reckon.operators.sequences import next_item_samples, padded_recent_items, trailing_frames, user_lists
from reckon.plans.common import LATEST_SPLIT_CTE, NUMBERED_CTE, COUNTED_RATINGS_CTE, load, load_counted, sql_hash
from reckon.sources.ingest import primary_genre_raw

LIKED_MIN = 3  # a rating of at least 3 counts as liked in a history
POSITIVE_ABOVE = 3  # a target is positive when its rating is above 3 (a 3 is negative)
SPLIT_SEED = 7


# ---------------------------------------------------------------- latest split

def split_latest(counted: DataFrame) -> DataFrame:
    """Role 'target' for ratings at the user's latest time (all ties), 'history' for the rest."""
    marked = mark_latest(counted)
    return marked.select("user_id", "movie_id", "rating", "rated_at",
                         F.when(F.col("is_target"), "target").otherwise("history").alias("role"))


def split_latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Mark each viewer's ratings at their latest time as targets and the rest as history."""
    return split_latest(load_counted(spark, root))


SPLIT_LATEST_SQL = f"""
WITH {LATEST_SPLIT_CTE}
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN is_target THEN 'target' ELSE 'history' END AS role
FROM marked
"""


# ---------------------------------------------------------------- liked history

def liked_history(counted: DataFrame, viewers_or_keys: DataFrame, n: int = 10,
                  name: str = "liked", len_name: str = "n_liked") -> DataFrame:
    """The n newest liked history movies of each user in ``viewers_or_keys``, zero-padded."""
    history, _ = history_and_targets(counted)
    liked = history.filter(F.col("rating") >= LIKED_MIN)
    return padded_recent_items(liked, viewers_or_keys, n, name=name, len_name=len_name)


def recent_liked_movies(spark: SparkSession, root: str) -> DataFrame:
    """For every viewer, the ten most recent liked movies of their history, zero-padded."""
    viewers = load(spark, root, "viewers")
    return liked_history(load_counted(spark, root), viewers).select("user_id", "liked", "n_liked")


RECENT_LIKED_SQL = f"""
WITH {LATEST_SPLIT_CTE},
liked AS (
  SELECT user_id, movie_id, rated_at,
         row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC) AS r
  FROM marked WHERE NOT is_target AND rating >= 3),
lists AS (
  SELECT user_id, list(movie_id ORDER BY r) AS l FROM liked WHERE r <= 10 GROUP BY user_id)
SELECT v.user_id, list_resize(coalesce(l.l, []::BIGINT[]), 10, 0) AS liked,
       CAST(coalesce(len(l.l), 0) AS INTEGER) AS n_liked
FROM viewers v LEFT JOIN lists l USING (user_id)
"""


# ---------------------------------------------------------------- behaviour samples

def behavior_samples(counted: DataFrame, viewers: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Latest-time targets labelled by rating, with liked history and profile attributes."""
    history, targets = history_and_targets(counted)
    liked = history.filter(F.col("rating") >= LIKED_MIN)
    users = targets.select("user_id").distinct()
    hist = padded_recent_items(liked, users, n, name="hist", len_name="hist_len")
    profile = viewers.select("user_id", "gender", "age")
    genre = movies.select("movie_id", primary_genre_raw(F.col("genres")).alias("primary_genre"))
    split = F.when(hash_fraction_below(F.concat_ws(":", F.lit(str(SPLIT_SEED)), "user_id", "movie_id"), 10, 3),
                   "test").otherwise("train")
    return (targets.join(hist, "user_id")
            .join(profile, "user_id", "left")
            .join(genre, "movie_id", "left")
            .select("user_id", "movie_id",
                    (F.col("rating") > POSITIVE_ABOVE).cast("int").alias("label"),
                    "hist", "hist_len", "gender", "age", "primary_genre", split.alias("split")))


def behavior_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Labelled latest-rating samples with liked history and profile, for attention models."""
    return behavior_samples(load_counted(spark, root), load(spark, root, "viewers"), load(spark, root, "movies"))


BEHAVIOR_DATASET_SQL = f"""
WITH {LATEST_SPLIT_CTE},
liked AS (
  SELECT user_id, movie_id,
         row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC) AS r
  FROM marked WHERE NOT is_target AND rating >= 3),
lists AS (SELECT user_id, list(movie_id ORDER BY r) AS l FROM liked WHERE r <= 10 GROUP BY user_id)
SELECT t.user_id, t.movie_id, CAST(t.rating > 3 AS INTEGER) AS label,
       list_resize(coalesce(l.l, []::BIGINT[]), 10, 0) AS hist,
       CAST(coalesce(len(l.l), 0) AS INTEGER) AS hist_len,
       v.gender, v.age, trim(split_part(m.genres, '|', 1)) AS primary_genre,
       CASE WHEN {sql_hash("'7:' || t.user_id || ':' || t.movie_id")} % 10 < 3 THEN 'test' ELSE 'train' END AS split
FROM marked t
LEFT JOIN lists l USING (user_id)
LEFT JOIN viewers v USING (user_id)
LEFT JOIN movies m USING (movie_id)
WHERE t.is_target
"""


# ---------------------------------------------------------------- next-movie samples

def history_samples_of(counted: DataFrame, maxlen: int = 50) -> DataFrame:
    samples = next_item_samples(counted, maxlen=maxlen)
    return samples.select("user_id", "seq", "movie_id", "rating", "hist", "hist_len")


def history_samples(spark: SparkSession, root: str) -> DataFrame:
    """Each viewer's rating sequence as next-movie samples with the preceding fifty movies."""
    return history_samples_of(load_counted(spark, root))


HISTORY_SAMPLES_SQL = f"""
WITH {COUNTED_RATINGS_CTE},
s AS (
  SELECT user_id, movie_id, rating,
         row_number() OVER w AS seq,
         list(movie_id) OVER (w ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS h
  FROM counted
  WINDOW w AS (PARTITION BY user_id ORDER BY rated_at, movie_id))
SELECT user_id, CAST(seq AS INTEGER) AS seq, movie_id, rating,
       list_resize(list_reverse(h), 50, 0) AS hist, CAST(least(seq - 1, 50) AS INTEGER) AS hist_len
FROM s WHERE seq >= 2
"""


HISTORY_BUCKETS = 1_000_000


def hashed_histories(spark: SparkSession, root: str) -> DataFrame:
    """Next-movie samples with movies hashed into buckets: new movies need no vocabulary, and 0 stays padding."""
    counted = load_counted(spark, root)
    hashed = counted.withColumn("movie_bucket", padded_hash_bucket(F.col("movie_id"), HISTORY_BUCKETS))
    return next_item_samples(hashed, item="movie_bucket").select(
        "user_id", "seq", "movie_bucket", F.col("hist").alias("hist_buckets"), "hist_len")


HASHED_HISTORIES_SQL = f"""
WITH {COUNTED_RATINGS_CTE},
b AS (SELECT *, CAST(CASE WHEN movie_id = 0 THEN 0 ELSE {sql_hash("CAST(movie_id AS VARCHAR)")} % 999999 + 1 END
                     AS INTEGER) AS movie_bucket FROM counted),
s AS (SELECT *, row_number() OVER w AS seq, list(movie_bucket) OVER (w ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS h
      FROM b WINDOW w AS (PARTITION BY user_id ORDER BY rated_at, movie_id))
SELECT user_id, CAST(seq AS INTEGER) AS seq, movie_bucket, list_resize(list_reverse(h), 50, 0) AS hist_buckets,
       CAST(least(seq - 1, 50) AS INTEGER) AS hist_len
FROM s WHERE seq >= 2
"""


def leave_last_out(counted: DataFrame) -> DataFrame:
    """Samples (seq ≥ 2) labelled 'test' for each user's last one and 'train' otherwise."""
    numbered = trailing_frames(counted, 0, lambda df, w, frame: df, with_count=True)
    return (numbered.filter(F.col("seq") >= 2)
            .select("user_id", "seq", "movie_id",
                    F.when(F.col("seq") == F.col("n_events"), "test").otherwise("train").alias("split")))


def leave_last_out_split(spark: SparkSession, root: str) -> DataFrame:
    """Hold out each viewer's last next-movie sample for testing."""
    return leave_last_out(load_counted(spark, root))


LEAVE_LAST_OUT_SQL = f"""
WITH {NUMBERED_CTE}
SELECT user_id, CAST(seq AS INTEGER) AS seq, movie_id,
       CASE WHEN seq = n_events THEN 'test' ELSE 'train' END AS split
FROM numbered WHERE seq >= 2
"""


# ---------------------------------------------------------------- lists and holdouts

def user_movie_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every viewer's counted movies in time order (orphan ids kept)."""
    return user_lists(load_counted(spark, root)).select("user_id", "movie_ids", "n")


USER_MOVIE_LISTS_SQL = f"""
WITH {COUNTED_RATINGS_CTE}
SELECT user_id, list(movie_id ORDER BY rated_at, movie_id) AS movie_ids, CAST(count(*) AS INTEGER) AS n
FROM counted GROUP BY user_id
"""


def hash_split(counted: DataFrame, seed: int = SPLIT_SEED, modulus: int = 1000, test_below: int = 300) -> DataFrame:
    """'test' when H(seed:user:movie) mod ``modulus`` < ``test_below``: the same on any cluster."""
    key = F.concat_ws(":", F.lit(str(seed)), "user_id", "movie_id")
    return counted.withColumn("split", F.when(hash_fraction_below(key, modulus, test_below), "test")
                              .otherwise("train"))


def train_test_split_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 70/30 train and test split of the counted ratings by (viewer, movie)."""
    return hash_split(load_counted(spark, root)).select("user_id", "movie_id", "rating", "rated_at", "split")


TRAIN_TEST_SPLIT_SQL = f"""
WITH {COUNTED_RATINGS_CTE}
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN {sql_hash("'7:' || user_id || ':' || movie_id")} % 1000 < 300 THEN 'test' ELSE 'train' END AS split
FROM counted
"""


def exact_split(counted: DataFrame, tenths: int = 3, seed: int = SPLIT_SEED) -> DataFrame:
    """Exactly ``tenths`` tenths of the rows, rounded up, are 'test': the first in the order of a seeded hash."""
    keyed = counted.withColumn("_h", seeded_hash(seed, F.col("user_id"), F.col("movie_id")))
    placed = dense_index(keyed, ["_h", "user_id", "movie_id"], name="_place")
    n_test = -(-placed.count() * tenths // 10)
    return placed.withColumn("split", F.when(F.col("_place") < n_test, "test").otherwise("train")).drop("_h", "_place")


def exact_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible random test set of exactly thirty percent of the counted ratings."""
    return exact_split(load_counted(spark, root)).select("user_id", "movie_id", "rating", "rated_at", "split")


EXACT_HOLDOUT_SQL = f"""
WITH {COUNTED_RATINGS_CTE},
o AS (SELECT *, count(*) OVER () AS n, row_number() OVER (
        ORDER BY {sql_hash("'7:' || user_id || ':' || movie_id")}, user_id, movie_id) AS place FROM counted)
SELECT user_id, movie_id, rating, rated_at, CASE WHEN place <= ceil(3 * n / 10) THEN 'test' ELSE 'train' END AS split
FROM o
"""
