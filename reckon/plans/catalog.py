"""Catalogue statistics: movie frequencies, per-genre charts, genre ids and a popularity baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.operators.ranking import top_k_per_group
from reckon.operators.ratings import history_and_targets
from reckon.plans.common import COUNTED_RATINGS_CTE, LATEST_SPLIT_CTE, load, load_counted
from reckon.sources.ingest import NO_GENRES, primary_genre_raw


def item_frequency(counted: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Counted ratings per catalogue movie, zeros included, and the movie's share of them all.

    Ratings of movies outside the catalogue are ignored. The total is one global
    sum, computed first and attached as a literal.
    """
    counts = counted.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    per_movie = (catalogue.select("movie_id").join(counts, "movie_id", "left")
                 .withColumn("n_ratings", F.coalesce(F.col("n_ratings"), F.lit(0)).cast("bigint")))
    total = per_movie.agg(F.sum("n_ratings")).first()[0] or 0
    share = F.col("n_ratings") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return per_movie.select("movie_id", "n_ratings", share.alias("share"))


def movie_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogue movie's counted ratings (zeros included) and share of all of them."""
    return item_frequency(load_counted(spark, root), load(spark, root, "movies"))


MOVIE_FREQUENCY_SQL = f"""
WITH {COUNTED_RATINGS_CTE},
n AS (SELECT m.movie_id, CAST(count(c.movie_id) AS BIGINT) AS n_ratings
      FROM movies m LEFT JOIN counted c USING (movie_id) GROUP BY m.movie_id)
SELECT movie_id, n_ratings, n_ratings / sum(n_ratings) OVER () AS share FROM n
"""


def top_per_primary_genre(counted: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    genre = primary_genre_raw(F.col("genres"))
    rated = (movies.filter(F.col("genres").isNotNull())
             .select("movie_id", genre.alias("genre"))
             .filter(F.col("genre") != NO_GENRES))
    raters = counted.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n_raters"))
    joined = rated.join(raters, "movie_id")
    top = top_k_per_group(joined, ["genre"], [F.col("n_raters").desc(), F.col("movie_id")], k)
    return top.select("genre", F.col("rank").cast("int"), "movie_id", "n_raters")


def top_movies_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-rated movies of each primary genre (case-sensitive genres)."""
    return top_per_primary_genre(load_counted(spark, root), load(spark, root, "movies"))


TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {COUNTED_RATINGS_CTE},
g AS (SELECT movie_id, trim(split_part(genres, '|', 1)) AS genre FROM movies WHERE genres IS NOT NULL),
n AS (SELECT g.genre, g.movie_id, CAST(count(DISTINCT c.user_id) AS BIGINT) AS n_raters
      FROM g JOIN counted c USING (movie_id) WHERE g.genre <> '(no genres listed)' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY n_raters DESC, movie_id) AS rank FROM n)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, n_raters FROM r WHERE rank <= 10
"""


def genre_token_ids(movies: DataFrame, vocab: DataFrame) -> DataFrame:
    """(movie_id, position, genre, genre_id): each kept genre token with its vocabulary id, 0 if unknown.

    Spark broadcasts the vocabulary if it is small.
    """
    tokens = F.filter(F.transform(F.split(F.col("genres"), r"\|"), lambda g: F.trim(g)), lambda g: g != "")
    exploded = (movies.filter(F.col("genres").isNotNull())
                .select("movie_id", F.posexplode(tokens).alias("pos", "genre")))
    lookup = vocab.select("genre", "genre_id")
    return (exploded.join(lookup, "genre", "left")
            .select("movie_id", (F.col("pos") + 1).cast("int").alias("position"), "genre",
                    F.coalesce(F.col("genre_id"), F.lit(0)).cast("bigint").alias("genre_id")))


def genre_vocabulary_encode(spark: SparkSession, root: str) -> DataFrame:
    """Map each movie's genre tokens to vocabulary ids, 0 for unknown tokens."""
    return genre_token_ids(load(spark, root, "movies"), load(spark, root, "genre_vocab"))


GENRE_VOCABULARY_ENCODE_SQL = """
WITH t AS (
  SELECT movie_id, list_filter(list_transform(string_split(genres, '|'), lambda g: trim(g)),
                               lambda g: g <> '') AS l
  FROM movies WHERE genres IS NOT NULL),
e AS (SELECT movie_id, generate_subscripts(l, 1) AS position, unnest(l) AS genre FROM t)
SELECT e.movie_id, CAST(e.position AS INTEGER) AS position, e.genre,
       CAST(coalesce(v.genre_id, 0) AS BIGINT) AS genre_id
FROM e LEFT JOIN genre_vocab v ON v.genre = e.genre
"""


def popularity_recall(counted: DataFrame, n: int = 50) -> DataFrame:
    """Recall of the n most-rated history movies against each user's latest-time targets."""
    history, targets = history_and_targets(counted)
    counts = history.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    # A global top-n: Spark keeps n rows per task, then n overall; a bounded broadcast.
    popular = counts.orderBy(F.col("_n").desc(), F.col("movie_id")).limit(n).select(
        "movie_id", F.lit(1).alias("_hit"))
    scored = targets.join(F.broadcast(popular), "movie_id", "left")
    return (scored.groupBy("user_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n_targets"),
                 F.count("_hit").cast("int").alias("hits"))
            .withColumn("recall", F.col("hits") / F.col("n_targets")))


def popularity_recall_at_50(spark: SparkSession, root: str) -> DataFrame:
    """Recall at fifty of a most-rated-movies baseline against each viewer's latest ratings."""
    return popularity_recall(load_counted(spark, root)).select("user_id", "n_targets", "hits", "recall")


POPULARITY_RECALL_SQL = f"""
WITH {LATEST_SPLIT_CTE},
pop AS (SELECT movie_id FROM marked WHERE NOT is_target GROUP BY movie_id
        ORDER BY count(*) DESC, movie_id LIMIT 50)
SELECT user_id, CAST(count(*) AS INTEGER) AS n_targets,
       CAST(count(p.movie_id) AS INTEGER) AS hits,
       count(p.movie_id) / count(*) AS recall
FROM marked t LEFT JOIN pop p USING (movie_id)
WHERE t.is_target GROUP BY user_id
"""
