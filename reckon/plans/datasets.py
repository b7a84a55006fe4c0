"""Model input tables: two-tower retrieval samples, token sequences and sampled negatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.functions.arrays import one_hot_target, pad_left, padding_mask
from reckon.functions.hashing import seeded_hash
from reckon.operators.keys import dense_index
from reckon.operators.sequences import next_item_samples, trailing_frames
from reckon.plans.common import COUNTED_RATINGS_CTE, NUMBERED_CTE, load, load_counted
from reckon.session import new_run_dir
from reckon.sources.ingest import primary_genre_raw, publish, publish_splits


# ---------------------------------------------------------------- retrieval samples

def _vocabulary(df: DataFrame, col: str, name: str) -> DataFrame:
    """Distinct non-null values of ``col`` numbered from 1 in ascending order."""
    values = df.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return dense_index(values, ["value"], name=name, start=1).withColumn(name, F.col(name).cast("int"))


def encoded_ratings(counted: DataFrame, viewers: DataFrame,
                    movies: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Counted ratings with their profiles, ids and categories numbered from 1 (0: missing), and the vocabularies.

    Only ratings with both a viewer and a movie profile take part.
    """
    profile = viewers.select("user_id", "gender", "age", "occupation")
    genre = movies.select("movie_id", primary_genre_raw(F.col("genres")).alias("genre"))
    rows = counted.join(profile, "user_id").join(genre, "movie_id")
    vocabs = {
        "user": _vocabulary(rows, "user_id", "user_idx"),
        "movie": _vocabulary(rows, "movie_id", "movie_idx"),
        "gender": _vocabulary(rows, "gender", "gender_idx"),
        "genre": _vocabulary(rows, "genre", "genre_idx"),
    }
    encoded = (rows
               .join(vocabs["user"].withColumnRenamed("value", "user_id"), "user_id")
               .join(vocabs["movie"].withColumnRenamed("value", "movie_id"), "movie_id")
               .join(vocabs["gender"].withColumnRenamed("value", "gender"), "gender", "left")
               .join(vocabs["genre"].withColumnRenamed("value", "genre"), "genre", "left")
               .withColumn("gender_idx", F.coalesce("gender_idx", F.lit(0)))
               .withColumn("genre_idx", F.coalesce("genre_idx", F.lit(0))))
    return encoded, vocabs


def retrieval_samples(counted: DataFrame, viewers: DataFrame, movies: DataFrame,
                      maxlen: int = 50) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Next-movie samples with 1-based ids for two-tower retrieval, and the id vocabularies.

    ``hist`` holds the movie ids of up to ``maxlen`` preceding ratings, newest first;
    each user's last sample is 'test'.
    """
    encoded, vocabs = encoded_ratings(counted, viewers, movies)
    samples = next_item_samples(encoded, maxlen=maxlen, item="movie_idx", with_count=True)
    out = samples.select(
        "user_idx", "seq", "movie_idx", "gender_idx", "age", "occupation", "genre_idx",
        "hist", "hist_len", F.lit(1).alias("label"),
        F.when(F.col("seq") == F.col("n_events"), "test").otherwise("train").alias("split"))
    return out, vocabs


def retrieval_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Next-movie train and test tables with 1-based encoded ids and profiles; writes tables and vocabularies."""
    samples, vocabs = retrieval_samples(load_counted(spark, root), load(spark, root, "viewers"),
                                        load(spark, root, "movies"))
    run_dir = new_run_dir(spark, "retrieval_dataset")
    for name, vocab in vocabs.items():
        publish(vocab, run_dir, f"vocab_{name}")
    return publish_splits(samples, run_dir)


RETRIEVAL_DATASET_SQL = f"""
WITH {COUNTED_RATINGS_CTE},
j AS (
  SELECT c.user_id, c.movie_id, c.rated_at, v.gender, v.age, v.occupation,
         trim(split_part(m.genres, '|', 1)) AS genre
  FROM counted c JOIN viewers v USING (user_id) JOIN movies m USING (movie_id)),
gv AS (SELECT gender, CAST(row_number() OVER (ORDER BY gender) AS INTEGER) AS gender_idx
       FROM (SELECT DISTINCT gender FROM j WHERE gender IS NOT NULL) g),
nv AS (SELECT genre, CAST(row_number() OVER (ORDER BY genre) AS INTEGER) AS genre_idx
       FROM (SELECT DISTINCT genre FROM j WHERE genre IS NOT NULL) g),
e AS (
  SELECT CAST(dense_rank() OVER (ORDER BY j.user_id) AS INTEGER) AS user_idx,
         CAST(dense_rank() OVER (ORDER BY j.movie_id) AS INTEGER) AS movie_idx,
         j.*, coalesce(gv.gender_idx, 0) AS gender_idx, coalesce(nv.genre_idx, 0) AS genre_idx
  FROM j LEFT JOIN gv USING (gender) LEFT JOIN nv USING (genre)),
s AS (
  SELECT *, row_number() OVER w AS seq, count(*) OVER (PARTITION BY user_id) AS n_events,
         list(movie_idx) OVER (w ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS h
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY rated_at, movie_id))
SELECT user_idx, CAST(seq AS INTEGER) AS seq, movie_idx, gender_idx, age, occupation, genre_idx,
       list_resize(list_reverse(h), 50, 0) AS hist, CAST(least(seq - 1, 50) AS INTEGER) AS hist_len,
       1 AS label, CASE WHEN seq = n_events THEN 'test' ELSE 'train' END AS split
FROM s WHERE seq >= 2
"""


def distinct_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Encoded profile of each viewer and movie in the retrieval data, once each.

    A retrieval model exports one vector per row. Columns of the other side are null.
    """
    encoded, _ = encoded_ratings(load_counted(spark, root), load(spark, root, "viewers"), load(spark, root, "movies"))
    none = F.lit(None).cast("int")
    # Equal within a viewer or a movie, so the partial aggregate leaves one row per task and id.
    viewers = encoded.groupBy("user_idx").agg(*[F.first(c).alias(c) for c in ("gender_idx", "age", "occupation")])
    movies = encoded.groupBy("movie_idx").agg(F.first("genre_idx").alias("genre_idx"))
    return (viewers.select(F.lit("user").alias("side"), F.col("user_idx").alias("idx"), "gender_idx", "age",
                           "occupation", none.alias("genre_idx"))
            .unionByName(movies.select(F.lit("movie").alias("side"), F.col("movie_idx").alias("idx"),
                                       none.alias("gender_idx"), none.alias("age"), none.alias("occupation"),
                                       "genre_idx")))


DISTINCT_PROFILES_SQL = f"""
WITH {COUNTED_RATINGS_CTE},
j AS (SELECT c.user_id, c.movie_id, v.gender, v.age, v.occupation, trim(split_part(m.genres, '|', 1)) AS genre
      FROM counted c JOIN viewers v USING (user_id) JOIN movies m USING (movie_id)),
u AS (SELECT DISTINCT user_id, gender, age, occupation FROM j),
m AS (SELECT DISTINCT movie_id, genre FROM j)
SELECT 'user' AS side, CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS idx,
       CAST(CASE WHEN gender IS NULL THEN 0
                 ELSE (SELECT count(DISTINCT gender) FROM u x WHERE x.gender <= u.gender) END AS INTEGER) AS gender_idx,
       age, occupation, CAST(NULL AS INTEGER) AS genre_idx
FROM u
UNION ALL
SELECT 'movie', CAST(row_number() OVER (ORDER BY movie_id) AS INTEGER), NULL, NULL, NULL,
       CAST(CASE WHEN genre IS NULL THEN 0
                 ELSE (SELECT count(DISTINCT genre) FROM m x WHERE x.genre <= m.genre) END AS INTEGER)
FROM m
"""


# ---------------------------------------------------------------- token sequences

UNKNOWN_TOKEN = 1  # id of tokens outside the vocabulary; 0 is padding
FIRST_TOKEN_ID = 2


def review_tokens(reviews: DataFrame) -> DataFrame:
    """Lower-cased tokens split on runs of white space; rows with no token are dropped."""
    tokens = F.filter(F.split(F.lower(F.col("text")), r"\s+"), lambda t: t != "")
    return (reviews.filter(F.col("text").isNotNull())
            .withColumn("tokens", tokens)
            .filter(F.size("tokens") > 0))


def token_vocabulary(tokenized: DataFrame, vocab_size: int = 5000) -> DataFrame:
    """(token, id): the ``vocab_size − 2`` most frequent tokens, ties by code point, numbered from 2.

    A global top-n keeps at most n rows per task before the final sort, so the
    vocabulary is bounded by ``vocab_size`` whatever the corpus size.
    """
    counts = tokenized.select(F.explode("tokens").alias("token")).groupBy("token").count()
    top = counts.orderBy(F.col("count").desc(), F.col("token")).limit(vocab_size - FIRST_TOKEN_ID)
    return dense_index(top, [F.col("count").desc(), F.col("token")], name="id",
                       start=FIRST_TOKEN_ID).select("token", F.col("id").cast("int"))


def token_sequences(tokenized: DataFrame, vocab: DataFrame, maxlen: int = 128, classes: int = 2,
                    label: str = "sentiment", key: str = "review_id") -> DataFrame:
    """Fixed-length id sequences, left-padded with 0, a padding mask and one-hot targets.

    Rows longer than ``maxlen`` are dropped. Token ids come from one join of the
    exploded tokens with the broadcast vocabulary; each row is regrouped in
    position order (at most ``maxlen`` tokens per row).
    """
    kept = tokenized.filter(F.size("tokens") <= maxlen)
    exploded = kept.select(key, label, F.posexplode("tokens").alias("pos", "token"))
    ids = (exploded.join(F.broadcast(vocab), "token", "left")
           .withColumn("id", F.coalesce(F.col("id"), F.lit(UNKNOWN_TOKEN))))
    seq = (ids.groupBy(key, label)
           .agg(F.sort_array(F.collect_list(F.struct("pos", "id"))).alias("_p"))
           .withColumn("_ids", F.transform("_p", lambda s: s["id"])))
    padded = pad_left(F.col("_ids"), maxlen, 0, "int")
    return seq.select(key, padded.alias("ids"), padding_mask(padded).alias("mask"),
                      one_hot_target(F.col(label), classes).alias("target"))


def token_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Review texts as fixed-length id sequences with masks and one-hot labels; writes the vocabulary."""
    tokenized = review_tokens(load(spark, root, "reviews"))
    vocab = token_vocabulary(tokenized)
    publish(vocab, new_run_dir(spark, "token_dataset"), "vocabulary")
    return token_sequences(tokenized, vocab)


TOKEN_DATASET_SQL = """
WITH t AS (
  SELECT review_id, sentiment,
         list_filter(regexp_split_to_array(lower(text), '\\s+'), lambda x: x <> '') AS tokens
  FROM reviews WHERE text IS NOT NULL),
k AS (SELECT * FROM t WHERE len(tokens) > 0),
c AS (SELECT token, count(*) AS n FROM (SELECT unnest(tokens) AS token FROM k) u GROUP BY token),
v AS (SELECT token, CAST(row_number() OVER (ORDER BY n DESC, token) + 1 AS INTEGER) AS id FROM c
      QUALIFY row_number() OVER (ORDER BY n DESC, token) <= 4998),
e AS (SELECT review_id, sentiment, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS token
      FROM k WHERE len(tokens) <= 128),
ids AS (SELECT e.review_id, e.sentiment, list(coalesce(v.id, 1) ORDER BY e.pos) AS l
        FROM e LEFT JOIN v USING (token) GROUP BY e.review_id, e.sentiment),
p AS (SELECT review_id, sentiment,
             list_concat(list_resize([]::INTEGER[], 128 - len(l), 0), l) AS ids FROM ids)
SELECT review_id, ids, list_transform(ids, lambda x: x = 0) AS mask,
       [CAST(1 - sentiment AS DOUBLE), CAST(sentiment AS DOUBLE)] AS target
FROM p
"""


# ---------------------------------------------------------------- negatives

NEGATIVE_SEED = 7


def sample_negatives(counted: DataFrame, catalogue: DataFrame, draws: int = 3, seed: int = NEGATIVE_SEED,
                     first_seq: int = 2) -> DataFrame:
    """For each training sample, ``draws`` uniform draws with replacement from catalogue movies the user never rated.

    Training samples are the i-th counted ratings with ``first_seq`` ≤ i < the
    user's count. The catalogue is numbered 0…N−1; a draw r = H(seed:user:seq:draw)
    mod (N − seen) stands for the r-th unseen slot, so every draw is valid without
    retries and depends only on its key. That slot is r plus the number of seen slots
    with at most r unseen ones below them. A running count finds it: seen slots and
    draws of a user are sorted together, so no row carries a list of seen movies.
    """
    numbered = trailing_frames(counted.select("user_id", "movie_id", "rated_at"), 0, lambda df, w, frame: df,
                               with_count=True)
    samples = numbered.filter((F.col("seq") >= first_seq) & (F.col("seq") < F.col("n_events"))) \
                      .select("user_id", "seq")
    slots = dense_index(catalogue.select("movie_id", primary_genre_raw(F.col("genres")).alias("primary_genre")),
                        ["movie_id"], name="slot")
    n_slots = slots.count()
    seen = counted.select("user_id", "movie_id").join(slots.select("movie_id", "slot"), "movie_id")
    free = F.lit(n_slots) - F.coalesce(F.col("n_seen"), F.lit(0))
    draw = F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw")
    asked = (samples.join(seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_seen")), "user_id", "left")
             .filter(free > 0).select("user_id", "seq", draw, free.alias("free"))
             .select("user_id", "seq", "draw",
                     F.pmod(seeded_hash(seed, F.col("user_id"), F.col("seq"), F.col("draw")),
                            F.col("free")).alias("unseen_below")))
    by_slot = Window.partitionBy("user_id").orderBy("slot")
    taken = seen.select("user_id", F.lit(None).cast("int").alias("seq"), F.lit(None).cast("int").alias("draw"),
                        (F.col("slot") - F.row_number().over(by_slot) + 1).alias("unseen_below"))
    # seen slots sort before the draws of equal rank (null draws come first)
    so_far = Window.partitionBy("user_id").orderBy("unseen_below", "draw", "seq") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    drawn = (taken.unionByName(asked)
             .withColumn("slot", F.col("unseen_below") + F.count_if(F.col("draw").isNull()).over(so_far))
             .filter(F.col("draw").isNotNull()))
    return (drawn.join(slots, "slot")
            .select("user_id", "seq", F.col("draw").cast("int"), "movie_id", "primary_genre",
                    F.lit(0).alias("label")))


def negative_samples(spark: SparkSession, root: str) -> DataFrame:
    """Three random never-rated catalogue movies as negatives for each training sample."""
    return sample_negatives(load_counted(spark, root), load(spark, root, "movies"))


# The draws are random, so this states only which (user, seq, draw) keys exist;
# tests check validity and uniformity of the drawn movies separately.
NEGATIVE_SAMPLE_KEYS_SQL = f"""
WITH {NUMBERED_CTE},
seen AS (SELECT user_id, count(*) AS n_seen FROM counted JOIN movies USING (movie_id) GROUP BY user_id),
cat AS (SELECT count(*) AS n FROM movies)
SELECT s.user_id, CAST(s.seq AS INTEGER) AS seq, CAST(d.draw AS INTEGER) AS draw
FROM numbered s LEFT JOIN seen USING (user_id), cat, (SELECT unnest([1, 2, 3]) AS draw) d
WHERE s.seq >= 2 AND s.seq < s.n_events AND cat.n - coalesce(seen.n_seen, 0) > 0
"""
