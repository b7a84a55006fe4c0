"""Embedding-feature jobs over the counted ratings.

Each counted rating gets field vectors (user, movie, occupation) from stand-in
embedding tables and emits interaction features for downstream models: pair
scores, inner and outer products, bi-interaction, pooled pair products and cross
layers. Sequence jobs look up and pool the vectors of each viewer's recent
movies. The operators take embedding tables and join them by id; the jobs pass
stand-in tables of formula vectors, so every output is exact and checkable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.functions.vectors import array_dot, components, formula_vector, l2_normalize
from reckon.operators import attention, interactions
from reckon.operators.embeddings import lookup_vectors
from reckon.operators.keys import dense_index
from reckon.operators.ranking import top_k_per_group
from reckon.operators.sequences import trailing_frames
from reckon.plans.common import COUNTED_RATINGS_CTE, load, load_counted
from reckon.session import ship_package, written

DIM = 8
USER_T, MOVIE_T, OCCUPATION_T = 1, 2, 3
TEMPERATURE = 0.05
PAIR_NAMES = ("um", "uo", "mo")
FIELDS = ["e_user", "e_movie", "e_occupation"]


def _vec_sql(x: str, t: int, dim: int = DIM) -> str:
    return "[" + ", ".join(f"((({x}) * {2 * f + 1} + {t}) % 17 - 8) / 8.0" for f in range(dim)) + "]"


def _comp_sql(x: str, t: int, f: int) -> str:
    return f"((({x}) * {2 * f + 1} + {t}) % 17 - 8) / 8.0"


# ---------------------------------------------------------------- rating fields

def stand_in_vectors(ids: DataFrame, key: str, t: int) -> DataFrame:
    """Stand-in embedding table (``key``, vector) of the distinct ids."""
    return ids.select(key).distinct().select(key, formula_vector(F.col(key), t, DIM).alias("vector"))


def rating_fields(counted: DataFrame, viewers: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame,
                  occupation_vectors: DataFrame) -> DataFrame:
    """Counted ratings with the user, movie and occupation field vectors, looked up in their tables.

    The occupation id is occupation + 1, with 0 for a missing viewer or value;
    viewers has one row per user, so the left join keeps one row per rating.
    """
    rows = _with_occupation(counted, viewers)
    for key, table, name in [("user_id", user_vectors, "e_user"), ("movie_id", movie_vectors, "e_movie"),
                             ("occupation", occupation_vectors, "e_occupation")]:
        rows = lookup_vectors(rows, key, table, name, DIM)
    return rows.select("user_id", "movie_id", *FIELDS)


def _with_occupation(counted: DataFrame, viewers: DataFrame) -> DataFrame:
    known = viewers.select("user_id", (F.col("occupation") + 1).alias("occupation"))
    return (counted.select("user_id", "movie_id").join(known, "user_id", "left")
            .withColumn("occupation", F.coalesce("occupation", F.lit(0))))


def _fields(spark: SparkSession, root: str) -> DataFrame:
    counted, viewers = load_counted(spark, root), load(spark, root, "viewers")
    ratings = load(spark, root, "ratings")
    return rating_fields(counted, viewers, stand_in_vectors(ratings, "user_id", USER_T),
                         stand_in_vectors(ratings, "movie_id", MOVIE_T),
                         stand_in_vectors(_with_occupation(ratings, viewers), "occupation", OCCUPATION_T))


_FIELDS_CTE = COUNTED_RATINGS_CTE + f""",
fl AS (
  SELECT c.user_id, c.movie_id, coalesce(v.occupation + 1, 0) AS occ
  FROM counted c LEFT JOIN viewers v USING (user_id))"""


def _pair_sql(op) -> list[str]:
    xs = [("user_id", USER_T), ("movie_id", MOVIE_T), ("occ", OCCUPATION_T)]
    return [op(xs[i], xs[j], n) for n, (i, j) in enumerate([(0, 1), (0, 2), (1, 2)])]


def inner_product_features(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise inner products of the user, movie and occupation vectors per rating."""
    names = [f"p_{n}" for n in PAIR_NAMES]
    return interactions.pair_inner_products(_fields(spark, root), FIELDS, DIM, names) \
        .select("user_id", "movie_id", *names)


INNER_PRODUCT_FEATURES_SQL = f"""
WITH {_FIELDS_CTE}
SELECT user_id, movie_id, {", ".join(_pair_sql(lambda a, b, n: " + ".join(
    f"{_comp_sql(a[0], a[1], f)} * {_comp_sql(b[0], b[1], f)}" for f in range(DIM)) + f" AS p_{PAIR_NAMES[n]}"))}
FROM fl
"""


def outer_kernel(n: int, dim: int = DIM) -> list[list[float]]:
    """Kernel of pair n: W_n[a][b] = ((a + 2b + n) mod 5 − 2)/4."""
    return [[((a + 2 * b + n) % 5 - 2) / 4.0 for b in range(dim)] for a in range(dim)]


def outer_product_features(spark: SparkSession, root: str) -> DataFrame:
    """Kernel-weighted outer products e_jᵀ W_n e_i of the three field pairs per rating."""
    names = [f"o_{n}" for n in PAIR_NAMES]
    kernels = [outer_kernel(n) for n in range(3)]
    return interactions.pair_outer_products(_fields(spark, root), FIELDS, DIM, kernels, names) \
        .select("user_id", "movie_id", *names)


def _outer_sql(a, b, n) -> str:
    w = outer_kernel(n)
    terms = [f"{_comp_sql(b[0], b[1], i)} * {w[i][j]} * {_comp_sql(a[0], a[1], j)}"
             for i in range(DIM) for j in range(DIM)]
    return " + ".join(terms) + f" AS o_{PAIR_NAMES[n]}"


OUTER_PRODUCT_FEATURES_SQL = f"""
WITH {_FIELDS_CTE}
SELECT user_id, movie_id, {", ".join(_pair_sql(_outer_sql))}
FROM fl
"""


def bi_interaction_features(spark: SparkSession, root: str) -> DataFrame:
    """The bi-interaction vector ½[(Σe)² − Σe²] of the three field vectors per rating."""
    return interactions.bi_interaction(_fields(spark, root), FIELDS, DIM, "bi").select("user_id", "movie_id", "bi")


def _field_comps(f: int) -> list[str]:
    return [_comp_sql("user_id", USER_T, f), _comp_sql("movie_id", MOVIE_T, f), _comp_sql("occ", OCCUPATION_T, f)]


BI_INTERACTION_FEATURES_SQL = f"""
WITH {_FIELDS_CTE}
SELECT user_id, movie_id, [{", ".join(
    f"0.5 * (({' + '.join(_field_comps(f))}) * ({' + '.join(_field_comps(f))}) - ({' + '.join(c + ' * ' + c for c in _field_comps(f))}))"
    for f in range(DIM))}] AS bi
FROM fl
"""


def pair_pool_features(spark: SparkSession, root: str) -> DataFrame:
    """Mean and max over field pairs of the element-wise products e_i ⊙ e_j per rating."""
    return interactions.pair_product_pools(_fields(spark, root), FIELDS, DIM, "pooled_mean", "pooled_max") \
        .select("user_id", "movie_id", "pooled_mean", "pooled_max")


def _pair_products(f: int) -> list[str]:
    u, m, o = _field_comps(f)
    return [f"({u}) * ({m})", f"({u}) * ({o})", f"({m}) * ({o})"]


PAIR_POOL_FEATURES_SQL = f"""
WITH {_FIELDS_CTE}
SELECT user_id, movie_id,
       [{", ".join(f"({' + '.join(_pair_products(f))}) / 3.0" for f in range(DIM))}] AS pooled_mean,
       [{", ".join(f"greatest({', '.join(_pair_products(f))})" for f in range(DIM))}] AS pooled_max
FROM fl
"""


def cross_weights(layers: int = 2, width: int = 3 * DIM) -> tuple[list[list[float]], list[list[float]]]:
    """Cross-layer parameters w_l[k] = ((k + l) mod 3 − 1)/4 and b_l[k] = 0.1."""
    w = [[((k + l) % 3 - 1) / 4.0 for k in range(width)] for l in range(layers)]
    b = [[0.1] * width for _ in range(layers)]
    return w, b


def cross_features(spark: SparkSession, root: str) -> DataFrame:
    """Two cross layers over the concatenated field vectors per rating."""
    w, b = cross_weights()
    return interactions.cross_layers(_fields(spark, root), FIELDS, DIM, w, b, "cross") \
        .select("user_id", "movie_id", "cross")


def _cross_sql() -> str:
    w, b = cross_weights()
    width = 3 * DIM
    x0 = [c for f_t in [("user_id", USER_T), ("movie_id", MOVIE_T), ("occ", OCCUPATION_T)]
          for c in [_comp_sql(f_t[0], f_t[1], f) for f in range(DIM)]]
    x0_cols = ", ".join(f"{c} AS x0_{k}" for k, c in enumerate(x0))
    p0 = " + ".join(f"x0_{k} * {w[0][k]}" for k in range(width))
    x1_cols = ", ".join(f"x0_{k} * p0 + {b[0][k]} + x0_{k} AS x1_{k}" for k in range(width))
    p1 = " + ".join(f"x1_{k} * {w[1][k]}" for k in range(width))
    x2 = ", ".join(f"x0_{k} * p1 + {b[1][k]} + x1_{k}" for k in range(width))
    return f"""
WITH {_FIELDS_CTE},
a AS (SELECT user_id, movie_id, {x0_cols} FROM fl),
b AS (SELECT *, {p0} AS p0 FROM a),
c AS (SELECT *, {x1_cols} FROM b),
d AS (SELECT *, {p1} AS p1 FROM c)
SELECT user_id, movie_id, [{x2}] AS cross FROM d
"""


CROSS_FEATURES_SQL = _cross_sql()


# ---------------------------------------------------------------- pair scores

def score_pairs_of(counted: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """u·v / τ for each counted (user, movie) pair with the stand-in vectors."""
    u = formula_vector(F.col("user_id"), USER_T, DIM)
    m = formula_vector(F.col("movie_id"), MOVIE_T, DIM)
    return counted.select("user_id", "movie_id", (array_dot(u, m, DIM) / F.lit(temperature)).alias("score"))


def score_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Score every counted rating's viewer–movie pair by the dot product over a temperature."""
    return score_pairs_of(load_counted(spark, root))


def _dot_sql(x: str, tx: int, y: str, ty: int) -> str:
    return " + ".join(f"{_comp_sql(x, tx, f)} * {_comp_sql(y, ty, f)}" for f in range(DIM))


SCORE_PAIRS_SQL = f"""
WITH {COUNTED_RATINGS_CTE}
SELECT user_id, movie_id, ({_dot_sql("user_id", USER_T, "movie_id", MOVIE_T)}) / {TEMPERATURE} AS score
FROM counted
"""


def normalize_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """L2-normalize the stand-in movie vectors (a zero vector stays zero)."""
    movies = load(spark, root, "movies").select("movie_id")
    vec = formula_vector(F.col("movie_id"), MOVIE_T, DIM)
    return movies.select("movie_id", l2_normalize(vec, DIM).alias("unit"))


def _norm_sql() -> str:
    comps = [_comp_sql("movie_id", MOVIE_T, f) for f in range(DIM)]
    norm = f"sqrt(greatest({' + '.join(f'({c}) * ({c})' for c in comps)}, 1e-12))"
    return f"SELECT movie_id, [{', '.join(f'({c}) / {norm}' for c in comps)}] AS unit FROM movies"


NORMALIZE_EMBEDDINGS_SQL = _norm_sql()


# ---------------------------------------------------------------- in-batch softmax

def _batch_losses(temperature: float):
    def run(pdf):
        import numpy as np
        import pandas as pd
        u = np.stack(pdf["u"].to_numpy()).astype(np.float64)
        v = np.stack(pdf["v"].to_numpy()).astype(np.float64)
        logits = u @ v.T / temperature - pdf["_logq"].to_numpy(np.float64)[None, :]
        top = logits.max(axis=1, keepdims=True)
        lse = top[:, 0] + np.log(np.exp(logits - top).sum(axis=1))
        return pd.DataFrame({"batch": [int(pdf["batch"].iloc[0])], "rows": [len(pdf)],
                             "loss": [float(np.mean(lse - np.diag(logits)))]})
    return run


def in_batch_softmax(samples: DataFrame, batch_size: int = 256, temperature: float = TEMPERATURE) -> DataFrame:
    """Mean in-batch sampled softmax loss per batch, with the log-popularity correction.

    ``samples`` holds (user_id, movie_id, u, v) where u and v are the two towers'
    vectors. Batches are consecutive runs of ``batch_size`` rows in (user, movie)
    order, numbered by the distributed dense index. Each batch is one group of at
    most ``batch_size`` rows: an Arrow task scores every row against every movie of
    its batch as one small matrix product and reduces it to the batch's mean loss,
    so no pair rows are emitted and the work grows linearly with the data. The
    per-row log-sum-exp is shifted by the row maximum.
    """
    ship_package(samples.sparkSession)
    counts = samples.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    total = samples.count()
    numbered = dense_index(samples, ["user_id", "movie_id"], name="_pos")
    rows = (numbered.join(counts, "movie_id")
            .select((F.floor(F.col("_pos") / batch_size)).cast("bigint").alias("batch"),
                    "u", "v", F.log(F.col("_n") / F.lit(float(total))).alias("_logq")))
    return rows.groupBy("batch").applyInPandas(_batch_losses(temperature), "batch bigint, rows int, loss double")


def in_batch_softmax_loss(spark: SparkSession, root: str) -> DataFrame:
    """In-batch softmax loss with popularity correction for the stand-in viewer and movie vectors."""
    counted = load_counted(spark, root)
    samples = counted.select("user_id", "movie_id",
                             formula_vector(F.col("user_id"), USER_T, DIM).alias("u"),
                             formula_vector(F.col("movie_id"), MOVIE_T, DIM).alias("v"))
    return in_batch_softmax(samples)


IN_BATCH_SOFTMAX_LOSS_SQL = f"""
WITH {COUNTED_RATINGS_CTE},
q AS (SELECT movie_id, count(*) * 1.0 / (SELECT count(*) FROM counted) AS share FROM counted GROUP BY movie_id),
b AS (SELECT c.user_id, c.movie_id, q.share,
             (row_number() OVER (ORDER BY c.user_id, c.movie_id) - 1) // 256 AS batch
      FROM counted c JOIN q USING (movie_id)),
l AS (SELECT x.batch, x.user_id, x.movie_id AS mi, y.movie_id AS mj,
             ({_dot_sql("x.user_id", USER_T, "y.movie_id", MOVIE_T)}) / {TEMPERATURE} - ln(y.share) AS l
      FROM b x JOIN b y USING (batch)),
r AS (SELECT batch, user_id, mi, ln(sum(exp(l))) - max(CASE WHEN mi = mj THEN l END) AS loss
      FROM l GROUP BY batch, user_id, mi)
SELECT CAST(batch AS BIGINT) AS batch, CAST(count(*) AS INTEGER) AS rows, avg(loss) AS loss FROM r GROUP BY batch
"""


# ---------------------------------------------------------------- sequence lookups and pooling

RECENT = 50


def _recent_rows(counted: DataFrame, n: int = RECENT) -> DataFrame:
    """Each user's n latest counted ratings by (rated_at, movie_id)."""
    return top_k_per_group(counted, ["user_id"], [F.col("rated_at").desc(), F.col("movie_id").desc()], n, "_r")


def movie_table(ids: DataFrame) -> DataFrame:
    """Stand-in embedding table (movie_id, vector) for the given movie ids."""
    return stand_in_vectors(ids, "movie_id", MOVIE_T)


def lookup_sequence(events: DataFrame, table: DataFrame, user: str = "user_id", item: str = "movie_id",
                    order: str = "_r", name: str = "vectors") -> DataFrame:
    """Replace each user's items by their table vectors, kept in ascending ``order``.

    One join on the item id, then an ordered regroup per user; the rows per user
    are bounded by the caller (here the latest fifty).
    """
    looked = events.join(table, item)
    key = F.struct(F.col(order).alias("_o"), F.col("vector").alias("_v"))
    return looked.groupBy(user).agg(F.transform(F.sort_array(F.collect_list(key)), lambda s: s["_v"]).alias(name))


def lookup_sequence_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each viewer's latest fifty movies, oldest first, replaced by the movies' vectors."""
    counted = load_counted(spark, root)
    recent = _recent_rows(counted).withColumn("_o", -F.col("_r"))
    return lookup_sequence(recent, movie_table(counted), order="_o")


_RECENT_CTE = COUNTED_RATINGS_CTE + """,
recent AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC) AS r
  FROM counted)"""

LOOKUP_SEQUENCE_EMBEDDINGS_SQL = f"""
WITH {_RECENT_CTE}
SELECT user_id, list({_vec_sql("movie_id", MOVIE_T)} ORDER BY r DESC) AS vectors
FROM recent WHERE r <= {RECENT} GROUP BY user_id
"""


def pool_history(events: DataFrame, table: DataFrame, maxlen: int = RECENT, dim: int = DIM) -> DataFrame:
    """Sum, mean and max of the preceding ``maxlen`` movie vectors for every event after a user's first, and its own ``movie_vec``.

    ``table`` holds (movie_id, vector); a movie that it lacks counts as the zero vector.

    The pools are window aggregates over the same bounded trailing frame as the
    next-movie samples, so padding never enters and no list is materialised;
    mean divides by hist_len + 1e-8.
    """
    vec = components(F.col("_e"), dim)
    base = lookup_vectors(events, "movie_id", table, "_e", dim).select(
        "user_id", "movie_id", "rated_at", *[v.alias(f"_e{f}") for f, v in enumerate(vec)])

    def build(df, w, frame):
        return df.select(
            "user_id", "seq", "movie_id", "_context", "_chunk", *[f"_e{f}" for f in range(dim)],
            *[F.sum(f"_e{f}").over(frame).alias(f"_s{f}") for f in range(dim)],
            *[F.max(f"_e{f}").over(frame).alias(f"_m{f}") for f in range(dim)])
    pooled = trailing_frames(base, maxlen, build)
    pooled = pooled.filter(F.col("seq") >= 2).withColumn("_len", F.least(F.col("seq") - 1, F.lit(maxlen)))
    return pooled.select(
        "user_id", "seq", "movie_id", F.array(*[F.col(f"_e{f}") for f in range(dim)]).alias("movie_vec"),
        F.array(*[F.col(f"_s{f}") for f in range(dim)]).alias("sum_vec"),
        F.array(*[F.col(f"_s{f}") / (F.col("_len") + F.lit(1e-8)) for f in range(dim)]).alias("mean_vec"),
        F.array(*[F.col(f"_m{f}") for f in range(dim)]).alias("max_vec"))


def pool_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Sum, mean and max pools of each next-movie sample's history vectors."""
    counted = load_counted(spark, root)
    return pool_history(counted, movie_table(load(spark, root, "ratings"))).drop("movie_id", "movie_vec")


def _pool_sql() -> str:
    frame = f"(w ROWS BETWEEN {RECENT} PRECEDING AND 1 PRECEDING)"
    comps = [_comp_sql("movie_id", MOVIE_T, f) for f in range(DIM)]
    sums = ", ".join(f"sum({c}) OVER {frame} AS s{f}" for f, c in enumerate(comps))
    maxes = ", ".join(f"max({c}) OVER {frame} AS m{f}" for f, c in enumerate(comps))
    return f"""
WITH {COUNTED_RATINGS_CTE},
p AS (SELECT user_id, row_number() OVER w AS seq, {sums}, {maxes}
      FROM counted WINDOW w AS (PARTITION BY user_id ORDER BY rated_at, movie_id))
SELECT user_id, CAST(seq AS INTEGER) AS seq,
       [{", ".join(f"s{f}" for f in range(DIM))}] AS sum_vec,
       [{", ".join(f"s{f} / (least(seq - 1, {RECENT}) + 1e-8)" for f in range(DIM))}] AS mean_vec,
       [{", ".join(f"m{f}" for f in range(DIM))}] AS max_vec
FROM p WHERE seq >= 2
"""


POOL_SEQUENCE_SQL = _pool_sql()


def pool_weighted(recent: DataFrame, table: DataFrame, weight: str = "rating", dim: int = DIM) -> DataFrame:
    """Per user Σ w·e and the softmax-weighted Σ s·e over the user's rows, e from ``table`` (movie_id, vector).

    The softmax is shifted by the user's largest weight, taken from the same
    bounded group, so large weights cannot overflow.
    """
    vec = components(F.col("_e"), dim)
    wmax = F.max(weight).over(Window.partitionBy("user_id"))
    base = lookup_vectors(recent, "movie_id", table, "_e", dim).select("user_id", F.col(weight).cast("double").alias("_w"),
                         F.exp(F.col(weight) - wmax).alias("_x"), *[v.alias(f"_e{f}") for f, v in enumerate(vec)])
    agg = base.groupBy("user_id").agg(
        F.sum("_x").alias("_z"),
        *[F.sum(F.col("_w") * F.col(f"_e{f}")).alias(f"_a{f}") for f in range(dim)],
        *[F.sum(F.col("_x") * F.col(f"_e{f}")).alias(f"_b{f}") for f in range(dim)])
    return agg.select("user_id", F.array(*[F.col(f"_a{f}") for f in range(dim)]).alias("weighted"),
                      F.array(*[F.col(f"_b{f}") / F.col("_z") for f in range(dim)]).alias("softmaxed"))


def pool_weighted_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each viewer's latest fifty movie vectors pooled by rating weight, raw and softmax-normalised."""
    return pool_weighted(_recent_rows(load_counted(spark, root)), movie_table(load(spark, root, "ratings")))


def _weighted_sql() -> str:
    comps = [_comp_sql("movie_id", MOVIE_T, f) for f in range(DIM)]
    return f"""
WITH {_RECENT_CTE},
x AS (SELECT * FROM recent WHERE r <= {RECENT})
SELECT user_id, [{", ".join(f"sum(rating * ({c}))" for c in comps)}] AS weighted,
       [{", ".join(f"sum(exp(rating) * ({c})) / sum(exp(rating))" for c in comps)}] AS softmaxed
FROM x GROUP BY user_id
"""


POOL_WEIGHTED_SEQUENCE_SQL = _weighted_sql()


# ---------------------------------------------------------------- attention pooling

ATTENTION_HIDDEN = 8


def pool_by_attention(spark: SparkSession, root: str) -> DataFrame:
    """Each viewer's whole history pooled by attention against their latest movie.

    Returns ``user_id, movie_id`` (the latest movie), ``n_history`` and ``pooled``.
    """
    counted = written(load_counted(spark, root).select("user_id", "movie_id", "rated_at"))
    table = movie_table(counted)
    latest = written(_recent_rows(counted, 1).select("user_id", "movie_id"))
    history = counted.join(latest.withColumnRenamed("movie_id", "_latest"), "user_id").where("movie_id <> _latest")
    events = lookup_vectors(history.select("user_id", "movie_id"), "movie_id", table, "vector", DIM)
    return attention.pool_events_by_attention(
        events, lookup_vectors(latest, "movie_id", table, "candidate", DIM).select("user_id", "movie_id", "candidate"),
        attention.attention_params(DIM, ATTENTION_HIDDEN), DIM)


# ---------------------------------------------------------------- model inputs from exported embeddings

def assemble_features(events: DataFrame, viewers: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame,
                      numeric: list[str], maxlen: int = RECENT, dim: int = DIM) -> DataFrame:
    """One model input per event after a user's first: ``user_id, seq, movie_id, features``.

    ``features`` joins the user's vector, the movie's, the mean of the up to ``maxlen`` preceding
    movies' vectors and the ``numeric`` columns of ``viewers``. What a table lacks counts as 0.
    """
    pools = pool_history(events, movie_vectors, maxlen, dim)
    length = F.least(F.col("seq") - 1, F.lit(maxlen))
    rows = lookup_vectors(pools, "user_id", user_vectors, "_user", dim)
    rows = rows.join(viewers.select("user_id", *numeric), "user_id", "left")
    return rows.select("user_id", "seq", "movie_id", F.concat(
        "_user", "movie_vec", F.transform("sum_vec", lambda v: v / length),
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric])).alias("features"))


def panel_features(spark: SparkSession, root: str) -> DataFrame:
    """Model input of every next-movie sample of the rating panel, from its exported embedding tables."""
    return assemble_features(load_counted(spark, root, "panel_ratings"), load(spark, root, "panel_viewers"),
                             load(spark, root, "viewer_vectors"), load(spark, root, "movie_vectors"), ["age"])


_PANEL_CTE = COUNTED_RATINGS_CTE.replace("FROM ratings", "FROM panel_ratings")
_ZEROS = "[" + ", ".join(["0.0::DOUBLE"] * DIM) + "]"


def _panel_features_sql() -> str:
    frame = f"(w ROWS BETWEEN {RECENT} PRECEDING AND 1 PRECEDING)"
    means = ", ".join(f"avg(v[{f + 1}]) OVER {frame}" for f in range(DIM))
    return f"""
WITH {_PANEL_CTE},
e AS (SELECT c.*, coalesce(m.vector, {_ZEROS}) AS v FROM counted c LEFT JOIN movie_vectors m USING (movie_id)),
s AS (SELECT user_id, movie_id, v, row_number() OVER w AS seq, [{means}] AS pooled
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY rated_at, movie_id))
SELECT s.user_id, CAST(seq AS INTEGER) AS seq, s.movie_id,
       list_concat(coalesce(u.vector, {_ZEROS}), s.v, s.pooled, [CAST(coalesce(p.age, 0) AS DOUBLE)]) AS features
FROM s LEFT JOIN viewer_vectors u USING (user_id) LEFT JOIN panel_viewers p USING (user_id) WHERE seq >= 2
"""


PANEL_FEATURES_SQL = _panel_features_sql()


def pair_attention_weights(dim: int = DIM) -> list[list[int]]:
    """Fixed weights W[f][a] = ((f + 2a) mod 5) − 2 of the three attention units."""
    return [[(f + 2 * a) % 5 - 2 for a in range(3)] for f in range(dim)]


def attention_pair_features(events: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame,
                            dim: int = DIM) -> DataFrame:
    """The products of user, movie and previous-movie vectors, pooled by attention, per event after a user's first.

    Returns ``user_id, seq, movie_id``, the softmax ``weights`` of the three pairs and ``pooled``.
    """
    def build(df, w, frame):
        return df.withColumn("_previous", F.lag("_movie").over(w))

    vectors = lookup_vectors(events.select("user_id", "movie_id", "rated_at"), "movie_id", movie_vectors, "_movie", dim)
    rows = trailing_frames(vectors, 1, build).filter(F.col("seq") >= 2)
    rows = lookup_vectors(rows, "user_id", user_vectors, "_user", dim)
    return rows.select("user_id", "seq", "movie_id", *interactions.attend_pairs(
        ["_user", "_movie", "_previous"], pair_attention_weights(dim), [1, 2, 3], dim))


def panel_attention_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Attention-pooled field pairs of every next-movie sample of the rating panel."""
    return attention_pair_features(load_counted(spark, root, "panel_ratings"), load(spark, root, "viewer_vectors"),
                                   load(spark, root, "movie_vectors"))


def _attention_pairs_sql() -> str:
    weights = pair_attention_weights()
    pairs = [("u", "m"), ("u", "p"), ("m", "p")]
    products = [[f"{a}[{f}] * {b}[{f}]" for f in range(1, DIM + 1)] for a, b in pairs]
    scores = [" + ".join(f"{a + 1} * greatest(0, " + " + ".join(f"x{n}[{f + 1}] * ({weights[f][a]})" for f in range(DIM))
                         + ")" for a in range(3)) for n in range(3)]
    return f"""
WITH {_PANEL_CTE},
e AS (SELECT c.*, coalesce(m.vector, {_ZEROS}) AS m FROM counted c LEFT JOIN movie_vectors m USING (movie_id)),
s AS (SELECT user_id, movie_id, m, row_number() OVER w AS seq, lag(m) OVER w AS p
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY rated_at, movie_id)),
f AS (SELECT s.*, coalesce(v.vector, {_ZEROS}) AS u FROM s LEFT JOIN viewer_vectors v USING (user_id) WHERE seq >= 2),
x AS (SELECT *, {", ".join(f"[{', '.join(x)}] AS x{n}" for n, x in enumerate(products))} FROM f),
a AS (SELECT *, {", ".join(f"exp({s}) AS a{n}" for n, s in enumerate(scores))} FROM x)
SELECT user_id, CAST(seq AS INTEGER) AS seq, movie_id,
       [{", ".join(f"a{n} / (a0 + a1 + a2)" for n in range(3))}] AS weights,
       [{", ".join("(" + " + ".join(f"a{n} * x{n}[{f}]" for n in range(3)) + ") / (a0 + a1 + a2)"
                   for f in range(1, DIM + 1))}] AS pooled
FROM a
"""


ATTENTION_PAIRS_SQL = _attention_pairs_sql()
