"""Attention pooling of a history of vectors against a candidate vector.

Each history vector k is scored against the candidate q by a small network
over ``[q, k, q − k, q ⊙ k]`` (one ReLU layer, then a linear unit). Padding and
positions past the history length are masked; the scores are softmax-normalized
over the valid positions (or used raw), and the pooled vector is the weighted
sum. An empty history pools to the zero vector.

Vectors come from an embedding table ``(id, vector)``. When the table is small
enough (its size is measured first) it is broadcast into the Arrow tasks;
otherwise histories are exploded, joined to the table and regrouped.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reckon.functions.vectors import components, zero_vector
from reckon.session import checkpoint_dir, ship_package

MAX_BROADCAST_TABLE_BYTES = 256 << 20  # largest embedding table sent whole to every task
SCORE_RANGE = 256.0  # width of the ranges of scores whose weights are summed together


def attention_params(dim: int, hidden: int) -> dict[str, np.ndarray]:
    """Fixed weights given by a formula of their indices (for reproducible features and exact checks)."""
    i, j = np.meshgrid(np.arange(4 * dim), np.arange(hidden), indexing="ij")
    w1 = ((i * 7 + j * 3) % 11 - 5) / 10.0
    b1 = ((np.arange(hidden) % 3) - 1) / 10.0
    w2 = ((np.arange(hidden) * 5 % 7) - 3) / 5.0
    return {"w1": w1, "b1": b1, "w2": w2, "b2": np.array([0.1])}


def attention_scores(q: np.ndarray, keys: np.ndarray, params: dict) -> np.ndarray:
    """Scores (n × L) of keys (n × L × d) against queries (n × d)."""
    qq = np.broadcast_to(q[:, None, :], keys.shape)
    x = np.concatenate([qq, keys, qq - keys, qq * keys], axis=2)
    h = np.maximum(x @ params["w1"] + params["b1"], 0.0)
    return h @ params["w2"] + params["b2"][0]


def pool(q: np.ndarray, keys: np.ndarray, mask: np.ndarray, params: dict, normalize: bool = True):
    """(pooled n × d, weights n × L); masked positions get weight 0, empty rows pool to zero."""
    s = attention_scores(q, keys, params)
    if normalize:
        s = np.where(mask, s, -np.inf)
        top = np.max(s, axis=1, keepdims=True)
        top = np.where(np.isfinite(top), top, 0.0)
        e = np.where(mask, np.exp(s - top), 0.0)
        z = e.sum(axis=1, keepdims=True)
        w = np.divide(e, z, out=np.zeros_like(e), where=z > 0)
    else:
        w = np.where(mask, s, 0.0)
    return np.einsum("nl,nld->nd", w, keys), w


def _pool_batches(params, dim, normalize, keep, table_bc=None):
    def run(batches):
        lookup = None
        if table_bc is not None:
            ids, vecs = table_bc.value
            lookup = (ids, vecs)
        for pdf in batches:
            if pdf.empty:
                continue
            n = len(pdf)
            if lookup is None:
                hist = [np.asarray(h, dtype=np.float64).reshape(-1, dim) if h is not None and len(h) else
                        np.zeros((0, dim)) for h in pdf["_hist_vecs"]]
                q = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["_q_vec"]])
            else:
                ids, vecs = lookup
                def vec_of(x):
                    pos = np.searchsorted(ids, x)
                    ok = (pos < len(ids)) & (ids[np.minimum(pos, len(ids) - 1)] == x)
                    out = np.zeros((len(x), dim))
                    out[ok] = vecs[pos[ok]]
                    return out
                hist = [vec_of(np.asarray(h, dtype=np.int64)) if h is not None else np.zeros((0, dim))
                        for h in pdf["_hist_ids"]]
                q = vec_of(pdf["_q_id"].to_numpy(dtype=np.int64))
            width = max(1, max(len(h) for h in hist))
            keys = np.zeros((n, width, dim))
            mask = np.zeros((n, width), dtype=bool)
            for r, h in enumerate(hist):
                keys[r, :len(h)] = h
                mask[r, :len(h)] = True
            pooled, w = pool(q, keys, mask, params, normalize)
            out = pdf[keep].copy()
            out["pooled"] = list(pooled)
            out["weights"] = [w[r, :len(h)] for r, h in enumerate(hist)]
            yield out
    return run


def pool_by_attention(samples: DataFrame, query: str, history: str, table: DataFrame, params: dict,
                      dim: int, keep: list[str], normalize: bool = True) -> DataFrame:
    """``keep`` columns, ``pooled`` (array<double>) and per-position ``weights`` for every sample.

    ``query`` is an id column, ``history`` an ordered array of ids; ``table`` maps
    ``id`` to ``vector``. Ids missing from the table are zero vectors.
    """
    spark = samples.sparkSession
    ship_package(spark)
    stats = table.agg(F.count("*").alias("n")).first()
    size = int(stats["n"] or 0) * (dim * 8 + 8)
    out_schema = T.StructType([*[f for f in samples.schema.fields if f.name in keep],
                               T.StructField("pooled", T.ArrayType(T.DoubleType())),
                               T.StructField("weights", T.ArrayType(T.DoubleType()))])
    if size <= MAX_BROADCAST_TABLE_BYTES:
        pdf = table.select(F.col("id").cast("long"), "vector").toPandas().sort_values("id")
        ids = pdf["id"].to_numpy(dtype=np.int64)
        vecs = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["vector"]]) if len(pdf) else np.zeros((0, dim))
        bc = spark.sparkContext.broadcast((ids, vecs))
        src = samples.select(*keep, F.col(query).cast("long").alias("_q_id"), F.col(history).alias("_hist_ids"))
        return src.mapInPandas(_pool_batches(params, dim, normalize, keep, bc), out_schema)
    # large table: explode, join and regroup (order kept by position)
    keyed = samples.select(*keep, F.col(query).alias("_q"), F.col(history).alias("_h"),
                           F.monotonically_increasing_id().alias("_row"))
    checkpoint_dir(spark)
    keyed = keyed.checkpoint(eager=True)
    exploded = keyed.select("_row", F.posexplode(F.col("_h")).alias("_p", "id"))
    vecs = (exploded.join(table, "id", "left")
            .groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("_p", F.coalesce(
                F.col("vector"), F.array_repeat(F.lit(0.0), dim)).alias("v")))).alias("_s")))
    qv = table.select(F.col("id").alias("_q"), F.col("vector").alias("_q_vec"))
    joined = (keyed.join(vecs, "_row", "left").join(qv, "_q", "left")
              .select(*keep, F.coalesce("_q_vec", F.array_repeat(F.lit(0.0), dim)).alias("_q_vec"),
                      F.flatten(F.transform(F.coalesce("_s", F.array()), lambda s: s["v"])).alias("_hist_vecs")))
    return joined.mapInPandas(_pool_batches(params, dim, normalize, keep), out_schema)


def _score(q: list[Column], k: list[Column], params: dict) -> Column:
    """``attention_scores`` of one pair as an expression."""
    x = [*q, *k, *[a - b for a, b in zip(q, k)], *[a * b for a, b in zip(q, k)]]
    score = F.lit(float(params["b2"][0]))
    for weights, bias, out in zip(params["w1"].T, params["b1"], params["w2"]):
        unit = sum((F.lit(float(w)) * v for w, v in zip(weights, x) if w), F.lit(float(bias)))
        score = score + F.greatest(unit, F.lit(0.0)) * F.lit(float(out))
    return score


def pool_events_by_attention(events: DataFrame, candidates: DataFrame, params: dict, dim: int,
                             user: str = "user_id") -> DataFrame:
    """Each candidate row with its user's events pooled by softmax attention, however many there are.

    ``events`` holds (user, ``vector``), one row per event; ``candidates`` one row per user with
    the query vector ``candidate``. Adds ``n_history`` and ``pooled`` (zeros without events). The
    pool is a sum over rows, combined before the shuffle, so no history is ever one value.

    Events are scored once: weights are summed apart for each range of ``SCORE_RANGE`` scores, where they
    can't overflow, and a user's few sums are then scaled to their highest range.
    """
    q, k = components(F.col("candidate"), dim), components(F.col("vector"), dim)
    scored = events.join(candidates.select(user, "candidate"), user).select(
        user, _score(q, k, params).alias("score"), "vector")
    part = F.rint(F.col("score") / SCORE_RANGE)
    weighted = scored.withColumn("part", part).withColumn("weight", F.exp(F.col("score") - F.col("part") * SCORE_RANGE))
    sums = weighted.groupBy(user, "part").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("total"),
                                              *[F.sum(F.col("weight") * v).alias(f"_{i}") for i, v in enumerate(k)])
    scale = F.exp((F.col("part") - F.max("part").over(Window.partitionBy(user))) * SCORE_RANGE)
    sums = sums.withColumn("scale", scale).groupBy(user).agg(
        F.sum("n").alias("n_history"),
        F.array(*[F.sum(F.col("scale") * F.col(f"_{i}")) / F.sum(F.col("scale") * F.col("total")) for i in range(dim)])
        .alias("pooled"))
    return (candidates.drop("candidate").join(sums, user, "left")
            .withColumn("n_history", F.coalesce("n_history", F.lit(0)))
            .withColumn("pooled", F.coalesce("pooled", zero_vector(dim))))
