"""Attention pooling against brute force, reproducible embedding tables and the fitted click models."""

from __future__ import annotations

import numpy as np
import pytest

from reckon.operators import attention
from reckon.operators.embeddings import init_embedding_tables


def _brute_pool(q, hist, params):
    if len(hist) == 0:
        return np.zeros(len(q)), []
    scores = []
    for k in hist:
        x = np.concatenate([q, k, q - k, q * k])
        h = np.maximum(x @ params["w1"] + params["b1"], 0.0)
        scores.append(h @ params["w2"] + params["b2"][0])
    s = np.array(scores)
    w = np.exp(s - s.max())
    w = w / w.sum()
    return (w[:, None] * np.array(hist)).sum(axis=0), list(w)


@pytest.mark.parametrize("broadcast_limit", [attention.MAX_BROADCAST_TABLE_BYTES, 0])
def test_attention_pool_matches_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(attention, "MAX_BROADCAST_TABLE_BYTES", broadcast_limit)
    dim = 3
    rng = np.random.default_rng(3)
    table = {i: rng.normal(size=dim) for i in range(1, 8)}
    # odd rows: an empty history, a null history, an id missing from the table, a repeated id
    samples = [(1, 1, [2, 3, 4]), (2, 5, []), (3, 6, None), (4, 99, [7, 99, 7]), (5, 2, [1])]
    sdf = spark.createDataFrame(samples, "sid long, q long, hist array<long>")
    tdf = spark.createDataFrame([(i, v.tolist()) for i, v in table.items()], "id long, vector array<double>")
    params = attention.attention_params(dim, 4)
    got = {r["sid"]: r for r in attention.pool_by_attention(sdf, "q", "hist", tdf, params, dim, ["sid"]).collect()}
    vec = lambda i: table.get(i, np.zeros(dim))
    for sid, q, hist in samples:
        want, w = _brute_pool(vec(q), [vec(i) for i in (hist or [])], params)
        assert np.allclose(got[sid]["pooled"], want, atol=1e-9)
        assert np.allclose(got[sid]["weights"], w, atol=1e-9)


def test_embedding_tables_are_reproducible_and_shared(spark):
    specs = spark.createDataFrame(
        [("item", "item", 50, 4), ("hist_item", "item", 70, 4), ("user", "user", 30, 6)],
        "feature string, table string, vocab_size long, dim int")
    a = init_embedding_tables(specs, seed=5, stddev=1.0)
    b = init_embedding_tables(specs.repartition(3), seed=5, stddev=1.0)
    rows_a = sorted((r["table"], r["id"], tuple(r["vector"])) for r in a.collect())
    rows_b = sorted((r["table"], r["id"], tuple(r["vector"])) for r in b.collect())
    assert rows_a == rows_b
    counts = {t: sum(1 for r in rows_a if r[0] == t) for t in ("item", "user")}
    assert counts == {"item": 70, "user": 30}
    assert {len(r[2]) for r in rows_a if r[0] == "user"} == {6}
    values = np.array([v for r in rows_a for v in r[2]])
    assert abs(values.mean()) < 0.15 and 0.8 < values.std() < 1.2
    other = init_embedding_tables(specs, seed=6, stddev=1.0).collect()
    assert sorted(tuple(r["vector"]) for r in other) != sorted(r[2] for r in rows_a)


def test_trailing_frames_split_hot_users_like_one_window(spark, monkeypatch, sf001):
    from reckon.operators import sequences
    from reckon.plans.common import load_counted
    counted = load_counted(spark, sf001)
    whole = sorted(tuple(map(_hashable, r)) for r in
                   sequences.next_item_samples(counted, maxlen=5, with_count=True).collect())
    # every user with more than 7 events is split into chunks of 7 rows
    monkeypatch.setattr(sequences, "CHUNK_ROWS", 7)
    split = sorted(tuple(map(_hashable, r)) for r in
                   sequences.next_item_samples(counted, maxlen=5, with_count=True).collect())
    assert len(split) == len(whole) and split == whole


def _hashable(v):
    return tuple(v) if isinstance(v, list) else v


def _odds(weights, at, x, bias, aware):
    """Log-odds of one row, pair by pair."""
    fields, total = len(at), bias + sum(weights[f, 0] * v for f, v in zip(at, x))
    for i in range(fields):
        for j in range(i):
            a, b = weights[at[i], 1:], weights[at[j], 1:]
            if aware:
                a, b = a.reshape(fields, -1)[j], b.reshape(fields, -1)[i]
            total += a @ b * x[i] * x[j]
    return total
