"""Blocked searches, held-out quality and stored outputs, on cases small enough to check by hand or by brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from reckon.operators import attention
from reckon.plans import datasets, features
from reckon.session import output_root


@pytest.fixture
def no_coalescing(spark):
    """Keeps every shuffle partition apart, so rows that belong together must also be sent together."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_attention_pools_whole_histories_like_brute_force(spark):
    rng = np.random.default_rng(2)
    history = {1: rng.normal(size=(70, 3)), 2: rng.normal(size=(1, 3)), 3: np.zeros((0, 3))}
    candidate = {u: rng.normal(size=3) for u in history}
    params = attention.attention_params(3, 4)
    got = attention.pool_events_by_attention(
        spark.createDataFrame([(u, v.tolist()) for u, h in history.items() for v in h], "user_id long, vector array<double>"),
        spark.createDataFrame([(u, v.tolist()) for u, v in candidate.items()], "user_id long, candidate array<double>"),
        params, 3).collect()
    assert len(got) == 3
    for r in got:
        h = history[r["user_id"]]
        want, _ = attention.pool(candidate[r["user_id"]][None], h[None], np.ones((1, len(h)), bool), params) \
            if len(h) else (np.zeros((1, 3)), None)
        assert r["n_history"] == len(h) and np.allclose(r["pooled"], want[0])


def test_attention_reads_each_event_once_however_far_scores_are_apart(spark):
    rng, read = np.random.default_rng(6), spark.sparkContext.accumulator(0)
    history, candidate, params = rng.normal(size=(60, 3)) * 1000, rng.normal(size=3), attention.attention_params(3, 4)
    scores = attention.attention_scores(candidate[None], history[None], params)[0]
    assert np.ptp(scores) > 3 * attention.SCORE_RANGE

    def vector(i):
        read.add(1)
        return history[i].tolist()

    events = spark.range(60).select(F.lit(1).alias("user_id"), F.udf(vector, "array<double>")("id").alias("vector"))
    (got,) = attention.pool_events_by_attention(
        events, spark.createDataFrame([(1, candidate.tolist())], "user_id int, candidate array<double>"), params, 3).collect()
    want, _ = attention.pool(candidate[None], history[None], np.ones((1, 60), bool), params)
    assert read.value == got["n_history"] == 60 and np.allclose(got["pooled"], want[0])


def test_pools_use_the_given_table(spark):
    events = spark.createDataFrame([(1, m, m) for m in (1, 2, 3, 4)], "user_id long, movie_id long, rated_at long")
    table = spark.createDataFrame([(1, [5.0, 1.0]), (2, [1.0, -2.0])], "movie_id long, vector array<double>")
    rows = {r["seq"]: r["sum_vec"] for r in features.pool_history(events, table, maxlen=2, dim=2).collect()}
    assert rows == {2: [5.0, 1.0], 3: [6.0, -1.0], 4: [1.0, -2.0]}


def test_train_and_test_tables_are_written_apart(spark, sf001, tmp_path):
    spark.conf.set("reckon.output.dir", str(tmp_path))
    try:
        rows = datasets.retrieval_dataset(spark, sf001)
        (run,) = os.listdir(os.path.join(output_root(spark), "retrieval_dataset"))
    finally:
        spark.conf.unset("reckon.output.dir")
    for split in ("train", "test"):
        table = spark.read.parquet(str(tmp_path / "retrieval_dataset" / run / "samples" / f"split={split}"))
        assert 0 < table.count() == rows.where(F.col("split") == split).count()


def test_model_inputs_look_up_each_movie_once(spark):
    events = spark.createDataFrame([(1, m, m) for m in range(3)], "user_id long, movie_id long, rated_at long")
    users = spark.createDataFrame([(1, [5.0, 6.0], 30)], "user_id long, vector array<double>, age int")
    movies = spark.createDataFrame([(1, [1.0, 2.0]), (0, [3.0, 4.0])], "movie_id long, vector array<double>")
    rows = features.assemble_features(events, users.drop("vector"), users.drop("age"), movies, ["age"], maxlen=2, dim=2)
    assert {r["movie_id"]: r["features"] for r in rows.collect()} == {
        1: [5, 6, 1, 2, 3, 4, 30], 2: [5, 6, 0, 0, 2, 3, 30]}
    joins = rows._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter")
    assert joins == 3  # movies, user vectors, users
