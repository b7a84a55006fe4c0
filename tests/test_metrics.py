"""Evaluation operators against brute-force Python on small made-up rows."""

import math

import pytest


def test_nth_free_index_matches_brute_force(spark):
    import random
    from pyspark.sql import functions as F
    from reckon.functions.arrays import free_slot_offsets, nth_free_index
    rnd = random.Random(3)
    cases = []
    for _ in range(200):
        size = rnd.choice([0, 1, 2, 5, 40])
        excluded = sorted(rnd.sample(range(60), size))
        free = [i for i in range(200) if i not in excluded]
        r = rnd.randrange(0, 100)
        cases.append((excluded, r, free[r]))
    df = spark.createDataFrame([(e, r) for e, r, _ in cases], "ex array<bigint>, r bigint")
    got = df.select(nth_free_index(free_slot_offsets(F.col("ex")), F.col("r")).alias("a")).collect()
    assert [row["a"] for row in got] == [want for _, _, want in cases]


def test_negative_samples_match_brute_force(spark, sf001):
    import hashlib
    from collections import defaultdict
    from reckon.plans.common import load, load_counted
    from reckon.plans.datasets import NEGATIVE_SEED, sample_negatives
    counted = load_counted(spark, sf001)
    movies = load(spark, sf001, "movies")
    got = sorted((r["user_id"], r["seq"], r["draw"], r["movie_id"])
                 for r in sample_negatives(counted, movies, draws=3).collect())
    catalogue = sorted(r["movie_id"] for r in movies.select("movie_id").collect())
    events = defaultdict(list)
    for r in counted.collect():
        events[r["user_id"]].append((r["rated_at"], r["movie_id"]))
    want = []
    for user, evs in events.items():
        evs.sort()
        seen = {m for _, m in evs}
        free = [m for m in catalogue if m not in seen]
        for seq in range(2, len(evs)):
            for draw in (1, 2, 3):
                if not free:
                    continue
                h = int(hashlib.md5(f"{NEGATIVE_SEED}:{user}:{seq}:{draw}".encode()).hexdigest()[:15], 16)
                want.append((user, seq, draw, free[h % len(free)]))
    assert got == sorted(want)
