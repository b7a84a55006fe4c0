"""Even shards: sizes, places and whole groups, also with one group that outweighs a shard. All rows are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reckon.llm import sharding


def placed(table, **settings):
    return [r.asDict() for r in sharding.shard_evenly(table, "kind", "id", "size", **settings).collect()]


def check(rows, shards, slack):
    sizes = [sum(r["size"] or 0 for r in rows if r["shard"] == shard) for shard in range(shards)]
    assert max(sizes) - min(sizes) <= slack
    for shard in range(shards):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))


@pytest.mark.parametrize("range_rows", [1_000_000, 40])
def test_shards_are_even_and_groups_stay_whole(spark, range_rows):
    draw = random.Random(3)
    # a third of all rows in one group; the names clash with the operator's own
    rows = [(i, "hot" if i % 3 == 0 else f"kind{draw.randrange(700)}", draw.randint(1, 90), "a", "b") for i in range(3000)]
    table = spark.createDataFrame(rows, "id long, kind string, size long, key string, slot string").repartition(5)
    found = placed(table, range_rows=range_rows)
    assert sorted((r["id"], r["kind"], r["size"]) for r in found) == [row[:3] for row in rows] and {r["key"] for r in found} == {"a"}
    total = sum(row[2] for row in rows)
    check(found, 8, 2 * sharding.TOLERANCE * total / 8 + 90)
    shards_of = {kind: {r["shard"] for r in found if r["kind"] == kind} for kind in {row[1] for row in rows}}
    assert len(shards_of["hot"]) > 1 and sum(len(shards) > 1 for shards in shards_of.values()) <= 7
    assert sorted(map(str, placed(table.repartition(3), range_rows=range_rows))) == sorted(map(str, found))


def test_odd_tables(spark):
    schema = "id long, kind string, size long"
    assert placed(spark.createDataFrame([], schema)) == []
    rows = [(1, None, None), (None, "a", 5), (None, None, 5), (2, "", 0), (2, "", 0), (2, "", 0)]
    found = placed(spark.createDataFrame(rows, schema), shards=3)
    assert sorted(map(str, ((r["id"], r["kind"], r["size"]) for r in found))) == sorted(map(str, rows))
    check(found, 3, 10)


def test_plan_has_one_exchange_by_range(spark):
    table = spark.range(500).select("id", F.col("id").cast("string").alias("kind"), F.lit(1).alias("size"))
    plan = sharding.shard_evenly(table, "kind", "id", "size")._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan =="):]
    assert physical.count("Exchange hashpartitioning") == 1 and "Python" not in physical
