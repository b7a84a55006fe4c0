"""Connected components of a link table that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.llm.frames import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it reaches: columns ``node`` and ``root``.

    ``links`` has two columns ``a`` and ``b`` of one orderable type, in any order and with
    repeats. Nulls and links of a node to itself are ignored. Every step hangs nodes under the
    smallest of their neighbours, first the larger neighbours, then the smaller ones, until
    nothing changes; the steps grow with the logarithm of the longest chain. Minima are
    aggregated before the shuffle and joined back, so no node's links meet in one row.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct())
    before, now = None, _state(links)
    while now != before:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = larger.where("a > b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
        links = stored(least.select("a", F.col("least").alias("b")).union(smaller).distinct())
        before, now = now, _state(links)
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
