"""Top-k per group.

``row_number() <= k`` over a window lets Spark insert a group limit on both
sides of the shuffle, so each map task forwards at most k rows per group and a
hot group never reaches one reducer whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The k first rows of each group by ``order`` (a unique order), ranked from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k))


def ordered_list(df: DataFrame, group: list[str], order_cols: list[str], value: str,
                 name: str, descending: bool = False) -> DataFrame:
    """Collect ``value`` per group into an array sorted by ``order_cols``.

    Callers bound the group size first (a top-k or a frame), except where the
    whole list is the result.
    """
    key = F.struct(*[F.col(c) for c in order_cols], F.col(value).alias("_v"))
    collected = F.sort_array(F.collect_list(key), asc=not descending)
    return df.groupBy(*group).agg(F.transform(collected, lambda s: s["_v"]).alias(name))
