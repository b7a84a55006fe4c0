"""Behaviour sequences: ordered events, next-item samples and recent lists.

Every ordering ends in a unique key (time, then movie id): most of a user's
events share their timestamp with another event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reckon.functions.arrays import pad_right
from reckon.operators.keys import dense_index
from reckon.operators.ranking import ordered_list, top_k_per_group

EVENT_ORDER = ["rated_at", "movie_id"]
CHUNK_ROWS = 1_000_000  # a user with more events is split into chunks of this many rows


def trailing_frames(events: DataFrame, maxlen: int, build, user: str = "user_id", order: list[str] | None = None,
                    with_count: bool = False, chunk_rows: int | None = None) -> DataFrame:
    """Apply per-user trailing-frame window expressions without putting a hot user in one task.

    ``build(df, w, frame)`` adds columns with window functions over ``w`` (the
    user's events in order) and ``frame`` (the ``maxlen`` rows before the
    current one). Users with at most ``chunk_rows`` events are windowed whole.
    A user with more is numbered by a range-partitioned global sort (split
    across tasks), cut into chunks of ``chunk_rows`` rows, and every chunk gets
    a copy of the ``maxlen`` rows before it as context, so each chunk is its own
    window partition and frames across the cut see the same rows. The result
    has ``seq`` (1-based place in the user's order) and, with ``with_count``,
    ``n_events``; context copies are dropped.
    """
    order = order or EVENT_ORDER
    chunk_rows = chunk_rows or CHUNK_ROWS
    counts = events.groupBy(user).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    hot = counts.filter(F.col("_n") > chunk_rows).select(user)
    any_hot = not hot.isEmpty()
    cold = (events.join(hot, user, "left_anti") if any_hot else events)
    cold = (cold.withColumn("_chunk", F.lit(0)).withColumn("_context", F.lit(False))
            .withColumn("_seq", F.lit(None).cast("int")))
    if not any_hot:
        # no user needs splitting: one window per user
        return _finish(cold, maxlen, build, user, order, counts if with_count else None)
    hot_events = events.join(hot, user, "left_semi")
    numbered = dense_index(hot_events, [user, *order], "_g")
    first = numbered.groupBy(user).agg(F.min("_g").alias("_g0"))
    numbered = (numbered.join(first, user)
                .withColumn("_seq", (F.col("_g") - F.col("_g0") + 1).cast("int")).drop("_g", "_g0"))
    # row p (0-based) belongs to chunk p div C and is context for every later chunk starting within maxlen rows
    pos = F.col("_seq") - 1
    own = F.floor(pos / chunk_rows).cast("int")
    last = F.floor((pos + maxlen) / chunk_rows).cast("int")
    split = (numbered.withColumn("_chunk", F.explode(F.sequence(own, last)))
             .withColumn("_context", F.col("_chunk") != own))
    return _finish(cold.unionByName(split), maxlen, build, user, order, counts if with_count else None)


def _finish(rows: DataFrame, maxlen: int, build, user: str, order: list[str], counts: DataFrame | None) -> DataFrame:
    w = Window.partitionBy(user, "_chunk").orderBy(*order)
    built = build(rows.withColumn("seq", F.coalesce(F.col("_seq"), F.row_number().over(w).cast("int"))),
                  w, w.rowsBetween(-maxlen, -1))
    out = built.filter(~F.col("_context")).drop("_chunk", "_context", "_seq")
    if counts is not None:
        out = out.join(counts.withColumnRenamed("_n", "n_events"), user)
    return out


def next_item_samples(events: DataFrame, maxlen: int = 50, item: str = "movie_id",
                      user: str = "user_id", order: list[str] | None = None,
                      extra_hist: dict[str, str] | None = None, with_count: bool = False) -> DataFrame:
    """Each event after a user's first becomes a sample with its preceding items.

    ``hist`` holds the ``maxlen`` preceding ``item`` values, newest first, padded
    with 0 on the right; ``hist_len`` = min(seq − 1, maxlen). ``extra_hist`` maps
    output names to further columns collected the same way. The history is a
    bounded trailing frame, so no user's full list is ever materialised, and a
    user with very many events is split across tasks (``trailing_frames``).
    """
    hist_cols = {"hist": item, **(extra_hist or {})}

    def build(df, w, frame):
        for name, col in hist_cols.items():
            df = df.withColumn(name, F.reverse(F.collect_list(col).over(frame)))
        return df
    out = trailing_frames(events, maxlen, build, user, order, with_count)
    out = out.filter(F.col("seq") >= 2)
    for name, col in hist_cols.items():
        dtype = dict(events.dtypes)[col]
        out = out.withColumn(name, pad_right(F.col(name), maxlen, 0, dtype))
    return out.withColumn("hist_len", F.least(F.col("seq") - 1, F.lit(maxlen)).cast("int"))


def recent_items(events: DataFrame, n: int, item: str = "movie_id", user: str = "user_id",
                 name: str = "items") -> DataFrame:
    """(user, name): the n newest ``item`` values by (time, id), newest first, unpadded."""
    order = [F.col("rated_at").desc(), F.col(item).desc()]
    top = top_k_per_group(events, [user], order, n, rank_col="_r")
    return ordered_list(top, [user], ["_r"], item, name)


def padded_recent_items(events: DataFrame, everyone: DataFrame, n: int, item: str = "movie_id",
                        user: str = "user_id", name: str = "items",
                        len_name: str = "n_items") -> DataFrame:
    """``recent_items`` for every row of ``everyone``, right-padded with 0 to length n."""
    recent = recent_items(events, n, item, user, name)
    return (everyone.select(user).join(recent, user, "left")
            .withColumn(name, pad_right(F.coalesce(F.col(name), F.array().cast("array<bigint>")), n, 0))
            .withColumn(len_name, F.size(F.filter(F.col(name), lambda x: x != 0)).cast("int")))


def user_lists(events: DataFrame, item: str = "movie_id", user: str = "user_id") -> DataFrame:
    """Each user's whole item list in (time, id) order, with its length.

    The list is the result itself, so it is collected whole; rows are shuffled
    by user and sorted per user only once.
    """
    lists = ordered_list(events, [user], EVENT_ORDER, item, "movie_ids")
    return lists.withColumn("n", F.size("movie_ids").cast("int"))
