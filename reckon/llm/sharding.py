"""Shards of equal size by a histogram sort.

Rows are ordered by a hash of their group and then by one of their id. Shards are ranges of
this order. To place their boundaries, the exact bytes in ranges of keys are counted: first in
coarse ranges over all rows, then again inside the few ranges that hold a boundary not yet
within tolerance, until all are. Only counts reach Spark's driver. The last counts also tell how
many rows stand before each range, so one exchange by range numbers all rows of all shards,
and no task sorts more than a range.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.llm.frames import pack, read, stored, unpack

SHARDS = 8
# How far a boundary may lie from its place, as a share of a shard.
TOLERANCE = 0.005
# Ranges are counted by this many more hexadecimal digits of the key each time.
DIGITS = 3
KEY_DIGITS = 32
# Ranges with more rows are divided, so that each fits a task.
RANGE_ROWS = 1_000_000


def sort_key(group: Column, identifier: Column) -> Column:
    """Hashes of the group and the id in hexadecimal digits, which sort like the numbers."""
    return F.concat(*[F.lpad(F.hex(F.xxhash64(part)), 16, "0") for part in (group, identifier)])


def _count(keyed: DataFrame, cell: Column) -> dict[str, tuple[int, int]]:
    """Rows and bytes of each cell, a range of keys that begin alike."""
    found = keyed.groupBy(cell.alias("cell")).agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).collect()
    return {row["cell"]: (row["rows"], row["bytes"]) for row in found}


def histogram(keyed: DataFrame, shards: int, tolerance: float = TOLERANCE,
              range_rows: int = RANGE_ROWS) -> tuple[Column, list[tuple[str, int, int]]]:
    """The cell of a row, and for each cell its shard and the rows before it in the shard.

    ``keyed`` has ``key`` and ``size``. A cell is counted more finely while a boundary lies in it
    further than the tolerance from both ends, or while it has too many rows. A boundary then
    goes to the nearest end of a cell.
    """
    total = keyed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    digits = max(DIGITS, ceil(log(max(1, total[0] / range_rows), 16)))
    targets = [total[1] * shard / shards for shard in range(1, shards)]
    slack = tolerance * total[1] / shards
    cell = F.substring("key", 1, digits)
    counts = _count(keyed, cell)
    while True:
        order = sorted(counts)
        ends = [0, *accumulate(counts[c][1] for c in order)]
        wide = {c for c in order if counts[c][0] > range_rows}
        borders = []
        for target in targets:
            after = bisect_left(ends, target)
            before = max(0, after - 1)
            borders.append(before if target - ends[before] < ends[after] - target else after)
            if min(target - ends[before], ends[after] - target) > slack:
                wide.add(order[before])
        wide = sorted(c for c in wide if len(c) == digits < KEY_DIGITS and counts[c][0] > 1)
        if not wide:
            break
        digits = min(digits + DIGITS, KEY_DIGITS)
        is_wide = cell.isin(wide)
        finer = F.substring("key", 1, digits)
        counts = {c: n for c, n in counts.items() if c not in set(wide)} | _count(keyed.where(is_wide), finer)
        cell = F.when(is_wide, finer).otherwise(cell)
    places, rows, shard = [], 0, 0
    for i, c in enumerate(order):
        while shard < len(borders) and borders[shard] <= i:
            shard, rows = shard + 1, 0
        places.append((c, shard, rows))
        rows += counts[c][0]
    return cell, places


def shard_evenly(table: DataFrame, group: str, identifier: str, size: str, shards: int = SHARDS,
                 tolerance: float = TOLERANCE, range_rows: int = RANGE_ROWS) -> DataFrame:
    """``table`` with ``shard``, from 0, and ``slot``, the row's place in it, so that sums of ``size`` are near equal.

    The three names are columns. Rows of one group share a shard, unless the group holds a
    boundary and keeping it whole would put that further off than the tolerance. The order
    looks random but is the same each time; rows that agree in group and id are ordered among
    themselves at will, and stay together. A null group or id counts as a value, a null size as 0.
    Shards can be empty if there are few rows. ``table`` is read more than once and must not
    change meanwhile.
    """
    keyed = pack(table, key=sort_key(F.col(f"`{group}`"), F.col(f"`{identifier}`")),
                 size=F.coalesce(F.col(f"`{size}`").cast("long"), F.lit(0)))
    cell, places = histogram(stored(keyed.select("key", "size")), shards, tolerance, range_rows)
    located = table.sparkSession.createDataFrame(places, "cell string, shard int, before long")
    within = F.row_number().over(Window.partitionBy("cell").orderBy("key"))
    placed = keyed.withColumn("cell", cell).join(F.broadcast(located), "cell") \
        .select("row", "shard", (F.col("before") + within - 1).alias("slot"))
    return unpack(placed, shard=F.col("shard"), slot=F.col("slot"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document under ``root`` in one of eight shards of nearly equal bytes, equal texts side by side.

    A document's size is its text's UTF-8 bytes and one for its end; a null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    sized = read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"))
    return shard_evenly(sized, "group", "doc_id", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
