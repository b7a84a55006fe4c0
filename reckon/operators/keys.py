"""Dense positions in a total order without gathering rows into one partition.

A window ``row_number()`` with no partition key sends every row to one task. Here
the rows are range-partitioned on the sort key, numbered inside each partition,
and shifted by the row counts of the partitions before them. Only one count per
partition reaches the driver. The numbered table is checkpointed first: range
bounds come from a sample, and the offsets must describe exactly the partitions
they are added to, also after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reckon.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _as_order(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dense_index(df: DataFrame, order: list, name: str = "index", start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start + position of the row in the order given by ``order``.

    ``order`` is a list of column names or sort expressions; it should be unique
    per row, else tied rows are numbered in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    sort = _as_order(order)
    ranged = df.repartitionByRange(partitions, *sort) if partitions else df.repartitionByRange(*sort)
    numbered = (ranged.sortWithinPartitions(*sort)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = sorted(numbered.groupBy(pid.alias("_pid")).count().collect())
    offsets, running = [], start
    for row in counts:
        offsets.append((int(row["_pid"]), running))
        running += int(row["count"])
    if not offsets:
        return numbered.withColumn(name, F.lit(None).cast("bigint")).drop("_mid")
    offset_df = spark.createDataFrame(offsets, "_pid bigint, _offset bigint")
    local = F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    return (numbered.withColumn("_pid", pid)
            .join(F.broadcast(offset_df), "_pid")
            .withColumn(name, F.col("_offset") + local)
            .drop("_pid", "_offset", "_mid"))


def encode_distinct(values: DataFrame, key_cols: list[str], value_col: str, name: str,
                    start: int = 0) -> DataFrame:
    """Number the distinct ``value_col`` values within each group of ``key_cols`` by ascending value.

    Returns the distinct (keys, value) rows with ``name`` = start + position within
    the group and ``offset`` = position of the group's first value over all groups
    (the block start when the groups are laid side by side, as in one-hot vectors).
    """
    distinct = values.select(*key_cols, value_col).distinct()
    numbered = dense_index(distinct, [*key_cols, value_col], name="_global")
    first = numbered.groupBy(*key_cols).agg(F.min("_global").alias("offset"))
    return (numbered.join(first, key_cols)
            .withColumn(name, (F.col("_global") - F.col("offset") + F.lit(start)).cast("int"))
            .drop("_global"))


def running_sum(df: DataFrame, group: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` before this one by ``order``.

    A group may span many tasks: each range of rows is summed by itself and shifted by the
    totals of the group's earlier ranges.
    """
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(group, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy(group, "_part").agg(F.sum(value).alias("_total"))
    offsets = totals.select(group, "_part", F.sum("_total").over(
        Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"))
    local = F.sum(value).over(Window.partitionBy(group, "_part").orderBy(order)
                              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.withColumn(name, local).join(offsets, [group, "_part"])
            .withColumn(name, F.coalesce(name, F.lit(0)) + F.coalesce("_offset", F.lit(0))).drop("_part", "_offset"))
