"""Seeded embedding tables built on executors.

``init_embedding_tables`` turns a spec table ``(feature, table, vocab_size,
dim)`` into one random table per embedding name: features that name the same
table share it (a history column shares its item's table), and the shared
table is as large as the largest vocabulary among them. Every value is a normal
draw computed from H(seed, table, id, position), so the tables are the same on
any cluster and any partitioning, and no row is generated on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.functions.vectors import zero_vector

TWO_POW_60 = float(1 << 60)
ROWS_PER_PARTITION = 1_000_000
DEFAULT_STDDEV = 1e-4  # initial spread of embedding weights


def seeded_normal(seed: int, *keys) -> Column:
    """A standard normal draw (Box–Muller) from the MD5 of the ``:``-joined seed and keys.

    The digest's first and second 15 hex digits give the two uniforms, so one
    hash serves each value.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") if isinstance(k, Column) else F.lit(str(k))
                                                      for k in keys]))
    u1 = (F.conv(F.substring(digest, 1, 15), 16, 10).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_60)
    u2 = F.conv(F.substring(digest, 16, 15), 16, 10).cast("double") / F.lit(TWO_POW_60)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def table_sizes(specs: DataFrame) -> DataFrame:
    """One row per embedding table: its vocabulary (largest among its features) and width."""
    return (specs.groupBy("table")
            .agg(F.max("vocab_size").cast("bigint").alias("vocab_size"), F.max("dim").cast("int").alias("dim"),
                 F.array_sort(F.collect_set("feature")).alias("features")))


def init_embedding_tables(specs: DataFrame, seed: int = 2024, stddev: float = DEFAULT_STDDEV) -> DataFrame:
    """Rows ``(table, id, vector)`` for ids 0 … vocab_size − 1 of every table.

    The id range is generated by ``spark.range`` over all tables at once and cut
    into partitions of a fixed row count; each global row finds its table through
    a broadcast of the per-table offsets, whose size is the number of tables.
    """
    spark = specs.sparkSession
    # one row per table (bounded by the number of features): offsets are summed on the driver
    tables = sorted((r["table"], int(r["vocab_size"]), int(r["dim"])) for r in table_sizes(specs).collect())
    entries, start = [], 0
    for table, vocab, dim in tables:
        entries.append((table, dim, vocab, start))
        start += vocab
    total = start
    offsets = spark.createDataFrame(entries, "table string, dim int, vocab_size bigint, start bigint")
    parts = max(1, min(max(total, 1), max(math.ceil(total / ROWS_PER_PARTITION), spark.sparkContext.defaultParallelism)))
    ids = spark.range(0, total, numPartitions=parts).withColumnRenamed("id", "g")
    rows = ids.join(F.broadcast(offsets),
                    (F.col("g") >= F.col("start")) & (F.col("g") < F.col("start") + F.col("vocab_size")))
    local = (F.col("g") - F.col("start")).alias("id")
    vector = F.transform(F.sequence(F.lit(0), F.col("dim") - 1),
                         lambda k: seeded_normal(seed, F.col("table"), F.col("g") - F.col("start"), k) * stddev)
    return rows.select("table", local, vector.alias("vector"))


def lookup_vectors(rows: DataFrame, key: str, table: DataFrame, name: str, dim: int) -> DataFrame:
    """``rows`` with the vector of each ``key`` in column ``name``.

    The first column of ``table`` is the id, unique there, and ``vector`` its embedding. An id
    without a vector gets the zero vector, so the table decides values and never which rows stay.
    """
    vectors = table.select(F.col(table.columns[0]).alias(key), F.col("vector").alias(name))
    return rows.join(vectors, key, "left").withColumn(name, F.coalesce(name, zero_vector(dim)))
