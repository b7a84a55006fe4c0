"""Continuously updated latest rating per (viewer, movie) from a rating stream.

Each micro-batch is reduced by itself to the greatest packed (time, star) value of each key,
"latest, then higher star". No state is kept between batches, so memory does not grow with the
number of keys. A late row older than the kept one and exact repeats change nothing, and no
watermark is needed: no valid row is dropped for lateness.

A micro-batch upserts its keys into a merge-on-read table: its
rows go to their own ``batch=<id>`` folder, written with overwrite, so a batch
replayed after a restart replaces its own output instead of adding to it.
Readers take, per key, the greatest packed value over all batches, which is the
current row; ``compact_latest_ratings`` keeps that cheap. The query's checkpoint holds the source
offsets, so a restart resumes exactly where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.operators.ratings import is_valid_rating
from reckon.sources.tables import SCHEMAS

_STAR_BITS = 3


def _packed():
    return F.shiftleft(F.col("rated_at"), _STAR_BITS).bitwiseOR(F.col("rating").cast("bigint"))


def start_latest_ratings(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                         files_per_trigger: int = 100, available_now: bool = True):
    """Start the streaming query that keeps ``table_dir`` up to date from the Parquet files under ``source``.

    Returns the running ``StreamingQuery``. With ``available_now`` the query
    processes everything present and stops; otherwise it keeps running.
    """
    reader = spark.readStream.schema(SCHEMAS["ratings"]).option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isfile(source):
        # a single file is read through a one-name glob, so the file source treats its folder as the base
        source = os.path.join(os.path.dirname(source), "{" + os.path.basename(source) + "}")
    stream = reader.parquet(source)
    changes = stream.filter(is_valid_rating()).select("user_id", "movie_id", _packed().alias("packed"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("user_id", "movie_id").agg(F.max("packed").alias("packed"))
        latest.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch={batch_id}"))

    writer = changes.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_latest_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current latest-ratings table: (user_id, movie_id, rating, rated_at)."""
    changes = spark.read.schema("user_id bigint, movie_id bigint, packed bigint, batch bigint").parquet(table_dir)
    current = changes.groupBy("user_id", "movie_id").agg(F.max("packed").alias("packed"))
    return current.select(
        "user_id", "movie_id",
        F.col("packed").bitwiseAND((1 << _STAR_BITS) - 1).cast("int").alias("rating"),
        F.shiftright(F.col("packed"), _STAR_BITS).alias("rated_at"))


def compact_latest_ratings(spark: SparkSession, table_dir: str, out_dir: str) -> DataFrame:
    """Write the current table once as plain Parquet under ``out_dir`` and return it."""
    read_latest_ratings(spark, table_dir).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)
