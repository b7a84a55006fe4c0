"""Session settings and the shared folders a job writes to."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: adaptive execution (runtime broadcast choice, skew
# splitting, partition coalescing), UTC timestamps and Arrow transfer for the
# Python stages.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "8192",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_KEY = "reckon.output.dir"


def build_session(master: str = "local[*]", app: str = "reckon",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Jobs cut long lineages with ``DataFrame.checkpoint()``. The folder is the one
    already set on the context, else ``spark.checkpoint.dir`` (shared storage on a
    cluster), else a folder under the session's output root, which a cluster
    also keeps on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = os.path.join(output_root(spark), "_checkpoints", sc.applicationId)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def written(table: DataFrame) -> DataFrame:
    """``table`` computed once and read back from the folder of checkpoints; its size is known then, unlike a checkpoint's."""
    path = os.path.join(checkpoint_dir(table.sparkSession), f"table-{uuid.uuid4().hex}")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs publish their tables.

    ``reckon.output.dir`` when set, else the session's warehouse folder.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``.

    Runs never overwrite or delete earlier output.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(output_root(spark), job, f"{stamp}-{uuid.uuid4().hex[:8]}")


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Modules whose functions run inside Arrow tasks call this at import, so the
    tasks work on executors where the package is not installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def ship_package(spark: SparkSession) -> None:
    """Send this package's code to Python workers inside the tasks that use it.

    Functions and classes of the package are pickled by value with each task,
    so executors run the same code as the driver without the package being
    installed there and without staging any file. Jobs that run model code
    inside Arrow tasks call this before their first task.
    """
    import reckon
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(reckon)
