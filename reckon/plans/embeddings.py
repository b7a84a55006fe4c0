"""Embedding-table jobs over the click log's categorical features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.operators.embeddings import init_embedding_tables
from reckon.plans.clicks import feature_profile
from reckon.plans.common import load
from reckon.sources.tables import SCHEMAS, SPARSE_COLS, check_schema

EMBEDDING_SEED = 2024


def click_embedding_specs(spark: SparkSession, root: str, shared: dict[str, str] | None = None) -> DataFrame:
    """``(feature, table, vocab_size, dim)`` for every categorical click feature.

    ``shared`` maps a feature to the table it borrows; every other feature gets
    a table of its own name.
    """
    raw = check_schema(load(spark, root, "click_log"), SCHEMAS["click_log"])
    profile = feature_profile(raw, SPARSE_COLS)
    table = F.col("feature")
    for feature, target in (shared or {}).items():
        table = F.when(F.col("feature") == feature, F.lit(target)).otherwise(table)
    return profile.select("feature", table.alias("table"), "vocab_size", F.col("embed_dim").alias("dim"))


def click_embedding_tables(spark: SparkSession, root: str) -> DataFrame:
    """One seeded 8-wide random table per categorical click feature: ``(table, id, vector)``."""
    return init_embedding_tables(click_embedding_specs(spark, root), seed=EMBEDDING_SEED)
