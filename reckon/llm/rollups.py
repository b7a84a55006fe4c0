"""Token totals by source, language and tokenizer, kept up to date by signed changes.

An inserted document adds its tokens, a deleted one takes them off, and a new count of an old
document adds the difference. Totals are sums, so a batch of changes is summed by itself and
stored under its batch id, and the corpus is never counted again. Committing a batch once more,
after a lost executor or a repeated job, replaces its own sums and changes no total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm import bpe
from reckon.llm.frames import read, stored
from reckon.session import new_run_dir

KEYS = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, batch string"


def changes(counts: DataFrame, tokenizer: str, before: Column | None = None, after: Column | None = None) -> DataFrame:
    """Signed changes of documents with ``source`` and ``lang``.

    ``before`` and ``after`` are a document's token counts; null means that it wasn't there or
    is gone. So an insert has ``after`` alone, a delete ``before`` alone, a new count both.
    """
    before = F.lit(None).cast("long") if before is None else before
    after = F.lit(None).cast("long") if after is None else after
    return counts.select(
        F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
        F.lit(tokenizer).alias("tokenizer"),
        (after.isNotNull().cast("long") - before.isNotNull().cast("long")).alias("documents"),
        (F.coalesce(after, F.lit(0)) - F.coalesce(before, F.lit(0))).cast("long").alias("tokens"))


def commit(batch: DataFrame, rollup: str, batch_id: str) -> None:
    """Store the sums of a batch of changes in the folder ``rollup``, in place of an earlier try of the same batch.

    Every row counts, repeated ones too; null keys are groups of their own.
    """
    sums = batch.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.withColumn("batch", F.lit(batch_id)).write.partitionBy("batch").mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").parquet(rollup)


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Documents and tokens of each source, language and tokenizer after all committed batches."""
    return spark.read.schema(SCHEMA).parquet(rollup).groupBy(*KEYS) \
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of the documents under ``root`` after loading, counting and take-downs.

    Documents are inserted with an estimate of four characters a token, so that totals are there
    at once. The exact counts revise them, and documents labelled toxic are deleted.
    """
    documents = read(spark, root, "documents").select("doc_id", "text", "source", "lang")
    counted = bpe.encode(documents, bpe.vocabulary(spark)).select(
        "doc_id", "source", "lang", F.ceil(F.coalesce(F.length("text"), F.lit(0)) / 4).alias("estimate"),
        F.size("token_ids").cast("long").alias("exact"))
    counted = stored(counted)
    toxic = read(spark, root, "labels").where("toxic = 1").select("doc_id").distinct()
    rollup, name = new_run_dir(spark, "token_totals"), bpe.VOCABULARY
    commit(changes(counted, name, after=F.col("estimate")), rollup, "load")
    commit(changes(counted, name, before=F.col("estimate"), after=F.col("exact")), rollup, "count")
    commit(changes(counted.join(toxic, "doc_id", "left_semi"), name, before=F.col("exact")), rollup, "take-down")
    return totals(spark, rollup)
