"""Helpers that keep a caller's columns apart from an operator's own."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.session import checkpoint_dir

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def stored(table: DataFrame) -> DataFrame:
    """``table`` written once as compressed Parquet beside the session's checkpoints and read back.

    Later steps read the file instead of computing the rows again, also after a lost executor.
    """
    spark = table.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def pack(table: DataFrame, **own: Column) -> DataFrame:
    """The rows of ``table`` as one column ``row``, beside the named columns of an operator."""
    return table.select(F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("row"),
                        *[column.alias(name) for name, column in own.items()])


def unpack(packed: DataFrame, **results: Column) -> DataFrame:
    """The packed rows' columns, followed by ``results``; a result replaces a column of its name."""
    taken = {name.lower() for name in results}
    own = [F.col("row").getField(f.name).alias(f.name) for f in packed.schema["row"].dataType.fields
           if f.name.lower() not in taken]
    return packed.select(*own, *[column.alias(name) for name, column in results.items()])


def row_key(identifier: Column, text: Column) -> Column:
    """Orders rows by id, nulls first, then by text.

    Rows that agree in both are one document to an operator: all of them get the same result.
    """
    return F.struct(identifier.alias("id"), F.xxhash64(text).alias("text"))
