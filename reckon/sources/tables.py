"""Declared schemas of the workload's tables and a checked Parquet reader."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

N_DENSE = 13
N_SPARSE = 26
DENSE_COLS = [f"i{i}" for i in range(1, N_DENSE + 1)]
SPARSE_COLS = [f"c{i}" for i in range(1, N_SPARSE + 1)]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "viewers": _schema(("user_id", T.LongType()), ("gender", T.StringType()), ("age", T.IntegerType()),
                       ("occupation", T.IntegerType()), ("zip_code", T.StringType()),
                       ("signup_at", T.TimestampNTZType())),
    "movies": _schema(("movie_id", T.LongType()), ("title", T.StringType()), ("genres", T.StringType())),
    "ratings": _schema(("user_id", T.LongType()), ("movie_id", T.LongType()), ("rating", T.IntegerType()),
                       ("rated_at", T.LongType())),
    "click_log": _schema(("label", T.IntegerType()),
                         *[(c, T.LongType()) for c in DENSE_COLS],
                         *[(c, T.StringType()) for c in SPARSE_COLS]),
    "exam_scores": _schema(("exam_1", T.DoubleType()), ("exam_2", T.DoubleType()), ("admitted", T.IntegerType())),
    "reviews": _schema(("review_id", T.LongType()), ("text", T.StringType()), ("sentiment", T.IntegerType())),
    "task_samples": _schema(("sample_id", T.LongType()), ("features", T.ArrayType(T.DoubleType())),
                            ("clicked", T.IntegerType()), ("finished", T.IntegerType()),
                            ("dwell_seconds", T.DoubleType())),
    "genre_vocab": _schema(("genre_id", T.LongType()), ("genre", T.StringType())),
    "panel_viewers": _schema(("user_id", T.LongType()), ("gender", T.StringType()), ("age", T.IntegerType()),
                             ("occupation", T.IntegerType())),
    "panel_ratings": _schema(("user_id", T.LongType()), ("movie_id", T.LongType()), ("rating", T.IntegerType()),
                             ("rated_at", T.LongType())),
    "viewer_vectors": _schema(("user_id", T.LongType()), ("vector", T.ArrayType(T.DoubleType()))),
    "movie_vectors": _schema(("movie_id", T.LongType()), ("vector", T.ArrayType(T.DoubleType()))),
    "click_scores": _schema(("impression_id", T.LongType()), ("model", T.StringType()), ("label", T.IntegerType()),
                            ("score", T.DoubleType())),
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it in a type that cannot be read as declared."""


def _compatible(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, (T.LongType, T.IntegerType)) and isinstance(actual, numeric):
        return True
    if isinstance(declared, T.DoubleType) and isinstance(actual, (T.FloatType, T.DecimalType) + numeric):
        return True
    if isinstance(declared, (T.TimestampType, T.TimestampNTZType)) and isinstance(
            actual, (T.TimestampType, T.TimestampNTZType)):
        return True
    if isinstance(declared, T.ArrayType) and isinstance(actual, T.ArrayType):
        return _compatible(actual.elementType, declared.elementType)
    return False


def check_schema(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Check ``df`` against ``declared`` and return it with exactly those columns and types.

    Widening casts (int to bigint, float to double) are applied; anything else
    raises ``SchemaMismatch``. Extra columns are dropped.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _compatible(actual[field.name], field.dataType):
            problems.append(f"{field.name}: {actual[field.name].simpleString()} is not "
                            f"{field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, checked: bool = True) -> DataFrame:
    """Read table ``name`` from folder ``root``; project tables are checked against their schema."""
    df = spark.read.parquet(table_path(root, name))
    if checked and name in SCHEMAS:
        df = check_schema(df, SCHEMAS[name])
    return df
