"""Readers for the workload's raw delimited-text formats.

- click logs: headerless tab-separated ``label, I1…I13, C1…C26``; an empty
  field is missing;
- rating tables: ``::``-separated ratings, users and movies files, the movies
  file in ISO-8859-1 (titles carry accented letters);
- labelled points: headerless comma-separated numeric features with the label
  last, optionally prefixed by a column of ones for an intercept.

Every reader declares its schema, so files are split across tasks and never
scanned twice to infer types; the result is an ordinary DataFrame that the
ingest jobs validate and publish.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reckon.sources.tables import DENSE_COLS, SPARSE_COLS

RATING_SEP = "::"
MOVIES_ENCODING = "ISO-8859-1"


def click_log_schema(n_dense: int = len(DENSE_COLS), n_sparse: int = len(SPARSE_COLS)) -> T.StructType:
    return T.StructType([T.StructField("label", T.IntegerType()),
                         *[T.StructField(f"i{i}", T.LongType()) for i in range(1, n_dense + 1)],
                         *[T.StructField(f"c{i}", T.StringType()) for i in range(1, n_sparse + 1)]])


def read_click_log(spark: SparkSession, path: str, n_dense: int = len(DENSE_COLS),
                   n_sparse: int = len(SPARSE_COLS)) -> DataFrame:
    """A headerless tab-separated click log; empty fields are null."""
    return (spark.read.schema(click_log_schema(n_dense, n_sparse))
            .option("sep", "\t").option("header", "false").option("mode", "PERMISSIVE")
            .option("emptyValue", None).option("nullValue", "")
            .csv(path))


RATINGS_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
                               T.StructField("rating", T.IntegerType()), T.StructField("rated_at", T.LongType())])
USERS_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("gender", T.StringType()),
                             T.StructField("age", T.IntegerType()), T.StructField("occupation", T.IntegerType()),
                             T.StructField("zip_code", T.StringType())])
MOVIES_SCHEMA = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("title", T.StringType()),
                              T.StructField("genres", T.StringType())])


def _double_colon(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8") -> DataFrame:
    # quotes are literal characters in these files (titles such as "Name, The" or with quote marks)
    return (spark.read.schema(schema).option("sep", RATING_SEP).option("header", "false")
            .option("quote", "").option("encoding", encoding).option("nullValue", "")
            .csv(path))


def read_rating_tables(spark: SparkSession, folder: str, ratings: str = "ratings.dat", users: str = "users.dat",
                       movies: str = "movies.dat") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(ratings, viewers, movies) from ``::``-separated files; zip codes stay strings."""
    return (_double_colon(spark, os.path.join(folder, ratings), RATINGS_SCHEMA),
            _double_colon(spark, os.path.join(folder, users), USERS_SCHEMA),
            _double_colon(spark, os.path.join(folder, movies), MOVIES_SCHEMA, MOVIES_ENCODING))


def read_labeled_csv(spark: SparkSession, path: str, names: list[str], label: str,
                     intercept: bool = False) -> DataFrame:
    """Headerless numeric features named ``names`` followed by the integer ``label``.

    With ``intercept`` a leading column ``ones`` = 1.0 is added for models that
    fold the bias into the weights.
    """
    schema = T.StructType([*[T.StructField(n, T.DoubleType()) for n in names], T.StructField(label, T.IntegerType())])
    df = spark.read.schema(schema).option("header", "false").csv(path)
    return df.select(F.lit(1.0).alias("ones"), *df.columns) if intercept else df
