"""reckon: recommendation-data jobs on Spark.

The package turns rating and click logs into training tables, computes user and
item similarities, recommends unseen items, fits a click model, and evaluates the results. Every job is a DataFrame plan that Spark
partitions and shuffles; Python runs only inside Arrow batches where the built-in
expressions cannot state the computation.

Layout:

- ``sources``   readers with declared schemas and the ingest jobs
- ``functions`` column expressions (hashing, vectors, arrays, rounding)
- ``operators`` reusable DataFrame operators (ratings, keys, sequences,
  encoders, sampling, similarity, collaborative filtering, metrics)
- ``llm``       operators that prepare text corpora
- ``plans``     the named jobs, each a function of ``(spark, root)``
- ``streaming`` the continuously updated latest-ratings table
"""

__version__ = "0.1.0"
