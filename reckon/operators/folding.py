"""Vectors for entities that a fitted factorization has not seen.

With the other side's vectors held fixed, an entity's best vector solves a small linear system
that only its own ratings enter: (Σ q·qᵀ + n·λ·I) p = Σ r·q. The sums are plain aggregates, so a
very active entity is summed in many tasks first, and only one row per entity is solved in Arrow
batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.session import ship_with_tasks

ship_with_tasks(__name__)


def fold_in(ratings: DataFrame, entity: str, other: str, known: DataFrame, dim: int, penalty: float) -> DataFrame:
    """(``entity``, vector, n_ratings): per entity the minimum of Σ [(rating − p·q)² + ``penalty``·‖p‖²].

    ``known`` holds (``other``, vector) with ``dim`` numbers each. Ratings of unknown others do
    not count; entities without any other ratings get no row.
    """
    joined = ratings.select(entity, other, "rating").join(known.select(other, F.col("vector").alias("_q")), other)
    q = [F.col("_q")[i] for i in range(dim)]
    pairs = [(i, j) for i in range(dim) for j in range(i, dim)]
    sums = joined.groupBy(entity).agg(F.array(*[F.sum(q[i] * q[j]) for i, j in pairs]).alias("products"),
                                      F.array(*[F.sum(F.col("rating") * x) for x in q]).alias("weighted"),
                                      F.count("*").alias("n_ratings"))
    rows, columns = np.array(pairs).T

    @F.pandas_udf("array<double>")
    def solve(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for products, weighted, n in parts:
            system = np.zeros((len(n), dim, dim))
            if len(n):
                system[:, rows, columns] = system[:, columns, rows] = np.stack(products.to_numpy())
                system += n.to_numpy()[:, None, None] * penalty * np.eye(dim)
                yield pd.Series(list(np.linalg.solve(system, np.stack(weighted.to_numpy())[:, :, None])[:, :, 0]))
            else:
                yield pd.Series([], dtype=object)

    return sums.select(entity, solve("products", "weighted", "n_ratings").alias("vector"), "n_ratings")


def unit(vector: Column) -> Column:
    """``vector`` divided by its length, which counts as 1e-6 at least."""
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)
    return F.transform(vector, lambda x: x / F.sqrt(F.greatest(squares, F.lit(1e-12))))
