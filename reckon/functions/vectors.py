"""Vector expressions on array columns.

Small fixed-width vectors (embedding width 8 by default) are written as unrolled
element expressions, so they stay inside whole-stage code generation instead of
interpreted array lambdas.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def formula_component(x: Column, t: int, f: int) -> Column:
    """Element f of the formula vector E_t(x)[f] = (((x·(2f+1) + t) mod 17) − 8) / 8.

    Formula vectors stand in for trained embedding tables where a job must be
    checkable against exact values: they are deterministic, cheap and cover both
    signs.
    """
    return (F.pmod(x.cast("bigint") * F.lit(2 * f + 1) + F.lit(t), F.lit(17)) - F.lit(8)) / F.lit(8.0)


def formula_vector(x: Column, t: int, dim: int = 8) -> Column:
    """The formula vector E_t(x) as ``array<double>``."""
    return F.array(*[formula_component(x, t, f) for f in range(dim)])


def components(vec: Column, dim: int) -> list[Column]:
    """The first ``dim`` elements of an array column, 0-based."""
    return [vec.getItem(i) for i in range(dim)]


def dot(a: list[Column], b: list[Column]) -> Column:
    """Sum of element products of two equally long component lists."""
    return reduce(lambda acc, c: acc + c, [x * y for x, y in zip(a, b)])


def array_dot(a: Column, b: Column, dim: int) -> Column:
    """Dot product of two array columns of width ``dim``."""
    return dot(components(a, dim), components(b, dim))


def sum_of_squares(a: list[Column]) -> Column:
    return reduce(lambda acc, c: acc + c, [x * x for x in a])


def zero_vector(dim: int) -> Column:
    return F.array(*[F.lit(0.0)] * dim)


def l2_normalize(vec: Column, dim: int, epsilon: float = 1e-12) -> Column:
    """v / sqrt(max(Σv², ε)); a zero vector stays zero."""
    parts = components(vec, dim)
    norm = F.sqrt(F.greatest(sum_of_squares(parts), F.lit(epsilon)))
    return F.array(*[p / norm for p in parts])


def l2_normalize_any(vec: Column, epsilon: float = 1e-12) -> Column:
    """As ``l2_normalize`` for arrays of any width (interpreted lambdas)."""
    sq = F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x)
    norm = F.sqrt(F.greatest(sq, F.lit(epsilon)))
    return F.transform(vec, lambda x: x / norm)
