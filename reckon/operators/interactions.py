"""Field-embedding interactions written as column expressions.

A row carries one vector per field (user, movie, occupation, ...). The
interactions of factorization and product networks (pairwise inner products,
kernel outer products, the bi-interaction vector, pooled pair products and cross
layers) are then plain arithmetic on the vector components. Widths are small
and fixed, so every component is its own expression and the whole projection
stays inside generated code; intermediate results are projected once and
referenced by name, so expression trees stay small.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.functions.vectors import components


def _sum(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def field_pairs(fields: list[str]) -> list[tuple[str, str]]:
    """Pairs i < j in field order (row-major)."""
    return list(combinations(fields, 2))


def pair_inner_products(df: DataFrame, fields: list[str], dim: int, names: list[str]) -> DataFrame:
    """e_i·e_j for every field pair, one column per pair."""
    exprs = []
    for (a, b), name in zip(field_pairs(fields), names):
        exprs.append(_sum([x * y for x, y in zip(components(F.col(a), dim), components(F.col(b), dim))]).alias(name))
    return df.select("*", *exprs)


def pair_outer_products(df: DataFrame, fields: list[str], dim: int, kernels: list[list[list[float]]],
                        names: list[str]) -> DataFrame:
    """Σ_a Σ_b e_j[a]·W_n[a][b]·e_i[b] for pair n = (i, j), W_n given as nested lists."""
    exprs = []
    for n, ((fi, fj), name) in enumerate(zip(field_pairs(fields), names)):
        ei, ej = components(F.col(fi), dim), components(F.col(fj), dim)
        terms = []
        for a in range(dim):
            row = [ei[b] * F.lit(kernels[n][a][b]) for b in range(dim) if kernels[n][a][b] != 0]
            if row:
                terms.append(ej[a] * _sum(row))
        exprs.append((_sum(terms) if terms else F.lit(0.0)).alias(name))
    return df.select("*", *exprs)


def bi_interaction(df: DataFrame, fields: list[str], dim: int, name: str) -> DataFrame:
    """½[(Σ_i e_i)² − Σ_i e_i²] element by element."""
    vecs = [components(F.col(f), dim) for f in fields]
    out = []
    for k in range(dim):
        s = _sum([v[k] for v in vecs])
        sq = _sum([v[k] * v[k] for v in vecs])
        out.append((s * s - sq) * F.lit(0.5))
    return df.select("*", F.array(*out).alias(name))


def pair_product_pools(df: DataFrame, fields: list[str], dim: int, mean_name: str, max_name: str) -> DataFrame:
    """Element-wise mean and max of e_i ⊙ e_j over all field pairs."""
    pairs = field_pairs(fields)
    prods = [[x * y for x, y in zip(components(F.col(a), dim), components(F.col(b), dim))] for a, b in pairs]
    means = [_sum([p[k] for p in prods]) / F.lit(float(len(pairs))) for k in range(dim)]
    maxes = [F.greatest(*[p[k] for p in prods]) if len(pairs) > 1 else prods[0][k] for k in range(dim)]
    return df.select("*", F.array(*means).alias(mean_name), F.array(*maxes).alias(max_name))


def cross_layers(df: DataFrame, fields: list[str], dim: int, weights: list[list[float]],
                 biases: list[list[float]], name: str) -> DataFrame:
    """x_{l+1} = x_0·(x_lᵀw_l) + b_l + x_l over the concatenated field vectors.

    Each layer's projection x_lᵀw_l and its output components are projected as
    named columns before the next layer reads them.
    """
    x0 = [c for f in fields for c in components(F.col(f), dim)]
    width = len(x0)
    base = df.select("*", *[c.alias(f"_x0_{k}") for k, c in enumerate(x0)])
    current = [f"_x0_{k}" for k in range(width)]
    helper = list(current)
    for layer, (w, b) in enumerate(zip(weights, biases)):
        proj = _sum([F.col(c) * F.lit(w[k]) for k, c in enumerate(current) if w[k] != 0])
        base = base.withColumn(f"_p{layer}", proj)
        nxt = [f"_x{layer + 1}_{k}" for k in range(width)]
        base = base.select("*", *[(F.col(f"_x0_{k}") * F.col(f"_p{layer}") + F.lit(b[k]) + F.col(current[k])).alias(nxt[k])
                                  for k in range(width)])
        helper += [f"_p{layer}", *nxt]
        current = nxt
    return base.withColumn(name, F.array(*[F.col(c) for c in current])).drop(*helper)


def attend_pairs(fields: list[str], weights: list[list[float]], outputs: list[float], dim: int) -> list[Column]:
    """Softmax ``weights`` of all field pairs and the ``pooled`` sum of their element-wise products.

    A pair product x scores Σ_a outputs[a]·max(0, Σ_f x[f]·weights[f][a]).
    """
    vectors = [components(F.col(c), dim) for c in fields]
    products = [[a * b for a, b in zip(x, y)] for x, y in combinations(vectors, 2)]
    scores = [sum((F.lit(float(out)) * F.greatest(F.lit(0.0), sum((v * F.lit(float(weights[f][a]))
                                                                    for f, v in enumerate(x)), F.lit(0.0)))
                   for a, out in enumerate(outputs)), F.lit(0.0)) for x in products]
    top = F.greatest(*scores)
    shares = [F.exp(s - top) for s in scores]
    total = sum(shares[1:], shares[0])
    pooled = [sum((s * x[f] for s, x in zip(shares, products)), F.lit(0.0)) / total for f in range(dim)]
    return [F.array(*[s / total for s in shares]).alias("weights"), F.array(*pooled).alias("pooled")]
