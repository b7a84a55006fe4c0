"""Logistic scoring and fitting on the exam table.

Scoring with fixed weights is column arithmetic plus one aggregate for the
summary. Fitting is Newton's method: each iteration is one distributed
aggregate of the gradient, the Hessian and the loss (sums over rows, combined
map-side), and only those few numbers reach the driver.
"""

from __future__ import annotations


import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.plans.common import load

CLIP = 1e-7  # probabilities are clipped to [1e-7, 1 − 1e-7] inside the log loss
FIXED_WEIGHTS = (-25.0, 0.2, 0.2)  # bias, exam_1, exam_2 of the fixed scoring model


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def log_loss_term(label: Column, p: Column, clip: float = CLIP) -> Column:
    pc = F.least(F.greatest(p, F.lit(clip)), F.lit(1.0 - clip))
    return -(label * F.log(pc) + (F.lit(1.0) - label) * F.log(F.lit(1.0) - pc))


def predict_and_evaluate_of(df: DataFrame, weights=FIXED_WEIGHTS, label: str = "admitted") -> DataFrame:
    """Probability and prediction (p ≥ 0.5) per row, with accuracy and log loss repeated on every row."""
    b, w1, w2 = weights
    scored = df.select("exam_1", "exam_2", label,
                       sigmoid(F.lit(b) + F.lit(w1) * F.col("exam_1") + F.lit(w2) * F.col("exam_2")).alias("probability"))
    scored = scored.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))
    summary = scored.agg(F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("accuracy"),
                         F.avg(log_loss_term(F.col(label), F.col("probability"))).alias("log_loss"))
    return scored.crossJoin(F.broadcast(summary))


def predict_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Score the exam rows with fixed logistic weights; report accuracy and log loss."""
    return predict_and_evaluate_of(load(spark, root, "exam_scores"))


PREDICT_AND_EVALUATE_SQL = f"""
WITH s AS (SELECT exam_1, exam_2, admitted, 1 / (1 + exp(-(-25 + 0.2 * exam_1 + 0.2 * exam_2))) AS probability
           FROM exam_scores),
p AS (SELECT *, CAST(probability >= 0.5 AS INTEGER) AS prediction FROM s),
m AS (SELECT avg(CAST(prediction = admitted AS DOUBLE)) AS accuracy,
             avg(-(admitted * ln(least(greatest(probability, {CLIP}), 1 - {CLIP}))
                   + (1 - admitted) * ln(1 - least(greatest(probability, {CLIP}), 1 - {CLIP})))) AS log_loss
      FROM p)
SELECT p.*, m.accuracy, m.log_loss FROM p CROSS JOIN m
"""


def _newton_sums(df: DataFrame, theta: np.ndarray, features: list[str], label: str) -> tuple[np.ndarray, np.ndarray, float, int]:
    x = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    z = sum((F.lit(float(t)) * xi for t, xi in zip(theta, x)), F.lit(0.0))
    p = sigmoid(z)
    y = F.col(label).cast("double")
    # log(1 + e^z) − y·z, written to stay finite for large |z|
    nll = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - y * z
    r = p - y
    wgt = p * (F.lit(1.0) - p)
    n = len(x)
    aggs = [F.sum(r * x[i]).alias(f"g{i}") for i in range(n)]
    aggs += [F.sum(wgt * x[i] * x[j]).alias(f"h{i}_{j}") for i in range(n) for j in range(i, n)]
    aggs += [F.sum(nll).alias("loss"), F.count(F.lit(1)).alias("n")]
    row = df.agg(*aggs).first()
    cnt = int(row["n"])
    g = np.array([row[f"g{i}"] for i in range(n)]) / cnt
    h = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            h[i, j] = h[j, i] = row[f"h{i}_{j}"] / cnt
    return g, h, row["loss"] / cnt, cnt


def fit_logistic(df: DataFrame, features: list[str], label: str, max_iter: int = 100,
                 loss_tol: float = 1e-12, grad_tol: float = 1e-10) -> tuple[np.ndarray, int, float]:
    """Unpenalized logistic regression by damped Newton steps.

    Stops at ``max_iter`` iterations, when the mean loss changes by less than
    ``loss_tol`` (relative), or when the gradient norm falls below ``grad_tol``.
    Returns (θ = [bias, weights…], iterations, mean log loss at θ).
    """
    data = df.select(*features, label).cache()
    theta = np.zeros(len(features) + 1)
    g, h, loss, _ = _newton_sums(data, theta, features, label)
    iterations = 0
    try:
        while iterations < max_iter and np.linalg.norm(g) >= grad_tol:
            step = np.linalg.solve(h + 1e-12 * np.eye(len(theta)), g)
            scale, accepted = 1.0, False
            while scale > 1e-8:
                cand = theta - scale * step
                g2, h2, loss2, _ = _newton_sums(data, cand, features, label)
                if loss2 <= loss + 1e-15:
                    accepted = True
                    break
                scale /= 2
            iterations += 1
            if not accepted:
                break
            change = abs(loss - loss2) / max(abs(loss), 1e-300)
            theta, g, h, loss = cand, g2, h2, loss2
            if change < loss_tol:
                break
    finally:
        data.unpersist()
    return theta, iterations, loss


def logistic_regression(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Fit the model and report parameters, iterations, training accuracy (p ≥ 0.5) and log loss."""
    theta, iterations, loss = fit_logistic(df, features, label)
    z = sum((F.lit(float(t)) * F.col(c) for t, c in zip(theta[1:], features)), F.lit(float(theta[0])))
    acc = df.agg(F.avg(((sigmoid(z) >= 0.5).cast("int") == F.col(label)).cast("double")).alias("a")).first()["a"]
    spark = df.sparkSession
    names = ["b"] + [f"w{i + 1}" for i in range(len(features))]
    row = [float(t) for t in theta] + [int(iterations), float(acc), float(loss)]
    schema = ", ".join(f"{n} double" for n in names) + ", iterations int, accuracy double, log_loss double"
    return spark.createDataFrame([tuple(row)], schema)


def logistic_regression_exam(spark: SparkSession, root: str) -> DataFrame:
    """Unpenalized logistic regression of admission on the two exam scores."""
    return logistic_regression(load(spark, root, "exam_scores"), ["exam_1", "exam_2"], "admitted")


