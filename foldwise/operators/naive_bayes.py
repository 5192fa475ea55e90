"""Gaussian naive Bayes fitted from grouped moments.

One grouped aggregation gives count, mean and population variance per (group, class, feature);
the model of any union of groups (such as all folds but one) is merged on the driver with the
parallel variance formula, so every fold's model costs one pass over the rows in total. Scoring
joins a model table of one row per model (bounded by folds x classes x features) and evaluates
the joint log likelihood with higher-order array functions on the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.exprs import array_argmax

VAR_SMOOTHING = 1e-9


@dataclass
class GaussianNBModel:
    classes: list[int]
    priors: list[float]
    means: list[list[float]]      # K x d
    variances: list[list[float]]  # K x d, smoothing included
    epsilon: float


def group_moments(df: DataFrame, keys: Sequence[str], label: str = "class_code", features: str = "features",
                  d: int | None = None) -> dict:
    """{(keys..., class): (n, mean vector, population variance vector)} from one aggregation."""
    if d is None:
        d = df.select(F.size(features).alias("d")).first()["d"]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for j in range(d):
        aggs += [F.avg(F.col(features)[j]).alias(f"_m{j}"), F.var_pop(F.col(features)[j]).alias(f"_v{j}")]
    out = {}
    for r in df.groupBy(*keys, label).agg(*aggs).collect():
        out[tuple(r[k] for k in keys) + (r[label],)] = (
            r["_n"], np.array([r[f"_m{j}"] for j in range(d)]), np.array([r[f"_v{j}"] for j in range(d)]))
    return out


def merge(parts: Sequence[tuple]) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, mean and population variance of the union of groups."""
    n = sum(p[0] for p in parts)
    mean = sum(p[0] * p[1] for p in parts) / n
    m2 = sum(p[0] * (p[2] + (p[1] - mean) ** 2) for p in parts)
    return n, mean, m2 / n


def fit_from_moments(moments: dict, groups=None, smoothing: float = VAR_SMOOTHING) -> GaussianNBModel:
    """Model of the rows in ``groups`` (keys of ``moments`` minus the class; None for all)."""
    by_class: dict[int, list] = {}
    for key, stats in moments.items():
        if groups is None or key[:-1] in groups:
            by_class.setdefault(key[-1], []).append(stats)
    classes = sorted(by_class)
    merged = [merge(by_class[c]) for c in classes]
    overall = merge(merged)
    epsilon = smoothing * float(np.max(overall[2]))
    n = overall[0]
    return GaussianNBModel(
        classes=classes, priors=[m[0] / n for m in merged], means=[m[1].tolist() for m in merged],
        variances=[(m[2] + epsilon).tolist() for m in merged], epsilon=epsilon)


def fit(df: DataFrame, label: str = "class_code", features: str = "features",
        smoothing: float = VAR_SMOOTHING) -> GaussianNBModel:
    return fit_from_moments(group_moments(df, [], label, features), None, smoothing)


def fit_per_fold(df: DataFrame, folds: Sequence[int], fold_col: str = "fold", label: str = "class_code",
                 features: str = "features", smoothing: float = VAR_SMOOTHING) -> dict[int, GaussianNBModel]:
    """One model per fold f, fitted on the rows of every other fold, from one aggregation."""
    moments = group_moments(df, [fold_col], label, features)
    present = {k[0] for k in moments}
    return {f: fit_from_moments(moments, {(g,) for g in present if g != f}, smoothing) for f in folds}


MODEL_SCHEMA = T.StructType([
    T.StructField("_model", T.IntegerType(), False),
    T.StructField("_const", T.ArrayType(T.DoubleType()), False),
    T.StructField("_mu", T.ArrayType(T.ArrayType(T.DoubleType())), False),
    T.StructField("_iv", T.ArrayType(T.ArrayType(T.DoubleType())), False),
])


def model_row(key: int, m: GaussianNBModel, n_classes: int) -> tuple:
    """Per-class constants log prior - 0.5 * sum log(2 pi var), means and inverse variances.

    Classes absent from the training rows get a constant of -inf-like weight so they are never
    predicted; arrays are laid out by class code 0..n_classes-1.
    """
    d = len(m.means[0])
    const, mu, iv = [], [], []
    for c in range(n_classes):
        if c in m.classes:
            i = m.classes.index(c)
            var = np.array(m.variances[i])
            const.append(math.log(m.priors[i]) - 0.5 * float(np.sum(np.log(2 * math.pi * var))))
            mu.append(list(m.means[i]))
            iv.append((1.0 / var).tolist())
        else:
            const.append(-1e300)
            mu.append([0.0] * d)
            iv.append([0.0] * d)
    return key, const, mu, iv


def joint_log_likelihood(features: str = "features") -> F.Column:
    """Array of jll_c = const_c - 0.5 * sum_j (x_j - mu_cj)^2 / var_cj over the joined model columns."""
    def per_class(c):
        sq = F.zip_with(F.zip_with(F.col(features), F.col("_mu")[c], lambda x, m: x - m), F.col("_iv")[c],
                        lambda dlt, iv: dlt * dlt * iv)
        return F.col("_const")[c] - F.lit(0.5) * F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(F.sequence(F.lit(0), F.size("_const") - 1), per_class)


def softmax(jll: F.Column) -> F.Column:
    top = F.array_max(jll)
    ex = F.transform(jll, lambda v: F.exp(v - top))
    total = F.aggregate(ex, F.lit(0.0), lambda a, v: a + v)
    return F.transform(ex, lambda v: v / total)


def score(df: DataFrame, models: dict[int, GaussianNBModel], n_classes: int, model_col: str | None = None,
          features: str = "features") -> DataFrame:
    """Add ``jll``, ``probability`` and ``predicted`` (lowest code on ties) to ``df``.

    ``model_col`` names the column choosing each row's model (such as its fold); without it the
    single model in ``models`` scores every row.
    """
    spark = df.sparkSession
    table = spark.createDataFrame([model_row(k, m, n_classes) for k, m in models.items()], MODEL_SCHEMA)
    key = F.col(model_col).cast("int") if model_col else F.lit(next(iter(models))).cast("int")
    # The model table has one row per model, a size fixed by folds x classes x features.
    joined = df.withColumn("_model", key).join(F.broadcast(table), "_model")
    jll = joined.withColumn("jll", joint_log_likelihood(features))
    return jll.withColumn("probability", softmax(F.col("jll"))).withColumn(
        "predicted", array_argmax(F.col("jll"))).drop("_model", "_const", "_mu", "_iv")


def parameters_frame(spark, m: GaussianNBModel, names: Sequence[str]) -> DataFrame:
    rows = []
    for i, c in enumerate(m.classes):
        for j, name in enumerate(names):
            rows.append((int(c), name, float(m.priors[i]), float(m.means[i][j]), float(m.variances[i][j])))
    return spark.createDataFrame(rows, "class_code int, feature string, prior double, mean double, variance double")
