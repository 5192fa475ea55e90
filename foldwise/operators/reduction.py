"""Principal component and Fisher discriminant analysis over a features array column.

The pass over rows computes means and scatter matrices (per class for LDA) as per-partition
NumPy partial sums reduced by Spark; only the d x d eigenproblem runs on the driver. Scores are column arithmetic with literal
coefficients, so projecting costs one projection of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.partials import as_arrays, matrix, reduce_partials

LDA_COMPONENTS = 3


def _x(features: str, j: int) -> Column:
    return F.col(features)[j]


def feature_count(df: DataFrame, features: str = "features") -> int:
    first = df.select(F.size(features).alias("d")).first()
    if first is None:
        raise ValueError("empty input")
    return first["d"]


def scatter_matrices(df: DataFrame, features: str = "features", label: str | None = None
                     ) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """{class (0 without ``label``): (count, mean vector, centred scatter matrix)}.

    Two passes of per-partition NumPy partial sums: the means, then the scatter about them, so
    the result is as accurate as a two-pass covariance. Only d x d sums per class are collected.
    """
    cols = [features] + ([label] if label else [])
    data = df.select(*cols)

    def keys_of(pdf):
        return pdf[label].to_numpy() if label else np.zeros(len(pdf), dtype=np.int64)

    def sums(pdf):
        x = matrix(pdf[features])
        if not len(x):
            return {}
        k = keys_of(pdf)
        return {(int(c),): np.concatenate([[float((k == c).sum())], x[k == c].sum(axis=0)]) for c in np.unique(k)}

    totals = as_arrays(reduce_partials(data, sums, 1), 1)
    means = {key[0]: (int(a[0]), a[1:] / a[0]) for key, a in totals.items()}

    def scatter(pdf):
        x = matrix(pdf[features])
        if not len(x):
            return {}
        k = keys_of(pdf)
        out = {}
        for c in np.unique(k):
            xc = x[k == c] - means[int(c)][1]
            out[(int(c),)] = (xc.T @ xc).ravel()
        return out

    d = len(next(iter(means.values()))[1]) if means else 0
    sc = as_arrays(reduce_partials(data, scatter, 1), 1)
    return {c: (n, mu, sc[(c,)].reshape(d, d)) for c, (n, mu) in means.items()}


def mean_and_covariance(df: DataFrame, features: str = "features", d: int | None = None):
    """Row count, mean vector and sample covariance matrix of the features."""
    stats = scatter_matrices(df, features)
    if not stats:
        raise ValueError("empty input")
    n, mean, scatter = stats[0]
    return n, mean, scatter / max(n - 1, 1)


def covariance_pairs(df: DataFrame, names: Sequence[str], features: str = "features") -> DataFrame:
    """(feature_a, feature_b, covariance) for every unordered pair, diagonal included."""
    _, _, cov = mean_and_covariance(df, features)
    d = len(names)
    rows = [(names[i], names[j], float(cov[i, j])) for i in range(d) for j in range(i, d)]
    return df.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, covariance double")


def _fix_signs(vectors: np.ndarray) -> np.ndarray:
    """Make each column's entry of largest magnitude positive (the first such entry on ties)."""
    out = vectors.copy()
    for k in range(out.shape[1]):
        j = int(np.argmax(np.abs(out[:, k])))
        if out[j, k] < 0:
            out[:, k] = -out[:, k]
    return out


@dataclass
class PCAModel:
    mean: list[float]
    eigenvalues: list[float]
    components: list[list[float]]  # d x m, column k is axis k

    @property
    def ratios(self) -> list[float]:
        total = float(np.sum(self.eigenvalues))
        return [v / total if total else 0.0 for v in self.eigenvalues]

    @property
    def n_components(self) -> int:
        return len(self.components[0]) if self.components else 0

    def scores(self, features: str = "features") -> Column:
        return projection(features, self.mean, self.components)


def select_components(ratios: Sequence[float]) -> int:
    """Components whose ratio is strictly above the mean ratio, at least one."""
    mean_ratio = float(np.mean(ratios))
    return max(1, int(sum(1 for r in ratios if r > mean_ratio)))


def pca_spectrum(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors of a covariance matrix, signs fixed."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    return vals[order], _fix_signs(vecs[:, order])


def fit_pca(df: DataFrame, features: str = "features", n_components: int | None = None) -> PCAModel:
    """Centred, unwhitened PCA keeping the components above the mean variance ratio by default."""
    _, mean, cov = mean_and_covariance(df, features)
    vals, vecs = pca_spectrum(cov)
    total = vals.sum()
    ratios = vals / total if total else np.zeros_like(vals)
    m = select_components(ratios) if n_components is None else n_components
    return PCAModel(mean=mean.tolist(), eigenvalues=vals.tolist(), components=vecs[:, :m].tolist())


def projection(features: str, mean: Sequence[float], axes: Sequence[Sequence[float]]) -> Column:
    """Array of (x - mean) . axis_k, as literal column arithmetic."""
    d = len(mean)
    m = len(axes[0]) if len(axes) else 0
    centred = [_x(features, j) - F.lit(float(mean[j])) for j in range(d)]
    scores = []
    for k in range(m):
        terms = [centred[j] * F.lit(float(axes[j][k])) for j in range(d) if axes[j][k] != 0.0]
        total = terms[0] if terms else F.lit(0.0)
        for t in terms[1:]:
            total = total + t
        scores.append(total)
    return F.array(*scores)


# ---------------------------------------------------------------- discriminant analysis

def class_moments(df: DataFrame, label: str = "class_code", features: str = "features") -> dict:
    """Per class: count, mean vector and population covariance."""
    return {c: (n, mu, sc / n) for c, (n, mu, sc) in scatter_matrices(df, features, label).items()}


def class_scatter(df: DataFrame, names: Sequence[str], label: str = "class_code",
                  features: str = "features") -> DataFrame:
    """Per (class, feature): class rows, share of all rows, mean and population variance."""
    stats = scatter_matrices(df, features, label)
    total = sum(n for n, _, _ in stats.values())
    rows = [(int(c), name, int(n), n / total, float(mu[j]), float(sc[j, j] / n))
            for c, (n, mu, sc) in sorted(stats.items()) for j, name in enumerate(names)]
    return df.sparkSession.createDataFrame(rows, "class_code int, feature string, n_rows bigint, share double, "
                                                 "mean double, var_pop double")


@dataclass
class LDAModel:
    mean: list[float]
    axes: list[list[float]]  # d x m
    ratios: list[float]

    @property
    def n_components(self) -> int:
        return len(self.ratios)

    def scores(self, features: str = "features") -> Column:
        return projection(features, self.mean, self.axes)


def lda_from_moments(moments: dict, n_components: int = LDA_COMPONENTS, tol: float = 1e-10) -> LDAModel:
    """Fisher axes from per-class (count, mean, population covariance).

    Solves Sb w = lambda Sw w with w' Sw w = 1, where Sw is the pooled within-class covariance
    (scatter / (n - K)) and Sb = sum_c (n_c / n)(mu_c - mu)(mu_c - mu)'. Directions in which Sw
    is singular are left out.
    """
    k = len(moments)
    if k < 2:
        raise ValueError("discriminant analysis needs at least two classes")
    stats = [moments[c] for c in sorted(moments)]
    n = sum(s[0] for s in stats)
    d = len(stats[0][1])
    mu = sum(s[0] * s[1] for s in stats) / n
    sw = sum(s[0] * s[2] for s in stats) / max(n - k, 1)
    sb = sum((s[0] / n) * np.outer(s[1] - mu, s[1] - mu) for s in stats)
    vals, vecs = np.linalg.eigh(sw)
    keep = vals > tol * max(vals.max(), 0.0)
    whiten = vecs[:, keep] / np.sqrt(vals[keep])
    lam, u = np.linalg.eigh(whiten.T @ sb @ whiten)
    order = np.argsort(lam)[::-1]
    lam, u = lam[order], u[:, order]
    cap = min(d, k - 1)
    m = cap if n_components is None or n_components <= 0 or n_components > cap else n_components
    w = _fix_signs(whiten @ u[:, :m])
    top = lam[:cap].sum()
    ratios = (lam[:m] / top if top else np.zeros(m)).tolist()
    return LDAModel(mean=mu.tolist(), axes=w.tolist(), ratios=ratios)


def fit_lda(df: DataFrame, label: str = "class_code", features: str = "features",
            n_components: int = LDA_COMPONENTS) -> LDAModel:
    return lda_from_moments(class_moments(df, label, features), n_components)
