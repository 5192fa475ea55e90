import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators import reduction

POINTS = [(10, 1), (11, 3), (13, 4), (15, 9), (17, 8)]


def _frame(spark, labels=None):
    labels = labels or [0] * len(POINTS)
    return spark.createDataFrame([(i, [float(a), float(b)], c) for i, ((a, b), c) in enumerate(zip(POINTS, labels))],
                                 "scan_id long, features array<double>, class_code int")


def test_pca_hand_case(spark):
    df = _frame(spark)
    m = reduction.fit_pca(df)
    assert np.isclose(m.ratios[0], 0.9645, atol=1e-4)
    assert m.n_components == 1
    assert np.allclose([row[0] for row in m.components], [0.640184, 0.768221], atol=1e-6)
    scores = [r.s[0] for r in df.select(m.scores().alias("s")).collect()]
    assert abs(np.mean(scores)) < 1e-9


def test_lda_axis_counts(spark):
    assert reduction.fit_lda(_frame(spark, [0, 0, 0, 1, 1]), n_components=3).n_components == 1
    with pytest.raises(ValueError):
        reduction.fit_lda(_frame(spark, [0] * 5))


def test_lda_scores_whiten_within_class(spark):
    rng = np.random.default_rng(2)
    rows, n = [], 0
    for c in range(4):
        x = rng.normal(size=(60, 5)) + c * np.array([1.0, 0.5, 0.0, -0.5, 0.2])
        for v in x:
            rows.append((n, v.tolist(), c))
            n += 1
    df = spark.createDataFrame(rows, "scan_id long, features array<double>, class_code int")
    m = reduction.fit_lda(df)
    assert m.n_components == 3
    s = np.array([r.s for r in df.select(m.scores().alias("s")).collect()])
    y = np.array([r[2] for r in rows])
    within = sum(((s[y == c] - s[y == c].mean(0)).T @ (s[y == c] - s[y == c].mean(0))) for c in range(4)) / (len(s) - 4)
    assert np.allclose(within, np.eye(3), atol=1e-8)
    assert np.allclose(s.mean(0), 0, atol=1e-9)


def test_covariance_matches_numpy(spark):
    df = _frame(spark)
    _, mean, cov = reduction.mean_and_covariance(df)
    x = np.array(POINTS, dtype=float)
    assert np.allclose(cov, np.cov(x.T)) and np.allclose(mean, x.mean(0))
    pairs = reduction.covariance_pairs(df, ["a", "b"]).collect()
    assert {(r.feature_a, r.feature_b) for r in pairs} == {("a", "a"), ("a", "b"), ("b", "b")}
    assert df.select(F.size("features")).first()[0] == 2
