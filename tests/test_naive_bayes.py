import numpy as np

from foldwise.operators import naive_bayes as nb

POINTS = [(10, 1), (11, 3), (13, 4), (15, 9), (17, 8)]


def test_priors_and_smoothing(spark):
    df = spark.createDataFrame([(i, [float(a), float(b)], c) for i, ((a, b), c) in
                                enumerate(zip(POINTS, [0, 0, 0, 1, 1]))],
                               "scan_id long, features array<double>, class_code int")
    m = nb.fit(df)
    assert np.allclose(m.priors, [0.6, 0.4])
    assert np.isclose(m.epsilon, 9.2e-9)


def test_scores_match_brute_force(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(90, 3)) + np.repeat(np.arange(3), 30)[:, None]
    y = np.repeat(np.arange(3), 30)
    df = spark.createDataFrame([(i, x[i].tolist(), int(y[i])) for i in range(90)],
                               "scan_id long, features array<double>, class_code int")
    m = nb.fit(df)
    out = nb.score(df, {0: m}, 3).orderBy("scan_id").collect()
    eps = 1e-9 * x.var(0).max()
    jll = np.stack([np.log((y == c).mean()) - 0.5 * np.sum(
        np.log(2 * np.pi * (x[y == c].var(0) + eps)) + (x - x[y == c].mean(0)) ** 2 / (x[y == c].var(0) + eps), 1)
        for c in range(3)], 1)
    prob = np.exp(jll - jll.max(1, keepdims=True))
    prob /= prob.sum(1, keepdims=True)
    assert np.allclose([r.probability for r in out], prob, atol=1e-10)
    assert [r.predicted for r in out] == list(jll.argmax(1))


def test_per_fold_models_equal_direct_fits(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 2))
    rows = [(i, x[i].tolist(), i % 3, 1 + i % 4) for i in range(60)]
    df = spark.createDataFrame(rows, "scan_id long, features array<double>, class_code int, fold int")
    per_fold = nb.fit_per_fold(df, [1, 2])
    direct = nb.fit(df.where("fold != 1"))
    assert np.allclose(per_fold[1].variances, direct.variances) and np.allclose(per_fold[1].means, direct.means)
