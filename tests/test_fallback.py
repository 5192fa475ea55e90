import numpy as np

from foldwise.operators.selection import ALL_FAILED, NO_SEARCH, SEARCH_FAILED, fit_with_fallback


def _rows(spark):
    rng = np.random.default_rng(7)
    y = rng.integers(0, 2, 90)
    x = rng.normal(size=(90, 2)) + y[:, None]
    return spark.createDataFrame([(i, x[i].tolist(), int(y[i])) for i in range(90)],
                                 "scan_id long, features array<double>, class_code int")


def test_statuses(spark):
    rows = _rows(spark)
    nb = fit_with_fallback(rows, "Naive Bayes", 2)
    assert (nb.status, nb.params) == (NO_SEARCH, {"status": NO_SEARCH}) and nb.model is not None
    bad_grid = {"criterion": ["no-such-impurity"], "max_depth": [3], "min_samples_split": [2],
                "min_samples_leaf": [1]}
    fallback = fit_with_fallback(rows, "Decision Tree", 2, grid=bad_grid)
    assert fallback.status == SEARCH_FAILED and fallback.model is not None and fallback.error
    failed = fit_with_fallback(rows, "Decision Tree", 2, grid=bad_grid, defaults={"criterion": "no-such-impurity"})
    assert failed.status == ALL_FAILED and failed.model is None
    tuned = fit_with_fallback(rows, "Logistic Regression", 2, grid={"C": [0.1, 1.0], "penalty": ["l2"]})
    assert tuned.status == "Tuned" and set(tuned.params) == {"C", "penalty"}
