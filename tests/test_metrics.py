import numpy as np

from foldwise.operators import metrics


def test_weighted_metrics_hand_case(spark):
    rows = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 1), (2, 0)]
    df = spark.createDataFrame(rows, "actual int, predicted int")
    r = metrics.weighted_metrics(df, []).first()
    assert np.isclose(r.accuracy, 2 / 3) and np.isclose(r.recall, 2 / 3)
    assert np.isclose(r.precision, 0.555556, atol=1e-6)
    assert np.isclose(r.f1, 0.6)


def test_roc_points_and_auc(spark):
    rows = [("p", 0.9, True), ("p", 0.5, True), ("p", 0.5, False), ("p", 0.1, False)]
    df = spark.createDataFrame(rows, "k string, score double, positive boolean")
    pts = sorted((r.point, r.fpr, r.tpr) for r in metrics.roc_points(df, ["k"]).collect())
    assert [(f, t) for _, f, t in pts] == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    assert np.isclose(metrics.auc_table(df, ["k"]).first().auc, 0.875)


def test_auc_undefined_without_positives(spark):
    df = spark.createDataFrame([("p", 0.3, False), ("p", 0.6, False)], "k string, score double, positive boolean")
    assert metrics.auc_table(df, ["k"]).first().auc is None
    assert metrics.roc_points(df, ["k"]).count() == 0


def test_auc_equals_pairwise_share(spark):
    rng = np.random.default_rng(5)
    scores = np.round(rng.random(300), 2)
    labels = rng.random(300) < 0.4
    df = spark.createDataFrame([("k", float(s), bool(y)) for s, y in zip(scores, labels)],
                               "k string, score double, positive boolean")
    pos, neg = scores[labels], scores[~labels]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert np.isclose(metrics.auc_table(df, ["k"]).first().auc, want)
