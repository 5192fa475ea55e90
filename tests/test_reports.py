import datetime

from foldwise.operators import reports

ROW = "run_id long, started_at timestamp, data string, classifier string, fold int, accuracy double, " \
      "precision double, recall double, f1_score double, best_params map<string,string>, fold_seconds double"


def _scores(spark, rows):
    t = datetime.datetime(2025, 9, 1)
    full = [(1, t, d, c, f, a, a, a, f1, {"C": "1"}, 1.0) for d, c, f, a, f1 in rows]
    return spark.createDataFrame(full, ROW)


def test_single_fold_has_null_deviation(spark):
    s = reports.summarize_folds(_scores(spark, [("Raw", "Naive Bayes", 1, 0.9, 0.8)])).first()
    assert s.f1_std is None and s.num_folds == 1 and s.best_fold == 1


def test_half_even_rounding_and_run_order(spark):
    rows = [("Raw", "Logistic Regression", 1, 0.92265, 0.92265), ("Raw", "Logistic Regression", 2, 0.92265, 0.92265),
            ("LDA", "Naive Bayes", 1, 0.5, 0.5)]
    res = {r.classifier: r for r in reports.results_table(_scores(spark, rows)).collect()}
    assert res["Logistic Regression"].f1_mean == 0.9226
    assert res["Logistic Regression"].run_order == 1 and res["Naive Bayes"].run_order == 15


def test_best_fold_ties_take_lowest(spark):
    rows = [("Raw", "Decision Tree", 3, 0.8, 0.85), ("Raw", "Decision Tree", 2, 0.8, 0.85),
            ("Raw", "Decision Tree", 1, 0.8, None)]
    b = reports.best_fold(_scores(spark, rows)).first()
    assert (b.best_fold, b.best_fold_f1) == (2, 0.85)
