from collections import Counter

from foldwise.plans.model_jobs import fold_scoped_nb_cv
from foldwise.plans.scan_jobs import study


def test_fold_scoped_cv_covers_every_row_and_learns(spark, small):
    rows = fold_scoped_nb_cv(spark, small).collect()
    st = study(spark, small)
    assert sum(r.n_rows for r in rows) == st.count()
    labels = Counter(r.class_label for r in st.select("class_label").collect())
    majority = max(labels.values()) / sum(labels.values())
    accuracy = sum(r.accuracy * r.n_rows for r in rows) / sum(r.n_rows for r in rows)
    assert accuracy > majority
    assert all(abs(r.accuracy - r.recall) < 1e-12 for r in rows)
