from collections import Counter

from foldwise.operators.folds import fold_split, inner_folds, stratified_folds


def _rows(spark):
    labels = [0] * 7 + [1] * 5 + [2] * 3
    return spark.createDataFrame([(i * 7919 + 11, c) for i, c in enumerate(labels)], "scan_id long, class_code int")


def test_outer_folds_balanced(spark):
    out = stratified_folds(_rows(spark)).collect()
    assert Counter(r.fold for r in out) == {f: 3 for f in range(1, 6)}
    for c in range(3):
        sizes = Counter(r.fold for r in out if r.class_code == c)
        full = [sizes.get(f, 0) for f in range(1, 6)]
        assert max(full) - min(full) <= 1


def test_folds_ignore_partitioning(spark):
    a = {r.scan_id: r.fold for r in stratified_folds(_rows(spark)).collect()}
    b = {r.scan_id: r.fold for r in stratified_folds(_rows(spark).repartition(5)).collect()}
    assert a == b


def test_inner_folds_exclude_outer_test_rows(spark):
    folded = stratified_folds(_rows(spark))
    fold_of = {r.scan_id: r.fold for r in folded.collect()}
    inner = inner_folds(folded).collect()
    assert all(fold_of[r.scan_id] != r.outer_fold for r in inner)
    assert len(inner) == 4 * len(fold_of)
    split = fold_split(folded).collect()
    assert Counter(r.role for r in split) == {"test": 15, "train": 60}
