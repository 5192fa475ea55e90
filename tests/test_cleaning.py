import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators import cleaning


def test_inject_missing_counts_and_shared_rows(spark):
    df = spark.createDataFrame([(i, float(i), float(i), float(i)) for i in range(200)], "scan_id long, a double, "
                                                                                        "b double, c double")
    out = cleaning.inject_missing(df, [(["a", "b", "absent"], 0.05, 42), (["c"], 0.35, 1)]).collect()
    assert sum(r.a is None for r in out) == 10
    assert sum(r.c is None for r in out) == 70
    assert {r.scan_id for r in out if r.a is None} == {r.scan_id for r in out if r.b is None}
    again = cleaning.inject_missing(df.repartition(7), [(["a", "b"], 0.05, 42)]).collect()
    assert {r.scan_id for r in again if r.a is None} == {r.scan_id for r in out if r.a is None}


@pytest.mark.parametrize("values", [[1, 2, 3, 10, None], [1.0, 2.0, 3.0, 10.0, float("nan")]])
def test_impute_median_interpolates(spark, values):
    kind = "long" if isinstance(values[0], int) else "double"
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"scan_id long, x {kind}")
    df = df.select("scan_id", F.nanvl("x", F.lit(None)).alias("x") if kind == "double" else F.col("x"))
    got = cleaning.impute_median(df, ["x"]).orderBy("scan_id").collect()
    assert got[-1].x == 2.5
    assert [r.x for r in got[:4]] == [1.0, 2.0, 3.0, 10.0]


def test_drop_or_impute_threshold(spark):
    three = spark.createDataFrame([(i, None if i < 3 else float(i)) for i in range(10)], "scan_id long, x double")
    four = spark.createDataFrame([(i, None if i < 4 else float(i)) for i in range(10)], "scan_id long, x double")
    assert cleaning.drop_or_impute_plan(three, ["x"])[0][2] == "impute"
    assert cleaning.drop_or_impute_plan(four, ["x"])[0][2] == "drop"


def test_fences_outliers_and_clip(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 100])], "scan_id long, x double")
    fences = cleaning.iqr_fences(df, ["x"])
    assert (fences["x"].lower, fences["x"].upper) == (-1.0, 7.0)
    counts = cleaning.outlier_counts(df, fences).first()
    assert (counts.below, counts.above, counts.outliers) == (0, 1, 1)
    clipped = [r.x for r in cleaning.clip_outliers(df, fences).orderBy("scan_id").collect()]
    assert clipped == [1.0, 2.0, 3.0, 4.0, 7.0]
    assert cleaning.clip_outliers(spark.createDataFrame([(0, None)], "scan_id long, x double"), fences).first().x is None


def test_zero_iqr_has_no_fences(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([5, 5, 5, 5, 99])], "scan_id long, x double")
    fences = cleaning.iqr_fences(df, ["x"])
    assert fences["x"].lower is None and fences["x"].upper is None
    assert [r.x for r in cleaning.clip_outliers(df, fences).orderBy("scan_id").collect()] == [5, 5, 5, 5, 99]


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 7])], "scan_id long, x double")
    got = [r.x for r in cleaning.standardize(df, ["x"]).orderBy("scan_id").collect()]
    assert np.allclose(got, [-1.165543, -0.679900, -0.194257, 0.291386, 1.748315], atol=1e-6)
    const = spark.createDataFrame([(0, 3.0), (1, 3.0)], "scan_id long, x double")
    assert [r.x for r in cleaning.standardize(const, ["x"]).collect()] == [0.0, 0.0]


def test_label_codes_sorted(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate("bbac")], "scan_id long, class_label string")
    labels = cleaning.label_dictionary(df)
    got = [r.c for r in df.orderBy("scan_id").select(cleaning.encode_expr("class_label", labels).alias("c"))
           .collect()]
    assert got == [1, 1, 0, 2]
    decoded = df.sparkSession.createDataFrame([(0,), (2,), (9,)], "c int").select(
        cleaning.decode_expr(F.col("c"), labels).alias("n")).collect()
    assert [r.n for r in decoded] == ["a", "c", "9"]


def test_one_hot_drops_first_level(spark):
    df = spark.createDataFrame([(0, "red"), (1, "blue"), (2, "green"), (3, None)], "scan_id long, color string")
    levels = cleaning.sorted_levels(df, "color")
    got = df.orderBy("scan_id").select(*cleaning.one_hot_exprs("color", levels)).collect()
    assert [tuple(r) for r in got] == [(0, 1), (0, 0), (1, 0), (0, 0)]
    assert got[0].__fields__ == ["color_green", "color_red"]


def test_cleaning_model_round_trip(spark, small):
    from foldwise.plans.scan_jobs import study

    st = study(spark, small)
    model = cleaning.fit_cleaning(st)
    again = cleaning.CleaningModel.from_json(model.to_json())
    a = model.transform(st).orderBy("scan_id").limit(20).collect()
    b = again.transform(st).orderBy("scan_id").limit(20).collect()
    assert a == b
    assert all(math.isfinite(v) for r in a for v in r[1:17])
