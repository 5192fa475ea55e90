import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.functions.quantiles import column_quantiles, exact_quantiles


def _check(spark, values, direct_limit):
    rows = [("g" + str(i % 2), float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "column_name string, value double")
    got = exact_quantiles(df, ["column_name"], [0.25, 0.5, 0.75], direct_limit=direct_limit, buckets=8)
    for g in {k for k, _ in rows}:
        v = np.array([x for k, x in rows if k == g])
        want = np.quantile(v, [0.25, 0.5, 0.75])
        assert np.allclose([got[(g,)][p] for p in (0.25, 0.5, 0.75)], want, rtol=1e-12, atol=1e-12)


def test_refinement_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.lognormal(size=400), np.full(60, 2.0), rng.integers(0, 4, 80)])
    _check(spark, values, direct_limit=5)
    _check(spark, values, direct_limit=10 ** 9)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=2, max_size=40))
def test_refinement_property(spark, values):
    _check(spark, values, direct_limit=1)


def test_whole_columns_are_read_in_place_and_match_numpy(spark):
    rng = np.random.default_rng(5)
    spread = np.concatenate([rng.normal(size=500) * 10.0 ** rng.integers(-9, 9, 500), np.full(99, -0.0)])
    rows = [(float(v), None if i % 3 else float(i % 7), None) for i, v in enumerate(spread)]
    df = spark.createDataFrame(rows, "spread double, ties double, empty double").repartition(3)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    for few in (0, 10 ** 9):
        got = column_quantiles(df, df.columns, probs, few=few)
        assert set(got) == {"spread", "ties"}
        for at, name in enumerate(["spread", "ties"]):
            want = np.quantile([r[at] for r in rows if r[at] is not None], probs)
            assert np.allclose([got[name][p] for p in probs], want, rtol=1e-12, atol=0)
