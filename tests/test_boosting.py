import math

import numpy as np

from foldwise.operators import boosting as gb


def _data(spark, n=200, seed=0):
    rng = np.random.default_rng(seed)
    y = rng.integers(0, 3, n)
    x = rng.normal(size=(n, 2)) + y[:, None] * 1.5
    rows = [(i, x[i].tolist(), int(y[i]), 1 + i % 5, [i % 3 + 1] * 5) for i in range(n)]
    return spark.createDataFrame(rows, "scan_id long, features array<double>, class_code int, fold int, inner array<int>"), x, y


def test_loss_starts_at_ln_k_and_never_rises(spark):
    df, _, _ = _data(spark)
    res = gb.boost(df, [gb.BoostSpec(0, 0, 0, 6, 0.3, 3)], 3, fold_col=None, track_loss=True)
    curve = [v for _, v in gb.loss_curve(res)]
    assert len(curve) == 7
    assert math.isclose(curve[0], math.log(3))
    assert all(b <= a + 1e-12 for a, b in zip(curve, curve[1:]))


def test_stump_matches_brute_force(spark):
    df, x, y = _data(spark, seed=1)
    res = gb.boost(df, [gb.BoostSpec(0, 0, 0, 1, 1.0, 1)], 3, fold_col=None, bins=16, keep_trees=True)
    edges, trees = res.cells.edges, res.trees[0][0]
    bins = res.cells.bins(x)
    g = np.full((len(y), 3), 1 / 3) - (y[:, None] == np.arange(3))
    h = 2 * (1 / 3) * (2 / 3)
    for c in range(3):
        best = (-np.inf, None)
        G, H = g[:, c].sum(), h * len(y)
        for j in range(2):
            for t in range(len(edges[j])):
                left = bins[:, j] <= t
                gl, hl = g[left, c].sum(), h * left.sum()
                gr, hr = G - gl, H - hl
                if hl < 1 or hr < 1:
                    continue
                gain = gl ** 2 / (hl + 1) + gr ** 2 / (hr + 1) - G ** 2 / (H + 1)
                if gain > best[0] + 1e-9:
                    best = (gain, (j, t, -gl / (hl + 1), -gr / (hr + 1)))
        j, t, vl, vr = best[1]
        assert trees.cut[c, 0] == res.cells.first[j] + t
        assert np.isclose(trees.value[c, 1], vl) and np.isclose(trees.value[c, 2], vr)


def test_heldout_probabilities_sum_to_one(spark):
    df, _, y = _data(spark, seed=2)
    res = gb.boost(df, [gb.BoostSpec(o, 0, 0, 3, 0.3, 2) for o in range(1, 6)], 3)
    out = res.heldout.collect()
    assert sorted(r.scan_id for r in out) == list(range(len(y)))
    assert all(abs(sum(r.probability) - 1) < 1e-9 and r.outer == r.fold for r in out)
    assert np.mean([r.predicted == r.class_code for r in out]) > 0.6


def test_trees_are_the_same_wherever_nodes_are_finished(spark):
    df, _, _ = _data(spark, n=240, seed=3)
    spec = [gb.BoostSpec(0, 0, 0, 3, 0.3, 4, 0.0, 0.8)]
    found = [gb.boost(df.repartition(parts), spec, 3, fold_col=None, keep_trees=True, node_rows=rows).trees
             for parts, rows in ((1, 1000), (4, 1000), (4, 60), (3, 0))]
    for other in found[1:]:
        for a, b in zip(found[0], other):
            leaf = a[0].cut < 0
            assert (a[0].cut == b[0].cut).all() and np.allclose(a[0].value[leaf], b[0].value[leaf], atol=1e-9)


def test_models_trained_together_predict_as_models_trained_alone(spark):
    df, _, _ = _data(spark, seed=4)
    specs = [gb.BoostSpec(2, 1, 0, 2, 0.3, 2), gb.BoostSpec(2, 1, 1, 4, 0.3, 2), gb.BoostSpec(3, 0, 2, 3, 0.1, 3)]
    together = {(r.candidate, r.scan_id): r.probability for r in gb.boost(df, specs, 3, inner_col="inner").heldout.collect()}
    for spec in specs:
        train = df.where(gb.learns_from(spec.outer, spec.inner, "fold", "inner"))
        alone = gb.boost(train, [gb.BoostSpec(0, 0, 0, *list(vars(spec).values())[3:])], 3, fold_col=None, keep_trees=True,
                         edges=gb.bin_edges(df, 2))
        held = df.where(f"fold = {spec.outer}") if not spec.inner else df.where("fold != 2 and inner[1] = 1")
        rows = alone.model(alone.specs[0]).transform(held).collect()
        assert {i for c, i in together if c == spec.candidate} == {r.scan_id for r in rows}
        assert all(np.allclose(together[spec.candidate, r.scan_id], r.probability) for r in rows)


def test_what_moves_between_tasks_does_not_grow_with_the_rows(spark, monkeypatch):
    df, _, _ = _data(spark, n=6000, seed=5)
    moved, deal = [], type(df).repartition

    def watched(frame, *by):
        if len(by) > 1:
            moved.append(frame)
        return deal(frame, *by)

    monkeypatch.setattr(type(df), "repartition", watched)
    gb.boost(df.coalesce(1), [gb.BoostSpec(0, 0, 0, 1, 0.3, 2)], 3, fold_col=None, keep_trees=True, node_rows=5000)
    sizes = [frame.selectExpr("sum(octet_length(margin))").first()[0] for frame in moved]
    # At most two nodes per class and pass are added up or taken from the pass before, with two sums for each of 64 cells.
    assert len(sizes) == 2 and max(sizes) <= 4 * 3 * 2 * 64 * 8 * 2
