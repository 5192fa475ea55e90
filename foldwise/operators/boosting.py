"""Multiclass gradient-boosted trees with a softmax objective, for many models at once.

Features are cut once into quantile bins. Every round adds one regression tree per class to the margins of each model;
probability is the softmax of the margins, and a row's gradient and Hessian are g = p - y and h = 2 p (1 - p). A split's
gain is G_L^2/(H_L+lambda) + G_R^2/(H_R+lambda) - G^2/(H+lambda); it is kept if it exceeds gamma and both children have a
Hessian of 1 or more. Leaves are -rate * G / (H + lambda).

The rows stay distributed, in packed blocks with the margins of a group of models each. A model that learns from few rows
is trained in one task, all rounds at once. Of the others, every pass over the rows grows one level of a round's trees: each
task adds its rows up to one histogram per open node, and the nodes are split by the sum of these. So what moves between
tasks depends on the number of nodes and bins, not of rows. Both ways split alike. Of large models, only trees reach the
driver, and the margins are written every few rounds, so that a lost executor costs at most those.

Model (o, i) learns from the rows whose outer fold is not o (o = 0: all rows) and, when i > 0, whose inner fold under o
is not i. Its margins on the other rows are its held-out predictions. Models that differ only in their number of rounds
are one run, looked at after each of these numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields, replace

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F

from foldwise.functions.exprs import array_argmax
from foldwise.functions.partials import matrix
from foldwise.session import work_folder

LAMBDA = 1.0
MIN_CHILD_WEIGHT = 1.0
BINS = 32
#: Rows that a model may learn from for one task to train it.
NODE_ROWS = 100_000
#: Models whose margins stand in one packed block, and rows of a block.
GROUP_MODELS, BLOCK_ROWS = 36, 10_000
WRITE_EVERY = 20


@dataclass(frozen=True)
class BoostSpec:
    outer: int = 0
    inner: int = 0
    candidate: int = 0
    n_estimators: int = 100
    learning_rate: float = 0.3
    max_depth: int = 6
    gamma: float = 0.0
    subsample: float = 1.0


@dataclass
class Trees:
    """One tree per class, as heaps: node i has the children 2i+1 and 2i+2; a leaf's cut is -1.

    A cut is a cell, that is a bin of a feature, with all features' bins in a row; rows up to it go left.
    """

    cut: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, classes: int, depth: int) -> Trees:
        size = 2 ** (depth + 1) - 1
        return cls(np.full((classes, size), -1, np.int32), np.zeros((classes, size)))

    def leaves(self, bins: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """The node in which each row ends, per class."""
        classes, size = self.cut.shape
        (n, d), within = bins.shape, bin_of(feature)
        flat, first = bins.ravel(), np.tile(np.arange(n) * d, classes)
        at = np.repeat(np.arange(classes) * size, n)
        node, going = np.zeros(classes * n, np.int64), None
        for _ in range(int(np.log2(size + 1)) - 1):
            cut = self.cut.take(at + node if going is None else at[going] + node[going])
            open_rows = np.flatnonzero(cut >= 0)
            if not len(open_rows):
                break
            cut, going = cut[open_rows], open_rows if going is None else going[open_rows]
            node[going] = 2 * node[going] + 1 + (flat.take(first[going] + feature.take(cut)) > within.take(cut))
        return node.reshape(classes, n)

    def margins(self, bins: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """What the trees add to each row's margins."""
        return np.take_along_axis(self.value, self.leaves(bins, feature), axis=1).T


def bin_of(feature: np.ndarray) -> np.ndarray:
    """Each cell's bin of its feature."""
    return np.arange(len(feature)) - np.searchsorted(feature, feature)


def bin_edges(df: DataFrame, d: int, bins: int = BINS, features: str = "features") -> list[np.ndarray]:
    """Per feature, cut points at evenly spaced quantiles, in one pass of bounded memory."""
    probs = [i / bins for i in range(1, bins)]
    row = df.agg(*[F.percentile_approx(F.col(features)[j], probs, 10000).alias(f"q{j}") for j in range(d)]).first()
    return [np.unique(np.array(row[f"q{j}"] or [], dtype=float)) for j in range(d)]


class Cells:
    """Numbers the bins of all features in a row."""

    def __init__(self, edges: Sequence[np.ndarray]):
        self.edges = list(edges)
        widths = np.array([len(e) + 1 for e in edges])
        self.first = np.cumsum(widths) - widths
        self.feature = np.repeat(np.arange(len(widths)), widths)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(self.edges)], axis=1).astype(np.uint8)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def gradients(margin: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = softmax(margin)
    return p - (y[:, None] == np.arange(p.shape[1])), np.maximum(2 * p * (1 - p), 1e-16)


def histograms(bins: np.ndarray, feature: np.ndarray, rows: np.ndarray, node: np.ndarray, sums: Sequence[np.ndarray], nodes: int) -> np.ndarray:
    """Sums of the rows' values per node and cell. bins has a row per feature, which keeps each feature's sums in the cache."""
    out, first = np.empty((len(sums), nodes, len(feature))), 0
    for own, width in zip(bins, np.bincount(feature).tolist()):
        at = node * width
        at += own.take(rows)
        for total, s in zip(out, sums):
            total[:, first:first + width] = np.bincount(at, s, nodes * width).reshape(nodes, width)
        first += width
    return out


def best_cuts(hist: np.ndarray, feature: np.ndarray, gamma: float) -> np.ndarray:
    """The cut of each node with the highest gain, the first on ties; -1 if none is worth it."""
    width = np.searchsorted(feature, 1)
    g, h = hist[0][:, :width].sum(axis=1)[:, None], hist[1][:, :width].sum(axis=1)[:, None]
    # Every feature's cells add up to the node's total, which is taken off for the features before.
    left_g, left_h = np.cumsum(hist[0], axis=1) - feature * g, np.cumsum(hist[1], axis=1) - feature * h
    right_h = h - left_h
    fits = (left_h >= MIN_CHILD_WEIGHT) & (right_h >= MIN_CHILD_WEIGHT)
    node, cell = np.nonzero(fits)
    left_g, left_h, right_h, g, h = left_g[fits], left_h[fits], right_h[fits], g[:, 0], h[:, 0]
    gain = np.full(hist[0].shape, -np.inf)
    # Rounding hides differences that only come from the order of sums.
    gain[node, cell] = np.round(left_g ** 2 / (left_h + LAMBDA) + (g[node] - left_g) ** 2 / (right_h + LAMBDA), 9)
    best = gain.argmax(axis=1)
    return np.where(gain[np.arange(len(best)), best] - g ** 2 / (h + LAMBDA) > max(gamma, 1e-9), best, -1)


def finish(bins: np.ndarray, feature: np.ndarray, g: np.ndarray, h: np.ndarray, depth: int, gamma: float) -> Trees:
    """Grow a tree per column of g and h down to depth, all together, level by level.

    Nodes whose Hessian can't be shared by two children are leaves. Of two siblings, only the smaller one's rows are
    summed; the other one gets what is left of the parent's sums.
    """
    (n, k), d, flat, within = g.shape, bins.shape[1], bins.ravel(), bin_of(feature)
    by_feature = np.ascontiguousarray(bins.T)
    trees = Trees.empty(k, depth)
    rows, node, g, h = np.tile(np.arange(n), k), np.repeat(np.arange(k), n), g.T.ravel(), h.T.ravel()
    tree, place, parents = np.arange(k), np.zeros(k, np.int64), None
    for level in range(depth + 1):
        total = [np.bincount(node, s, len(tree)) for s in (g, h)]
        trees.value[tree, place] = -total[0] / (total[1] + LAMBDA)
        able = total[1] >= 2 * MIN_CHILD_WEIGHT
        if level == depth or not able.any():
            break
        if parents is None:
            hist = histograms(by_feature, feature, rows, node, (g, h), k)[:, able]
        else:
            pairs = able.reshape(-1, 2).any(axis=1)
            sizes = np.bincount(node, minlength=len(tree)).reshape(-1, 2)
            smaller = sizes[:, 1] < sizes[:, 0]
            wanted = np.stack([pairs & ~smaller, pairs & smaller], axis=1).ravel()
            few = np.flatnonzero(wanted.take(node))
            own = histograms(by_feature, feature, rows.take(few), (np.cumsum(pairs) - 1).take(node.take(few) >> 1),
                             (g.take(few), h.take(few)), pairs.sum())
            hist = np.empty((2, 2 * len(own[0]), len(feature)))
            side = smaller[pairs].astype(np.int64)
            hist[:, 2 * np.arange(len(side)) + side] = own
            hist[:, 2 * np.arange(len(side)) + 1 - side] = parents[:, pairs] - own
            hist = hist[:, able.reshape(-1, 2)[pairs].ravel()]
        cut = np.full(len(tree), -1)
        cut[able] = best_cuts(hist, feature, gamma)
        split = cut >= 0
        if not split.any():
            break
        trees.cut[tree[split], place[split]] = cut[split]
        parents = hist[:, split[able]]
        if not split.all():
            onward = np.flatnonzero(split.take(node))
            rows, node, g, h = rows.take(onward), node.take(onward), g.take(onward), h.take(onward)
        own_cut = cut.take(node)
        right = flat.take(rows * d + feature.take(own_cut)) > within.take(own_cut)
        node = (2 * (np.cumsum(split) - 1)).take(node) + right
        tree, place = np.repeat(tree[split], 2), np.add.outer(2 * place[split], [1, 2]).ravel()
    return trees


def trained_rows(fold: np.ndarray, inner: np.ndarray, spec: BoostSpec) -> np.ndarray:
    """Which rows a model learns from."""
    rows = fold != spec.outer if spec.outer else np.ones(len(fold), bool)
    return rows & (inner[:, spec.outer - 1] != spec.inner) if spec.inner else rows


def learns_from(outer: int, inner: int, fold_col: str | None, inner_col: str | None) -> Column:
    """trained_rows, as a condition on the table."""
    rows = F.col(fold_col) != outer if outer else F.lit(True)
    return rows & (F.get(F.col(inner_col), F.lit(outer - 1)) != inner) if inner else rows


def chance(ids: np.ndarray, step: int, seed: int) -> np.ndarray:
    """A number from 0 to 1 for each row, a hash of seed, step and id, whatever the partitions."""
    mask = np.uint64(0xFFFFFFFFFFFF)
    h = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed * 1000003 + step * 7919)) & mask
    h = ((h ^ (h >> np.uint64(17))) * np.uint64(0xBF58476D1CE4E5B9)) & mask
    return h / float(mask)


def sampled(ids: np.ndarray, step: int, rate: float, seed: int) -> np.ndarray:
    """Rows that a round uses."""
    return np.ones(len(ids), bool) if rate >= 1.0 else chance(ids, step, seed) < rate


PACKED = "kind int, model int, class int, node int, ids binary, fold binary, inner binary, y binary, bins binary, margin binary"
COLUMNS = [c.split()[0] for c in PACKED.split(", ")]
STATE, SUMS, PARENTS, LOSS = range(4)
HELD_OUT = "outer int, inner int, candidate int, id long, fold int, y int, probability array<double>"
RESULT_COLUMNS = [c.split()[0] for c in HELD_OUT.split(", ")] + ["model", "step", "loss", "cut", "value"]


@dataclass
class Block:
    """Unpacked rows with the margins of a group of models: rows x models x classes."""

    ids: np.ndarray
    fold: np.ndarray
    inner: np.ndarray
    y: np.ndarray
    bins: np.ndarray
    margin: np.ndarray

    @classmethod
    def unpack(cls, row, d: int, classes: int) -> Block:
        ids = np.frombuffer(row.ids, np.int64)
        n = len(ids)
        return cls(ids, np.frombuffer(row.fold, np.int32), np.frombuffer(row.inner, np.int32).reshape(n, -1),
                   np.frombuffer(row.y, np.int32), np.frombuffer(row.bins, np.uint8).reshape(n, d),
                   np.frombuffer(row.margin, np.float64).reshape(n, -1, classes))

    def where(self, rows: np.ndarray) -> Block:
        """Some of the rows, without margins."""
        return Block(*[getattr(self, f.name)[rows] for f in fields(self)[:-1]], np.zeros(0))

    def pack(self, group: int) -> tuple:
        return (STATE, group, 0, 0, *[a.tobytes() for a in (self.ids, self.fold, self.inner, self.y, self.bins, self.margin)])


@dataclass
class BoostResult:
    """Models that share their rounds; their trees by round (if kept) and training log losses (if tracked); and the
    prediction of every held-out row."""

    specs: list[BoostSpec]
    cells: Cells
    runs: list[BoostSpec]
    trees: list[list[Trees]]
    losses: list[list[float]]
    heldout: DataFrame

    def model(self, spec: BoostSpec) -> BoostingModel:
        run = self.runs.index(run_of(spec))
        return BoostingModel(self.cells, [step[run] for step in self.trees[:spec.n_estimators]])


def run_of(spec: BoostSpec) -> BoostSpec:
    """What models share that differ only in their number of rounds."""
    return replace(spec, n_estimators=0, candidate=0)


def boost(df: DataFrame, specs: Sequence[BoostSpec], n_classes: int, id_col: str = "scan_id", features: str = "features",
          label: str = "class_code", fold_col: str | None = "fold", inner_col: str | None = None, bins: int = BINS,
          seed: int = 42, track_loss: bool = False, keep_trees: bool = False, node_rows: int = NODE_ROWS,
          edges: list[np.ndarray] | None = None) -> BoostResult:
    """Train every model of specs together. Only with keep_trees does the driver keep more than one round's trees.

    The result's heldout has one row per model and row that it didn't learn from: outer, inner, candidate, id_col, fold,
    label, probability and predicted.
    """
    spark, specs = df.sparkSession, list(specs)
    runs = list(dict.fromkeys(map(run_of, specs)))
    rounds = [max(s.n_estimators for s in specs if run_of(s) == r) for r in runs]
    d = len(df.select(features).first()[features])
    cells = Cells(bin_edges(df, d, bins, features) if edges is None else edges)
    feature = cells.feature
    folder, cores = work_folder(spark, "boosting"), spark.sparkContext.defaultParallelism

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[at:at + BLOCK_ROWS]
                n = len(part)
                whole = lambda c: part[c].to_numpy().astype(np.int32) if c else np.zeros(n, np.int32)
                inner = np.stack(part[inner_col].to_numpy()).astype(np.int32) if inner_col else np.zeros((n, 1), np.int32)
                yield pd.DataFrame([Block(part[id_col].to_numpy().astype(np.int64), whole(fold_col), inner, whole(label),
                                          cells.bins(matrix(part[features])), np.zeros(0)).pack(0)], columns=COLUMNS)

    df.select(*[c for c in (id_col, features, label, fold_col, inner_col) if c]).mapInPandas(packed, PACKED).write.parquet(f"{folder}/rows")
    blocks = spark.read.parquet(f"{folder}/rows")
    learning = list({(r.outer, r.inner) for r in runs})
    counts = df.agg(*[F.count_if(learns_from(o, i, fold_col, inner_col)).alias(f"n{j}") for j, (o, i) in enumerate(learning)]).first()
    sizes = dict(zip(learning, counts))
    few = [m for m, r in enumerate(runs) if sizes[r.outer, r.inner] <= node_rows]
    losses, trees, snapshots = [[] for _ in runs], [[None] * len(runs) for _ in range(max(rounds) if keep_trees else 0)], []
    if few:
        out = f"{folder}/heldout-few"
        train = in_one_task(specs, runs, rounds, cells, n_classes, seed, track_loss, keep_trees)
        (blocks.withColumn("model", F.explode(F.array(*map(F.lit, few)))).repartition(min(len(few), 32 * cores), "model")
         .groupBy("model").applyInPandas(train, HELD_OUT + ", model int, step int, loss double, cut binary, value binary")
         .write.parquet(out))
        snapshots.append(out)
        if track_loss or keep_trees:
            for r in spark.read.parquet(out).where("model is not null").orderBy("step").collect():
                if track_loss:
                    losses[r["model"]].append(r["loss"])
                if keep_trees and r["step"] < rounds[r["model"]]:
                    trees[r["step"]][r["model"]] = Trees(*[np.frombuffer(r[c], t).reshape(n_classes, -1)
                                                           for c, t in (("cut", np.int32), ("value", np.float64))])
        rounds = [0 if m in few else n for m, n in enumerate(rounds)]
    many = [m for m in range(len(runs)) if m not in few]
    groups = [many[a:a + GROUP_MODELS] for a in range(0, len(many), GROUP_MODELS)]

    def with_margins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = Block.unpack(row, d, n_classes)
                yield pd.DataFrame([replace(block, margin=np.zeros((len(block.ids), len(g), n_classes))).pack(i)
                                    for i, g in enumerate(groups)], columns=COLUMNS)

    if many:
        blocks.mapInPandas(with_margins, PACKED).repartition(max(cores, df.rdd.getNumPartitions())).write.parquet(f"{folder}/0")
        state = spark.read.parquet(f"{folder}/0")

    def grow(number: int, before: list[Trees] | None, grown: list[Trees], open_nodes: dict, first: bool):
        """Adds up the rows of the open nodes. A round's first pass also moves the margins on by the trees before."""
        slots = {}
        for (m, c), nodes in open_nodes.items():
            slots[m, c] = np.full(grown[m].cut.shape[1], -1)
            slots[m, c][nodes] = np.arange(len(nodes))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums, losses = {}, {}
            for batch in batches:
                for row in batch.itertuples(index=False):
                    block, group = Block.unpack(row, d, n_classes), groups[row.model]
                    by_feature = np.ascontiguousarray(block.bins.T)
                    if before:
                        block.margin = block.margin + np.stack([before[m].margins(block.bins, feature) if before[m] else np.zeros(
                            (len(block.ids), n_classes)) for m in group], axis=1)
                    if first:
                        yield pd.DataFrame([block.pack(row.model)], columns=COLUMNS)
                    for place, m in enumerate(group):
                        learns = trained_rows(block.fold, block.inner, runs[m])
                        if first and track_loss:
                            p = softmax(block.margin[learns, place])[np.arange(learns.sum()), block.y[learns]]
                            losses[m] = losses.get(m, 0) + np.array([-np.log(np.maximum(p, 1e-300)).sum(), learns.sum()])
                        growing = [c for c in range(n_classes) if (m, c) in slots]
                        if not growing:
                            continue
                        use = np.flatnonzero(learns & sampled(block.ids, number, runs[m].subsample, seed))
                        ends = grown[m].leaves(block.bins[use], feature)
                        values = [np.ascontiguousarray(v.T) for v in gradients(block.margin[use, place], block.y[use])]
                        for c in growing:
                            slot = slots[m, c].take(ends[c])
                            inside = np.flatnonzero(slot >= 0)
                            found = histograms(by_feature, feature, use.take(inside), slot.take(inside),
                                               [v[c].take(inside) for v in values], len(open_nodes[m, c]))
                            sums[m, c] = sums[m, c] + found if (m, c) in sums else found
            out = [(LOSS, m, -1, 0, *[b""] * 5, loss.tobytes()) for m, loss in losses.items()]
            out += [(SUMS, m, c, 0, *[b""] * 5, found.tobytes()) for (m, c), found in sums.items()]
            yield pd.DataFrame(out, columns=COLUMNS)

        return run

    def split(splits: dict):
        """Splits the nodes of one class's tree by the sums of all tasks. Of two siblings only the left one was added up; the
        other one gets what is left of the parent, one of the nodes in splits."""
        def run(sent: pd.DataFrame) -> pd.DataFrame:
            m, c = int(sent["model"].iloc[0]), int(sent["class"].iloc[0])
            if (sent["kind"] == PARENTS).all():
                return pd.DataFrame([], columns=["model", "class", "cut", "value", "sums"])
            total = sum(np.frombuffer(b, np.float64) for b in sent["margin"][sent["kind"] != PARENTS])
            if c < 0:
                return pd.DataFrame([(m, c, b"", total.tobytes(), b"")], columns=["model", "class", "cut", "value", "sums"])
            hist = total.reshape(2, -1, len(feature))
            if splits:
                parents = np.frombuffer(sent["margin"][sent["kind"] == PARENTS].iloc[0], np.float64).reshape(2, -1, len(feature))
                hist = np.stack([hist, parents[:, splits[m, c]] - hist], axis=2).reshape(2, -1, len(feature))
            cut = best_cuts(hist, feature, runs[m].gamma)
            own = feature == feature[cut][:, None]
            left = (hist * (own & (np.arange(len(feature)) <= cut[:, None]))).sum(axis=2)
            value = np.stack([left, (hist * own).sum(axis=2) - left])
            return pd.DataFrame([(m, c, cut.astype(np.int32).tobytes(), value.tobytes(), hist.tobytes())],
                                columns=["model", "class", "cut", "value", "sums"])

        return run

    last = before = None
    for number in range(max(rounds) + track_loss if many else 0):
        grown = [Trees.empty(n_classes, r.max_depth) if number < rounds[m] else None for m, r in enumerate(runs)]
        # The nodes of a level, those of them that are added up, and where their parents stand in the level before.
        level = {(m, c): np.zeros(1, np.int64) for m in many if number < rounds[m] for c in range(n_classes)}
        added, splits, parents, first = level, {}, None, True
        while first or level:
            sent = state.mapInPandas(grow(number, before if first else None, grown, added, first), PACKED)
            if first:
                sent = sent.persist(StorageLevel.MEMORY_AND_DISK)
            sums = sent.where(F.col("kind") != STATE).select("kind", "model", "class", "margin")
            if parents is not None:
                sums = sums.unionByName(parents.select(
                    F.lit(PARENTS).alias("kind"), "model", "class", F.col("sums").alias("margin")))
            decided = sums.repartition(min(4 * cores, len(level) + 1), "model", "class").groupBy("model", "class").applyInPandas(
                split(splits), "model int, class int, cut binary, value binary, sums binary").persist(StorageLevel.MEMORY_AND_DISK)
            found = decided.select("model", "class", "cut", "value").collect()
            if parents is not None:
                parents.unpersist()
            parents = decided
            if first:
                if last is not None:
                    last.unpersist()
                last, state, first = sent, sent.where(F.col("kind") == STATE), False
                if number % WRITE_EVERY == WRITE_EVERY - 1:
                    state.write.parquet(f"{folder}/{number + 1}")
                    last.unpersist()
                    last, state = None, spark.read.parquet(f"{folder}/{number + 1}")
            nodes, level, added, splits = level, {}, {}, {}
            for r in found:
                m, c, value = r["model"], r["class"], np.frombuffer(r["value"], np.float64)
                if c < 0:
                    losses[m].append(value[0] / max(value[1], 1.0))
                    continue
                cut, at, rate = np.frombuffer(r["cut"], np.int32), nodes[m, c], runs[m].learning_rate
                sides = value.reshape(2, 2, -1)
                done = cut >= 0
                if not done[0] and at[0] == 0:
                    # A root that isn't worth a split is a leaf.
                    g, h = sides.sum(axis=0)[:, 0]
                    grown[m].value[c, 0] = -rate * g / (h + LAMBDA)
                grown[m].cut[c, at[done]] = cut[done]
                for side, (g, h) in enumerate(sides):
                    grown[m].value[c, 2 * at[done] + 1 + side] = -rate * g[done] / (h[done] + LAMBDA)
                # Nodes whose Hessian can't be shared by two children are leaves.
                onward = np.flatnonzero(done & (sides[:, 1].max(axis=0) >= 2 * MIN_CHILD_WEIGHT))
                if len(onward) and 2 * at[0] + 1 < grown[m].cut.shape[1] // 2:
                    splits[m, c], added[m, c] = onward, 2 * at[onward] + 1
                    level[m, c] = np.stack([added[m, c], added[m, c] + 1], axis=1).ravel()
        parents.unpersist()
        if number < max(rounds):
            before = grown
            if keep_trees:
                trees[number] = [own or other for own, other in zip(grown, trees[number])]
        due = [s for s in specs if s.n_estimators == number + 1 and runs.index(run_of(s)) in many]
        if due:
            out = f"{folder}/heldout-{number + 1}"
            predictions(state, grown, due, runs, groups, cells, n_classes).write.parquet(out)
            snapshots.append(out)
    if last is not None:
        last.unpersist()
    heldout = spark.read.schema(HELD_OUT).parquet(*snapshots).where("id is not null").withColumn("predicted", array_argmax(F.col("probability")))
    return BoostResult(specs, cells, runs, trees, losses, heldout.select(
        "outer", "inner", "candidate", F.col("id").alias(id_col), "fold", F.col("y").alias(label), "probability", "predicted"))


def held_out_rows(block: Block, spec: BoostSpec) -> np.ndarray:
    """Which rows a model is judged on: its outer fold, or its inner fold of the others."""
    return (block.fold != spec.outer) & (block.inner[:, spec.outer - 1] == spec.inner) if spec.inner else block.fold == spec.outer


def judged(block: Block, spec: BoostSpec, held: np.ndarray, margin: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"outer": spec.outer, "inner": spec.inner, "candidate": spec.candidate, "id": block.ids[held],
                         "fold": block.fold[held], "y": block.y[held], "probability": list(softmax(margin))})


def in_one_task(specs: list[BoostSpec], runs: list[BoostSpec], rounds: list[int], cells: Cells, n_classes: int, seed: int,
                track_loss: bool, keep_trees: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Trains a model whose rows are few: all rounds, with its predictions after each number of rounds that is wanted."""
    def train(sent: pd.DataFrame) -> pd.DataFrame:
        m, d = int(sent["model"].iloc[0]), len(cells.edges)
        parts = [Block.unpack(row, d, n_classes) for row in sent.itertuples(index=False)]
        block = Block(*[np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(Block)[:-1]], np.zeros(0))
        spec, out = runs[m], []
        block = block.where(trained_rows(block.fold, block.inner, spec) | held_out_rows(block, spec))
        margin = np.zeros((len(block.ids), n_classes))
        learns = trained_rows(block.fold, block.inner, spec)
        for number in range(rounds[m] + 1):
            grown = b"", b""
            if track_loss:
                p = softmax(margin[learns])[np.arange(learns.sum()), block.y[learns]]
                loss = float(-np.log(np.maximum(p, 1e-300)).mean())
            if number < rounds[m]:
                use = np.flatnonzero(learns & sampled(block.ids, number, spec.subsample, seed))
                trees = finish(block.bins[use], cells.feature, *gradients(margin[use], block.y[use]), spec.max_depth, spec.gamma)
                trees.value *= spec.learning_rate
                margin += trees.margins(block.bins, cells.feature)
                grown = trees.cut.tobytes(), trees.value.tobytes()
                for s in specs:
                    if s.n_estimators == number + 1 and run_of(s) == spec:
                        held = held_out_rows(block, s)
                        out.append(judged(block, s, held, margin[held]))
            if track_loss or keep_trees:
                out.append(pd.DataFrame({"model": [m], "step": [number], "loss": [loss if track_loss else None],
                                         "cut": [grown[0]], "value": [grown[1]]}))
        found = pd.concat([o for o in out if len(o)] or out).reindex(columns=RESULT_COLUMNS).astype(object)
        return found.where(found.notna(), None)

    return train


def predictions(state: DataFrame, grown: list[Trees], specs: list[BoostSpec], runs: list[BoostSpec], groups: list[list[int]],
                cells: Cells, n_classes: int) -> DataFrame:
    """Probabilities of each model on the rows it didn't learn from, after the last round's trees."""
    d = len(cells.edges)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block, group = Block.unpack(row, d, n_classes), groups[row.model]
                for s in specs:
                    m = runs.index(run_of(s))
                    if m not in group:
                        continue
                    held = held_out_rows(block, s)
                    yield judged(block, s, held, block.margin[held, group.index(m)] + grown[m].margins(block.bins[held], cells.feature))

    return state.mapInPandas(run, HELD_OUT)


@dataclass
class BoostingModel:
    """A fitted model, applied to new rows inside tasks."""

    cells: Cells
    trees: list[Trees]

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        cells, trees = self.cells, self.trees

        @F.pandas_udf("array<double>")
        def probability(rows: pd.Series) -> pd.Series:
            if rows.empty:
                return pd.Series([], dtype=object)
            own = cells.bins(np.stack(rows.to_numpy()))
            return pd.Series(list(softmax(sum(t.margins(own, cells.feature) for t in trees))))

        return df.withColumn("probability", probability(features)).withColumn("predicted", array_argmax(F.col("probability")))


def fit_boosting(train: DataFrame, n_classes: int, n_estimators: int = 100, learning_rate: float = 0.3, max_depth: int = 6,
                 gamma: float = 0.0, subsample: float = 1.0, bins: int = BINS) -> BoostingModel:
    spec = BoostSpec(0, 0, 0, int(n_estimators), float(learning_rate), int(max_depth), float(gamma), float(subsample))
    return boost(train, [spec], n_classes, fold_col=None, bins=bins, keep_trees=True).model(spec)


def loss_curve(result: BoostResult, model: int = 0) -> list[tuple[int, float]]:
    """(round, training log loss) from round 0, before the first tree."""
    return list(enumerate(result.losses[model]))
