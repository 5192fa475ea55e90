"""Compress vectors to short codes: each part of a vector is replaced by its nearest codebook entry's number."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Points in a leaf of a point tree, at most. Comparing so many one by one costs about as much as one more level of nodes.
LEAF = 256


def levels_of(count: int, leaf: int) -> int:
    """Halvings after which a node holds `leaf` points at most."""
    return max(0, int(np.ceil(np.log2(max(1, count) / leaf))))


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """The order in which every node of a balanced tree is a stretch: nodes are halved along their widest side."""
    order = np.arange(len(points))
    for level in range(levels_of(len(points), leaf)):
        edges, own = np.arange(2 ** level + 1) * len(points) >> level, points[order]
        sides = np.maximum.reduceat(own, edges[:-1], axis=0) - np.minimum.reduceat(own, edges[:-1], axis=0)
        node = np.repeat(np.arange(2 ** level), np.diff(edges))
        order = order[np.lexsort((own[np.arange(len(own)), np.argmax(sides, axis=1)[node]], node))]
    return order


@dataclass
class Tree:
    """A balanced tree over points in tree order: node k of level l holds those from edges[l][k] to edges[l][k + 1]."""

    points: np.ndarray
    edges: list[np.ndarray]
    low: list[np.ndarray]
    high: list[np.ndarray]

    @classmethod
    def over(cls, points: np.ndarray, leaf: int) -> Tree:
        last = levels_of(len(points), leaf)
        edges = [np.arange(2 ** level + 1) * len(points) >> level for level in range(last + 1)]
        low, high = ([f.reduceat(points, edges[-1][:-1], axis=0)] for f in (np.minimum, np.maximum))
        for _ in range(last):
            low.insert(0, np.minimum(low[0][::2], low[0][1::2]))
            high.insert(0, np.maximum(high[0][::2], high[0][1::2]))
        return cls(points, edges, low, high)


class Codebook:
    """The entries of one part, with a tree over them."""

    def __init__(self, entries: np.ndarray, kind: str):
        self.entries = entries.astype(kind)
        self.order = tree_order(self.entries, 1)
        self.tree = Tree.over(self.entries[self.order], 1)

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """The nearest entry of each point; the lower number on ties. All numbers are whole, so this is exact."""
        return np.argmin((self.entries ** 2).sum(axis=1) - 2 * (points @ self.entries.T), axis=1)

    def assign(self, points: Tree) -> tuple[np.ndarray, list[tuple[int, int, int]], np.ndarray]:
        """The nearest entry of each point; the stretches of leaves assigned as a whole (first, end, entry); the other points.

        Both trees are walked down together. A pair of nodes is dropped if another entry is surely nearer to the
        whole point node. A node that one entry is left for is assigned as a whole. The points of leaves that stay
        uncertain are compared one by one.
        """
        tree, last = self.tree, len(points.edges) - 1
        found, whole = np.full(len(points.points), -1), []
        node, entry = np.zeros(1, np.int64), np.zeros(1, np.int64)
        for level in range(max(last + 1, len(tree.edges))):
            a, b = min(level, last), min(level, len(tree.edges) - 1)
            if level and a == level:
                node, entry = np.add.outer(2 * node, [0, 1]).ravel(), np.repeat(entry, 2)
            if level and b == level:
                node, entry = np.repeat(node, 2), np.add.outer(2 * entry, [0, 1]).ravel()
            held = np.diff(tree.edges[b])
            node, entry = node[held[entry] > 0], entry[held[entry] > 0]
            over, under = tree.high[b][entry] - points.low[a][node], points.high[a][node] - tree.low[b][entry]
            least = (np.maximum(np.maximum(-over, -under), 0) ** 2).sum(axis=1)
            most = (np.maximum(over, under) ** 2).sum(axis=1)
            bound = np.full(2 ** a, most.max(initial=0))
            np.minimum.at(bound, node, most)
            node, entry = node[least <= bound[node]], entry[least <= bound[node]]
            sure = (np.bincount(node, minlength=2 ** a)[node] == 1) & (held[entry] == 1)
            for k, e in zip(node[sure].tolist(), self.order[tree.edges[b][entry[sure]]].tolist()):
                found[points.edges[a][k]:points.edges[a][k + 1]] = e
                whole.append((k << last - a, k + 1 << last - a, e))
            node, entry = node[~sure], entry[~sure]
        uncertain = np.flatnonzero(found < 0)
        found[uncertain] = self.nearest(points.points[uncertain])
        return found, whole, uncertain


def add_sums(total: np.ndarray, leaf_sums: np.ndarray, points: np.ndarray, found: np.ndarray,
             whole: list[tuple[int, int, int]], uncertain: np.ndarray) -> None:
    """Add each entry's points to its total: nodes assigned as a whole by their leaves' stored sums."""
    if whole:
        first, end, entry = np.array(whole).T
        before = np.concatenate([np.zeros((1, total.shape[1]), np.int64), np.cumsum(leaf_sums, axis=0)])
        np.add.at(total, entry, before[end] - before[first])
    if len(uncertain):
        order = uncertain[np.argsort(found[uncertain], kind="stable")]
        starts = np.flatnonzero(np.diff(found[order], prepend=-1))
        total[found[order[starts]]] += np.add.reduceat(points[order], starts, axis=0).astype(np.int64)


def compress_vectors(vectors: DataFrame, folder: str, parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024, id: str = "vec_id", vector: str = "embedding",
                     label: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """Fit a codebook per part of the vectors and give every vector its code.

    Components become whole numbers, floor(scale * x), so that results don't depend on the order of sums. Codebooks
    start as the parts of the vectors with the smallest ids. Each round moves every entry to the floored mean of the
    parts nearest to it; unused entries stay. Returns the rows (id, label, codes: an entry's number per part, error:
    the squared distances summed over the parts) and the codebooks, one array of entries per part.

    Vectors that are null or hold null or non-finite components are left out, and so are those of another length than
    the vector with the smallest id; that length must be a multiple of parts. Rows with equal ids are coded one by
    one; null ids come last. An empty table gives no rows and empty codebooks. Components are held within the range in
    which a vector's error fits 64 bits: 185,000 for 64 components and this scale. folder is a new shared folder: the
    vectors are stored there once, as blocks in the order of their trees. Tasks return one sum per entry.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    limit = F.floor(F.sqrt(F.lit(2.0 ** 61) / F.greatest(F.size(vector), F.lit(1))))
    rows = vectors.where(F.col(vector).isNotNull() & F.forall(vector, finite)).select(
        F.to_json(F.struct(F.col(id).alias("id"), F.col(label).alias("label"))).alias("row"), F.col(id).alias("id"),
        F.transform(vector, lambda x: F.greatest(-limit, F.least(limit, F.floor(x.cast("double") * scale)))).alias("numbers"))
    start = [r.numbers for r in rows.orderBy(F.col("id").asc_nulls_last(), "numbers").limit(entries).collect()]
    length = len(start[0]) if start else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start, width = [n for n in start if len(n) == length], length // parts
    books = list(np.array(start, np.int64).reshape(len(start), parts, width).swapaxes(0, 1))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and width:
                numbers = np.stack(batch["numbers"].to_numpy()).reshape(len(batch), parts, width).swapaxes(0, 1)
                orders = np.stack([tree_order(own, LEAF) for own in numbers])
                numbers = np.take_along_axis(numbers, orders[:, :, None], axis=1)
                leaves = Tree.over(numbers[0], LEAF).edges[-1][:-1]
                largest = int(np.abs(numbers).max())
                kind = next(k for k in ("int16", "int32", "int64") if largest <= np.iinfo(k).max)
                yield pd.DataFrame({"rows": [batch["row"].tolist()], "orders": [orders.astype(np.int32).tobytes()],
                                    "largest": [largest], "kind": [kind], "points": [numbers.astype(kind).tobytes()],
                                    "sums": [np.add.reduceat(numbers, leaves, axis=1).tobytes()]})

    (rows.where(F.size("numbers") == length).select("row", "numbers").mapInPandas(
        blocks, "rows array<string>, orders binary, largest long, kind string, points binary, sums binary")
     .write.parquet(folder))
    stored = spark.read.parquet(folder)
    largest = stored.agg(F.max("largest")).first()[0] or 0
    # Floats are exact for whole numbers up to 2^53, and faster.
    exact = "float64" if 8 * width * largest ** 2 < 2 ** 53 else "int64"

    def trees(kind: str, points: bytes) -> list[Tree]:
        return [Tree.over(own, LEAF) for own in np.frombuffer(points, kind).reshape(parts, -1, width).astype(exact)]

    def moved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = [Codebook(b, exact) for b in books]
        count = np.zeros((parts, len(start)), np.int64)
        total = np.zeros((parts, len(start), width), np.int64)
        for batch in batches:
            for kind, points, sums in batch.itertuples(index=False, name=None):
                leaf_sums = np.frombuffer(sums, np.int64).reshape(parts, -1, width)
                for p, tree in enumerate(trees(kind, points)):
                    found, whole, uncertain = known[p].assign(tree)
                    add_sums(total[p], leaf_sums[p], tree.points, found, whole, uncertain)
                    count[p] += np.bincount(found, minlength=len(start))
        p, e = np.nonzero(count)
        if len(p):
            yield pd.DataFrame({"part": p, "entry": e, "count": count[p, e], "total": list(total[p, e])})

    for _ in range(rounds if start else 0):
        sums = stored.select("kind", "points", "sums").mapInPandas(
            moved, "part int, entry int, count long, total array<long>").groupBy("part", "entry").agg(
            F.sum("count").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total"))
        after = [b.copy() for b in books]
        for r in sums.collect():
            after[r.part][r.entry] = [t // r.n for t in r.total]
        books = after

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = [Codebook(b, exact) for b in books if len(b)]
        for batch in batches:
            for ids, orders, kind, points in batch.itertuples(index=False, name=None):
                codes, error = np.zeros((len(ids), parts), np.int32), np.zeros(len(ids), np.int64)
                for p, (order, tree) in enumerate(zip(np.frombuffer(orders, np.int32).reshape(parts, -1), trees(kind, points))):
                    codes[order, p] = found = known[p].assign(tree)[0]
                    error[order] += ((tree.points - known[p].entries[found]) ** 2).sum(axis=1).astype(np.int64)
                yield pd.DataFrame({"row": ids, "codes": list(codes), "error": error})

    held = ", ".join(f"{n}:{vectors.schema[c].dataType.simpleString()}" for n, c in (("id", id), ("label", label)))
    return (stored.select("rows", "orders", "kind", "points").mapInPandas(coded, "row string, codes array<int>, error long")
            .select(F.from_json("row", f"struct<{held}>").alias("r"), "codes", "error")
            .select(F.col("r.id").alias(id), F.col("r.label").alias(label), "codes", "error")), books
