"""Exact and approximate quantiles that never hold an unbounded column in one buffer.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation buffer.
``exact_quantiles`` uses it only for groups whose size is checked to be small. Larger groups
are solved by narrowing a value range: a first pass of ``percentile_approx`` brackets each wanted
rank, then each further pass counts the values inside the open brackets in equal-width buckets
(one distributed aggregation) and the driver keeps the bucket holding the rank. Only bucket
counts reach the driver, so memory is bounded by ``buckets`` per wanted rank whatever the row
count. The result equals linear interpolation at position p * (n - 1) of the sorted values.

``column_quantiles`` gives the same for whole columns of a wide table. It reads the leading bits of
the values column by column, so that rows are never unpivoted, and needs a few passes at any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Groups up to this many values use Spark's exact percentile directly.
DIRECT_LIMIT = 200_000
APPROX_ACCURACY = 100_000
# Bits of a value that the first pass over whole columns tells apart, and bits added by each further one.
FIRST_BITS, MORE_BITS = 16, 10
# Cells with up to this many values in all are split into their single values.
FEW_VALUES = 20_000


def to_long(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), name_col: str = "column_name",
            value_col: str = "value") -> DataFrame:
    """Unpivot ``columns`` into (keys..., column_name, value) rows, dropping null values."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col)) for c in columns])
    ).alias("_cell")
    return (
        df.select(*keys, cells)
        .select(*keys, f"_cell.{name_col}", f"_cell.{value_col}")
        .where(F.col(value_col).isNotNull())
    )


def _target_ranks(n: int, p: float) -> tuple[int, int, float]:
    pos = p * (n - 1)
    r0 = int(math.floor(pos))
    r1 = min(r0 + 1, n - 1)
    return r0, r1, pos - r0


def _interpolate(found: dict, g, items) -> dict[float, float]:
    out = {}
    for p, r0, r1, frac in items:
        v0, v1 = found[(g, r0)], found[(g, r1)]
        out[p] = v0 + (v1 - v0) * frac if frac else v0
    return out


def exact_quantiles(long_df: DataFrame, keys: Sequence[str], probs: Sequence[float], value_col: str = "value",
                    buckets: int = 4096, max_passes: int = 64, direct_limit: int = DIRECT_LIMIT,
                    accuracy: int = APPROX_ACCURACY) -> dict[tuple, dict[float, float]]:
    """Linearly interpolated quantiles of ``value_col`` per group of ``keys``.

    Returns {group key tuple: {p: value}}; a group without values is absent. Nulls are ignored.
    """
    keys = list(keys)
    probs = list(probs)
    data = long_df.select(*keys, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Bracket every wanted rank: approximate quantiles a few rank errors either side.
        margin = 3.0 / accuracy
        wide = sorted({min(1.0, max(0.0, p + s * margin)) for p in probs for s in (-1, 1)})
        stats = data.groupBy(*keys).agg(
            F.count("_v").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"),
            F.percentile_approx("_v", wide, accuracy).alias("approx"),
        ).collect()
        groups = {tuple(r[k] for k in keys): r for r in stats}
        if not groups:
            return {}
        if max(r["n"] for r in groups.values()) <= direct_limit:
            exact = data.groupBy(*keys).agg(F.percentile("_v", probs).alias("q")).collect()
            return {tuple(r[k] for k in keys): dict(zip(probs, r["q"])) for r in exact}
        return _refine(data, keys, probs, groups, wide, buckets, max_passes)
    finally:
        data.unpersist()


def _refine(data: DataFrame, keys, probs, groups, wide, buckets, max_passes):
    found: dict[tuple, float] = {}
    wanted: dict[tuple, list] = {}
    searches: dict[int, dict] = {}
    seen: set[tuple] = set()
    for g, r in groups.items():
        n, lo, hi = r["n"], r["lo"], r["hi"]
        approx = dict(zip(wide, r["approx"]))
        for p in probs:
            r0, r1, frac = _target_ranks(n, p)
            wanted.setdefault(g, []).append((p, r0, r1, frac))
            for rank in (r0, r1):
                if (g, rank) in seen:
                    continue
                seen.add((g, rank))
                if lo == hi:
                    found[(g, rank)] = lo
                    continue
                q = rank / (n - 1) if n > 1 else 0.0
                below_p = max([w for w in wide if w <= q] or [0.0])
                above_p = min([w for w in wide if w >= q] or [1.0])
                b_lo = approx.get(below_p, lo) if below_p > 0 else lo
                b_hi = approx.get(above_p, hi) if above_p < 1 else hi
                searches[len(searches)] = {"g": g, "r": rank, "lo": min(b_lo, b_hi), "hi": max(b_lo, b_hi),
                                           "below": None, "n": n, "min": lo, "max": hi}
    spark = data.sparkSession
    schema = T.StructType([T.StructField(k, data.schema[k].dataType, True) for k in keys] + [
        T.StructField("_sid", T.LongType(), False), T.StructField("_lo", T.DoubleType(), False),
        T.StructField("_hi", T.DoubleType(), False), T.StructField("_known", T.BooleanType(), False)])
    passes = 0
    while searches and passes < max_passes:
        passes += 1
        rows = [tuple(s["g"]) + (sid, float(s["lo"]), float(s["hi"]), s["below"] is not None)
                for sid, s in searches.items()]
        open_df = spark.createDataFrame(rows, schema=schema)
        width = (F.col("_hi") - F.col("_lo")) / F.lit(float(buckets))
        bucket = (F.when(F.col("_v") < F.col("_lo"), F.lit(-1))
                  .when(F.col("_hi") == F.col("_lo"), F.lit(0))
                  .otherwise(F.least(F.floor((F.col("_v") - F.col("_lo")) / width).cast("int"), F.lit(buckets - 1))))
        counted = (
            data.join(F.broadcast(open_df), on=keys)
            .where((F.col("_v") <= F.col("_hi")) & ((F.col("_v") >= F.col("_lo")) | ~F.col("_known")))
            .withColumn("_b", bucket)
            .groupBy("_sid", "_b")
            .agg(F.count(F.lit(1)).alias("c"), F.min("_v").alias("bmin"), F.max("_v").alias("bmax"))
            .collect()
        )
        by_search: dict[int, list] = {}
        for row in counted:
            by_search.setdefault(row["_sid"], []).append((row["_b"], row["c"], row["bmin"], row["bmax"]))
        for sid in list(searches):
            s = searches[sid]
            cells = sorted(by_search.get(sid, []))
            below = s["below"]
            if below is None:
                below = sum(c for b, c, _, _ in cells if b == -1)
            inside = [x for x in cells if x[0] >= 0]
            if not (below <= s["r"] < below + sum(c for _, c, _, _ in inside)):
                # The approximate bracket missed the rank: search the whole range instead.
                s.update(lo=s["min"], hi=s["max"], below=0)
                continue
            for _, c, bmin, bmax in inside:
                if below + c > s["r"]:
                    if bmin == bmax:
                        found[(s["g"], s["r"])] = bmin
                        del searches[sid]
                    else:
                        s.update(lo=bmin, hi=bmax, below=below)
                    break
                below += c
    if searches:
        raise RuntimeError("quantile search did not converge")
    return {g: _interpolate(found, g, items) for g, items in wanted.items()}


def _sortable(bits: np.ndarray) -> np.ndarray:
    """The bits of doubles as integers in the order of the doubles; the same call leads back."""
    return bits ^ ((bits >> 63) & np.int64(2 ** 63 - 1))


def _cell_counts(values: DataFrame, open_cells: dict[int, list[int]], known: int, bits: int) -> dict[int, dict[int, int]]:
    """Values per column and cell of ``bits`` leading bits, inside the open cells of ``known`` bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at, cells in open_cells.items():
                # Adding zero turns -0.0 into 0.0.
                keys = _sortable((batch.column(at).drop_null().to_numpy(zero_copy_only=False) + 0.0).view(np.int64))
                if known:
                    keys = keys[np.isin(keys >> (64 - known), cells)]
                cell, often = np.unique(keys >> (64 - bits), return_counts=True)
                found.append((np.full(len(cell), at, np.int32), cell, often.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["at", "cell", "n"])

    out: dict[int, dict[int, int]] = {}
    for r in values.mapInArrow(count, "at int, cell long, n long").groupBy("at", "cell").agg(F.sum("n").alias("n")).collect():
        out.setdefault(r["at"], {})[r["cell"]] = r["n"]
    return out


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     few: int = FEW_VALUES) -> dict[str, dict[float, float]]:
    """Linearly interpolated quantiles of whole columns: {column: {p: value}}, without columns that have no values.

    Every pass counts the values by their leading bits and keeps the cells that hold a wanted rank. Once those hold
    few values, or all bits are told apart, the values themselves are known. ``df`` is read once a pass.
    """
    if not columns:
        return {}
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    counts = _cell_counts(values, {at: [] for at in range(len(columns))}, 0, FIRST_BITS)
    totals = {at: sum(cells.values()) for at, cells in counts.items()}
    # Per column and wanted rank: the cell that holds it, and the rank inside that cell.
    places = {(at, r): (0, r) for at, n in totals.items() for p in probs for r in _target_ranks(n, p)[:2]}
    known, bits = 0, FIRST_BITS
    while places:
        inside: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for at, cells in counts.items():
            for cell in sorted(cells):
                inside.setdefault((at, cell >> (bits - known) if known else 0), []).append((cell, cells[cell]))
        held = {}
        for (at, rank), (parent, left) in places.items():
            for cell, n in inside[at, parent]:
                if left < n:
                    break
                left -= n
            places[at, rank] = cell, left
            held[at, cell] = n
        if bits == 64:
            break
        known, bits = bits, 64 if sum(held.values()) <= few * len(counts) else min(64, bits + MORE_BITS)
        open_cells: dict[int, list[int]] = {}
        for at, cell in held:
            open_cells.setdefault(at, []).append(cell)
        counts = _cell_counts(values, open_cells, known, bits)
    value = {place: float(_sortable(np.array([cell])).view(np.float64)[0]) for place, (cell, _) in places.items()}
    out: dict[str, dict[float, float]] = {}
    for at, n in totals.items():
        for p in probs:
            low, high, part = _target_ranks(n, p)
            v0, v1 = value[at, low], value[at, high]
            out.setdefault(columns[at], {})[p] = v0 if v0 == v1 or not part else (low + 1 - p * (n - 1)) * v0 + part * v1
    return out


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> dict[str, list[float | None]]:
    """One bounded-memory pass of ``percentile_approx`` for all columns (rank error <= n/accuracy)."""
    aggs = [F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(c) for c in columns]
    row = df.agg(*aggs).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probs)) for c in columns}
