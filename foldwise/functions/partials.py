"""Per-partition NumPy partial sums, reduced by key in Spark.

Iterative fits (Newton steps, boosting levels) need, per pass, a fixed-size sum over all rows
for each model: a gradient and Hessian, or a histogram. Each task folds its rows into one
array per key with NumPy; Spark shuffles the partial arrays by key and a grouped Pandas step
adds them. Only the summed arrays, whose size does not grow with the row count, reach the
driver. The same pattern is how MLlib aggregates its own statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def partial_schema(n_keys: int) -> str:
    return ", ".join([f"k{i} int" for i in range(n_keys)] + ["payload binary"])


def encode(partials: dict[tuple, np.ndarray], n_keys: int) -> pd.DataFrame:
    keys = list(partials)
    data = {f"k{i}": [k[i] for k in keys] for i in range(n_keys)}
    data["payload"] = [np.ascontiguousarray(partials[k], dtype=np.float64).tobytes() for k in keys]
    return pd.DataFrame(data)


def summed(pdf: pd.DataFrame, n_keys: int) -> pd.DataFrame:
    total = None
    for b in pdf["payload"]:
        arr = np.frombuffer(b, dtype=np.float64)
        total = arr.copy() if total is None else total + arr
    out = {f"k{i}": [int(pdf[f"k{i}"].iloc[0])] for i in range(n_keys)}
    out["payload"] = [total.tobytes()]
    return pd.DataFrame(out)


def reduce_partials(df: DataFrame, partial_fn: Callable[[pd.DataFrame], dict[tuple, np.ndarray]],
                    n_keys: int, reducer: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                    reducer_schema: str | None = None) -> list:
    """Sum ``partial_fn``'s arrays by key over all rows of ``df``; returns the collected rows.

    ``partial_fn`` maps one Arrow batch (as pandas) to {key tuple of ints: float64 array}. The
    default reducer adds the arrays; another ``reducer`` may also post-process each key's total
    (for example choose a split) on the executors, returning ``reducer_schema`` rows.
    """
    one_task = df.rdd.getNumPartitions() == 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            for key, arr in partial_fn(pdf).items():
                if key in acc:
                    acc[key] = acc[key] + arr
                else:
                    acc[key] = np.array(arr, dtype=np.float64)
        if acc and one_task and reducer is not None:
            # A single task sees every row, so its partial sums are the totals.
            yield pd.concat([reducer(encode({k: v}, n_keys)) for k, v in acc.items()], ignore_index=True)
        elif acc:
            yield encode(acc, n_keys)

    schema = partial_schema(n_keys)
    if one_task:
        return df.mapInPandas(run, reducer_schema if reducer is not None else schema).collect()
    parts = df.mapInPandas(run, schema)
    keys = [f"k{i}" for i in range(n_keys)]
    if reducer is None:
        return parts.groupBy(*keys).applyInPandas(lambda p: summed(p, n_keys), schema).collect()
    return parts.groupBy(*keys).applyInPandas(reducer, reducer_schema).collect()


def as_arrays(rows: Sequence, n_keys: int) -> dict[tuple, np.ndarray]:
    return {tuple(r[f"k{i}"] for i in range(n_keys)): np.frombuffer(r["payload"], dtype=np.float64) for r in rows}


def matrix(column: pd.Series) -> np.ndarray:
    """Stack an Arrow array column (one list per row) into an n x d float matrix."""
    if len(column) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in column.to_numpy()])
