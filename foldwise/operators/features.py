"""Turning a cleaned table into (id, features array, integer target) rows for model fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def feature_columns(df: DataFrame, id_cols: Sequence[str], target: str) -> list[str]:
    return [c for c in df.columns if c not in id_cols and c != target]


def prepare_features(df: DataFrame, id_cols: Sequence[str] = ("scan_id",), target: str = "class_code",
                     check: bool = True) -> DataFrame:
    """ids, ``features`` (array of doubles in column order) and the integer target.

    Fails on an empty table, an absent target, a non-numeric feature column or a null feature.
    """
    if target not in df.columns:
        raise ValueError(f"target column {target} is absent")
    cols = feature_columns(df, id_cols, target)
    bad = [c for c in cols if not isinstance(df.schema[c].dataType, T.NumericType)]
    if bad:
        raise ValueError(f"non-numeric feature columns: {bad}")
    if not cols:
        raise ValueError("no feature columns")
    out = df.select(*id_cols, F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
                    F.col(target).cast("int").alias(target))
    if check:
        row = out.agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.exists("features", lambda x: x.isNull() | F.isnan(x))).alias("nulls"),
                      F.count_if(F.col(target).isNull()).alias("no_target")).first()
        if row["n"] == 0:
            raise ValueError("empty input")
        if row["nulls"]:
            raise ValueError(f"{row['nulls']} rows have null features")
        if row["no_target"]:
            raise ValueError(f"{row['no_target']} rows have no target")
    return out
