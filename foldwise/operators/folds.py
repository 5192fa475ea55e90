"""Stratified, seeded fold assignment.

Within each class, rows are ordered by md5('seed:id') (ties by id) and dealt round-robin, each
class continuing the deal where the previous class (in code order) stopped. Fold sizes within a
class, and the fold totals, differ by at most one, and the deal depends only on seed, id and
class. The rank is computed bucket by bucket (``seeded_rank``), never as one window per class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.ranking import bucket_digits, seeded_rank

OUTER_FOLDS = 5
INNER_FOLDS = 3
SEED = 42
INNER_SEED_OFFSET = 100


def class_starts(df: DataFrame, label_col: str, groups=()) -> tuple[int, F.Column]:
    """Row count and, per row, where its class's deal starts: the rows of lower classes in its group.

    The counts are one row per (group, class), so they are collected and enter as a literal map.
    """
    groups = list(groups)
    counts = df.groupBy(*groups, label_col).agg(F.count(F.lit(1)).alias("_n")).collect()
    starts: dict[tuple, int] = {}
    running: dict[tuple, int] = {}
    for r in sorted(counts, key=lambda r: tuple(r[g] for g in groups) + (r[label_col],)):
        g = tuple(r[x] for x in groups)
        starts[g + (r[label_col],)] = running.get(g, 0)
        running[g] = running.get(g, 0) + r["_n"]
    key = F.concat_ws(":", *[F.col(c).cast("string") for c in groups + [label_col]])
    mapping = F.create_map(*[x for k, v in starts.items()
                             for x in (F.lit(":".join(str(p) for p in k)), F.lit(v))])
    total = sum(r["_n"] for r in counts)
    return total, F.coalesce(F.element_at(mapping, key), F.lit(0)).cast("long")


def stratified_folds(df: DataFrame, k: int = OUTER_FOLDS, seed: int = SEED, id_col: str = "scan_id",
                     label_col: str = "class_code", fold_col: str = "fold") -> DataFrame:
    """``df`` with ``fold_col`` in 1..k added, balanced within every class and overall."""
    n, start = class_starts(df, label_col)
    ranked = seeded_rank(df, id_col, seed, [label_col], rank_col="_rank", hex_digits=bucket_digits(n))
    return ranked.withColumn(fold_col, ((start + F.col("_rank") - 1) % k + 1).cast("int")).drop("_rank")


def inner_folds(folded: DataFrame, k_outer: int = OUTER_FOLDS, k_inner: int = INNER_FOLDS, seed: int = SEED,
                id_col: str = "scan_id", label_col: str = "class_code", fold_col: str = "fold") -> DataFrame:
    """Training rows of every outer fold f, dealt into ``k_inner`` folds with seed seed + f + 100.

    One row per (outer_fold, training row): the row's columns plus outer_fold and inner_fold.
    """
    outer = F.explode(F.array(*[F.lit(f).cast("int") for f in range(1, k_outer + 1)]))
    train = folded.withColumn("outer_fold", outer).where(F.col(fold_col) != F.col("outer_fold"))
    inner_seed = (F.lit(seed + INNER_SEED_OFFSET) + F.col("outer_fold")).cast("string")
    n, start = class_starts(train, label_col, ["outer_fold"])
    ranked = seeded_rank(train, id_col, inner_seed, ["outer_fold", label_col], rank_col="_rank",
                         hex_digits=bucket_digits(n))
    return ranked.withColumn("inner_fold", ((start + F.col("_rank") - 1) % k_inner + 1).cast("int")).drop("_rank")


def fold_split(folded: DataFrame, k: int = OUTER_FOLDS, id_col: str = "scan_id", fold_col: str = "fold") -> DataFrame:
    """One row per (outer_fold, row): 'test' for the row's own fold, else 'train'."""
    outer = F.explode(F.array(*[F.lit(f).cast("int") for f in range(1, k + 1)]))
    return (
        folded.select(id_col, fold_col, outer.alias("outer_fold"))
        .select("outer_fold", id_col, fold_col,
                F.when(F.col(fold_col) == F.col("outer_fold"), "test").otherwise("train").alias("role"))
    )
