"""Ranks and running sums without a window over a whole class.

A window partitioned by class alone sends a whole class, possibly a third of the table, to one
task. These helpers split the order into buckets first: each bucket is totalled, the totals
(one small row per bucket) give every bucket its offset, and the window runs inside each bucket.
The result equals the window over the whole partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.exprs import seeded_hash


ROWS_PER_BUCKET = 1_000_000


def bucket_digits(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hex digits of the hash prefix so that a bucket holds about ``rows_per_bucket`` rows (3 to 6)."""
    need = max(1.0, n_rows / rows_per_bucket)
    return max(3, min(6, 3 + math.ceil(math.log(need, 16))))


def seeded_rank(df: DataFrame, id_col: str, seed, partition_cols: Sequence[str] = (), rank_col: str = "rank",
                hex_digits: int = 3) -> DataFrame:
    """Add ``rank_col``: 1-based rank within ``partition_cols`` ordered by (md5('seed:id'), id).

    ``seed`` is a constant or a column (a per-row seed, such as one per outer fold). The order
    depends only on the seed and the id, never on row order or partitioning.
    """
    parts = list(partition_cols)
    seed_c = seed if isinstance(seed, Column) else F.lit(str(seed))
    hashed = df.withColumn("_h", seeded_hash(seed_c, id_col)).withColumn("_bkt", F.substring("_h", 1, hex_digits))
    return bucketed_row_number(hashed, parts, "_bkt", [F.col("_h"), F.col(id_col)], rank_col).drop("_h", "_bkt")


def bucketed_row_number(df: DataFrame, partition_cols: Sequence[str], bucket_col: str, order: Sequence[Column],
                        out_col: str) -> DataFrame:
    """row_number() over (partition_cols, ordered by bucket then ``order``), computed bucket by bucket.

    ``bucket_col`` must sort the same way as ``order`` (for example a prefix of the sort key).
    """
    parts = list(partition_cols)
    counts = df.groupBy(*parts, bucket_col).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_cnt").over(Window.partitionBy(*parts).orderBy(bucket_col)
                               .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_cnt")
    within = Window.partitionBy(*parts, bucket_col).orderBy(*order)
    return (
        df.join(offsets, on=parts + [bucket_col])
        .withColumn(out_col, (F.col("_off") + F.row_number().over(within)).cast("long"))
        .drop("_off")
    )


def bucketed_running_sum(df: DataFrame, partition_cols: Sequence[str], bucket_col: str, order: Sequence[Column],
                         sum_cols: Sequence[str], prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``sum_cols`` within ``partition_cols`` in (bucket, order) order.

    Rows must be unique in their order keys. ``bucket_col`` must sort the same way as ``order``.
    """
    parts = list(partition_cols)
    totals = df.groupBy(*parts, bucket_col).agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*parts).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, bucket_col, *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols]
    )
    upto = Window.partitionBy(*parts, bucket_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = df.join(offsets, on=parts + [bucket_col])
    for c in sum_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_o_{c}") + F.sum(c).over(upto))
    return out.drop(*[f"_o_{c}" for c in sum_cols])
