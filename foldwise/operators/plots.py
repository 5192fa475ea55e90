"""Plot-ready tables: projection coordinates, shared-bin class histograms, class density curves."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200


def histogram(df: DataFrame, value: str, label: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts per (label, bin) on equal-width bins shared by all labels, zero counts included.

    The bin of v is floor((v - min) / width) + 1, and the maximum goes to the last bin.
    """
    rng = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    width = (hi - lo) / bins if hi > lo else 1.0
    b = F.least(F.floor((F.col(value) - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = df.groupBy(label, b.alias("bin")).agg(F.count(F.lit(1)).alias("n_rows"))
    grid = df.select(label).distinct().select(label, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [label, "bin"], "left").select(
        F.col(label).alias("class_label"), "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_low"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_high"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def density(df: DataFrame, value: str, label: str, bins: int = HISTOGRAM_BINS,
            points: int = DENSITY_POINTS) -> DataFrame:
    """Per-label Gaussian density on ``points`` evenly spaced x, scaled to histogram counts.

    Bandwidth is Scott's rule s * n^(-1/5) per label; labels with fewer than two rows or no
    spread are left out. Each row adds its kernel at every grid point of its label, and the
    partial sums are combined map-side, so no label's values are ever gathered in one place.
    """
    rng = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    width = (rng["hi"] - rng["lo"]) / bins if rng["hi"] > rng["lo"] else 1.0
    stats = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(value).alias("s"),
                                  F.min(value).alias("lo"), F.max(value).alias("hi")) \
        .where((F.col("n") >= 2) & (F.col("s") > 0)) \
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))) \
        .withColumn("x0", F.col("lo") - F.lit(3.0) * F.col("h")) \
        .withColumn("step", (F.col("hi") - F.col("lo") + F.lit(6.0) * F.col("h")) / F.lit(points - 1))
    # One row per label: a table bounded by the number of classes.
    rows = df.join(F.broadcast(stats.select(label, "h", "x0", "step")), label)
    pt = F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")
    x = F.col("x0") + (F.col("point") - 1) * F.col("step")
    kernel = F.exp(-F.pow(x - F.col(value), 2) / (F.lit(2.0) * F.col("h") * F.col("h"))) / (
        F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return rows.select(label, value, "h", "x0", "step", pt).groupBy(label, "point").agg(
        F.first(x).alias("x"), (F.sum(kernel) * F.lit(width)).alias("value")) \
        .select(F.col(label).alias("class_label"), F.col("point").cast("int"), "x", "value")
