"""Nearest centroid: a row gets the class whose mean feature vector is nearest.

It is not one of the study's classifiers, but shows what nested_cv needs of a classifier that a caller brings: a name, and
fit, which takes the training rows (features, class_code), the number of classes and the parameters of a candidate, and
returns a model. The model's transform adds predicted, and may add probability.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F


@dataclass(frozen=True)
class NearestCentroid:
    name: str = "Nearest Centroid"

    def fit(self, train: DataFrame, n_classes: int, distance: str = "euclidean") -> CentroidModel:
        """One aggregation; classes without training rows have no centroid."""
        if distance not in ("euclidean", "manhattan"):
            raise ValueError(f"unknown distance {distance}")
        d = len(train.select("features").first()["features"])
        means = train.groupBy("class_code").agg(F.array(*[F.avg(F.col("features")[j]) for j in range(d)]).alias("centre"))
        return CentroidModel({r["class_code"]: r["centre"] for r in means.collect()}, n_classes, distance)


@dataclass
class CentroidModel:
    centres: dict[int, list[float]]
    n_classes: int
    distance: str

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add predicted, the lowest code on ties."""
        step = (lambda a, b: (a - b) * (a - b)) if self.distance == "euclidean" else (lambda a, b: F.abs(a - b))
        away = F.array(*[F.aggregate(F.zip_with("features", F.array(*map(F.lit, self.centres[c])), step), F.lit(0.0), lambda t, v: t + v)
                         if c in self.centres else F.lit(float("inf")) for c in range(self.n_classes)])
        return rows.withColumn("_away", away).withColumn(
            "predicted", (F.array_position("_away", F.array_min("_away")) - 1).cast("int")).drop("_away")
