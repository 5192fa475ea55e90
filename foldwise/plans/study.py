"""The prepared study: cleaning fitted on the study rows and the model-ready feature rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.cleaning import CleaningModel, fit_cleaning
from foldwise.operators.features import prepare_features
from foldwise.plans.scan_jobs import study
from foldwise.session import work_folder


@dataclass
class PreparedStudy:
    model: CleaningModel
    study: DataFrame
    cleaned: DataFrame   # scan_id, scaled shape columns, station indicators, class_code
    features: DataFrame  # scan_id, features array, class_code

    @property
    def names(self) -> list[str]:
        return self.model.feature_columns

    @property
    def n_classes(self) -> int:
        return len(self.model.labels)


def prepare(spark: SparkSession, folder: str, check: bool = False) -> PreparedStudy:
    """Fit the cleaning on the study rows of ``folder`` and derive the feature rows.

    The cleaned table is written once and read back, so the later passes of a job (moments,
    projections, fits) scan a compact table instead of repeating the de-duplication and the
    cleaning, and a lost executor recomputes from that table.
    """
    st = study(spark, folder)
    rows = st.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_cleaning(rows, cached=True)
        out = work_folder(spark, "cleaned-study")
        model.transform(rows).write.mode("overwrite").parquet(out)
    finally:
        rows.unpersist()
    cleaned = spark.read.parquet(out)
    return PreparedStudy(model, st, cleaned, prepare_features(cleaned, check=check))
