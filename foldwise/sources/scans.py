"""Reading grain scans and splitting them into study rows and a quarantine.

Every study job starts from ``load_scans`` (declared schema, NaN read as null) and
``study_rows`` (one row per scan_id, normalised label, no unusable rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.exprs import nan_to_null, normalise_label
from foldwise.schema import SCAN_SCHEMA, SHAPE_COLUMNS, TARGET

SHIPPED_COLUMNS = [f.name for f in SCAN_SCHEMA.fields]


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column, keeping column order and other values."""
    cols = [
        nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def load_scans(spark: SparkSession, path: str) -> DataFrame:
    """Raw scans with the declared schema, NaN as null; fails when ``path`` is missing."""
    return nan_as_null(spark.read.schema(SCAN_SCHEMA).parquet(path))


def with_validation(scans: DataFrame, label_col: str = TARGET, shape_cols=SHAPE_COLUMNS) -> DataFrame:
    """One row per scan_id with ``class_label``, ``reason`` and ``status`` added.

    Copies share a scan_id and are equal, so any one of them stands for the scan. The reason is
    'no_label' for a missing or blank label, else 'non_positive' when a shape value is zero or
    negative (null and very large values are not reasons), else null.
    """
    present = [c for c in shape_cols if c in scans.columns]
    non_positive = F.lit(False)
    for c in present:
        non_positive = non_positive | F.coalesce(F.col(c) <= 0, F.lit(False))
    label = normalise_label(F.col(label_col))
    return (
        scans.dropDuplicates(["scan_id"])
        .withColumn("class_label", label)
        .withColumn(
            "reason",
            F.when(F.col("class_label").isNull(), F.lit("no_label"))
            .when(non_positive, F.lit("non_positive"))
            .otherwise(F.lit(None).cast("string")),
        )
        .withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))
    )


def validate_scans(scans: DataFrame) -> DataFrame:
    """The validation outcome per scan: scan_id, class_label, status, reason."""
    return with_validation(scans).select("scan_id", "class_label", "status", "reason")


def study_rows(scans: DataFrame) -> DataFrame:
    """Valid scans, all stored columns plus ``class_label``."""
    return with_validation(scans).where(F.col("status") == "valid").drop("reason", "status")


def quarantined_rows(scans: DataFrame) -> DataFrame:
    """Scans unfit for the study, with their reason."""
    return with_validation(scans).where(F.col("status") == "quarantined").drop("status")


def write_validated(scans: DataFrame, folder: str) -> tuple[str, str]:
    """Write the study table and the quarantine under ``folder``; returns both paths."""
    checked = with_validation(scans)
    study_path, quarantine_path = f"{folder}/study", f"{folder}/quarantine"
    checked.where(F.col("status") == "valid").drop("reason", "status").write.mode("overwrite").parquet(study_path)
    checked.where(F.col("status") == "quarantined").drop("status").write.mode("overwrite").parquet(quarantine_path)
    return study_path, quarantine_path


def preview(scans: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` scans with the smallest scan_id (copies once), ordered by scan_id.

    The ids are found first from the id column alone (a top-k over distinct ids, so only ids
    are shuffled); the ``n`` chosen ids are broadcast to pick their rows.
    """
    ids = scans.select("scan_id").distinct().orderBy("scan_id").limit(n)
    picked = scans.join(F.broadcast(ids), "scan_id", "left_semi")
    return picked.dropDuplicates(["scan_id"]).orderBy("scan_id").limit(n)


def study_shape_frame(study: DataFrame, shape_cols=SHAPE_COLUMNS) -> DataFrame:
    """scan_id, the shape columns as double, class_label."""
    return study.select("scan_id", *[F.col(c).cast("double").alias(c) for c in shape_cols], "class_label")
