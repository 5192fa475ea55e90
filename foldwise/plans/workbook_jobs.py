"""Jobs over uploaded measurement workbooks: ingest and clean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.exprs import normalise_label
from foldwise.operators.cleaning import dictionary_frame, fit_cleaning
from foldwise.schema import SHAPE_COLUMNS, table_path
from foldwise.session import work_folder
from foldwise.sources.workbooks import load_uploads
from foldwise.sources.workbooks import read_workbooks as ingest


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded workbook's first sheet as one table; writes the rows and the quarantine."""
    rows, quarantine = ingest(load_uploads(spark, table_path(folder, "sheet_uploads")))
    out = work_folder(spark, "workbook-rows")
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/rows")


def workbook_study_rows(rows: DataFrame) -> DataFrame:
    """Labelled workbook rows without a non-positive shape value, keyed by (upload_id, row_number)."""
    bad = F.lit(False)
    for c in SHAPE_COLUMNS:
        bad = bad | F.coalesce(F.col(c) <= 0, F.lit(False))
    return rows.withColumn("class_label", normalise_label(F.col("Class"))) \
        .where(F.col("class_label").isNotNull() & ~bad)


def clean_workbook_table(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook rows cleaned into the study's numeric table (no station, so no indicators);
    writes the cleaned table and the label dictionary."""
    rows = read_workbooks(spark, folder)
    study = workbook_study_rows(rows)
    model = fit_cleaning(study, string_column=None, id_cols=("upload_id", "row_number"))
    out = work_folder(spark, "workbook-clean")
    dictionary_frame(spark, model.labels).write.mode("overwrite").parquet(f"{out}/label_dictionary")
    model.save(spark, f"{out}/cleaning_model")
    model.transform(study).write.mode("overwrite").parquet(f"{out}/cleaned")
    return spark.read.parquet(f"{out}/cleaned")
