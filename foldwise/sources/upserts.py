"""Keeping tables current as rows arrive: study-table merge by scan_id and incremental workbook ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.schema import SHAPE_COLUMNS
from foldwise.sources import tables, workbooks
from foldwise.sources.scans import nan_as_null, with_validation

STUDY_COLUMNS = ["scan_id", "class_label", "station", "captured_at"] + SHAPE_COLUMNS
STUDY_SCHEMA = T.StructType(
    [T.StructField("scan_id", T.LongType()), T.StructField("class_label", T.StringType()),
     T.StructField("station", T.StringType()), T.StructField("captured_at", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in SHAPE_COLUMNS])
QUARANTINE_SCHEMA = T.StructType([T.StructField("scan_id", T.LongType()), T.StructField("reason", T.StringType())])


def upsert_scans(batch: DataFrame, root: str) -> int:
    """Merge one arriving batch of raw scans into the study table at ``root`` by scan_id.

    Valid rows replace a known scan_id or are inserted; rows failing validation go to the
    quarantine table. An arriving scan leaves the table that it no longer belongs to. Replaying a batch writes an equal table.
    """
    spark = batch.sparkSession
    checked = with_validation(nan_as_null(batch))
    arriving = checked.where(F.col("status") == "valid").select(
        "scan_id", "class_label", "station", "captured_at", *[F.col(c).cast("double").alias(c) for c in SHAPE_COLUMNS])
    version, _ = tables.current_version(spark, f"{root}/study")
    old = tables.read_current(spark, f"{root}/study", STUDY_SCHEMA)
    merged = old.join(checked.select("scan_id"), "scan_id", "left_anti").unionByName(arriving)
    quarantined = checked.where(F.col("status") == "quarantined").select("scan_id", "reason")
    q_old = tables.read_current(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
    tables.commit(q_old.join(checked.select("scan_id"), "scan_id", "left_anti").unionByName(quarantined),
                  f"{root}/quarantine")
    return tables.commit(merged, f"{root}/study", expected=version)


def study_table(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_current(spark, f"{root}/study", STUDY_SCHEMA)


ROW_SCHEMA = T.StructType([T.StructField("upload_id", T.LongType()), T.StructField("row_number", T.IntegerType())]
                          + [T.StructField(c, T.DoubleType()) for c in SHAPE_COLUMNS]
                          + [T.StructField("Class", T.StringType())])
MANIFEST_SCHEMA = T.StructType([T.StructField("upload_id", T.LongType()),
                                T.StructField("content_hash", T.StringType()),
                                T.StructField("error", T.StringType())])


def ingest_uploads(uploads: DataFrame, root: str) -> int:
    """Add the uploads not yet ingested to the workbook table at ``root``; safe to stop and rerun.

    The manifest records every ingested upload with its content hash. Bytes seen before count
    once, under the lowest upload_id: when a copy arrives under a lower id, its rows replace the
    rows of the higher one. Rows and manifest change together in one commit.
    """
    spark = uploads.sparkSession
    version, _ = tables.current_version(spark, f"{root}/manifest")
    manifest = tables.read_current(spark, f"{root}/manifest", MANIFEST_SCHEMA)
    rows = tables.read_current(spark, f"{root}/rows", ROW_SCHEMA)
    hashed = uploads.withColumn("content_hash", F.sha2(F.col("content"), 256))
    new = hashed.join(manifest.select("upload_id"), "upload_id", "left_anti")
    if new.isEmpty():
        return version
    # The kept upload of each content: the lowest id over the manifest and the new uploads.
    seen = manifest.select("upload_id", "content_hash").unionByName(new.select("upload_id", "content_hash"))
    kept = seen.groupBy("content_hash").agg(F.min("upload_id").alias("upload_id"))
    to_read = new.join(kept.select("upload_id"), "upload_id", "left_semi")
    sheets = workbooks.unzip_sheets(to_read)
    new_rows = workbooks.parse_sheets(sheets)
    errors = sheets.select("upload_id", "error")
    superseded = manifest.join(kept.select("upload_id"), "upload_id", "left_anti").select("upload_id")
    keep_rows = rows.join(superseded, "upload_id", "left_anti").join(new_rows.select("upload_id").distinct(),
                                                                     "upload_id", "left_anti")
    new_manifest = new.join(errors, "upload_id", "left").select("upload_id", "content_hash", "error")
    tables.commit(keep_rows.unionByName(new_rows), f"{root}/rows")
    return tables.commit(manifest.unionByName(new_manifest), f"{root}/manifest", expected=version)


def ingested_rows(spark: SparkSession, root: str) -> DataFrame:
    """The workbook table: rows of committed, kept, readable uploads."""
    rows = tables.read_current(spark, f"{root}/rows", ROW_SCHEMA)
    manifest = tables.read_current(spark, f"{root}/manifest", MANIFEST_SCHEMA)
    kept = manifest.groupBy("content_hash").agg(F.min("upload_id").alias("upload_id"))
    return rows.join(kept.select("upload_id"), "upload_id", "left_semi")


def quarantined_uploads(spark: SparkSession, root: str) -> DataFrame:
    manifest = tables.read_current(spark, f"{root}/manifest", MANIFEST_SCHEMA)
    return manifest.where(F.col("error").isNotNull()).select("upload_id", "error")
