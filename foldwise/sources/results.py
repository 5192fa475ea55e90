"""Readers of logged study results and a delimited-text writer that reads back what it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from foldwise.schema import FOLD_SCORE_SCHEMA, PREDICTION_SCHEMA
from foldwise.sources.scans import nan_as_null

PREDICTION_KEY = ["run_id", "data", "classifier", "row_id"]


def load_fold_scores(spark: SparkSession, path: str) -> DataFrame:
    """Logged fold scores with the declared schema, NaN read as null."""
    return nan_as_null(spark.read.schema(FOLD_SCORE_SCHEMA).parquet(path))


def load_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Logged held-out predictions, one row per (run_id, data, classifier, row_id).

    Rows equal in that key are copies, so dropping repeats by key keeps every distinct row.
    """
    return spark.read.schema(PREDICTION_SCHEMA).parquet(path).dropDuplicates(PREDICTION_KEY)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write comma-separated text with one header row, replacing earlier output, and read it back.

    Doubles are written in their shortest round-trip form, so the rows read back equal the rows
    written. The read uses the written schema, not inference.
    """
    df.write.mode("overwrite").option("header", True).csv(path)
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    return df.sparkSession.read.schema(schema).option("header", True).csv(path)
