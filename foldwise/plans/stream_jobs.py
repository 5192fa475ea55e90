"""Streaming and incremental jobs over arriving scans and uploads.

Each job keeps its table and checkpoint under ``output``; called again with the same folder it resumes there.
Without one it starts afresh in a new work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from foldwise.operators import naive_bayes as nb
from foldwise.plans.study import prepare
from foldwise.session import work_folder
from foldwise.sources import tables
from foldwise.streaming import scans as streams

NULL_REPORT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("station", T.StringType()),
    T.StructField("scans", T.LongType()), T.StructField("missing_any", T.LongType()),
    T.StructField("no_label", T.LongType())])


def stream_clean_scans(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Scans read as a stream, cleaned with the statistics fitted once on the study table."""
    ps = prepare(spark, folder)
    out = output or work_folder(spark, "stream-clean-scans")
    streams.use_rocksdb(spark)
    streams.run_to_table(streams.clean_stream(streams.read_scan_stream(spark, folder), ps.model),
                         f"{out}/rows", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows")


def stream_null_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Missing-value counts of arriving scans per capture hour and station, kept by a stream."""
    out = output or work_folder(spark, "stream-null-report")
    streams.use_rocksdb(spark)
    streams.run_to_table(streams.null_monitor(streams.read_scan_stream(spark, folder)), f"{out}/report",
                         f"{out}/checkpoint", mode="complete")
    return tables.read_current(spark, f"{out}/report", NULL_REPORT_SCHEMA)


def score_scans_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Arriving scans classified by naive Bayes fitted once on the study table."""
    ps = prepare(spark, folder)
    model = nb.fit(ps.features)
    out = output or work_folder(spark, "stream-scores")
    streams.use_rocksdb(spark)
    streams.run_to_table(streams.score_stream(streams.read_scan_stream(spark, folder), ps.model, model),
                         f"{out}/rows", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows")
