"""Jobs on tables as clusters write them: directories of part files, changed columns, replayed scans."""

import os

import pytest
from pyspark.sql import functions as F

from foldwise.operators.cleaning import iqr_fences, outlier_counts
from foldwise.plans import scan_jobs, stream_jobs
from foldwise.schema import SHAPE_COLUMNS
from foldwise.session import work_folder
from foldwise.sources.workbooks import NUMBER


def rows(frame):
    return sorted(map(str, frame.collect()))


@pytest.fixture(scope="module")
def parts(spark, small):
    folder = work_folder(spark, "parts")
    spark.read.parquet(f"{small}/grain_scans.parquet").repartition(3).write.parquet(f"{folder}/grain_scans.parquet")
    return folder


@pytest.mark.parametrize("job", ["stream_null_report", "stream_clean_scans", "score_scans_stream"])
def test_streams_read_directories_like_files(spark, small, parts, job):
    from_parts = rows(getattr(stream_jobs, job)(spark, parts))
    assert from_parts and len(from_parts) == len(rows(getattr(stream_jobs, job)(spark, small)))


def test_stream_resumes_in_a_named_folder(spark, parts):
    output = work_folder(spark, "named")
    once = stream_jobs.stream_clean_scans(spark, parts, output).count()
    assert once and stream_jobs.stream_clean_scans(spark, parts, output).count() == once


def test_roles_follow_the_stored_schema(spark, small):
    folder = work_folder(spark, "schema")
    scans = spark.read.parquet(f"{small}/grain_scans.parquet")
    scans.drop("Extent").withColumn("added", F.lit("x")).write.parquet(f"{folder}/grain_scans.parquet")
    names = [r.column_name for r in scan_jobs.select_by_type(spark, folder).orderBy("col_position").collect()]
    assert "Extent" not in names and len(names) >= len(scans.columns) - 1


def test_column_without_values_keeps_its_row(spark, small):
    study = scan_jobs.study(spark, small).withColumn("Extent", F.lit(None).cast("double"))
    fences = iqr_fences(study)
    assert set(fences) == set(SHAPE_COLUMNS) and fences["Extent"].lower is None
    counts = {r.column_name: r.outliers for r in outlier_counts(study, fences).collect()}
    assert set(counts) == set(SHAPE_COLUMNS) and counts["Extent"] == 0


def test_only_plain_numbers_are_numbers(spark):
    texts = ["12", "-1.5", ".5", "3.", "1e-3", "NaN", "Infinity", "1d", "n/a", "", "1,5"]
    kept = spark.createDataFrame([(t,) for t in texts], "t string").where(F.col("t").rlike(NUMBER)).collect()
    assert [r.t for r in kept] == texts[:5]
