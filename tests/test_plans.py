"""Physical-plan properties: scans read only the columns a job needs, filters reach the scan."""

import re

from pyspark.sql import functions as F

from foldwise.plans import result_jobs, scan_jobs
from foldwise.plans.model_jobs import coded_rows
from foldwise.operators.folds import stratified_folds


def _plan(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _read_schemas(plan):
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_metrics_do_not_read_probabilities(spark, small):
    plan = _plan(result_jobs.weighted_f1(spark, small))
    schemas = _read_schemas(plan)
    assert schemas and all("probability" not in s for s in schemas)


def test_moments_skip_unused_scan_columns(spark, small):
    plan = _plan(scan_jobs.column_moments(spark, small))
    schemas = _read_schemas(plan)
    assert schemas and all("operator_note" not in s and "lot_code" not in s for s in schemas)


def test_folds_rank_inside_hash_buckets(spark, small):
    plan = _plan(stratified_folds(coded_rows(spark, small)))
    # The rank itself runs per (class, hash bucket); only the small per-bucket count table is
    # windowed by class alone.
    ranks = re.findall(r"Arguments: \[row_number\(\).*?\], \[([^\]]*)\]", plan)
    assert ranks and all("_bkt" in w for w in ranks)


def test_filter_reaches_the_scan(spark, small):
    df = scan_jobs.load_scans(spark, small).where(F.col("scan_id") > 5)
    assert "PushedFilters: [IsNotNull(scan_id), GreaterThan(scan_id,5)]" in _plan(df)
