import os
import tempfile

from pyspark.sql import functions as F

from foldwise.operators import naive_bayes as nb
from foldwise.plans import stream_jobs
from foldwise.plans.study import prepare


def test_clean_stream_equals_batch(spark, small):
    ps = prepare(spark, small)
    got = sorted(tuple(r) for r in stream_jobs.stream_clean_scans(spark, small).collect())
    want = sorted(tuple(r) for r in ps.cleaned.collect())
    assert got == want


def test_null_monitor_totals(spark, small):
    report = stream_jobs.stream_null_report(spark, small)
    total = report.agg(F.sum("scans")).first()[0]
    raw = spark.read.parquet(os.path.join(small, "grain_scans.parquet"))
    assert total == raw.select("scan_id").distinct().count()


def test_score_stream_agrees_with_batch_predictions(spark, small):
    ps = prepare(spark, small)
    model = nb.fit(ps.features)
    batch = {r.scan_id: r.predicted for r in nb.score(ps.features, {0: model}, ps.n_classes).collect()}
    scored = {r.scan_id: r.predicted_label for r in stream_jobs.score_scans_stream(spark, small).collect()}
    labels = ps.model.labels
    assert all(scored[s] == labels[p] for s, p in batch.items())
