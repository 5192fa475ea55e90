"""Each job against its DuckDB statement over the same tables, on the smallest scale and the odd copy."""

import math
import os

import duckdb
import pytest

from foldwise.plans import oracle_sql as sql
from foldwise.plans import model_jobs, result_jobs, scan_jobs

CASES = {
    "load_scans": (scan_jobs.load_scans, sql.LOAD_SCANS_SQL),
    "inject_missing": (scan_jobs.inject_missing, sql.INJECT_MISSING_SQL),
    "profile": (scan_jobs.profile, sql.PROFILE_SQL),
    "null_report": (scan_jobs.null_report, sql.NULL_REPORT_SQL),
    "stratified_folds": (model_jobs.stratified_folds, sql.STRATIFIED_FOLDS_SQL),
    "fold_split": (model_jobs.fold_split, sql.FOLD_SPLIT_SQL),
    "one_hot": (scan_jobs.one_hot, sql.ONE_HOT_SQL),
    "decode_label": (result_jobs.decode_label, sql.DECODE_LABEL_SQL),
    "validate_scans": (scan_jobs.validate_scans, sql.VALIDATE_SCANS_SQL),
    "preview": (scan_jobs.preview, sql.PREVIEW_SQL),
    "column_moments": (scan_jobs.column_moments, sql.COLUMN_MOMENTS_SQL),
    "class_inventory": (scan_jobs.class_inventory, sql.CLASS_INVENTORY_SQL),
    "impute_median": (scan_jobs.impute_median, sql.IMPUTE_MEDIAN_SQL),
    "drop_or_impute": (scan_jobs.drop_or_impute, sql.DROP_OR_IMPUTE_SQL),
    "iqr_bounds": (scan_jobs.iqr_bounds, sql.IQR_BOUNDS_SQL),
    "outlier_counts": (scan_jobs.outlier_counts, sql.OUTLIER_COUNTS_SQL),
    "outlier_rows": (scan_jobs.outlier_rows, sql.OUTLIER_ROWS_SQL),
    "clip_outliers": (scan_jobs.clip_outliers, sql.CLIP_OUTLIERS_SQL),
    "standardize": (scan_jobs.standardize, sql.STANDARDIZE_SQL),
    "encode_label": (scan_jobs.encode_label, sql.ENCODE_LABEL_SQL),
    "accuracy": (result_jobs.accuracy, sql.ACCURACY_SQL),
    "weighted_precision": (result_jobs.weighted_precision, sql.WEIGHTED_PRECISION_SQL),
    "weighted_f1": (result_jobs.weighted_f1, sql.WEIGHTED_F1_SQL),
    "per_class_report": (result_jobs.per_class_report, sql.PER_CLASS_REPORT_SQL),
    "binarize_labels": (result_jobs.binarize_labels, sql.BINARIZE_LABELS_SQL),
    "roc_curve": (result_jobs.roc_curve, sql.ROC_CURVE_SQL),
    "roc_auc": (result_jobs.roc_auc, sql.ROC_AUC_SQL),
    "macro_auc": (result_jobs.macro_auc, sql.MACRO_AUC_SQL),
    "summarize_folds": (result_jobs.summarize_folds, sql.SUMMARIZE_FOLDS_SQL),
    "results_table": (result_jobs.results_table, sql.RESULTS_TABLE_SQL),
    "metric_matrix": (result_jobs.metric_matrix, sql.METRIC_MATRIX_SQL),
    "comparison_table": (result_jobs.comparison_table, sql.COMPARISON_TABLE_SQL),
    "best_model": (result_jobs.best_model, sql.BEST_MODEL_SQL),
    "fit_status_report": (result_jobs.fit_status_report, sql.FIT_STATUS_REPORT_SQL),
    "best_params_report": (result_jobs.best_params_report, sql.BEST_PARAMS_REPORT_SQL),
    "fold_time_summary": (result_jobs.fold_time_summary, sql.FOLD_TIME_SUMMARY_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    job, text = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("grain_scans", "fold_scores", "heldout_predictions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    assert _rows(job(spark, folder).collect()) == _rows(con.execute(text).fetchall())
