"""Jobs over logged study results: held-out prediction metrics, ROC, fold-score reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import metrics, reports
from foldwise.schema import table_path
from foldwise.session import work_folder
from foldwise.sources.results import load_fold_scores, load_predictions, write_csv

PAIR = ["run_id", "data", "classifier"]
FOLD_KEYS = PAIR + ["fold"]


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    return load_predictions(spark, table_path(folder, "heldout_predictions"))


def fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    return load_fold_scores(spark, table_path(folder, "fold_scores"))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correct held-out predictions per run, representation, classifier and fold."""
    return metrics.weighted_metrics(predictions(spark, folder), FOLD_KEYS).select(*FOLD_KEYS, "n_rows", "accuracy")


def weighted_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted precision per fold; a class never predicted scores 0."""
    return metrics.weighted_metrics(predictions(spark, folder), FOLD_KEYS).select(*FOLD_KEYS, "precision")


def weighted_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted recall per fold (equal to accuracy)."""
    return metrics.weighted_metrics(predictions(spark, folder), FOLD_KEYS).select(*FOLD_KEYS, "recall")


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted mean of per-class F1 per fold."""
    return metrics.weighted_metrics(predictions(spark, folder), FOLD_KEYS).select(*FOLD_KEYS, "f1")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out prediction counts by true and predicted class per fold."""
    return metrics.confusion_counts(predictions(spark, folder), FOLD_KEYS)


def per_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class support, precision, recall and F1 per fold."""
    return metrics.per_class_report(predictions(spark, folder), FOLD_KEYS)


def binarize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One-vs-rest rows per held-out prediction and class, with the class score."""
    p = metrics.with_class_count(predictions(spark, folder))
    return metrics.binarize(p, PAIR + ["row_id", "fold"]).select(
        *PAIR, "row_id", "class_code", "fold", "positive", "score")


def _scored(spark: SparkSession, folder: str):
    p = metrics.with_class_count(predictions(spark, folder))
    pairs_k = p.groupBy(*PAIR).agg(F.max("n_classes").alias("n_classes"))
    return p, pairs_k


def _valid_pairs_k(p: DataFrame, pairs_k: DataFrame) -> DataFrame:
    bad = p.where(F.col("probability").isNotNull() & (F.size("probability") != F.col("n_classes"))) \
        .select(*PAIR).distinct()
    return pairs_k.join(bad, PAIR, "left_anti")


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """One-vs-rest ROC points per logged pair and class over all folds."""
    p, _ = _scored(spark, folder)
    scores = metrics.valid_scores(p, PAIR)
    return metrics.roc_points(scores, PAIR + ["class_code"]).select(
        *PAIR, "class_code", "point", "threshold", "fpr", "tpr")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Trapezoid AUC per logged pair and class 0..K-1; null without positives or negatives."""
    p, pairs_k = _scored(spark, folder)
    scores = metrics.valid_scores(p, PAIR)
    return metrics.all_class_aucs(scores, PAIR, _valid_pairs_k(p, pairs_k))


def macro_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Plain mean of the defined per-class AUCs per logged pair."""
    p, pairs_k = _scored(spark, folder)
    valid_k = _valid_pairs_k(p, pairs_k)
    aucs = metrics.all_class_aucs(metrics.valid_scores(p, PAIR), PAIR, valid_k)
    return metrics.macro_auc(aucs, PAIR, valid_k)


def best_fold_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair: the fold with the best weighted F1, and that fold's per-class and mean AUC."""
    p, pairs_k = _scored(spark, folder)
    f1 = metrics.weighted_metrics(p, FOLD_KEYS)
    best = f1.groupBy(*PAIR).agg(F.min_by(F.struct("fold", "f1"), F.struct(-F.col("f1"), F.col("fold"))).alias("b")) \
        .select(*PAIR, F.col("b.fold").alias("best_fold"), F.col("b.f1").alias("best_fold_f1"))
    valid_k = _valid_pairs_k(p, pairs_k)
    on_best = p.join(best.select(*PAIR, F.col("best_fold").alias("fold")), FOLD_KEYS, "left_semi")
    aucs = metrics.all_class_aucs(metrics.valid_scores(on_best, PAIR), PAIR, valid_k)
    per_pair = aucs.groupBy(*PAIR).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("class_code", "auc"))), lambda s: s["auc"]).alias("aucs"),
        F.avg("auc").alias("macro_auc"))
    return best.join(per_pair, PAIR, "left").select(*PAIR, "best_fold", "best_fold_f1", "aucs", "macro_auc")


def best_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged pair: the outer fold with the highest F1."""
    return reports.best_fold(fold_scores(spark, folder))


def summarize_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Means, sample deviations, fold count and best fold per logged pair."""
    return reports.summarize_folds(fold_scores(spark, folder))


def results_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded fold summaries of every logged pair, in the fixed column order."""
    return reports.results_table(fold_scores(spark, folder))


def metric_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded mean F1 as a classifier by representation matrix per run."""
    return reports.metric_matrix(reports.results_table(fold_scores(spark, folder)))


def comparison_table(spark: SparkSession, folder: str) -> DataFrame:
    """Mean accuracy and F1 by classifier and representation over all runs."""
    return reports.comparison_table(reports.results_table(fold_scores(spark, folder)))


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's best representation and classifier by rounded mean F1."""
    return reports.best_model(reports.results_table(fold_scores(spark, folder)))


def write_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write the results table as CSV with a header row and return the rows read back."""
    return write_csv(reports.results_table(fold_scores(spark, folder)), work_folder(spark, "results-table"))


def write_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Write the comparison pivot as CSV, classifier first, and return the rows read back."""
    table = reports.comparison_table(reports.results_table(fold_scores(spark, folder)))
    return write_csv(table, work_folder(spark, "comparison-table"))


def fit_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Logged folds per classifier and fit outcome."""
    return reports.fit_status_report(fold_scores(spark, folder))


def best_params_report(spark: SparkSession, folder: str) -> DataFrame:
    """How often each hyperparameter value won, per classifier and representation."""
    return reports.best_params_report(fold_scores(spark, folder))


def fold_time_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fold run time totals per representation and classifier."""
    return reports.fold_time_summary(fold_scores(spark, folder))


def grid_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every search-grid candidate with the number of logged folds that chose it."""
    return reports.grid_candidates(fold_scores(spark, folder))


def decode_label(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions with codes turned back into the study's class names."""
    from foldwise.operators.cleaning import decode_expr, label_dictionary
    from foldwise.plans.scan_jobs import study

    labels = label_dictionary(study(spark, folder))
    return predictions(spark, folder).select(
        *PAIR, "row_id", decode_expr(F.col("actual"), labels).alias("actual_label"),
        decode_expr(F.col("predicted"), labels).alias("predicted_label"))
