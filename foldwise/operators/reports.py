"""Reports over logged fold scores: summaries, results table, pivots, best model, audits.

The logged table repeats some rows exactly, so every report first keeps one row per
(run_id, data, classifier, fold). All reports are grouped aggregations; pivots use
conditional aggregates over the known representations, so they need no extra pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.exprs import round_half_even
from foldwise.operators.grids import GRIDS, candidate_rows
from foldwise.schema import CLASSIFIERS, REPRESENTATIONS

PAIR = ["run_id", "data", "classifier"]
METRICS = [("f1", "f1_score"), ("accuracy", "accuracy"), ("precision", "precision"), ("recall", "recall")]
SUMMARY_COLUMNS = ["f1_mean", "f1_std", "accuracy_mean", "accuracy_std", "precision_mean", "precision_std",
                   "recall_mean", "recall_std", "num_folds", "best_fold", "best_fold_f1"]


def distinct_folds(fold_scores: DataFrame) -> DataFrame:
    """One row per (run_id, data, classifier, fold); logged repeats are equal copies."""
    return fold_scores.dropDuplicates(["run_id", "data", "classifier", "fold"])


def successful(fold_scores: DataFrame) -> DataFrame:
    return distinct_folds(fold_scores).where(F.col("f1_score").isNotNull())


def best_fold(fold_scores: DataFrame, pair=PAIR, f1_col: str = "f1_score") -> DataFrame:
    """Per pair: the fold with the highest F1, the lowest fold on ties."""
    ok = successful(fold_scores)
    pick = F.min_by(F.struct(F.col("fold"), F.col(f1_col)), F.struct((-F.col(f1_col)), F.col("fold")))
    return ok.groupBy(*pair).agg(pick.alias("b")).select(*pair, F.col("b.fold").alias("best_fold"),
                                                         F.col("b." + f1_col).alias("best_fold_f1"))


def summarize_scores(scores: DataFrame, pair, metric_cols=METRICS, fold_col: str = "fold") -> DataFrame:
    """Mean and sample deviation of each metric, fold count and best fold per pair.

    ``scores`` holds successful folds only, one row per (pair, fold).
    """
    aggs = []
    for name, col in metric_cols:
        aggs += [F.avg(col).alias(f"{name}_mean"), F.stddev_samp(col).alias(f"{name}_std")]
    f1_col = dict(metric_cols)["f1"]
    pick = F.min_by(F.struct(F.col(fold_col).alias("fold"), F.col(f1_col).alias("f1")),
                    F.struct(-F.col(f1_col), F.col(fold_col)))
    out = scores.groupBy(*pair).agg(*aggs, F.countDistinct(fold_col).cast("int").alias("num_folds"),
                                    pick.alias("_b"))
    return out.select(*pair, *[c for c in SUMMARY_COLUMNS if c not in ("num_folds", "best_fold", "best_fold_f1")],
                      "num_folds", F.col("_b.fold").cast("int").alias("best_fold"),
                      F.col("_b.f1").alias("best_fold_f1"))


def summarize_folds(fold_scores: DataFrame) -> DataFrame:
    """Unrounded fold summary per logged (run_id, data, classifier)."""
    return summarize_scores(successful(fold_scores), PAIR)


def run_order_expr(data: str = "data", classifier: str = "classifier"):
    """1..15: representations Raw, PCA, LDA, each with the classifiers in catalogue order."""
    entries = []
    for i, d in enumerate(REPRESENTATIONS):
        for j, c in enumerate(CLASSIFIERS):
            entries += [F.lit(f"{d}\u0001{c}"), F.lit(i * len(CLASSIFIERS) + j + 1)]
    return F.element_at(F.create_map(*entries), F.concat_ws("\u0001", F.col(data), F.col(classifier))).cast("int")


def rounded(df: DataFrame, columns, places: int = 4) -> DataFrame:
    return df.select(*[round_half_even(F.col(c), places).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


ROUNDED = [c for c in SUMMARY_COLUMNS if c not in ("num_folds", "best_fold")]


def results_table(fold_scores: DataFrame) -> DataFrame:
    """Rounded summaries with the fixed column order, run_order after run_id."""
    s = summarize_folds(fold_scores).withColumn("run_order", run_order_expr())
    s = rounded(s, ROUNDED)
    return s.select("run_id", "run_order", "data", "classifier", *SUMMARY_COLUMNS)


def metric_matrix(results: DataFrame, metric: str = "f1", keys=("run_id",)) -> DataFrame:
    """Classifier x representation matrix of one rounded mean metric; two rows for a cell fail."""
    keys = list(keys)
    col = f"{metric}_mean"
    cells = []
    for d in REPRESENTATIONS:
        value = F.max(F.when(F.col("data") == d, F.col(col)))
        many = F.count_if(F.col("data") == d) > 1
        cells.append(F.when(many, F.raise_error(F.lit(f"two rows for one {d} cell"))).otherwise(value)
                     .cast("double").alias(f"{metric}_{d.lower()}"))
    return results.groupBy(*keys, "classifier").agg(*cells)


def comparison_table(results: DataFrame) -> DataFrame:
    """Mean rounded accuracy and F1 per classifier and representation over all runs, rounded again."""
    aggs = []
    for metric in ("accuracy", "f1"):
        for d in sorted(r.lower() for r in REPRESENTATIONS):
            match = F.lower(F.col("data")) == d
            # Means of whole ten-thousandths don't depend on the order of the sum.
            units = F.avg(F.when(match, F.rint(F.col(f"{metric}_mean") * 1e4)))
            aggs.append((F.rint(units) / 1e4).alias(f"{metric}_mean_{d}"))
    return results.groupBy("classifier").agg(*aggs).orderBy("classifier")


def best_model(results: DataFrame) -> DataFrame:
    """Per run: the pair with the highest rounded mean F1, the lowest run_order on ties."""
    pick = F.min_by(F.struct("data", "classifier", "f1_mean", "run_order"),
                    F.struct(-F.col("f1_mean"), F.col("run_order")))
    return results.groupBy("run_id").agg(pick.alias("b")).select("run_id", "b.data", "b.classifier", "b.f1_mean",
                                                                  "b.run_order")


def status_expr(params: str = "best_params"):
    return F.coalesce(F.element_at(F.col(params), F.lit("status")), F.lit("Tuned"))


def fit_status_report(fold_scores: DataFrame) -> DataFrame:
    """Folds per classifier and fit outcome, and how many of them have scores."""
    return distinct_folds(fold_scores).groupBy("classifier", status_expr().alias("status")).agg(
        F.count(F.lit(1)).alias("folds"), F.count("f1_score").alias("with_scores"))


def best_params_report(fold_scores: DataFrame) -> DataFrame:
    """How often each parameter value won, per classifier and representation."""
    tuned = successful(fold_scores).where(~F.map_contains_key("best_params", F.lit("status")))
    counted = tuned.groupBy("classifier", "data").agg(F.count(F.lit(1)).alias("_folds"))
    entries = tuned.select("classifier", "data", F.explode("best_params").alias("param", "value"))
    wins = entries.groupBy("classifier", "data", "param", "value").agg(F.count(F.lit(1)).alias("folds"))
    return wins.join(counted, ["classifier", "data"]).select(
        "classifier", "data", "param", "value", "folds", (F.col("folds") / F.col("_folds")).alias("share"))


def fold_time_summary(fold_scores: DataFrame) -> DataFrame:
    """Fold count and total, mean and maximum fold seconds per representation and classifier."""
    return distinct_folds(fold_scores).groupBy("data", "classifier").agg(
        F.count(F.lit(1)).alias("folds"), F.sum("fold_seconds").alias("total_seconds"),
        F.avg("fold_seconds").alias("mean_seconds"), F.max("fold_seconds").alias("max_seconds"))


def grid_candidates(fold_scores: DataFrame, grids=GRIDS) -> DataFrame:
    """Every grid candidate, numbered in search order, with the logged folds that chose it."""
    spark = fold_scores.sparkSession
    cands = spark.createDataFrame(candidate_rows(grids), "classifier string, candidate int, "
                                                         "params map<string,string>")
    cands = cands.withColumn("_key", F.array_sort(F.map_entries("params")))
    chosen = (distinct_folds(fold_scores).withColumn("_key", F.array_sort(F.map_entries("best_params")))
              .select("classifier", "_key", "run_id", "data", "fold"))
    # The candidate table is a few hundred rows, fixed by the grids, so it is broadcast.
    wins = chosen.join(F.broadcast(cands.select("classifier", "candidate", "_key")), ["classifier", "_key"]) \
        .groupBy("classifier", "candidate").agg(F.count(F.lit(1)).alias("wins"))
    return cands.join(wins, ["classifier", "candidate"], "left").select(
        "classifier", "candidate", "params", F.coalesce("wins", F.lit(0)).cast("long").alias("wins"))
