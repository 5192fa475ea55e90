"""Classification metrics over prediction tables, grouped by any key columns.

Every metric starts from one ``groupBy(keys, actual, predicted).count()``: the confusion counts
are tiny compared with the predictions, so everything after it is cheap. ROC curves and AUCs use
running sums over geometric score buckets, so one class of one model never sits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.exprs import safe_div
from foldwise.functions.ranking import bucketed_row_number, bucketed_running_sum

LOG_STEPS = 256


def confusion_counts(preds: DataFrame, keys: Sequence[str], actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """Row count per (keys, actual, predicted) that occurs."""
    return preds.groupBy(*keys, actual, predicted).agg(F.count(F.lit(1)).alias("n_rows"))


def class_counts(preds: DataFrame, keys: Sequence[str], actual: str = "actual",
                 predicted: str = "predicted") -> DataFrame:
    """support, predicted_rows and tp per (keys, class_code) for classes seen as actual or predicted."""
    conf = confusion_counts(preds, keys, actual, predicted)
    sides = F.explode(F.array(
        F.struct(F.col(actual).alias("class_code"), F.col("n_rows").alias("s"), F.lit(0).cast("long").alias("p"),
                 F.when(F.col(actual) == F.col(predicted), F.col("n_rows")).otherwise(0).cast("long").alias("t")),
        F.struct(F.col(predicted).alias("class_code"), F.lit(0).cast("long").alias("s"), F.col("n_rows").alias("p"),
                 F.lit(0).cast("long").alias("t")),
    )).alias("x")
    return (conf.select(*keys, sides).groupBy(*keys, "x.class_code")
            .agg(F.sum("x.s").alias("support"), F.sum("x.p").alias("predicted_rows"), F.sum("x.t").alias("tp")))


def per_class_report(preds: DataFrame, keys: Sequence[str], actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """Per-class precision, recall and F1 (0 where undefined) with support and counts."""
    cc = class_counts(preds, keys, actual, predicted)
    return cc.select(
        *keys, F.col("class_code").cast("int"), F.col("support").cast("long"),
        F.col("predicted_rows").cast("long"), F.col("tp").cast("long"),
        safe_div(F.col("tp"), F.col("predicted_rows")).alias("precision"),
        safe_div(F.col("tp"), F.col("support")).alias("recall"),
        safe_div(F.lit(2) * F.col("tp"), F.col("support") + F.col("predicted_rows")).alias("f1"),
    )


def weighted_metrics(preds: DataFrame, keys: Sequence[str], actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """n_rows, accuracy and support-weighted precision, recall and F1 per key group."""
    pc = per_class_report(preds, keys, actual, predicted)
    n = F.sum("support")
    return pc.groupBy(*keys).agg(
        n.cast("long").alias("n_rows"),
        (F.sum("tp") / n).alias("accuracy"),
        (F.sum(F.col("support") * F.col("precision")) / n).alias("precision"),
        (F.sum(F.col("support") * F.col("recall")) / n).alias("recall"),
        (F.sum(F.col("support") * F.col("f1")) / n).alias("f1"),
    )


# ---------------------------------------------------------------- one-vs-rest scores

def with_class_count(preds: DataFrame, run_col: str = "run_id", actual: str = "actual") -> DataFrame:
    """Add ``n_classes``: 1 + the largest actual code of the row's run."""
    k = preds.groupBy(run_col).agg((F.max(actual) + 1).cast("int").alias("n_classes"))
    return preds.join(k, run_col)


def binarize(preds: DataFrame, keys: Sequence[str], actual: str = "actual", prob: str = "probability",
             n_classes: str = "n_classes") -> DataFrame:
    """One row per prediction and class 0..K-1: positive flag and score (null if the array is unusable)."""
    codes = F.explode(F.sequence(F.lit(0), F.col(n_classes) - 1)).alias("class_code")
    usable = F.col(prob).isNotNull() & (F.size(prob) == F.col(n_classes))
    return preds.select(*keys, actual, prob, n_classes, codes).select(
        *keys, F.col("class_code").cast("int"), (F.col(actual) == F.col("class_code")).alias("positive"),
        F.when(usable, F.element_at(prob, F.col("class_code") + 1)).alias("score"),
    )


def valid_scores(preds: DataFrame, pair: Sequence[str], actual: str = "actual", prob: str = "probability",
                 n_classes: str = "n_classes", extra: Sequence[str] = ()) -> DataFrame:
    """(pair, extra, class_code, score, positive) for pairs whose every present array has K entries."""
    present = preds.where(F.col(prob).isNotNull())
    bad = present.where(F.size(prob) != F.col(n_classes)).select(*pair).distinct()
    good = present.join(bad, list(pair), "left_anti")
    return good.select(*pair, *extra, actual, F.posexplode(prob).alias("class_code", "score")).select(
        *pair, *extra, F.col("class_code").cast("int"), "score",
        (F.col(actual) == F.col("class_code")).alias("positive"))


def _score_groups(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Positive and negative counts per distinct score, with a descending-score bucket."""
    grouped = scores.groupBy(*keys, "score").agg(
        F.count_if("positive").cast("long").alias("pos"), F.count_if(~F.col("positive")).cast("long").alias("neg"))
    return grouped.withColumn("_bd", descending_bucket(F.col("score")))


def descending_bucket(score: F.Column) -> F.Column:
    """Bucket that sorts scores from high to low: geometric, 256 buckets per doubling.

    After grouping, each row is a distinct score, so a bucket holds only the distinct scores
    within a 0.3% relative range, wherever the scores crowd (near 0 or near 1).
    """
    pos = -F.floor(F.log2(score) * F.lit(LOG_STEPS))
    neg = F.lit(2_000_000) + F.floor(F.log2(-score) * F.lit(LOG_STEPS))
    return F.when(score > 0, pos).when(score == 0, F.lit(1_000_000)).otherwise(neg).cast("long")


def auc_table(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key group: positives, negatives and the trapezoid AUC (ties count half; null if P or N is 0)."""
    g = _score_groups(scores, keys)
    run = bucketed_running_sum(g, keys, "_bd", [F.col("score").desc()], ["pos"])
    contrib = F.col("neg") * ((F.col("cum_pos") - F.col("pos")) + F.col("pos") / F.lit(2.0))
    agg = run.groupBy(*keys).agg(F.sum("pos").cast("long").alias("positives"),
                                 F.sum("neg").cast("long").alias("negatives"), F.sum(contrib).alias("_area"))
    return agg.select(*keys, "positives", "negatives",
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_area") / (F.col("positives").cast("double") * F.col("negatives")))
                      .alias("auc"))


def roc_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """ROC points per key group with P > 0 and N > 0, thinned of equal steps, from (0, 0)."""
    g = _score_groups(scores, keys)
    run = bucketed_running_sum(g, keys, "_bd", [F.col("score").desc()], ["pos", "neg"])
    totals = g.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # The next lower score's counts: inside a bucket by lead, across buckets from a per-bucket table.
    in_bucket = Window.partitionBy(*keys, "_bd").orderBy(F.col("score").desc())
    firsts = g.groupBy(*keys, "_bd").agg(F.max_by(F.struct("neg", "pos"), "score").alias("_first"))
    nxt = firsts.select(*keys, "_bd", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_bd")).alias("_nb"))
    pts = (
        run.withColumn("_ln", F.lead(F.struct("neg", "pos")).over(in_bucket))
        .join(nxt, list(keys) + ["_bd"])
        .withColumn("_next", F.coalesce("_ln", "_nb"))
        .join(totals.where((F.col("P") > 0) & (F.col("N") > 0)), list(keys))
    )
    first_point = (F.col("cum_pos") + F.col("cum_neg")) == (F.col("pos") + F.col("neg"))
    keep = first_point | F.col("_next").isNull() | (F.col("_next.neg") != F.col("neg")) | (
        F.col("_next.pos") != F.col("pos"))
    kept = pts.where(keep)
    numbered = bucketed_row_number(kept, keys, "_bd", [F.col("score").desc()], "_pt")
    body = numbered.select(*keys, (F.col("_pt") + 1).cast("int").alias("point"), F.col("score").alias("threshold"),
                           (F.col("cum_neg") / F.col("N")).alias("fpr"), (F.col("cum_pos") / F.col("P")).alias("tpr"))
    origin = totals.where((F.col("P") > 0) & (F.col("N") > 0)).select(
        *keys, F.lit(1).alias("point"), F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"))
    return origin.unionByName(body)


def macro_auc(aucs: DataFrame, pair: Sequence[str], n_classes: DataFrame) -> DataFrame:
    """Plain mean of the defined per-class AUCs per pair, with the class and defined counts."""
    return aucs.groupBy(*pair).agg(F.count("auc").cast("int").alias("defined"), F.avg("auc").alias("macro_auc")) \
        .join(n_classes, list(pair)).select(*pair, F.col("n_classes").cast("int").alias("classes"), "defined",
                                             "macro_auc")


def all_class_aucs(scores: DataFrame, pair: Sequence[str], pairs_k: DataFrame) -> DataFrame:
    """AUC per pair and every class 0..K-1; classes without scores get null."""
    codes = pairs_k.select(*pair, F.explode(F.sequence(F.lit(0), F.col("n_classes") - 1)).alias("class_code"))
    aucs = auc_table(scores, list(pair) + ["class_code"])
    return codes.join(aucs, list(pair) + ["class_code"], "left").select(
        *pair, F.col("class_code").cast("int"), F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"), "auc")
