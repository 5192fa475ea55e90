"""Jobs over the cleaned study table: cleaning, features, reduction, naive Bayes, folds, plots."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.exprs import round_half_even
from foldwise.functions.quantiles import exact_quantiles, to_long
from foldwise.operators import naive_bayes as nb
from foldwise.operators import plots, reduction
from foldwise.operators.cleaning import (decode_expr, dictionary_frame, encode_expr, fences_from_quartiles,
                                         label_dictionary, null_counts_by_step)
from foldwise.operators import features as feature_rows
from foldwise.operators.folds import OUTER_FOLDS, fold_split as split_rows, inner_folds as deal_inner, \
    stratified_folds as deal_outer
from foldwise.operators.metrics import weighted_metrics
from foldwise.operators.reports import summarize_scores
from foldwise.plans.scan_jobs import study
from foldwise.plans.study import prepare
from foldwise.schema import SHAPE_COLUMNS
from foldwise.session import work_folder

NB_METRICS = [("f1", "f1"), ("accuracy", "accuracy"), ("precision", "precision"), ("recall", "recall")]


def clean_study_table(spark: SparkSession, folder: str) -> DataFrame:
    """The all-numeric study table; writes it, the label dictionary, the fitted statistics and
    the null counts after each step."""
    ps = prepare(spark, folder)
    out = work_folder(spark, "clean-study-table")
    ps.model.save(spark, f"{out}/cleaning_model")
    dictionary_frame(spark, ps.model.labels).write.mode("overwrite").parquet(f"{out}/label_dictionary")
    null_counts_by_step(ps.study, ps.model).write.mode("overwrite").parquet(f"{out}/null_counts")
    ps.cleaned.write.mode("overwrite").parquet(f"{out}/cleaned")
    return spark.read.parquet(f"{out}/cleaned")


def prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    """scan_id, the feature vector and the class code; fails on unusable input."""
    ps = prepare(spark, folder)
    return feature_rows.prepare_features(ps.cleaned, check=True)


def feature_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Sample covariance of every pair of cleaned features."""
    ps = prepare(spark, folder)
    return reduction.covariance_pairs(ps.features, ps.names)


def _spectrum(spark: SparkSession, folder: str):
    ps = prepare(spark, folder)
    _, _, cov = reduction.mean_and_covariance(ps.features, d=len(ps.names))
    vals, _ = reduction.pca_spectrum(cov)
    return vals


def pca_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Explained variance, ratio, running total and mean ratio per principal component."""
    vals = _spectrum(spark, folder)
    total = float(vals.sum())
    ratios = [float(v) / total for v in vals]
    mean_ratio = sum(ratios) / len(ratios)
    rows, run = [], 0.0
    for k, (v, r) in enumerate(zip(vals, ratios), start=1):
        run += r
        rows.append((k, float(v), r, run, mean_ratio))
    return spark.createDataFrame(rows, "component int, explained_variance double, ratio double, "
                                       "cumulative double, mean_ratio double")


def pca_select(spark: SparkSession, folder: str) -> DataFrame:
    """Feature count, mean ratio and the number of components kept."""
    vals = _spectrum(spark, folder)
    ratios = [float(v) / float(vals.sum()) for v in vals]
    return spark.createDataFrame([(len(ratios), sum(ratios) / len(ratios), reduction.select_components(ratios))],
                                 "d int, mean_ratio double, n_components int")


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Centred scores on the kept principal components, with the class code."""
    ps = prepare(spark, folder)
    model = reduction.fit_pca(ps.features)
    return ps.features.select("scan_id", model.scores().alias("scores"), "class_code")


def class_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Per class and feature: rows, share, mean and population variance."""
    ps = prepare(spark, folder)
    return reduction.class_scatter(ps.features, ps.names)


def lda_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fisher discriminant axes: ratio of between-class variance and coefficients per axis."""
    ps = prepare(spark, folder)
    m = reduction.fit_lda(ps.features)
    rows = [(k + 1, m.ratios[k], [row[k] for row in m.axes]) for k in range(m.n_components)]
    return spark.createDataFrame(rows, "axis int, ratio double, coefficients array<double>")


def lda_project(spark: SparkSession, folder: str) -> DataFrame:
    """Scores on the discriminant axes, with the class code."""
    ps = prepare(spark, folder)
    m = reduction.fit_lda(ps.features)
    return ps.features.select("scan_id", m.scores().alias("scores"), "class_code")


def representations(ps, report: list | None = None) -> DataFrame:
    """Raw, PCA and LDA values per cleaned row; a reduction that cannot be fitted is left out."""
    feats = ps.features
    parts = [feats.select(F.lit("Raw").alias("representation"), "scan_id", F.col("features").alias("values"),
                          "class_code")]
    for name, fit in (("PCA", reduction.fit_pca), ("LDA", reduction.fit_lda)):
        try:
            model = fit(feats)
        except Exception as err:  # a failed reduction is reported and the others go on
            if report is not None:
                report.append((name, f"{type(err).__name__}: {err}"))
            continue
        parts.append(feats.select(F.lit(name).alias("representation"), "scan_id",
                                  model.scores().alias("values"), "class_code"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_representations(spark: SparkSession, folder: str) -> DataFrame:
    """The three representations of the cleaned scans; writes each as a table."""
    ps = prepare(spark, folder)
    failures: list = []
    reps = representations(ps, failures)
    out = work_folder(spark, "representations")
    reps.write.mode("overwrite").partitionBy("representation").parquet(out)
    if failures:
        spark.createDataFrame(failures, "representation string, error string").write.mode("overwrite") \
            .parquet(f"{out}_failures")
    return spark.read.parquet(out).select("representation", "scan_id", "values", "class_code")


def gaussian_nb(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian naive Bayes on all cleaned rows: priors, means and smoothed variances."""
    ps = prepare(spark, folder)
    return nb.parameters_frame(spark, nb.fit(ps.features), ps.names)


def _nb_scored(spark: SparkSession, folder: str) -> DataFrame:
    ps = prepare(spark, folder)
    model = nb.fit(ps.features)
    return nb.score(ps.features, {0: model}, ps.n_classes)


def predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes class probabilities of every cleaned row."""
    return _nb_scored(spark, folder).select("scan_id", "class_code", "probability")


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Most probable naive Bayes class of every cleaned row."""
    return _nb_scored(spark, folder).select("scan_id", "class_code", "predicted",
                                            (F.col("predicted") == F.col("class_code")).alias("correct"))


def _folded(ps) -> DataFrame:
    return deal_outer(ps.features)


def coded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """scan_id and class code of every cleaned row (one per study row; no statistics needed)."""
    st = study(spark, folder)
    labels = label_dictionary(st)
    return st.select("scan_id", encode_expr("class_label", labels).alias("class_code"))


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five stratified, seeded outer folds; writes the assignment for reuse."""
    out = work_folder(spark, "outer-folds")
    deal_outer(coded_rows(spark, folder)).select("scan_id", "class_code", "fold").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def inner_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Three stratified inner folds of every outer fold's training rows."""
    return deal_inner(deal_outer(coded_rows(spark, folder))).select("outer_fold", "scan_id", "class_code",
                                                                    "inner_fold")


def fold_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training or test role of every cleaned row in every outer fold."""
    return split_rows(deal_outer(coded_rows(spark, folder)))


def nb_fold_predictions(folded: DataFrame, n_classes: int, folds=range(1, OUTER_FOLDS + 1)) -> DataFrame:
    """Out-of-fold naive Bayes predictions: each fold scored by the model of the other folds."""
    models = nb.fit_per_fold(folded, list(folds))
    return nb.score(folded, models, n_classes, model_col="fold")


def write_folded(spark: SparkSession, ps) -> DataFrame:
    """Write the feature rows with their outer fold and read them back.

    The written table is the fold assignment every model reuses, and reading it back cuts the
    lineage of the cleaning fit from all later model passes.
    """
    out = work_folder(spark, "outer-folds")
    _folded(ps).select("scan_id", "features", "class_code", "fold").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _nb_fold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    ps = prepare(spark, folder)
    folded = write_folded(spark, ps)
    preds = nb_fold_predictions(folded, ps.n_classes)
    return weighted_metrics(preds, ["fold"], actual="class_code", predicted="predicted")


def gaussian_nb_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted metrics of naive Bayes on each of five stratified outer folds."""
    return _nb_fold_metrics(spark, folder).select("fold", "n_rows", "accuracy", "precision", "recall", "f1")


def naive_bayes_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One rounded summary row of five-fold naive Bayes on the cleaned scans."""
    per_fold = _nb_fold_metrics(spark, folder).withColumn("data", F.lit("Raw")) \
        .withColumn("classifier", F.lit("Naive Bayes"))
    s = summarize_scores(per_fold, ["data", "classifier"], NB_METRICS)
    return s.select("data", "classifier", *[round_half_even(F.col(c)).alias(c) if c not in (
        "num_folds", "best_fold") else F.col(c) for c in s.columns if c not in ("data", "classifier")])


def projection_points(spark: SparkSession, folder: str) -> DataFrame:
    """Plot coordinates of every cleaned scan on the first PCA and LDA axes, with its label."""
    ps = prepare(spark, folder)
    reps = representations(ps).where(F.col("representation") != "Raw")
    label = decode_expr(F.col("class_code"), ps.model.labels)
    v = F.col("values")
    return reps.select(
        "representation", "scan_id", F.element_at(v, 1).alias("x"),
        F.when(F.size(v) >= 2, F.element_at(v, 2)).alias("y"),
        F.when((F.col("representation") == "LDA") & (F.size(v) >= 3), F.element_at(v, 3)).alias("z"),
        label.alias("class_label"))


def _ld1(spark: SparkSession, folder: str) -> DataFrame:
    ps = prepare(spark, folder)
    m = reduction.fit_lda(ps.features)
    return ps.features.select(m.scores()[0].alias("ld1"),
                              decode_expr(F.col("class_code"), ps.model.labels).alias("class_label"))


def class_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned scans per class in 30 shared equal-width bins of the first discriminant score."""
    return plots.histogram(_ld1(spark, folder), "ld1", "class_label")


def class_density(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class Gaussian density of the first discriminant score, on the histogram's count scale."""
    return plots.density(_ld1(spark, folder), "ld1", "class_label")


def fold_statistics(rows: DataFrame, columns=SHAPE_COLUMNS, k: int = OUTER_FOLDS) -> dict:
    """Per (outer fold, column): median fill, IQR fences of the filled values, moments of the clipped.

    Fitted on each fold's training rows only (fold != outer fold). ``rows`` holds scan_id, fold
    and the shape columns.
    """
    outer = F.explode(F.array(*[F.lit(f).cast("int") for f in range(1, k + 1)])).alias("outer_fold")
    train = rows.select(outer, "fold", *columns).where(F.col("fold") != F.col("outer_fold")) \
        .drop("fold").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        med = exact_quantiles(to_long(train, columns, ["outer_fold"]), ["outer_fold", "column_name"], [0.5])
        fill = {key: v[0.5] for key, v in med.items()}

        def by_fold(c, table):
            entries = [x for (f, name), v in table.items() if name == c for x in (F.lit(f), F.lit(v))]
            return F.element_at(F.create_map(*entries), F.col("outer_fold")) if entries else F.lit(None)

        filled = train.select("outer_fold", *[F.coalesce(F.col(c), by_fold(c, fill).cast("double")).alias(c)
                                              for c in columns])
        quart = exact_quantiles(to_long(filled, columns, ["outer_fold"]), ["outer_fold", "column_name"],
                                [0.25, 0.75])
        fences = {key: fences_from_quartiles(v[0.25], v[0.75]) for key, v in quart.items()}
        lo = {key: f.lower for key, f in fences.items() if f.lower is not None}
        hi = {key: f.upper for key, f in fences.items() if f.upper is not None}
        clipped_cols = []
        for c in columns:
            x = F.col(c)
            lower, upper = by_fold(c, lo), by_fold(c, hi)
            clipped_cols.append(F.when(x < lower, lower).when(x > upper, upper).otherwise(x).alias(c))
        clipped = filled.select("outer_fold", *clipped_cols)
        aggs = []
        for c in columns:
            aggs += [F.avg(c).alias(f"{c}\u0001m"), F.stddev_pop(c).alias(f"{c}\u0001s")]
        mom = {r["outer_fold"]: r for r in clipped.groupBy("outer_fold").agg(*aggs).collect()}
        out = {}
        for (f, c), fv in fill.items():
            fence = fences.get((f, c))
            out[(f, c)] = (fv, fence.lower if fence else None, fence.upper if fence else None,
                           mom[f][f"{c}\u0001m"], mom[f][f"{c}\u0001s"])
        return out
    finally:
        train.unpersist()


def apply_fold_statistics(rows: DataFrame, stats: dict, columns=SHAPE_COLUMNS, k: int = OUTER_FOLDS) -> DataFrame:
    """Every row under every outer fold, cleaned with that fold's statistics, with its role."""
    outer = F.explode(F.array(*[F.lit(f).cast("int") for f in range(1, k + 1)])).alias("outer_fold")
    expanded = rows.select("scan_id", "fold", outer, *columns)

    def lookup(c, i):
        entries = [x for (f, name), v in stats.items() if name == c and v[i] is not None
                   for x in (F.lit(f), F.lit(float(v[i])))]
        return F.element_at(F.create_map(*entries), F.col("outer_fold")) if entries else F.lit(None).cast("double")

    cols = []
    for c in columns:
        x = F.coalesce(F.col(c), lookup(c, 0))
        lower, upper = lookup(c, 1), lookup(c, 2)
        x = F.when(x < lower, lower).when(x > upper, upper).otherwise(x)
        sd = lookup(c, 4)
        x = (x - lookup(c, 3)) / F.when((sd.isNull()) | (sd == 0), F.lit(1.0)).otherwise(sd)
        cols.append(x.alias(c))
    role = F.when(F.col("fold") == F.col("outer_fold"), "test").otherwise("train").alias("role")
    return expanded.select("outer_fold", "scan_id", role, *cols)


def fold_scoped_preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning statistics of each outer fold fitted on its training rows only; the cleaned
    training and test rows of every fold are written as a side output."""
    st = study(spark, folder)
    labels = label_dictionary(st)
    coded = st.select("scan_id", encode_expr("class_label", labels).alias("class_code"),
                      *[F.col(c).cast("double").alias(c) for c in SHAPE_COLUMNS])
    rows = deal_outer(coded).persist(StorageLevel.MEMORY_AND_DISK)
    stats = fold_statistics(rows)
    apply_fold_statistics(rows, stats).write.mode("overwrite").parquet(work_folder(spark, "fold-scoped-rows"))
    out = [(f, c, *[None if v is None else float(v) for v in vals]) for (f, c), vals in sorted(stats.items())]
    return spark.createDataFrame(out, "outer_fold int, column_name string, fill_value double, lower double, "
                                      "upper double, mean double, sd double")


def fold_scoped_nb_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes on five stratified folds with the whole cleaning (fill, clip, scale, levels)
    refitted on each fold's training rows, so no test row shapes its own features."""
    from foldwise.operators.cleaning import fit_cleaning
    from foldwise.operators.features import prepare_features as to_features

    st = study(spark, folder)
    labels = label_dictionary(st)
    folds = deal_outer(st.select("scan_id", encode_expr("class_label", labels).alias("class_code")))
    out = work_folder(spark, "fold-scoped-nb")
    folds.select("scan_id", "fold").write.mode("overwrite").parquet(f"{out}/folds")
    rows = st.join(spark.read.parquet(f"{out}/folds"), "scan_id").persist(StorageLevel.MEMORY_AND_DISK)
    parts = []
    for f in range(1, OUTER_FOLDS + 1):
        model = fit_cleaning(rows.where(F.col("fold") != f), cached=True)
        model.labels = labels
        model.id_cols = ["scan_id", "fold"]
        feats = to_features(model.transform(rows), id_cols=("scan_id", "fold"), check=False)
        nbm = nb.fit(feats.where(F.col("fold") != f))
        parts.append(nb.score(feats.where(F.col("fold") == f), {0: nbm}, len(labels)).drop("jll"))
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    preds.select("scan_id", "fold", "class_code", "probability", "predicted").write.mode("overwrite") \
        .parquet(f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    rows.unpersist()
    return weighted_metrics(stored, ["fold"], actual="class_code", predicted="predicted").select(
        "fold", "n_rows", "accuracy", "precision", "recall", "f1")
