"""Model selection: grid search on inner folds, fallback fitting, nested cross-validation.

Every outer fold o tunes on its training rows, dealt into inner folds, and is scored by the
candidate that won there, refitted on all of o's training rows. Logistic regression and
boosting fit every (outer fold, inner fold, candidate) model in the same passes over the rows;
the tree and the forest grow once per criterion and leaf size, all folds in one job. Gaussian naive
Bayes has no grid and fits all folds from one aggregation.
"""

from __future__ import annotations

import traceback
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.errors import IllegalArgumentException, PythonException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.exprs import array_argmax
from foldwise.operators import boosting as gb
from foldwise.operators import naive_bayes as nb
from foldwise.operators.classifiers import FIT_THREADS, fit_classifier
from foldwise.operators.folds import INNER_FOLDS, OUTER_FOLDS, SEED, inner_folds
from foldwise.operators.grids import DEFAULTS, GRIDS, as_text, candidates
from foldwise.operators.logistic import Problem, fit_many
from foldwise.operators.metrics import weighted_metrics
from foldwise.operators.forests import Growth, judge_large
from foldwise.operators.trees import TASK_ROWS, f1_of_counts, shared_growths, side_by_side
from foldwise.session import work_folder

#: What a fit itself raises, in a task or on the driver. Anything else, such as a lost executor, stops the job.
FIT_ERRORS = (ValueError, ArithmeticError, TypeError, KeyError, np.linalg.LinAlgError, PythonException, IllegalArgumentException)

TUNED = "Tuned"
NO_SEARCH = "No GridSearch"
DEFAULT_FAILED = "Default Fit Failed"
SEARCH_FAILED = "GridSearch Failed, Default Used"
ALL_FAILED = "GridSearch and Default Fit Failed"


def with_inner(folded: DataFrame, k_outer: int = OUTER_FOLDS, k_inner: int = INNER_FOLDS, seed: int = SEED,
               id_col: str = "scan_id") -> DataFrame:
    """Add ``inner``: per outer fold o (index o-1), the row's inner fold under o, 0 in o's test fold."""
    dealt = inner_folds(folded.select(id_col, "class_code", "fold"), k_outer, k_inner, seed)
    per_row = dealt.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct("outer_fold", "inner_fold")))
                                        .alias("_m"))
    inner = F.array(*[F.coalesce(F.element_at("_m", F.lit(o)), F.lit(0)) for o in range(1, k_outer + 1)])
    return folded.join(per_row, id_col, "left").withColumn("inner", inner.cast("array<int>")).drop("_m")


# ---------------------------------------------------------------- scoring many linear models

LINEAR_SCHEMA = T.StructType([T.StructField("_key", T.StringType(), False),
                              T.StructField("_w", T.ArrayType(T.ArrayType(T.DoubleType())), False)])


def score_linear(rows: DataFrame, weights: dict[str, np.ndarray], key: F.Column) -> DataFrame:
    """One-vs-rest probabilities of the model named by ``key`` for each row (broadcast model table)."""
    spark = rows.sparkSession
    table = spark.createDataFrame([(k, w.tolist()) for k, w in weights.items()], LINEAR_SCHEMA)
    joined = rows.withColumn("_key", key).join(F.broadcast(table), "_key")
    x1 = F.concat(F.col("features"), F.array(F.lit(1.0)))
    sig = F.transform("_w", lambda w: F.lit(1.0) / (F.lit(1.0) + F.exp(-F.aggregate(
        F.zip_with(x1, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v))))
    total = F.aggregate(sig, F.lit(0.0), lambda a, v: a + v)
    return joined.withColumn("probability", F.transform(sig, lambda v: v / total)) \
        .withColumn("predicted", array_argmax(F.col("probability"))).drop("_w")


# ---------------------------------------------------------------- nested cross-validation

class NoFoldFitted(RuntimeError):
    """No fold of a pair could be fitted, not even with the default parameters."""


@dataclass
class NestedResult:
    fold_scores: DataFrame            # data, classifier, fold, accuracy, precision, recall, f1, best_params
    predictions: DataFrame            # data, classifier, fold, scan_id, class_code, probability, predicted
    search: list = field(default_factory=list)   # (fold, candidate, params, mean_f1, chosen)
    failures: list = field(default_factory=list)  # (fold, status, error)


def _inner_key(o: int, i: int, c: int) -> str:
    return f"{o}:{i}:{c}"


def _choose(scores: dict[tuple, list[float]], n_candidates: int) -> tuple[int, list]:
    """Highest mean inner F1, lowest candidate number on ties."""
    rows, best, best_c = [], -1.0, 0
    if n_candidates == 1 and not scores:
        return 0, [(0, float("nan"))]
    for c in range(n_candidates):
        vals = scores.get(c, [])
        mean = float(np.mean(vals)) if vals else float("nan")
        rows.append((c, mean))
        if vals and mean > best:
            best, best_c = mean, c
    return best_c, rows


def _inner_f1(preds: DataFrame, keys: Sequence[str]) -> dict:
    """{(keys...): weighted F1} of held-out inner predictions."""
    out = {}
    for r in weighted_metrics(preds, keys, actual="class_code", predicted="predicted").collect():
        out[tuple(r[k] for k in keys)] = r["f1"]
    return out


def nested_cv(rows: DataFrame, data: str, classifier: str | object, n_classes: int, grid: dict | None = None,
              k_outer: int = OUTER_FOLDS, k_inner: int = INNER_FOLDS, defaults: dict | None = None) -> NestedResult:
    """Nested cross-validation of one classifier on one representation.

    ``rows`` holds scan_id, features, class_code, fold and inner (see ``with_inner``). classifier is one of the library's
    names, or an object of the caller's with a name and a fit (see ``centroids``), then with its own grid and defaults.
    """
    grid = GRIDS.get(classifier, {}) if grid is None else grid
    defaults = DEFAULTS.get(classifier, {}) if defaults is None else defaults
    cands, folds = candidates(grid), list(range(1, k_outer + 1))
    owned = not rows.is_cached
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        f1, error = {}, None
        if len(cands) > 1:
            try:
                f1 = search_scores(rows, classifier, cands, n_classes, folds, range(1, k_inner + 1))
            except FIT_ERRORS:  # the default parameters are used instead
                error = traceback.format_exc(limit=2)
        search, attempts = [], {}
        for o in folds:
            per_cand = {c: [v for (oo, cc, _), v in f1.items() if (oo, cc) == (o, c)] for c in range(len(cands))}
            best, table = _choose({c: v for c, v in per_cand.items() if v}, len(cands))
            tuned = bool(cands) and (len(cands) == 1 or any(per_cand.values()))
            search += [(o, c + 1, as_text(cands[c]), mean, tuned and c == best) for c, mean in table if cands]
            attempts[o] = ([(cands[best], TUNED)] if tuned else []) + [(defaults, SEARCH_FAILED if cands else NO_SEARCH)]
        out = work_folder(rows.sparkSession, "held-out")
        chosen, failures = _refit(rows, classifier, attempts, n_classes, out, ALL_FAILED if cands else DEFAULT_FAILED, error)
        preds = rows.sparkSession.read.parquet(*[f"{out}/{part}" for part in sorted({p for p, _ in chosen.values()})])
        metrics = weighted_metrics(preds, ["fold"], actual="class_code", predicted="predicted")
        params = rows.sparkSession.createDataFrame([(o, shown) for o, (_, shown) in chosen.items()],
                                                   "fold int, best_params map<string,string>")
        named = [F.lit(data).alias("data"), F.lit(getattr(classifier, "name", classifier)).alias("classifier"), "fold"]
        return NestedResult(metrics.join(F.broadcast(params), "fold").select(*named, "accuracy", "precision", "recall", "f1", "best_params"),
                            preds.select(*named, "scan_id", "class_code", "probability", "predicted"), search, failures)
    finally:
        if owned:
            rows.unpersist()


def _refit(rows: DataFrame, classifier: str, attempts: dict[int, list], n_classes: int, out: str, lost: str,
           error: str | None) -> tuple[dict, list]:
    """Fit each outer fold's first attempt that works, and write the predictions of its test rows.

    All folds are fitted together. Only if that fails, each goes through its own attempts, and a fold without any is left out.
    Returns {fold: (part of out, shown parameters)} and the failures (fold, status, error).
    """
    shown = lambda params, status: as_text(params) if status == TUNED else {"status": status}
    try:
        fit_folds(rows, classifier, {o: a[0][0] for o, a in attempts.items()}, n_classes).write.parquet(f"{out}/all")
        return {o: ("all", shown(*a[0])) for o, a in attempts.items()}, [(o, a[0][1], error) for o, a in attempts.items() if error]
    except FIT_ERRORS:
        pass
    chosen, failures = {}, []
    for o, options in attempts.items():
        told = error or ""
        for number, (params, status) in enumerate(options):
            try:
                fit_folds(rows, classifier, {o: params}, n_classes).write.parquet(f"{out}/{o}-{number}")
            except FIT_ERRORS:
                told += traceback.format_exc(limit=2)
                continue
            chosen[o] = f"{o}-{number}", shown(params, status)
            break
        if told:
            failures.append((o, status if o in chosen else lost, told))
    if not chosen:
        raise NoFoldFitted(f"every fold of {classifier} failed: {failures[0][2]}")
    return chosen, failures


def search_scores(rows: DataFrame, classifier: str, cands: list[dict], n_classes: int, folds: Sequence[int],
                  inner: Sequence[int]) -> dict[tuple[int, int, int], float]:
    """{(outer fold, candidate, inner fold): weighted F1 on the inner fold}; candidates that can't be fitted are missing."""
    if classifier == "Logistic Regression":
        d = len(rows.select("features").first()["features"])
        problems = [Problem(o, i, c, float(p["C"]), str(p["penalty"])) for o in folds for i in inner for c, p in enumerate(cands)]
        weights = fit_many(rows.select("features", "class_code", "fold", "inner"), problems, n_classes, d)
        wmap = {_inner_key(p.outer, p.inner, p.candidate): w for p, w in weights.items()}
        # Each outer training row is scored by every candidate of its inner fold.
        held = rows.select("scan_id", "features", "class_code", "fold", "inner", F.explode(F.array(*map(F.lit, folds))).alias("o")) \
            .where(F.col("fold") != F.col("o")).withColumn("i", F.element_at("inner", F.col("o"))) \
            .withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(len(cands) - 1))))
        return _inner_f1(score_linear(held, wmap, F.concat_ws(":", "o", "i", "c")), ["o", "c", "i"])
    if classifier == "XGBoost":
        specs = [boost_spec(o, i, c, p) for o in folds for i in inner for c, p in enumerate(cands)]
        held = gb.boost(rows, specs, n_classes, inner_col="inner").heldout
        return _inner_f1(held.select(F.col("outer").alias("o"), F.col("candidate").alias("c"), F.col("inner").alias("i"),
                                     "class_code", "predicted"), ["o", "c", "i"])
    brought = hasattr(classifier, "fit")
    tasks = [(o, i, group) for o in folds for i in inner for group in (
        [[c] for c in range(len(cands))] if brought else shared_growths(cands))]
    if not brought and rows.count() <= TASK_ROWS:
        return {(r["outer"], r["candidate"], r["inner"]): r["f1"] for r in side_by_side(rows, tasks, cands, n_classes).collect()}
    if not brought:
        judged = judge_large(rows, [growth_of(o, i, {c: cands[c] for c in group}) for o, i, group in tasks], n_classes)
        counts = judged.groupBy("outer", "candidate", "inner", "class_code", "predicted").agg(F.sum("n").alias("n")).toPandas()
        return {tuple(map(int, key)): f1_of_counts(*(part[c].to_numpy() for c in ("class_code", "predicted", "n")))
                for key, part in counts.groupby(["outer", "candidate", "inner"])}

    def one(task):
        o, i, group = task
        own = F.element_at("inner", F.lit(o))
        train, test = rows.where((F.col("fold") != o) & (own != i)), rows.where((F.col("fold") != o) & (own == i))
        scored = classifier.fit(train, n_classes, **cands[group[0]]).transform(test)
        return {(o, group[0], i): weighted_metrics(scored, [], actual="class_code", predicted="predicted").first()["f1"]}

    with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
        return {key: score for found in pool.map(one, tasks) for key, score in found.items()}


def boost_spec(outer: int, inner: int, candidate: int, params: dict) -> gb.BoostSpec:
    kinds = {"n_estimators": int, "learning_rate": float, "max_depth": int, "gamma": float, "subsample": float}
    return gb.BoostSpec(outer, inner, candidate, **{k: kinds[k](v) for k, v in params.items()})


def growth_of(outer: int, inner: int, models: dict[int, dict]) -> Growth:
    """The trees that models with the same criterion and leaf size share."""
    first = next(iter(models.values()))
    return Growth(outer, inner, first["criterion"], int(first["min_samples_leaf"]),
                  max(int(p["n_estimators"]) for p in models.values()) if "n_estimators" in first else None,
                  tuple((c, p["max_depth"], int(p["min_samples_split"]), int(p.get("n_estimators", 1))) for c, p in models.items()))


def fit_folds(rows: DataFrame, classifier: str, params: dict[int, dict], n_classes: int) -> DataFrame:
    """Predictions of each outer fold in params by the classifier fitted with its parameters on the other folds."""
    folds, columns = list(params), ["scan_id", "fold", "class_code", "probability", "predicted"]
    tested = rows.where(F.col("fold").isin(folds))
    d = len(rows.select("features").first()["features"])
    if classifier == "Naive Bayes":
        return nb.score(tested, nb.fit_per_fold(rows, folds), n_classes, model_col="fold").select(*columns)
    if classifier == "Logistic Regression":
        problems = [Problem(o, 0, 0, float(p.get("C", 1.0)), str(p.get("penalty", "l2"))) for o, p in params.items()]
        w = fit_many(rows.select("features", "class_code", "fold"), problems, n_classes, d)
        return score_linear(tested, {str(p.outer): v for p, v in w.items()}, F.col("fold").cast("string")).select(*columns)
    if classifier == "XGBoost":
        return gb.boost(rows, [boost_spec(o, 0, 0, p) for o, p in params.items()], n_classes).heldout.select(*columns)
    if classifier in ("Decision Tree", "Random Forest"):
        options = [DEFAULTS[classifier] | p for p in params.values()]
        if rows.count() > TASK_ROWS:
            judged = judge_large(rows, [growth_of(o, 0, {c: options[c]}) for c, o in enumerate(folds)], n_classes)
            return judged.withColumn("fold", F.col("outer")).select(*columns)
        inner = rows if "inner" in rows.columns else rows.withColumn("inner", F.lit(None).cast("array<int>"))
        return side_by_side(inner, [(o, 0, [c]) for c, o in enumerate(folds)], options, n_classes).select(*columns)

    def one(o):
        if hasattr(classifier, "fit"):
            scored = classifier.fit(rows.where(F.col("fold") != o), n_classes, **params[o]).transform(rows.where(F.col("fold") == o))
            return scored.select("scan_id", "fold", "class_code", F.col("probability") if "probability" in scored.columns else F.lit(
                None).cast("array<double>").alias("probability"), "predicted")
        return fit_classifier(classifier, rows.where(F.col("fold") != o), n_classes, d, params[o]).transform(
            rows.where(F.col("fold") == o)).select(*columns)

    with ThreadPoolExecutor(max_workers=min(FIT_THREADS, len(folds))) as pool:
        return reduce(DataFrame.unionByName, pool.map(one, folds))


# ---------------------------------------------------------------- out-of-fold predictions

def out_of_fold(rows: DataFrame, classifier: str, n_classes: int, params: dict | None = None,
                k_outer: int = OUTER_FOLDS) -> DataFrame:
    """Each fold predicted by the classifier fitted with ``params`` on the other folds."""
    params = DEFAULTS.get(classifier, {}) if params is None else params
    return fit_folds(rows, classifier, dict.fromkeys(range(1, k_outer + 1), params), n_classes)


def grid_search(rows: DataFrame, classifier: str, n_classes: int, grid: dict | None = None,
                k_inner: int = INNER_FOLDS, seed: int = SEED, score_single: bool = True) -> tuple[list, dict]:
    """Mean inner-fold weighted F1 of every candidate on ``rows`` (scan_id, features, class_code).

    Returns the table rows (candidate, params, mean_f1, chosen) and the chosen parameters. With
    ``score_single`` off, a one-candidate grid is chosen without scoring it.
    """
    from foldwise.operators.folds import stratified_folds

    grid = GRIDS.get(classifier, {}) if grid is None else grid
    cands = candidates(grid)
    if len(cands) == 1 and not score_single:
        return [(1, as_text(cands[0]), float("nan"), True)], cands[0]
    dealt = stratified_folds(rows, k=k_inner, seed=seed, fold_col="fold")
    # One "outer" fold (1) with every row in training; ``inner`` holds the dealt search fold.
    staged = dealt.withColumn("inner", F.array(F.col("fold"))).withColumn("fold", F.lit(2))
    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        f1 = search_scores(staged, classifier, cands, n_classes, [1], range(1, k_inner + 1))
    finally:
        staged.unpersist()
    per_cand = {}
    for (_, c, _), v in f1.items():
        per_cand.setdefault(c, []).append(v)
    if not per_cand:
        raise ValueError(f"no candidate of {classifier} could be fitted")
    best, table = _choose(per_cand, len(cands))
    out = [(c + 1, as_text(cands[c]), mean, c == best) for c, mean in table]
    return out, cands[best]


@dataclass
class FallbackFit:
    model: object | None
    params: dict          # chosen parameters as text, or {'status': ...}
    status: str
    error: str | None


def fit_with_fallback(train: DataFrame, classifier: str, n_classes: int, grid: dict | None = None,
                      defaults: dict | None = None, k_inner: int = INNER_FOLDS) -> FallbackFit:
    """Grid search then refit; on failure the default parameters; on failure no model.

    No grid means a direct fit ('No GridSearch'). The status and the error text are returned.
    """
    grid = GRIDS.get(classifier, {}) if grid is None else grid
    defaults = DEFAULTS.get(classifier, {}) if defaults is None else defaults
    d = len(train.select("features").first()["features"])
    if not candidates(grid):
        try:
            return FallbackFit(fit_classifier(classifier, train, n_classes, d, defaults), {"status": NO_SEARCH},
                               NO_SEARCH, None)
        except FIT_ERRORS:  # the fold is dropped; the error is kept
            return FallbackFit(None, {"status": DEFAULT_FAILED}, DEFAULT_FAILED, traceback.format_exc(limit=3))
    try:
        _, best = grid_search(train.select("scan_id", "features", "class_code"), classifier, n_classes, grid, k_inner,
                              score_single=False)
        return FallbackFit(fit_classifier(classifier, train, n_classes, d, best), as_text(best), TUNED, None)
    except FIT_ERRORS:  # fall back to the default parameters
        search_error = traceback.format_exc(limit=3)
    try:
        model = fit_classifier(classifier, train, n_classes, d, defaults)
        return FallbackFit(model, {"status": SEARCH_FAILED}, SEARCH_FAILED, search_error)
    except FIT_ERRORS:  # neither fit worked
        return FallbackFit(None, {"status": ALL_FAILED}, ALL_FAILED, search_error + traceback.format_exc(limit=3))
