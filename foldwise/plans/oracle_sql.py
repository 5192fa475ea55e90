"""DuckDB statements stating what the jobs over the study tables return.

They run over views named after the tables (grain_scans, fold_scores, heldout_predictions) and
serve as independent checks of the Spark jobs: same rows, computed a different way.
"""

from __future__ import annotations

from foldwise.schema import SCAN_SCHEMA, SHAPE_COLUMNS

# White space trimmed from labels, as in foldwise.functions.exprs.
_WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]"

_DOUBLE_SHAPES = [c for c in SHAPE_COLUMNS if c not in ("Area", "ConvexArea")]
_NAN_FREE = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLE_SHAPES)
_NON_POSITIVE = " OR ".join(f"coalesce({c} <= 0, false)" for c in SHAPE_COLUMNS)
_SHAPES_AS_DOUBLE = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in SHAPE_COLUMNS)

# Study rows: one row per scan_id, NaN as null, label trimmed and upper-cased, unusable rows out.
STUDY_ROWS_CTE = f"""
scans AS (SELECT * REPLACE ({_NAN_FREE}) FROM grain_scans),
labelled AS (
  SELECT *, nullif(upper(regexp_replace(Class, '^{_WS}+|{_WS}+$', '', 'g')), '') AS class_label
  FROM (SELECT DISTINCT ON (scan_id) * FROM scans ORDER BY scan_id)
),
study AS (SELECT * FROM labelled WHERE class_label IS NOT NULL AND NOT ({_NON_POSITIVE})),
shapes AS (SELECT scan_id, {_SHAPES_AS_DOUBLE}, class_label FROM study)
"""


def _long(source: str) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, scan_id, {c} AS value FROM {source}"
                              for c in SHAPE_COLUMNS)


VALIDATE_SCANS_SQL = f"""
WITH {STUDY_ROWS_CTE.replace('study AS', 'unused AS')}
SELECT scan_id, class_label,
  CASE WHEN class_label IS NULL OR ({_NON_POSITIVE}) THEN 'quarantined' ELSE 'valid' END AS status,
  CASE WHEN class_label IS NULL THEN 'no_label' WHEN ({_NON_POSITIVE}) THEN 'non_positive' END AS reason
FROM labelled
"""

PREVIEW_SQL = f"""
WITH scans AS (SELECT * REPLACE ({_NAN_FREE}) FROM grain_scans)
SELECT * FROM (SELECT DISTINCT ON (scan_id) * FROM scans ORDER BY scan_id) ORDER BY scan_id LIMIT 5
"""

COLUMN_MOMENTS_SQL = f"""
WITH {STUDY_ROWS_CTE}, long AS ({_long('shapes')})
SELECT column_name, count(value) AS n, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std
FROM long GROUP BY column_name
"""

CLASS_INVENTORY_SQL = f"""
WITH {STUDY_ROWS_CTE}
SELECT class_label, count(*) AS n_rows,
  CAST(row_number() OVER (ORDER BY class_label) - 1 AS INTEGER) AS code,
  CAST(count(*) OVER () AS INTEGER) AS n_classes
FROM study GROUP BY class_label
"""

_MEDIANS = f"""
medians AS (SELECT column_name, quantile_cont(value, 0.5) AS med FROM ({_long('shapes')}) WHERE value IS NOT NULL
            GROUP BY column_name)
"""

IMPUTE_MEDIAN_SQL = f"""
WITH {STUDY_ROWS_CTE}, {_MEDIANS}
SELECT scan_id, {", ".join(f"coalesce({c}, (SELECT med FROM medians WHERE column_name = '{c}')) AS {c}"
                           for c in SHAPE_COLUMNS)}, class_label
FROM shapes
"""

DROP_OR_IMPUTE_SQL = f"""
WITH {STUDY_ROWS_CTE}, {_MEDIANS},
shares AS (SELECT column_name, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS null_share
           FROM ({_long('shapes')}) GROUP BY column_name)
SELECT s.column_name, s.null_share, CASE WHEN s.null_share > 0.30 THEN 'drop' ELSE 'impute' END AS action,
  CASE WHEN s.null_share > 0.30 THEN NULL ELSE m.med END AS fill_value
FROM shares s LEFT JOIN medians m USING (column_name)
"""

_FENCES = f"""
quartiles AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
              FROM ({_long('shapes')}) WHERE value IS NOT NULL GROUP BY column_name),
fences AS (SELECT column_name, q1, q3, q3 - q1 AS iqr,
                  CASE WHEN q3 > q1 THEN q1 - 1.5 * (q3 - q1) END AS lower,
                  CASE WHEN q3 > q1 THEN q3 + 1.5 * (q3 - q1) END AS upper FROM quartiles)
"""

IQR_BOUNDS_SQL = f"""
WITH {STUDY_ROWS_CTE}, {_FENCES}
SELECT column_name, q1, q3, iqr, lower, upper FROM fences
"""

OUTLIER_ROWS_SQL = f"""
WITH {STUDY_ROWS_CTE}, {_FENCES}
SELECT l.scan_id, l.column_name, l.value, CASE WHEN l.value < f.lower THEN 'low' ELSE 'high' END AS side,
  f.lower, f.upper
FROM ({_long('shapes')}) l JOIN fences f USING (column_name)
WHERE l.value < f.lower OR l.value > f.upper
"""

OUTLIER_COUNTS_SQL = f"""
WITH {STUDY_ROWS_CTE}, {_FENCES}
SELECT f.column_name, CAST(count_if(l.value < f.lower) AS BIGINT) AS below,
  CAST(count_if(l.value > f.upper) AS BIGINT) AS above,
  CAST(count_if(l.value < f.lower OR l.value > f.upper) AS BIGINT) AS outliers
FROM fences f LEFT JOIN ({_long('shapes')}) l USING (column_name) GROUP BY f.column_name
"""

CLIP_OUTLIERS_SQL = f"""
WITH {STUDY_ROWS_CTE}, {_FENCES}
SELECT scan_id, {", ".join(
    f"CASE WHEN {c} < (SELECT lower FROM fences WHERE column_name = '{c}') "
    f"THEN (SELECT lower FROM fences WHERE column_name = '{c}') "
    f"WHEN {c} > (SELECT upper FROM fences WHERE column_name = '{c}') "
    f"THEN (SELECT upper FROM fences WHERE column_name = '{c}') ELSE {c} END AS {c}" for c in SHAPE_COLUMNS)},
  class_label
FROM shapes
"""

STANDARDIZE_SQL = f"""
WITH {STUDY_ROWS_CTE},
m AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in SHAPE_COLUMNS)} FROM shapes)
SELECT scan_id, {", ".join(
    f"({c} - m_{c}) / CASE WHEN s_{c} = 0 THEN 1 ELSE s_{c} END AS {c}" for c in SHAPE_COLUMNS)}, class_label
FROM shapes, m
"""

ENCODE_LABEL_SQL = f"""
WITH {STUDY_ROWS_CTE},
dict AS (SELECT class_label, CAST(row_number() OVER (ORDER BY class_label) - 1 AS INTEGER) AS class_code
         FROM (SELECT DISTINCT class_label FROM study))
SELECT scan_id, class_label, class_code FROM study JOIN dict USING (class_label)
"""


# ---------------------------------------------------------------- held-out predictions

_PREDS = """
preds AS (SELECT DISTINCT ON (run_id, data, classifier, row_id) * FROM heldout_predictions
          ORDER BY run_id, data, classifier, row_id),
conf AS (SELECT run_id, data, classifier, fold, actual, predicted, count(*) AS n FROM preds
         GROUP BY ALL),
sides AS (SELECT run_id, data, classifier, fold, actual AS class_code, n AS s, 0 AS p,
                 CASE WHEN actual = predicted THEN n ELSE 0 END AS t FROM conf
          UNION ALL
          SELECT run_id, data, classifier, fold, predicted, 0, n, 0 FROM conf),
cls AS (SELECT run_id, data, classifier, fold, class_code, sum(s) AS support, sum(p) AS predicted_rows,
               sum(t) AS tp FROM sides GROUP BY ALL),
pc AS (SELECT *, CASE WHEN predicted_rows = 0 THEN 0 ELSE tp / predicted_rows END AS precision,
              CASE WHEN support = 0 THEN 0 ELSE tp / support END AS recall,
              CASE WHEN support + predicted_rows = 0 THEN 0 ELSE 2 * tp / (support + predicted_rows) END AS f1
       FROM cls),
wm AS (SELECT run_id, data, classifier, fold, sum(support) AS n_rows, sum(tp) / sum(support) AS accuracy,
              sum(support * precision) / sum(support) AS precision, sum(support * recall) / sum(support) AS recall,
              sum(support * f1) / sum(support) AS f1 FROM pc GROUP BY ALL)
"""

ACCURACY_SQL = f"WITH {_PREDS} SELECT run_id, data, classifier, fold, CAST(n_rows AS BIGINT) AS n_rows, accuracy FROM wm"
WEIGHTED_PRECISION_SQL = f"WITH {_PREDS} SELECT run_id, data, classifier, fold, precision FROM wm"
WEIGHTED_RECALL_SQL = f"WITH {_PREDS} SELECT run_id, data, classifier, fold, recall FROM wm"
WEIGHTED_F1_SQL = f"WITH {_PREDS} SELECT run_id, data, classifier, fold, f1 FROM wm"
CONFUSION_MATRIX_SQL = f"""WITH {_PREDS}
SELECT run_id, data, classifier, fold, actual, predicted, CAST(n AS BIGINT) AS n_rows FROM conf"""
PER_CLASS_REPORT_SQL = f"""WITH {_PREDS}
SELECT run_id, data, classifier, fold, CAST(class_code AS INTEGER) AS class_code, CAST(support AS BIGINT) AS support,
  CAST(predicted_rows AS BIGINT) AS predicted_rows, CAST(tp AS BIGINT) AS tp, precision, recall, f1 FROM pc"""

_SCORES = """
k AS (SELECT run_id, max(actual) + 1 AS n_classes FROM preds GROUP BY run_id),
pk AS (SELECT DISTINCT p.run_id, p.data, p.classifier, k.n_classes FROM preds p JOIN k USING (run_id)),
bad AS (SELECT DISTINCT p.run_id, p.data, p.classifier FROM preds p JOIN k USING (run_id)
        WHERE p.probability IS NOT NULL AND len(p.probability) <> k.n_classes),
vpk AS (SELECT * FROM pk ANTI JOIN bad USING (run_id, data, classifier)),
scores AS (SELECT p.run_id, p.data, p.classifier, p.fold, CAST(c.i - 1 AS INTEGER) AS class_code,
                  p.probability[c.i] AS score, p.actual = c.i - 1 AS positive
           FROM preds p JOIN vpk USING (run_id, data, classifier),
                LATERAL (SELECT unnest(range(1, vpk.n_classes + 1)) AS i) c
           WHERE p.probability IS NOT NULL),
grp AS (SELECT run_id, data, classifier, class_code, score, count_if(positive) AS pos, count_if(NOT positive) AS neg
        FROM scores GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg FROM grp
        WINDOW w AS (PARTITION BY run_id, data, classifier, class_code ORDER BY score DESC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
auc AS (SELECT run_id, data, classifier, class_code, sum(pos) AS positives, sum(neg) AS negatives,
               CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                    THEN sum(neg * ((cum_pos - pos) + pos / 2.0::DOUBLE)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
        FROM cum GROUP BY ALL),
codes AS (SELECT run_id, data, classifier, CAST(unnest(range(0, n_classes)) AS INTEGER) AS class_code FROM vpk),
aucs AS (SELECT c.run_id, c.data, c.classifier, c.class_code, CAST(coalesce(a.positives, 0) AS BIGINT) AS positives,
                CAST(coalesce(a.negatives, 0) AS BIGINT) AS negatives, a.auc
         FROM codes c LEFT JOIN auc a USING (run_id, data, classifier, class_code))
"""

BINARIZE_LABELS_SQL = """
WITH preds AS (SELECT DISTINCT ON (run_id, data, classifier, row_id) * FROM heldout_predictions
               ORDER BY run_id, data, classifier, row_id),
k AS (SELECT run_id, max(actual) + 1 AS n_classes FROM preds GROUP BY run_id)
SELECT p.run_id, p.data, p.classifier, p.row_id, CAST(c.i AS INTEGER) AS class_code, p.fold,
  p.actual = c.i AS positive,
  CASE WHEN p.probability IS NOT NULL AND len(p.probability) = k.n_classes THEN p.probability[c.i + 1] END AS score
FROM preds p JOIN k USING (run_id), LATERAL (SELECT unnest(range(0, k.n_classes)) AS i) c
"""

ROC_AUC_SQL = f"WITH {_PREDS}, {_SCORES} SELECT * FROM aucs"
MACRO_AUC_SQL = f"""WITH {_PREDS}, {_SCORES}
SELECT a.run_id, a.data, a.classifier, CAST(v.n_classes AS INTEGER) AS classes, CAST(count(a.auc) AS INTEGER) AS defined,
  avg(a.auc) AS macro_auc
FROM aucs a JOIN vpk v USING (run_id, data, classifier) GROUP BY a.run_id, a.data, a.classifier, v.n_classes"""

ROC_CURVE_SQL = f"""WITH {_PREDS}, {_SCORES},
tot AS (SELECT run_id, data, classifier, class_code, sum(pos) AS P, sum(neg) AS N FROM grp GROUP BY ALL
        HAVING sum(pos) > 0 AND sum(neg) > 0),
nb AS (SELECT *, lead(pos) OVER w AS next_pos, lead(neg) OVER w AS next_neg,
              row_number() OVER w AS rn FROM cum
       WINDOW w AS (PARTITION BY run_id, data, classifier, class_code ORDER BY score DESC)),
kept AS (SELECT nb.*, tot.P, tot.N FROM nb JOIN tot USING (run_id, data, classifier, class_code)
         WHERE rn = 1 OR next_pos IS NULL OR next_pos <> pos OR next_neg <> neg)
SELECT run_id, data, classifier, class_code, CAST(row_number() OVER (PARTITION BY run_id, data, classifier, class_code
  ORDER BY score DESC) + 1 AS INTEGER) AS point, score AS threshold, cum_neg / N AS fpr, cum_pos / P AS tpr FROM kept
UNION ALL
SELECT run_id, data, classifier, class_code, 1, NULL, 0.0, 0.0 FROM tot"""

# ---------------------------------------------------------------- fold scores

_FOLDS = """
fs AS (SELECT DISTINCT ON (run_id, data, classifier, fold) * FROM fold_scores
       ORDER BY run_id, data, classifier, fold),
ok AS (SELECT * FROM fs WHERE f1_score IS NOT NULL),
summ AS (SELECT run_id, data, classifier,
           avg(f1_score) AS f1_mean, stddev_samp(f1_score) AS f1_std,
           avg(accuracy) AS accuracy_mean, stddev_samp(accuracy) AS accuracy_std,
           avg(precision) AS precision_mean, stddev_samp(precision) AS precision_std,
           avg(recall) AS recall_mean, stddev_samp(recall) AS recall_std,
           CAST(count(DISTINCT fold) AS INTEGER) AS num_folds,
           CAST(arg_min(fold, (-f1_score, fold)) AS INTEGER) AS best_fold,
           max(f1_score) AS best_fold_f1
         FROM ok GROUP BY ALL),
ordr AS (SELECT * FROM (VALUES
  ('Raw', 'Logistic Regression', 1), ('Raw', 'Decision Tree', 2), ('Raw', 'Random Forest', 3),
  ('Raw', 'XGBoost', 4), ('Raw', 'Naive Bayes', 5),
  ('PCA', 'Logistic Regression', 6), ('PCA', 'Decision Tree', 7), ('PCA', 'Random Forest', 8),
  ('PCA', 'XGBoost', 9), ('PCA', 'Naive Bayes', 10),
  ('LDA', 'Logistic Regression', 11), ('LDA', 'Decision Tree', 12), ('LDA', 'Random Forest', 13),
  ('LDA', 'XGBoost', 14), ('LDA', 'Naive Bayes', 15)) t(data, classifier, run_order)),
res AS (SELECT s.run_id, CAST(o.run_order AS INTEGER) AS run_order, s.data, s.classifier,
          round_even(f1_mean * 1e4, 0) / 1e4 AS f1_mean, round_even(f1_std * 1e4, 0) / 1e4 AS f1_std,
          round_even(accuracy_mean * 1e4, 0) / 1e4 AS accuracy_mean,
          round_even(accuracy_std * 1e4, 0) / 1e4 AS accuracy_std,
          round_even(precision_mean * 1e4, 0) / 1e4 AS precision_mean,
          round_even(precision_std * 1e4, 0) / 1e4 AS precision_std,
          round_even(recall_mean * 1e4, 0) / 1e4 AS recall_mean, round_even(recall_std * 1e4, 0) / 1e4 AS recall_std,
          num_folds, best_fold, round_even(best_fold_f1 * 1e4, 0) / 1e4 AS best_fold_f1
        FROM summ s LEFT JOIN ordr o USING (data, classifier))
"""

BEST_FOLD_SQL = f"WITH {_FOLDS} SELECT run_id, data, classifier, best_fold, best_fold_f1 FROM summ"
SUMMARIZE_FOLDS_SQL = f"WITH {_FOLDS} SELECT * FROM summ"
RESULTS_TABLE_SQL = f"WITH {_FOLDS} SELECT * FROM res"
METRIC_MATRIX_SQL = f"""WITH {_FOLDS}
SELECT run_id, classifier, max(f1_mean) FILTER (WHERE data = 'Raw') AS f1_raw,
  max(f1_mean) FILTER (WHERE data = 'PCA') AS f1_pca, max(f1_mean) FILTER (WHERE data = 'LDA') AS f1_lda
FROM res GROUP BY ALL"""
COMPARISON_TABLE_SQL = f"""WITH {_FOLDS}
SELECT classifier,
  round_even(avg(round_even(accuracy_mean * 1e4, 0)) FILTER (WHERE data = 'LDA'), 0) / 1e4 AS accuracy_mean_lda,
  round_even(avg(round_even(accuracy_mean * 1e4, 0)) FILTER (WHERE data = 'PCA'), 0) / 1e4 AS accuracy_mean_pca,
  round_even(avg(round_even(accuracy_mean * 1e4, 0)) FILTER (WHERE data = 'Raw'), 0) / 1e4 AS accuracy_mean_raw,
  round_even(avg(round_even(f1_mean * 1e4, 0)) FILTER (WHERE data = 'LDA'), 0) / 1e4 AS f1_mean_lda,
  round_even(avg(round_even(f1_mean * 1e4, 0)) FILTER (WHERE data = 'PCA'), 0) / 1e4 AS f1_mean_pca,
  round_even(avg(round_even(f1_mean * 1e4, 0)) FILTER (WHERE data = 'Raw'), 0) / 1e4 AS f1_mean_raw
FROM res GROUP BY classifier ORDER BY classifier"""
BEST_MODEL_SQL = f"""WITH {_FOLDS}
SELECT run_id, arg_min(data, (-f1_mean, run_order)) AS data, arg_min(classifier, (-f1_mean, run_order)) AS classifier,
  max(f1_mean) AS f1_mean, CAST(arg_min(run_order, (-f1_mean, run_order)) AS INTEGER) AS run_order
FROM res GROUP BY run_id"""
FIT_STATUS_REPORT_SQL = f"""WITH {_FOLDS}
SELECT classifier, coalesce(best_params['status'], 'Tuned') AS status, count(*) AS folds,
  count(f1_score) AS with_scores FROM fs GROUP BY ALL"""
BEST_PARAMS_REPORT_SQL = f"""WITH {_FOLDS},
tuned AS (SELECT * FROM ok WHERE best_params['status'] IS NULL),
counted AS (SELECT classifier, data, count(*) AS n FROM tuned GROUP BY ALL),
entries AS (SELECT classifier, data, unnest(map_entries(best_params)) AS e FROM tuned),
wins AS (SELECT classifier, data, e.key AS param, e.value AS value, count(*) AS folds FROM entries GROUP BY ALL)
SELECT w.classifier, w.data, w.param, w.value, w.folds, w.folds / c.n AS share
FROM wins w JOIN counted c USING (classifier, data)"""
FOLD_TIME_SUMMARY_SQL = f"""WITH {_FOLDS}
SELECT data, classifier, count(*) AS folds, sum(fold_seconds) AS total_seconds, avg(fold_seconds) AS mean_seconds,
  max(fold_seconds) AS max_seconds FROM fs GROUP BY ALL"""

# ---------------------------------------------------------------- raw table checks and folds

_FIELDS = [(f.name, i, f.dataType.simpleString()) for i, f in enumerate(SCAN_SCHEMA.fields, start=1)]


def _missing(name: str, kind: str) -> str:
    return f"({name} IS NULL OR isnan({name}))" if kind == "double" else f"({name} IS NULL)"


LOAD_SCANS_SQL = f"SELECT * REPLACE ({_NAN_FREE}) FROM grain_scans"

PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, CAST({i} AS INTEGER) AS col_position, '{k}' AS data_type, "
    f"CAST(count_if(NOT {_missing(n, k)}) AS BIGINT) AS present, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM grain_scans" for n, i, k in _FIELDS)

NULL_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, CAST(count_if({_missing(n, k)}) AS BIGINT) AS missing, "
    f"100.0 * count_if({_missing(n, k)}) / count(*) AS missing_pct FROM grain_scans" for n, _, k in _FIELDS)

_CODED = f"""
{STUDY_ROWS_CTE},
dict AS (SELECT class_label, CAST(row_number() OVER (ORDER BY class_label) - 1 AS INTEGER) AS class_code
         FROM (SELECT DISTINCT class_label FROM study)),
coded AS (SELECT scan_id, class_code FROM study JOIN dict USING (class_label)),
ranked AS (SELECT scan_id, class_code,
             row_number() OVER (PARTITION BY class_code ORDER BY md5('42:' || CAST(scan_id AS VARCHAR)), scan_id) AS rk
           FROM coded),
starts AS (SELECT class_code, coalesce(sum(n) OVER (ORDER BY class_code ROWS BETWEEN UNBOUNDED PRECEDING
                                                    AND 1 PRECEDING), 0) AS st
           FROM (SELECT class_code, count(*) AS n FROM coded GROUP BY class_code)),
folded AS (SELECT scan_id, class_code, CAST((st + rk - 1) % 5 + 1 AS INTEGER) AS fold
           FROM ranked JOIN starts USING (class_code))
"""

STRATIFIED_FOLDS_SQL = f"WITH {_CODED} SELECT scan_id, class_code, fold FROM folded"

FOLD_SPLIT_SQL = f"""WITH {_CODED}
SELECT CAST(o.outer_fold AS INTEGER) AS outer_fold, f.scan_id, f.fold,
  CASE WHEN f.fold = o.outer_fold THEN 'test' ELSE 'train' END AS role
FROM folded f, (SELECT unnest(range(1, 6)) AS outer_fold) o"""

ONE_HOT_SQL = f"""WITH {STUDY_ROWS_CTE}
SELECT scan_id, {", ".join(
    f"CAST(coalesce(station = 'ST-{i:02d}', false) AS INTEGER) AS station_ST_{i:02d}" for i in range(2, 15))}
FROM study"""

DECODE_LABEL_SQL = f"""WITH {STUDY_ROWS_CTE},
dict AS (SELECT class_label, CAST(row_number() OVER (ORDER BY class_label) - 1 AS INTEGER) AS class_code
         FROM (SELECT DISTINCT class_label FROM study)),
preds AS (SELECT DISTINCT ON (run_id, data, classifier, row_id) * FROM heldout_predictions
          ORDER BY run_id, data, classifier, row_id)
SELECT p.run_id, p.data, p.classifier, p.row_id, coalesce(a.class_label, CAST(p.actual AS VARCHAR)) AS actual_label,
  coalesce(b.class_label, CAST(p.predicted AS VARCHAR)) AS predicted_label
FROM preds p LEFT JOIN dict a ON a.class_code = p.actual LEFT JOIN dict b ON b.class_code = p.predicted"""

# Injected nulls: rank study rows by md5('seed:scan_id'), blank the first round-half-even(fraction * n).
_INJECTED = {"MajorAxisLength": ("r42", "m5"), "EquivDiameter": ("r42", "m5"), "Solidity": ("r1", "m35")}

INJECT_MISSING_SQL = f"""
WITH {STUDY_ROWS_CTE},
n AS (SELECT CAST(round_even(0.05 * count(*), 0) AS BIGINT) AS m5,
             CAST(round_even(0.35 * count(*), 0) AS BIGINT) AS m35 FROM shapes),
r42 AS (SELECT scan_id, row_number() OVER (ORDER BY md5('42:' || CAST(scan_id AS VARCHAR)), scan_id) AS rk FROM shapes),
r1 AS (SELECT scan_id, row_number() OVER (ORDER BY md5('1:' || CAST(scan_id AS VARCHAR)), scan_id) AS rk FROM shapes)
SELECT s.scan_id, {", ".join(
    f"CASE WHEN {_INJECTED[c][0]}.rk <= n.{_INJECTED[c][1]} THEN NULL ELSE s.{c} END AS {c}" if c in _INJECTED
    else f"s.{c}" for c in SHAPE_COLUMNS)}, s.class_label
FROM shapes s JOIN r42 USING (scan_id) JOIN r1 USING (scan_id), n
"""
