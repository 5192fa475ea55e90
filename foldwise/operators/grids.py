"""Hyperparameter search grids of the five classifiers, with their defaults.

A grid is a mapping of parameter name to candidate values. Candidates are numbered as an
exhaustive grid search enumerates them: parameter names in ascending order, the last name
varying fastest. Parameter values are shown as text the way they are logged (None, 0.1, 1.0).
"""

from __future__ import annotations

import itertools

# Search grids per classifier (parameter -> candidate values); Naive Bayes is not tuned.
GRIDS: dict[str, dict[str, list]] = {
    "Logistic Regression": {"C": [0.1, 1, 10], "penalty": ["l1", "l2"]},
    "Decision Tree": {
        "criterion": ["gini", "entropy"],
        "max_depth": [None, 10, 20],
        "min_samples_split": [2, 5, 10],
        "min_samples_leaf": [1, 3, 5],
    },
    "Random Forest": {
        "n_estimators": [50, 100, 150],
        "max_depth": [None, 10, 20],
        "min_samples_split": [2, 5],
        "min_samples_leaf": [1, 3],
        "criterion": ["gini", "entropy"],
    },
    "XGBoost": {
        "n_estimators": [50, 100],
        "learning_rate": [0.05, 0.1, 0.2],
        "max_depth": [3, 5, 7],
        "gamma": [0, 0.1],
        "subsample": [0.8, 1.0],
    },
    "Naive Bayes": {},
}

# Parameters used when a classifier is fitted without a search.
DEFAULTS: dict[str, dict] = {
    "Logistic Regression": {"C": 1.0, "penalty": "l2"},
    "Decision Tree": {"criterion": "gini", "max_depth": None, "min_samples_split": 2, "min_samples_leaf": 1},
    "Random Forest": {"n_estimators": 100, "max_depth": None, "min_samples_split": 2, "min_samples_leaf": 1,
                      "criterion": "gini"},
    "XGBoost": {"n_estimators": 100, "learning_rate": 0.3, "max_depth": 6, "gamma": 0.0, "subsample": 1.0},
    "Naive Bayes": {},
}


def candidates(grid: dict[str, list]) -> list[dict]:
    """Every combination, names sorted ascending, the last name varying fastest."""
    if not grid:
        return []
    names = sorted(grid)
    return [dict(zip(names, combo)) for combo in itertools.product(*[grid[n] for n in names])]


def as_text(params: dict) -> dict[str, str]:
    """Parameter values as logged text."""
    return {k: str(v) for k, v in params.items()}


def candidate_rows(grids: dict[str, dict[str, list]] = GRIDS) -> list[tuple[str, int, dict[str, str]]]:
    """(classifier, candidate number from 1, params as text) for every classifier with a grid."""
    out = []
    for clf, grid in grids.items():
        for i, p in enumerate(candidates(grid), start=1):
            out.append((clf, i, as_text(p)))
    return out
