"""Operators of the study: profiling, cleaning, folds, reduction, models, metrics, reports."""
