"""Jobs: each reads the study tables of a folder and returns one result DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds one Parquet file per table
(``grain_scans``, ``sheet_uploads``, ``fold_scores``, ``heldout_predictions``).
"""
