"""foldwise: a PySpark library for preparing labelled tables and comparing classifiers on them.

The library cleans a labelled table (median imputation, IQR clipping, z-scoring, label and
one-hot encoding), reduces it with principal component and Fisher discriminant analysis, and
evaluates classifiers by stratified nested cross-validation. Every step is a Spark job over
DataFrames; only model-sized results (fences, means, d x d matrices) reach the driver.
"""

__version__ = "0.1.0"
