"""Names and declared schemas of the grain-scan study tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 shape measurements of a grain outline, in table order.
SHAPE_COLUMNS = [
    "Area", "Perimeter", "MajorAxisLength", "MinorAxisLength", "AspectRatio", "Eccentricity",
    "ConvexArea", "EquivDiameter", "Extent", "Solidity", "Roundness", "Compactness",
    "ShapeFactor1", "ShapeFactor2", "ShapeFactor3", "ShapeFactor4",
]

# Shape columns stored as whole pixel counts.
INTEGER_SHAPE_COLUMNS = ["Area", "ConvexArea"]

TARGET = "Class"
ID_COLUMNS = ["scan_id", "image_id"]
STRING_FEATURES = ["station"]
EXCLUDED_COLUMNS = ["lot_code", "operator_note", "captured_at", "ingested_at"]

# Representations and classifiers of a model comparison, in run order.
REPRESENTATIONS = ["Raw", "PCA", "LDA"]
CLASSIFIERS = ["Logistic Regression", "Decision Tree", "Random Forest", "XGBoost", "Naive Bayes"]


def _shape_field(name: str) -> T.StructField:
    kind = T.LongType() if name in INTEGER_SHAPE_COLUMNS else T.DoubleType()
    return T.StructField(name, kind, True)


SCAN_SCHEMA = T.StructType(
    [
        T.StructField("scan_id", T.LongType(), True),
        T.StructField("image_id", T.LongType(), True),
        T.StructField("lot_code", T.StringType(), True),
        T.StructField("station", T.StringType(), True),
        T.StructField("captured_at", T.TimestampType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
    + [_shape_field(c) for c in SHAPE_COLUMNS]
    + [
        T.StructField("Class", T.StringType(), True),
        T.StructField("operator_note", T.StringType(), True),
    ]
)

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("uploaded_at", T.TimestampType(), True),
        T.StructField("uploaded_by", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

FOLD_SCORE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("data", T.StringType(), True),
        T.StructField("classifier", T.StringType(), True),
        T.StructField("fold", T.IntegerType(), True),
        T.StructField("accuracy", T.DoubleType(), True),
        T.StructField("precision", T.DoubleType(), True),
        T.StructField("recall", T.DoubleType(), True),
        T.StructField("f1_score", T.DoubleType(), True),
        T.StructField("best_params", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("fold_seconds", T.DoubleType(), True),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("data", T.StringType(), True),
        T.StructField("classifier", T.StringType(), True),
        T.StructField("fold", T.IntegerType(), True),
        T.StructField("row_id", T.LongType(), True),
        T.StructField("actual", T.IntegerType(), True),
        T.StructField("predicted", T.IntegerType(), True),
        T.StructField("probability", T.ArrayType(T.DoubleType()), True),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Path of one table of a study folder holding one Parquet file per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"
