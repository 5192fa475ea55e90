"""Jobs over the raw scans and the study rows: loading, validation, profiling, cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.quantiles import approx_quantiles
from foldwise.operators import cleaning, profiling
from foldwise.schema import SHAPE_COLUMNS, table_path
from foldwise.session import work_folder
from foldwise.sources import scans as src


def scans(spark: SparkSession, folder: str) -> DataFrame:
    return src.load_scans(spark, table_path(folder, "grain_scans"))


def study(spark: SparkSession, folder: str) -> DataFrame:
    return src.study_rows(scans(spark, folder))


def load_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Raw scans with the declared schema, NaN as null, every stored row."""
    return scans(spark, folder)


def validate_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Validation outcome per scan; writes the study table and the quarantine as a side output."""
    raw = scans(spark, folder)
    src.write_validated(raw, work_folder(spark, "validated-scans"))
    return src.validate_scans(raw)


def select_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Study role of every column that the stored scan table has, from its schema only."""
    return profiling.select_by_type(spark.read.parquet(table_path(folder, "grain_scans")))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """The five scans with the smallest scan_id."""
    return src.preview(scans(spark, folder))


def profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: type, present count and table row count."""
    return profiling.profile(spark.read.parquet(table_path(folder, "grain_scans")))


def null_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: missing count and percentage (null, or NaN in double columns)."""
    return profiling.null_report(spark.read.parquet(table_path(folder, "grain_scans")))


def column_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation of each shape column over the study rows."""
    return profiling.column_moments(study(spark, folder))


def class_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct study labels with counts, codes and the class count."""
    return profiling.class_inventory(study(spark, folder))


def shape_frame(spark: SparkSession, folder: str) -> DataFrame:
    return src.study_shape_frame(study(spark, folder))


def inject_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Study rows with 5% of MajorAxisLength and EquivDiameter (same rows) and 35% of Solidity
    blanked; writes the rows and their null counts per column."""
    out = work_folder(spark, "injected-missing")
    cleaning.inject_missing(shape_frame(spark, folder)).write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    profiling.null_report(rows).write.mode("overwrite").parquet(f"{out}/null_report")
    return rows


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Study rows with every shape null filled by its column's exact median."""
    return cleaning.impute_median(shape_frame(spark, folder))


def drop_or_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Per shape column: null share, drop or impute, and the fill value; the study rows with the
    decision applied are written as a side output."""
    rows = shape_frame(spark, folder)
    plan = cleaning.drop_or_impute_plan(rows)
    cleaning.apply_drop_or_impute(rows, plan).write.mode("overwrite").parquet(work_folder(spark, "dropped-or-imputed"))
    return spark.createDataFrame(plan, "column_name string, null_share double, action string, fill_value double")


def iqr_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles and 1.5 IQR fences per shape column."""
    return cleaning.iqr_table(spark, cleaning.iqr_fences(shape_frame(spark, folder)))


def outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Values below and above the fences per shape column."""
    df = shape_frame(spark, folder)
    return cleaning.outlier_counts(df, cleaning.iqr_fences(df))


def outlier_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every study value strictly outside its column's fences."""
    df = shape_frame(spark, folder)
    return cleaning.outlier_rows(df, cleaning.iqr_fences(df))


def clip_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Study rows with outlying values replaced by the fence they cross."""
    df = shape_frame(spark, folder)
    return cleaning.clip_outliers(df, cleaning.iqr_fences(df))


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Study rows with each shape column z-scored by its population deviation."""
    return cleaning.standardize(shape_frame(spark, folder))


def encode_label(spark: SparkSession, folder: str) -> DataFrame:
    """Study rows with their class code; writes the label dictionary."""
    st = study(spark, folder).select("scan_id", "class_label")
    labels = cleaning.label_dictionary(st)
    cleaning.dictionary_frame(spark, labels).write.mode("overwrite").parquet(
        work_folder(spark, "label-dictionary"))
    return st.select("scan_id", "class_label", cleaning.encode_expr("class_label", labels).alias("class_code"))


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Study rows with station indicators for every sorted level but the first."""
    st = study(spark, folder).select("scan_id", "station")
    levels = cleaning.sorted_levels(st, "station")
    return st.select("scan_id", *cleaning.one_hot_exprs("station", levels))


def approx_iqr_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and fences per shape column in one bounded-memory pass."""
    q = approx_quantiles(shape_frame(spark, folder), SHAPE_COLUMNS, [0.25, 0.75])
    rows = []
    for c in SHAPE_COLUMNS:
        q1, q3 = q[c]
        f = cleaning.fences_from_quartiles(q1, q3)
        rows.append((c, q1, q3, f.iqr, f.lower, f.upper))
    return spark.createDataFrame(rows, "column_name string, q1 double, q3 double, iqr double, lower double, "
                                       "upper double")


def approx_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Study rows with shape nulls filled by an approximate median (rank error under 0.1%)."""
    df = shape_frame(spark, folder)
    med = approx_quantiles(df, SHAPE_COLUMNS, [0.5])
    return df.select("scan_id", *[F.coalesce(F.col(c), F.lit(med[c][0]).cast("double")).alias(c)
                                  for c in SHAPE_COLUMNS], "class_label")
