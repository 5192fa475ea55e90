"""Profiling aggregations: column roles, present and missing counts, moments, class inventory.

Each report is one aggregation over the table (all columns at once), unpivoted afterwards, so a
wide table costs one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.schema import EXCLUDED_COLUMNS, ID_COLUMNS, SHAPE_COLUMNS, STRING_FEATURES, TARGET


def _is_missing(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def column_roles(schema: T.StructType, id_cols=ID_COLUMNS, target=TARGET, string_features=STRING_FEATURES,
                 excluded=EXCLUDED_COLUMNS, requested=None) -> list[tuple[str, int, str, str]]:
    """(column_name, col_position, data_type, role) for every column of ``schema``.

    Roles come from type and name: the id columns, the target, numeric features (integer or
    floating), string features, and everything else excluded. ``requested`` limits the result to
    those names; absent names give no row.
    """
    out = []
    for pos, f in enumerate(schema.fields, start=1):
        if requested is not None and f.name not in requested:
            continue
        if f.name in id_cols:
            role = "id"
        elif f.name == target:
            role = "target"
        elif f.name in excluded:
            role = "excluded"
        elif isinstance(f.dataType, T.NumericType):
            role = "numeric"
        elif isinstance(f.dataType, T.StringType) and f.name in string_features:
            role = "string"
        else:
            role = "excluded"
        out.append((f.name, pos, f.dataType.simpleString(), role))
    return out


def select_by_type(df: DataFrame, requested=None) -> DataFrame:
    """The role table of ``df``'s columns; reads only the schema."""
    rows = column_roles(df.schema, requested=requested)
    schema = "column_name string, col_position int, data_type string, role string"
    return df.sparkSession.createDataFrame(rows, schema)


def _per_column(df: DataFrame, aggs: dict[str, list], names: list[str]) -> DataFrame:
    """Run one aggregation and unpivot it to one row per column."""
    flat = []
    for col, exprs in aggs.items():
        for i, e in enumerate(exprs):
            flat.append(e.alias(f"{col}\u0001{names[i]}"))
    row = df.agg(*flat)
    structs = [
        F.struct(F.lit(col).alias("column_name"),
                 *[F.col(f"`{col}\u0001{n}`").alias(n) for n in names])
        for col in aggs
    ]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def profile(df: DataFrame) -> DataFrame:
    """Per column: position, type, present count (not null, not NaN) and the table's row count."""
    fields = df.schema.fields
    aggs = {f.name: [F.count_if(~_is_missing(f)).cast("long"), F.count(F.lit(1)).cast("long")] for f in fields}
    counted = _per_column(df, aggs, ["present", "row_count"])
    meta = df.sparkSession.createDataFrame(
        [(f.name, i, f.dataType.simpleString()) for i, f in enumerate(fields, start=1)],
        "column_name string, col_position int, data_type string",
    )
    return meta.join(counted, "column_name").select("column_name", "col_position", "data_type", "present",
                                                     "row_count")


def null_report(df: DataFrame) -> DataFrame:
    """Per column: missing count (null, or NaN in floating columns) and its share in percent."""
    fields = df.schema.fields
    aggs = {f.name: [F.count_if(_is_missing(f)).cast("long"), F.count(F.lit(1))] for f in fields}
    out = _per_column(df, aggs, ["missing", "rows"])
    return out.select(
        "column_name", "missing",
        (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("missing_pct"),
    )


def column_moments(df: DataFrame, columns=SHAPE_COLUMNS) -> DataFrame:
    """Per column: non-null count, mean and sample standard deviation (null below two values)."""
    aggs = {c: [F.count(c), F.avg(F.col(c).cast("double")), F.stddev_samp(F.col(c).cast("double"))]
            for c in columns if c in df.columns}
    return _per_column(df, aggs, ["n", "mean", "std"]).select(
        "column_name", F.col("n").cast("long").alias("n"), "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
    )


def class_inventory(study: DataFrame, label_col: str = "class_label") -> DataFrame:
    """Distinct labels with their row counts, 0-based sorted code and the class count."""
    counts = study.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_rows"))
    # The label count is small (one row per class), so this window runs on a tiny table.
    ordered = F.row_number().over(Window.orderBy(label_col))
    return counts.select(
        F.col(label_col).alias("class_label"), F.col("n_rows").cast("long"),
        (ordered - 1).cast("int").alias("code"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int")
        .alias("n_classes"),
    )
