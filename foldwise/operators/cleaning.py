"""Cleaning and encoding of a labelled table.

Every step splits into an eager fit, which runs one or two aggregations and brings back only
per-column statistics, and a lazy transform, which is a single projection of literal-valued
column expressions (whole-stage codegen, no join, no Python). ``fit_cleaning`` chains the steps
in the study's order, each fitted on the previous step's output:

    impute or drop -> clip to IQR fences -> z-score -> one-hot encode -> encode the label
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.quantiles import column_quantiles, exact_quantiles, to_long
from foldwise.functions.ranking import bucket_digits, seeded_rank
from foldwise.schema import SHAPE_COLUMNS

# Columns blanked by inject_missing: two at 5% sharing seed 42, one at 35% with seed 1.
DEFAULT_INJECTION = [(["MajorAxisLength", "EquivDiameter"], 0.05, 42), (["Solidity"], 0.35, 1)]
DROP_THRESHOLD = 0.30
IQR_FACTOR = 1.5
MAX_LEVELS = 10000


def _present(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [c for c in columns if c in df.columns]


# ---------------------------------------------------------------- missing values

def inject_missing(df: DataFrame, spec=DEFAULT_INJECTION, id_col: str = "scan_id") -> DataFrame:
    """Blank exactly round(fraction * n) values (half to even) per listed column.

    Rows are chosen by rank of md5('seed:id'), so the choice depends only on seed and id;
    columns sharing a seed and fraction lose the same rows. Absent columns are skipped.
    """
    n = df.count()
    out = df
    for columns, fraction, seed in spec:
        columns = _present(out, columns)
        if not columns:
            continue
        m = round(fraction * n)
        rank_col = f"_inj_{seed}"
        if rank_col not in out.columns:
            out = seeded_rank(out, id_col, seed, rank_col=rank_col, hex_digits=bucket_digits(n))
        chosen = F.col(rank_col) <= F.lit(m)
        out = out.select(
            *[F.when(chosen, F.lit(None).cast(out.schema[c].dataType)).otherwise(F.col(c)).alias(c)
              if c in columns else F.col(c) for c in out.columns]
        )
    return out.drop(*[c for c in out.columns if c.startswith("_inj_")])


def null_shares(df: DataFrame, columns: Sequence[str]) -> tuple[int, dict[str, int]]:
    """Row count and null count per column, in one aggregation."""
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return row["_n"], {c: row[c] for c in columns}


def _quantiles(df: DataFrame, columns: Sequence[str], keys: Sequence[str], probs: Sequence[float]) -> dict:
    if keys:
        return exact_quantiles(to_long(df, columns, keys), [*keys, "column_name"], probs)
    return {(c,): q for c, q in column_quantiles(df, columns, probs).items()}


def medians(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> dict:
    """Exact medians (middle pair averaged) of the non-null values, per column (and key group)."""
    q = _quantiles(df, columns, keys, [0.5])
    return {k: v[0.5] for k, v in q.items()}


def impute_median(df: DataFrame, columns: Sequence[str] = SHAPE_COLUMNS) -> DataFrame:
    """Fill nulls of each listed column with the median of its present values, as double."""
    columns = _present(df, columns)
    fill = {k[0]: v for k, v in medians(df, columns).items()}
    return df.select(*[
        F.coalesce(F.col(c).cast("double"), F.lit(fill.get(c)).cast("double")).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ])


def drop_or_impute_plan(df: DataFrame, columns: Sequence[str] = SHAPE_COLUMNS,
                        threshold: float = DROP_THRESHOLD) -> list[tuple[str, float, str, float | None]]:
    """(column_name, null_share, action, fill_value): drop above ``threshold``, else fill by median."""
    columns = _present(df, columns)
    n, nulls = null_shares(df, columns)
    fill = {k[0]: v for k, v in medians(df, columns).items()}
    plan = []
    for c in columns:
        share = nulls[c] / n if n else 0.0
        action = "drop" if share > threshold else "impute"
        plan.append((c, float(share), action, fill.get(c) if action == "impute" else None))
    return plan


def apply_drop_or_impute(df: DataFrame, plan) -> DataFrame:
    """Drop or fill columns as a plan from ``drop_or_impute_plan`` says."""
    decided = {c: (action, fill) for c, _, action, fill in plan}
    cols = []
    for c in df.columns:
        if c not in decided:
            cols.append(F.col(c))
        elif decided[c][0] == "impute":
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(decided[c][1]).cast("double")).alias(c))
    return df.select(*cols)


# ---------------------------------------------------------------- outliers

@dataclass
class Fence:
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1


def fences_from_quartiles(q1: float | None, q3: float | None, factor: float = IQR_FACTOR) -> Fence:
    """Fences q1 - factor*iqr and q3 + factor*iqr; none when the IQR is 0."""
    if q1 is None or q3 is None:
        return Fence(q1, q3, None, None)
    iqr = q3 - q1
    if iqr == 0:
        return Fence(q1, q3, None, None)
    return Fence(q1, q3, q1 - factor * iqr, q3 + factor * iqr)


def iqr_fences(df: DataFrame, columns: Sequence[str] = SHAPE_COLUMNS, keys: Sequence[str] = (),
               factor: float = IQR_FACTOR) -> dict:
    """Exact linearly interpolated quartiles and fences per column (and key group)."""
    columns = _present(df, columns)
    q = _quantiles(df, columns, keys, [0.25, 0.75])
    # A column without any value has no quartiles, but still its entry.
    out = {} if keys else {c: Fence(None, None, None, None) for c in columns}
    for k, v in q.items():
        name = k if keys else k[0]
        out[name] = fences_from_quartiles(v[0.25], v[0.75], factor)
    return out


def iqr_table(spark, fences: dict) -> DataFrame:
    rows = [(c, f.q1, f.q3, f.iqr, f.lower, f.upper) for c, f in fences.items()]
    return spark.createDataFrame(rows, "column_name string, q1 double, q3 double, iqr double, lower double, "
                                       "upper double")


def _below(c: str, f: Fence) -> Column:
    return F.lit(False) if f.lower is None else F.coalesce(F.col(c) < F.lit(f.lower), F.lit(False))


def _above(c: str, f: Fence) -> Column:
    return F.lit(False) if f.upper is None else F.coalesce(F.col(c) > F.lit(f.upper), F.lit(False))


def outlier_counts(df: DataFrame, fences: dict) -> DataFrame:
    """Values strictly below the lower and above the upper fence, per column, in one aggregation."""
    aggs = []
    for c, f in fences.items():
        aggs += [F.count_if(_below(c, f)).alias(f"{c}\u0001below"), F.count_if(_above(c, f)).alias(f"{c}\u0001above")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}\u0001below`").cast("long").alias("below"),
                        F.col(f"`{c}\u0001above`").cast("long").alias("above")) for c in fences]
    return (row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
            .withColumn("outliers", F.col("below") + F.col("above")))


def outlier_rows(df: DataFrame, fences: dict, id_col: str = "scan_id") -> DataFrame:
    """One row per (id, column) whose value lies strictly outside the column's fences."""
    cells = []
    for c, f in fences.items():
        if f.lower is None:
            continue
        side = F.when(_below(c, f), F.lit("low")).when(_above(c, f), F.lit("high"))
        cells.append(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"),
                              side.alias("side"), F.lit(f.lower).alias("lower"), F.lit(f.upper).alias("upper")))
    if not cells:
        return df.sparkSession.createDataFrame([], f"{id_col} bigint, column_name string, value double, side string, "
                                                   "lower double, upper double")
    return (df.select(id_col, F.explode(F.array(*cells)).alias("s"))
            .select(id_col, "s.*").where(F.col("side").isNotNull()))


def clip_expr(c: str, f: Fence) -> Column:
    """The value clipped to its fences; null stays null, a column without fences is unchanged."""
    x = F.col(c).cast("double")
    if f.lower is None:
        return x.alias(c)
    return (F.when(x < F.lit(f.lower), F.lit(f.lower)).when(x > F.lit(f.upper), F.lit(f.upper))
            .otherwise(x).alias(c))


def clip_outliers(df: DataFrame, fences: dict) -> DataFrame:
    return df.select(*[clip_expr(c, fences[c]) if c in fences else F.col(c) for c in df.columns])


# ---------------------------------------------------------------- scaling

def moments(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation per column, in one aggregation."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}\u0001m"), F.stddev_pop(x).alias(f"{c}\u0001s")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}\u0001m"], row[f"{c}\u0001s"]) for c in columns}


def scale_expr(c: str, mean: float | None, sd: float | None) -> Column:
    """(x - mean) / sd; a constant column (sd 0) gives x - mean."""
    x = F.col(c).cast("double")
    if mean is None:
        return x.alias(c)
    den = 1.0 if not sd else sd
    return ((x - F.lit(mean)) / F.lit(den)).alias(c)


def standardize(df: DataFrame, columns: Sequence[str] = SHAPE_COLUMNS) -> DataFrame:
    columns = _present(df, columns)
    m = moments(df, columns)
    return df.select(*[scale_expr(c, *m[c]) if c in columns else F.col(c) for c in df.columns])


# ---------------------------------------------------------------- encoding

def sorted_levels(df: DataFrame, column: str, max_levels: int = MAX_LEVELS) -> list[str]:
    """Distinct non-null values in ascending code-point order; refuses more than ``max_levels``."""
    rows = df.where(F.col(column).isNotNull()).groupBy(column).count().orderBy(column).limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels")
    return [r[column] for r in rows]


def indicator_name(column: str, level: str) -> str:
    return f"{column}_{level}".replace("-", "_")


def one_hot_exprs(column: str, levels: Sequence[str]) -> list[Column]:
    """0/1 indicators for every level but the first; a null value gives 0 in all."""
    return [F.coalesce((F.col(column) == F.lit(lv)).cast("int"), F.lit(0)).alias(indicator_name(column, lv))
            for lv in levels[1:]]


def label_dictionary(df: DataFrame, label_col: str = "class_label", max_classes: int = MAX_LEVELS) -> list[str]:
    """Labels in code order: code i is the i-th label in ascending code-point order."""
    return sorted_levels(df, label_col, max_classes)


def dictionary_frame(spark, labels: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(lb, i) for i, lb in enumerate(labels)], "class_label string, class_code int")


def encode_expr(label_col: str, labels: Sequence[str]) -> Column:
    """Code of the label; a label outside the dictionary gives null."""
    mapping = F.create_map(*[x for i, lb in enumerate(labels) for x in (F.lit(lb), F.lit(i))])
    return F.element_at(mapping, F.col(label_col)).cast("int")


def decode_expr(code: Column, labels: Sequence[str]) -> Column:
    """Label of a code; a code outside the dictionary gives the code as decimal text."""
    names = F.array(*[F.lit(lb) for lb in labels])
    idx = code.cast("int")
    inside = (idx >= 0) & (idx < F.lit(len(labels)))
    return F.when(inside, F.element_at(names, idx + 1)).otherwise(idx.cast("string"))


# ---------------------------------------------------------------- the fitted cleaning

@dataclass
class CleaningModel:
    """Statistics of a fitted cleaning, enough to clean new rows with one projection."""

    shape_columns: list[str]
    dropped: list[str] = field(default_factory=list)
    fill: dict[str, float | None] = field(default_factory=dict)
    fences: dict[str, list] = field(default_factory=dict)
    scale: dict[str, list] = field(default_factory=dict)
    string_column: str | None = "station"
    levels: list[str] = field(default_factory=list)
    labels: list[str] = field(default_factory=list)
    id_cols: list[str] = field(default_factory=lambda: ["scan_id"])
    label_col: str = "class_label"

    @property
    def kept(self) -> list[str]:
        return [c for c in self.shape_columns if c not in self.dropped]

    @property
    def indicator_columns(self) -> list[str]:
        return [indicator_name(self.string_column, lv) for lv in self.levels[1:]] if self.string_column else []

    @property
    def feature_columns(self) -> list[str]:
        return self.kept + self.indicator_columns

    def fence(self, c: str) -> Fence:
        q1, q3, lo, hi = self.fences[c]
        return Fence(q1, q3, lo, hi)

    def cleaned_exprs(self, c: str) -> Column:
        """Fill, clip and scale one shape column, fused into one expression."""
        x = F.coalesce(F.col(c).cast("double"), F.lit(self.fill.get(c)).cast("double"))
        f = self.fence(c)
        if f.lower is not None:
            x = F.when(x < F.lit(f.lower), F.lit(f.lower)).when(x > F.lit(f.upper), F.lit(f.upper)).otherwise(x)
        mean, sd = self.scale[c]
        if mean is not None:
            x = (x - F.lit(mean)) / F.lit(1.0 if not sd else sd)
        return x.alias(c)

    def transform(self, df: DataFrame, with_label: bool = True) -> DataFrame:
        """Cleaned rows: ids, scaled shape columns, indicators, and the class code."""
        cols = [F.col(c) for c in self.id_cols]
        cols += [self.cleaned_exprs(c) for c in self.kept]
        if self.string_column:
            cols += one_hot_exprs(self.string_column, self.levels)
        if with_label:
            cols.append(encode_expr(self.label_col, self.labels).alias("class_code"))
        return df.select(*cols)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> CleaningModel:
        return cls(**json.loads(text))

    def save(self, spark, path: str) -> None:
        """Write the statistics as one JSON line, so any executor or later job can read them."""
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark, path: str) -> CleaningModel:
        return cls.from_json(spark.read.text(path).first()["value"])


def fit_cleaning(study: DataFrame, shape_columns: Sequence[str] = SHAPE_COLUMNS, string_column: str | None = "station",
                 label_col: str = "class_label", id_cols: Sequence[str] = ("scan_id",),
                 threshold: float = DROP_THRESHOLD, factor: float = IQR_FACTOR, cached: bool = False) -> CleaningModel:
    """Fit every cleaning statistic, each step on the previous step's output.

    The rows are read about ten times, so they are kept meanwhile, unless ``cached`` says that the caller keeps them.
    """
    if not cached:
        study = study.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        shape_columns = _present(study, shape_columns)
        plan = drop_or_impute_plan(study, shape_columns, threshold)
        dropped = [c for c, _, action, _ in plan if action == "drop"]
        fill = {c: v for c, _, action, v in plan if action == "impute"}
        kept = [c for c in shape_columns if c not in dropped]
        filled = apply_drop_or_impute(study.select(*id_cols, *shape_columns), plan)
        fences = iqr_fences(filled, kept, factor=factor)
        clipped = clip_outliers(filled, fences)
        scale = moments(clipped, kept)
        levels = sorted_levels(study, string_column) if string_column else []
        labels = label_dictionary(study, label_col)
        return CleaningModel(
            shape_columns=list(shape_columns), dropped=dropped, fill=fill,
            fences={c: [f.q1, f.q3, f.lower, f.upper] for c, f in fences.items()},
            scale={c: list(v) for c, v in scale.items()}, string_column=string_column, levels=levels,
            labels=labels, id_cols=list(id_cols), label_col=label_col,
        )
    finally:
        if not cached:
            study.unpersist()


def null_counts_by_step(study: DataFrame, model: CleaningModel) -> DataFrame:
    """Null counts per column after each cleaning step, for the report run after each step.

    Every step's value is derived in one projection, so the report is a single aggregation.
    """
    kept = model.kept
    exprs, cells = [], []
    for c in model.shape_columns:
        raw = F.col(c).cast("double")
        stages = [("input", raw)]
        if c in kept:
            filled = F.coalesce(raw, F.lit(model.fill.get(c)).cast("double"))
            f = model.fence(c)
            clipped = filled if f.lower is None else F.when(filled < F.lit(f.lower), F.lit(f.lower)).when(
                filled > F.lit(f.upper), F.lit(f.upper)).otherwise(filled)
            mean, sd = model.scale[c]
            scaled = clipped if mean is None else (clipped - F.lit(mean)) / F.lit(1.0 if not sd else sd)
            stages += [("impute_or_drop", filled), ("clip", clipped), ("standardize", scaled)]
        for step, e in stages:
            name = f"{step}\u0001{c}"
            exprs.append(F.count_if(e.isNull()).cast("long").alias(name))
            cells.append(F.struct(F.lit(step).alias("step"), F.lit(c).alias("column_name"),
                                  F.col(f"`{name}`").alias("missing")))
    return study.agg(*exprs).select(F.explode(F.array(*cells)).alias("s")).select("s.*")
