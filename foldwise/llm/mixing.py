"""Mix sources to target weights with capped repetition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from foldwise.llm.lookup import written
from foldwise.llm.text import WORD_PATTERN

#: Cells that each source's rows are dealt into, so that running sums never need one task per source.
CELLS = 65_536


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Water-filling: how many words each source gives.

    sizes has one row per source (source, source_size). Sources in code point order, null last, take the
    weights in turn. The budget is share times all sizes. A source stops at max_epochs times its size;
    what it can't take is shared among the others by weight, until none is above. Adds target.
    """
    everything, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    ready = sizes.select("*", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
                         (F.col("source_size") * float(max_epochs)).alias("cap"),
                         (F.sum("source_size").over(everything) * float(share)).alias("budget"))
    # In the order in which rising water reaches the caps, the level that holds while the sources before
    # a source are full and the others are not. The true level is the highest of these.
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    return (ready.withColumn("level", level)
            .select("source", "source_size",
                    F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target")))


def mix_sources(docs: DataFrame, folder: str, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 11, id: str = "doc_id", source: str = "source", text: str = "text",
                whole: bool = False) -> DataFrame:
    """Decide how many words of each document a training mix takes.

    Returns one row per input row: id, source, size (words; null text: 0), source_size, target (of its
    source) and taken. Every document of a source is repeated whole as often as the target holds the
    source; the rest of the target is taken from a seeded order of the source's documents, of which the
    last one gives only its first words. So a source's taken words equal its target to within a word and
    no document exceeds max_epochs times its size, rounded up. Reruns agree. A null source is a source.
    Rows with equal ids stand at one place of the order; where the rest ends there, they share it equally.

    folder is a new shared folder for the place in each source's order where the rest ends. That is one row per
    source, so documents are not joined with their verdicts. With whole, a column row holds the input row.
    """
    key = F.xxhash64(F.lit(seed), F.col(id))
    placed = docs.select(F.col(id).alias("id"), F.col(source).alias("source"), F.col(text).alias("text"), key.alias("key"),
                         F.pmod(key, F.lit(CELLS)).alias("cell"), *([F.struct("*").alias("row")] if whole else []))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    cells = written(placed.groupBy("source", "cell").agg(F.sum(size).alias("cell_size")), f"{folder}/cells")
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")), weights, share, max_epochs)
    targets = written(targets.select(F.col("source").alias("of"), "source_size", "target", repeats.alias("repeats"), F.round(
        F.col("target") - repeats * F.col("source_size")).cast("long").alias("rest")), f"{folder}/targets")

    # The rest ends in the first cell that reaches it, and there at the first id that does.
    by_cell, by_key = Window.partitionBy("source").orderBy("cell"), Window.partitionBy("source").orderBy("key", "id")
    end_cells = written(
        cells.withColumn("reached", F.sum("cell_size").over(by_cell))
        .join(targets, F.col("source").eqNullSafe(F.col("of"))).where("reached >= rest and reached - cell_size < rest")
        .select("of", F.col("cell").alias("end_cell"), (F.col("rest") - F.col("reached") + F.col("cell_size")).alias("left")),
        f"{folder}/end-cells")
    ends = (placed.join(end_cells, F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("end_cell")))
            .groupBy("source", "end_cell", "left", "key", "id").agg(F.sum(size).alias("size"), F.count("*").alias("rows"))
            .withColumn("reached", F.sum("size").over(by_key)).where("reached >= left and reached - size < left")
            .select(F.col("source").alias("ended"), "end_cell", F.col("key").alias("end_key"), F.col("id").alias("end_id"),
                    F.expr("(left - reached + size) div rows").alias("part")))
    ends = written(targets.join(ends, F.col("of").eqNullSafe(F.col("ended")), "left"), f"{folder}/ends")

    here = F.struct("cell", "key", "id")
    end = F.struct(F.col("end_cell").alias("cell"), F.col("end_key").alias("key"), F.col("end_id").alias("id"))
    rest = F.when(F.col("end_cell").isNull() | (here > end), 0).when(here < end, F.col("size")).otherwise(F.least("size", "part"))
    return (placed.withColumn("size", size).join(ends, F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target",
                    (F.col("repeats") * F.col("size") + rest).cast("long").alias("taken"), *["row"] * whole))
