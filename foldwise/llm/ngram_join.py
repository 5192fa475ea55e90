"""Join documents whose sets of word n-grams are alike, by blocked sparse products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from foldwise.llm.components import components
from foldwise.llm.lookup import split_by_ids, written
from foldwise.llm.text import byte_words, gram_hashes, word_hashes

#: A block holds about this many n-grams and documents at most, which bounds a task's memory.
BLOCK_GRAMS, BLOCK_DOCS = 1_000_000, 1_500
_MIX = np.uint64(0xD6E8FEB86659FD93)


def gram_set(text: str | None, n: int) -> np.ndarray:
    """The sorted distinct n-grams of a text, ASCII capitals folded; a shorter text is one n-gram."""
    hashes = word_hashes([w.lower() for w in byte_words(text)])
    return np.unique(gram_hashes(hashes, min(n, len(hashes)))) if len(hashes) else np.zeros(0, np.uint64)


def size_class(size: int, percent: int) -> int:
    """The class of a set's size; similar sets are of the same class or of neighbouring ones."""
    number, following = 0, 100 // percent + 1
    while size >= following:
        number, following = number + 1, following * 100 // percent + 1
    return number


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two sets share at least one if their Jaccard similarity reaches percent.

    Similar sets differ in few n-grams, by a bound that follows from their sizes. The range of n-gram hashes is
    cut into more parts than that, their number a power of two set by the larger set. No more parts than the bound
    differ, so of each set's parts, in any order common to all, one more than the bound will do. The
    fullest parts come first: a passage that many documents share seldom fills one alone. Sets with too few parts
    that aren't empty also give their smallest n-grams, of which similar sets share one.
    """
    size, found = len(grams), []
    differing = lambda a, b: (100 - percent) * (a + b) // (100 + percent)
    level = lambda larger: (differing(larger, larger) * 5 // 4 + 3).bit_length()
    bound = differing(size, size * 100 // percent)
    for bits in range(level(size), level(size * 100 // percent) + 1):
        part = grams >> np.uint64(64 - bits)
        starts = np.flatnonzero(np.diff(part, prepend=~part[:1]))
        tag = (part[starts] | np.uint64(1 << bits)) * _MIX
        hashes = (np.add.reduceat(grams, starts) ^ tag) * _MIX
        fullest = np.lexsort((hashes, -np.diff(starts, append=size)))
        found.append(hashes[fullest[:bound + 1]])
        if len(starts) <= bound:
            found.append(grams[:size - -(-percent * size // 100) + 1] * _MIX + np.uint64(1))
    return np.unique(np.concatenate(found))


def linked_rows(sets: list[np.ndarray], side: np.ndarray, lower: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of the product of document by n-gram incidence with its transpose, cut to linked documents.

    side tells the two blocks of a cell apart: rows of block 0 meet those of block 1; in a cell of one block
    (all 0) each row meets the rows before it. At least one of a pair is of the lower size class: two of the
    upper class meet in that class's own cells.
    """
    sizes = np.array([len(s) for s in sets])
    columns = np.concatenate(sets)
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], np.repeat(np.arange(len(sets)), sizes)[order]
    two = side.any()
    for i in np.flatnonzero(side == 0):
        first, last = np.searchsorted(columns, sets[i]), np.searchsorted(columns, sets[i], "right")
        lengths = last - first
        entries = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        overlap = np.bincount(owners[entries], minlength=len(sets))
        partners = np.flatnonzero(overlap * 100 >= percent * np.maximum(sizes, sizes[i]))
        partners = partners[side[partners] == 1] if two else partners[partners < i]
        partners = partners if lower[i] else partners[lower[partners]]
        shared = overlap[partners]
        yield i, partners[100 * shared >= percent * (sizes[partners] + sizes[i] - shared)]


def join_cell(cell: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Per document of a cell: the smallest document it is linked with in the cell, and its links there."""
    cell = cell.drop_duplicates("node").sort_values("node", ignore_index=True)
    sets = [np.frombuffer(g, np.uint64) for g in cell["grams"]]
    nodes, copies = cell["node"].to_numpy(), cell["copies"].to_numpy()
    side = (cell["block"] != cell["row"]).to_numpy().astype(np.int8)
    label, links = np.arange(len(cell)), np.zeros(len(cell), np.int64)
    for i, partners in linked_rows(sets, side, cell["lower"].to_numpy(), percent):
        if len(partners):
            links[i] += copies[partners].sum()
            links[partners] += copies[i]
            met = np.unique(np.append(label[partners], label[i]))
            if len(met) > 1:
                label[np.isin(label, met[1:])] = met[0]
    return pd.DataFrame({"a": nodes, "b": nodes[label], "links": links})


def join_ngrams(docs: DataFrame, folder: str, n: int = 4, percent: int = 85, id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of at least percent / 100.

    Returns one row per input row: id, n_shingles (size of its set), component_id (the smallest id that links
    reach) and n_links (documents linked to it, copies included). Null texts and texts without words have no
    n-grams and no links. Equal sets are joined once. Sets that share a signature form candidate groups; each
    group is cut into blocks, and every pair of blocks is one sparse product, so no group has to fit a task. No
    link is lost. folder is a new shared folder for tables that are read more than once. Ids must be unique
    but for repeated rows; rows without id get the component of their text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))

    @F.pandas_udf("n long, size_class int, digest binary, signatures array<long>")
    def described(texts: pd.Series) -> pd.DataFrame:
        sets = [gram_set(t, n) for t in texts]
        return pd.DataFrame({"n": [len(s) for s in sets],
                             "size_class": [size_class(len(s), percent) for s in sets],
                             "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                             "signatures": [signatures(s, percent).view(np.int64) if len(s) else None for s in sets]})

    @F.pandas_udf("binary")
    def grams(texts: pd.Series) -> pd.Series:
        return pd.Series([gram_set(t, n).tobytes() for t in texts], dtype="object")

    rows.select("id", described("text").alias("d")).select("id", "d.*").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    # Small tables are written before a join, so that Spark knows their size and can spare the large side a shuffle.
    held = sets.where("digest is not null and id is not null")
    distinct = written(held.groupBy("digest").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.first("n").alias("n"),
        F.first("size_class").alias("size_class")), f"{folder}/distinct")
    later = written(held.select("id", "digest").join(distinct.select("digest", "node"), "digest").where("id != node").select("id"),
                    f"{folder}/later-copies")
    maybe_later, first = split_by_ids(held.select("id", "signatures"), later, "id")
    same = Window.partitionBy("signature").orderBy("node")
    (first.union(maybe_later.join(later, "id", "left_anti"))
     .select(F.col("id").alias("node"), F.explode("signatures").alias("signature"))
     .select(F.col("node").alias("a"), F.first("node").over(same).alias("b"))
     .where("a != b").distinct().write.parquet(f"{folder}/candidates"))
    groups = components(spark.read.parquet(f"{folder}/candidates"), f"{folder}/groups")
    # Sets can only be alike within their size class or the next one, so each class of a group meets itself and
    # the next class, in as many blocks as the two need.
    members = groups.join(distinct.select("node", "copies", "n", "size_class"), "node").select(
        "*", F.explode(F.array("size_class", F.col("size_class") - 1)).alias("class")).withColumn(
        "lower", F.col("class") == F.col("size_class"))
    blocks = written(members.groupBy(F.col("component").alias("of"), F.col("class").alias("in_class")).agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_GRAMS, F.count("*") / BLOCK_DOCS)).alias("blocks"),
        F.count("*").alias("size"), F.max("lower").alias("any_lower")).where("size > 1 and any_lower"), f"{folder}/blocks")
    members = members.join(blocks, (F.col("component") == F.col("of")) & (F.col("class") == F.col("in_class")))
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    sides = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: F.struct(
        F.least("block", k).alias("row"), F.greatest("block", k).alias("column")))
    places = written(members.groupBy("node", "copies", "component").agg(F.collect_list(F.struct(
        "class", "lower", "block", sides.alias("sides"))).alias("places")), f"{folder}/places")
    candidates, _ = split_by_ids(rows, places.select(F.col("node").alias("id")), "id")
    cells = (candidates.join(places, F.col("id") == F.col("node"))
             .select("node", "copies", "component", "places", grams("text").alias("grams"))
             .select("node", "copies", "component", "grams", F.explode("places").alias("p"))
             .select("node", "copies", "component", "grams", "p.*")
             .select("node", "copies", "component", "grams", "class", "lower", "block", F.explode("sides").alias("cell"))
             .select("node", "copies", "component", "grams", "class", "lower", "block", "cell.*"))
    key = rows.schema["id"].dataType.simpleString()
    cells.groupBy("component", "class", "row", "column").applyInPandas(
        lambda cell: join_cell(cell, percent), f"a {key}, b {key}, links long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    found = components(links.select("a", "b"), f"{folder}/components")
    counts = links.groupBy(F.col("a").alias("linked")).agg(F.sum("links").alias("links"))
    known = (distinct.select(F.col("digest").alias("same"), "node", "copies")
             .join(found.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
             .join(counts, F.col("node") == F.col("linked"), "left"))
    return sets.join(known, F.col("digest") == F.col("same"), "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"),
        F.coalesce("component", "node", "id").alias("component_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"))
