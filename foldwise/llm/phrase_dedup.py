"""Remove passages that appear earlier in the corpus, found with automata of repeated phrases."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from foldwise.llm.text import byte_words, gram_hashes, sliding_min, word_hashes

#: Words in a phrase. The smallest phrase of a window is its anchor: equal windows have equal anchors.
PHRASE = 5
#: Bytes of text in a shard, whose documents meet one automaton.
SHARD_BYTES = 8 << 20
_LARGEST = np.uint64(2 ** 64 - 1)


def anchors(phrases: np.ndarray, window: int) -> np.ndarray:
    """Places of the phrases that are the smallest of some window."""
    reach = window - PHRASE + 1
    if len(phrases) < reach:
        return np.zeros(0, np.int64)
    edge = np.zeros(reach - 1, np.uint64)
    highest = ~sliding_min(~np.concatenate([edge, sliding_min(phrases, reach), edge]), reach)
    return np.flatnonzero(highest == phrases)


def repeated_starts(words: list[bytes], automaton: ahocorasick.Automaton, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows whose anchor the automaton knows."""
    hashes = word_hashes(words)
    phrases, reach = gram_hashes(hashes, PHRASE), window - PHRASE + 1
    # Every byte is one character, so that the automaton branches in few ways.
    text = b" " + b" ".join(words) + b" "
    begins = np.cumsum([1, *(len(w) + 1 for w in words)])
    ends = np.fromiter((end for end, _ in automaton.iter(text.decode("latin-1"))), np.int64)
    places = np.searchsorted(begins, ends + 1) - PHRASE
    known = np.full(len(phrases), _LARGEST)
    known[places] = phrases[places]
    starts = np.flatnonzero(sliding_min(known, reach) == sliding_min(phrases, reach))
    return starts, gram_hashes(hashes, window)[starts]


def drop_repeats(text: str | None, starts: np.ndarray, window: int) -> tuple[int, int, str]:
    """Words, words removed, and the text of the others, when the windows at these starts go."""
    words = byte_words(text)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    keep = np.cumsum(change)[:-1] == 0
    return len(words), int(len(words) - keep.sum()), b" ".join(w for w, k in zip(words, keep) if k).decode("utf-8", "replace")


def remove_repeats(docs: DataFrame, folder: str, window: int = 20, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word inside a run of `window` words that also starts earlier: in a document with a smaller id,
    or earlier in the same one.

    Returns one row per input row: id, n_words, n_removed and kept (the other words joined by one space). Runs are
    judged on the input. First, phrases that anchor windows in two places or more are confirmed over the whole
    corpus. Documents are dealt into shards; each shard compiles an automaton of the confirmed phrases that occur
    in it and streams its documents through it once, so that the work grows with the corpus and not with its
    square. The windows located so are then given to the smallest id that holds them. folder is a new shared
    folder for the located windows. Null and empty texts have no words; rows without id lose nothing; repeated
    rows get the same result each.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    shards = (rows.select(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES + 1
    held = rows.where("id is not null and text is not null").withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))

    def phrases_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            phrases, where, often = [], [], []
            for shard, body in batch.itertuples(index=False, name=None):
                words = byte_words(body)
                hashes = gram_hashes(word_hashes(words), PHRASE)
                places = anchors(hashes, window)
                _, first, counts = np.unique(hashes[places], return_index=True, return_counts=True)
                phrases += [b" ".join(words[p:p + PHRASE]) for p in places[first].tolist()]
                where += [shard] * len(first)
                often += counts.tolist()
            yield pd.DataFrame({"phrase": phrases, "shard": where, "places": often})

    found = held.select("shard", "text").mapInPandas(phrases_of, "phrase binary, shard int, places long")
    confirmed = found.groupBy("phrase").agg(F.sum("places").alias("places"), F.collect_set("shard").alias("shards")).where(
        "places > 1").select("phrase", F.explode("shards").alias("shard"))

    def locate(documents: pd.DataFrame, phrases: pd.DataFrame) -> pd.DataFrame:
        automaton, located = ahocorasick.Automaton(ahocorasick.STORE_LENGTH), []
        for phrase in phrases["phrase"]:
            automaton.add_word(f" {phrase.decode('latin-1')} ")
        automaton.make_automaton()
        if len(automaton):
            for key, body in zip(documents["id"], documents["text"]):
                words = byte_words(body)
                if len(words) >= window:
                    starts, hashes = repeated_starts(words, automaton, window)
                    if len(starts):
                        located.append((key, starts.astype(np.int32), hashes.view(np.int64)))
        return pd.DataFrame(located, columns=["id", "starts", "hashes"])

    key = rows.schema["id"].dataType.simpleString()
    held.groupBy("shard").cogroup(confirmed.groupBy("shard")).applyInPandas(
        locate, f"id {key}, starts array<int>, hashes array<long>").write.parquet(f"{folder}/located")
    located = spark.read.parquet(f"{folder}/located").dropDuplicates(["id"])
    owned = (located.select("id", F.explode(F.array_distinct("hashes")).alias("hash")).groupBy("hash")
             .agg(F.min("id").alias("owner")).groupBy("owner").agg(F.collect_list("hash").alias("owned")))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cleaned(texts: pd.Series, starts: pd.Series, hashes: pd.Series, owned: pd.Series) -> pd.DataFrame:
        done = []
        for body, places, found, own in zip(texts, starts, hashes, owned):
            again = np.zeros(0, np.int64)
            if places is not None:
                _, first = np.unique(found, return_index=True)
                earliest = np.zeros(len(found), bool)
                earliest[first] = True
                again = places[~(earliest & np.isin(found, own if own is not None else []))].astype(np.int64)
            done.append(drop_repeats(body, again, window))
        return pd.DataFrame(done, columns=["n_words", "n_removed", "kept"])

    places = located.join(owned, F.col("id") == F.col("owner"), "left").withColumnRenamed("id", "its")
    return rows.join(places, F.col("id") == F.col("its"), "left").select(
        F.col("id").alias(id), cleaned("text", "starts", "hashes", "owned").alias("c")).select(id, "c.*")
