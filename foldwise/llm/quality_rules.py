"""Quality rules: repetition counts, and how well a public vocabulary fits a text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F

from foldwise.llm.lookup import written
from foldwise.llm.text import byte_words

#: How far below the usual one of its language and length a text's token entropy may lie, in nats; how far
#: characters per token may lie below its language's median, in median-sized errors of the text's length;
#: and how far the share of byte-fallback tokens may lie above its language's median.
ENTROPY_BAND, CHARS_BAND, BYTES_BAND = 0.3, 5.0, 0.2

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, n_tokens long, chars_per_token double, byte_share double, entropy double")


def repeated_words(words: list[bytes], n: int = 5) -> int:
    """Words inside runs of n words that the text holds twice or more."""
    runs = list(zip(*(words[k:] for k in range(n))))
    often = Counter(runs)
    if len(often) == len(runs):
        return 0
    starts = np.flatnonzero([often[r] > 1 for r in runs])
    return len(np.unique(starts[:, None] + np.arange(n)))


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.encode("utf-8", "surrogatepass").split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


class Fertility:
    """Encodes words through a vocabulary once and keeps their token ids."""

    def __init__(self, model: bytes, cache_size: int):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.vocab_size())])
        self.known: dict[bytes, bytes] = {}
        self.cache_size = cache_size

    def measure(self, words: list[bytes], chars: int) -> tuple[int, float, float, float]:
        """Tokens, characters per token, share of byte-fallback tokens, token entropy in nats."""
        missing = list(set(words).difference(self.known))
        if len(self.known) + len(missing) > self.cache_size:
            self.known = {}
            missing = list(set(words))
        if missing:
            encoded = self.pieces.encode([w.decode("utf-8", "replace") for w in missing], num_threads=1)
            self.known.update(zip(missing, (np.array(ids, np.uint16).tobytes() for ids in encoded)))
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint16)
        if not len(ids):
            return 0, 0.0, 0.0, 0.0
        counts = np.bincount(ids)
        shares = counts[counts > 0] / len(ids)
        return (len(ids), chars / len(ids), float(self.is_byte[ids].mean()),
                float(-(shares * np.log(shares)).sum()))


_fertilities: dict = {}


def measure_text(text: str | None, fertility: Fertility) -> tuple:
    text = text or ""
    words = byte_words(text)
    chars = sum(map(len, text.split(" "))) - sum(map(text.count, "\t\n\v\f\r"))
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    return (len(words), chars, sum(map(text.count, "#*$%&|<>")), duplicate_lines(text), repeats, failed,
            *fertility.measure(words, chars))


def usual_entropy(medians: Column, length: Column) -> Column:
    """The entropy that texts of exactly this length (log2 of tokens) usually have.

    medians holds structs of a length and the median entropy of texts around it, in order. Between two of them
    the value is interpolated. Below the first it falls as fast as entropy can, by the logarithm of the length;
    beyond the last it stays.
    """
    below = F.try_element_at(F.filter(medians, lambda m: m["at"] <= length), F.lit(-1))
    above = F.try_element_at(F.filter(medians, lambda m: m["at"] > length), F.lit(1))
    rise = (above["entropy"] - below["entropy"]) * (length - below["at"]) / (above["at"] - below["at"])
    return F.when(below.isNull(), above["entropy"] - (above["at"] - length) * float(np.log(2))).otherwise(
        below["entropy"] + F.coalesce(rise, F.lit(0.0)))


def quality_rules(docs: DataFrame, model_path: str, folder: str, id: str = "doc_id", text: str = "text",
                  lang: str = "lang", cache_size: int = 200_000, whole: bool = False) -> DataFrame:
    """Count repetition in every whole text and hold its vocabulary fit against its language's.

    model_path names a sentencepiece vocabulary with byte fallback, read once on the driver; folder is a new
    shared folder for the measured rows, which are read twice. Returns one row per input row: id, the columns
    of RESULT, and kept. A text fails the base rules with fewer than 10 words or over 20% of its words in
    repeated five-word runs. Otherwise it is kept unless its figures leave the bands around the medians of
    its language (null is a language), which come from all texts that pass the base rules. Null and empty
    texts fail. Rows with equal ids are judged one by one. With whole, a column row holds the judged row with all its
    columns, so that nothing needs to be joined to the texts.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    columns = [c.split()[0] for c in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def measured(texts: pd.Series) -> pd.DataFrame:
        if cache_size not in _fertilities:
            _fertilities[cache_size] = Fertility(model.value, cache_size)
        return pd.DataFrame([measure_text(t, _fertilities[cache_size]) for t in texts], columns=columns)

    carried = [F.struct("*").alias("row")] if whole else []
    rows = written(docs.select(F.col(id).alias("id"), F.col(lang).alias("lang"), measured(text).alias("m"), *carried).select(
        "id", "lang", "m.*", F.log2(F.greatest("m.n_tokens", F.lit(1))).alias("length"), *["row"] * whole), f"{folder}/measured")
    sound = rows.where("not base_failed")
    middle = lambda c: F.percentile_approx(c, 0.5, 1000)
    by_lang = sound.groupBy(F.col("lang").alias("a_lang")).agg(
        middle("chars_per_token").alias("usual_chars"), middle("byte_share").alias("usual_bytes"))
    by_length = (sound.groupBy("lang", F.floor("length")).agg(middle("length").alias("at"), middle("entropy").alias("entropy"))
                 .groupBy(F.col("lang").alias("b_lang"))
                 .agg(F.array_sort(F.collect_list(F.struct("at", "entropy"))).alias("medians")))
    fits = ((F.col("entropy") >= usual_entropy(F.col("medians"), F.col("length")) - ENTROPY_BAND)
            & (F.col("chars_per_token") >= F.col("usual_chars") - CHARS_BAND / F.sqrt("n_tokens"))
            & (F.col("byte_share") <= F.col("usual_bytes") + BYTES_BAND))
    usual = written(by_lang.join(by_length, F.col("a_lang").eqNullSafe(F.col("b_lang"))).drop("b_lang"), f"{folder}/usual")
    return rows.join(usual, F.col("lang").eqNullSafe(F.col("a_lang")), "left").select(
        F.col("id").alias(id), *columns, (~F.col("base_failed") & fits).alias("kept"), *["row"] * whole)
