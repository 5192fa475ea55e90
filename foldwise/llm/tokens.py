"""Token counts by looking up pre-token lengths, without a shuffle."""

from __future__ import annotations

import os

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, functions as F
from tokenizers import Tokenizer

#: How byte-level vocabularies cut a text into pre-tokens, each encoded on its own.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: From here on letter classes differ between Unicode versions; the library itself cuts such texts.
FIRST_UNCERTAIN = "　"


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Token counts of the pre-tokens that the vocabulary itself lists.

    A vocabulary holds the most frequent pre-tokens of its language, so its size bounds the table.
    """
    entries = [tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())]
    whole = [e for e in entries if PRE_TOKEN.fullmatch(e)]
    return {e: len(x.ids) for e, x in zip(whole, tokenizer.encode_batch(whole, add_special_tokens=False))}


class TokenCounter:
    """Counts tokens from a shared table of frequent pre-tokens and a bounded cache of the others."""

    def __init__(self, specification: str, frequent: dict[str, int], cache_size: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(specification)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.frequent, self.cache_size, self.lengths = frequent, cache_size, dict(frequent)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.specials):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if max(text) >= FIRST_UNCERTAIN:
            pieces = [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        else:
            pieces = PRE_TOKEN.findall(text)
        missing = list(set(pieces).difference(self.lengths))
        if missing:
            if len(self.lengths) + len(missing) > self.cache_size + len(self.frequent):
                self.lengths = dict(self.frequent)
                missing = list(set(pieces).difference(self.lengths))
            encoded = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
            self.lengths.update(zip(missing, (len(e.ids) for e in encoded)))
        return sum(map(self.lengths.__getitem__, pieces))


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", cache_size: int = 400_000) -> Column:
    """A column with the number of tokens of each whole text, as the tokenizer's library counts them.

    tokenizer_path names a byte-level BPE file in the tokenizers library's JSON format, read once on the
    driver. Null and empty texts have 0 tokens. Special strings inside a text count as the library's
    default handles them. A worker keeps at most cache_size lengths beyond the shared table (a single
    text may exceed it).
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer.to_str(), frequent_lengths(tokenizer)))

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        count = _worker_counter(shared, cache_size).count
        return pd.Series([count(t) for t in texts], dtype="int64")

    return tokens(F.col(text))


_counters: dict = {}


def _worker_counter(shared, cache_size: int) -> TokenCounter:
    """The worker process's counter for one broadcast table, kept from task to task."""
    specification, frequent = shared.value
    key = (hash(specification), cache_size)
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(specification, frequent, cache_size)
    return _counters[key]
