"""Word splitting and word hashes shared by the text operators."""

from __future__ import annotations

import numpy as np
import xxhash

#: Runs of anything but ASCII white space, as a pattern for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_words(text: str | None) -> list[bytes]:
    """The words of a text, split at ASCII white space only, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One stable 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of n consecutive words; empty when there are fewer words."""
    count = max(0, len(hashes) - n + 1)
    grams = np.zeros(count, np.uint64)
    for k in range(n if count else 0):
        grams = grams * _MULTIPLIER + hashes[k:k + count]
        grams ^= grams >> np.uint64(31)
    return grams


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of `width` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values
