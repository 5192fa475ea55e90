"""Find stretches of text that repeat with a fixed period, and collapse them to their first period."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from foldwise.llm.text import byte_words

#: Periods that a run must hold, and words that it must have at least.
PERIODS, LEAST_WORDS = 4, 6


def word_codes(words: list[bytes]) -> np.ndarray:
    """One small number per distinct word."""
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))


def frequent_segments(codes: np.ndarray, periods: int = PERIODS, least: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """Segments in which every word occurs often enough to be part of a run there.

    A run holds each of its words once per period. So a word that its segment holds fewer times than a run has
    periods is in no run: it splits the segment, and the pieces, in which other words have become rare, are split
    again until nothing changes.
    """
    stable, open_segments = [], [(0, len(codes))]
    while open_segments:
        start, end = open_segments.pop()
        if end - start < least:
            continue
        _, word, often = np.unique(codes[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(often[word] < periods)
        if not len(rare):
            stable.append((start, end))
            continue
        edges = np.concatenate([[-1], rare, [end - start]]) + start
        long = np.flatnonzero(np.diff(edges) > least)
        open_segments += [(int(edges[k]) + 1, int(edges[k + 1])) for k in long]
    return sorted(stable)


def agreeing(codes: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many places from `at` on, in one direction, hold the same word as the place `lag` further on."""
    count, reach = 0, 16
    room = len(codes) - lag - at if step > 0 else at + 1
    while count < room:
        size = min(reach, room - count)
        places = at + step * (count + np.arange(size))
        differ = np.flatnonzero(codes[places] != codes[places + lag])
        if len(differ):
            return count + int(differ[0])
        count, reach = count + size, reach * 2
    return count


def lag_scan(codes: np.ndarray, periods: int = PERIODS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """The runs of a segment: start, length and smallest period.

    For every lag, shortest first, only the places at its multiples are compared at first. A run of that period holds as
    many of them in a row as it has periods, so nothing is missed, and all lags together need n log n comparisons.
    """
    found, reach = [], np.zeros(len(codes), np.int64)  # reach: where the furthest run found over a place ends
    for lag in range(1, len(codes) // periods + 1):
        marks = codes[::lag]
        same = marks[1:] == marks[:-1]
        row = same[:len(same) - periods + 2].copy()
        for k in range(1, periods - 1):
            row &= same[k:len(same) - periods + 2 + k]
        seen = 0  # Places before this one belong to stretches of this lag that were measured.
        for at in (np.flatnonzero(row) * lag).tolist():
            # What lies inside a run of a shorter period has that period.
            if at < seen or reach[at] > at + (periods - 1) * lag:
                continue
            start = at - agreeing(codes, at, lag, -1) + 1
            seen = at + agreeing(codes, at, lag, 1)
            end = seen + lag
            if end - start >= max(least, periods * lag) and reach[start] < end:
                found.append((start, end - start, lag))
                np.maximum(reach[start:end], end, out=reach[start:end])
    return found


def periodic_runs(codes: np.ndarray, periods: int = PERIODS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs of a text, by start, then period."""
    return sorted(((start + at, length, period) for start, end in frequent_segments(codes, periods, least)
                   for at, length, period in lag_scan(codes[start:end], periods, least)), key=lambda r: (r[0], r[2]))


def collapse_runs(docs: DataFrame, periods: int = PERIODS, least: int = LEAST_WORDS, id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Find every periodic run of words in every whole text, and keep only the first period of each.

    A run is a stretch of words in which each equals the word one period further on, as long as it can be, with at
    least `periods` periods and `least` words; its smallest period counts. Returns one row per input row: id, runs
    (structs of start, length and period in words, by start, then period) and kept (the words that no run repeats,
    joined by one space). Null texts and texts without words have no runs and keep an empty text. Rows with equal or
    null ids are treated one by one. No row is shuffled.
    """
    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, kept string")
    def collapsed(texts: pd.Series) -> pd.DataFrame:
        runs, kept = [], []
        for body in texts:
            words = byte_words(body)
            found = periodic_runs(word_codes(words), periods, least)
            if found:
                stay = np.ones(len(words), bool)
                for start, length, period in found:
                    stay[start + period:start + length] = False
                words = [w for w, k in zip(words, stay.tolist()) if k]
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
            kept.append(b" ".join(words).decode("utf-8", "replace"))
        return pd.DataFrame({"runs": runs, "kept": kept})

    return docs.select(F.col(id), collapsed(text).alias("c")).select(id, "c.*")
