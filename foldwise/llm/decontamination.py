"""Find benchmark items in documents, edits included."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, functions as F

WHITE = re.compile(r"\s+")
#: Characters of scripts that write words without spaces between them: each counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
WORD = re.compile(f"[{UNSPACED}]|[^\\W{UNSPACED}]+")
INSIDE = re.compile(f"[^\\W{UNSPACED}]{{2}}")
RESULT = "id {id}, item_id {item}, start long, end long, distance long, budget long, item_words long"


def normalised(text: str | None) -> str:
    """Lower case, with each run of white space as one space."""
    return WHITE.sub(" ", (text or "").lower()).strip()


def closest(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of the pattern to any stretch of the text, and where that stretch ends.

    Myers' bit-parallel recurrence: each bit is one row of the distance table's current column.
    """
    places: dict[str, int] = {}
    for k, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << k
    ones, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score = ones, 0, len(pattern)
    best, end = score, 0
    for k, c in enumerate(text):
        equal = places.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(diagonal | up) & ones, up & diagonal
        score += bool(right & top) - bool(left & top)
        if score < best:
            best, end = score, k + 1
        right, left = right << 1, left << 1
        up, down = (left | ~(diagonal | right)) & ones, right & diagonal & ones
    return best, end


def between_words(item: str, text: str, start: int, budget: int) -> tuple[int, int, int] | None:
    """Distance, start and end of the closest stretch near start that cuts no word; at most one edit is told."""
    found = []
    for a in range(max(0, start - budget), start + budget + 1):
        for b in range(a + len(item) - budget, min(len(text), a + len(item) + budget) + 1):
            if a and INSIDE.match(text, a - 1) or INSIDE.match(text, b - 1):
                continue
            part = text[a:b]
            same = len(os.path.commonprefix((item, part)))
            if part == item:
                found.append((0, a, b))
            elif budget and item[same + (len(item) >= len(part)):] == part[same + (len(part) >= len(item)):]:
                found.append((1, a, b))
    return min(found, default=None)


class Pieces:
    """An automaton of the pieces of a block of items; one piece of a leaked item is always intact."""

    def __init__(self, items: list[tuple], error_share: float, least_chars: int):
        self.least_chars = least_chars
        self.items = [(key, text, min(int(len(text) * error_share), 1 if len(text) < least_chars else len(text)))
                      for key, text in items]
        self.automaton = ahocorasick.Automaton()
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                if text[a:b] in self.automaton:
                    self.automaton.get(text[a:b]).append((n, b))
                else:
                    self.automaton.add_word(text[a:b], [(n, b)])
        self.automaton.make_automaton()

    def leaks(self, text: str) -> Iterator[tuple]:
        """Each item found within its budget: key, start, end, distance, budget, words; the closest place per item."""
        text, tried, best = normalised(text), set(), {}
        for last, held in self.automaton.iter(text):
            for n, offset in held:
                key, item, budget = self.items[n]
                start = last + 1 - offset
                if (n, start) in tried or best.get(n, (1,))[0] == 0:
                    continue
                tried.add((n, start))
                if len(item) < self.least_chars:
                    place = between_words(item, text, start, budget)
                    if place and place < best.get(n, (budget + 1,)):
                        best[n] = place
                    continue
                if text.startswith(item, max(0, start)) and start >= 0:
                    best[n] = (0, start, start + len(item))
                    continue
                low = max(0, start - budget)
                distance, end = closest(item, text[low:start + len(item) + budget])
                if distance <= budget and distance < best.get(n, (budget + 1,))[0]:
                    # No earlier end is as close, so the same search backwards from here finds where the stretch starts.
                    best[n] = (distance, low + end - closest(item[::-1], text[low:low + end][::-1])[1], low + end)
        for n, (distance, start, end) in best.items():
            key, item, budget = self.items[n]
            yield key, start, end, distance, budget, len(WORD.findall(item))


def find_leaks(docs: DataFrame, items: DataFrame, error_share: float = 0.05, least_chars: int = 40,
               block_chars: int = 4_000_000, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """Pairs of documents and benchmark items that they hold with at most error_share of the item edited.

    Returns id, item_id, start and end (in the normalised text), distance, budget and item_words (the item's number
    of words): one row per pair, for the closest place. Texts are compared in lower case with white space evened
    out. Each item is cut into one more piece than its budget of edits; whoever holds the item holds a piece intact,
    so only places around exact pieces are measured. Items under least_chars are found with one edit at most, and
    only as whole words; very short ones may be common phrases, which the caller can tell by item_words. Null and
    empty items are left out; null texts hold nothing, and an empty table of either kind gives no rows. Rows with equal or
    null ids are searched one by one. Items travel to the tasks in blocks of block_chars, one pass
    over the documents each. The driver reads one block at a time; Spark keeps the others, on disk if memory is short.
    """
    # Document ids go through Python as text: a column of numbers with nulls would lose digits there.
    schema = RESULT.format(id="string", item=items.schema[item_id].dataType.simpleString())
    columns = [c.split()[0] for c in schema.split(", ")]

    def search(block: list[tuple]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pieces = Pieces(shared.value, error_share, least_chars)
            for batch in batches:
                found = [(key, *leak) for key, body in batch.itertuples(index=False, name=None) if body
                         for leak in pieces.leaks(body)]
                yield pd.DataFrame(found, columns=columns)

        return docs.select(F.col(id).cast("string").alias("id"), F.col(text).alias("text")).mapInPandas(scan, schema)

    found, block, size = None, [], 0
    for key, body in items.select(item_id, item_text).distinct().toLocalIterator():
        body = normalised(body)
        if not body:
            continue
        if block and size + len(body) > block_chars:
            found = found.union(search(block)) if found else search(block)
            block, size = [], 0
        block.append((key, body))
        size += len(body)
    if block:
        found = found.union(search(block)) if found else search(block)
    if not found:
        found = docs.sparkSession.createDataFrame([], schema)
    return found.withColumn("id", F.col("id").cast(docs.schema[id].dataType)).withColumnRenamed("id", id)
