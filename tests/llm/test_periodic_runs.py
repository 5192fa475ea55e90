import random

import numpy as np
from pyspark.sql import functions as F

from foldwise.llm.jobs import run_digests
from foldwise.llm.periodic_runs import collapse_runs, frequent_segments, periodic_runs


def plain_runs(codes):
    """Every lag over every word; a stretch inside one of a shorter period doesn't count."""
    found = []
    for lag in range(1, len(codes) // 4 + 1):
        at = 0
        while at + lag < len(codes):
            end = at
            while end + lag < len(codes) and codes[end] == codes[end + lag]:
                end += 1
            length = end + lag - at
            inside = any(s <= at and at + length <= s + n for s, n, _ in found)
            if end > at and length >= max(6, 4 * lag) and not inside:
                found.append((at, length, lag))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_a_plain_search():
    draw = random.Random(5)
    for _ in range(1500):
        codes = []
        for _ in range(draw.randint(0, 6)):
            block = [draw.randrange(draw.choice([2, 3, 6])) for _ in range(draw.randint(1, 5))]
            codes = (codes + block * draw.randint(1, 7))[:draw.choice([None, -1])]
        assert periodic_runs(np.array(codes, int)) == plain_runs(codes)


def test_rare_words_split_until_nothing_changes():
    # 9 stands once; without it, the last 1 has too few others in its piece.
    codes = np.array([1, 2, 1, 2, 1, 2, 1, 2, 9, 1, 2, 2, 2, 2, 2, 2])
    assert frequent_segments(codes) == [(0, 8), (10, 16)]


def test_long_texts_of_few_words_take_no_quadratic_time():
    assert periodic_runs(np.zeros(300_000, int)) == [(0, 300_000, 1)]


def test_odd_texts(spark):
    rows = [(1, None), (1, ""), (None, "a b " * 4 + "c"), (3, "one two"), (3, "\u00a0x\n" * 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(1)).withColumn("kept", F.lit(2))
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.kept) for r in collapse_runs(docs).collect()]
    assert found == [(1, [], ""), (1, [], ""), (None, [(0, 8, 2)], "a b c"), (3, [], "one two"), (3, [(0, 7, 1)], "\u00a0x")]
    assert collapse_runs(docs.limit(0)).count() == 0
    top = run_digests(docs).where("n_runs > 0").select("start", "length", "period", "exponent_milli").collect()
    assert sorted(map(tuple, top)) == [(0, 7, 1, 7000), (0, 8, 2, 4000)]
