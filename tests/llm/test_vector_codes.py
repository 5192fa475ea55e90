import numpy as np
import pytest

from foldwise.llm.vector_codes import compress_vectors
from foldwise.session import work_folder


def plain_codes(numbers, parts, entries, rounds):
    """The same rounds with all distances in one table."""
    books = [part[:entries].copy() for part in np.split(numbers, parts, axis=1)]
    for step in range(rounds + 1):
        codes, error = [], 0
        for part, book in zip(np.split(numbers, parts, axis=1), books):
            apart = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            codes.append(apart.argmin(axis=1))
            error = error + apart.min(axis=1)
            for e in set(codes[-1].tolist()) if step < rounds else ():
                book[e] = part[codes[-1] == e].sum(axis=0) // (codes[-1] == e).sum()
    return np.stack(codes, axis=1), error, books


@pytest.mark.parametrize("spread, copies", [(0.3, 1), (900.0, 1), (0.01, 40)])
def test_codes_equal_a_plain_calculation(spark, spread, copies):
    draw = np.random.default_rng(7)
    vectors = np.repeat(draw.normal(0, spread, (700 // copies, 8)), copies, axis=0)
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    found, books = compress_vectors(frame, work_folder(spark, "codes"), parts=2, entries=32)
    codes, error, expected = plain_codes(np.floor(vectors * 1024).astype(np.int64), 2, 32, 4)
    assert all((a == b).all() for a, b in zip(books, expected))
    for r in found.collect():
        assert r.codes == codes[r.vec_id].tolist() and r.error == error[r.vec_id] and r.label == r.vec_id % 3


def test_odd_vectors(spark):
    big = 2 ** 60 + 3
    rows = [(1, None, 1), (2, [1.0, None], 1), (3, [float("nan"), 1.0], 1), (4, [float("inf"), 1.0], 1), (big, [1.0, -0.5], None),
            (big, [1.0, -0.5], None), (None, [2.0, 0.0], 2), (7, [0.0, 0.0], 2), (8, [1.0, 2.0, 3.0], 2), (9, [1e30, 0.0], 3)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as codes", "2 as id")
    found, books = compress_vectors(frame, work_folder(spark, "codes"), parts=2)
    assert sorted((str(r.vec_id), r.label, r.error) for r in found.collect()) == [
        (str(big), None, 0), (str(big), None, 0), ("7", 2, 0), ("9", 3, 0), ("None", 2, 0)]
    none, books = compress_vectors(frame.limit(0), work_folder(spark, "codes"))
    assert none.count() == 0 and all(b.size == 0 for b in books)
