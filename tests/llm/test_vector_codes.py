"""Vector compression against a plain version, on vectors made up for the tests."""

import random

import numpy as np
import pytest

from tickframe.llm import vector_codes


def plain_codes(vectors, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks in Python's own numbers; ``vectors`` by id."""
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda part, book: min(range(len(book)), key=lambda e: (apart(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut.values():
                members.setdefault(best(v[p], book), []).append(v[p])
            for e, own in members.items():
                book[e] = [sum(x) // len(own) for x in zip(*own)]
    codes = {i: [best(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    errors = {i: sum(apart(v[p], books[p][codes[i][p]]) for p in range(parts)) for i, v in cut.items()}
    return codes, errors, books


@pytest.mark.parametrize("size", [1.0, 1e5])
def test_codes_match_plain_lloyd(spark, monkeypatch, size):
    monkeypatch.setattr(vector_codes, "TASK_PARTS", 100)
    r = random.Random(1)
    vectors = {i: [r.gauss(0, size) for _ in range(8)] for i in range(150)}
    vectors |= {i: vectors[3] for i in range(150, 300)}  # one entry holds half of all parts
    odd = [None, [], [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1.0] * 12]
    rows = [(i, v, "a", 1) for i, v in vectors.items()] + [(-1 - i, v, None, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string, error int").repartition(5)
    books = vector_codes.learn_codebooks(table, entries=20)
    got = table.select("vec_id", vector_codes.encode(books).alias("got")).collect()
    codes, errors, plain = plain_codes(vectors, entries=20)
    assert books.tolist() == plain
    assert {r.vec_id: (r.got.code, r.got.error) for r in got if r.vec_id >= 0} == {
        i: ("".join(f"{c:02x}" for c in codes[i]), errors[i]) for i in vectors}
    assert all(r.got.code is None and r.got.error is None for r in got if r.vec_id < 0)


def test_few_repeated_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    rows = [(1, [0.5, 0.25, 1.0], 1), (1, [0.5, 0.25, 1.0], 1), (2, [-0.5, 0.25, 1.0], None)]
    table = spark.createDataFrame(rows, schema)
    books = vector_codes.learn_codebooks(table, entries=2)
    # A length that the parts don't divide is filled up with zeros.  Both entries
    # start equal, and the lower one takes all three rows at first.
    assert books.shape == (4, 2, 1) and books[3].tolist() == [[0], [0]]
    assert books[0].tolist() == [[-512], [512]]
    assert table.select(vector_codes.encode(books)["code"]).count() == 3
    none = table.where("vec_id < 0")
    assert vector_codes.learn_codebooks(none).size == 0
    assert none.select(vector_codes.encode(vector_codes.learn_codebooks(none)).alias("c")).count() == 0
