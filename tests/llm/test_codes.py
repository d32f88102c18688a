"""Vector codes against plain arithmetic, on small vectors made up for the test."""

import math
import random

import numpy as np

from martkit.llm import codes


def distance(a, b):
    return sum((int(x) - int(y)) ** 2 for x, y in zip(a, b))


def test_nearest_entry_is_the_first_of_the_closest():
    rng = np.random.default_rng(4)
    for width in range(1, 12):
        for scale in (1, 10**8):
            parts, entries = (rng.integers(-4, 5, (n, width)) * scale for n in (60, 9))
            found, error = codes.nearest(parts, entries)
            for part, entry, apart in zip(parts, found, error):
                each = [distance(part, e) for e in entries]
                assert (entry, apart) == (each.index(min(each)), min(each))


def test_transform_keeps_distances_and_orders_by_sign_changes():
    rows = np.random.default_rng(5).integers(-99, 99, (5, 6))
    assert (((codes.walsh_hadamard(rows)) ** 2).sum(axis=1) == 8 * (rows**2).sum(axis=1)).all()
    basis = codes.walsh_hadamard(np.eye(8, dtype=np.int64))
    assert (basis[1:] != basis[:-1]).sum(axis=0).tolist() == list(range(8))


def assigned(rows, book):
    return [min(range(len(book)), key=lambda e: (distance(r, book[e]), e)) for r in rows]


def plain(vectors, parts, entries, rounds, scale):
    """The codebooks and codes of id-ordered vectors, one part at a time."""
    rows = [[math.floor(scale * x) for x in v] for v in vectors]
    size = len(rows[0]) // parts
    books, found, errors = [], [[] for _ in rows], [0] * len(rows)
    for p in range(parts):
        own = [r[p * size : (p + 1) * size] for r in rows]
        book = own[:entries]
        for _ in range(rounds):
            code = assigned(own, book)
            for e in set(code):
                chosen = [r for r, c in zip(own, code) if c == e]
                book[e] = [sum(x) // len(chosen) for x in zip(*chosen)]
        for i, e in enumerate(assigned(own, book)):
            found[i].append(e)
            errors[i] += distance(own[i], book[e])
        books.append(book)
    return found, errors, books


def test_codes_match_plain_arithmetic(spark):
    rng = random.Random(6)
    vectors = [[rng.gauss(i % 3, 0.2) for _ in range(12)] for i in range(90)] + [[0.5] * 12] * 4
    rows = [(i, v, "x", i) for i, v in enumerate(vectors)]
    odd = [(-1, None, "x", 0), (-2, [None] * 12, "x", 0), (-3, [math.nan] * 12, "x", 0), (-4, [-math.inf] * 12, "x", 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, v string, codes long").repartition(3)
    coded, books = codes.encode_vectors(table, 4, 5, 3, 64)
    found, errors, expected = plain(vectors, 4, 5, 3, 64)
    assert books.tolist() == expected
    assert {r.vec_id: (r.codes, r.error) for r in coded.collect()} == {i: (c, e) for i, (c, e) in enumerate(zip(found, errors))}


def test_short_empty_and_missing_vectors(spark):
    table = spark.createDataFrame([(1, []), (None, [1.0, 2.0, 3.0]), (3, [1.0] * 9), (3, [1.0] * 9)], "vec_id long, embedding array<double>")
    coded, books = codes.encode_vectors(table)
    assert books.shape == (8, 4, 2)
    assert sorted(((r.vec_id, r.error) for r in coded.collect()), key=str) == [(1, 0), (3, 0), (3, 0), (None, 0)]
    coded, books = codes.encode_vectors(table.where("vec_id < 0"))
    assert coded.count() == 0 and books.size == 0
