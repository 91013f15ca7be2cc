import random

import numpy as np

from eventlens.llm.vector_codes import codebooks_digest, compress, grow, whole_parts, with_label_error


def test_trees_find_the_nearest_entries():
    rng = np.random.default_rng(1)
    clusters = rng.integers(-900, 900, (12, 4))
    for points in (rng.integers(-50, 50, (3000, 4)), clusters[rng.integers(0, 12, 2500)] + rng.integers(-9, 9, (2500, 4)),
                   np.repeat(clusters, 300, axis=0), np.zeros((700, 4), np.int64), rng.integers(-3, 3, (1, 4))):
        tree = grow(points)
        assert sorted(tree.rows) == list(range(len(points))) and tree.total[0, -1] == len(points)
        entries = np.vstack([points[:40], clusters, points[:3]])  # with equal entries, so that ties occur
        owner, sums = tree.owners(entries)
        want = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
        assert np.array_equal(owner, want)
        assert np.array_equal(sums[:, -1], np.bincount(want, minlength=len(entries)))
        assert all(np.array_equal(sums[e, :-1], points[want == e].sum(axis=0)) for e in set(want.tolist()))


def brute_force(rows, parts, entries, rounds):
    vectors = np.array([v for _, _, v in sorted(rows, key=lambda r: (r[0], r[2]))])
    ids = [r[:2] for r in sorted(rows, key=lambda r: (r[0], r[2]))]
    pieces = np.split(vectors, parts, axis=1)
    codes, error, books = [""] * len(ids), np.zeros(len(ids), int), []
    for piece in pieces:
        book = piece[:entries].copy()
        nearest = lambda: ((piece[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(rounds):
            own = nearest()
            for e in set(own.tolist()):
                book[e] = piece[own == e].sum(axis=0) // (own == e).sum()
        own = nearest()
        codes = [c + f"{o:02x}" for c, o in zip(codes, own)]
        error += ((piece - book[own]) ** 2).sum(axis=1)
        books.append(book)
    return {(i, label, c, int(e)) for (i, label), c, e in zip(ids, codes, error)}, np.array(books)


def test_codes_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, 1, 2]), [rng.randint(-40, 40) for _ in range(8)]) for i in range(700)]
    rows += [(1000 + i, 1, rows[0][2]) for i in range(300)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").repartition(5)
    codes, books = compress(frame, parts=4, entries=20, rounds=3)
    want, want_books = brute_force(rows, 4, 20, 3)
    assert {tuple(r) for r in codes.select("vec_id", "label", "code", "error").collect()} == want
    assert codebooks_digest(books) == codebooks_digest(want_books)
    sums = {label: sum(e for _, own, _, e in want if own == label) for label in (None, 1, 2)}
    found = with_label_error(codes)
    assert found.count() == 1000 and all(r.label_error == sums[r.label] for r in found.collect())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, "a", [0.5, -0.0001, 1.0]), (6, None, [0.5, -0.0001, 1.0]), (5, "a", [0.5, -0.0001, 1.0]), (7, "b", None), (8, "b", []),
            (9, "b", [nan, 0.0, 0.0]), (10, "b", [inf, 0.0, 0.0]), (11, "b", [None, 0.0, 0.0]), (12, "b", [1.0, 2.0]), (None, "c", [0.0, 0.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, label string, embedding array<float>")
    vectors = whole_parts(frame)
    assert [r.vector for r in vectors.filter("vec_id = 6").collect()] == [[512, -1, 1024]]
    codes, books = compress(vectors, parts=2)
    assert books.shape == (2, 4, 2)
    # A missing id comes last, and of equal entries the first is taken.
    assert sorted(map(str, codes.select("vec_id", "code", "error").collect())) == sorted(map(str, [
        *[spark.createDataFrame([(i, c, e)], "vec_id long, code string, error long").first() for i, c, e in
          ((5, "0000", 0), (5, "0000", 0), (6, "0000", 0), (12, None, None), (None, "0303", 0))]]))
    assert with_label_error(codes).count() == 5
    codes, books = compress(vectors.limit(0))
    assert with_label_error(codes).count() == 0 and books.size == 0
