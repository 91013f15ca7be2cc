import numpy as np

from eventlens.llm.nearest import _search_block, highest_inner_products, whole_vectors


def brute(vectors, every, k):
    out = set()
    for q in {i for i, _ in vectors if i % every == 0}:
        own = next(v for i, v in vectors if i == q)
        ranked = sorted((-int(np.dot(own, v)), i) for i, v in vectors if i != q and len(v) == len(own))
        out |= {(q, r, i, -s) for r, (s, i) in enumerate(ranked[:k], 1)}
    return out


def test_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.integers(-2, 3, 3).tolist()) for i in range(900)] + [(1000, [1, 2]), (1001, [3, 4])]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<long>").repartition(3)
    assert set(map(tuple, highest_inner_products(table, 50, 5).collect())) == brute(vectors, 50, 5)


def test_tasks_return_little_beyond_the_first_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 10, (400, 4)).astype(np.float64)
    ids, queries = np.arange(400), vectors[:3]
    scores = queries @ vectors.T
    scores[np.arange(3), np.arange(3)] = -np.inf
    least = np.sort(scores, axis=1)[:, -2]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.astype(int).tolist())], "vec_id long, vector array<long>").repartition(8)
    found = set(map(tuple, _search_block(table, 4, ids[:3], queries, least, 5).collect()))
    assert found == {(q, i, int(scores[q, i])) for q in range(3) for i in range(400) if scores[q, i] >= least[q]}


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1]), (1, [5]), (50, [2, 2])], "vec_id long, vector array<long>")
    assert set(map(tuple, highest_inner_products(table).collect())) == {(0, 1, 1, 5)}
    assert highest_inner_products(table.limit(0)).count() == 0


def test_components_become_whole_numbers(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001], 0), (2, None, 0), (3, [nan, 1.0], 0), (4, [None, 1.0], 0), (5, [-inf, 1.0], 0), (6, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector int")
    assert set((r.vec_id, tuple(r.vector)) for r in whole_vectors(table).collect()) == {(1, (128, -1)), (6, ())}
