import numpy as np

from eventlens.operators import best_matches
from eventlens.operators.visits import recommend_items


def test_heavy_buyers_get_all_recommendations(spark, tmp_path):
    # Made-up users: the first bought 30 of 40 items, the others looked at some of them.
    rows = [(0, i, "buy") for i in range(30)] + [(u, i, "pv") for u in range(1, 30) for i in range(40) if (u * i) % 3 != 1]
    spark.createDataFrame(rows, "user_id long, item_id long, behavior string").write.parquet(f"{tmp_path}/rows")
    found = recommend_items(spark.read.parquet(f"{tmp_path}/rows")).collect()
    own = sorted((r.rank, r.item_id) for r in found if r.user_id == 0)
    assert [rank for rank, _ in own] == [1, 2, 3, 4, 5] and all(item >= 30 for _, item in own)
    assert len(found) == 30 * 5


def test_best_matches_equal_all_scores(spark, monkeypatch):
    rng = np.random.default_rng(3)
    monkeypatch.setattr(best_matches, "CELL", 20)
    monkeypatch.setattr(best_matches, "USERS_MET", 15)
    monkeypatch.setattr(best_matches, "ITEMS_MET", 40)
    tastes, traits = rng.normal(size=(300, 4)), rng.normal(size=(500, 4)) * rng.pareto(2, size=(500, 1))
    tastes[0] = 0
    taken = [rng.choice(500, size, replace=False).tolist() for size in rng.integers(0, 60, 299)] + [list(range(497))]
    users = spark.createDataFrame([(u, tastes[u].tolist(), taken[u]) for u in range(300)], "user long, taste array<double>, taken array<long>")
    items = spark.createDataFrame([(i, traits[i].tolist()) for i in range(500)], "item long, trait array<double>")
    found = {}
    for r in best_matches.best_matches(users, items, 5, strong=30).collect():
        found.setdefault(r.user, {})[r.item] = r.score
    for u in range(1, 300):
        scores = {i: tastes[u] @ traits[i] for i in set(range(500)) - set(taken[u])}
        assert sorted(found[u], key=found[u].get)[-5:] == sorted(scores, key=scores.get)[-5:]
        assert not set(found[u]) & set(taken[u])
