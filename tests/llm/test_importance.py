import hashlib
import math
import random
import re
import zlib
from collections import Counter

from eventlens.llm.importance import cutoff, resample

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def features(text, longest):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute_force(docs, target, percent, longest):
    s, t = (Counter(f for text in texts for f in features(text, longest)[1]) for texts in ([d[1] for d in docs], target))
    every_s, every_t = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, text in docs:
        words, found = features(text, longest)
        weight = sum(math.floor(1000 * math.log((t[f] + 1.0) * (every_s + 10000.0) / ((s[f] + 1.0) * (every_t + 10000.0)))) for f in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words) >= 20])
    able = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def test_equals_brute_force(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["The", "école", "x1", "a", "b", "c", "数据"]) + rng.choice("abcdefgh")
    docs = [(i, " ".join(word() for _ in range(rng.randint(0, 60)))) for i in range(400)] + [(1000, None), (1001, ""), (1002, "?!"), (1003, "w " * 30000)]
    target = [" ".join(["Thea", "x1b"] * 20), None]
    frame = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, rank int").repartition(7)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, longest in ((10, 1), (35, 2)):
        found = resample(frame, goal, percent, longest=longest, few=5)  # so that keys are split to the end
        assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, target, percent, longest)


def test_cutoff_among_equal_keys(spark):
    rng = random.Random(5)
    keys = [(rng.choice([-5, 0, 0, 0, 7]), rng.choice([1, 1, 2, rng.randrange(50)])) for _ in range(900)] + [(0, 1)] * 600
    frame = spark.createDataFrame(keys, "place long, doc_id long").repartition(5)
    for count in (1, 2, 400, 750, 1499, 1500):
        for few in (1, 100):
            assert cutoff(frame, count, few) == sorted(keys)[count - 1]


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(None, text), *[(7, text)] * 19, (3, None)], "doc_id long, text string")
    found = resample(docs, docs.select("text"), 50).collect()
    assert len(found) == 21 and sorted(r.rank for r in found if r.rank) == list(range(1, 10)) and {r.doc_id for r in found if r.rank} == {7}
    assert resample(docs.limit(0), docs.limit(0)).count() == 0
    assert all(r.rank is None for r in resample(docs, docs.limit(0), 0).collect())
