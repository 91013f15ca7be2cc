import random

import numpy as np

from eventlens.llm.components import components, joined_components
from eventlens.llm import near_duplicates as nd
from eventlens.llm.near_duplicates import alignment_similarity, drop_near_duplicates, labelled, near_duplicate_classes
from eventlens.session import checkpointed


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1060)] + [(5000, i) for i in range(4000, 4100)]
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {x: r for x, r in root.items() if x != r}
    first, more = (spark.createDataFrame(part, "a long, b long") for part in (links[::2], links[1::2]))
    assert {r.node: r.root for r in joined_components(components(first), more).collect()} == {x: r for x, r in root.items() if x != r}
    assert joined_components(components(first), more.limit(0)).count() == components(first).count()


def test_components_take_no_step_once_all_nodes_hang_on_roots(spark, monkeypatch):
    tables = []
    monkeypatch.setattr("eventlens.llm.components.checkpointed", lambda df: tables.append(df) or checkpointed(df))
    found = components(spark.createDataFrame([(1, 2), (3, 1), (5, 4), (4, 5)], "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == {2: 1, 3: 1, 5: 4}
    assert len(tables) == 1


def test_alignment_respects_order():
    a = labelled(np.arange(1, 105, dtype=np.uint64))
    assert alignment_similarity(a, a) == 1 and alignment_similarity(a, a[:60]) == 0
    assert alignment_similarity(a, np.concatenate([a[50:], a[:50]])) == 0  # the same shingles in another order
    assert 0.8 <= alignment_similarity(a, a[8:]) == 92 / 100
    assert len(set(labelled(np.ones(50, np.uint64)).tolist())) == 46


def test_classes_equal_all_pairs(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    passage = [word() for _ in range(60)]  # many documents share it
    texts = []
    for i in range(60):
        own = [word() for _ in range(rng.randint(40, 160))]
        texts.append(own + passage if i % 2 else own)
    for i in range(120):  # copies with a changed word or two, or a cut end
        copy = list(texts[rng.randrange(0, 60, 3)])
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(copy[: len(copy) - rng.choice([0, 0, 5, 40])])
    shingles = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    root = list(range(len(texts)))
    pairs = [(a, b) for a in root for b in root[:a] if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])]
    for _ in texts:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == dict(enumerate(root))


def test_copies_of_an_original_that_comes_last(spark):
    rng = random.Random(3)
    original, texts = [f"w{i}" for i in range(300)], []
    for i in range(300):  # like the original, but mostly not like each other
        copy = list(original)
        for k in rng.sample(range(5, 295), 4):
            copy[k] = f"x{i}"
        texts.append(copy)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([*texts, original])], "doc_id long, text string")
    assert {r.class_id for r in near_duplicate_classes(docs).collect()} == {0}


def _copies(count, length, most, seed=5):
    """Texts made from one original that isn't among them, each with a few words changed or the end cut."""
    rng, original = random.Random(seed), [f"w{i}" for i in range(length)]
    texts = []
    for i in range(count):
        copy = list(original)
        for k in rng.sample(range(length), rng.randint(1, most)):
            copy[k] = f"x{rng.randrange(count)}"
        texts.append(copy[:length - rng.choice([0, 0, 0, 6])])
    return texts


def _classes(texts):
    """The class of each text by comparing all pairs."""
    shingles, root = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts], list(range(len(texts)))
    pairs = [(a, b) for a in root for b in root[:a] if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])]
    while True:
        before = list(root)
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def test_copies_of_an_absent_original(spark):
    texts = _copies(160, 40, 3) + _copies(160, 120, 6, 6)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == dict(enumerate(_classes(texts)))


def test_pairs_grow_with_the_group_and_not_its_square(spark, monkeypatch):
    counts, checked = [], nd.verified
    monkeypatch.setattr(nd, "verified", lambda pairs, docs: counts.append(pairs.count()) or checked(pairs, docs))
    for count in (250, 1000):
        texts = [t for t in _copies(count, 60, 4)]
        near_duplicate_classes(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert len(counts) == 4 and counts[2] < 6 * counts[0] and counts[3] < 6 * max(counts[1], 100)


def test_a_common_line_does_not_pair_documents(spark, monkeypatch):
    # All share a passage, and all but one a line; the rest of each is its own. Every row comes twice.
    rng, counts, checked = random.Random(8), [], nd.verified
    monkeypatch.setattr(nd, "verified", lambda pairs, docs: counts.append(pairs.count()) or checked(pairs, docs))
    passage, line = [f"p{i}" for i in range(600)], [f"c{i}" for i in range(30)]
    texts = [passage] + [passage + line + [f"d{i}w{k}" for k in range(rng.randint(80, 350))] for i in range(120)]
    texts += [texts[50] + ["more"], texts[100][:-1]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] * 2, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == dict(enumerate(_classes(texts)))
    assert counts[1] < len(texts)


def test_short_texts_with_a_word_more(spark):
    texts = [" ".join(f"t{n}x{i}w{k}" for k in range(size)) for n, size in enumerate((8, 9, 10, 44, 54)) for i in range(40)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(i + 1000, t + " more") for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == {i + more: i for i in range(len(texts)) for more in (0, 1000)}


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30000))
    docs = spark.createDataFrame(
        [(1, None, "a"), (2, "", "b"), (3, "!?", "c"), (4, "One two.", "d"), (5, "one TWO", "e"), (6, "one two three", "f"),
         (7, long, "g"), (8, long + " end", "h"), (7, long, "g")], "doc_id long, text string, class_id string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 7]
    nameless = docs.union(docs.limit(0).sparkSession.createDataFrame([(None, "one two", "i"), (None, None, "j"), (6, "a text", "k")], docs.schema))
    assert near_duplicate_classes(nameless).filter("kept").count() == 8
    assert {(r.doc_id, r.class_id) for r in drop_near_duplicates(nameless).filter("doc_id is null or doc_id = 6").collect()} == {(None, "i"), (None, "j"), (6, "k")}
    assert near_duplicate_classes(docs.limit(0)).count() == 0
