import random

from eventlens.llm.decontamination import Benchmark, SuffixAutomaton, contamination, decontaminate

NOTHING = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # SHA-256 of no bytes


def test_automaton_finds_every_window():
    rng = random.Random(1)
    for _ in range(200):
        window = rng.choice([3, 4, 13])
        items = [(str(i), [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, window + 6))]) for i in range(4)]
        text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(60)]
        hit, names = set(), set()
        for first, stop, found in SuffixAutomaton(items, window).walk(text):
            hit.update(range(first, stop))
            names |= found
        want_hit, want_names = set(), set()
        for name, item in items:
            size = min(window, len(item))
            for j in range(len(item) - size + 1 if size else 0):
                for k in range(len(text) - size + 1):
                    if text[k:k + size] == item[j:j + size]:
                        want_hit.update(range(k, k + size))
                        want_names.add(name)
        assert (hit, names) == (want_hit, want_names)


def tables(spark):
    item = " ".join(f"w{i}" for i in range(20))
    passage = "W3, w4 w5; w6 w7 w8 w9 w10 w11 w12 w13 w14 w15"
    filler = " ".join(f"f{i}" for i in range(400))
    docs = spark.createDataFrame(
        [(1, f"Before. {passage}! After", 7, "x"), (2, f"é {filler} {passage}. tail", 7, "x"), (3, None, None, None), (4, "", 0, "x"),
         (5, "short  Item", 0, None), (5, "short  Item", 0, None), (6, "w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w13 w14", 0, "x")],
        "doc_id long, text string, n_chars long, item_id string")
    items = spark.createDataFrame([(10, item), (9, item), (11, "Short item"), (12, None), (13, "")], "item_id long, text string")
    return docs, items


def test_contamination_with_odd_rows(spark):
    docs, items = tables(spark)
    for words in (10 ** 6, 8):  # one automaton, and several
        rows = sorted(map(tuple, contamination(docs, Benchmark(items, automaton_words=words)).drop("items_sha256").collect()))
        assert rows == [(1, 15, 13, 2, True), (2, 415, 13, 2, False), (3, 0, 0, 0, False), (4, 0, 0, 0, False),
                        (5, 2, 2, 1, True), (5, 2, 2, 1, True), (6, 12, 0, 0, False)]
    assert Benchmark(items).parts == 1 and Benchmark(items, automaton_words=8).parts == 6
    found = {r.doc_id: r.items_sha256 for r in contamination(docs, Benchmark(items)).collect()}
    assert found[3] == NOTHING and found[1] == found[2] != NOTHING
    assert contamination(docs.limit(0), Benchmark(items)).count() == 0
    assert {r.n_hit for r in contamination(docs, Benchmark(items.limit(0))).collect()} == {0}


def test_passages_are_cut_out(spark):
    docs, items = tables(spark)
    for words in (10 ** 6, 8):
        left = decontaminate(docs, Benchmark(items, automaton_words=words))
        assert left.columns == docs.columns
        rows = {r.doc_id: r for r in left.collect()}
        assert sorted(rows) == [2, 3, 4, 6]
        assert rows[2].text.startswith("é f0 f1") and rows[2].text.endswith("f399 . tail")
        assert rows[2].n_chars == len(rows[2].text) and rows[3].text is None
