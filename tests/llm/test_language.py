import itertools
import random

import numpy as np

from eventlens.llm.language import best_paths, fit_languages, language_spans


def test_best_paths_are_best():
    rng = np.random.default_rng(0)
    for _ in range(100):
        languages, size = rng.integers(1, 4), rng.integers(0, 6, 4)
        scores, first = rng.normal(0, 3, (size.sum(), languages)).astype(np.float32), np.concatenate([[0], np.cumsum(size)])
        paths = best_paths(scores, first, 2.0)
        for a, b in zip(first, first[1:]):
            def value(path):
                return sum(scores[a + i, k] for i, k in enumerate(path)) - 2.0 * sum(x != y for x, y in zip(path, path[1:]))
            assert a == b or abs(value(paths[a:b]) - max(map(value, itertools.product(range(languages), repeat=b - a)))) < 1e-3


def sentence(rng, letters, words=12):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(words))


def test_spans_of_mixed_text(spark):
    rng = random.Random(5)
    letters = {"aa": "abcde", "bb": "aefgh", "el": "αβγδε"}  # made-up languages
    rows = [(sentence(rng, letters[lang]), lang) for lang in letters for _ in range(60)] + [("zzz", None), (None, "aa")]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = [sentence(rng, "abcde") + ". " + sentence(rng, "aefgh", 30), None, "", "12 !?", sentence(rng, "αβγδε"), "abc " * 3000, "漢字"]
    docs = spark.createDataFrame([(i, t, "q") for i, t in enumerate(texts)] + [(4, texts[4], "q")], "doc_id long, text string, score string")
    found = language_spans(docs, model, held_words=100)
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == 8
    assert [tuple(s) for s in rows[0].spans] == [("aa", 0, 12), ("bb", 12, 30)]
    assert [rows[i].lang_pred for i in range(6)] == ["bb", "und", "und", "und", "el", "aa"]
    assert rows[1].score == 0 and 0.5 < rows[0].score < 1 and rows[5].score == 1
    assert rows[6].lang_pred in letters  # no language writes this script, so all stay


def test_nothing_learnt(spark):
    model = fit_languages(spark.createDataFrame([], "text string, lang string"))
    rows = language_spans(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), model).collect()
    assert [(r.lang_pred, r.score, r.spans) for r in rows] == [("und", 0.0, [])]


def test_trigrams_are_counted_exactly(spark):
    import math
    from collections import Counter

    from eventlens.llm.language import letters

    texts = [("Ab abc, d", "x"), ("abd Ünï", "y"), ("漢字 漢 ab", "y"), ("x1y", None)]
    model = fit_languages(spark.createDataFrame(texts, "text string, lang string"))
    counts = {lang: Counter() for lang in "xy"}
    for text, lang in texts[:3]:
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
            for i, c in enumerate(word):
                near = [word[i - 1] if i else "", word[i + 1] if i + 1 < len(word) else ""]
                counts[lang][tuple(bool(n) for n in near) + (c,) if c > "　" else (*near, c)] += 1
    known = set(counts["x"]) | set(counts["y"])
    assert model.names == ["x", "y"] and len(model.known) == len(known)
    total = [sum(counts[lang].values()) + 0.5 * (len(known) + 1) for lang in "xy"]
    score = model.word_scores(letters(["d"]))[0]  # a word of one letter that only x has
    assert math.isclose(score[0], math.log(1.5 / total[0]), rel_tol=1e-5) and math.isclose(score[1], math.log(0.5 / total[1]), rel_tol=1e-5)
    assert math.isclose(model.word_scores(letters(["q"]))[0][0], math.log(0.5 / total[0]), rel_tol=1e-5)
