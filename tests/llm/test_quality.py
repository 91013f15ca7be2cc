import random

import numpy as np
import pyarrow as pa

from eventlens.llm.quality import FEATURES, features, fit_quality, keep_good, quality_scores


def corpus(spark):
    """Made-up texts: plain sentences, and one in five shouted or repeated."""
    rng, rows, labels = random.Random(3), [], []
    for i in range(600):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(60)]
        bad = i % 5 == 0
        text = " ".join(w.upper() + "!!" for w in words) if i % 10 == 0 else " ".join(w for w in words[:4] for _ in range(15)) if bad else " ".join(words) + "."
        rows.append((i, text, "x"))
        if i % 2 or i % 4 == 0:
            labels.append((i, int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_accuracy(spark):
    docs, labels = corpus(spark)
    classifier = fit_quality(docs.filter("doc_id % 3 <> 1"), labels.filter("doc_id % 3 <> 1"))
    scores = {r.doc_id: r.score for r in quality_scores(docs, classifier).collect()}
    right = [(scores[i] >= 0.5) == (i % 5 != 0) for i in range(1, 600, 3)]
    assert np.mean(right) > 0.97
    kept = keep_good(docs, classifier)
    assert kept.columns == docs.columns and kept.count() == sum(s >= 0.5 for s in scores.values())


def test_odd_rows(spark):
    assert features(pa.array([], pa.string())).shape == (0, FEATURES)
    x = features(pa.array([None, "", "a", "word " * 50000]))
    assert np.isfinite(x).all() and not x[:2].any() and x[3, -2] > 0.99
    docs, labels = corpus(spark)
    for model in (fit_quality(docs, labels.limit(0)), fit_quality(docs.limit(0), labels)):
        odd = spark.createDataFrame([(1, None), (1, None), (2, "")], "doc_id long, text string")
        assert all(r.score > 0.5 for r in quality_scores(odd, model).collect())
