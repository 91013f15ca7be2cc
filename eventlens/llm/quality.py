"""A text quality classifier learnt from trusted good documents and unlabelled ones.

Good documents are labelled by hand; bad ones are whatever the web holds beside them. The
classifier therefore minimises the non-negative unbiased risk: the loss of trusted
documents as good, weighted by the share of good documents in the corpus, plus the loss of
all documents as bad, less the part of it that good ones cause. That last difference can't
truly be negative, so where sampling makes it so, the step goes back.

Features describe how a text is written, not what it is about: the shares of short
character shapes (letter case, digits, signs, white space, three in a row) and of words
that repeat those just before them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import slices, utf8, words

# Rows of each kind that the classifier is fitted on at most.
SAMPLE_ROWS = 8_000
# Kinds of bytes: other signs, a-z, A-Z, digits, spaces, line ends, . and , beyond ASCII.
_SHAPE = np.zeros(256, np.int64)
for _kind, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t",
                                b"\n\r", b".,", bytes(range(128, 256))), 1):
    _SHAPE[list(_chars)] = _kind
_SHAPES = 8 ** 3
_LAGS = (1, 2, 4)
FEATURES = _SHAPES + len(_LAGS) + 1


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` numbers from 0 to 1 for each text; all 0 for an empty one."""
    data, at = utf8(texts)
    n, size = len(texts), np.diff(at)
    out = np.zeros((n, FEATURES), np.float32)
    if len(data):
        shape = _SHAPE[data]
        owner = np.repeat(np.arange(n), size)
        triple = shape[:-2] * 64 + shape[1:-1] * 8 + shape[2:]
        inside = owner[:-2] == owner[2:]
        count = np.bincount(owner[:-2][inside] * _SHAPES + triple[inside], minlength=n * _SHAPES)
        out[:, :_SHAPES] = np.sqrt(count.reshape(n, _SHAPES) / np.maximum(size - 2, 1)[:, None])
        found = words(texts)
        total = np.diff(found.first)
        word_owner = np.repeat(np.arange(n), total)
        for k, lag in enumerate(_LAGS, _SHAPES):
            same = (found.hash[lag:] == found.hash[:-lag]) & (word_owner[lag:] == word_owner[:-lag])
            out[:, k] = np.sqrt(np.bincount(word_owner[lag:][same], minlength=n) / np.maximum(total, 1))
        out[:, -1] = size > 0
    return out


@dataclass
class Classifier:
    """Weights of a logistic model over ``features``."""

    weights: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -30, 30)))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05,
        decay: float = 1e-4) -> Classifier:
    """Minimise the non-negative risk of a logistic model by gradient steps over all rows.

    ``prior`` is the share of good documents among ``unlabelled``.
    """
    x = [np.hstack([part, np.ones((len(part), 1), np.float32)]).astype(np.float32, copy=False) for part in (trusted, unlabelled)]
    weights = np.zeros(x[0].shape[1], np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        good, every = (np.clip(part @ weights, -30, 30) for part in x)
        # Slopes of the logistic loss when a row counts as good, and when it counts as bad.
        as_good = -(x[0].T @ (1 / (1 + np.exp(good)))) / len(good)
        good_as_bad = x[0].T @ (1 / (1 + np.exp(-good))) / len(good)
        all_as_bad = x[1].T @ (1 / (1 + np.exp(-every))) / len(every)
        bad_risk = np.logaddexp(0, every).mean() - prior * np.logaddexp(0, good).mean()
        bad = all_as_bad - prior * good_as_bad
        slope = prior * as_good + bad + decay * weights if bad_risk >= 0 else -bad
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Classifier(weights[:-1], float(weights[-1]))


def fit_quality(documents: DataFrame, labels: DataFrame, prior: float | None = None, rows: int = SAMPLE_ROWS) -> Classifier:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 bad).

    Up to ``rows`` good documents are the trusted ones, up to ``rows`` of all documents the
    unlabelled ones, both drawn by a hash of doc_id. Of bad labels only their number is used:
    the share of good labels estimates ``prior`` unless it is given. Null labels don't count.
    Without any good label or any document nothing can be learnt, and all documents pass.
    """
    drawn = F.xxhash64("doc_id"), F.col("doc_id")
    good = labels.filter("quality = 1").select("doc_id").orderBy(*drawn).limit(rows)
    every = documents.select("doc_id").orderBy(*drawn).limit(rows)
    picked = good.withColumn("trusted", F.lit(True)).union(every.withColumn("trusted", F.lit(False)))

    def describe(batches):
        for batch in slices(batches, "text"):
            rows_of = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("trusted"), pa.array([x.tobytes() for x in rows_of], pa.binary())], names=["trusted", "x"])

    # At most 2 * rows ids are sent out, and as many rows of features come back.
    sample = (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("trusted", "text")
              .mapInArrow(describe, "trusted boolean, x binary").collect())
    sides = [np.frombuffer(b"".join(r.x for r in sample if r.trusted == t), np.float32).reshape(-1, FEATURES) for t in (True, False)]
    del sample
    if prior is None:
        prior = labels.agg(F.avg(F.expr("if(quality = 1, 1.0D, if(quality = 0, 0.0D, null))"))).first()[0]
    if prior is None or not len(sides[0]) or not len(sides[1]):
        return Classifier(np.zeros(FEATURES, np.float32), 1.0)
    return fit(*sides, prior)


def quality_scores(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """(doc_id, score) for every row; null and empty texts get the model's base score."""

    def score(batches):
        for batch in slices(batches, "text"):
            values = classifier.score(features(batch.column("text"))).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def keep_good(documents: DataFrame, classifier: Classifier, least: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that score ``least`` or more, in the same columns."""

    def keep(batches):
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(classifier.score(features(batch.column("text"))) >= least))

    return documents.mapInArrow(keep, documents.schema)
