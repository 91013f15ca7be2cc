"""Drawing the documents that best resemble a target corpus.

Documents and the target are counted as bags of hashed features. A feature's gain is the log
of how much more frequent it is in the target; a document's weight is the sum of its gains.
With Gumbel noise added, the highest scores are a sample drawn by weight without replacement.

Where the drawn part ends is found without sorting all documents: each task names the median
of its open scores, their median weighted by how many scores each stands for splits the rest,
and the side without the cutoff goes. That is at least a quarter of the open scores each time.
Only the winners are sorted.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.words import FOLD, slices
from eventlens.session import scratch_path

# Features are hashed to this many buckets.
BUCKETS = 10_000
# Words in the longest feature.
LONGEST = 1
SEED = 2024
LEAST_WORDS = 20
PERCENT = 10
# So few open keys are sorted at once instead of being split further.
FEW = 10_000
_FOLD = FOLD.tobytes()


def feature_buckets(text: str | None, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of each run of up to ``longest`` words, joined by single spaces."""
    words = (text or "").encode().translate(_FOLD).split()
    found = [crc32(word) for word in words]
    for length in range(2, longest + 1):
        found += [crc32(b" ".join(words[i:i + length])) for i in range(len(words) - length + 1)]
    return np.array(found, np.int64) % buckets


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` (text) fall in each bucket; tasks add up their own first."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                total += np.bincount(feature_buckets(text, longest, buckets), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray, scale: int = 1000) -> np.ndarray:
    """``scale`` times the log of each bucket's share in the target over that in the source, rounded down."""
    every_s, every_t, size = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(scale * math.log((t + 1.0) * (every_s + size) / ((s + 1.0) * (every_t + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for every row, by one look-up per feature."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def scan(batches):
        table = shared.value
        for batch in slices(batches, "text"):
            features, weight = [], []
            for text in batch.column("text").to_pylist():
                found = feature_buckets(text, longest, len(table))
                features.append(len(found))
                weight.append(int(table[found].sum()))
            # A text of n words has n features of one word, n - 1 of two, and so on.
            count = np.array(features, np.int64)
            words = count if longest == 1 else np.array([len((t or "").encode().translate(_FOLD).split()) for t in batch.column("text").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words), pa.array(count), pa.array(weight, pa.int64())],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, n_words long, n_features long, weight long")


def with_noise(weighed: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``score``: the weight plus noise that depends on the doc_id and ``seed`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))).cast("long"))


def _weighted_median(medians: list[tuple[tuple[int, int], int]]) -> tuple[int, int]:
    half, passed = sum(size for _, size in medians) / 2, 0
    for key, size in sorted(medians):
        passed += size
        if passed >= half:
            return key
    raise ValueError("no keys")


def _parted(keys: DataFrame, low: tuple[int, int] | None, split: tuple[int, int] | None, high: tuple[int, int] | None) -> DataFrame:
    """(side, size, place, doc_id): each task's keys between ``low`` and ``high`` before (-1), at (0) and after (1)
    the ``split``, with the median of each side. Without a split all keys count as before it."""

    def compared(place, doc_id, bound):
        return np.where(place == bound[0], np.sign(doc_id - bound[1]), np.sign(place - bound[0]))

    def scan(batches):
        held = {-1: [], 0: [], 1: []}
        for batch in batches:
            place, doc_id = (batch.column(name).to_numpy() for name in ("place", "doc_id"))
            inside = np.ones(len(place), bool)
            if low is not None:
                inside &= compared(place, doc_id, low) > 0
            if high is not None:
                inside &= compared(place, doc_id, high) < 0
            place, doc_id = place[inside], doc_id[inside]
            side = np.full(len(place), -1) if split is None else compared(place, doc_id, split)
            for s, parts in held.items():
                parts.append(np.stack([place[side == s], doc_id[side == s]]))
        for s, parts in held.items():
            place, doc_id = np.hstack(parts) if parts else np.empty((2, 0), np.int64)
            if len(place):
                middle = np.lexsort((doc_id, place))[(len(place) - 1) // 2]
                yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in (s, len(place), place[middle], doc_id[middle])],
                                                 names=["side", "size", "place", "doc_id"])

    return keys.mapInArrow(scan, "side long, size long, place long, doc_id long")


def cutoff(keys: DataFrame, count: int, few: int = FEW) -> tuple[int, int]:
    """The ``count``-th of ``keys`` (place long, doc_id long) in their order; there must be as many.

    Each pass over the keys tells how many lie on either side of the split, and the median of each
    side in every task. Two medians a task reach the driver, and at last ``few`` keys at most. A
    task holds the open keys of its own part of the table, 16 bytes each.
    """
    low = split = high = None
    while True:
        rows = _parted(keys, low, split, high).collect()
        sides = {s: [((r.place, r.doc_id), r["size"]) for r in rows if r.side == s] for s in (-1, 0, 1)}
        before, same = (sum(size for _, size in sides[s]) for s in (-1, 0))
        if count <= before:
            high, left = split, sides[-1]
        elif count <= before + same:
            return split
        else:
            low, left, count = split, sides[1], count - before - same
        if sum(size for _, size in left) <= few:
            break
        split = _weighted_median(left)
    position, inside = F.struct("place", "doc_id"), F.lit(True)
    for bound, beyond in ((low, True), (high, False)):
        if bound is not None:
            edge = F.struct(F.lit(bound[0]).cast("long").alias("place"), F.lit(bound[1]).cast("long").alias("doc_id"))
            inside &= position > edge if beyond else position < edge
    return tuple(sorted(map(tuple, keys.select("place", "doc_id").filter(inside).collect()))[count - 1])


def ranked(rows: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """``rows`` sorted by ``order`` with ``rank`` from 1 on, without one task seeing them all.

    They are written sorted to ``folder``; a row's rank is its place in its file and the rows of all
    files before it.
    """
    rows.orderBy(*order).write.parquet(folder)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(folder).select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # One row per file; Spark numbers the files of a sorted table in its order.
    before = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("_file").agg(F.count(F.lit(1)).alias("_held")).select("_file", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_before"))
    return stored.join(files, "_file").withColumn("rank", F.col("_before") + F.col("_row") + 1).drop("_file", "_row", "_before")


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED,
             longest: int = LONGEST, few: int = FEW) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``documents`` (doc_id, text).

    Of the rows with ``least_words`` words or more, ``percent`` in a hundred are drawn (rounded
    down): those of the highest score, ties going to the smaller doc_id. ``rank`` numbers them from
    1 and is null for all others. Null and empty texts have weight 0. Rows without a doc_id are
    never drawn. Repeated rows are rows of their own and may be drawn in part.
    """
    spark, folder = documents.sparkSession, scratch_path(documents.sparkSession, "importance")
    gains = bucket_gains(bucket_counts(documents, longest), bucket_counts(target, longest))
    with_noise(weigh(documents, gains, longest), seed).write.parquet(f"{folder}/scores")
    columns, no_rank = ["doc_id", "n_features", "weight", "score"], F.lit(None).cast("long").alias("rank")
    scores = spark.read.parquet(f"{folder}/scores").withColumn("place", -F.col("score"))
    able = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    count = scores.filter(able).count() * percent // 100
    if not count:
        return scores.select(*columns, no_rank)
    place, doc_id = cutoff(scores.filter(able).select("place", "doc_id"), count, few)
    wins = able & ((F.col("place") < place) | ((F.col("place") == place) & (F.col("doc_id") <= doc_id)))
    winners = ranked(scores.filter(wins).select(*columns), [F.desc("score"), F.asc("doc_id")], f"{folder}/drawn")
    # Copies of the last row may be more than are wanted.
    return winners.select(*columns, F.when(F.col("rank") <= count, F.col("rank")).alias("rank")).union(
        scores.filter(~F.coalesce(wins, F.lit(False))).select(*columns, no_rank))
