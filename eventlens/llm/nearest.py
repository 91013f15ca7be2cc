"""Exact search for the vectors of highest inner product, with a KD-tree per shard.

Vectors stay where they are read. Each task cuts its own into shards and builds a tree of
median splits whose leaves know the tight box around their vectors. Queries come to the
shards in blocks. For a query, the box gives the highest inner product that a leaf could
hold; leaves are visited from the best bound down until the bound falls below the query's
k-th score, which is carried from shard to shard. A part of all vectors is searched first, and
the k-th scores found there go with the queries to all other tasks. These leave out what lies
below, so the rows that they return don't multiply with their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import scratch_path

LEAF = 256
SHARD = 100_000
# Queries sent to the shards at a time.
QUERY_BLOCK = 50_000
# One in so many vectors is searched first. Of the others, about this many times k are returned per query.
FIRST = 16


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector): every component x as floor(scale * x), x taken as a double.

    Vectors that are null, or hold a component that is null, infinite or not a number, go.
    """
    finite = "embedding is not null and forall(embedding, x -> x is not null and abs(double(x)) < double('infinity'))"
    return embeddings.filter(finite).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


class Tree:
    """Leaves of at most ``LEAF`` vectors, from median splits across the widest side."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.leaves, low, high, open_parts = [], [], [], [np.arange(len(ids))]
        while open_parts:
            part = open_parts.pop()
            own = vectors[part]
            least, most = own.min(axis=0), own.max(axis=0)
            if len(part) > LEAF:
                half = len(part) // 2
                split = np.argpartition(own[:, np.argmax(most - least)], half)
                open_parts += [part[split[half:]], part[split[:half]]]
            else:
                self.leaves.append((ids[part], own))
                low.append(least)
                high.append(most)
        self.low, self.high = np.array(low), np.array(high)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, best: np.ndarray, best_ids: np.ndarray, least: np.ndarray) -> None:
        """Improve the queries' highest scores and their ids, sorted by (-score, id), in place.

        Scores below ``least``, one for each query, need not be found.
        """
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order, k = np.argsort(-bounds, axis=1), best.shape[1]
        for turn in range(len(self.leaves)):
            leaf = order[:, turn]
            # An equal bound may hide an equal score with a smaller id.
            open_queries = np.flatnonzero(bounds[np.arange(len(leaf)), leaf] >= np.maximum(best[:, -1], least))
            if not len(open_queries):
                break
            open_queries = open_queries[np.argsort(leaf[open_queries], kind="stable")]
            for rows in np.split(open_queries, np.flatnonzero(np.diff(leaf[open_queries])) + 1):
                ids, vectors = self.leaves[leaf[rows[0]]]
                scores = np.where(ids == query_ids[rows, None], -np.inf, queries[rows] @ vectors.T)
                scores = np.hstack([best[rows], scores])
                ids = np.hstack([best_ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
                top = np.lexsort((ids, -scores), axis=-1)[:, :k]
                best[rows], best_ids[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(ids, top, 1)


def _search_block(vectors: DataFrame, length: int, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast((query_ids, queries, least))

    def search(batches):
        names, asked, needed = shared.value
        best, best_ids = np.full((len(names), k), -np.inf), np.full((len(names), k), np.iinfo(np.int64).max)
        held, size = [], 0

        def visit():
            ids = np.concatenate([b.column("vec_id").to_numpy(zero_copy_only=False) for b in held])
            Tree(ids, np.vstack([_matrix(b.column("vector"), length) for b in held]).astype(np.float64)).search(names, asked, best, best_ids, needed)

        for batch in batches:
            if len(batch):
                held.append(batch)
                size += len(batch)
            if size >= SHARD:
                visit()
                held, size = [], 0
        if held:
            visit()
        row, column = np.nonzero((best > -np.inf) & (best >= needed[:, None]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[row]), pa.array(best_ids[row, column]), pa.array(best[row, column].astype(np.int64))],
            names=["query_id", "vec_id", "score"])

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def _kth_scores(found: DataFrame, query_ids: np.ndarray, k: int) -> np.ndarray:
    """Each query's k-th highest score in (query_id, vec_id, score); minus infinity if it has fewer."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    kth = found.select("query_id", "score", place.alias("place")).filter(F.col("place") == k).toPandas()
    return kth.set_index("query_id")["score"].reindex(query_ids).fillna(-np.inf).to_numpy(np.float64)


def highest_inner_products(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other vectors for each query.

    ``vectors`` (vec_id, vector) are whole numbers, and queries those whose vec_id ``every``
    divides. Ties go to the smaller vec_id. Vectors are compared with those of their own
    length. A query with fewer than ``k`` candidates gets them all, one without any no row.
    Repeated rows are candidates of their own but one query. Sums are exact up to 2 ** 53.
    """
    spark, folder = vectors.sparkSession, scratch_path(vectors.sparkSession, "nearest")
    asked = vectors.filter(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
    result = "query_id long, vec_id long, score long"
    spark.createDataFrame([], result).write.parquet(f"{folder}/step=0")
    first, step = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(FIRST)) == 0, 0
    for length, count in asked.groupBy(F.size("vector")).count().collect():
        same, blocks = F.size("vector") == length, -(-count // QUERY_BLOCK)
        for block in range(blocks):
            part = asked.filter(same & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow().combine_chunks()
            if len(part) and length:
                queries = _matrix(part.column("vector").combine_chunks(), length).astype(np.float64)
                query_ids = part.column("vec_id").to_numpy()
                least = np.full(len(part), -np.inf)
                for some in (first, ~first):
                    step += 1
                    _search_block(vectors.filter(same & some), length, query_ids, queries, least, k).write.parquet(f"{folder}/step={step}")
                    if some is first:
                        least = _kth_scores(spark.read.schema(result).parquet(f"{folder}/step={step}"), query_ids, k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.schema(result).parquet(folder).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
