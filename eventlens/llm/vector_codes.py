"""Compressing vectors to a few bytes: each part is replaced by the number of its nearest codebook entry.

Codebooks are learnt by k-means over all vectors, in whole numbers, so that results are exact.
What makes the rounds cheap are metric trees, grown once per block of vectors and part position
from the middle out: anchors take the points nearest to them, each anchor's ball is split further
in the same way, and neighbouring balls are merged up to a root. A ball knows the sum and number of
its points. On the way down it inherits the entries that may own any of its points and strikes
those that can't; once one is left, the whole ball is counted for it without looking at a point.
"""

from __future__ import annotations

import hashlib
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.session import scratch_path

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
# Vectors that share a tree, and points that are not split any further.
BLOCK, LEAF = 4096, 32


def whole_parts(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) with every component x as floor(scale * x), x taken as a double.

    Vectors that are null or empty, or hold a component that is null, infinite or not a number, go.
    """
    finite = "size(embedding) > 0 and forall(embedding, x -> x is not null and abs(double(x)) < double('infinity'))"
    return embeddings.filter(finite).select(
        F.col("vec_id").cast("long"), "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def _anchored(points: np.ndarray) -> np.ndarray:
    """The anchor, from 0, that takes each point: about as many as the root of their number.

    Each new anchor is the point farthest from its present one, and takes all that are nearer to it.
    """
    owner = np.zeros(len(points), np.int64)
    far = ((points - points[0]) ** 2).sum(axis=1)
    for anchor in range(1, int(np.ceil(np.sqrt(len(points))))):
        pivot = far.argmax()
        if not far[pivot]:
            break
        own = ((points - points[pivot]) ** 2).sum(axis=1)
        owner[own < far] = anchor
        far = np.minimum(far, own)
    return owner


@dataclass
class Tree:
    """Balls around whole-number points, children after their parents, the root first.

    ``points`` are in the order of the leaves and ``rows`` says which they were; ball i holds those
    from ``start[i]`` to ``end[i]``, and its children are ``child[i]``, -1 for a leaf.
    """

    points: np.ndarray
    rows: np.ndarray
    start: np.ndarray
    end: np.ndarray
    child: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray

    def owners(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest of ``entries`` for each row, ties to the first, and their sums: a row of
        component sums and the count for each entry."""
        table = entries.astype(np.float64)
        norm = (table ** 2).sum(axis=1)
        between = np.sqrt(np.maximum(norm[:, None] + norm - 2 * table @ table.T, 0))
        owner, sums = np.zeros(len(self.points), np.int64), np.zeros((len(table), table.shape[1] + 1), np.int64)
        balls, open_entries = np.zeros(1, np.int64), np.ones((1, len(table)), bool)
        while len(balls):
            centre = self.centre[balls]
            away = np.where(open_entries, norm - 2 * centre @ table.T, np.inf)  # squared, but for the centre's own norm
            best = away.argmin(axis=1)
            # An entry is struck if even the ball's point on its side is nearer to the best one.
            slack = 1e-9 * (1 + norm.max() + (centre ** 2).sum(axis=1))[:, None]
            open_entries &= away - away[np.arange(len(balls)), best][:, None] <= 2 * self.radius[balls][:, None] * between[best] * (1 + 1e-9) + slack
            owned, leaf = open_entries.sum(axis=1) == 1, self.child[balls, 0] < 0
            np.add.at(sums, best[owned], self.total[balls[owned]])
            for ball, entry in zip(balls[owned], best[owned]):
                owner[self.start[ball]:self.end[ball]] = entry
            for k in np.flatnonzero(leaf & ~owned):
                own, left = slice(self.start[balls[k]], self.end[balls[k]]), np.flatnonzero(open_entries[k])
                near = left[(norm[left] - 2 * self.points[own].astype(np.float64) @ table[left].T).argmin(axis=1)]
                owner[own] = near
                np.add.at(sums[:, :-1], near, self.points[own])
                np.add.at(sums[:, -1], near, 1)
            down = ~leaf & ~owned
            balls, open_entries = self.child[balls[down]].reshape(-1), np.repeat(open_entries[down], 2, axis=0)
        out = np.empty_like(owner)
        out[self.rows] = owner
        return out, sums


def grow(points: np.ndarray, leaf: int = LEAF) -> Tree:
    """The metric tree of ``points`` (whole numbers, at least one row)."""
    places = points.astype(np.float64)
    balls: list[tuple] = []  # (children, rows of a leaf, centre, radius, sums and count)

    def ball(children, rows, total, radius=None):
        centre = total[:-1] / total[-1]
        if radius is None:
            radius = np.sqrt(((places[rows] - centre) ** 2).sum(axis=1).max())
        balls.append((children, rows, centre, radius, total))
        return len(balls) - 1

    def merged(parts: list[int]) -> int:
        """Join the two balls that fit in the smallest common one, until one is left."""
        centre, radius = np.array([balls[p][2] for p in parts]), np.array([balls[p][3] for p in parts])
        common = np.sqrt(((centre[:, None] - centre) ** 2).sum(axis=2)) + radius[:, None] + radius
        np.fill_diagonal(common, np.inf)
        for _ in range(len(parts) - 1):
            a, b = np.unravel_index(common.argmin(), common.shape)
            total = balls[parts[a]][4] + balls[parts[b]][4]
            middle = total[:-1] / total[-1]
            reach = max(np.sqrt(((middle - centre[k]) ** 2).sum()) + radius[k] for k in (a, b))
            parts[a] = ball((parts[a], parts[b]), None, total, reach)
            centre[a], radius[a] = middle, reach
            common[b], common[:, b] = np.inf, np.inf
            row = np.sqrt(((centre - middle) ** 2).sum(axis=1)) + radius + reach
            row[np.isinf(common[a])] = np.inf
            common[a], common[:, a] = row, row
        return len(balls) - 1

    def split(rows: np.ndarray) -> int:
        owner = _anchored(places[rows]) if len(rows) > leaf else np.zeros(len(rows), np.int64)
        if not owner.any():
            return ball(None, rows, np.append(points[rows].sum(axis=0), len(rows)))
        order = np.argsort(owner, kind="stable")
        parts = [split(part) for part in np.split(rows[order], np.flatnonzero(np.diff(owner[order])) + 1)]
        return merged(parts)

    split(np.arange(len(points)))
    child, start, end = np.full((len(balls), 2), -1), np.zeros(len(balls), np.int64), np.zeros(len(balls), np.int64)
    order, held, waiting = [], 0, [len(balls) - 1]
    while waiting:  # from the root down, each ball's points next to each other
        k = waiting.pop()
        children, rows = balls[k][:2]
        size = int(balls[k][4][-1])
        start[k], end[k] = held, held + size
        if children is None:
            order.append(rows)
            held += size
        else:
            child[k] = children
            waiting += children[::-1]
    # The root was made last; balls are numbered from it.
    turn = len(balls) - 1
    rows = np.concatenate(order)
    return Tree(points[rows], rows, start[::-1], end[::-1], np.where(child < 0, -1, turn - child)[::-1],
                np.array([b[2] for b in balls])[::-1], np.array([b[3] for b in balls])[::-1], np.array([b[4] for b in balls])[::-1])


def forest(vectors: DataFrame, length: int, parts: int = PARTS) -> DataFrame:
    """(vec_ids, labels, trees): blocks of ``vectors`` (vec_id, label, vector), all of ``length``, with a tree for each part.

    A length that ``parts`` doesn't divide is filled up with zeros.
    """
    width, label = -(-length // parts), vectors.schema["label"].dataType

    def plant(batches):
        held: list[pa.RecordBatch] = []

        def block():
            table = pa.Table.from_batches(held).combine_chunks()
            matrix = np.zeros((len(table), width * parts), np.int64)
            matrix[:, :length] = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, length)
            trees = [pickle.dumps(grow(matrix[:, p * width:(p + 1) * width])) for p in range(parts)]
            own = [pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), pa.concat_arrays(table.column(name).chunks)) for name in ("vec_id", "label")]
            return pa.RecordBatch.from_arrays([*own, pa.array([trees], pa.list_(pa.binary()))], names=["vec_ids", "labels", "trees"])

        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                piece = batch.slice(at, BLOCK)
                if held and sum(map(len, held)) + len(piece) > BLOCK:
                    yield block()
                    held = []
                held.append(piece)
        if held:
            yield block()

    shape = T.StructType([T.StructField("vec_ids", T.ArrayType(T.LongType())), T.StructField("labels", T.ArrayType(label)),
                          T.StructField("trees", T.ArrayType(T.BinaryType()))])
    return vectors.select("vec_id", "label", "vector").mapInArrow(plant, shape)


def refined(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """``codebooks`` (part, entry, component) after one round: each entry in the middle of its parts, rounded down.

    Every task adds up its own sums first. They come back as a row for each component at most, so
    their number depends on the codebooks' size only. An entry without parts stays.
    """
    shared = trees.sparkSession.sparkContext.broadcast(codebooks)

    def gather(batches):
        books = shared.value
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for block in batch.column("trees"):
                for part, tree in enumerate(block):
                    sums[part] += pickle.loads(tree.as_py()).owners(books[part])[1]
        slot = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(sums.reshape(-1)[slot])], names=["slot", "n"])

    found = trees.select("trees").mapInArrow(gather, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    sums.reshape(-1)[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks)


def encoded(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): the nearest entries' numbers, two hex digits each, and the squared distances' sum."""
    shared, label = trees.sparkSession.sparkContext.broadcast(codebooks), trees.schema["labels"].dataType.elementType
    digits = np.array([f"{k:02x}" for k in range(256)], object)

    def encode(batches):
        books = shared.value
        for batch in batches:
            for k in range(len(batch)):
                own, code, error = batch.slice(k, 1), "", 0
                for part, stored in enumerate(own.column("trees")[0]):
                    tree = pickle.loads(stored.as_py())
                    owner, _ = tree.owners(books[part])
                    points = np.empty_like(tree.points)
                    points[tree.rows] = tree.points
                    code, error = code + digits[owner], error + ((points - books[part][owner]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([own.column("vec_ids").flatten(), own.column("labels").flatten(), pa.array(code, pa.string()), pa.array(error)],
                                                 names=["vec_id", "label", "code", "error"])

    return trees.mapInArrow(encode, T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("label", label),
                                                  T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` (vec_id, label, vector; whole numbers) as (vec_id, label, code, error), and the codebooks.

    The codebooks start as the parts of the ``entries`` (256 at most) vectors of least vec_id, or of
    all if there are fewer. Only vectors as long as the first of them can share them: others get no
    code and no error. Repeated rows count as often as they occur. Sums are exact while squared
    distances stay below 2 ** 53. Without vectors there are no codes and no entries.
    """
    folder = scratch_path(vectors.sparkSession, "vector-codes")
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").first()
    length = len(first.vector) if first else parts
    fitting = vectors.filter(F.size("vector") == length)
    forest(fitting, length, parts).write.parquet(f"{folder}/trees")
    trees = vectors.sparkSession.read.parquet(f"{folder}/trees")
    start = [r.vector for r in fitting.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()]
    width = -(-length // parts)
    matrix = np.zeros((len(start), width * parts), np.int64)
    if start:
        matrix[:, :length] = start
    codebooks = matrix.reshape(len(start), parts, width).transpose(1, 0, 2)
    for _ in range(rounds if start else 0):
        codebooks = refined(trees, codebooks)
    none = vectors.filter(F.size("vector") != length).select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    encoded(trees, codebooks).union(none).write.parquet(f"{folder}/codes")
    return vectors.sparkSession.read.parquet(f"{folder}/codes"), codebooks


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over all vectors of the same label; null is a label of its own."""
    sums = codes.groupBy(F.col("label").alias("_of")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("_of"))).drop("_of")
