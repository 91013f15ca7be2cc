"""Exact search for the items of highest inner product for very many users.

Scores of a few strong items give each user a mark that every further item must exceed. Users
of like taste and mark share a cell. The box around a cell bounds what any item can score there,
so an item only goes to the cells where it could exceed a mark. Nothing else is left out:
work grows with users and items, and hardly with their product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import checkpointed

# Items of greatest length, which all users are compared with first.
STRONG = 2048
# Users in a cell, cells at most, and users looked at to find where to cut cells.
CELL, CELLS, SAMPLE = 1000, 4096, 100_000
# Users and items of a cell that meet in one group.
USERS_MET, ITEMS_MET = 10_000, 50_000
_SLICE = 1000
_FOUND = "user long, item long, score double"


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def _best(tastes: np.ndarray, taken: pa.Array, items: np.ndarray, traits: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of each user's ``n`` best items, without those ``taken``; minus infinity where there are fewer."""
    scores = tastes @ traits.T
    order = np.argsort(items)
    owner = np.repeat(np.arange(len(taken)), taken.value_lengths().to_numpy(zero_copy_only=False))
    own = taken.flatten().to_numpy(zero_copy_only=False)
    place = order[np.minimum(np.searchsorted(items, own, sorter=order), len(items) - 1)]
    held = items[place] == own
    scores[owner[held], place[held]] = -np.inf
    top = np.argpartition(-scores, min(n, len(items)) - 1, axis=1)[:, :n]
    return top, np.take_along_axis(scores, top, 1)


def _rows(users: np.ndarray, items: np.ndarray, top: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    row, column = np.nonzero(scores > -np.inf)
    return pa.RecordBatch.from_arrays(
        [pa.array(users[row]), pa.array(items[top[row, column]]), pa.array(scores[row, column])], names=["user", "item", "score"])


def _marked(users: DataFrame, strong: pa.Table, length: int, n: int) -> DataFrame:
    """``users`` with their best strong items and, for tastes of length 1, the score to exceed."""
    names, traits = strong.column("item").to_numpy(), _matrix(strong.column("trait").combine_chunks(), length)

    def mark(batches):
        for batch in batches:
            for start in range(0, len(batch), _SLICE):
                part = batch.slice(start, _SLICE)
                tastes = _matrix(part.column("taste"), length)
                top, scores = _best(tastes, part.column("taken"), names, traits, n)
                size = np.linalg.norm(tastes, axis=1)
                least = scores.min(axis=1) if top.shape[1] == n else np.full(len(part), -np.inf)
                marks = np.maximum(least / np.where(size > 0, size, 1), -1e300)
                ends = np.arange(len(part) + 1, dtype=np.int32) * top.shape[1]
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel())) for values in (names[top], scores)]
                place = np.hstack([tastes / np.where(size > 0, size, 1)[:, None], marks[:, None]])
                places = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * (length + 1)), pa.array(place.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("user", "taste", "taken")), places, *lists], names=["user", "taste", "taken", "place", "items", "scores"])

    return users.mapInArrow(
        mark, "user long, taste array<double>, taken array<long>, place array<double>, items array<long>, scores array<double>")


def _cuts(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Median cuts across the widest side, as a binary tree: the children of i are 2i + 1 and 2i + 2."""
    sides, values, parts = [], [], [sample]
    for i in range(2 ** depth - 1):
        own = parts[i]
        side = int(np.argmax(own.max(axis=0) - own.min(axis=0))) if len(own) else 0
        value = float(np.median(own[:, side])) if len(own) else 0.0
        sides.append(side)
        values.append(value)
        parts += [own[own[:, side] < value], own[own[:, side] >= value]]
    return np.array(sides, np.int64), np.array(values)


def _in_cells(marked: DataFrame, count: int) -> DataFrame:
    depth = int(np.ceil(np.log2(min(CELLS, max(1, count / CELL)))))
    found = marked.select("place").sample(min(1.0, SAMPLE / count), seed=1).limit(2 * SAMPLE).toArrow().column("place").combine_chunks()
    sides, values = _cuts(np.array(found.to_pylist() or [[0.0]]), depth)

    def assign(batches):
        for batch in batches:
            node = np.zeros(len(batch), np.int64)
            if len(batch):
                places = _matrix(batch.column("place"), len(batch.column("place")[0]))
                for _ in range(depth):
                    node = 2 * node + 1 + (places[np.arange(len(node)), sides[node]] >= values[node])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("user", "taste", "taken", "place")), pa.array(node)],
                                             names=["user", "taste", "taken", "place", "cell"])

    return marked.select("user", "taste", "taken", "place").mapInArrow(
        assign, "user long, taste array<double>, taken array<long>, place array<double>, cell long")


def _sent(items: DataFrame, cells: np.ndarray, low: np.ndarray, high: np.ndarray, strong: np.ndarray) -> DataFrame:
    """(cell, item, trait): each item with the cells where it could exceed a mark."""
    length, least = low.shape[1] - 1, low[:, -1]

    def send(batches):
        for batch in batches:
            traits = _matrix(batch.column("trait"), length)
            size = np.linalg.norm(traits, axis=1)
            weaker = np.argsort(-size)
            weaker = weaker[~np.isin(batch.column("item").to_numpy()[weaker], strong)]
            for start in range(0, len(weaker), _SLICE):
                part = weaker[start:start + _SLICE]
                # No score with a taste of length 1 exceeds the item's own length.
                reached = np.flatnonzero(least < size[part[0]] * (1 + 1e-9))
                if not len(reached):
                    break
                own = traits[part]
                most = np.maximum(own, 0) @ high[reached, :-1].T + np.minimum(own, 0) @ low[reached, :-1].T
                row, column = np.nonzero(most + 1e-9 * np.abs(most) > least[reached])
                for a in range(0, len(row), 100_000):
                    chosen = batch.take(pa.array(part[row[a:a + 100_000]]))
                    yield pa.RecordBatch.from_arrays([pa.array(cells[reached[column[a:a + 100_000]]]), chosen.column("item"), chosen.column("trait")],
                                                     names=["cell", "item", "trait"])

    return items.mapInArrow(send, "cell long, item long, trait array<double>")


def best_matches(users: DataFrame, items: DataFrame, n: int, strong: int = STRONG) -> DataFrame:
    """(user, item, score): a few items for each user, among them the ``n`` of highest inner product.

    ``users`` are (user, taste, taken) and ``items`` (item, trait), with arrays of doubles of one
    length; no user gets an item in ``taken``. Of items with equal scores any may come last.
    """
    first = items.orderBy(F.desc(F.aggregate("trait", F.lit(0.0), lambda total, x: total + x * x)), "item").limit(strong).toArrow()
    if not len(first):
        return users.sparkSession.createDataFrame([], _FOUND)
    length = len(first.column("trait")[0])
    marked = checkpointed(_marked(users, first, length, n))
    found = marked.select("user", F.inline(F.arrays_zip("items", "scores"))).toDF("user", "item", "score").filter("score > double('-infinity')")
    placed = checkpointed(_in_cells(marked, max(1, marked.count())))
    ends = [pick(F.col("place")[i]) for pick in (F.min, F.max) for i in range(length + 1)]
    boxes = np.array([tuple(row) for row in placed.groupBy("cell").agg(F.count(F.lit(1)), *ends).collect()], np.float64).reshape(-1, 2 * length + 4)
    cells, low, high = boxes[:, 0].astype(np.int64), boxes[:, 2:length + 3], boxes[:, length + 3:]
    sent = checkpointed(_sent(items, cells, low, high, first.column("item").to_numpy()))
    # Large cells are cut into groups of some users and some items each.
    parts = sent.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / ITEMS_MET).alias("item_parts")).join(
        placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / USERS_MET).alias("user_parts")), "cell")
    parts = F.broadcast(checkpointed(parts))

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64(key), F.col(f"{own}_parts")).alias(f"{own}_part")
        return rows.join(parts, "cell").select(*rows.columns, part, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)).alias(f"{other}_part"))

    def meet(some: pa.Table, candidates: pa.Table) -> pa.Table:
        batches = []
        if len(some) and len(candidates):
            names, traits = candidates.column("item").to_numpy(), _matrix(candidates.column("trait").combine_chunks(), length)
            step = max(1, 10_000_000 // len(names))
            for start in range(0, len(some), step):
                part = some.slice(start, step).combine_chunks()
                top, scores = _best(_matrix(part.column("taste").combine_chunks(), length), part.column("taken").combine_chunks(), names, traits, n)
                batches.append(_rows(part.column("user").to_numpy(), names, top, scores))
        return pa.Table.from_batches(batches, pa.schema([("user", pa.int64()), ("item", pa.int64()), ("score", pa.float64())]))

    group = ["cell", "user_part", "item_part"]
    asking = dealt(placed.select("cell", "user", "taste", "taken"), "user", "user", "item").groupBy(*group)
    return found.union(asking.cogroup(dealt(sent, "item", "item", "user").groupBy(*group)).applyInArrow(meet, _FOUND))
