"""Caller-supplied functions per key and per window.

These are the escape hatch for logic that built-in expressions cannot state; the built-in
operators never use them. Rows reach the functions as dictionaries, in order, one after the
other: a key or window is never held in memory as a whole, however many rows it has.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventlens.operators.clickstream import pane_start, pane_window_ends

# Rows in a batch handed back to Spark; accumulators that a task keeps before passing them on.
BATCH_ROWS = 10_000
TASK_ACCUMULATORS = 100_000
# A key's windows go to one task for so many window sizes at a time.
STRETCH_WINDOWS = 16


def _map_rows(df: DataFrame, fn: Callable[[Iterator[dict]], Iterable[dict]], schema: T.StructType) -> DataFrame:
    """Apply ``fn`` to the stream of each partition's rows. Null and NaN stay apart."""
    arrow = to_arrow_schema(schema)

    def run(batches):
        rows = iter(fn(row for batch in batches for row in batch.to_pylist()))
        while chunk := list(islice(rows, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, schema=arrow)

    return df.mapInArrow(run, schema)


def _together(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Each key's rows in one partition, one after the other in ``order``."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def keyed_reduce(df: DataFrame, keys: list[str], order: list[str], fn: Callable[[dict, dict], dict],
                 schema: T.StructType) -> DataFrame:
    """Apply ``fn(accumulator, row) -> accumulator`` per key in ``order``, emitting the
    accumulator after every row (the first row is the first accumulator).

    ``fn`` need not be associative, so a single key's rows are necessarily processed in
    sequence; keys are spread over all tasks.
    """
    names = schema.fieldNames()

    def reduce_rows(rows):
        for _, own in groupby(rows, itemgetter(*keys)):
            found = None
            for row in own:
                found = row if found is None else fn(found, row)
                yield {name: found.get(name) for name in names}

    return _map_rows(_together(df, keys, order), reduce_rows, schema)


def _in_windows(df: DataFrame, ts: str, size: int, slide: int) -> DataFrame:
    ends = pane_window_ends(pane_start(F.col(ts).cast("bigint"), slide), size, slide)
    return df.withColumn("window_end", F.explode(ends))


def folded(df: DataFrame, group: list[str], create: Callable[[], object], add: Callable[[object, dict], object]) -> DataFrame:
    """``(*group, _acc)``: each task's rows folded into one accumulator per group, or a few.

    A task passes its accumulators on whenever ``TASK_ACCUMULATORS`` have gathered.
    """

    def fold(rows):
        held: dict = {}
        for row in rows:
            key = tuple(row[c] for c in group)
            held[key] = add(held[key] if key in held else create(), row)
            if len(held) >= TASK_ACCUMULATORS:
                yield from packed(held)
                held = {}
        yield from packed(held)

    def packed(held):
        for key, found in held.items():
            yield {**dict(zip(group, key)), "_acc": pickle.dumps(found)}

    return _map_rows(df, fold, T.StructType([*(df.schema[c] for c in group), T.StructField("_acc", T.BinaryType())]))


def merged(partial: DataFrame, group: list[str], merge: Callable[[object, object], object]) -> DataFrame:
    """One row per group of ``(*group, _acc)``: its accumulators merged."""

    def combine(rows):
        for key, parts in groupby(rows, lambda row: tuple(row[c] for c in group)):
            found = pickle.loads(next(parts)["_acc"])
            for part in parts:
                found = merge(found, pickle.loads(part["_acc"]))
            yield {**dict(zip(group, key)), "_acc": pickle.dumps(found)}

    return _map_rows(_together(partial.select(*group, "_acc"), group, []), combine,
                     T.StructType([*(partial.schema[c] for c in group), T.StructField("_acc", T.BinaryType())]))


def window_aggregate(df: DataFrame, keys: list[str], ts: str, size: int, slide: int,
                     create: Callable[[], object], add: Callable[[object, dict], object],
                     merge: Callable[[object, object], object], result: Callable[[object], object],
                     result_type: T.DataType) -> DataFrame:
    """A caller-defined mergeable aggregate per key and sliding event-time window.

    ``ts`` is in epoch units (``size`` and ``slide`` in the same units). Rows are folded with
    ``create``/``add`` per key and pane of ``slide`` units; a window merges the accumulators of
    its panes. Returns ``(*keys, window_end, value)``.
    """
    panes = df.withColumn("pane", pane_start(F.col(ts).cast("bigint"), slide))
    return windows_of_panes(folded(panes, [*keys, "pane"], create, add), keys, size, slide, merge, result, result_type)


def windows_of_panes(panes: DataFrame, keys: list[str], size: int, slide: int, merge: Callable[[object, object], object],
                     result: Callable[[object], object], result_type: T.DataType, missed: str | None = None,
                     wanted: Callable[[str], Column] | None = None) -> DataFrame:
    """``(*keys, window_end, value)`` from accumulators ``(*keys, pane, _acc)``.

    The column ``missed`` counts the first windows of a pane that its rows came too late for.
    ``wanted`` picks windows by their end. Successive windows of a key over the same panes have
    one value, which is computed once.
    """
    ends = pane_window_ends(F.col("pane"), size, slide, F.col(missed) if missed else None)
    stretch = size * STRETCH_WINDOWS
    spans = panes.select(*keys, "_acc", ends.alias("_ends")).filter("size(_ends) > 0").select(
        *keys, "_acc", F.element_at("_ends", 1).alias("_from"), F.element_at("_ends", -1).alias("_to"))
    start = lambda end: F.col(end) - F.pmod(F.col(end), F.lit(stretch).cast("bigint"))
    spans = spans.withColumn("_stretch", F.explode(F.sequence(start("_from"), start("_to"), F.lit(stretch).cast("bigint"))))
    spans = spans.withColumn("_from", F.greatest("_from", "_stretch")).withColumn("_to", F.least("_to", F.col("_stretch") + (stretch - slide)))
    group = [*keys, "_stretch"]

    def value(held):
        found = pickle.loads(held[0][2])
        for _, _, part in held[1:]:
            found = merge(found, pickle.loads(part))
        return result(found)

    def sweep(rows):
        for key, own in groupby(rows, lambda row: tuple(row[c] for c in group)):
            held, end = [], None  # panes of the window that ends at ``end``
            for row in chain(own, [None]):
                while held and (row is None or end < row["_from"]):
                    last = min(to for _, to, _ in held)
                    if row is not None:
                        last = min(last, row["_from"] - slide)
                    yield {**dict(zip(keys, key)), "_first": end, "_last": last, "value": value(held)}
                    end = last + slide
                    held = [part for part in held if part[1] >= end]
                if row is not None:
                    end, span = row["_from"], (row["_from"], row["_to"])
                    if held and held[-1][:2] == span:
                        held[-1] = (*span, pickle.dumps(merge(pickle.loads(held[-1][2]), pickle.loads(row["_acc"]))))
                    else:
                        held.append((*span, row["_acc"]))

    runs = _map_rows(_together(spans, group, ["_from", "_to"]), sweep, T.StructType(
        [*(panes.schema[c] for c in keys), T.StructField("_first", T.LongType()), T.StructField("_last", T.LongType()), T.StructField("value", result_type)]))
    windows = runs.select(*keys, F.explode(F.sequence("_first", "_last", F.lit(slide).cast("bigint"))).alias("window_end"), "value")
    return windows.filter(wanted("window_end")) if wanted else windows


def window_process(df: DataFrame, keys: list[str], ts: str, size: int, slide: int,
                   fn: Callable[[tuple, int, int, Iterator[dict]], Iterable[dict]], schema: T.StructType) -> DataFrame:
    """Hand the rows of each key and window to ``fn(key, start, end, rows)``, in event-time
    order; it returns or yields any number of rows of ``schema``.

    Windows are epoch-aligned in ``ts``'s units.
    """
    group = [*keys, "window_end"]

    def process(rows):
        for key, own in groupby(rows, lambda row: tuple(row[c] for c in group)):
            yield from fn(key[:-1], key[-1] - size, key[-1], own)

    return _map_rows(_together(_in_windows(df, ts, size, slide), group, [ts]), process, schema)
