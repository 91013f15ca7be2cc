"""Caller-supplied functions per key over streams, with each key's value in Spark's own state store.

A micro-batch reads and writes the values of its own keys only. The checkpoint holds them, so a
stopped stream goes on where it was, without loss or duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class _Stepwise(StatefulProcessor):
    """Hands a key's rows to ``step`` one after the other, in ``order``, with the key's state."""

    def __init__(self, order: list[str], step: Callable, state: T.StructType, out: T.StructType):
        self.order, self.step, self.state, self.out = order, step, state, out

    def init(self, handle) -> None:
        self.value = handle.getValueState("value", self.state)

    def handleInputRows(self, key, rows, timerValues):
        names, found = self.state.fieldNames(), self.value.get()
        held = dict(zip(names, found)) if found is not None else None
        for row in sorted((row.asDict() for row in rows), key=lambda row: [row[c] for c in self.order]):
            held, result = self.step(held, row)
            if result is not None:
                yield Row(**{name: result.get(name) for name in self.out.fieldNames()})
        self.value.update(tuple(held.get(name) for name in names))

    def close(self) -> None:
        pass


def use_keyed_store(spark: SparkSession) -> None:
    """Keep streams' state in the store that can hold values per key; other choices stay."""
    if "RocksDB" not in spark.conf.get(_STORE, ""):
        spark.conf.set(_STORE, _ROCKS)


def keyed_steps(stream: DataFrame, keys: list[str], order: list[str], step: Callable[[dict | None, dict], tuple[dict, dict | None]],
                state: T.StructType, out: T.StructType) -> DataFrame:
    """``step(state, row) -> (state, result)`` for every row of ``stream``; results that aren't None are emitted.

    A key's first row comes with the state None. Rows come in ``order`` within a micro-batch, and
    batches in theirs; a key's rows of one batch are held in memory to sort them, so a source should
    limit its batches.
    """
    use_keyed_store(stream.sparkSession)
    return stream.groupBy(*keys).transformWithState(
        statefulProcessor=_Stepwise(order, step, state, out), outputStructType=out, outputMode="Append", timeMode="None")


def keyed_reduce_stream(stream: DataFrame, keys: list[str], order: list[str], fn: Callable[[dict, dict], dict], schema: T.StructType) -> DataFrame:
    """The keyed reduce of ``operators.custom`` over a stream: ``fn(accumulator, row)`` after every row of a key."""

    def step(held, row):
        found = row if held is None else fn(held, row)
        found = {name: found.get(name) for name in schema.fieldNames()}
        return found, found

    return keyed_steps(stream, keys, order, step, schema, schema)
