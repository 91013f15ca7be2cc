"""Joins against small, derived lookup tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A derived lookup table beyond either bound is joined by shuffle instead of broadcast.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20


def _nullable(schema: T.StructType) -> T.StructType:
    """``schema`` with null allowed at every level, as fetched rows of nested columns may hold it."""
    text = schema.json().replace('"nullable":false', '"nullable":true').replace('"containsNull":false', '"containsNull":true')
    return T.StructType.fromJson(json.loads(text))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` as a table to broadcast if it keeps within the bounds, else as it is.

    No more than ``max_rows`` rows are fetched to find out, and what was fetched is what is
    broadcast, so a small table is computed once and nothing stays cached. Spark plans a
    shuffle join for a larger one, which adaptive execution can split where keys are skewed.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > max_bytes:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head.to_pylist() if not head.num_rows else head, _nullable(df.schema)))
