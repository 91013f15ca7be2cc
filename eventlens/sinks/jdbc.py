"""Upserts into database tables.

* ``jdbc_upsert`` is for bulk loads: the rows (one per key) are written in parallel to a
  staging table with Spark's JDBC writer, then one statement applies them to the target.
* ``buffered_upsert`` writes from each task through a DB-API connection, for sinks that must
  apply a key's changes in order. A few rows are flushed at a time.

Replaying either is harmless: the last change of a key wins again.
"""

from __future__ import annotations

import queue
import threading
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLUSH_ROWS = 10
FLUSH_SECONDS = 2.0
RETRIES = 2


def last_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """The last row per key in ``order`` (a partial ``max_by`` per task, then one per key)."""
    last = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order])).alias("_r")
    return df.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values])


def merge_sql(target: str, staging: str, keys: list[str], values: list[str], mysql: bool = False) -> str:
    """One statement that applies a staging table: update the keys that exist, insert the rest.

    MySQL has no ``MERGE``; there the target needs a unique index on the keys.
    """
    columns = ", ".join(keys + values)
    if mysql:
        sets = ", ".join(f"{v} = VALUES({v})" for v in values)
        return f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {staging} ON DUPLICATE KEY UPDATE {sets}"
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets, found = ", ".join(f"{v} = s.{v}" for v in values), ", ".join(f"s.{c}" for c in keys + values)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({found})")


def row_upsert_sql(target: str, keys: list[str], values: list[str], mark: str = "%s") -> str:
    """The statement that upserts one row in MySQL, with a place for each value."""
    columns, places = ", ".join(keys + values), ", ".join(mark for _ in keys + values)
    sets = ", ".join(f"{v} = VALUES({v})" for v in values)
    return f"INSERT INTO {target} ({columns}) VALUES ({places}) ON DUPLICATE KEY UPDATE {sets}"


def jdbc_upsert(df: DataFrame, url: str, target: str, keys: list[str], values: list[str],
                execute: Callable[[str], None], options: dict[str, str] | None = None, batch_rows: int = 1000) -> None:
    """Upsert ``df`` (one row per key) into ``target``.

    The rows go to a staging table of their own, which is dropped once ``execute``, which runs
    a statement on the database, has applied it.
    """
    staging = f"{target}_staging_{uuid.uuid4().hex[:8]}"
    (df.select(*keys, *values).write.format("jdbc").option("url", url).option("dbtable", staging)
     .option("batchsize", str(batch_rows)).options(**(options or {})).mode("errorifexists").save())
    execute(merge_sql(target, staging, keys, values, mysql=url.startswith("jdbc:mysql:")))
    execute(f"DROP TABLE {staging}")


def _arrivals(rows: Iterable, most: int, stopped: threading.Event) -> queue.Queue:
    """Read ``rows`` in a thread of their own into a queue: (row, None), at last (None, error or None)."""
    arrived: queue.Queue = queue.Queue(maxsize=most)

    def put(item: tuple) -> bool:
        while not stopped.is_set():
            try:
                arrived.put(item, timeout=0.2)
                return True
            except queue.Full:
                continue
        return False

    def read() -> None:
        try:
            for row in rows:
                if not put((tuple(row), None)):
                    return
            put((None, None))
        except Exception as error:
            put((None, error))

    threading.Thread(target=read, daemon=True).start()
    return arrived


def upsert_rows(rows: Iterable, connect: Callable, sql: str, flush_rows: int = FLUSH_ROWS, retries: int = RETRIES,
                flush_seconds: float = FLUSH_SECONDS) -> int:
    """Apply rows in order through a connection and count them.

    They are flushed when ``flush_rows`` have gathered or the first of them has waited for
    ``flush_seconds``, also while no others come. A failed flush is retried up to ``retries`` times
    on a new connection; then its error ends the task, which Spark repeats.
    """
    connection, held, written, due, stopped = connect(), [], 0, 0.0, threading.Event()

    def flush() -> None:
        nonlocal connection, held, written
        for attempt in range(retries + 1):
            try:
                connection.cursor().executemany(sql, held)
                connection.commit()
                break
            except Exception:
                connection.close()
                if attempt == retries:
                    raise
                connection = connect()
        written, held = written + len(held), []

    arrived = _arrivals(rows, flush_rows, stopped)
    try:
        while True:
            try:
                row, error = arrived.get(timeout=max(0.0, due - time.monotonic()) if held else None)
            except queue.Empty:
                flush()
                continue
            if error:
                raise error
            if row is None:
                break
            due = due if held else time.monotonic() + flush_seconds
            held.append(row)
            if len(held) == flush_rows or time.monotonic() >= due:
                flush()
        if held:
            flush()
    finally:
        stopped.set()
    connection.close()
    return written


def buffered_upsert(df: DataFrame, connect: Callable, target: str, keys: list[str], values: list[str], order: list[str]) -> None:
    """Apply all changes of ``df``, each key's in ``order`` and through one task."""
    sql = row_upsert_sql(target, keys, values)
    changes = df.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, *values)
    changes.foreachPartition(lambda rows: upsert_rows(rows, connect, sql) and None)
