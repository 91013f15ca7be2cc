"""Streams into targets outside Spark, with one commit for each micro-batch.

Tasks hand their rows to the target in parts that nobody sees yet. Once all tasks of a batch have
ended, the target applies the parts together and notes the batch's number. A batch that is
replayed after a stop keeps its number, so a target that has noted it lets it go by.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, WriterCommitMessage

from eventlens.sinks.jdbc import merge_sql

CHUNK_ROWS = 1000


class BatchTarget(Protocol):
    """What receives the batches; it is sent to every task."""

    def stage(self, part: str, rows: Iterator[tuple]) -> None:
        """Store the rows of one task under the new name ``part``, out of sight."""

    def apply(self, batch: int, parts: list[str]) -> None:
        """Make all parts visible at once, unless ``batch`` has been applied before."""

    def discard(self, parts: list[str]) -> None:
        """Forget the parts of a batch that failed."""


@dataclass(frozen=True)
class TableTarget:
    """A database table that keeps the last row of each key, by ``order`` within a batch.

    ``connect`` makes a DB-API connection, and ``mark`` is its driver's placeholder. Beside ``table``
    the database needs ``<table>_staged``, with a text column ``part`` and the columns ``keys``,
    ``values`` and ``order``, and ``<table>_applied``, with a text column ``job`` and a number ``batch``.
    ``job`` tells streams into the same table apart. Parts of tasks that were lost stay in
    ``<table>_staged`` and are never applied.
    """

    connect: Callable
    table: str
    keys: tuple[str, ...]
    values: tuple[str, ...]
    order: tuple[str, ...]
    job: str
    mark: str = "%s"
    mysql: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(self.keys + self.values + self.order))

    def stage(self, part: str, rows: Iterator[tuple]) -> None:
        places = ", ".join([self.mark] * (len(self.columns) + 1))
        sql = f"INSERT INTO {self.table}_staged (part, {', '.join(self.columns)}) VALUES ({places})"
        with _closing(self.connect()) as connection:
            for chunk in batched(rows, CHUNK_ROWS):
                connection.cursor().executemany(sql, [(part, *row) for row in chunk])
            connection.commit()

    def latest_sql(self, parts: list[str]) -> str:
        """The last staged row of each key, as a subquery."""
        newest = ", ".join(f"{c} DESC" for c in self.order)
        ranked = (f"SELECT {', '.join(self.keys + self.values)}, ROW_NUMBER() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {newest}) AS place "
                  f"FROM {self.table}_staged WHERE {_among(parts)}")
        return f"(SELECT * FROM ({ranked}) ranked WHERE place = 1)" + (" latest" if self.mysql else "")

    def apply(self, batch: int, parts: list[str]) -> None:
        with _closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(f"SELECT batch FROM {self.table}_applied WHERE job = {self.mark} AND batch = {self.mark}", (self.job, batch))
            if cursor.fetchone() is None:
                if parts:
                    cursor.execute(merge_sql(self.table, self.latest_sql(parts), list(self.keys), list(self.values), self.mysql))
                cursor.execute(f"INSERT INTO {self.table}_applied (job, batch) VALUES ({self.mark}, {self.mark})", (self.job, batch))
            if parts:
                cursor.execute(f"DELETE FROM {self.table}_staged WHERE {_among(parts)}")
            connection.commit()

    def discard(self, parts: list[str]) -> None:
        if parts:
            with _closing(self.connect()) as connection:
                connection.cursor().execute(f"DELETE FROM {self.table}_staged WHERE {_among(parts)}")
                connection.commit()


@dataclass(frozen=True)
class HashTarget:
    """A key-value hash that keeps the last value of each field; rows are (field, value, order...).

    Clients are made by ``connect`` and have redis-py's ``hset``. A hash can't take several writes as
    one, so each task writes its fields' last values itself; ``<name>:applied`` then gets the number
    of the batch that is complete. All rows of a field must come to the same task, and a replay
    writes the same values again.
    """

    connect: Callable
    name: str

    def stage(self, part: str, rows: Iterator[tuple]) -> None:
        # One value per field of the hash, which itself is held in memory by its server.
        last: dict[str, tuple] = {}
        for field, value, *order in rows:
            if field not in last or last[field][0] <= order:
                last[field] = (order, value)
        client = self.connect()
        for chunk in batched(last.items(), CHUNK_ROWS):
            client.hset(self.name, mapping={field: value for field, (_, value) in chunk})

    def apply(self, batch: int, parts: list[str]) -> None:
        self.connect().hset(f"{self.name}:applied", mapping={"batch": batch})

    def discard(self, parts: list[str]) -> None:
        """Nothing to forget: the batch's next attempt writes the same fields."""


class _closing:
    """A connection that is closed in the end, whatever its driver's own ``with`` does."""

    def __init__(self, connection):
        self.connection = connection

    def __enter__(self):
        return self.connection

    def __exit__(self, *error) -> None:
        self.connection.close()


def _among(parts: Iterable[str]) -> str:
    return "part IN (" + ", ".join(f"'{part}'" for part in parts) + ")"


@dataclass
class _Part(WriterCommitMessage):
    name: str


class _Writer(DataSourceStreamWriter):
    def __init__(self, target: BatchTarget):
        self.target = target

    def write(self, iterator) -> WriterCommitMessage:
        part = _Part(uuid.uuid4().hex)
        self.target.stage(part.name, (tuple(row) for row in iterator))
        return part

    def commit(self, messages, batchId: int) -> None:
        self.target.apply(batchId, [m.name for m in messages if m is not None])

    def abort(self, messages, batchId: int) -> None:
        self.target.discard([m.name for m in messages if m is not None])


def write_batches(stream: DataFrame, target: BatchTarget, checkpoint: str, available_now: bool = True):
    """Start writing ``stream`` to ``target``; with ``available_now`` what is there now, and wait for it.

    A stream that goes on after a stop needs the same ``checkpoint``.
    """
    format_name = f"batches_{uuid.uuid4().hex}"

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def streamWriter(self, schema, overwrite: bool) -> DataSourceStreamWriter:
            return _Writer(target)

    stream.sparkSession.dataSource.register(Source)
    writer = stream.writeStream.format(format_name).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query
