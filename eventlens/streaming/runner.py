"""Running micro-batch jobs over replayable sources, exactly once.

A stream reads a folder of files (or a topic) with Structured Streaming; each micro-batch
is handed to ``foreachBatch`` with its batch id. The checkpoint records what each batch
covered, so after a stop the query resumes at the first unfinished batch and a batch that
was interrupted is replayed with the same id and the same rows.

Everything a batch writes goes to ``<root>/<name>/batch_id=<id>``, so replaying a batch
replaces its earlier attempt instead of adding to it. State that must carry over is written
as a snapshot per batch, and batch ``n`` reads that of batch ``n - 1``. A snapshot that
can't be read fails the batch; it never counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Arrivals:
    """A source folder whose micro-batches take ``files_per_batch`` files each.

    Rows may be dealt over the files of a batch in any way; only batches must follow each other
    in order of arrival.
    """

    folder: str
    files_per_batch: int = 1


def file_stream(spark: SparkSession, folder: str | Arrivals, schema: T.StructType, files_per_batch: int | None = 1,
                fmt: str = "parquet") -> DataFrame:
    """A streaming DataFrame over the files of ``folder``, oldest first."""
    if isinstance(folder, Arrivals):
        folder, files_per_batch = folder.folder, folder.files_per_batch
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(folder)


def topic_messages(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The messages of a Kafka topic as a stream, read through the caller's connection options
    (``kafka.bootstrap.servers``, ``subscribe``, ``startingOffsets``). Unlike a socket, a topic can
    be read again after a failure."""
    return spark.readStream.format("kafka").options(**options).load()


def run_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True):
    """Run ``process(batch_df, batch_id)`` for every micro-batch; with ``available_now``
    the query processes what is there and stops (a bounded run)."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


class BatchTables:
    """Tables written per micro-batch under ``root``, replay-safe by batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._snapshots: set[str] = set()

    def path(self, name: str, batch_id: int | None = None) -> str:
        return f"{self.root}/{name}" if batch_id is None else f"{self.root}/{name}/batch_id={batch_id}"

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Everything written to ``name``, with a ``batch_id``; empty if no batch ever ran."""
        try:
            reader = self.spark.read if schema is None else self.spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())]))
            return reader.parquet(self.path(name))
        except AnalysisException as error:
            if schema is None or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())]))

    def snapshot(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the state after ``batch_id`` and read it back.

        The state before the previous batch is no longer needed for a replay; it is removed
        if this object wrote it.
        """
        self.write(name, batch_id, df)
        self._snapshots.add(self.path(name, batch_id))
        old = self.path(name, batch_id - 2)
        if old in self._snapshots:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(old)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._snapshots.remove(old)
        return self.spark.read.schema(df.schema).parquet(self.path(name, batch_id))

    def previous(self, name: str, batch_id: int, schema: T.StructType) -> DataFrame:
        """The state after the batch before; empty before the first one."""
        if batch_id == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name, batch_id - 1))

    def latest(self, name: str) -> DataFrame | None:
        """The newest snapshot, or None if no batch ever ran."""
        found = self.read(name, T.StructType([]))
        last = found.agg(F.max("batch_id")).first()[0]
        return None if last is None else self.spark.read.parquet(self.path(name, last))


CLOCK = T.StructType([T.StructField("m", T.LongType())])


@dataclass
class Windows:
    """How a stream keeps its open windows and what it emits when they close.

    A row of state stays as long as ``until`` lies beyond the stream's clock, the highest
    time seen. ``merge`` has an aggregate for each column that is not a key.
    ``emit(state, low, high)`` gives the results that become final as the clock moves from
    ``low`` to ``high`` (None: from the beginning, to the end).
    """

    keys: list[str]
    merge: dict[str, Column] | Callable[[DataFrame], DataFrame]
    emit: Callable[[DataFrame, int | None, int | None], DataFrame]


def closing(until: str | Column, low: int | None, high: int | None) -> Column:
    """Whether something that ends at ``until`` ends as the clock moves from ``low`` to ``high``."""
    end = F.col(until) if isinstance(until, str) else until
    return (F.lit(True) if low is None else end > low) & (F.lit(True) if high is None else end <= high)


def run_windows(tables: BatchTables, stream: DataFrame, checkpoint: str,
                prepare: Callable[[DataFrame, int, int | None], tuple[DataFrame, int | None]], windows: Windows) -> DataFrame:
    """Emit each window once, when it has closed, and at the end of input those still open.

    ``prepare(batch, batch_id, clock)`` turns a batch into rows of state and the new clock.
    Results are appended to the table ``result`` batch by batch.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        clock = tables.previous("clock", batch_id, CLOCK).first()
        low = clock and clock.m
        new, high = prepare(batch, batch_id, low)
        old = tables.previous("state", batch_id, new.schema).filter(closing("until", low, None))
        merged = old.unionByName(new)
        if callable(windows.merge):
            merged = windows.merge(merged)
        else:
            merges = [column.alias(name) for name, column in windows.merge.items()]
            merged = merged.groupBy(*windows.keys).agg(F.count(F.lit(1)), *merges)
        state = tables.snapshot("state", batch_id, merged.select(new.columns))
        if high is not None:
            tables.write("result", batch_id, windows.emit(state, low, high))
        tables.snapshot("clock", batch_id, batch.sparkSession.createDataFrame([(high,)], CLOCK))

    run_batches(stream, process, checkpoint)
    state, clock = tables.latest("state"), tables.latest("clock")
    if state is None:
        raise ValueError("the source has no files")
    rest = windows.emit(state, clock.first().m, None)
    return tables.read("result", rest.schema).drop("batch_id").unionByName(rest)
