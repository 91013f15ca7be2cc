"""File sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import scratch_path


def written(df: DataFrame, path: str | None, name: str, partition_by: str | None = None) -> DataFrame:
    """Write a result as a Parquet table and read it back, so it is computed once.

    Without a ``path`` it goes to a new folder called after ``name`` in the shared checkpoint
    folder. With ``partition_by`` each value of that column gets a folder of its own.
    """
    path = path or scratch_path(df.sparkSession, name)
    writer = df.write if partition_by is None else df.write.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row (no header, no quoting) into a folder of files."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)
