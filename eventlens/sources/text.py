"""Line-oriented text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``(value)``.

    Lines end at a line feed only, so other control characters stay inside the
    value; empty and blank lines are kept. Files are split across tasks.
    """
    return spark.read.option("lineSep", "\n").text(path)
