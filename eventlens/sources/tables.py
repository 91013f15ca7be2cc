"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    """The table ``name`` of a data folder, read lazily so that Catalyst prunes columns
    and pushes filters into the Parquet scan.

    A large table arrives in many file splits and is read as is. A table that
    yields fewer splits than the session's parallelism (one small file, one row
    group) would leave every stage before the first shuffle to one task; with
    ``spread`` it is redistributed round-robin over all cores first.
    """
    df = spark.read.parquet(table_path(folder, name))
    cores = spark.sparkContext.defaultParallelism
    if spread and df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df
