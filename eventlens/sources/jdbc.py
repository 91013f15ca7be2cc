"""Database tables as typed DataFrames, read in parallel ranges of a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, schema_ddl: str, partition_column: str,
              lower: int, upper: int, num_partitions: int, options: dict[str, str] | None = None) -> DataFrame:
    """Declare a database table with a fixed schema and scan it once in parallel.

    ``customSchema`` fixes the column types instead of trusting the driver's
    mapping; ``partitionColumn`` with bounds and ``numPartitions`` splits the scan
    into ``num_partitions`` range queries that run in parallel tasks (the bounds
    only shape the ranges; rows outside them are still read). Connection options
    (user, password, driver, fetchsize) come from the caller.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("customSchema", schema_ddl)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(num_partitions))
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def balanced_ranges(ids: DataFrame, column: str, parts: int) -> list[str]:
    """Conditions that cut a table into about ``parts`` ranges of ``column`` with as many rows each.

    ``ids`` holds the column's values. The ranges follow their approximate quantiles, so gaps and
    crowded stretches of ids don't matter. Every row meets one condition; null is in the first range.
    """
    cuts = sorted(set(ids.approxQuantile(column, [i / parts for i in range(1, parts)], 0.1 / parts)))
    bounds = [int(cut) for cut in cuts]
    if not bounds:
        return ["1 = 1"]
    inner = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"{column} < {bounds[0]} OR {column} IS NULL", *inner, f"{column} >= {bounds[-1]}"]


def balanced_jdbc_scan(spark: SparkSession, url: str, table: str, schema_ddl: str, column: str, parts: int,
                       options: dict[str, str] | None = None) -> DataFrame:
    """``jdbc_scan`` in ranges of ``column`` (a whole number) that hold as many rows each.

    The database is asked for the least and greatest value first, then for the column alone, which
    an index can answer, and at last for the rows of each range.
    """
    given = options or {}
    ends = spark.read.format("jdbc").option("url", url).option("query", f"SELECT min({column}) AS low, max({column}) AS high FROM {table}").options(**given).load().first()
    low, high = (int(end or 0) for end in ends)
    ids = jdbc_scan(spark, url, f"(SELECT {column} FROM {table}) ids", f"{column} BIGINT", column, low, high + 1, parts, options)
    ranges = balanced_ranges(ids, column, parts)
    return spark.read.option("customSchema", schema_ddl).jdbc(url, table, predicates=ranges, properties=given)


def sql_table_query(spark: SparkSession, sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Register ``tables`` as temporary views and run ``sql`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
