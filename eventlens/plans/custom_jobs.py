"""The user-function operators applied to this project's feeds.

Each reproduces a built-in job through the general API and is tested against it: the keyed reduce gives the sensor running reduce, the mergeable window
aggregate the item view counts, and the window process the grade lists.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators import custom
from eventlens.operators.clickstream import keep_behavior
from eventlens.plans.clickstream_jobs import behavior_rows
from eventlens.plans.feed_jobs import ingest_grades
from eventlens.plans.sensor_jobs import readings


def _offset_step(acc: dict, row: dict) -> dict:
    """Timestamp advanced by ten per step, temperature of the newest reading plus one."""
    return {"line_no": row["line_no"], "id": row["id"], "ts": acc["ts"] + 10, "temperature": row["temperature"] + 1}


def keyed_reduce(spark: SparkSession, folder: str) -> DataFrame:
    schema = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("id", T.StringType()),
                           T.StructField("ts", T.LongType()), T.StructField("temperature", T.DoubleType())])
    r = readings(spark, folder, trim=False).select("line_no", F.unix_micros("arrival_ts").alias("arrival_us"),
                                                    "id", "ts", "temperature")
    return custom.keyed_reduce(r, ["id"], ["arrival_us", "line_no"], _offset_step, schema)


def window_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Views per item and sliding hour (five-minute slide) through a counting aggregate."""
    pv = keep_behavior(behavior_rows(spark, folder)).select("item_id", F.unix_seconds("ts").alias("t"))
    out = custom.window_aggregate(pv, ["item_id"], "t", 3600, 300, create=lambda: 0, add=lambda a, r: a + 1,
                                  merge=lambda a, b: a + b, result=lambda a: a, result_type=T.LongType())
    return out.select("item_id", F.timestamp_seconds("window_end").alias("window_end"), F.col("value").alias("pv"))


def _sorted_grades(key: tuple, start: int, end: int, rows: Iterator[dict]) -> Iterator[dict]:
    yield {"user_id": key[0], "window_start_us": start, "window_end_us": end, "grade_list": sorted(r["grade"] for r in rows)}


def window_process(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's grades per five-second processing-time window, via a window function."""
    g = ingest_grades(spark, folder).select("user_id", F.unix_micros("arrival_ts").alias("t_us"), "grade")
    schema = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("window_start_us", T.LongType()),
                           T.StructField("window_end_us", T.LongType()),
                           T.StructField("grade_list", T.ArrayType(T.IntegerType()))])
    out = custom.window_process(g, ["user_id"], "t_us", 5_000_000, 5_000_000, _sorted_grades, schema)
    return out.select("user_id", F.timestamp_micros("window_start_us").alias("window_start"),
                      F.timestamp_micros("window_end_us").alias("window_end"), "grade_list")
