"""Typed ingest of raw text records, with a quarantine for lines that do not parse.

Each ``parse_*`` function maps a DataFrame of raw lines to the typed columns plus
a boolean ``_valid``. It never raises on bad input: malformed lines are flagged,
so one pass over the input serves both the typed table and the quarantine.
``valid_rows`` and ``rejected_rows`` split that result; ``write_ingest`` writes both
outputs in one job, partitioned by status.

All parsing is native Spark expressions (split, regex checks, try_cast), so
ingest runs inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.parse import (
    field,
    parse_double,
    parse_int,
    parse_long,
    split_fields,
    strip_control,
)
from eventlens.session import scratch_path

VALID = "_valid"

# Seconds beyond which an epoch-seconds value no longer fits a microsecond timestamp.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def _all_present(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return F.coalesce(cond, F.lit(False))


def parse_user_behavior(lines: DataFrame, line: str = "line") -> DataFrame:
    """Clickstream lines 'user_id,item_id,category_id,behavior,timestamp'.

    At least five comma-separated fields (extras ignored), each stripped of
    leading and trailing characters up to U+0020. Ids and the epoch-seconds
    timestamp are 64-bit integers, the category a 32-bit integer, the behaviour
    the stripped text with its case kept. ``ts`` is the event time as a timestamp.
    """
    parts = split_fields(F.col(line), ",")
    f = [strip_control(field(parts, i)) for i in range(5)]
    ts_s = parse_long(f[4])
    ts_ok = ts_s.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    out = lines.select(
        "*",
        parse_long(f[0]).alias("user_id"),
        parse_long(f[1]).alias("item_id"),
        parse_int(f[2]).alias("category_id"),
        f[3].alias("behavior"),
        F.when(ts_ok, F.timestamp_seconds(ts_s)).alias("ts"),
    )
    return out.withColumn(
        VALID,
        _all_present(F.col("user_id"), F.col("item_id"), F.col("category_id"), F.col("behavior"), F.col("ts")),
    )


def parse_sensor_readings(lines: DataFrame, trim: bool = True, line: str = "line") -> DataFrame:
    """Sensor lines 'id,timestamp,temperature'.

    At least three comma-separated fields (extras ignored). With ``trim`` the id
    and timestamp are stripped of characters up to U+0020; without it they stay
    as written, so a padded timestamp does not parse. The temperature is always
    stripped and must be a decimal number (optional exponent) or NaN / Infinity.
    ``ts`` is epoch seconds.
    """
    parts = split_fields(F.col(line), ",")
    raw_id, raw_ts, raw_temp = (field(parts, i) for i in range(3))
    id_col = strip_control(raw_id) if trim else raw_id
    ts_txt = strip_control(raw_ts) if trim else raw_ts
    out = lines.select(
        "*",
        id_col.alias("id"),
        parse_long(ts_txt).alias("ts"),
        parse_double(strip_control(raw_temp)).alias("temperature"),
    )
    return out.withColumn(VALID, _all_present(F.col("id"), F.col("ts"), F.col("temperature")))


def parse_grades(lines: DataFrame, line: str = "line") -> DataFrame:
    """Grade lines 'user,weekday,grade', nothing trimmed.

    Trailing empty fields are dropped before counting; at least three fields
    remain. The grade must be a 32-bit integer of optional sign and ASCII digits.
    """
    parts = split_fields(F.col(line), ",", drop_trailing_empty=True)
    out = lines.select(
        "*",
        F.when(F.size(parts) >= 3, field(parts, 0)).alias("user_id"),
        F.when(F.size(parts) >= 3, field(parts, 1)).alias("weekday"),
        parse_int(field(parts, 2)).alias("grade"),
    )
    return out.withColumn(VALID, _all_present(F.col("user_id"), F.col("weekday"), F.col("grade")))


def parse_keyed_ticks(lines: DataFrame, line: str = "line") -> DataFrame:
    """Tick lines 'key millis', split at every single space.

    Trailing empty fields are dropped, so a doubled space gives an empty second
    field and the line is rejected. The key is kept as written (a tab stays in
    it); millis is a 64-bit integer; ``one`` is the constant 1.
    """
    parts = split_fields(F.col(line), " ", drop_trailing_empty=True)
    out = lines.select(
        "*",
        F.when(F.size(parts) >= 2, field(parts, 0)).alias("key"),
        parse_long(field(parts, 1)).alias("millis"),
        F.lit(1).alias("one"),
    )
    return out.withColumn(VALID, _all_present(F.col("key"), F.col("millis")))


def valid_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The typed table: parsed rows that passed, in the given column order."""
    return parsed.filter(F.col(VALID)).select(*columns)


def rejected_rows(parsed: DataFrame, id_col: str = "line_no", line: str = "line") -> DataFrame:
    """The quarantine: id and raw text of every line that did not parse."""
    return parsed.filter(~F.col(VALID)).select(id_col, line)


def write_ingest(parsed: DataFrame, columns: list[str], path: str, mode: str = "errorifexists",
                 id_col: str = "line_no", line: str = "line") -> None:
    """Write the typed table and the quarantine in one pass over the input.

    The result is one Parquet folder partitioned by ``status``: ``status=valid`` holds the
    typed columns, ``status=rejected`` the raw line. Read them back with ``read_valid`` and
    ``read_rejected``.
    """
    valid = F.col(VALID)
    keep = [F.col(c) for c in dict.fromkeys([id_col, *columns])]
    (
        parsed.select(*keep, F.when(~valid, F.col(line)).alias(line), F.when(valid, "valid").otherwise("rejected").alias("status"))
        .write.mode(mode)
        .partitionBy("status")
        .parquet(path)
    )


def ingest(parsed: DataFrame, columns: list[str], path: str | None = None) -> DataFrame:
    """The typed table of ``parsed`` lines, written with its quarantine and read back.

    Lines are parsed once however often the table is read afterwards. ``path`` defaults to a
    new folder in the shared checkpoint folder.
    """
    path = path or scratch_path(parsed.sparkSession, "ingest")
    write_ingest(parsed, columns, path)
    return read_valid(parsed.sparkSession, path, columns, parsed.select(*columns).schema)


def read_valid(spark, path: str, columns: list[str], schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(T.StructType([*schema.fields, T.StructField("status", T.StringType())]))
    return reader.parquet(path).filter(F.col("status") == "valid").select(*columns)


def read_rejected(spark, path: str, id_col: str = "line_no", line: str = "line") -> DataFrame:
    return spark.read.parquet(path).filter(F.col("status") == "rejected").select(id_col, line)


BEHAVIOR_COLUMNS = ["line_no", "recv_ts", "user_id", "item_id", "category_id", "behavior", "ts"]
SENSOR_COLUMNS = ["line_no", "arrival_ts", "id", "ts", "temperature"]
GRADE_COLUMNS = ["line_no", "arrival_ts", "user_id", "weekday", "grade"]
TICK_COLUMNS = ["line_no", "arrival_ts", "key", "millis", "one"]
