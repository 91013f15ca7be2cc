"""Sensor telemetry jobs over ``sensor_log`` (raw ``id,timestamp,temperature`` lines
with ``arrival_ts`` and ``line_no``) and ``sensor_temps`` (the current-temperature
table that the upsert jobs update).

Jobs that read the ids and timestamps as written use ``trim=False``; the others
strip the fields first. Either way malformed lines are quarantined and re-sent
lines count again. Arrival order is ``(arrival_ts, line_no)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import sensors as so
from eventlens.plans.parsing_sql import sensor_valid_sql
from eventlens.session import ensure_utc, scratch_path
from eventlens.sinks.files import write_text_lines, written
from eventlens.sinks.keyvalue import hash_sink
from eventlens.sources.ingest import SENSOR_COLUMNS, ingest, parse_sensor_readings
from eventlens.sources.tables import read_table

SECOND = 1000
# Hands a job's rows to a system outside Spark.
Deliver = Callable[[DataFrame], None]


def readings(spark: SparkSession, folder: str, trim: bool = True, out: str | None = None) -> DataFrame:
    """Typed readings ``(line_no, arrival_ts, id, ts, temperature)``, written to ``out`` beside
    a quarantine of the lines that do not parse (by default in the shared checkpoint folder)."""
    ensure_utc(spark)
    return ingest(parse_sensor_readings(read_table(spark, folder, "sensor_log"), trim=trim), SENSOR_COLUMNS, out)


def ingest_sensor_readings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return readings(spark, folder, trim=True, out=out)


def sensor_series_export(spark: SparkSession, folder: str, sensor: str = "sensor_1") -> DataFrame:
    """The temperature series of one sensor, without timestamps."""
    return readings(spark, folder).filter(F.col("id") == sensor).select("line_no", "id", "temperature")


def sensor_csv_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the readings to ``out`` as headerless CSV files, and list the lines written."""
    lines = so.csv_lines(readings(spark, folder))
    write_text_lines(lines, "csv_line", out or scratch_path(spark, "sensor-csv"))
    return lines


def sensor_kafka_publish_job(spark: SparkSession, folder: str, publish: Deliver | None = None) -> DataFrame:
    """Every reading as a record text. ``publish`` sends them, for example
    ``lambda df: kafka_sink(df, servers)``; without it they are only returned."""
    messages = so.reading_messages(readings(spark, folder, trim=False))
    if publish:
        publish(messages)
    return messages


def sensor_redis_hash_job(spark: SparkSession, folder: str, client_factory: Callable | None = None) -> DataFrame:
    """Each sensor's latest reading as a hash entry, written through the clients that
    ``client_factory`` makes, one per task; without it they are only returned."""
    entries = so.latest_hash_entries(readings(spark, folder, trim=False))
    if client_factory:
        hash_sink(entries, client_factory)
    return entries


def sensor_jdbc_upsert_job(spark: SparkSession, folder: str, upsert: Deliver | None = None) -> DataFrame:
    """The temperatures table after upserting each sensor's latest reading.

    ``upsert`` applies the changed rows ``(sensor, temp)`` to the database, for example
    ``lambda df: jdbc_upsert(df, url, "temperatures", ["sensor"], ["temp"], execute)``.
    """
    found = readings(spark, folder, trim=True)
    if upsert:
        upsert(so.latest_per_sensor(found).select(F.col("id").alias("sensor"), F.col("temperature").alias("temp")))
    return so.upsert_latest(read_table(spark, folder, "sensor_temps"), found)


def sensor_alarm_split_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Alarm and normal readings as two outputs, ``route=alarm`` and ``route=normal`` in ``out``."""
    r = readings(spark, folder, trim=False).select("line_no", "id", "ts", "temperature")
    return written(so.threshold_route(r), out, "sensor-routes", partition_by="route")


def sensor_alarm_union_job(spark: SparkSession, folder: str) -> DataFrame:
    routed = sensor_alarm_split_job(spark, folder)
    return so.union_routes(so.route(routed, "alarm"), so.route(routed, "normal"))


def sensor_alarm_connect_job(spark: SparkSession, folder: str) -> DataFrame:
    routed = sensor_alarm_split_job(spark, folder)
    return so.connect_map(so.route(routed, "alarm"), so.route(routed, "normal"))


def sensor_rolling_max_job(spark: SparkSession, folder: str) -> DataFrame:
    return so.rolling_max(readings(spark, folder, trim=False))


def sensor_rolling_reduce_job(spark: SparkSession, folder: str) -> DataFrame:
    return so.rolling_offset_reduce(readings(spark, folder, trim=False))


def _classified(spark, folder, trim, size_s, delay_s, lateness_s):
    return so.lateness_classes(readings(spark, folder, trim=trim), size_s * SECOND, delay_s * SECOND,
                               lateness_s * SECOND)


def sensor_window_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """On-time readings per sensor in 5 s windows (1 s watermark delay), as a text line."""
    return so.window_count_report(_classified(spark, folder, True, 5, 1, 0), 5 * SECOND)


def sensor_window_max_job(spark: SparkSession, folder: str) -> DataFrame:
    return so.window_max_first(_classified(spark, folder, True, 5, 1, 0)).select(
        "id", "window_start", "ts", "temperature")


def sensor_lateness_classes(spark: SparkSession, folder: str) -> DataFrame:
    return _classified(spark, folder, False, 15, 3, 60).select("line_no", "id", "window_start", "class")


def sensor_window_min_late_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Lowest temperature per sensor in 15 s windows with 3 s delay and 1 min lateness.

    Returns the final results. Below ``out`` the job leaves ``updates``, with a window's new result
    for each late reading, and ``late``, with the readings that came too late to count.
    """
    out = out or scratch_path(spark, "sensor-minimum")
    columns = ("line_no", "arrival_ts", "id", "ts", "temperature", "window_start", "class")
    classified = written(_classified(spark, folder, False, 15, 3, 60).select(*columns), f"{out}/readings", "readings")
    so.window_min_updates(classified).write.parquet(f"{out}/updates")
    so.too_late_rows(classified).write.parquet(f"{out}/late")
    return so.window_min_last(classified).select("id", "window_start", "temperature", "ts")


def sensor_window_min_firings(spark: SparkSession, folder: str) -> DataFrame:
    """Every emitted result of the 15 s minimum: first firing and one per late update."""
    return so.window_min_firings(_classified(spark, folder, False, 15, 3, 60))


def sensor_late_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    return so.too_late_rows(_classified(spark, folder, False, 15, 3, 60))


def sensor_window_min_by(spark: SparkSession, folder: str) -> DataFrame:
    return so.window_min_by(_classified(spark, folder, False, 15, 3, 60))


def sensor_labelled_outputs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Results and late readings of the 15 s minimum job in one table partitioned by label."""
    classified = _classified(spark, folder, False, 15, 3, 60)
    result = so.window_min_last(classified).select(
        F.lit("result").alias("label"), "id", "window_start", F.lit(None).cast("bigint").alias("line_no"),
        "temperature", "ts")
    late = so.too_late_rows(classified).select(
        F.lit("late").alias("label"), "id", F.lit(None).cast("bigint").alias("window_start"), "line_no",
        "temperature", "ts")
    return written(result.unionByName(late), out, "sensor-labels", partition_by="label")


def sensor_arrival_sliding_min(spark: SparkSession, folder: str) -> DataFrame:
    return so.arrival_sliding_min(readings(spark, folder, trim=False))


def sensor_session_min(spark: SparkSession, folder: str) -> DataFrame:
    return so.session_min(readings(spark, folder, trim=False)).select(
        "id", "session_start", "session_end", "temperature", "ts")


def sensor_count_window_min(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return so.count_window_min(readings(spark, folder, trim=False), n).select("id", "block", "temperature", "ts")


def sensor_alarm_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's alarms joined into episodes, with the reading that cleared them."""
    return so.alarm_episodes(readings(spark, folder, trim=False))


def temperatures_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which sensors are current, outdated, missing or silent in the temperatures table."""
    return so.temperatures_audit(read_table(spark, folder, "sensor_temps"), readings(spark, folder))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

_T = "WITH " + sensor_valid_sql(True)
_R = "WITH " + sensor_valid_sql(False)
_NAN_MIN = "CASE WHEN bool_or(isnan(temperature)) THEN 'NaN'::DOUBLE ELSE min(temperature) END"

INGEST_SENSOR_READINGS_SQL = _T + "\nSELECT line_no, arrival_ts, id, ts, temperature FROM valid"

SENSOR_SERIES_EXPORT_SQL = _T + "\nSELECT line_no, id, temperature FROM valid WHERE id = 'sensor_1'"

SENSOR_ALARM_SPLIT_SQL = _R + """
SELECT line_no, id, ts, temperature,
       CASE WHEN temperature >= 35 AND NOT isnan(temperature) THEN 'alarm' ELSE 'normal' END AS route
FROM valid"""

SENSOR_ALARM_UNION_SQL = _R + "\nSELECT line_no, id, ts, temperature FROM valid"

SENSOR_ALARM_CONNECT_SQL = _R + """
SELECT line_no, id,
       CASE WHEN temperature >= 35 AND NOT isnan(temperature) THEN NULL ELSE temperature END AS temperature,
       CASE WHEN temperature >= 35 AND NOT isnan(temperature) THEN 'waring' ELSE 'normal' END AS status
FROM valid"""

SENSOR_ROLLING_MAX_SQL = _R + """
SELECT line_no, id,
       first(ts) OVER (PARTITION BY id ORDER BY arrival_ts, line_no) AS ts,
       max(temperature) OVER (PARTITION BY id ORDER BY arrival_ts, line_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM valid"""

SENSOR_ROLLING_REDUCE_SQL = _R + """, n AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_ts, line_no) AS k,
         first(ts) OVER (PARTITION BY id ORDER BY arrival_ts, line_no) AS ts0
  FROM valid
)
SELECT line_no, id, CASE WHEN k = 1 THEN ts ELSE ts0 + 10 * (k - 1) END AS ts,
       CASE WHEN k = 1 THEN temperature ELSE temperature + 1 END AS temperature
FROM n"""


def _classes_sql(base: str, size: int, delay: int, lateness: int) -> str:
    return base + f""", c AS (
  SELECT *, ts * 1000 AS t_ms,
         ts * 1000 - (((ts * 1000) % {size}) + {size}) % {size} AS window_start,
         max(ts * 1000) OVER (ORDER BY arrival_ts, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - {delay} AS wmark
  FROM valid
), k AS (
  SELECT *, CASE WHEN wmark IS NULL OR wmark < window_start + {size} - 1 THEN 'on_time'
                 WHEN wmark < window_start + {size} - 1 + {lateness} THEN 'late_update'
                 ELSE 'too_late' END AS class
  FROM c
)"""


SENSOR_LATENESS_CLASSES_SQL = _classes_sql(_R, 15000, 3000, 60000) + \
    "\nSELECT line_no, id, window_start, class FROM k"

SENSOR_WINDOW_MIN_LATE_SQL = _classes_sql(_R, 15000, 3000, 60000) + f"""
SELECT id, window_start, {_NAN_MIN} AS temperature, arg_max(ts, (arrival_ts, line_no)) AS ts
FROM k WHERE class <> 'too_late' GROUP BY id, window_start"""

SENSOR_LATE_READINGS_SQL = _classes_sql(_R, 15000, 3000, 60000) + """
SELECT line_no, id, temperature, ts FROM k WHERE class = 'too_late'"""

SENSOR_WINDOW_MIN_BY_SQL = _classes_sql(_R, 15000, 3000, 60000) + """, r AS (
  SELECT *, row_number() OVER (PARTITION BY id, window_start
            ORDER BY CASE WHEN isnan(temperature) THEN 1 ELSE 0 END, temperature, arrival_ts, line_no) AS rn
  FROM k WHERE class <> 'too_late'
)
SELECT id, window_start, line_no, ts, temperature FROM r WHERE rn = 1"""

SENSOR_WINDOW_COUNT_SQL = _classes_sql(_T, 5000, 1000, 0) + """
SELECT id, window_start, window_start + 5000 AS window_end, count(*) AS size,
       id || ', size' || count(*) || ',start:' || window_start || ',end:' || (window_start + 5000) AS report
FROM k WHERE class = 'on_time' GROUP BY id, window_start"""

SENSOR_WINDOW_MAX_SQL = _classes_sql(_T, 5000, 1000, 0) + """
SELECT id, window_start, arg_min(ts, (arrival_ts, line_no)) AS ts, max(temperature) AS temperature
FROM k WHERE class = 'on_time' GROUP BY id, window_start"""

SENSOR_COUNT_WINDOW_MIN_SQL = _R + f""", n AS (
  SELECT *, (row_number() OVER (PARTITION BY id ORDER BY arrival_ts, line_no) - 1) // 10 AS block FROM valid
)
SELECT id, block, {_NAN_MIN} AS temperature, arg_max(ts, (arrival_ts, line_no)) AS ts
FROM n GROUP BY id, block HAVING count(*) = 10"""

SENSOR_SESSION_MIN_SQL = _R + f""", p AS (
  SELECT *, lag(ts) OVER (PARTITION BY id ORDER BY ts, arrival_ts, line_no) AS prev_ts FROM valid
), s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 10 THEN 1 ELSE 0 END)
            OVER (PARTITION BY id ORDER BY ts, arrival_ts, line_no) AS session FROM p
)
SELECT id, min(ts) AS session_start, max(ts) + 10 AS session_end, {_NAN_MIN} AS temperature,
       arg_max(ts, (arrival_ts, line_no)) AS ts
FROM s GROUP BY id, session"""

SENSOR_ARRIVAL_SLIDING_MIN_SQL = _R + f""", w AS (
  SELECT *, epoch_us(arrival_ts) // 3000000 * 3000000 - 3000000 * i AS start_us FROM valid, range(0, 5) r(i)
)
SELECT id, make_timestamp(start_us) AS window_start, {_NAN_MIN} AS temperature,
       arg_max(ts, (arrival_ts, line_no)) AS ts
FROM w GROUP BY id, start_us"""

SENSOR_CSV_EXPORT_SQL = _T + """
SELECT line_no, id || ',' || ts || ',' || CASE WHEN isnan(temperature) THEN 'NaN'
  WHEN temperature = floor(temperature) AND abs(temperature) < 1e7 THEN CAST(CAST(temperature AS BIGINT) AS VARCHAR) || '.0'
  ELSE CAST(temperature AS VARCHAR) END AS csv_line
FROM valid"""

SENSOR_JDBC_UPSERT_SQL = _T + """, latest AS (
  SELECT id AS sensor, arg_max(temperature, (arrival_ts, line_no)) AS t FROM valid GROUP BY id
)
SELECT coalesce(s.sensor, l.sensor) AS sensor, CASE WHEN l.sensor IS NOT NULL THEN l.t ELSE s.temp END AS temp
FROM sensor_temps s FULL OUTER JOIN latest l ON s.sensor = l.sensor"""

SENSOR_ALARM_EPISODES_SQL = _R + """, a AS (
  SELECT *, CASE WHEN temperature >= 35 AND NOT isnan(temperature) THEN 0 ELSE 1 END AS normal FROM valid
), n AS (
  SELECT *, sum(normal) OVER (PARTITION BY id ORDER BY ts, arrival_ts, line_no ROWS UNBOUNDED PRECEDING) - normal AS run FROM a
)
SELECT id, arg_min(line_no, (ts, arrival_ts, line_no)) FILTER (normal = 0) AS first_line_no, min(ts) FILTER (normal = 0) AS start_ts,
       max(ts) FILTER (normal = 0) AS last_ts, max(ts) FILTER (normal = 1) AS cleared_ts, count_if(normal = 0) AS readings,
       max(temperature) FILTER (normal = 0) AS peak
FROM n GROUP BY id, run HAVING count_if(normal = 0) > 0"""

TEMPERATURES_AUDIT_SQL = _T + """, l AS (
  SELECT id, arg_max(temperature, (arrival_ts, line_no)) AS latest, arg_max(ts, (arrival_ts, line_no)) AS last_ts FROM valid GROUP BY id
)
SELECT coalesce(sensor, id) AS sensor, temp AS stored, latest, last_ts,
       CASE WHEN sensor IS NULL THEN 'missing' WHEN id IS NULL THEN 'silent' WHEN temp = latest THEN 'current' ELSE 'outdated' END AS status
FROM sensor_temps FULL JOIN l ON sensor = id"""
