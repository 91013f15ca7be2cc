"""Jobs about users' visits and about how late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import visits
from eventlens.operators.watermark import delay_profile
from eventlens.plans.clickstream_jobs import behavior_rows
from eventlens.plans.parsing_sql import BEHAVIOR_VALID_SQL, sensor_valid_sql
from eventlens.plans.sensor_jobs import readings
from eventlens.sinks.files import written


def behavior_dedup_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load each clickstream event once and count the copies that were sent again."""
    return written(visits.first_copies(behavior_rows(spark, folder)), out, "single-events")


def event_delay_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many events of both feeds arrive how late, to choose a watermark delay by."""
    behavior = behavior_rows(spark, folder).select(
        F.lit("behavior").alias("feed"), F.col("recv_ts").alias("arrival"), "line_no", F.unix_seconds("ts").alias("t"))
    sensor = readings(spark, folder).select(F.lit("sensor").alias("feed"), F.col("arrival_ts").alias("arrival"), "line_no", F.col("ts").alias("t"))
    return delay_profile(behavior.unionByName(sensor))


def item_conversion_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many viewers of each item went on to cart or buy it."""
    return visits.item_conversion(behavior_rows(spark, folder))


def item_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five items to recommend to each user, learnt from what all users did."""
    return visits.recommend_items(behavior_rows(spark, folder))


def user_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's visits, split where nothing happened for 30 minutes."""
    return visits.user_sessions(behavior_rows(spark, folder))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

_B = "WITH " + BEHAVIOR_VALID_SQL

BEHAVIOR_DEDUP_SQL = _B + """
SELECT arg_min(line_no, (recv_ts, line_no)) AS line_no, min(recv_ts) AS recv_ts, user_id, item_id, category_id, behavior,
       make_timestamp(ts_s * 1000000) AS ts, count(*) AS copies
FROM valid GROUP BY user_id, item_id, category_id, behavior, ts_s"""

ITEM_CONVERSION_SQL = _B + """, f AS (
  SELECT item_id, user_id, min(ts_s) AS seen FROM valid WHERE behavior = 'pv' GROUP BY ALL
), c AS (
  SELECT f.item_id, f.user_id, bool_or(v.behavior = 'cart') AS carted, bool_or(v.behavior = 'buy') AS bought
  FROM f LEFT JOIN valid v ON v.item_id = f.item_id AND v.user_id = f.user_id AND v.ts_s >= f.seen GROUP BY ALL
)
SELECT item_id, count(*) AS viewers, count_if(carted) AS carters, count_if(bought) AS buyers, count_if(bought) / count(*) AS conversion
FROM c GROUP BY item_id"""

USER_SESSIONS_SQL = _B + """, p AS (
  SELECT *, lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s, line_no) AS before FROM valid
), s AS (
  SELECT *, sum(CASE WHEN ts_s - before <= 1800 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY ts_s, line_no) AS visit FROM p
)
SELECT user_id, make_timestamp(min(ts_s) * 1000000) AS session_start, make_timestamp(max(ts_s) * 1000000) AS session_end,
       count(*) AS events, count(DISTINCT item_id) FILTER (behavior = 'pv') AS items, count_if(behavior = 'buy') AS buys
FROM s GROUP BY user_id, visit"""

EVENT_DELAY_PROFILE_SQL = _B + ", r AS (SELECT * FROM (WITH " + sensor_valid_sql(True) + """ SELECT * FROM valid)), e AS (
  SELECT 'behavior' AS feed, ts_s AS t, max(ts_s) OVER (ORDER BY recv_ts, line_no) AS high FROM valid
  UNION ALL SELECT 'sensor', ts, max(ts) OVER (ORDER BY arrival_ts, line_no) FROM r
), d AS (
  SELECT feed, high - t AS delay_s, count(*) AS events FROM e GROUP BY ALL
)
SELECT feed, delay_s, events, sum(events) OVER (PARTITION BY feed ORDER BY delay_s) / sum(events) OVER (PARTITION BY feed) AS covered FROM d"""
