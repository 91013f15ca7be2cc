"""Clickstream jobs over the ``behavior_log`` and ``channel_events`` tables.

``behavior_log`` holds raw collector lines ``user_id,item_id,category_id,behavior,
timestamp`` with their arrival time ``recv_ts`` and id ``line_no``; arrival order is
``(recv_ts, line_no)``. Every job parses the lines the same way (malformed lines
are quarantined, re-sent lines count again) and then computes its metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.hashing import DEFAULT_BITMAP_BITS
from eventlens.operators import clickstream as cs
from eventlens.plans.parsing_sql import BEHAVIOR_VALID_SQL
from eventlens.session import ensure_utc
from eventlens.sinks.files import written
from eventlens.sources.ingest import BEHAVIOR_COLUMNS, ingest, parse_user_behavior
from eventlens.sources.tables import read_table


def behavior_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed user-behaviour rows of ``behavior_log``, written to ``out`` beside a quarantine
    of the lines that do not parse (by default in the shared checkpoint folder)."""
    ensure_utc(spark)
    return ingest(parse_user_behavior(read_table(spark, folder, "behavior_log")), BEHAVIOR_COLUMNS, out)


def ingest_user_behavior(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return behavior_rows(spark, folder, out)


def hot_items_job(spark: SparkSession, folder: str, n: int = 5, out: str | None = None) -> DataFrame:
    """The five most viewed items per sliding hour (every five minutes), late rows
    kept out of windows that had already closed at their arrival.

    The ranked table is written to ``out`` and read back.
    """
    return written(cs.hot_items(behavior_rows(spark, folder), n=n), out, "hot-items")


def hot_items_report_job(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return cs.hot_items_report(hot_items_job(spark, folder, n))


def item_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Views per item and sliding hour (every five minutes), every valid ``pv`` row counted."""
    return cs.item_view_counts(cs.keep_behavior(behavior_rows(spark, folder)))


def unique_visitors_job(spark: SparkSession, folder: str) -> DataFrame:
    return cs.unique_visitors(behavior_rows(spark, folder))


def bitmap_unique_visitors_job(spark: SparkSession, folder: str, bits: int = DEFAULT_BITMAP_BITS) -> DataFrame:
    return cs.bitmap_unique_visitors(behavior_rows(spark, folder), bits)


def running_unique_visitors_job(spark: SparkSession, folder: str, bits: int = DEFAULT_BITMAP_BITS) -> DataFrame:
    return cs.running_unique_visitors(behavior_rows(spark, folder), bits)


def uv_bitmap_undercount(spark: SparkSession, folder: str, bits: int = 64) -> DataFrame:
    """Exact and bitmap hourly unique visitors side by side, to size a bitmap."""
    valid = behavior_rows(spark, folder)
    exact = cs.unique_visitors(valid).withColumnRenamed("uv_count", "exact_uv")
    approx = cs.bitmap_unique_visitors(valid, bits).withColumnRenamed("uv_count", "bitmap_uv")
    return exact.join(approx, "window_end").select(
        "window_end", "exact_uv", "bitmap_uv", (F.col("exact_uv") - F.col("bitmap_uv")).alias("lost")
    )


def unique_visitors_sketch(spark: SparkSession, folder: str) -> DataFrame:
    return cs.unique_visitors_sketch(behavior_rows(spark, folder))


def hot_items_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """The five most viewed items per sliding hour, approximately, for hours of too many items to count each."""
    return cs.hot_items_sketch(behavior_rows(spark, folder))


def returning_visitors_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each hour's visitors come back in the next one, approximately."""
    return cs.returning_visitors_sketch(behavior_rows(spark, folder))


def channel_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "channel_events")


def channel_behavior_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return cs.channel_behavior_counts(channel_events(spark, folder))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

_WM = """, wm AS (
  SELECT *, max(ts_s) OVER (ORDER BY recv_ts, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wmark
  FROM valid
)"""

HOT_ITEMS_SQL = "WITH " + BEHAVIOR_VALID_SQL + _WM + """, ex AS (
  SELECT item_id, ts_s - ((ts_s % 300) + 300) % 300 + 300 * i AS end_s, wmark
  FROM wm, range(1, 13) r(i) WHERE behavior = 'pv'
), c AS (
  SELECT end_s, item_id, count(*) AS pv FROM ex WHERE wmark IS NULL OR end_s > wmark GROUP BY ALL
)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY pv DESC, item_id) AS INTEGER) AS rank,
       item_id, pv
FROM c QUALIFY rank <= 5"""

ITEM_VIEW_COUNTS_SQL = "WITH " + BEHAVIOR_VALID_SQL + """
SELECT item_id, make_timestamp((ts_s - ((ts_s % 300) + 300) % 300 + 300 * i) * 1000000) AS window_end,
       count(*) AS pv
FROM valid, range(1, 13) r(i) WHERE behavior = 'pv' GROUP BY ALL"""

_HOURLY = "WITH " + BEHAVIOR_VALID_SQL + _WM + """, adm AS (
  SELECT *, ts_s - ((ts_s % 3600) + 3600) % 3600 + 3600 AS end_s FROM wm WHERE behavior = 'pv'
), ok AS (SELECT * FROM adm WHERE wmark IS NULL OR end_s > wmark)"""

UNIQUE_VISITORS_SQL = _HOURLY + """
SELECT strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       count(DISTINCT user_id) AS uv_count
FROM ok GROUP BY end_s"""


# Exact counts; the sketch gives the same for hours of few visitors.
RETURNING_VISITORS_SQL = _HOURLY + """, users AS (SELECT DISTINCT end_s, user_id FROM ok)
SELECT strftime(make_timestamp(a.end_s * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end, count(*) AS visitors, count(b.user_id) AS returned
FROM users a LEFT JOIN users b ON b.end_s = a.end_s + 3600 AND b.user_id = a.user_id GROUP BY a.end_s"""


def _offset_sql(bits: int) -> str:
    return (f"list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)), "
            f"lambda h, c: (h * 61 + c) % {bits}, CAST(0 AS BIGINT))")


def bitmap_unique_visitors_sql(bits: int = DEFAULT_BITMAP_BITS) -> str:
    return _HOURLY + f"""
SELECT strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       count(DISTINCT {_offset_sql(bits)}) AS uv_count
FROM ok GROUP BY end_s"""


BITMAP_UNIQUE_VISITORS_SQL = bitmap_unique_visitors_sql()

RUNNING_UNIQUE_VISITORS_SQL = _HOURLY + f""", o AS (
  SELECT line_no, recv_ts, end_s, {_offset_sql(DEFAULT_BITMAP_BITS)} AS off FROM ok
), f AS (
  SELECT *, row_number() OVER (PARTITION BY end_s, off ORDER BY recv_ts, line_no) = 1 AS first FROM o
)
SELECT line_no, strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       sum(CASE WHEN first THEN 1 ELSE 0 END) OVER (PARTITION BY end_s ORDER BY recv_ts, line_no
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS uv_count
FROM f"""

CHANNEL_BEHAVIOR_COUNTS_SQL = """
WITH kept AS (
  SELECT channel, behavior, ts, ts - ((ts % 10000) + 10000) % 10000 AS pane
  FROM channel_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'
), w AS (
  SELECT pane + 10000 * i AS end_ms, channel, behavior FROM kept, range(1, 361) r(i)
)
SELECT strftime(make_timestamp((end_ms - 3600000) * 1000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_start,
       strftime(make_timestamp(end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_end,
       channel, behavior, count(*) AS count
FROM w GROUP BY ALL"""
