"""Repeated-message detection over ``chat_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import patterns as pt
from eventlens.sources.tables import read_table


def repeat_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of five successive non-null messages of a user within ten seconds."""
    return pt.repeat_runs(read_table(spark, folder, "chat_messages")).select("user_id", "first_msg_id", "msg_ids")


def repeated_message_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """A user sending the same message five times in a row within ten seconds."""
    return pt.repeated_message_alerts(pt.repeat_runs(read_table(spark, folder, "chat_messages")))


_RUNS = """WITH m AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrival_ts, msg_id) AS n
  FROM chat_messages WHERE msg IS NOT NULL
), r AS (
  SELECT a.user_id, a.msg_id AS first_msg_id,
         list(b.msg_id ORDER BY b.n) AS msg_ids, list(b.msg ORDER BY b.n) AS msgs,
         max(b.arrival_ts) - min(b.arrival_ts) AS span, count(*) AS k
  FROM m a JOIN m b ON a.user_id = b.user_id AND b.n BETWEEN a.n AND a.n + 4
  GROUP BY a.user_id, a.msg_id
)"""

REPEAT_RUNS_SQL = _RUNS + "\nSELECT user_id, first_msg_id, msg_ids FROM r WHERE k = 5 AND span < INTERVAL 10 SECOND"
REPEATED_MESSAGE_ALERTS_SQL = _RUNS + """
SELECT user_id, first_msg_id, msgs[1] AS msg, msg_ids FROM r
WHERE k = 5 AND span < INTERVAL 10 SECOND AND len(list_distinct(msgs)) = 1"""
