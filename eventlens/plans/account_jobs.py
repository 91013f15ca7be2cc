"""Jobs over the account table ``user_accounts`` (changes to the users table ``user1``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import scratch_path
from eventlens.sinks.jdbc import buffered_upsert, last_per_key
from eventlens.sources.jdbc import balanced_jdbc_scan, sql_table_query
from eventlens.sources.tables import read_table

NAME_LIMIT = 45


def user_table(spark: SparkSession, folder: str) -> DataFrame:
    """The users table ``user1`` declared with its fixed schema ``id INT, name STRING``."""
    accounts = read_table(spark, folder, "user_accounts")
    return accounts.select(F.col("id").cast("int").alias("id"), F.col("name").cast("string").alias("name"))


def user_table_scan_job(spark: SparkSession, folder: str, url: str | None = None,
                        partitions: int = 32, options: dict[str, str] | None = None) -> DataFrame:
    """``SELECT *`` over the declared users table, every row once.

    With a JDBC ``url`` the table is read from that database, by ``partitions`` tasks that
    each read a range of ids with as many rows; without one the accounts of ``folder`` stand in for it.
    """
    table = balanced_jdbc_scan(spark, url, "user1", "id INT, name STRING", "id", partitions, options) if url else user_table(spark, folder)
    return sql_table_query(spark, "SELECT * FROM user1", {"user1": table})


def accepted_changes(changes: DataFrame) -> DataFrame:
    """Changes whose name fits the column (at most 45 code points; null is accepted)."""
    return changes.filter(F.col("name").isNull() | (F.length("name") <= NAME_LIMIT))


def rejected_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("name").isNotNull() & (F.length("name") > NAME_LIMIT))


def user_buffered_upsert_job(spark: SparkSession, folder: str, connect: Callable | None = None, out: str | None = None) -> DataFrame:
    """The keyed users table after applying all accepted changes in order.

    ``connect`` opens a connection to the database; the changes are then applied through it,
    a few at a time and with retries. Changes whose name doesn't fit are written to ``out``.
    Applying all changes leaves each id with its last one, which is what is returned.
    """
    changes = read_table(spark, folder, "user_accounts")
    rejected_changes(changes).write.parquet(out or scratch_path(spark, "rejected-accounts"))
    accepted = accepted_changes(changes)
    if connect:
        buffered_upsert(accepted, connect, "user1", ["id"], ["name"], ["changed_at", "change_no"])
    return last_per_key(accepted, ["id"], ["changed_at", "change_no"], ["name"])


USER_TABLE_SCAN_SQL = "SELECT CAST(id AS INTEGER) AS id, name FROM user_accounts"
USER_BUFFERED_UPSERT_SQL = """
SELECT id, name FROM (
  SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_no DESC) AS rn
  FROM user_accounts WHERE name IS NULL OR length(name) <= 45)
WHERE rn = 1"""
