"""Row patterns over each user's message sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import Agg, running


def repeat_runs(messages: DataFrame, times: int = 5, within_us: int = 10_000_000, user: str = "user_id",
                time: str = "arrival_ts", seq: str = "msg_id", msg: str = "msg",
                num_ranges: int | None = None) -> DataFrame:
    """Every run of ``times`` successive non-null messages of one user whose last
    arrival is less than ``within_us`` microseconds after the first.

    Messages are numbered per user in arrival order by a range-partitioned
    running count (a chatty user does not land in one task). Each message then
    joins the ``times`` runs that can contain it, keyed by the run's first number,
    and the runs are assembled by a grouped aggregation of at most ``times`` rows
    each, so no group grows with the data. Runs overlap.
    Returns ``(user_id, first_msg_id, msg_ids, msgs)``.
    """
    kept = messages.filter(F.col(msg).isNotNull()).select(user, time, seq, msg)
    numbered = running(kept, [user], [time, seq], [Agg("_n", "count")], num_ranges)
    member = numbered.select(
        user, time, seq, msg, F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias("_j"), "_n"
    ).withColumn("_start", F.col("_n") - F.col("_j")).filter(F.col("_start") >= 1)
    runs = member.groupBy(user, "_start").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_j"), F.col(seq).alias("id"), F.col(time).alias("t"),
                                             F.col(msg).alias("m")))).alias("_r")
    ).filter(F.size("_r") == times)
    span = F.unix_micros(F.element_at("_r", -1)["t"]) - F.unix_micros(F.element_at("_r", 1)["t"])
    return runs.filter(span < within_us).select(
        F.col(user).alias("user_id"),
        F.element_at("_r", 1)["id"].alias("first_msg_id"),
        F.transform("_r", lambda x: x["id"]).alias("msg_ids"),
        F.transform("_r", lambda x: x["m"]).alias("msgs"),
    )


def repeated_message_alerts(runs: DataFrame) -> DataFrame:
    """Runs whose messages are all equal: ``(user_id, first_msg_id, msg, msg_ids)``."""
    return runs.filter(F.size(F.array_distinct("msgs")) == 1).select(
        "user_id", "first_msg_id", F.element_at("msgs", 1).alias("msg"), "msg_ids"
    )
