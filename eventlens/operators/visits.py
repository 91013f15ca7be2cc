"""What users do over time: single events, visits, conversion and recommendations.

Inputs are typed user-behaviour rows ``(line_no, recv_ts, user_id, item_id, category_id,
behavior, ts)``. None of these results depends on the order of arrival but ``first_copies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.best_matches import best_matches
from eventlens.operators.scan import Agg, running
from eventlens.session import checkpointed

EVENT = ["user_id", "item_id", "category_id", "behavior", "ts"]
# How much each behaviour says about a user's taste.
INTEREST = {"pv": 1.0, "cart": 3.0, "buy": 5.0}


def first_copies(rows: DataFrame) -> DataFrame:
    """One row per event: its first arrival, and how many ``copies`` of it came in all."""
    first = F.min(F.struct("recv_ts", "line_no")).alias("first")
    return rows.groupBy(*EVENT).agg(first, F.count(F.lit(1)).alias("copies")).select(
        "first.line_no", "first.recv_ts", *EVENT, "copies")


def user_sessions(rows: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Each user's visits: ``(user_id, session_start, session_end, events, items, buys)``.

    A row at most ``gap_s`` after the one before it belongs to the same visit. ``items``
    counts different viewed items. A user with very many rows is spread over many tasks.
    """
    timed = rows.select("user_id", "item_id", "behavior", "ts", "line_no", F.unix_seconds("ts").alias("second"))
    order = ["second", "line_no"]
    before = running(timed, ["user_id"], order, [Agg("before", "prev", "second")])
    starts = before.withColumn("start", F.when(F.col("second") - F.col("before") <= gap_s, 0).otherwise(1)).drop("before")
    visits = running(starts, ["user_id"], order, [Agg("visit", "sum", "start")])
    return visits.groupBy("user_id", "visit").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(F.col("behavior") == "pv", F.col("item_id"))).alias("items"),
        F.count_if(F.col("behavior") == "buy").alias("buys")).drop("visit")


def item_conversion(rows: DataFrame) -> DataFrame:
    """``(item_id, viewers, carters, buyers, conversion)``: viewers who later took an item.

    Per user and item the earliest view and the latest cart and purchase are enough.
    """
    time = lambda behavior, pick: pick(F.when(F.col("behavior") == behavior, F.col("ts"))).alias(behavior)
    each = rows.groupBy("item_id", "user_id").agg(time("pv", F.min), time("cart", F.max), time("buy", F.max)).filter("pv is not null")
    counts = each.groupBy("item_id").agg(F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("cart") >= F.col("pv")).alias("carters"),
                                         F.count_if(F.col("buy") >= F.col("pv")).alias("buyers"))
    return counts.withColumn("conversion", F.col("buyers") / F.col("viewers"))


def recommend_items(rows: DataFrame, n: int = 5, factors: int = 8, rounds: int = 5) -> DataFrame:
    """``(user_id, rank, item_id, score)``: up to ``n`` items a user may want but hasn't bought.

    Views, carts and purchases, weighted by ``INTEREST``, are factorised into users' tastes
    and items' traits by alternating least squares for implicit feedback.
    """
    from pyspark.ml.recommendation import ALS

    weight = F.lit(None).cast("double")
    for behavior, value in INTEREST.items():
        weight = F.when(F.col("behavior") == behavior, value).otherwise(weight)
    # The logarithm keeps a crawler's thousands of views from outweighing everybody else's.
    interest = rows.select("user_id", "item_id", weight.alias("w")).filter("w is not null").groupBy("user_id", "item_id").agg(
        F.log1p(F.sum("w")).cast("float").alias("interest"), (F.max("w") == INTEREST["buy"]).alias("bought"))
    interest = checkpointed(interest)
    # The factorisation needs 32-bit ids, so users and items are numbered.
    numbers = {key: checkpointed(running(checkpointed(interest.select(key).distinct()), [], [key], [Agg("n", "count")]).select(
        key, F.col("n").cast("int").alias(f"{key}_n"))) for key in ("user_id", "item_id")}
    numbered = checkpointed(interest.join(numbers["user_id"], "user_id").join(numbers["item_id"], "item_id"))
    if numbered.isEmpty():
        return rows.sparkSession.createDataFrame([], "user_id long, rank int, item_id long, score double")
    blocks = max(10, rows.sparkSession.sparkContext.defaultParallelism)
    model = ALS(rank=factors, maxIter=rounds, implicitPrefs=True, seed=7, userCol="user_id_n", itemCol="item_id_n", ratingCol="interest",
                numUserBlocks=blocks, numItemBlocks=blocks).fit(numbered)
    features = F.col("features").cast("array<double>")
    bought = numbered.groupBy(F.col("user_id_n").alias("id")).agg(F.collect_list(F.when(F.col("bought"), F.col("item_id_n").cast("long"))).alias("taken"))
    tastes = model.userFactors.join(bought, "id").select(F.col("id").cast("long").alias("user"), features.alias("taste"), "taken")
    traits = checkpointed(model.itemFactors.select(F.col("id").cast("long").alias("item"), features.alias("trait")))
    found = best_matches(tastes, traits, n).select(
        F.col("user").cast("int").alias("user_id_n"), F.col("item").cast("int").alias("item_id_n"), F.col("score").cast("float"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return (found.join(numbers["user_id"], "user_id_n").join(numbers["item_id"], "item_id_n").withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= n).select("user_id", "rank", "item_id", F.col("score").cast("double")))
