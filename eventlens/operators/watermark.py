"""Per-row watermark decisions for tables, without a sequential pass.

A stream processor stamps each row with the watermark at its arrival: the highest event
time among *earlier* rows (of all keys), less a delay. A row whose window has already
closed under that watermark is late. Replaying this on a table seems to need a running
maximum over the whole table in arrival order, which is inherently one ordered pass.

It does not. For a window ending at ``E`` on an epoch grid and a constant ``c``, "some
earlier row has event time >= E + c" only depends on the *first* arrival among rows with
event time >= E + c. So

    close(E) = min { arrival position of q : ts(q) >= E + c }

is a suffix minimum over grid cells of a plain grouped minimum, and a row ``r`` is still
in time for ``E`` exactly when ``position(r) <= close(E)`` (or no row ever reaches
``E + c``). The grouped minimum aggregates map-side, so skewed keys or bursts cost
nothing, and the table has one row per grid cell present: its size follows the time span,
not the row count.

``close(E)`` never falls as ``E`` grows. So the windows that a row came too late for are
the first ones of those it falls in, and their number says it all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.joins import broadcast_if_small
from eventlens.operators.scan import Agg, running

IDX = "_wm_idx"
CLOSES = "_wm_closes"
# Grid cells whose suffix minimum one task computes.
_BLOCK = 4096


def grid_index(t: Column, grid: int) -> Column:
    """Index of the epoch-aligned grid cell that holds ``t``, also before the epoch."""
    cell = F.lit(grid).cast("bigint")
    return ((t - F.pmod(t, cell)) / cell).cast("bigint")


def _suffix_minimum(cells: DataFrame) -> DataFrame:
    """The least ``close`` at or after each ``cell``: within blocks, and over later blocks."""
    blocked = cells.withColumn("block", F.floor(F.col("cell") / _BLOCK))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocked.groupBy("block").agg(F.min("close").alias("least")).select("block", F.min("least").over(later).alias("later"))
    own = Window.partitionBy("block").orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return blocked.withColumn("close", F.min("close").over(own)).join(blocks, "block").select("cell", F.least("close", "later").alias("close"))


def close_table(rows: DataFrame, t: Column, position: Column, grid: int, offset: int = 0, ahead: int = 1) -> DataFrame:
    """When the windows that rows fall in closed, one row per grid cell.

    ``t`` is an integer event time in the grid's unit, ``position`` an orderable arrival
    position (for example ``struct(arrival_ts, line_no)``). A row in cell ``i`` falls in
    the windows ending at cells ``i + 1`` to ``i + ahead`` (one for tumbling windows of
    size ``grid``, ``size / slide`` for sliding windows with ``grid = slide``).

    Returns ``(_wm_idx, _wm_closes)``: for each cell the ``ahead`` windows' close
    positions, the first ending first. A close is the earliest position among ``rows`` with
    ``t >= window end + offset``, or null. Broadcast when its checked size allows.
    """
    # One grouped pass over the rows; everything after it is on the small table.
    cells = broadcast_if_small(rows.groupBy(
        grid_index(t - F.lit(offset).cast("bigint"), grid).alias("cell"), grid_index(t, grid).alias("base")).agg(F.min(position).alias("close")))
    ends = cells.select("base").distinct().select("base", F.explode(F.sequence(F.col("base") + 1, F.col("base") + ahead)).alias("cell"))
    reached = cells.groupBy("cell").agg(F.min("close").alias("close"))
    asked = ends.select("cell").distinct().withColumn("close", F.lit(None).cast(reached.schema["close"].dataType))
    closes = _suffix_minimum(reached.unionByName(asked).groupBy("cell").agg(F.min("close").alias("close")))
    table = ends.join(closes, "cell").groupBy(F.col("base").alias(IDX)).agg(F.sort_array(F.collect_list(F.struct("cell", "close"))).alias("found"))
    return broadcast_if_small(table.select(IDX, F.transform("found", lambda x: x["close"]).alias(CLOSES)))


def missed(position: Column, closes: str = CLOSES) -> Column:
    """After joining ``close_table``: how many of its windows had closed when a row arrived."""
    first = F.get(closes, 0)
    return F.when(first.isNull() | (position <= first), 0).otherwise(
        F.size(F.filter(closes, lambda close: close.isNotNull() & (position > close))))


def delay_profile(events: DataFrame) -> DataFrame:
    """How late events arrive: ``(feed, delay_s, events, covered)``.

    ``events`` has ``(feed, arrival, line_no, t)`` with ``t`` in seconds. An event's delay is the
    highest time among the events that arrived before it less its own, at least 0.
    ``covered`` is the share of a feed's events with that delay or less.
    """
    highest = running(events, ["feed"], ["arrival", "line_no"], [Agg("highest", "max", "t")])
    counts = highest.groupBy("feed", (F.col("highest") - F.col("t")).alias("delay_s")).agg(F.count(F.lit(1)).alias("events"))
    feed = Window.partitionBy("feed")
    return counts.withColumn("covered", F.sum("events").over(feed.orderBy("delay_s")) / F.sum("events").over(feed))
