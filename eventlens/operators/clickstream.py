"""Clickstream metrics: item views per sliding window, hot items, unique visitors
and marketing-channel counts.

Inputs are typed user-behaviour rows (see ``sources.ingest.parse_user_behavior``)
with an event time ``ts`` and an arrival position. Event times are handled as
epoch seconds (``bigint``) so that window arithmetic is exact.

Lateness follows a per-row watermark: a row is admitted to a window only if the
window's end is later than every event time of earlier rows (any behaviour).
``operators.watermark`` turns that rule into a small lookup table, so admission
costs one grouped pass and a broadcast join instead of an ordered scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.hashing import DEFAULT_BITMAP_BITS, bitmap_of, bitmap_offset, bitmap_piece
from eventlens.functions.render import java_timestamp_text
from eventlens.operators import watermark as wm
from eventlens.operators.joins import broadcast_if_small
from eventlens.operators.scan import Agg, running

HOUR = 3600


def keep_behavior(df: DataFrame, value: str = "pv", col: str = "behavior") -> DataFrame:
    """Rows whose behaviour equals ``value`` exactly (case-sensitive)."""
    return df.filter(F.col(col) == F.lit(value))


def drop_behavior(df: DataFrame, value: str = "UNINSTALL", col: str = "behavior") -> DataFrame:
    """Rows whose behaviour is not exactly ``value``; null behaviours stay."""
    return df.filter(~F.col(col).eqNullSafe(F.lit(value)))


def pane_start(t: Column, slide: int) -> Column:
    """Start of the epoch-aligned stretch of ``slide`` seconds that holds ``t``."""
    return t - F.pmod(t, F.lit(slide).cast("bigint"))


def pane_window_ends(pane: Column, size: int, slide: int, missed: Column | None = None) -> Column:
    """Ends of the sliding windows ``[end - size, end)`` that hold a pane, but the first ``missed``."""
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    ends = F.sequence(pane + F.lit(slide).cast("bigint"), pane + F.lit(size).cast("bigint"), F.lit(slide).cast("bigint"))
    return ends if missed is None else F.slice(ends, missed + 1, size // slide)


def _position(arrival: str, seq: str) -> Column:
    return F.struct(F.col(arrival).alias("a"), F.col(seq).alias("s"))


def watermark_moves(valid: DataFrame, slide: int) -> DataFrame:
    """The arrivals that can close windows ending every ``slide`` seconds: ``(recv_ts, line_no, ts)``.

    All rows with event times between two window ends close the same windows, so the first to arrive
    stands for them. It gets their highest event time, so the feed's highest is in the result.
    """
    stretches = valid.groupBy(pane_start(F.unix_seconds("ts"), slide).alias("pane")).agg(
        F.min(F.struct("recv_ts", "line_no")).alias("first"), F.max("ts").alias("ts"))
    return broadcast_if_small(stretches.select("first.recv_ts", "first.line_no", "ts"))


def with_missed_windows(
    rows: DataFrame,
    valid: DataFrame,
    size: int,
    slide: int,
    arrival: str = "recv_ts",
    seq: str = "line_no",
    ts: str = "ts",
) -> DataFrame:
    """``rows`` with ``pane`` (epoch seconds) and ``missed``: how many of the ``size / slide``
    windows around it had closed when the row arrived.

    ``valid`` are all valid rows of the feed (any behaviour): they define the watermark. A
    window is closed to a row once an earlier valid row has an event time at or beyond the
    window's end. Those are the first of the row's windows, so their number is enough.
    """
    t = F.unix_seconds(F.col(ts))
    close = wm.close_table(valid, t, _position(arrival, seq), grid=slide, ahead=size // slide)
    joined = rows.withColumn("pane", pane_start(t, slide)).withColumn(wm.IDX, wm.grid_index(t, slide)).join(close, wm.IDX, "left")
    return joined.withColumn("missed", wm.missed(_position(arrival, seq))).drop(wm.IDX, wm.CLOSES)


def window_item_counts(panes: DataFrame, size: int = HOUR, slide: int = 300) -> DataFrame:
    """``(window_end, item_id, pv)`` from counts ``(item_id, pane, missed, n)``, ends in epoch seconds."""
    ends = F.explode(pane_window_ends(F.col("pane"), size, slide, F.col("missed"))).alias("window_end")
    return panes.select("item_id", "n", ends).groupBy("window_end", "item_id").agg(F.sum("n").alias("pv"))


def item_view_counts(pv_rows: DataFrame, size: int = HOUR, slide: int = 300, item: str = "item_id",
                     ts: str = "ts") -> DataFrame:
    """Views per item and sliding window, every row counted: ``(item_id, window_end, pv)``.

    Rows are counted per item and pane first; only those counts go to the windows.
    """
    pane = pane_start(F.unix_seconds(F.col(ts)), slide).alias("pane")
    panes = pv_rows.groupBy(F.col(item).alias("item_id"), pane).agg(F.count(F.lit(1)).alias("n")).withColumn("missed", F.lit(0))
    return window_item_counts(panes, size, slide).select("item_id", F.timestamp_seconds("window_end").alias("window_end"), "pv")


def top_items(counts: DataFrame, n: int = 5, window: str = "window_end", item: str = "item_id",
              value: str = "pv") -> DataFrame:
    """The ``n`` items with the highest ``value`` per window, ranked 1..n.

    Ties go to the lower item id, so ranks never repeat. Spark plans the
    ``rank <= n`` filter as a window group limit: each task keeps only its top
    ``n`` per window before the shuffle, so a window with many items is cheap.
    """
    w = Window.partitionBy(window).orderBy(F.col(value).desc(), F.col(item).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(window, F.col("rank").cast("int").alias("rank"), item, value)
    )


def hot_items(valid: DataFrame, n: int = 5, size: int = HOUR, slide: int = 300, behavior: str = "pv") -> DataFrame:
    """Top ``n`` items of each sliding window among admitted ``pv`` rows.

    Returns ``(window_end timestamp, rank int, item_id bigint, pv bigint)``.
    """
    ranked = top_items(window_item_counts(admitted_item_panes(valid, size, slide, behavior), size, slide), n)
    return ranked.select(F.timestamp_seconds("window_end").alias("window_end"), "rank", "item_id", "pv")


def admitted_item_panes(valid: DataFrame, size: int = HOUR, slide: int = 300, behavior: str = "pv",
                        watermark_rows: DataFrame | None = None) -> DataFrame:
    """Views per item, pane and number of windows missed: ``(item_id, pane, missed, n)``.

    ``watermark_rows`` (default: ``valid``) are the rows that move the watermark.
    """
    pv = keep_behavior(valid.select("recv_ts", "line_no", "ts", "item_id", "behavior"), behavior)
    moves = valid if watermark_rows is None else watermark_rows
    found = with_missed_windows(pv, moves.select("recv_ts", "line_no", "ts"), size, slide)
    return found.filter(F.col("missed") < size // slide).groupBy("item_id", "pane", "missed").agg(F.count(F.lit(1)).alias("n"))


def hot_items_report(ranked: DataFrame) -> DataFrame:
    """One text report per window from ranked rows ``(window_end, rank, item_id, pv)``.

    A header with the window end, then one line per rank; every line ends in CRLF.
    The ranked rows of one window are at most ``n``, so the per-window list is small.
    """
    crlf = "\r\n"
    line = F.concat(
        F.lit("No."), F.col("rank").cast("string"), F.lit(" 商品ID:"), F.col("item_id").cast("string"),
        F.lit(" pv"), F.col("pv").cast("string"), F.lit(crlf),
    )
    per_window = ranked.groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), line.alias("text")))).alias("lines")
    )
    header = F.concat(F.lit("+++++++++++++截至时间 "), java_timestamp_text(F.col("window_end")),
                      F.lit("++++++++++"), F.lit(crlf))
    body = F.array_join(F.transform("lines", lambda x: x["text"]), "")
    return per_window.select("window_end", F.concat(header, body).alias("report"))


def hour_text(end_seconds: Column) -> Column:
    return F.date_format(F.timestamp_seconds(end_seconds), "yyyy-MM-dd HH:mm:ss")


def admitted_hourly_pv(valid: DataFrame, behavior: str = "pv", size: int = HOUR,
                       watermark_rows: DataFrame | None = None) -> DataFrame:
    """Admitted ``pv`` rows with their tumbling window end (epoch seconds).

    ``watermark_rows`` (default: ``valid``) are the rows that move the watermark.
    """
    pv = keep_behavior(valid.select("recv_ts", "line_no", "ts", "user_id", "behavior"), behavior)
    moves = valid if watermark_rows is None else watermark_rows
    found = with_missed_windows(pv, moves.select("recv_ts", "line_no", "ts"), size, size)
    return found.filter("missed = 0").withColumn("window_end", F.col("pane") + size).drop("pane", "missed")


def distinct_per_window(rows: DataFrame, value: Column, out: str) -> DataFrame:
    """Distinct values per window in two aggregations: first by (window, value),
    spread over all tasks, then a partial count per window. No window's rows go
    through one task."""
    return (
        rows.groupBy("window_end", value.alias("_v"))
        .agg(F.lit(1).alias("_one"))
        .groupBy("window_end")
        .agg(F.count(F.lit(1)).alias(out))
    )


def unique_visitors(valid: DataFrame, size: int = HOUR) -> DataFrame:
    """Exact distinct users with an admitted ``pv`` per hour: ``(window_end text, uv_count)``."""
    rows = admitted_hourly_pv(valid, size=size)
    uv = distinct_per_window(rows, F.col("user_id"), "uv_count")
    return uv.select(hour_text(F.col("window_end")).alias("window_end"), "uv_count")


def bitmap_unique_visitors(valid: DataFrame, bits: int = DEFAULT_BITMAP_BITS, size: int = HOUR) -> DataFrame:
    """Bits set in each hour's bitmap of hashed user ids: ``(window_end text, uv_count)``."""
    bitmaps = visitor_bitmaps(admitted_hourly_pv(valid, size=size), bits)
    return bitmap_counts(bitmaps).select(hour_text(F.col("window_end")).alias("window_end"), "uv_count")


def visitor_bitmaps(rows: DataFrame, bits: int = DEFAULT_BITMAP_BITS) -> DataFrame:
    """Each window's bitmap of hashed user ids, in pieces of 4 KB: ``(window_end, piece, bitmap)``.

    A window has ``bits / 8`` bytes at most, 64 MiB by default, however many visitors it had. Repeated
    visits go before the shuffle, so a user with a large part of all rows burdens no task, and
    offsets are moved to their piece rather than pieces to each other.
    """
    offsets = rows.select("window_end", bitmap_offset(F.col("user_id"), bits).alias("offset")).distinct()
    placed = offsets.withColumn("piece", bitmap_piece(F.col("offset"))).repartition("window_end", "piece")
    return placed.groupBy("window_end", "piece").agg(bitmap_of(F.col("offset")).alias("bitmap"))


def bitmap_counts(bitmaps: DataFrame) -> DataFrame:
    """``(window_end, uv_count)``: the bits set in all pieces of a window's bitmap."""
    return bitmaps.groupBy("window_end").agg(F.sum(F.bitmap_count("bitmap")).alias("uv_count"))


def running_unique_visitors(valid: DataFrame, bits: int = DEFAULT_BITMAP_BITS, size: int = HOUR,
                            num_ranges: int | None = None) -> DataFrame:
    """For every admitted ``pv`` row, its window's distinct offsets so far in arrival order.

    The first arrival of each ``(window, offset)`` is found by a grouped minimum.
    Those first arrivals and the rows are merged and a running count per window
    runs over them in arrival order (markers sort before the row at the same
    position), so no window's rows need to meet in one task.
    Returns ``(line_no, window_end text, uv_count)``.
    """
    rows = admitted_hourly_pv(valid, size=size).select(
        "window_end", "recv_ts", "line_no", bitmap_offset(F.col("user_id"), bits).alias("offset")
    )
    counted = running_distinct(rows, first_visits(rows), num_ranges)
    return counted.select("line_no", hour_text(F.col("window_end")).alias("window_end"), "uv_count")


def first_visits(rows: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """``(window_end, offset, recv_ts, line_no)``: the first arrival of each window's offsets, without
    those of ``seen (window_end, offset)``."""
    firsts = rows.groupBy("window_end", "offset").agg(F.min(F.struct("recv_ts", "line_no")).alias("p"))
    if seen is not None:
        firsts = firsts.join(seen, ["window_end", "offset"], "left_anti")
    return firsts.select("window_end", "offset", "p.recv_ts", "p.line_no")


def running_distinct(rows: DataFrame, firsts: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """``(line_no, window_end, uv_count)``: how many of a window's ``firsts`` had arrived by each row."""
    markers = firsts.select("window_end", "recv_ts", "line_no", F.lit(0).alias("kind"), F.lit(1).alias("w"))
    views = rows.select("window_end", "recv_ts", "line_no", F.lit(1).alias("kind"), F.lit(0).alias("w"))
    scanned = running(markers.unionByName(views), ["window_end"], ["recv_ts", "line_no", "kind"],
                      [Agg("uv_count", "sum", "w")], num_ranges)
    return scanned.filter(F.col("kind") == 1).select("line_no", "window_end", F.col("uv_count").cast("bigint"))


def unique_visitors_sketch(valid: DataFrame, lg_config_k: int = 16, size: int = HOUR) -> DataFrame:
    """Approximate hourly unique visitors from a mergeable HyperLogLog sketch per window.

    ``hll_sketch_agg`` builds one sketch per window from partial sketches merged
    across tasks, so memory per window is fixed (2^lg_config_k registers) however
    large the window. Returns ``(window_end text, uv_estimate)``.
    """
    rows = admitted_hourly_pv(valid, size=size)
    est = rows.groupBy("window_end").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_config_k)).alias("uv_estimate")
    )
    return est.select(hour_text(F.col("window_end")).alias("window_end"), F.col("uv_estimate").cast("bigint"))


def hot_items_sketch(valid: DataFrame, n: int = 5, tracked: int = 10_000, candidates: int = 1_200, size: int = HOUR, slide: int = 300) -> DataFrame:
    """``hot_items`` from a summary per window that follows ``tracked`` items at most.

    Each pane's admitted views fill a sketch of frequent items, and a window merges those of its
    panes. Counts are exact for as many items, and beyond that off by less than a thousandth of the
    window's views. Ranks are given among the ``candidates`` of highest count.
    """
    pv = keep_behavior(valid.select("recv_ts", "line_no", "ts", "item_id", "behavior"))
    found = with_missed_windows(pv, valid.select("recv_ts", "line_no", "ts"), size, slide).filter(F.col("missed") < size // slide)
    panes = found.groupBy("pane", "missed").agg(F.expr(f"approx_top_k_accumulate(item_id, {tracked})").alias("views"))
    ends = F.explode(pane_window_ends(F.col("pane"), size, slide, F.col("missed"))).alias("window_end")
    windows = panes.select("views", ends).groupBy("window_end").agg(F.expr(f"approx_top_k_combine(views, {tracked})").alias("views"))
    counts = windows.select("window_end", F.expr(f"inline(approx_top_k_estimate(views, {candidates}))")).toDF("window_end", "item_id", "pv")
    return top_items(counts, n).select(F.timestamp_seconds("window_end").alias("window_end"), "rank", "item_id", "pv")


def returning_visitors_sketch(valid: DataFrame, lg_entries: int = 14, size: int = HOUR) -> DataFrame:
    """Visitors per hour and how many of them come back in the next: ``(window_end text, visitors, returned)``.

    An hour keeps a theta sketch of ``2 ** lg_entries`` hashed users at most. Two of them intersect, which
    plain counts don't. Numbers are exact up to that many users, then within a few hundredths.
    """
    sketches = admitted_hourly_pv(valid, size=size).groupBy("window_end").agg(F.expr(f"theta_sketch_agg(user_id, {lg_entries})").alias("users"))
    later = sketches.select((F.col("window_end") - size).alias("window_end"), F.col("users").alias("next"))
    returned = F.coalesce(F.expr("theta_sketch_estimate(theta_intersection(users, next))"), F.lit(0))
    return sketches.join(later, "window_end", "left").select(
        hour_text(F.col("window_end")).alias("window_end"), F.expr("theta_sketch_estimate(users)").cast("bigint").alias("visitors"),
        returned.cast("bigint").alias("returned"))


def overlapping_counts(panes: DataFrame, keys: list[str], size: int, slide: int) -> DataFrame:
    """``(*keys, end, count)`` of sliding windows from counts ``(*keys, pane, n)``, for windows with any row.

    A pane's rows enter at the window that ends with it and leave ``size / slide`` windows later. The
    running sum of these changes is the count of all windows up to the next change, so a window costs
    its output row only, however many panes it covers. A key has one row here per pane and change.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    enters = panes.select(*keys, (F.col("pane") + slide).alias("end"), "n")
    leaves = panes.select(*keys, (F.col("pane") + slide + size).alias("end"), (-F.col("n")).alias("n"))
    changes = enters.union(leaves).groupBy(*keys, "end").agg(F.sum("n").alias("n"))
    order = Window.partitionBy(*keys).orderBy("end")
    held = changes.select(*keys, "end", F.sum("n").over(order).alias("count"), F.lead("end").over(order).alias("next"))
    ends = F.sequence(F.col("end"), F.col("next") - slide, F.lit(slide).cast("bigint"))
    return held.filter("count > 0").select(*keys, F.explode(ends).alias("end"), "count")


def channel_behavior_counts(events: DataFrame, size_ms: int = 3_600_000, slide_ms: int = 10_000,
                            drop: str = "UNINSTALL") -> DataFrame:
    """Rows per channel, behaviour and sliding window, without ``drop`` behaviours.

    Rows are counted per ``slide``-long pane first, and windows by how they change from
    one to the next. Every row is counted; null channel or behaviour is its own group.
    Returns ``(window_start, window_end, channel, behavior, count)`` with times as
    'yyyy-MM-dd HH:mm:ss.S' text.
    """
    kept = drop_behavior(events.select("channel", "behavior", "ts"), drop)
    panes = kept.groupBy("channel", "behavior", pane_start(F.col("ts"), slide_ms).alias("pane")).agg(F.count(F.lit(1)).alias("n"))
    return channel_windows(panes, size_ms, slide_ms)


def channel_windows(panes: DataFrame, size_ms: int = 3_600_000, slide_ms: int = 10_000) -> DataFrame:
    """Channel counts per sliding window, with its bounds as text, from those per pane."""
    windows = overlapping_counts(panes, ["channel", "behavior"], size_ms, slide_ms).withColumnRenamed("end", "end_ms")
    return windows.select(
        java_timestamp_text(F.timestamp_millis(F.col("end_ms") - size_ms)).alias("window_start"),
        java_timestamp_text(F.timestamp_millis("end_ms")).alias("window_end"),
        "channel",
        "behavior",
        F.col("count").cast("bigint"),
    )
