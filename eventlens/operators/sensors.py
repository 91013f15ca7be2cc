"""Sensor telemetry operators: routing, running statistics, windowed statistics with
late-data handling, sessions and count windows.

Inputs are typed readings ``(line_no, arrival_ts, id, ts, temperature)`` with ``ts``
in epoch seconds. Arrival order is ``(arrival_ts, line_no)``. NaN temperatures rank
above every number, as in Spark's own ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.render import java_double_text, sensor_reading_text
from eventlens.operators import watermark as wm
from eventlens.operators.scan import Agg, running

# The furthest second whose milliseconds, and those of the windows after it, fit 64 bits.
LAST_SECOND = 9_000_000_000_000_000
ON_TIME, LATE_UPDATE, TOO_LATE = "on_time", "late_update", "too_late"
# Lateness of up to so many windows is looked up together with the windows' own ends.
SHARED_WINDOWS = 16


def arrival(df_alias: str | None = None) -> Column:
    """Arrival position of a reading, an orderable struct."""
    return F.struct(F.col("arrival_ts").alias("a"), F.col("line_no").alias("s"))


def nan_min(col: str) -> Column:
    """Lowest value, or NaN if any value is NaN."""
    return F.when(F.max(F.isnan(F.col(col)).cast("int")) == 1, F.lit(float("nan"))).otherwise(F.min(col))


# --- routing -----------------------------------------------------------------

def threshold_route(df: DataFrame, value: str = "temperature", threshold: float = 35.0,
                    high: str = "alarm", low: str = "normal") -> DataFrame:
    """Tag each row ``high`` when ``value >= threshold`` and ``low`` otherwise (NaN is low)."""
    v = F.col(value)
    return df.withColumn("route", F.when((v >= F.lit(threshold)) & ~F.isnan(v), high).otherwise(low))


def route(df: DataFrame, name: str) -> DataFrame:
    """One output of a routed frame."""
    return df.filter(F.col("route") == name).drop("route")


def union_routes(*dfs: DataFrame) -> DataFrame:
    """Bag union of frames of one schema."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def connect_map(alarms: DataFrame, normals: DataFrame, alarm_label: str = "waring",
                normal_label: str = "normal") -> DataFrame:
    """Map two streams separately into one: alarms lose their temperature."""
    a = alarms.select("line_no", "id", F.lit(None).cast("double").alias("temperature"), F.lit(alarm_label).alias("status"))
    n = normals.select("line_no", "id", "temperature", F.lit(normal_label).alias("status"))
    return a.unionByName(n)


# --- running statistics --------------------------------------------------------

def rolling_max(readings: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Per reading: the sensor's highest temperature so far and the ts of its first reading."""
    base = readings.select("line_no", "arrival_ts", "id", "ts", "temperature")
    out = running(base, ["id"], ["arrival_ts", "line_no"],
                  [Agg("max_temp", "max", "temperature"), Agg("first_ts", "first", "ts")], num_ranges)
    return out.select("line_no", "id", F.col("first_ts").alias("ts"), F.col("max_temp").alias("temperature"))


def rolling_offset_reduce(readings: DataFrame, ts_step: int = 10, value_offset: float = 1.0,
                          num_ranges: int | None = None) -> DataFrame:
    """The keyed running reduce: the first reading passes; reading n > 1 becomes
    ``(id, first_ts + ts_step * (n - 1), temperature_n + value_offset)``."""
    base = readings.select("line_no", "arrival_ts", "id", "ts", "temperature")
    out = running(base, ["id"], ["arrival_ts", "line_no"], [Agg("n", "count"), Agg("first_ts", "first", "ts")],
                  num_ranges)
    later = F.col("n") > 1
    return out.select(
        "line_no",
        "id",
        F.when(later, F.col("first_ts") + F.lit(ts_step) * (F.col("n") - 1)).otherwise(F.col("ts")).alias("ts"),
        F.when(later, F.col("temperature") + F.lit(value_offset)).otherwise(F.col("temperature")).alias("temperature"),
    )


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """The last reading per sensor in arrival order, as one aggregation with map-side
    partial ``max_by``: ``(id, line_no, ts, temperature)``."""
    last = F.max_by(F.struct("line_no", "ts", "temperature"), arrival()).alias("r")
    return readings.groupBy("id").agg(last).select("id", "r.line_no", "r.ts", "r.temperature")


# --- lateness --------------------------------------------------------------------

def lateness_classes(readings: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int) -> DataFrame:
    """Classify each reading for its tumbling event-time window.

    The watermark at a reading is the highest event time among earlier readings
    (all sensors) less ``delay_ms``; ``last = window_end - 1 ms``. The class is
    ``on_time`` (no watermark yet, or below ``last``), ``late_update`` (below
    ``last + lateness``) or ``too_late``. Event times beyond ``LAST_SECOND`` count as that
    second. Adds ``t_ms``, ``window_start`` (epoch ms)
    and ``class``.
    """
    t = F.greatest(F.least("ts", F.lit(LAST_SECOND)), F.lit(-LAST_SECOND)) * F.lit(1000).cast("bigint")
    base = readings.withColumn("t_ms", t)
    rows = base.select("t_ms", "arrival_ts", "line_no")
    tagged = base.withColumn(wm.IDX, wm.grid_index(F.col("t_ms"), size_ms)).withColumn("window_start", F.col(wm.IDX) * size_ms)
    # A window's lateness ends as a later window closes, if it lasts for whole windows: one lookup has both.
    later, rest = divmod(lateness_ms, size_ms)
    shared = rest == 0 and later <= SHARED_WINDOWS
    close = wm.close_table(rows, F.col("t_ms"), arrival(), size_ms, offset=delay_ms - 1, ahead=later + 1 if shared else 1)
    tagged = tagged.join(close, wm.IDX, "left")
    end = F.get(wm.CLOSES, F.lit(later))
    if not shared:
        late = wm.close_table(rows, F.col("t_ms"), arrival(), size_ms, offset=delay_ms + lateness_ms - 1)
        tagged, end = tagged.join(late.withColumnRenamed(wm.CLOSES, "_late"), wm.IDX, "left"), F.get("_late", F.lit(0))
    found = TOO_LATE
    for close, name in ((end, LATE_UPDATE), (F.get(wm.CLOSES, F.lit(0)), ON_TIME)):
        found = F.when(close.isNull() | (arrival() <= close), name).otherwise(found)
    return tagged.withColumn("class", found).drop(wm.IDX, wm.CLOSES, "_late")


def window_sizes(classified: DataFrame) -> DataFrame:
    """On-time readings per sensor and window: ``(id, window_start, size)``."""
    return classified.filter(F.col("class") == ON_TIME).groupBy("id", "window_start").agg(F.count(F.lit(1)).alias("size"))


def window_size_report(sizes: DataFrame, size_ms: int) -> DataFrame:
    """Window sizes with their bounds and the text report line."""
    end = F.col("window_start") + F.lit(size_ms).cast("bigint")
    return sizes.select(
        "id", "window_start", end.alias("window_end"), "size",
        F.concat(F.col("id"), F.lit(", size"), F.col("size").cast("string"), F.lit(",start:"),
                 F.col("window_start").cast("string"), F.lit(",end:"), end.cast("string")).alias("report"),
    )


def window_count_report(classified: DataFrame, size_ms: int) -> DataFrame:
    """On-time readings per sensor and window, with the text report line."""
    return window_size_report(window_sizes(classified), size_ms)


def window_max_first(classified: DataFrame) -> DataFrame:
    """Highest on-time temperature per sensor and window, stamped with the ts of the
    first-arrived on-time reading."""
    counted = classified.filter(F.col("class") == ON_TIME)
    return counted.groupBy("id", "window_start").agg(
        F.min_by(F.col("ts"), arrival()).alias("ts"), F.max("temperature").alias("temperature")
    )


def counted_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("class") != TOO_LATE)


def window_min_last(classified: DataFrame) -> DataFrame:
    """Lowest counted temperature per sensor and window (NaN if any is NaN), with the ts
    of the last-arrived counted reading (a late reading may move it backwards)."""
    return counted_rows(classified).groupBy("id", "window_start").agg(
        nan_min("temperature").alias("temperature"), F.max_by(F.col("ts"), arrival()).alias("ts")
    )


def window_min_by(classified: DataFrame) -> DataFrame:
    """The counted reading with the lowest temperature per sensor and window; NaN ranks
    above every number and the earliest arrival wins a tie."""
    best = F.min_by(F.struct("line_no", "ts", "temperature"), F.struct(F.col("temperature"), arrival()))
    return counted_rows(classified).groupBy("id", "window_start").agg(best.alias("r")).select(
        "id", "window_start", "r.line_no", "r.ts", "r.temperature"
    )


def too_late_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("class") == TOO_LATE).select("line_no", "id", "temperature", "ts")


def window_min_firings(classified: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Every result the windowed minimum emits: once when the watermark passes a
    window (its on-time rows), then once more for each late update, in arrival order.

    A late firing reports the window over all counted rows that arrived up to and
    including the late row: a running NaN flag and running minimum per window give
    it in one scan, and the ts is the late row's own. The last firing of a window
    is its final result. Returns ``(id, window_start, line_no, temperature, ts)``,
    where ``line_no`` is the late row that caused the firing (null for the first).
    """
    first = window_min_last(classified.filter(F.col("class") == ON_TIME)).select(
        "id", "window_start", F.lit(None).cast("bigint").alias("line_no"), "temperature", "ts"
    )
    return first.unionByName(window_min_updates(classified, num_ranges))


def window_min_updates(classified: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """The window's new minimum after each late update: ``(id, window_start, line_no, temperature, ts)``.

    Windows without one are left out before anything is sorted.
    """
    updated = classified.filter(F.col("class") == LATE_UPDATE).select("id", "window_start").distinct()
    counted = counted_rows(classified).join(updated, ["id", "window_start"], "left_semi").select(
        "line_no", "arrival_ts", "id", "window_start", "ts", "temperature", "class",
        F.isnan("temperature").cast("int").alias("_nan"),
    )
    scanned = running(counted, ["id", "window_start"], ["arrival_ts", "line_no"],
                      [Agg("_any_nan", "max", "_nan"), Agg("_min", "min", "temperature")], num_ranges)
    return scanned.filter(F.col("class") == LATE_UPDATE).select(
        "id", "window_start", "line_no",
        F.when(F.col("_any_nan") == 1, F.lit(float("nan"))).otherwise(F.col("_min")).alias("temperature"),
        "ts",
    )


# --- other windows ---------------------------------------------------------------

def arrival_sliding_min(readings: DataFrame, size: str = "15 seconds", slide: str = "3 seconds") -> DataFrame:
    """Lowest temperature per sensor in processing-time sliding windows, with the ts of
    the last reading in arrival order."""
    w = F.window("arrival_ts", size, slide)
    return readings.groupBy("id", w.alias("w")).agg(
        nan_min("temperature").alias("temperature"), F.max_by(F.col("ts"), arrival()).alias("ts")
    ).select("id", F.col("w.start").alias("window_start"), "temperature", "ts")


def _sessions(rows: DataFrame, order: list[str], first: str, reach: str, gap_s: int, num_ranges: int | None) -> DataFrame:
    """Number each sensor's ``rows``, in ``order``, by the sessions they belong to.

    A row begins a session if its ``first`` second lies more than ``gap_s`` after the ``reach`` of the row
    before. Both scans are spread over many tasks for a busy sensor.
    """
    with_prev = running(rows, ["id"], order, [Agg("before", "prev", reach)], num_ranges)
    is_start = F.when(F.col("before").isNull() | (F.col(first) - F.col("before") > gap_s), 1).otherwise(0)
    return running(with_prev.withColumn("is_start", is_start), ["id"], order, [Agg("session", "sum", "is_start")], num_ranges)


def session_pieces(readings: DataFrame, gap_s: int = 10, num_ranges: int | None = None) -> DataFrame:
    """The sessions of some of the readings, with what it takes to join them with those of others:
    ``(id, first, last, nan, low, newest)``."""
    base = readings.select("line_no", "arrival_ts", "id", "ts", "temperature")
    return _sessions(base, ["ts", "arrival_ts", "line_no"], "ts", "ts", gap_s, num_ranges).groupBy("id", "session").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.max(F.isnan("temperature").cast("int")).alias("nan"),
        F.min("temperature").alias("low"), F.max(F.struct("arrival_ts", "line_no", "ts")).alias("newest")).drop("session")


def finished_sessions(pieces: DataFrame) -> DataFrame:
    """``(id, session_start, session_end, temperature, ts)`` of pieces that are whole sessions; ends are ``last``."""
    value = F.when(F.col("nan") == 1, float("nan")).otherwise(F.col("low"))
    return pieces.select("id", F.col("first").alias("session_start"), F.col("last").alias("session_end"), value.alias("temperature"), "newest.ts")


def joined_sessions(pieces: DataFrame, gap_s: int = 10, num_ranges: int | None = None) -> DataFrame:
    """Pieces that lie at most ``gap_s`` apart, or overlap, put together."""
    order = ["first", "last", "newest"]
    reached = running(pieces, ["id"], order, [Agg("reach", "max", "last")], num_ranges)
    return _sessions(reached, order, "first", "reach", gap_s, num_ranges).groupBy("id", "session").agg(
        *(f(c).alias(c) for c, f in (("first", F.min), ("last", F.max), ("nan", F.max), ("low", F.min), ("newest", F.max)))).drop("session")


def session_min(readings: DataFrame, gap_s: int = 10, num_ranges: int | None = None) -> DataFrame:
    """Lowest temperature per sensor session; a reading at most ``gap_s`` after the
    previous one (by event time) joins its session, which ends ``gap_s`` after its last."""
    return finished_sessions(session_pieces(readings, gap_s, num_ranges)).withColumn("session_end", F.col("session_end") + gap_s)


def count_window_min(readings: DataFrame, n: int = 10, num_ranges: int | None = None) -> DataFrame:
    """Lowest temperature per sensor over each block of ``n`` successive readings (in
    arrival order), with the ts of the block's last reading. Incomplete blocks emit nothing."""
    base = readings.select("line_no", "arrival_ts", "id", "ts", "temperature")
    numbered = running(base, ["id"], ["arrival_ts", "line_no"], [Agg("k", "count")], num_ranges)
    block = ((F.col("k") - 1) / F.lit(n)).cast("bigint")
    return (
        numbered.withColumn("block", block)
        .groupBy("id", "block")
        .agg(F.count(F.lit(1)).alias("_n"), nan_min("temperature").alias("temperature"),
             F.max_by(F.col("ts"), arrival()).alias("ts"))
        .filter(F.col("_n") == n)
        .drop("_n")
    )


def alarm_episodes(readings: DataFrame, threshold: float = 35.0) -> DataFrame:
    """Runs of successive alarm readings per sensor in event-time order:
    ``(id, first_line_no, start_ts, last_ts, cleared_ts, readings, peak)``.

    Rows are numbered by the normal readings before them. The alarms between two normal
    readings share a number, and the reading that clears them has it too.
    """
    routed = threshold_route(readings, threshold=threshold).withColumn("normal", F.when(F.col("route") == "alarm", 0).otherwise(1))
    numbered = running(routed, ["id"], ["ts", "arrival_ts", "line_no"], [Agg("normals", "sum", "normal")])
    alarm = F.col("normal") == 0
    position = F.when(alarm, F.struct("ts", "arrival_ts", "line_no"))
    return numbered.groupBy("id", (F.col("normals") - F.col("normal")).alias("run")).agg(
        F.min(position).alias("first"), F.max(position).alias("last"), F.max(F.when(~alarm, F.col("ts"))).alias("cleared_ts"),
        F.count_if(alarm).alias("readings"), F.max(F.when(alarm, F.col("temperature"))).alias("peak"),
    ).filter("readings > 0").select("id", F.col("first.line_no").alias("first_line_no"), F.col("first.ts").alias("start_ts"),
                                    F.col("last.ts").alias("last_ts"), "cleared_ts", "readings", "peak")


def temperatures_audit(target: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare the temperatures table ``(sensor, temp)`` with each sensor's last reading:
    ``(sensor, stored, latest, last_ts, status)``; see the statuses below."""
    stored = target.select("sensor", F.col("temp").alias("stored"), F.lit(True).alias("in_table"))
    last = latest_per_sensor(readings).select(F.col("id").alias("sensor"), F.col("temperature").alias("latest"), F.col("ts").alias("last_ts"))
    status = (F.when(F.col("in_table").isNull(), "missing").when(F.col("last_ts").isNull(), "silent")
              .when(F.col("stored") == F.col("latest"), "current").otherwise("outdated"))
    return stored.join(last, "sensor", "full_outer").select("sensor", "stored", "latest", "last_ts", status.alias("status"))


# --- delivery shapes -------------------------------------------------------------

def reading_messages(readings: DataFrame) -> DataFrame:
    """``(line_no, value)`` with the record text ``SensorReading(id,ts,temperature)``."""
    return readings.select("line_no", sensor_reading_text(F.col("id"), F.col("ts"), F.col("temperature")).alias("value"))


def csv_lines(readings: DataFrame) -> DataFrame:
    """``(line_no, csv_line)``: ``id,ts,temperature`` with no quoting."""
    return readings.select(
        "line_no",
        F.concat_ws(",", F.col("id"), F.col("ts").cast("string"), java_double_text(F.col("temperature"))).alias("csv_line"),
    )


def latest_hash_entries(readings: DataFrame) -> DataFrame:
    """Key-value hash entries ``(field, value)``: each sensor's last reading as record text."""
    last = latest_per_sensor(readings)
    return last.select(F.col("id").alias("field"),
                       sensor_reading_text(F.col("id"), F.col("ts"), F.col("temperature")).alias("value"))


def upsert_latest(target: DataFrame, readings: DataFrame, key: str = "sensor", value: str = "temp") -> DataFrame:
    """The table after upserting each sensor's latest temperature into ``target``.

    Sensors with readings get the temperature of their last reading (inserted when
    absent); other rows stay as they were. Replaying the same readings gives the
    same table.
    """
    latest = latest_per_sensor(readings).select(F.col("id").alias(key), F.col("temperature").alias("_new"))
    merged = target.join(latest, key, "full_outer")
    return merged.select(key, F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col(value)).alias(value))
