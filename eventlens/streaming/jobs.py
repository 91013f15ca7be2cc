"""The jobs as Structured Streaming queries over a replayable source folder.

Each function runs a bounded stream over ``source`` (a folder with files of raw rows in arrival
order, one for each micro-batch, or ``runner.Arrivals`` for several),
keeps its checkpoint and outputs under ``out``, and returns the final result as a DataFrame
read back from its output tables. Results equal the table jobs' whatever the micro-batch
boundaries:

* per-row watermark rules carry the highest event time of earlier batches into each batch as
  one extra "carry" row placed before all of the batch's rows, so the table operators decide
  lateness exactly as a per-row replay would;
* running aggregates carry per-key summaries of earlier batches;
* windows are kept as mergeable summaries while they are open, emitted once when they close,
  and then forgotten. The end of input closes all.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.hashing import DEFAULT_BITMAP_BITS, bitmap_offset
from eventlens.operators import clickstream as cs
from eventlens.operators import custom
from eventlens.operators import feeds as fd
from eventlens.operators import patterns as pt
from eventlens.operators import sensors as so
from eventlens.operators import text as tx
from eventlens.operators.scan import Agg, running
from eventlens.session import ensure_utc
from eventlens.sinks.keyvalue import hash_sink
from eventlens.sources.ingest import (
    BEHAVIOR_COLUMNS,
    GRADE_COLUMNS,
    SENSOR_COLUMNS,
    TICK_COLUMNS,
    parse_grades,
    parse_keyed_ticks,
    parse_sensor_readings,
    parse_user_behavior,
    read_valid,
    valid_rows,
    write_ingest,
)
from eventlens.streaming import keyed
from eventlens.streaming.runner import CLOCK, Arrivals, BatchTables, Windows, closing, file_stream, run_batches, run_windows

LINE_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("recv_ts", T.TimestampType()),
                            T.StructField("line", T.StringType())])
SENSOR_LINE_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()),
                                   T.StructField("arrival_ts", T.TimestampType()),
                                   T.StructField("line", T.StringType())])
# Position before every real arrival: the carried watermark row sorts first.
_EARLIEST = "0001-01-01 00:00:00"


def _setup(spark: SparkSession, out: str):
    ensure_utc(spark)
    return BatchTables(spark, f"{out}/tables"), f"{out}/checkpoint"


def _ingested(tables: BatchTables, batch_id: int, parsed: DataFrame, columns: list[str]) -> DataFrame:
    """A batch's typed rows, written once beside the quarantine of its malformed lines."""
    path = tables.path("ingest", batch_id)
    write_ingest(parsed, columns, path, "overwrite")
    return read_valid(tables.spark, path, columns, parsed.select(*columns).schema)


def _later(clock: int | None, rows: DataFrame, time: Column) -> int | None:
    """The clock after ``rows``: the highest time so far."""
    return max((t for t in (clock, rows.agg(F.max(time)).first()[0]) if t is not None), default=None)


# --- stateless ---------------------------------------------------------------------

def sensor_stream_ingest(spark: SparkSession, source: str | Arrivals, out: str, trim: bool = True) -> DataFrame:
    """Typed readings and the quarantine, written per micro-batch (one pass each)."""
    tables, ckpt = _setup(spark, out)

    def process(batch: DataFrame, batch_id: int) -> None:
        _ingested(tables, batch_id, parse_sensor_readings(batch, trim=trim), SENSOR_COLUMNS)

    run_batches(file_stream(spark, source, SENSOR_LINE_SCHEMA), process, ckpt)
    return spark.read.parquet(tables.path("ingest")).filter(F.col("status") == "valid").select(*SENSOR_COLUMNS)


def behavior_stream_ingest(spark: SparkSession, source: str | Arrivals, out: str) -> DataFrame:
    tables, ckpt = _setup(spark, out)

    def process(batch: DataFrame, batch_id: int) -> None:
        _ingested(tables, batch_id, parse_user_behavior(batch), BEHAVIOR_COLUMNS)

    run_batches(file_stream(spark, source, LINE_SCHEMA), process, ckpt)
    return spark.read.parquet(tables.path("ingest")).filter(F.col("status") == "valid").select(*BEHAVIOR_COLUMNS)


def sensor_alarm_stream(spark: SparkSession, source: str | Arrivals, out: str) -> DataFrame:
    """Alarm and normal readings written as two separate outputs per micro-batch."""
    tables, ckpt = _setup(spark, out)

    def process(batch: DataFrame, batch_id: int) -> None:
        r = valid_rows(parse_sensor_readings(batch, trim=False), SENSOR_COLUMNS)
        routed = so.threshold_route(r.select("line_no", "id", "ts", "temperature"))
        routed.write.mode("overwrite").partitionBy("route").parquet(f"{tables.path('routes')}/batch_id={batch_id}")

    run_batches(file_stream(spark, source, SENSOR_LINE_SCHEMA), process, ckpt)
    return spark.read.parquet(tables.path("routes")).select("line_no", "id", "ts", "temperature", "route")


def sensor_csv_stream(spark: SparkSession, source: str | Arrivals, out: str) -> DataFrame:
    """Headerless CSV files, one folder per micro-batch, each row written once."""
    tables, ckpt = _setup(spark, out)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = so.csv_lines(valid_rows(parse_sensor_readings(batch, trim=True), SENSOR_COLUMNS))
        tables.write("csv_rows", batch_id, lines)
        lines.select(F.col("csv_line").alias("value")).write.mode("overwrite").text(
            f"{tables.path('csv')}/batch_id={batch_id}")

    run_batches(file_stream(spark, source, SENSOR_LINE_SCHEMA), process, ckpt)
    return spark.read.parquet(tables.path("csv_rows")).select("line_no", "csv_line")


def sensor_kafka_stream(spark: SparkSession, source: str | Arrivals, out: str, publish=None) -> DataFrame:
    """Record texts per micro-batch; ``publish(df)`` delivers them (for example
    ``sinks.kafka.kafka_sink``). Delivery is at least once; the returned rows are
    the distinct published pairs."""
    tables, ckpt = _setup(spark, out)

    def process(batch: DataFrame, batch_id: int) -> None:
        msgs = so.reading_messages(valid_rows(parse_sensor_readings(batch, trim=False), SENSOR_COLUMNS))
        tables.write("published", batch_id, msgs)
        if publish is not None:
            publish(msgs)

    run_batches(file_stream(spark, source, SENSOR_LINE_SCHEMA), process, ckpt)
    return spark.read.parquet(tables.path("published")).select("line_no", "value").distinct()


def topic_line_stream(spark: SparkSession, messages: DataFrame, out: str) -> DataFrame:
    """One row per message of a topic with its text: ``(offset, arrival_ts, value)``.

    ``messages`` is a stream of Kafka's schema, such as ``runner.topic_messages`` gives. The
    checkpoint keeps the position read. Nothing is trimmed or split.
    """
    tables, ckpt = _setup(spark, out)
    lines = messages.select("offset", F.col("timestamp").alias("arrival_ts"), F.decode("value", "UTF-8").alias("value"))
    run_batches(lines, lambda batch, batch_id: tables.write("lines", batch_id, batch), ckpt)
    return tables.read("lines").drop("batch_id")


# --- running aggregates with carried state ------------------------------------------

def running_sum_stream(spark: SparkSession, source: str | Arrivals, out: str) -> DataFrame:
    """Each digit with the running total; the total carries across batches."""
    tables, ckpt = _setup(spark, out)
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("x", T.IntegerType())])

    def process(batch: DataFrame, batch_id: int) -> None:
        before = tables.previous("total", batch_id, CLOCK).first()
        carry = before.m if before else 0
        summed = fd.running_total(batch, "x", "seq").withColumn("sum", F.col("sum") + F.lit(carry))
        tables.write("rows", batch_id, summed.select("seq", "x", "sum"))
        total = carry + (batch.agg(F.sum(F.col("x").cast("bigint"))).first()[0] or 0)
        tables.snapshot("total", batch_id, batch.sparkSession.createDataFrame([(total,)], CLOCK))

    run_batches(file_stream(spark, source, schema), process, ckpt)
    return spark.read.parquet(tables.path("rows")).select("seq", "x", "sum")


_KEY_STATE = T.StructType([T.StructField("id", T.StringType()), T.StructField("c_max", T.DoubleType()),
                           T.StructField("c_first", T.LongType()), T.StructField("c_n", T.LongType())])


def _rolling_stream(spark: SparkSession, source: str | Arrivals, out: str, shape) -> DataFrame:
    tables, ckpt = _setup(spark, out)

    def process(batch: DataFrame, batch_id: int) -> None:
        r = _ingested(tables, batch_id, parse_sensor_readings(batch, trim=False), SENSOR_COLUMNS)
        local = running(r, ["id"], ["arrival_ts", "line_no"],
                        [Agg("l_max", "max", "temperature"), Agg("l_first", "first", "ts"), Agg("l_n", "count")])
        # One row per sensor so far; Spark sends it to all tasks only if its files are small.
        prev = tables.previous("keys", batch_id, _KEY_STATE)
        joined = local.join(prev, "id", "left")
        merged = joined.select(
            "line_no", "arrival_ts", "id", "ts", "temperature",
            F.when(F.col("c_max").isNull(), F.col("l_max")).otherwise(F.greatest("c_max", "l_max")).alias("max_temp"),
            F.coalesce("c_first", "l_first").alias("first_ts"),
            (F.coalesce("c_n", F.lit(0)) + F.col("l_n")).alias("n"),
        )
        tables.write("rows", batch_id, shape(merged))
        own = r.groupBy("id").agg(F.max("temperature").alias("c_max"), F.min_by("ts", F.struct("arrival_ts", "line_no")).alias("c_first"),
                                  F.count(F.lit(1)).alias("c_n"), F.lit(1).alias("batch"))
        both = prev.withColumn("batch", F.lit(0)).unionByName(own)
        tables.snapshot("keys", batch_id, both.groupBy("id").agg(
            F.max("c_max").alias("c_max"), F.min_by("c_first", "batch").alias("c_first"), F.sum("c_n").alias("c_n")))

    run_batches(file_stream(spark, source, SENSOR_LINE_SCHEMA), process, ckpt)
    return spark.read.parquet(tables.path("rows")).drop("batch_id")


def sensor_rolling_max_stream(spark: SparkSession, source: str | Arrivals, out: str) -> DataFrame:
    """Per reading, the sensor's highest temperature so far; the maximum carries across batches."""
    return _rolling_stream(spark, source, out, lambda m: m.select(
        "line_no", "id", F.col("first_ts").alias("ts"), F.col("max_temp").alias("temperature")))


def sensor_rolling_reduce_stream(spark: SparkSession, source: str | Arrivals, out: str) -> DataFrame:
    """The keyed running reduce; the count and first ts carry across batches."""
    later = F.col("n") > 1
    return _rolling_stream(spark, source, out, lambda m: m.select(
        "line_no", "id",
        F.when(later, F.col("first_ts") + 10 * (F.col("n") - 1)).otherwise(F.col("ts")).alias("ts"),
        F.when(later, F.col("temperature") + 1.0).otherwise(F.col("temperature")).alias("temperature")))


def _latest_stream(spark: SparkSession, source: str | Arrivals, out: str, trim: bool, deliver=None) -> DataFrame:
    """Last reading per sensor by arrival, merged across batches (replay-safe).

    ``deliver`` gets the sensors that a batch changed, with their latest reading. A replayed
    batch delivers the same rows again, which changes nothing in a table keyed by sensor.
    """
    tables, ckpt = _setup(spark, out)
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("arrival_ts", T.TimestampType()),
                           T.StructField("line_no", T.LongType()), T.StructField("ts", T.LongType()),
                           T.StructField("temperature", T.DoubleType())])
    position = F.struct("arrival_ts", "line_no")

    def process(batch: DataFrame, batch_id: int) -> None:
        r = _ingested(tables, batch_id, parse_sensor_readings(batch, trim=trim), SENSOR_COLUMNS).select(*schema.fieldNames())
        both = r.unionByName(tables.previous("latest", batch_id, schema))
        last = tables.snapshot("latest", batch_id, both.groupBy("id").agg(F.max_by(F.struct(*schema.fieldNames()), position).alias("r")).select("r.*"))
        if deliver:
            deliver(last.join(r.select("id").distinct(), "id", "left_semi"))

    run_batches(file_stream(spark, source, SENSOR_LINE_SCHEMA), process, ckpt)
    return tables.latest("latest")


def sensor_upsert_stream(spark: SparkSession, source: str | Arrivals, out: str, target: DataFrame, upsert=None) -> DataFrame:
    """The temperatures table after upserting each micro-batch's latest readings.

    ``upsert`` applies a batch's rows ``(sensor, temp)`` to the database.
    """
    changed = upsert and (lambda rows: upsert(rows.select(F.col("id").alias("sensor"), F.col("temperature").alias("temp"))))
    return so.upsert_latest(target, _latest_stream(spark, source, out, True, changed))


def sensor_redis_stream(spark: SparkSession, source: str | Arrivals, out: str, client_factory=None) -> DataFrame:
    """Each sensor's latest reading as a hash entry, written per micro-batch through the
    clients that ``client_factory`` makes."""
    changed = client_factory and (lambda rows: hash_sink(so.latest_hash_entries(rows), client_factory))
    return so.latest_hash_entries(_latest_stream(spark, source, out, False, changed))


# --- windows with a carried watermark -------------------------------------------------

def _with_carry_row(valid: DataFrame, carry_seconds, arrival: str, seq: str) -> DataFrame:
    """Add one row holding the earlier batches' highest event time, arriving first."""
    if carry_seconds is None:
        return valid
    row = valid.limit(1).select(
        F.to_timestamp(F.lit(_EARLIEST)).alias(arrival), F.lit(-1).cast("bigint").alias(seq),
        F.timestamp_seconds(F.lit(carry_seconds)).alias("ts"))
    return valid.select(arrival, seq, "ts").unionByName(row)


def _behavior_windows(spark: SparkSession, source: str | Arrivals, out: str, slide: int, partial, windows: Windows) -> DataFrame:
    """Windows of page views that end every ``slide`` seconds. ``partial`` summarises a batch's typed rows,
    given the arrivals that move the watermark."""
    tables, ckpt = _setup(spark, out)

    def prepare(batch: DataFrame, batch_id: int, clock: int | None):
        valid = _ingested(tables, batch_id, parse_user_behavior(batch), BEHAVIOR_COLUMNS)
        moves = cs.watermark_moves(valid, slide)
        return partial(valid, _with_carry_row(moves, clock, "recv_ts", "line_no")), _later(clock, moves, F.unix_seconds("ts"))

    return run_windows(tables, file_stream(spark, source, LINE_SCHEMA), ckpt, prepare, windows)


def hot_items_stream(spark: SparkSession, source: str | Arrivals, out: str, n: int = 5) -> DataFrame:
    """The ranking of each sliding hour, appended to a table once the hour has closed."""

    def rank(state: DataFrame, low: int | None, high: int | None) -> DataFrame:
        counts = cs.window_item_counts(state.filter(closing("until", low, None))).filter(closing("window_end", low, high))
        return cs.top_items(counts, n).select(F.timestamp_seconds("window_end").alias("window_end"), "rank", "item_id", "pv")

    def panes(valid: DataFrame, moves: DataFrame) -> DataFrame:
        return cs.admitted_item_panes(valid, watermark_rows=moves).withColumn("until", F.col("pane") + cs.HOUR)

    return _behavior_windows(spark, source, out, 300, panes, Windows(
        ["item_id", "pane", "missed"], {"n": F.sum("n"), "until": F.max("until")}, rank))


def hot_items_report_stream(spark: SparkSession, source: str | Arrivals, out: str) -> DataFrame:
    return cs.hot_items_report(hot_items_stream(spark, source, out))


def _distinct_stream(spark: SparkSession, source: str | Arrivals, out: str, value: Column) -> DataFrame:
    """Distinct values per hour; an open hour keeps its values, a closed one is counted and forgotten."""

    def count(state: DataFrame, low: int | None, high: int | None) -> DataFrame:
        return state.filter(closing("until", low, high)).groupBy("until").agg(F.count(F.lit(1)).alias("uv_count")).select(
            F.date_format(F.timestamp_seconds("until"), "yyyy-MM-dd HH:mm:ss").alias("window_end"), "uv_count")

    def values(valid: DataFrame, moves: DataFrame) -> DataFrame:
        return cs.admitted_hourly_pv(valid, watermark_rows=moves).select(F.col("window_end").alias("until"), value.alias("v")).distinct()

    return _behavior_windows(spark, source, out, cs.HOUR, values, Windows(["until", "v"], {}, count))


def unique_visitors_stream(spark: SparkSession, source: str | Arrivals, out: str) -> DataFrame:
    return _distinct_stream(spark, source, out, F.col("user_id"))


def bitmap_unique_visitors_stream(spark: SparkSession, source: str | Arrivals, out: str,
                                  bits: int = DEFAULT_BITMAP_BITS) -> DataFrame:
    """Bits set in each hour's bitmap; an open hour keeps its bitmap, of ``bits / 8`` bytes at most."""

    def count(state: DataFrame, low: int | None, high: int | None) -> DataFrame:
        closed = state.filter(closing("window_end", low, high))
        return cs.bitmap_counts(closed).select(cs.hour_text(F.col("window_end")).alias("window_end"), "uv_count")

    def bitmaps(valid: DataFrame, moves: DataFrame) -> DataFrame:
        return cs.visitor_bitmaps(cs.admitted_hourly_pv(valid, watermark_rows=moves), bits).withColumn("until", F.col("window_end"))

    return _behavior_windows(spark, source, out, cs.HOUR, bitmaps, Windows(
        ["window_end", "piece"], {"bitmap": F.bitmap_or_agg("bitmap"), "until": F.max("until")}, count))


def running_unique_visitors_stream(spark: SparkSession, source: str | Arrivals, out: str, bits: int = DEFAULT_BITMAP_BITS) -> DataFrame:
    """For every admitted page view, its hour's distinct offsets so far.

    The offsets of open hours are carried over. A batch finds the first visits that are new to it once,
    and counts these in arrival order, on top of how many its hour had before.
    """
    tables, ckpt = _setup(spark, out)
    seen_schema = T.StructType([T.StructField("window_end", T.LongType()), T.StructField("offset", T.LongType())])

    def process(batch: DataFrame, batch_id: int) -> None:
        clock = tables.previous("clock", batch_id, CLOCK).first()
        low = clock and clock.m
        valid = _ingested(tables, batch_id, parse_user_behavior(batch), BEHAVIOR_COLUMNS)
        moves = cs.watermark_moves(valid, cs.HOUR)
        high = _later(low, moves, F.unix_seconds("ts"))
        rows = cs.admitted_hourly_pv(valid, watermark_rows=_with_carry_row(moves, low, "recv_ts", "line_no")).select(
            "window_end", "recv_ts", "line_no", bitmap_offset(F.col("user_id"), bits).cast("bigint").alias("offset"))
        seen = tables.previous("seen", batch_id, seen_schema).filter(closing("window_end", low, None))
        known = seen.groupBy("window_end").agg(F.count(F.lit(1)).alias("known"))
        firsts = tables.snapshot("firsts", batch_id, cs.first_visits(rows, seen))
        counted = cs.running_distinct(rows, firsts).join(known, "window_end", "left")
        tables.write("rows", batch_id, counted.select("line_no", cs.hour_text(F.col("window_end")).alias("window_end"),
                                                      (F.col("uv_count") + F.coalesce("known", F.lit(0))).alias("uv_count")))
        # Hours that closed with this batch get no more visits.
        tables.snapshot("seen", batch_id, seen.unionByName(firsts.select("window_end", "offset")).filter(closing("window_end", high, None)))
        tables.snapshot("clock", batch_id, spark.createDataFrame([(high,)], CLOCK))

    run_batches(file_stream(spark, source, LINE_SCHEMA), process, ckpt)
    return tables.read("rows").drop("batch_id")


def repeated_message_stream(spark: SparkSession, source: str | Arrivals, out: str, times: int = 5) -> DataFrame:
    """Repeated-message alerts, each appended to a table by the batch that completes its run.

    A run of ``times`` messages can reach back by ``times - 1``, so each user's last ones are
    carried over. They alone are too few for a run, so none is found twice.
    """
    tables, ckpt = _setup(spark, out)
    schema = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
                           T.StructField("user_id", T.StringType()), T.StructField("msg", T.StringType())])

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(schema.fieldNames()).filter("msg is not null").unionByName(tables.previous("recent", batch_id, schema))
        tables.write("alerts", batch_id, pt.repeated_message_alerts(pt.repeat_runs(rows, times)))
        # Spark keeps only that many rows per user and task before it shuffles them.
        newest = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("arrival_ts"), F.desc("msg_id")))
        tables.snapshot("recent", batch_id, rows.withColumn("newest", newest).filter(F.col("newest") < times).drop("newest"))

    run_batches(file_stream(spark, source, schema), process, ckpt)
    return tables.read("alerts").drop("batch_id")


def channel_counts_stream(spark: SparkSession, source: str | Arrivals, out: str) -> DataFrame:
    """Pane counts kept by Spark's streaming aggregation (update mode, checkpointed
    state); each trigger writes the changed panes and windows are summed from the
    latest pane counts on read."""
    tables, ckpt = _setup(spark, out)
    schema = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("behavior", T.StringType()),
                           T.StructField("channel", T.StringType()), T.StructField("ts", T.LongType())])
    stream = file_stream(spark, source, schema)
    kept = cs.drop_behavior(stream)
    panes = kept.groupBy("channel", "behavior", (F.col("ts") - F.pmod("ts", F.lit(10_000))).alias("pane")).agg(
        F.count(F.lit(1)).alias("n"))

    def process(batch: DataFrame, batch_id: int) -> None:
        tables.write("panes", batch_id, batch)

    query = (panes.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", ckpt)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    latest = tables.read("panes").groupBy("channel", "behavior", "pane").agg(F.max("n").alias("n"))
    return cs.channel_windows(latest)


def word_count_stream(spark: SparkSession, source: str | Arrivals, out: str, upsert=None) -> DataFrame:
    """Word totals in Spark's checkpointed streaming state. Each trigger writes the changed
    totals, and ``upsert`` applies them to a table keyed by word; a word's last value is final."""
    tables, ckpt = _setup(spark, out)
    totals = tx.word_totals(tx.tokenize(file_stream(spark, source, SENSOR_LINE_SCHEMA)))

    def process(batch: DataFrame, batch_id: int) -> None:
        tables.write("totals", batch_id, batch)
        if upsert:
            upsert(spark.read.parquet(tables.path("totals", batch_id)))

    query = (totals.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", ckpt)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return tables.read("totals").groupBy("word").agg(F.max("count").alias("count"))


def _sensor_windows(spark: SparkSession, source: str | Arrivals, out: str, trim: bool, size_s: int, delay_s: int, lateness_s: int,
                    partial, windows: Windows, also=None) -> DataFrame:
    """Sensor windows in milliseconds. ``partial`` summarises a batch's classified readings;
    ``also(tables, batch_id, classified)`` writes what a job emits besides."""
    tables, ckpt = _setup(spark, out)

    def prepare(batch: DataFrame, batch_id: int, clock: int | None):
        valid = _ingested(tables, batch_id, parse_sensor_readings(batch, trim=trim), SENSOR_COLUMNS)
        rows = valid.withColumn("_real", F.lit(True))
        if clock is not None:
            rows = rows.unionByName(valid.limit(1).select(
                F.lit(-1).cast("bigint").alias("line_no"), F.to_timestamp(F.lit(_EARLIEST)).alias("arrival_ts"), F.lit("").alias("id"),
                F.expr(f"bigint({clock}) div 1000").alias("ts"), F.lit(0.0).alias("temperature"), F.lit(False).alias("_real")))
        classified = so.lateness_classes(rows, size_s * 1000, delay_s * 1000, lateness_s * 1000).filter("_real").drop("_real")
        if also:
            also(tables, batch_id, classified)
        # A window's last reading may come until the watermark passes its end and the lateness.
        until = F.col("window_start") + (size_s + delay_s + lateness_s) * 1000 - 1
        return partial(classified).withColumn("until", until), _later(clock, classified, F.col("t_ms"))

    return run_windows(tables, file_stream(spark, source, SENSOR_LINE_SCHEMA), ckpt, prepare, windows)


_SENSOR_WINDOW = ["id", "window_start"]


def sensor_min_late_stream(spark: SparkSession, source: str | Arrivals, out: str) -> DataFrame:
    """15 s minimums, final once no late reading can change them.

    Until then each late reading appends the window's new value to the table ``updates``.
    Readings too late even for that go to the table ``late``.
    """
    merge = {"nan": F.max("nan"), "low": F.min("low"), "last": F.max("last"), "until": F.max("until")}
    position = F.struct("arrival_ts", "line_no", "ts")

    def partial(classified: DataFrame) -> DataFrame:
        return so.counted_rows(classified).groupBy(*_SENSOR_WINDOW).agg(
            F.max(F.isnan("temperature").cast("int")).alias("nan"), F.min("temperature").alias("low"), F.max(position).alias("last"))

    def results(state: DataFrame, low: int | None, high: int | None) -> DataFrame:
        value = F.when(F.col("nan") == 1, float("nan")).otherwise(F.col("low"))
        return state.filter(closing("until", low, high)).select("id", "window_start", value.alias("temperature"), F.col("last.ts").alias("ts"))

    def also(tables: BatchTables, batch_id: int, classified: DataFrame) -> None:
        tables.write("late", batch_id, so.too_late_rows(classified))
        before = T.StructType([T.StructField(n, t) for n, t in (
            ("id", T.StringType()), ("window_start", T.LongType()), ("nan", T.IntegerType()), ("low", T.DoubleType()))])
        # A window's earlier readings stand in as one that arrived first.
        earlier = tables.previous("state", batch_id, before).select(
            F.lit(-1).cast("bigint").alias("line_no"), F.to_timestamp(F.lit(_EARLIEST)).alias("arrival_ts"), "id", "window_start",
            F.lit(None).cast("bigint").alias("ts"), F.when(F.col("nan") == 1, float("nan")).otherwise(F.col("low")).alias("temperature"),
            F.lit(so.ON_TIME).alias("class"))
        rows = classified.select(*earlier.columns).unionByName(earlier)
        tables.write("updates", batch_id, so.window_min_updates(rows))

    return _sensor_windows(spark, source, out, False, 15, 3, 60, partial, Windows(_SENSOR_WINDOW, merge, results), also)


def sensor_window_count_stream(spark: SparkSession, source: str | Arrivals, out: str) -> DataFrame:
    def partial(classified: DataFrame) -> DataFrame:
        return so.window_sizes(classified)

    def report(state: DataFrame, low: int | None, high: int | None) -> DataFrame:
        return so.window_size_report(state.filter(closing("until", low, high)), 5000)

    return _sensor_windows(spark, source, out, True, 5, 1, 0, partial, Windows(
        _SENSOR_WINDOW, {"size": F.sum("size"), "until": F.max("until")}, report))


def sensor_window_max_stream(spark: SparkSession, source: str | Arrivals, out: str) -> DataFrame:
    def partial(classified: DataFrame) -> DataFrame:
        return classified.filter(F.col("class") == so.ON_TIME).groupBy(*_SENSOR_WINDOW).agg(
            F.min(F.struct("arrival_ts", "line_no", "ts")).alias("first"), F.max("temperature").alias("temperature"))

    def results(state: DataFrame, low: int | None, high: int | None) -> DataFrame:
        return state.filter(closing("until", low, high)).select("id", "window_start", F.col("first.ts").alias("ts"), "temperature")

    merge = {"first": F.min("first"), "temperature": F.max("temperature"), "until": F.max("until")}
    return _sensor_windows(spark, source, out, True, 5, 1, 0, partial, Windows(_SENSOR_WINDOW, merge, results))


def sensor_session_min_stream(spark: SparkSession, source: str | Arrivals, out: str, gap_s: int = 10) -> DataFrame:
    """Lowest temperature per sensor session. No reading is too late for one.

    Each batch appends the sessions of its own readings to the table ``pieces`` and rewrites
    nothing. Reading joins them, so a late reading may extend a session or make one of two.
    """
    tables, ckpt = _setup(spark, out)

    def process(batch: DataFrame, batch_id: int) -> None:
        r = _ingested(tables, batch_id, parse_sensor_readings(batch, trim=False), SENSOR_COLUMNS)
        tables.write("pieces", batch_id, so.session_pieces(r, gap_s))

    run_batches(file_stream(spark, source, SENSOR_LINE_SCHEMA), process, ckpt)
    sessions = so.joined_sessions(tables.read("pieces").drop("batch_id"), gap_s)
    return so.finished_sessions(sessions).withColumn("session_end", F.col("session_end") + gap_s)


# --- state per key, and callers' functions ---------------------------------------------

_READING = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("id", T.StringType()),
                         T.StructField("ts", T.LongType()), T.StructField("temperature", T.DoubleType())])


def _lower(a: float, b: float) -> float:
    return a if math.isnan(a) else b if math.isnan(b) else min(a, b)


def _readings_in_order(spark: SparkSession, source: str | Arrivals) -> DataFrame:
    lines = file_stream(spark, source, SENSOR_LINE_SCHEMA)
    valid = valid_rows(parse_sensor_readings(lines, trim=False), SENSOR_COLUMNS)
    return valid.select(*_READING.fieldNames(), F.unix_micros("arrival_ts").alias("arrival_us"))


def _appended(spark: SparkSession, out: str, stream: DataFrame) -> DataFrame:
    """The rows of ``stream``, written batch by batch and read back."""
    tables, ckpt = _setup(spark, out)
    run_batches(stream, lambda batch, batch_id: tables.write("rows", batch_id, batch), ckpt)
    return tables.read("rows").drop("batch_id")


def lowest_so_far(held: dict, row: dict) -> dict:
    """A reading with the lowest temperature up to it; NaN once there was one."""
    return {**row, "temperature": _lower(held["temperature"], row["temperature"])}


def keyed_reduce_stream(spark: SparkSession, source: str | Arrivals, out: str, fn=lowest_so_far, key: str = "id") -> DataFrame:
    """``fn(value so far, reading)`` after every reading of a ``key``, by default each sensor's lowest temperature."""
    return _appended(spark, out, keyed.keyed_reduce_stream(_readings_in_order(spark, source), [key], ["arrival_us", "line_no"], fn, _READING))


def sensor_count_window_min_stream(spark: SparkSession, source: str | Arrivals, out: str, n: int = 10) -> DataFrame:
    """Lowest temperature of every ``n`` successive readings of a sensor, emitted with the last of them."""
    state = T.StructType([T.StructField("readings", T.LongType()), T.StructField("low", T.DoubleType())])
    result = T.StructType([T.StructField("id", T.StringType()), T.StructField("block", T.LongType()),
                           T.StructField("temperature", T.DoubleType()), T.StructField("ts", T.LongType())])

    def step(held, row):
        count = held["readings"] if held else 0
        low = _lower(held["low"], row["temperature"]) if count % n else row["temperature"]
        full = {"id": row["id"], "block": count // n, "temperature": low, "ts": row["ts"]} if (count + 1) % n == 0 else None
        return {"readings": count + 1, "low": low}, full

    return _appended(spark, out, keyed.keyed_steps(_readings_in_order(spark, source), ["id"], ["arrival_us", "line_no"], step, state, result))


@dataclass(frozen=True)
class Aggregate:
    """A caller's mergeable aggregate: an empty value, adding a row, merging two values, and the result."""

    create: Callable[[], object]
    add: Callable[[object, dict], object]
    merge: Callable[[object, object], object]
    result: Callable[[object], object]
    result_type: T.DataType


ROW_COUNT = Aggregate(lambda: 0, lambda held, row: held + 1, lambda a, b: a + b, lambda held: held, T.LongType())


def window_aggregate_stream(spark: SparkSession, source: str | Arrivals, out: str, aggregate: Aggregate = ROW_COUNT, key: str = "item_id",
                            size: int = cs.HOUR, slide: int = 300) -> DataFrame:
    """``(key, window_end, value)``: a caller's aggregate over admitted page views, emitted once a window has closed.

    Open panes keep an accumulator per key; a window merges those of its panes.
    """
    group = [key, "pane", "missed"]

    def with_end(panes: DataFrame) -> DataFrame:
        return panes.withColumn("until", F.col("pane") + size)

    def partial(valid: DataFrame, moves: DataFrame) -> DataFrame:
        views = cs.with_missed_windows(cs.keep_behavior(valid), moves.select("recv_ts", "line_no", "ts"), size, slide)
        return with_end(custom.folded(views.filter(F.col("missed") < size // slide), group, aggregate.create, aggregate.add))

    def values(state: DataFrame, low: int | None, high: int | None) -> DataFrame:
        found = custom.windows_of_panes(state.filter(closing("until", low, None)), [key], size, slide, aggregate.merge, aggregate.result, aggregate.result_type,
                                        "missed", lambda end: closing(end, low, high))
        return found.withColumn("window_end", F.timestamp_seconds("window_end"))

    return _behavior_windows(spark, source, out, slide, partial, Windows(
        group, lambda state: with_end(custom.merged(state, group, aggregate.merge)), values))


def median_deviations(key: tuple, start: int, end: int, rows: Iterator[dict]) -> Iterator[dict]:
    """Each reading less the lower median of its window; NaN ranks above all numbers."""
    rows = list(rows)
    ranked = sorted((row["temperature"] for row in rows), key=lambda t: (math.isnan(t), t))
    median = ranked[(len(ranked) - 1) // 2]
    for row in rows:
        yield {"line_no": row["line_no"], "id": key[0], "window_start": start, "temperature": row["temperature"], "deviation": row["temperature"] - median}


DEVIATION = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("id", T.StringType()), T.StructField("window_start", T.LongType()),
                          T.StructField("temperature", T.DoubleType()), T.StructField("deviation", T.DoubleType())])


def window_process_stream(spark: SparkSession, source: str | Arrivals, out: str, fn=median_deviations, schema: T.StructType = DEVIATION, key: str = "id",
                          size_s: int = 5, delay_s: int = 1) -> DataFrame:
    """``fn(key, start, end, rows)`` over the on-time readings of every window, once it has closed."""

    def on_time(classified: DataFrame) -> DataFrame:
        return classified.filter(F.col("class") == so.ON_TIME).select("line_no", "id", "ts", "temperature", "t_ms", "window_start")

    def results(state: DataFrame, low: int | None, high: int | None) -> DataFrame:
        return custom.window_process(state.filter(closing("until", low, high)), [key], "t_ms", size_s * 1000, size_s * 1000, fn, schema)

    return _sensor_windows(spark, source, out, True, size_s, delay_s, 0, on_time, Windows([], lambda state: state, results))


def grade_lists_stream(spark: SparkSession, source: str | Arrivals, out: str) -> DataFrame:
    """Each user's grades per five-second window of arrival, emitted once the window is over."""
    tables, ckpt = _setup(spark, out)

    def prepare(batch: DataFrame, batch_id: int, clock: int | None):
        g = _ingested(tables, batch_id, parse_grades(batch), GRADE_COLUMNS)
        lists = fd.window_sorted_list(g, ["user_id"], "arrival_ts", "grade")
        return lists.withColumn("until", F.unix_micros("window_end")), _later(clock, g, F.unix_micros("arrival_ts"))

    def results(state: DataFrame, low: int | None, high: int | None) -> DataFrame:
        return state.filter(closing("until", low, high)).drop("until")

    merge = {"grade_list": F.sort_array(F.flatten(F.collect_list("grade_list"))), "until": F.max("until")}
    return run_windows(tables, file_stream(spark, source, SENSOR_LINE_SCHEMA), ckpt, prepare,
                       Windows(["user_id", "window_start", "window_end"], merge, results))


def tick_distinct_sets_stream(spark: SparkSession, source: str | Arrivals, out: str) -> DataFrame:
    """Distinct tick times per key and 2 s window; the watermark carries across batches."""
    tables, ckpt = _setup(spark, out)

    def prepare(batch: DataFrame, batch_id: int, clock: int | None):
        ticks = _ingested(tables, batch_id, parse_keyed_ticks(batch), TICK_COLUMNS)
        moves = ticks.select("millis", "arrival_ts", "line_no")
        if clock is not None:
            moves = moves.unionByName(ticks.limit(1).select(
                F.lit(clock).cast("bigint").alias("millis"), F.to_timestamp(F.lit(_EARLIEST)).alias("arrival_ts"),
                F.lit(-1).cast("bigint").alias("line_no")))
        sets = fd.window_distinct_set(ticks, "key", "millis", 2000, 1000, watermark_rows=moves)
        return sets.withColumn("until", F.unix_millis("window_end") + 999), _later(clock, ticks, F.col("millis"))

    def results(state: DataFrame, low: int | None, high: int | None) -> DataFrame:
        return state.filter(closing("until", low, high)).drop("until")

    merge = {"ts_set": F.sort_array(F.array_distinct(F.flatten(F.collect_list("ts_set")))), "until": F.max("until")}
    return run_windows(tables, file_stream(spark, source, SENSOR_LINE_SCHEMA), ckpt, prepare,
                       Windows(["key", "window_start", "window_end"], merge, results))
