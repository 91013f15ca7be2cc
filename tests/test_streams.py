"""Streams between batches: what is emitted when, restarts, and failures."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from eventlens.operators import clickstream as cs
from eventlens.operators import custom
from eventlens.sources.ingest import BEHAVIOR_COLUMNS, parse_user_behavior, valid_rows
from eventlens.streaming import jobs
from eventlens.streaming.runner import CLOCK, BatchTables

# Made-up views: (event time in minutes, user, item), in order of arrival.
VIEWS = [[(1, 1, 7), (30, 2, 7), (59, 3, 8)], [(61, 1, 7), (40, 9, 9), (70, 2, 8)], [(200, 1, 7), (65, 4, 7)]]


def _file(spark, folder, number):
    start = sum(len(part) for part in VIEWS[:number])
    rows = [(start + i, f"2024-03-04 00:00:{start + i:02d}", f"{user},{item},1,pv,{1709510400 + 60 * minute}")
            for i, (minute, user, item) in enumerate(VIEWS[number])]
    df = spark.createDataFrame(rows, "line_no long, recv_ts string, line string").withColumn("recv_ts", F.to_timestamp("recv_ts"))
    df.coalesce(1).write.parquet(f"{folder}/part{number}")
    return df


def _source(spark, tmp_path, numbers):
    """One file per batch, moved into the folder that the stream watches."""
    os.makedirs(f"{tmp_path}/source", exist_ok=True)
    for number in numbers:
        _file(spark, f"{tmp_path}/made", number)
        name = next(n for n in os.listdir(f"{tmp_path}/made/part{number}") if n.endswith(".parquet"))
        shutil.copy(f"{tmp_path}/made/part{number}/{name}", f"{tmp_path}/source/{number}.parquet")
    return f"{tmp_path}/source"


def _bag(df):
    return sorted(map(str, df.collect()))


def test_rankings_come_once_and_survive_a_restart(spark, tmp_path):
    out = f"{tmp_path}/out"
    jobs.hot_items_stream(spark, _source(spark, tmp_path, [0]), out)
    jobs.hot_items_stream(spark, _source(spark, tmp_path, [1, 2]), out)
    final = jobs.hot_items_stream(spark, f"{tmp_path}/source", out)  # nothing new
    emitted = spark.read.parquet(f"{out}/tables/result")
    first = [emitted.filter(F.col("batch_id") == n).agg(F.max("window_end")).first()[0] for n in range(3)]
    assert first[0].hour == 0 and first[1].hour == 1 and first[2].hour == 2  # as the clock passes 00:59, 01:10 and 03:20
    assert emitted.groupBy("window_end", "rank").count().filter("count > 1").count() == 0
    lines = spark.read.parquet(f"{tmp_path}/source")
    assert _bag(final) == _bag(cs.hot_items(valid_rows(parse_user_behavior(lines), BEHAVIOR_COLUMNS)))
    # Closed windows are forgotten, and so are old snapshots.
    assert spark.read.parquet(f"{out}/tables/state/batch_id=2").filter("until <= 1709510400").count() == 0


@pytest.mark.parametrize("stream, module, name", [
    (jobs.window_aggregate_stream, custom, "windows_of_panes"), (jobs.hot_items_stream, cs, "window_item_counts")])
def test_closed_windows_are_not_computed_again(spark, tmp_path, monkeypatch, stream, module, name):
    given, compute = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda panes, *rest: given.append(panes.agg(F.min("until")).first()[0]) or compute(panes, *rest))
    stream(spark, _source(spark, tmp_path, [0, 1, 2]), f"{tmp_path}/out")
    assert len(given) == 4 and given[-1] > 1709510400 + 200 * 60  # at the end, panes of windows open at 03:20


def test_open_hours_keep_a_bitmap(spark, tmp_path):
    out = f"{tmp_path}/out"
    for number in range(3):
        found = jobs.bitmap_unique_visitors_stream(spark, _source(spark, tmp_path, [number]), out)
    valid = valid_rows(parse_user_behavior(spark.read.parquet(f"{tmp_path}/source")), BEHAVIOR_COLUMNS)
    assert _bag(found) == _bag(cs.bitmap_unique_visitors(valid)) and found.count() == 3
    state = spark.read.parquet(f"{out}/tables/state/batch_id=0")
    assert [len(r.bitmap) for r in state.collect()] == [4096]  # three visitors share a piece


def test_running_counts_span_batches_and_restarts(spark, tmp_path):
    out = f"{tmp_path}/out"
    for number in range(3):
        found = jobs.running_unique_visitors_stream(spark, _source(spark, tmp_path, [number]), out)
    assert [(r.line_no, r.uv_count) for r in found.orderBy("line_no").collect()] == [(0, 1), (1, 2), (2, 3), (3, 1), (5, 2), (6, 1)]
    # A batch keeps its own first visits, and beside them the visitors of hours that are still open.
    kept = [[spark.read.parquet(f"{out}/tables/{name}/batch_id={n}").count() for n in range(3)] for name in ("firsts", "seen")]
    assert kept == [[3, 2, 1], [3, 2, 1]]


@pytest.mark.parametrize("stream, table, count", [
    (jobs.running_unique_visitors_stream, cs.running_unique_visitors, 6), (jobs.hot_items_stream, cs.hot_items, 22)])
def test_streams_equal_the_table_jobs_on_odd_rows(spark, tmp_path, stream, table, count):
    # Made-up lines: late, repeated and malformed ones, without an arrival time, and a batch without any valid line.
    rows = [(0, 1, "1,7,1,pv,100"), (1, 2, "2,7,1,buy,3700"), (2, 2, "3,7,1,pv,200"), (3, 3, "1,7,1,pv,3800"), (3, 3, "1,7,1,pv,3800"), (None, 3, "4,7,1,pv,3900"),
            (4, 4, "broken"), (5, 5, ""), (6, 6, "1,7,1,pv,3950"), (7, 7, "5,7,1,pv,7199"), (8, 8, "6,7,1,pv,-50"), (8, 8, "6,7,1,pv,7100")]
    lines = spark.createDataFrame(rows, "second long, line_no long, line string").select("line_no", F.timestamp_seconds("second").alias("recv_ts"), "line")
    os.makedirs(f"{tmp_path}/source")
    for number, own in enumerate(("line_no <= 3", "line_no in (4, 5)", "line_no >= 6")):
        lines.filter(own).coalesce(1).write.parquet(f"{tmp_path}/made{number}")
        name = next(n for n in os.listdir(f"{tmp_path}/made{number}") if n.endswith(".parquet"))
        shutil.copy(f"{tmp_path}/made{number}/{name}", f"{tmp_path}/source/{number}.parquet")
        found = stream(spark, f"{tmp_path}/source", f"{tmp_path}/out")
    valid = valid_rows(parse_user_behavior(lines), BEHAVIOR_COLUMNS)
    assert _bag(found) == _bag(table(valid)) and found.count() == count


def test_few_arrivals_move_the_watermark(spark):
    # Made-up arrivals: (order of arrival, event time); the views at 290 and 299 close the same windows.
    rows = [(3, 290), (1, 299), (2, 10), (4, 300), (5, -1), (5, -1), (None, 900), (6, 1000)]
    valid = spark.createDataFrame([(i, a, t) for i, (a, t) in enumerate(rows)], "line_no long, a long, t long").select(
        "line_no", F.timestamp_seconds("a").alias("recv_ts"), F.timestamp_seconds("t").alias("ts"))
    moves = cs.watermark_moves(valid, 300)
    assert moves.count() == 4 and moves.agg(F.max(F.unix_seconds("ts"))).first()[0] == 1000
    assert _bag(cs.with_missed_windows(valid, moves, 600, 300)) == _bag(cs.with_missed_windows(valid, valid, 600, 300))
    assert cs.watermark_moves(valid.filter("false"), 300).count() == 0


def test_unreadable_state_fails_the_batch(spark, tmp_path):
    out = f"{tmp_path}/out"
    jobs.hot_items_stream(spark, _source(spark, tmp_path, [0]), out)
    for folder, _, names in os.walk(f"{out}/tables/state/batch_id=0"):
        for name in names:
            if name.endswith(".parquet"):
                with open(f"{folder}/{name}", "wb") as file:  # deliberately corrupted
                    file.write(b"broken")
                os.path.exists(f"{folder}/.{name}.crc") and os.remove(f"{folder}/.{name}.crc")
    with pytest.raises(Exception):
        jobs.hot_items_stream(spark, _source(spark, tmp_path, [1]), out)


def test_snapshots_do_not_pile_up(spark, tmp_path):
    tables = BatchTables(spark, f"{tmp_path}/tables")
    for number in range(5):
        tables.snapshot("s", number, spark.createDataFrame([(number,)], CLOCK))
    assert sorted(os.listdir(f"{tmp_path}/tables/s")) == ["batch_id=3", "batch_id=4"]
    assert tables.previous("s", 5, CLOCK).first().m == 4 and tables.read("nothing", CLOCK).count() == 0
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_repeated_messages_across_batches(spark, tmp_path):
    rows = [(i, f"2024-03-04 00:00:0{i}", "u", "x") for i in range(7)]  # made-up messages of one user
    os.makedirs(f"{tmp_path}/source")
    for number, part in enumerate((rows[:3], rows[3:5], rows[5:])):
        df = spark.createDataFrame(part, "msg_id long, arrival_ts string, user_id string, msg string").withColumn("arrival_ts", F.to_timestamp("arrival_ts"))
        df.coalesce(1).write.parquet(f"{tmp_path}/made{number}")
        name = next(n for n in os.listdir(f"{tmp_path}/made{number}") if n.endswith(".parquet"))
        shutil.copy(f"{tmp_path}/made{number}/{name}", f"{tmp_path}/source/{number}.parquet")
        found = jobs.repeated_message_stream(spark, f"{tmp_path}/source", f"{tmp_path}/out")
        assert found.count() == (0, 1, 3)[number]
