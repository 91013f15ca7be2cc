"""Operator cases built from small rows, including malformed and repeated ones."""

import math

import pytest
from pyspark.sql import functions as F

from eventlens.operators import clickstream as cs
from eventlens.operators import patterns as pt
from eventlens.operators import sensors as so
from eventlens.operators import text as tx
from eventlens.plans import sensor_jobs
from eventlens.session import checkpoint_root
from eventlens.sources.ingest import (BEHAVIOR_COLUMNS, SENSOR_COLUMNS, parse_grades, parse_keyed_ticks,
                                      parse_sensor_readings, parse_user_behavior, rejected_rows, valid_rows)

SENSOR_LINES = [
    "sensor_1,1547718199,35.8", "sensor_6,1547718201,15.4", "sensor_7,1547718202,6.7",
    "sensor_10,1547718205,38.1", "sensor_1,1547718206,32", "sensor_1,1547718208,36.2",
    "sensor_1,1547718210,29.7", "sensor_1,1547718213,30.9",
]


def _lines(spark, lines, arrival="arrival_ts"):
    rows = [(i + 1, f"2024-03-04 00:00:{i:02d}", s) for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, f"line_no bigint, {arrival} string, line string").withColumn(
        arrival, F.to_timestamp(arrival))


def _readings(spark, lines=SENSOR_LINES, trim=False):
    return valid_rows(parse_sensor_readings(_lines(spark, lines), trim=trim), SENSOR_COLUMNS)


def test_sensor_parsing_rejects_malformed_lines(spark):
    odd = SENSOR_LINES[:2] + ["", "sensor_2,1709554244,", "sensor_5;1709947044;3", "sensor_28,1709740690,n/a",
                              " sensor_3  ,1709594116,29", "sensor_38,1709513971,18.6,ok", "sensor_1, 1709579629,33.5"]
    parsed = parse_sensor_readings(_lines(spark, odd), trim=False)
    assert sorted(r.line_no for r in rejected_rows(parsed).collect()) == [3, 4, 5, 6, 9]
    trimmed = valid_rows(parse_sensor_readings(_lines(spark, odd), trim=True), SENSOR_COLUMNS)
    assert {r.id for r in trimmed.collect()} == {"sensor_1", "sensor_6", "sensor_3", "sensor_38"}


def test_behavior_parsing_keeps_case_and_rejects_dirt(spark):
    lines = ["user_id,item_id,category_id,behavior,timestamp", "1, 2,3,PV ,1704067200", "u-17,1,2,pv,1",
             "NULL,1,2,pv,1", "1,2,3,pv", "1,2,3,pv,1704067200,src=app", "", "1,2,99999999999,pv,1"]
    parsed = parse_user_behavior(_lines(spark, lines, "recv_ts"))
    ok = valid_rows(parsed, BEHAVIOR_COLUMNS).orderBy("line_no").collect()
    assert [(r.line_no, r.behavior) for r in ok] == [(2, "PV"), (6, "pv")]


def test_grade_and_tick_parsing(spark):
    g = valid_rows(parse_grades(_lines(spark, ["u1,mon,90", "u1,tue, 90", "u1,wed,9O", "u2,thu,7,", "u3,fri"])),
                   ["line_no", "grade"]).collect()
    assert [(r.line_no, r.grade) for r in g] == [(1, 90), (4, 7)]
    t = valid_rows(parse_keyed_ticks(_lines(spark, ["a 1000", "a  1000", "a\tb 5", "b 7 x", "c 12x", "d"])),
                   ["line_no", "key", "millis"]).orderBy("line_no").collect()
    assert [(r.line_no, r.key, r.millis) for r in t] == [(1, "a", 1000), (3, "a\tb", 5), (4, "b", 7)]


def test_rolling_max_and_reduce(spark):
    r = _readings(spark)
    mx = so.rolling_max(r).filter("id = 'sensor_1'").orderBy("line_no").collect()
    assert [(x.ts - 1547718000, x.temperature) for x in mx] == [(199, 35.8), (199, 35.8), (199, 36.2), (199, 36.2),
                                                                 (199, 36.2)]
    red = so.rolling_offset_reduce(r).filter("id = 'sensor_1'").orderBy("line_no").collect()
    assert [(x.ts - 1547718000, round(x.temperature, 6)) for x in red] == [
        (199, 35.8), (209, 33.0), (219, 37.2), (229, 30.7), (239, 31.9)]


def test_alarm_routes_union_back_to_the_input(spark):
    r = _readings(spark, SENSOR_LINES + ["sensor_9,1547718214,35", "sensor_9,1547718215,NaN"])
    routed = so.threshold_route(r)
    alarms = sorted(x.line_no for x in so.route(routed, "alarm").collect())
    assert alarms == [1, 4, 6, 9]
    union = so.union_routes(so.route(routed, "alarm"), so.route(routed, "normal"))
    assert sorted(x.line_no for x in union.collect()) == list(range(1, 11))
    conn = so.connect_map(so.route(routed, "alarm"), so.route(routed, "normal")).collect()
    assert sum(1 for x in conn if x.status == "waring" and x.temperature is None) == 4


def test_late_readings_follow_the_per_row_watermark(spark):
    # One sensor, 15 s windows, 3 s delay, 60 s lateness; times are seconds after 1547718000.
    rows = [(199, 35.8), (212, 30.0), (205, 33.0), (213, 31.0), (200, 20.0), (273, 25.0), (201, 10.0)]
    lines = [f"sensor_1,{1547718000 + t},{v}" for t, v in rows]
    classified = so.lateness_classes(_readings(spark, lines), 15000, 3000, 60000)
    classes = [r["class"] for r in classified.orderBy("line_no").collect()]
    assert classes == ["on_time"] * 4 + ["late_update", "on_time", "too_late"]
    res = {(r.window_start // 1000 - 1547718000): (r.temperature, r.ts - 1547718000)
           for r in so.window_min_last(classified).collect()}
    assert res == {195: (20.0, 200), 210: (30.0, 213), 270: (25.0, 273)}
    late = so.too_late_rows(classified).collect()
    assert [(r.temperature, r.ts - 1547718000) for r in late] == [(10.0, 201)]
    firings = so.window_min_firings(classified).filter("line_no is not null").collect()
    assert [(r.line_no, r.temperature) for r in firings] == [(5, 20.0)]


@pytest.mark.parametrize("lateness", [0, 10, 25, 170])
def test_lateness_equals_a_replay_row_by_row(spark, lateness):
    times = [(i * 7919) % 211 + i for i in range(60)]
    expected, highest = {}, None
    for line_no, t in enumerate(times, 1):
        last, mark = (t // 10 + 1) * 10_000 - 1, None if highest is None else highest * 1000 - 3000
        expected[line_no] = "on_time" if mark is None or mark < last else "late_update" if mark < last + lateness * 1000 else "too_late"
        highest = t if highest is None else max(highest, t)
    classified = so.lateness_classes(_readings(spark, [f"s,{t},1" for t in times]), 10_000, 3000, lateness * 1000)
    assert {r.line_no: r["class"] for r in classified.collect()} == expected


def test_windowed_minimum_leaves_updates_and_late_readings(spark, tmp_path):
    lines = [f"s,{t},{v}" for t, v in [(199, 35.8), (213, 30.0), (200, 20.0), (198, 21.0), (273, 25.0), (201, 10.0)]]
    _lines(spark, lines).write.parquet(f"{tmp_path}/sensor_log.parquet")
    final = sensor_jobs.sensor_window_min_late_job(spark, str(tmp_path), f"{tmp_path}/out")
    assert {r.window_start // 1000: (r.temperature, r.ts) for r in final.collect()} == {195: (20.0, 198), 210: (30.0, 213), 270: (25.0, 273)}
    updates = spark.read.parquet(f"{tmp_path}/out/updates").orderBy("line_no").collect()
    assert [(r.line_no, r.temperature, r.ts) for r in updates] == [(3, 20.0, 200), (4, 20.0, 198)]
    assert [r.line_no for r in spark.read.parquet(f"{tmp_path}/out/late").collect()] == [6]


def test_windowed_minimum_nan_and_min_by_ties(spark):
    lines = ["s,100,5", "s,101,NaN", "s,102,5", "t,100,3"]
    classified = so.lateness_classes(_readings(spark, lines), 15000, 3000, 60000)
    mins = {r.id: r.temperature for r in so.window_min_last(classified).collect()}
    assert math.isnan(mins["s"]) and mins["t"] == 3.0
    by = {r.id: r.line_no for r in so.window_min_by(classified).collect()}
    assert by == {"s": 1, "t": 4}


def test_sessions_and_count_windows(spark):
    lines = [f"s,{t},{v}" for t, v in [(0, 5), (10, 4), (25, 9), (26, 1), (27, 2)]]
    sess = sorted((r.session_start, r.session_end, r.temperature) for r in so.session_min(_readings(spark, lines))
                  .collect())
    assert sess == [(0, 20, 4.0), (25, 37, 1.0)]
    blocks = so.count_window_min(_readings(spark, lines), n=2).orderBy("block").collect()
    assert [(b.block, b.temperature, b.ts) for b in blocks] == [(0, 4.0, 10), (1, 1.0, 26)]


def test_upsert_keeps_untouched_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([("sensor_1", 1.0), ("old", None)], "sensor string, temp double")
    r = _readings(spark)
    once = so.upsert_latest(target, r)
    twice = so.upsert_latest(once, r)
    got = {x.sensor: x.temp for x in twice.collect()}
    assert got == {"sensor_1": 30.9, "sensor_6": 15.4, "sensor_7": 6.7, "sensor_10": 38.1, "old": None}
    hashed = {x.field: x.value for x in so.latest_hash_entries(r).collect()}
    assert hashed["sensor_1"] == "SensorReading(sensor_1,1547718213,30.9)"
    msgs = [x.value for x in so.reading_messages(r).orderBy("line_no").collect()]
    assert msgs[4] == "SensorReading(sensor_1,1547718206,32.0)"


BEHAVIOR = ["10,100,1,pv,1704067200", "23,100,1,pv,1704067260", "10,200,2,pv,1704067320",
            "7,200,2,buy,1704067380", "7,300,2,pv,1704067440", "10,100,1,pv,1704070800"]


def _behavior(spark, lines=BEHAVIOR):
    return valid_rows(parse_user_behavior(_lines(spark, lines, "recv_ts")), BEHAVIOR_COLUMNS)


def test_hot_items_and_view_counts(spark):
    v = _behavior(spark)
    counts = cs.item_view_counts(cs.keep_behavior(v)).collect()
    assert len(counts) == 48 and sum(r.pv for r in counts) == 60
    top = cs.hot_items(v).filter("window_end = timestamp'2024-01-01 01:00:00'").orderBy("rank").collect()
    assert [(r.item_id, r.pv) for r in top] == [(100, 2), (200, 1), (300, 1)]
    report = cs.hot_items_report(cs.hot_items(v)).filter("window_end = timestamp'2024-01-01 01:00:00'").first()
    assert report.report.startswith("+++++++++++++截至时间 2024-01-01 01:00:00.0++++++++++\r\nNo.1 商品ID:100 pv2\r\n")


def test_late_view_misses_closed_window(spark):
    lines = BEHAVIOR + ["99,100,1,pv,1704067300"]  # arrives after an event at 01:00, so window 01:00 is closed
    top = cs.hot_items(_behavior(spark, lines)).filter("window_end = timestamp'2024-01-01 01:00:00'").collect()
    assert {(r.item_id, r.pv) for r in top} == {(100, 2), (200, 1), (300, 1)}


def test_unique_visitors_exact_bitmap_and_running(spark):
    v = _behavior(spark)
    exact = {r.window_end: r.uv_count for r in cs.unique_visitors(v).collect()}
    assert exact == {"2024-01-01 01:00:00": 3, "2024-01-01 02:00:00": 1}
    small = {r.window_end: r.uv_count for r in cs.bitmap_unique_visitors(v, 64).collect()}
    assert small == {"2024-01-01 01:00:00": 2, "2024-01-01 02:00:00": 1}
    run = [r.uv_count for r in cs.running_unique_visitors(v).orderBy("line_no").collect()]
    assert run == [1, 2, 2, 3, 1]
    sketch = {r.window_end: r.uv_estimate for r in cs.unique_visitors_sketch(v).collect()}
    assert sketch == exact


def test_channel_counts_use_panes(spark):
    ev = spark.createDataFrame([("u1", "CLICK", "web", 1000), ("u2", "CLICK", "web", 1000),
                                ("u3", "UNINSTALL", "web", 1000), ("u4", None, "web", 1000)],
                               "user_id string, behavior string, channel string, ts bigint")
    rows = cs.channel_behavior_counts(ev).collect()
    clicks = [r for r in rows if r.behavior == "CLICK"]
    assert len(clicks) == 360 and all(r["count"] == 2 for r in clicks)
    assert len([r for r in rows if r.behavior is None]) == 360
    assert min(r.window_end for r in clicks) == "1970-01-01 00:00:10.0"


def test_tokens_and_word_counts(spark):
    text = ["red kite over red hills", "a kite", "", "  \t ", "hills\tand a\u00a0b  kite", "Kite, kite"]
    df = _lines(spark, text)
    tokens = tx.tokenize(df, keep=("line_no", "arrival_ts"))
    assert tokens.filter("line_no <= 2").count() == 7
    totals = {r.word: r["count"] for r in tx.word_totals(tokens).collect()}
    assert totals == {"red": 2, "kite": 4, "over": 1, "hills": 2, "a": 1, "and": 1, "a\u00a0b": 1, "Kite,": 1}
    run = tx.running_word_count(tokens, ["arrival_ts", "line_no", "pos"]).filter("word = 'kite'")
    assert [(r.line_no, r["count"]) for r in run.orderBy("line_no").collect()] == [(1, 1), (2, 2), (5, 3), (6, 4)]


def test_repeat_runs_and_alerts(spark):
    # the twenty messages of the pattern example, all arriving at one instant
    msgs = ["1,192.168.0.1,beijing", "1,192.168.0.2,beijing", "1,192.168.0.3,beijing", "1,192.168.0.4,beijing",
            "2,192.168.10.10,shanghai", "3,192.168.10.10,beijing", "3,192.168.10.11,beijing",
            "4,192.168.10.10,beijing", "5,192.168.10.11,shanghai", "4,192.168.10.12,beijing",
            "5,192.168.10.13,shanghai", "5,192.168.10.14,shanghai", "5,192.168.10.15,beijing",
            "6,192.168.10.16,beijing", "6,192.168.10.17,beijing", "6,192.168.10.18,beijing",
            "5,192.168.10.18,shanghai", "6,192.168.10.19,beijing", "6,192.168.10.19,beijing",
            "5,192.168.10.18,shanghai"]
    rows = [(i + 1, "2024-03-04 00:00:00", *m.split(",")) for i, m in enumerate(msgs)]
    df = spark.createDataFrame(rows, "msg_id bigint, arrival_ts string, user_id string, ip string, msg string") \
        .withColumn("arrival_ts", F.to_timestamp("arrival_ts"))
    runs = pt.repeat_runs(df)
    got = sorted((r.user_id, list(r.msg_ids)) for r in runs.collect())
    assert got == [("5", [9, 11, 12, 13, 17]), ("5", [11, 12, 13, 17, 20]), ("6", [14, 15, 16, 18, 19])]
    alerts = pt.repeated_message_alerts(runs).collect()
    assert [(a.user_id, a.msg) for a in alerts] == [("6", "beijing")]


def test_repeat_runs_time_bound_and_nulls(spark):
    base = "2024-03-04 00:00:00"
    rows = [(1, base, "u", "x"), (2, base, "u", None), (3, base, "u", "x"), (4, base, "u", "x"),
            (5, base, "u", "x"), (6, "2024-03-04 00:00:09.999", "u", "x"), (7, "2024-03-04 00:00:10", "u", "x")]
    df = spark.createDataFrame(rows, "msg_id bigint, arrival_ts string, user_id string, msg string") \
        .withColumn("arrival_ts", F.to_timestamp("arrival_ts")).withColumn("ip", F.lit("1.1.1.1"))
    firsts = sorted(r.first_msg_id for r in pt.repeated_message_alerts(pt.repeat_runs(df)).collect())
    assert firsts == [1]


def test_extreme_times_neither_fail_nor_wrap(spark):
    low, high = -2 ** 63, 2 ** 63 - 1
    parsed = parse_user_behavior(_lines(spark, [f"1,2,3,pv,{low}", f"1,2,3,pv,{high}", "1,2,3,pv,0"], "recv_ts"))
    assert [r.line_no for r in valid_rows(parsed, BEHAVIOR_COLUMNS).collect()] == [3]
    lines = ["s,100,1", f"s,{low},2", f"s,{high},3", "s,101,4"]
    classes = {r.line_no: (r["class"], r.t_ms) for r in so.lateness_classes(_readings(spark, lines), 15000, 3000, 60000).collect()}
    assert classes[1] == ("on_time", 100_000) and classes[2][0] == "too_late" and classes[4][0] == "too_late"
    assert classes[3] == ("on_time", so.LAST_SECOND * 1000)


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://somewhere:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext, conf = Context(), {}

    with pytest.raises(ValueError):
        checkpoint_root(Session())


def test_sketches_of_more_than_they_hold(spark):
    from eventlens.operators import clickstream as cs

    # Made-up views of one hour: five items stand out from 20,000 that are viewed once, by as many users.
    views = spark.range(26_000).selectExpr(
        "timestamp_seconds(1709510400) AS recv_ts", "id AS line_no", "timestamp_seconds(1709510400 + id % 3600 * 0) AS ts", "id AS user_id",
        "if(id < 20000, id + 100, id % 5 * (id % 2)) AS item_id", "'pv' AS behavior")
    exact = {r.item_id: r.pv for r in cs.hot_items(views).collect()}
    found = cs.hot_items_sketch(views, tracked=3_000, candidates=100).collect()
    assert len(found) == 60 and {r.item_id for r in found} == set(exact)
    assert all(abs(r.pv - exact[r.item_id]) <= 0.001 * 26_000 for r in found)
    again = views.union(views.withColumn("ts", cs.F.expr("ts + interval 1 hour")).withColumn("line_no", cs.F.expr("line_no + 26000")).filter("user_id % 2 = 0"))
    first = cs.returning_visitors_sketch(again).orderBy("window_end").first()
    assert abs(first.visitors - 26_000) < 0.05 * 26_000 and abs(first.returned - 13_000) < 0.05 * 26_000
