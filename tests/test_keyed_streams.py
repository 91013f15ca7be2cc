"""Callers' functions, sessions and blocks of readings on streams: the same as on tables, also after a restart."""

import math
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators import custom
from eventlens.operators import sensors as so
from eventlens.sources.ingest import SENSOR_COLUMNS, parse_sensor_readings, valid_rows
from eventlens.streaming import jobs

BATCHES = (5, 70, 1, 44)


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """Made-up sensor lines in files of different size, in order of arrival; some readings come late."""
    rng, folder, rows, t = random.Random(6), tmp_path_factory.mktemp("lines"), [], 1709510400
    for i in range(sum(BATCHES)):
        t += rng.choice([0, 1, 1, 2, 2, 9, 14])
        late = rng.choice([0, 0, 0, 0, 3, 12, 40])
        rows.append((i, f"2024-03-04 {i // 60:02d}:{i % 60:02d}:00", f"s{rng.choice('aaab')},{t - late},{rng.choice(['20.5', '31', '18.0', 'NaN', '25'] if i > 60 else ['20.5', '31'])}"))
    files = []
    for number, size in enumerate(BATCHES):
        own, rows = rows[:size], rows[size:]
        df = spark.createDataFrame(own, "line_no long, arrival_ts string, line string").withColumn("arrival_ts", F.to_timestamp("arrival_ts"))
        df.coalesce(1).write.parquet(f"{folder}/{number}")
        files += [f"{folder}/{number}/{n}" for n in os.listdir(f"{folder}/{number}") if n.endswith(".parquet")]
    return files


def _run(spark, job, parts, folder, **options):
    """Two files, a stop, and the others."""
    os.makedirs(f"{folder}/source")
    for number, file in enumerate(parts):
        shutil.copy(file, f"{folder}/source/{number}.parquet")
        os.utime(f"{folder}/source/{number}.parquet", (1e9 + number, 1e9 + number))  # files are read oldest first
        if number in (1, len(parts) - 1):
            found = job(spark, f"{folder}/source", f"{folder}/out", **options)
    return found


def _rows(df, columns=None):
    return sorted(str(tuple(r)) for r in df.select(*(columns or df.columns)).collect())


def _readings(spark, parts, trim=False):
    return valid_rows(parse_sensor_readings(spark.read.parquet(*parts), trim=trim), SENSOR_COLUMNS)


def test_keyed_reduce(spark, parts, tmp_path):
    table = _readings(spark, parts).withColumn("at", F.unix_micros("arrival_ts")).drop("arrival_ts")
    shape = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("id", T.StringType()),
                          T.StructField("ts", T.LongType()), T.StructField("temperature", T.DoubleType())])
    found = _run(spark, jobs.keyed_reduce_stream, parts, tmp_path)
    assert _rows(found, shape.fieldNames()) == _rows(custom.keyed_reduce(table, ["id"], ["at", "line_no"], jobs.lowest_so_far, shape))
    assert any(math.isnan(r.temperature) for r in found.collect())


def test_blocks_of_readings(spark, parts, tmp_path):
    found = _run(spark, jobs.sensor_count_window_min_stream, parts, tmp_path, n=7)
    assert _rows(found) == _rows(so.count_window_min(_readings(spark, parts), 7), found.columns) and found.count() > 10


def test_sessions_join_over_late_readings(spark, parts, tmp_path):
    found = _run(spark, jobs.sensor_session_min_stream, parts, tmp_path)
    assert _rows(found) == _rows(so.session_min(_readings(spark, parts)), found.columns)
    assert found.count() < spark.read.parquet(f"{tmp_path}/out/tables/pieces").count()


def test_window_process_sees_each_window_once(spark, parts, tmp_path):
    calls = T.StructType([T.StructField("id", T.StringType()), T.StructField("start", T.LongType()), T.StructField("rows", T.LongType())])
    found = _run(spark, jobs.window_process_stream, parts, tmp_path, schema=calls,
                 fn=lambda key, start, end, rows: [{"id": key[0], "start": start, "rows": sum(1 for _ in rows)}])
    want = so.window_sizes(so.lateness_classes(_readings(spark, parts, trim=True), 5000, 1000, 0))
    assert _rows(found) == _rows(want, ["id", "window_start", "size"])


def test_window_aggregate_closes_each_window_once(spark, tmp_path):
    # Made-up views: (event time in minutes, item), in order of arrival; the view at 10 comes too late for most of its windows.
    batches, rows = [[(1, 7), (30, 7), (59, 8)], [(61, 7), (10, 8), (40, 8)], [(200, 7), (65, 7)]], []
    os.makedirs(f"{tmp_path}/source")
    mean = jobs.Aggregate(lambda: (0, 0), lambda held, row: (held[0] + 1, held[1] + row["user_id"]), lambda a, b: (a[0] + b[0], a[1] + b[1]),
                          lambda held: held[1] / held[0], T.DoubleType())
    for number, batch in enumerate(batches):
        made = [(len(rows) + i, f"2024-03-04 00:00:{len(rows) + i:02d}", f"{len(rows) + i},{item},1,pv,{1709510400 + 60 * minute}") for i, (minute, item) in enumerate(batch)]
        rows += [(int(line.split(",")[0]), item, minute * 60) for (_, _, line), (minute, item) in zip(made, batch)]
        df = spark.createDataFrame(made, "line_no long, recv_ts string, line string").withColumn("recv_ts", F.to_timestamp("recv_ts"))
        df.coalesce(1).write.parquet(f"{tmp_path}/made{number}")
        name = next(n for n in os.listdir(f"{tmp_path}/made{number}") if n.endswith(".parquet"))
        shutil.copy(f"{tmp_path}/made{number}/{name}", f"{tmp_path}/source/{number}.parquet")
        found = jobs.window_aggregate_stream(spark, f"{tmp_path}/source", f"{tmp_path}/out", mean)
    want, clock = {}, -1
    for user, item, t in rows:
        for end in range(t - t % 300 + 300, t - t % 300 + 3601, 300):
            if end > clock:
                want.setdefault((item, end), []).append(user)
        clock = max(clock, t)
    got = {(r.item_id, int(r.t) - 1709510400): r.value for r in found.withColumn("t", F.unix_seconds("window_end")).collect()}
    assert got == {key: sum(users) / len(users) for key, users in want.items()} and found.count() == len(want)
