"""The user-function operators equal the built-in jobs that they reproduce."""

import math

from pyspark.sql import types as T

from eventlens.operators import custom
from eventlens.plans import clickstream_jobs, custom_jobs, sensor_jobs


def _bag(df, columns):
    return sorted(str(tuple(r)) for r in df.select(*columns).collect())


def test_reduce_equals_the_running_reduce(spark, data_dir):
    columns = ["line_no", "id", "ts", "temperature"]
    found = _bag(custom_jobs.keyed_reduce(spark, data_dir), columns)
    assert found == _bag(sensor_jobs.sensor_rolling_reduce_job(spark, data_dir), columns)


def test_aggregate_equals_item_views(spark, data_dir, monkeypatch):
    monkeypatch.setattr(custom, "TASK_ACCUMULATORS", 50)
    columns = ["item_id", "window_end", "pv"]
    found = _bag(custom_jobs.window_aggregate(spark, data_dir), columns)
    assert found == _bag(clickstream_jobs.item_view_counts(spark, data_dir), columns)


def test_reduce_keeps_null_and_nan_apart(spark):
    rows = spark.createDataFrame([("a", 1, float("nan")), ("a", 2, None), ("a", 3, 2.0), ("b", 1, None)], "k string, o int, v double")
    found = custom.keyed_reduce(rows, ["k"], ["o"], lambda acc, row: row, rows.schema)
    values = {(r.k, r.o): r.v for r in found.collect()}
    assert math.isnan(values["a", 1]) and values["a", 2] is None and values["a", 3] == 2.0 and values["b", 1] is None


def test_windows_over_the_same_panes_are_computed_once(spark):
    # Made-up events of two keys; windows of 60 in steps of 10.
    times = [("a", 5), ("a", 7), ("a", 38), ("a", 955), ("b", -3), (None, 3000)]
    calls = spark.sparkContext.accumulator(0)

    def result(held):
        calls.add(1)
        return sorted(held)

    found = custom.window_aggregate(spark.createDataFrame(times, "k string, t long"), ["k"], "t", 60, 10, list,
                                    lambda held, row: held + [row["t"]], lambda a, b: a.extend(b) or a, result, T.ArrayType(T.LongType())).collect()
    expected = {(k, end): sorted(t for own, t in times if own == k and end - 60 <= t < end) for k in ("a", "b", None) for end in range(-60, 3100, 10)}
    assert {(r.k, r.window_end): r.value for r in found} == {window: own for window, own in expected.items() if own}
    assert len(found) == 27 and calls.value <= 8
