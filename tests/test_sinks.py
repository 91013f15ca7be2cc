"""Writers with stub connections that record what reaches them; no database or broker runs."""

import json
import os
import time

import pytest

from eventlens.plans import account_jobs, sensor_jobs
from eventlens.sinks import jdbc, kafka
from eventlens.sources.ingest import read_rejected
from eventlens.sources.jdbc import balanced_jdbc_scan, balanced_ranges


def connections(path, failures=0):
    """Opens stub connections that append each flush to a file; the first flushes fail."""
    left = [failures]

    class Connection:
        def cursor(self):
            return self

        def executemany(self, sql, rows):
            if left[0]:
                left[0] -= 1
                raise OSError("connection lost")
            self.rows = [sql, [[str(v) for v in row] for row in rows]]

        def commit(self):
            with open(path, "a") as file:
                file.write(json.dumps(self.rows) + "\n")

        def close(self):
            self.rows = None

        def hset(self, name, mapping):
            self.rows = [name, mapping]
            self.commit()

    return Connection


def _flushes(path):
    with open(path) as file:
        return [json.loads(line) for line in file]


def test_rows_are_flushed_in_order_and_retried(tmp_path):
    path = f"{tmp_path}/log"
    assert jdbc.upsert_rows([(i, "n") for i in range(25)], connections(path, 2), "SQL") == 25
    assert [len(rows) for _, rows in _flushes(path)] == [10, 10, 5]
    assert [row[0] for _, rows in _flushes(path) for row in rows] == [str(i) for i in range(25)]
    with pytest.raises(OSError):
        jdbc.upsert_rows([(1, "n")], connections(path, 3), "SQL")


def test_rows_that_wait_are_flushed(tmp_path):
    path, seen = f"{tmp_path}/log", []

    def slow():
        yield from [(1, "a"), (2, "b")]
        time.sleep(1.2)  # nothing comes for longer than rows may wait
        seen.append(len(_flushes(path)))
        yield (3, "c")

    def broken():
        yield (4, "d")
        raise ValueError("source lost")

    assert jdbc.upsert_rows(slow(), connections(path), "SQL", flush_seconds=0.3) == 3
    assert seen == [1] and [len(rows) for _, rows in _flushes(path)] == [2, 1]
    with pytest.raises(ValueError):
        jdbc.upsert_rows(broken(), connections(path), "SQL")


@pytest.fixture
def calls(spark, monkeypatch):
    """What Spark's readers and writers are asked for; nothing is connected to."""
    found = []

    def note(name, result=None):
        def call(self, *args, **named):
            found.append((name, *args, *sorted(named.items())))
            return result(self, *args, **named) if result else self
        return call

    frame = spark.range(1)
    for kind in (type(frame.write), type(spark.read)):
        for name in ("format", "option", "options", "mode"):
            monkeypatch.setattr(kind, name, note(name), raising=False)
    monkeypatch.setattr(type(frame.write), "save", note("save", lambda self: found.append(("rows", sorted(map(tuple, self._df.collect()))))))
    skewed = spark.range(1000).selectExpr("if(id < 990, id, id * 1000000) AS id")
    monkeypatch.setattr(type(spark.read), "load", note("load", lambda self: skewed if ("option", "partitionColumn", "id") in found else skewed.selectExpr("min(id)", "max(id)")))
    monkeypatch.setattr(type(spark.read), "jdbc", note("jdbc", lambda self, *args, **named: skewed))
    return found


def test_upsert_goes_through_a_staging_table(spark, calls):
    rows, statements = spark.createDataFrame([("s1", 2.5), ("s2", None)], "sensor string, temp double"), []
    jdbc.jdbc_upsert(rows, "jdbc:mysql://db/x", "temperatures", ["sensor"], ["temp"], statements.append, {"user": "u"})
    staging = next(c[2] for c in calls if c[:2] == ("option", "dbtable"))
    assert {("format", "jdbc"), ("option", "url", "jdbc:mysql://db/x"), ("options", ("user", "u"))} <= set(c for c in calls if c[0] != "rows")
    assert calls[-1] == ("rows", [("s1", 2.5), ("s2", None)]) and staging.startswith("temperatures_staging_")
    assert statements == [jdbc.merge_sql("temperatures", staging, ["sensor"], ["temp"], True), f"DROP TABLE {staging}"]


def test_messages_have_no_key(spark, calls):
    kafka.kafka_sink(spark.createDataFrame([(1, "a"), (2, None)], "line_no long, value string").filter("value is not null"), "h:9092")
    assert calls == [("format", "kafka"), ("option", "kafka.bootstrap.servers", "h:9092"), ("option", "topic", "test"), ("save",), ("rows", [("a",)])]


def test_tables_are_read_in_ranges_of_similar_size(spark, calls):
    ids = spark.range(1000).selectExpr("if(id < 990, id, id * 1000000) AS id").union(spark.createDataFrame([(None,)], "id long"))
    sizes = [ids.filter(condition).count() for condition in balanced_ranges(ids, "id", 8)]
    assert sum(sizes) == 1001 and len(sizes) == 8 and max(sizes) < 1.5 * min(sizes)
    assert balanced_ranges(ids.limit(0), "id", 8) == ["1 = 1"]
    balanced_jdbc_scan(spark, "jdbc:x", "user1", "id INT, name STRING", "id", 4, {"user": "u"})
    assert ("option", "lowerBound", "0") in calls and ("option", "upperBound", "999000001") in calls
    url, table, predicates, properties = next(c[1:] for c in calls if c[0] == "jdbc")
    assert (url, table, properties) == ("jdbc:x", "user1", ("properties", {"user": "u"})) and len(predicates[1]) == 4


def test_statements():
    assert jdbc.merge_sql("t", "s", ["id"], ["a", "b"], mysql=True) == (
        "INSERT INTO t (id, a, b) SELECT id, a, b FROM s ON DUPLICATE KEY UPDATE a = VALUES(a), b = VALUES(b)")
    assert "WHEN NOT MATCHED THEN INSERT (id, a) VALUES (s.id, s.a)" in jdbc.merge_sql("t", "s", ["id"], ["a"])


def test_account_changes_reach_the_database_in_order(spark, data_dir, tmp_path):
    path = f"{tmp_path}/log"
    table = account_jobs.user_buffered_upsert_job(spark, data_dir, connections(path), f"{tmp_path}/rejected")
    applied = {}
    for sql, rows in _flushes(path):
        assert sql.startswith("INSERT INTO user1 (id, name) VALUES (%s, %s)") and len(rows) <= 10
        applied.update(rows)
    assert applied == {str(r.id): str(r.name) for r in table.collect()}
    assert all(len(r.name) > 45 for r in spark.read.parquet(f"{tmp_path}/rejected").collect())


def test_latest_readings_reach_the_hash(spark, data_dir, tmp_path):
    path = f"{tmp_path}/log"
    entries = sensor_jobs.sensor_redis_hash_job(spark, data_dir, connections(path))
    written = {}
    for name, mapping in _flushes(path):
        assert name == "sensor_temperature"
        written |= mapping
    assert written == {r.field: r.value for r in entries.collect()}


def test_jobs_hand_their_rows_to_the_caller(spark, data_dir):
    sent = []
    messages = sensor_jobs.sensor_kafka_publish_job(spark, data_dir, sent.append)
    assert sent[0].count() == messages.count() > 0
    table = sensor_jobs.sensor_jdbc_upsert_job(spark, data_dir, sent.append)
    changed = {r.sensor: r.temp for r in sent[1].collect()}
    assert {k: str(v) for k, v in changed.items()}.items() <= {r.sensor: str(r.temp) for r in table.collect()}.items()


def test_files_hold_what_the_jobs_return(spark, data_dir, tmp_path):
    routed = sensor_jobs.sensor_alarm_split_job(spark, data_dir, f"{tmp_path}/routes")
    assert sorted(d for d in os.listdir(f"{tmp_path}/routes") if "=" in d) == ["route=alarm", "route=normal"]
    assert spark.read.parquet(f"{tmp_path}/routes/route=alarm").count() == routed.filter("route = 'alarm'").count()
    lines = sensor_jobs.sensor_csv_export(spark, data_dir, f"{tmp_path}/csv")
    assert sorted(r.value for r in spark.read.text(f"{tmp_path}/csv").collect()) == sorted(r.csv_line for r in lines.collect())
    labelled = sensor_jobs.sensor_labelled_outputs(spark, data_dir, f"{tmp_path}/labels")
    assert labelled.count() == spark.read.parquet(f"{tmp_path}/labels").count()
    typed = sensor_jobs.ingest_sensor_readings(spark, data_dir, f"{tmp_path}/readings")
    everything = spark.read.parquet(f"{data_dir}/sensor_log.parquet")
    rejected = read_rejected(spark, f"{tmp_path}/readings")
    assert typed.count() + rejected.count() == everything.count() and rejected.join(everything, ["line_no", "line"]).count() == rejected.count()
