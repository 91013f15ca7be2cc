"""Streams into outside targets: one commit per batch, also after a stop."""

import json
import os
import sys
import uuid
from dataclasses import dataclass

import duckdb
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from eventlens.sinks.batch_target import HashTarget, TableTarget, write_batches
from eventlens.streaming.runner import file_stream

# Tasks can't import this module, so its stubs travel whole.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FolderTarget:
    """A stub target: parts and batches are files. It can fail once, just after it has applied a batch."""

    folder: str
    fails_after: int = -1

    def stage(self, part, rows):
        with open(f"{self.folder}/part-{part}", "w") as file:
            json.dump(list(rows), file)

    def apply(self, batch, parts):
        if not os.path.exists(f"{self.folder}/batch-{batch}"):
            rows = [row for part in parts for row in json.load(open(f"{self.folder}/part-{part}"))]
            with open(f"{self.folder}/batch-{batch}", "w") as file:
                json.dump(rows, file)
        with open(f"{self.folder}/commits", "a") as file:
            file.write(f"{batch}\n")
        if batch == self.fails_after:
            raise ConnectionError("lost just after the commit")

    def discard(self, parts):
        pass


@dataclass(frozen=True)
class FolderClient:
    """A stub hash client that writes down its calls."""

    folder: str

    def hset(self, name, mapping):
        with open(f"{self.folder}/{uuid.uuid4().hex}", "w") as file:
            json.dump([name, mapping], file)


def _stream(spark, tmp_path, batches):
    """A stream with one file of (id, value, n) for each batch."""
    rows = [("a", i, i) for i in range(4)] + [("b", i, -i) for i in range(4)]
    for number in range(batches):
        path = f"{tmp_path}/source/n={number}"
        if not os.path.exists(path):
            spark.createDataFrame([(k, v + 10 * number, n) for k, v, n in rows], "id string, value long, n long").coalesce(1).write.parquet(path)
    return file_stream(spark, f"{tmp_path}/source/*", spark.createDataFrame([], "id string, value long, n long").schema)


def test_one_commit_per_batch_over_a_restart(spark, tmp_path):
    out = tmp_path / "out"
    out.mkdir()
    with pytest.raises(Exception, match="lost just after the commit"):
        write_batches(_stream(spark, tmp_path, 2), FolderTarget(str(out), 1), f"{tmp_path}/checkpoint")
    write_batches(_stream(spark, tmp_path, 3), FolderTarget(str(out)), f"{tmp_path}/checkpoint")
    assert (out / "commits").read_text().split() == ["0", "1", "1", "2"]
    held = [json.loads((out / f"batch-{n}").read_text()) for n in range(3)]
    assert sorted(len(rows) for rows in held) == [8, 8, 8]
    assert len({value // 10 for rows in held for _, value, _ in rows}) == 3 and all(len({v // 10 for _, v, _ in rows}) == 1 for rows in held)


def test_hash_keeps_the_last_value_of_each_field(spark, tmp_path):
    out = tmp_path / "calls"
    out.mkdir()
    client = FolderClient(str(out))
    write_batches(_stream(spark, tmp_path, 1).repartition(3, F.col("id")), HashTarget(lambda: client, "latest"), f"{tmp_path}/checkpoint")
    calls = [json.loads(path.read_text()) for path in out.iterdir()]
    fields = {field: value for name, mapping in calls if name == "latest" for field, value in mapping.items()}
    assert fields == {"a": 3, "b": 0} and ["latest:applied", {"batch": 0}] in calls


def test_table_takes_a_batch_once():
    shared = duckdb.connect()
    for table, columns in (("t", "id text, value int"), ("t_staged", "part text, id text, value int, n int"), ("t_applied", "job text, batch int")):
        shared.execute(f"CREATE TABLE {table} ({columns})")
    shared.execute("INSERT INTO t VALUES ('a', 1), ('z', 9)")

    class Connection:
        """A connection of its own for each call, in a transaction as drivers open it."""

        def __init__(self):
            self.own = shared.cursor()
            self.own.begin()
            self.cursor, self.commit, self.close = lambda: self.own, self.own.commit, self.own.close

    target = TableTarget(Connection, "t", ("id",), ("value",), ("n",), "job", mark="?")
    target.stage("p", iter([("a", 5, 2), ("a", 4, 1)]))
    target.stage("q", iter([("b", 7, 1), ("a", 6, 3)]))
    target.stage("lost", iter([("a", 0, 9)]))
    target.apply(0, ["p", "q"])
    target.stage("r", iter([("a", 100, 1)]))
    target.apply(0, ["r"])  # a replay of the same batch
    target.discard(["lost"])
    assert shared.execute("SELECT * FROM t ORDER BY id").fetchall() == [("a", 6), ("b", 7), ("z", 9)]
    assert shared.execute("SELECT count(*) FROM t_staged").fetchone() == (0,)
    target.apply(1, [])
    assert shared.execute("SELECT batch FROM t_applied ORDER BY batch").fetchall() == [(0,), (1,)]
