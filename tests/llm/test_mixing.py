import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from eventlens.llm.mixing import document_shares, mix_sources, source_targets, write_mix


def shared_out(sizes):
    """Hand out shares by weight again and again until no source is over its limit."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight, targets, free = {s: i % 3 + 1 for i, s in enumerate(order)}, {}, set(order)
    while free:
        rest = sum(sizes.values()) - sum(targets.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        targets |= {s: 3 * sizes[s] for s in over} if over else share
        free -= set(over or free)
    return targets


def test_targets_equal_sharing_by_rounds(spark):
    rng = random.Random(6)
    for _ in range(8):
        sizes = {s: rng.choice([0, 1, 10, 500, 10 ** 5]) for s in [None, "", "B", "a", "é", "c"][: rng.randint(1, 6)]}
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r.source: r.target for r in rows} == pytest.approx(shared_out(sizes))


def corpus(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["hot"] * 5 + ["a", "b", None]), i) for i in range(400)] + [(900, None, "a", 0), (901, "", "b", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_each_source_gives_its_target(spark):
    docs = corpus(spark)
    rows = document_shares(docs).collect()
    assert len(rows) == 402 and sorted(map(str, rows)) == sorted(map(str, document_shares(docs.repartition(3)).collect()))
    taken = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size and all(0 <= p <= 1 for p in r.positions) and len(r.positions) == r.readings
        key = r.source_size, r.target
        taken[key] = taken.get(key, 0) + r.taken
    assert all(abs(got - target) <= 1 for (_, target), got in taken.items())
    assert document_shares(docs.limit(0)).count() == 0


def test_mix_keeps_whole_documents(spark):
    docs = corpus(spark).withColumn("positions", F.lit(1)).withColumn("taken", F.lit("x"))
    mixed, readings = mix_sources(docs), {r.doc_id: r.readings for r in document_shares(docs).collect()}
    assert mixed.columns == docs.columns
    texts, seen = {r.doc_id: r.text for r in docs.collect()}, {}
    for r in mixed.collect():
        assert r.text == texts[r.doc_id]
        seen[r.doc_id] = seen.get(r.doc_id, 0) + 1
    assert seen == {i: n for i, n in readings.items() if n}


def test_written_mix_holds_what_is_reported(spark, tmp_path):
    # Made-up texts; some ids are missing or given twice.
    docs = corpus(spark).withColumn("text", F.regexp_replace("text", "w ", "w\t\n ")).withColumn("doc_id", F.expr("nullif(doc_id - doc_id % 2, 40)"))
    report = write_mix(docs, f"{tmp_path}/mix").collect()
    mix = spark.read.parquet(f"{tmp_path}/mix").select("position", "document.*")
    assert mix.columns == ["position", *docs.columns]
    taken, held, files = {}, {}, []
    for r in report:
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.taken
        assert r.readings == len(r.positions) and r.taken <= r.size * r.readings
    for r in mix.withColumn("file", F.input_file_name()).collect():
        held[r.doc_id] = held.get(r.doc_id, 0) + len((r.text or "").split())
        files.append((r.file.rsplit("/", 1)[1], r.position))
    assert len(report) == 402 and taken == {i: held.get(i, 0) for i in taken} and sum(held.values()) > 0
    assert [p for _, p in sorted(files, key=lambda f: f[0])] == sorted(p for _, p in files)
    plan = document_shares(docs).select("doc_id", "size", "source_size", "target", "taken").collect()
    assert sorted(map(str, plan)) == sorted(str(Row(**{k: r[k] for k in plan[0].asDict()})) for r in report)
