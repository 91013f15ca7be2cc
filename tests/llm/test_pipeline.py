import os

import pytest

import corpus_pipeline


def test_each_stage_works_on_what_the_one_before_kept(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, kept = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns, name
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        assert now and now <= kept, name
        kept = now
    assert docs.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_stages_take_empty_tables(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir).count() == 0, name


def test_token_files_keep_the_order_of_the_mix(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    ids = [i * 7 % 100 for i in range(200)]
    docs = spark.createDataFrame([(k, i, f"text {i}") for k, i in enumerate(ids)], "k int, doc_id long, text string")
    docs.repartitionByRange(3, "k").sortWithinPartitions("k").drop("k").write.parquet(f"{tmp_path}/mixed")
    found = corpus_pipeline.tokens(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").orderBy("start").collect()
    assert [r.doc_id for r in found] == ids
