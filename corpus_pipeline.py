"""From raw documents to token files: quality, duplicates, benchmarks, mixing, tokens.

``STAGES`` are applied in order. Each takes the documents that the stage before it kept,
and what it returns is written as Parquet and read again for the next, so a lost executor
or a failed stage never costs the work of an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.decontamination import Benchmark, decontaminate
from eventlens.llm.jobs import TOKENIZER
from eventlens.llm.mixing import mix_sources
from eventlens.llm.near_duplicates import drop_near_duplicates
from eventlens.llm.quality import fit_quality, keep_good
from eventlens.llm.token_files import read_token_files, stored_order, write_token_files
from eventlens.session import scratch_path
from eventlens.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep what a classifier learnt from the labels table takes for good text."""
    return keep_good(docs, fit_quality(docs, read_table(spark, folder, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop contaminated documents and cut benchmark passages out of the others."""
    return decontaminate(docs, Benchmark(read_table(spark, folder, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Read sources less or more often, up to three times, as their weights ask for."""
    return mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files in the order that the mix gave the documents, and list what they hold."""
    out = scratch_path(spark, "corpus-tokens")
    write_token_files(docs, out, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), order=stored_order())
    return read_token_files(spark, out)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("source mix", mixed),
    ("token files", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs, out = read_table(spark, folder, "documents"), scratch_path(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
