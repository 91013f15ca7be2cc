"""The corpus operators applied to a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.decontamination import Benchmark, contamination
from eventlens.llm.importance import resample
from eventlens.llm.language import fit_languages, language_spans
from eventlens.llm.licenses import license_scan
from eventlens.llm.mixing import write_mix
from eventlens.llm.near_duplicates import near_duplicate_classes
from eventlens.llm.nearest import highest_inner_products, whole_vectors
from eventlens.llm.quality import fit_quality, quality_scores
from eventlens.llm.quality_rules import judge_quality
from eventlens.llm.token_files import read_token_files, write_token_files
from eventlens.llm.url_filter import judge_urls
from eventlens.llm.vector_codes import codebooks_digest, compress, whole_parts, with_label_error
from eventlens.session import scratch_path
from eventlens.sources.tables import read_table

# The tokenizer for token files: a file in the folder that TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"


def held_out(folds: int, fold: int) -> Column:
    """Documents that no model learns from: one of ``folds`` parts by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and which items it holds."""
    return contamination(read_table(spark, folder, "documents"), Benchmark(read_table(spark, folder, "benchmark")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and whether it is the one to keep."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files and report what they hold, read back."""
    out = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), out, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(spark, out)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a classifier that a third of them had no part in."""
    documents, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    classifier = fit_quality(documents.filter(~held_out(3, 1)), labels.filter(~held_out(3, 1)))
    return quality_scores(documents, classifier).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name every document's main language with a model that a quarter of them had no part in."""
    documents = read_table(spark, folder, "documents")
    model = fit_languages(documents.filter(~held_out(4, 2)))
    return language_spans(documents, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL, by rule or else by what the ruled URLs look like."""
    return judge_urls(read_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Write a weighted mix of all sources and report how many words it holds of every document, and where."""
    return write_mix(read_table(spark, folder, "documents"), scratch_path(spark, "source-mix"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices that every document holds."""
    return license_scan(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector."""
    return highest_inner_products(whole_vectors(read_table(spark, folder, "embeddings")))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures, the quality rules that it breaks, and whether it is kept."""
    base = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    judged = judge_quality(read_table(spark, folder, "documents"))
    return judged.select(*base, F.array_join("failed", ",").alias("failed_rules"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector in four bytes, with what that costs it and its label, and a digest of the codebooks."""
    codes, codebooks = compress(whole_parts(read_table(spark, folder, "embeddings")))
    return with_label_error(codes).select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents drawn for their likeness to the benchmark's texts, ranked."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
