"""The corpus operators as jobs over a folder of tables, each with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagegate.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    packing,
    phrases,
    quality_classifier,
    sentence_dedup,
    simhash_dedup,
    source_mixing,
    suffix_dedup,
    url_filters,
    warc,
)
from stagegate.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each set of equal texts."""
    return exact_dedup.deduplicate(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprint."""
    return simhash_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return source_mixing.mix(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the WARC archives of all pages hold, read back from the files."""
    folder = run_folder(spark, "warc-archives")
    manifest = warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(manifest, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filters.judge_urls(_table(spark, data_dir, "pages"), url_filters.default_rules(spark))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark."""
    return decontamination.decontaminate(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text after the later copies of repeated line runs are gone."""
    return line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text after the later copies of repeated passages are gone."""
    return sentence_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, and whether it stays."""
    return quality_classifier.score_documents(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more of earlier text, and what stays."""
    return suffix_dedup.remove_repeated_strings(_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences, with a checksum of the token ids."""
    packed = packing.pack_documents(
        _table(spark, data_dir, "documents"), "$TOKENIZER_DIR/word_bpe_49k.json", end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
