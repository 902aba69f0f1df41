"""Cleaning a document table for training, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
stored as Parquet before the next one reads it, so a lost executor costs at
most part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagegate.llm import decontamination, line_dedup, quality_classifier, simhash_dedup, source_mixing
from stagegate.session import run_folder, temporary_tables


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_classifier.good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove later copies of repeated line runs; n_chars follows the shorter texts."""
    cut = line_dedup.without_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates."""
    return simhash_dedup.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    return source_mixing.taken_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        kept = run_folder(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, data_dir).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
