"""Prepares a training corpus: from raw documents to token files.

Each stage takes what its predecessor kept and returns a DataFrame, which is
written as Parquet and read again for the next stage. All stages but the last
keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.llm import decontamination, jobs, languages, mixing, simhash
from jobscope.session import work_dir
from jobscope.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter, or whose language stays unclear."""
    return languages.keep_identified(docs, languages.fit_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.remove_contamination(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares."""
    return mixing.mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token ids, and list each document's place in the files."""
    return jobs.tokens_of(docs)


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns the last one's result."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
