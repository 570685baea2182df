"""Prepare a training corpus: from the documents table to a deduplicated, clean and weighted mix.

Each stage takes (spark, docs, base_dir) and works on all that the stage before it kept. Its
result is written as Parquet and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.decontamination import without_benchmark
from shelfwise.llm.exact_dedup import drop_exact_copies
from shelfwise.llm.language_id import accepted_languages
from shelfwise.llm.mixing import mixed_documents
from shelfwise.llm.near_dedup import drop_near_copies
from shelfwise.llm.rows import documents
from shelfwise.session import new_work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    return accepted_languages(docs)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word runs, similarity 0.8)."""
    return drop_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training mix: a row for each copy of a document that it takes."""
    return mixed_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_one_of_equal),
    ("near deduplication", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir`` and return the mix."""
    docs, folder = documents(spark, base_dir), new_work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
