"""The corpus pipeline: documents to a cleaned, mixed training set in five stages.

Each stage takes (spark, docs, tables folder) and returns the documents that go
on; between stages they are written as Parquet, so a stage never repeats the
work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm import decontamination, line_dedup, mixing, quality, simhash
from tripflow.session import new_work_dir
from tripflow.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that repeat or nearly repeat earlier ones."""
    return line_dedup.drop_repeated_lines(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that sources reach their target weights."""
    return mixing.mix(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_deduplication", line_deduplication),
    ("near_duplicate_removal", near_duplicate_removal),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table; returns the mixed documents."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
