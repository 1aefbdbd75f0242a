"""Documents from raw table to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept. ``run``
writes each stage's result as Parquet below the shared checkpoint folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from imageframe.llm import contamination, packing, pii, quality, simhash
from imageframe.session import read_table, scratch_path


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that the quality rules, weighed together, reject."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that hold a copy of a benchmark item."""
    return contamination.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With personal data replaced by its kind."""
    return pii.redact(docs, pii.train(pii.example_rows(spark)), length="n_chars" if "n_chars" in docs.columns else None)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their training sequence and offset."""
    return packing.pack(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
